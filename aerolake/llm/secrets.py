"""Secrets found through a trigram index.

Every rule is a regular expression. Its mandatory trigrams are derived from the expression: a Boolean
query, alternatives of trigrams that must all occur. An inverted index holds, for the trigrams that
any rule asks for, the documents with them; a rule's candidates are the documents in all postings of
one of its alternatives, and only they are searched with the expression. A rule without mandatory
trigrams searches every document. Everything runs as Spark expressions."""

from __future__ import annotations

from re import _constants as token
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import materialize


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", "AKIA[A-Z0-9]+", 0, 18),
    # runs of 16 and more: the same matches as any run with the shorter ones dropped, found faster
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)
MOST_ALTERNATIVES = 32
_BREAK = "\0"  # stands for text that the expression leaves open


def _literals(parsed) -> list[str]:
    """Alternative texts that a match contains, in lower case, with _BREAK where anything may stand."""
    texts = [""]
    for op, arg in parsed:
        if op is token.LITERAL:
            own = [chr(arg).lower()]
        elif op is token.IN and len(arg) <= 8 and all(o is token.LITERAL for o, _ in arg):
            own = [chr(c).lower() for _, c in arg]
        elif op is token.SUBPATTERN:
            own = _literals(arg[-1])
        elif op is token.BRANCH:
            own = [t for branch in arg[1] for t in _literals(branch)]
        elif op is token.MAX_REPEAT and arg[:2] == (0, 1):
            own = ["", *_literals(arg[2])]
        elif op is token.MAX_REPEAT and arg[0] >= 1:
            own = [t + _BREAK for t in _literals(arg[2])]
        else:
            own = [_BREAK]
        if len(texts) * len(own) > MOST_ALTERNATIVES:
            own = [_BREAK]
        texts = [a + b for a in texts for b in own]
    return texts


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, of which a document with a match has all trigrams of one, in lower case. Empty if
    some match has no trigram that must occur."""
    found = {frozenset(part[i:i + 3] for part in text.split(_BREAK) for i in range(len(part) - 2))
             for text in _literals(regex.parse(pattern))}
    if frozenset() in found:
        return []
    return sorted((a for a in found if not any(b < a for b in found)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str], *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Postings: a row (``trigram`` as its place in ``trigrams``, ``id``) for each document whose text,
    in lower case, has the trigram."""
    low = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col)).alias("low"))
    has = [F.when(F.contains("low", F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams)]
    return low.select("id", F.explode(F.array_compact(F.array(*has))).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], *, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``id`` and ``rules``, the places in ``rules`` of those whose trigram query the document meets."""
    wanted = [(r, a) for r, rule in enumerate(rules) for a in trigram_query(rule.pattern)]
    trigrams = sorted({t for _, a in wanted for t in a})
    users = F.array(*[F.array(*[F.lit(k) for k, (_, a) in enumerate(wanted) if t in a]) for t in trigrams])
    sizes, owners = (F.array(*map(F.lit, x)) for x in ([len(a) for _, a in wanted], [r for r, _ in wanted]))
    return (trigram_index(docs, trigrams, id_col=id_col, text_col=text_col).distinct()
            .select("id", F.explode(F.get(users, F.col("trigram"))).alias("alternative"))
            .groupBy("id", "alternative").agg(F.count("*").alias("n"))
            .where(F.col("n") == F.get(sizes, F.col("alternative")))
            .groupBy("id").agg(F.collect_set(F.get(owners, F.col("alternative"))).alias("rules")))


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """(``first``, ``kind``, ``last``) of the rule's matches, from the lengths of the matches and of the
    texts between them.

    Adding to an array copies it. The lengths are therefore summed in blocks, about as many as a block has
    matches, first from block to block and then within each."""
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    checked = whole if not rule.group else F.transform(
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    span = lambda a, b: F.struct(a.alias("first"), F.lit(number).alias("kind"), b.alias("last"))
    none = F.array().cast("array<struct<first:int,kind:int,last:int>>")
    step = lambda s, m: F.struct(
        (s["at"] + m["gap"] + m["whole"]).alias("at"),
        F.when(m["checked"] >= rule.least, F.concat(s["found"], F.array(span(
            s["at"] + m["gap"], s["at"] + m["gap"] + m["whole"])))).otherwise(s["found"]).alias("found"))
    within = lambda block: F.aggregate(block["matches"], F.struct(block["at"].alias("at"), none.alias("found")),
                                       step, lambda s: s["found"])
    length = lambda matches: F.aggregate(matches, F.lit(0), lambda n, m: n + m["gap"] + m["whole"])
    size = F.ceil(F.sqrt(F.size(whole))).cast("int")
    matches = F.arrays_zip(F.slice(between, F.lit(1), F.size(whole)).alias("gap"), whole.alias("whole"),
                           checked.alias("checked"))
    # an array of one element gives its value a name, so that the expressions are evaluated once
    blocks = F.transform(F.array(F.struct(matches.alias("all"), size.alias("size"))), lambda m: F.transform(
        F.sequence(F.lit(1), F.size(m["all"]), m["size"]), lambda i: F.slice(m["all"], i, m["size"])))[0]
    starts = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<at:int,matches:array<struct<gap:int,whole:int,checked:int>>>>").alias("blocks")),
        lambda s, b: F.struct((s["at"] + length(b)).alias("at"), F.concat(s["blocks"], F.array(
            F.struct(s["at"].alias("at"), b.alias("matches")))).alias("blocks")), lambda s: s["blocks"])
    return F.when(F.rlike(text, F.lit(rule.pattern)), F.flatten(F.transform(starts, within))).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``spans``, an array of (``first``, ``kind`` as the
    rule's place, ``last``) sorted by start, then kind.

    Positions count code points, ``last`` is the one after the span. A rule's matches are leftmost and
    do not overlap; those too short are dropped and not tried again. Null and empty texts have no
    spans. Rows equal in id, null ids included, are searched by the rules that any of them may match."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    full = [i for i, rule in enumerate(rules) if not trigram_query(rule.pattern)]
    indexed = [i for i in range(len(rules)) if i not in full]
    if indexed:
        # written first, so that Spark knows its size and does not shuffle the texts if it is small
        met = materialize(candidates(docs, rules, id_col="id", text_col="text"), "secret-candidates")
        met = met.withColumnRenamed("id", "met_id")
        docs = docs.join(met, F.col("id").eqNullSafe(F.col("met_id")), "left")
    none = F.array().cast("array<struct<first:int,kind:int,last:int>>")
    parts = [_spans(F.col("text"), i, rules[i]) for i in full] + [
        F.when(F.array_contains("rules", i), _spans(F.col("text"), i, rules[i])).otherwise(none) for i in indexed]
    return docs.select(F.col("id").alias(id_col), F.sort_array(F.concat(none, *parts)).alias("spans"))
