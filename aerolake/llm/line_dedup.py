"""Repeated and nearly repeated lines removed by an exact set-similarity join.

A line's tokens are its five-word shingles. Equal lines are grouped first. The tokens of
each remaining line are ordered by rarity; two lines can only be similar if they share one of the first
few (the prefix), have a similar number of tokens, enough tokens left after the shared one, and token
bitmaps that differ in few bits. The Jaccard similarity of the pairs that remain is computed in full, and
the later line is removed.
Everything runs as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
RARITY_BUCKETS = 1 << 16  # tokens are counted by bucket, so that the counts stay small
BITS = ("bits0", "bits1", "bits2", "bits3")
BROADCAST_KEYS = 1_000_000  # up to so many 8-byte keys are sent to every task, more are shuffled
LEADING, LEADERS = 4, 16  # first tokens whose earliest lines, up to so many, a line is compared with first
PLACE = "struct(id, text_key, pos)"  # the order of lines


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_key``, ``pos``, ``line`` and two hashes of every line that is not blank."""
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"))
            .withColumn("line", F.trim("line")).where("line <> ''")
            .select("*", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))


def _words() -> Column:
    """Hashes of the line's words."""
    return F.transform(F.array_remove(F.split("line", " "), ""), lambda w: F.xxhash64(w))


def _tokens(words: str = "words", step: int = 1) -> Column:
    """The hashes of the shingles that start at every ``step``-th word; a shorter line is one token."""
    last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last, F.lit(step)),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE)]))


def _bitmap() -> list[Column]:
    """Four longs in which each token of ``t`` flips a bit: tokens that two lines share cancel out."""
    return [F.expr(f"aggregate(t, 0L, (bits, x) -> bits ^ if((x >> 6) & 3 = {i}, "
                   "shiftleft(1L, int(x & 63)), 0L))").alias(name) for i, name in enumerate(BITS)]


def _common_buckets(lines: DataFrame) -> list[int]:
    """Buckets with over four times the mean number of tokens: a quarter of all buckets at most.

    Shingles are counted end to end, so that every word of the corpus is counted once."""
    counts = (lines.select(F.explode(_tokens(step=SHINGLE)).alias("t"))
              .groupBy(F.col("t").bitwiseAND(RARITY_BUCKETS - 1).alias("bucket")).agg(F.count("*").alias("n")))
    counts = materialize(counts, "line-token-counts")
    mean = (counts.agg(F.sum("n").alias("n")).first()["n"] or 0) / RARITY_BUCKETS
    return [r["bucket"] for r in counts.where(F.col("n") > max(4 * mean, 16)).collect()]


def _need(n: str | Column) -> Column:
    """The fewest tokens that a line of ``n`` tokens shares with a similar one."""
    return F.ceil(F.lit(SIMILARITY) * n - 1e-9)


def _prefixes(lines: DataFrame) -> DataFrame:
    """``h1``, ``first``, ``n`` and ``t``, the rarest tokens, of each different line."""
    words = lines.withColumn("words", _words())
    common = _common_buckets(words)
    top = 1 << 62
    tokens = F.array_distinct(_tokens())
    if common:
        tokens = F.transform(tokens, lambda t: t.bitwiseAND(top - 1) + F.when(
            t.bitwiseAND(RARITY_BUCKETS - 1).isin(common), F.lit(top)).otherwise(F.lit(0)))
    return (words.select("h1", "h2", F.expr(PLACE).alias("first"), F.sort_array(tokens).alias("t"))
            .select("h1", "h2", "first", F.size("t").alias("n"), F.slice(
                "t", F.lit(1), (F.size("t") - _need(F.size("t")) + 1).cast("int")).alias("t"))
            .groupBy("h1", "h2").agg(F.min("first").alias("first"), F.first("n").alias("n"), F.first("t").alias("t"))
            .drop("h2"))


def _few(keys: DataFrame) -> DataFrame:
    """``keys``, sent to every task if there are few of them."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def _may_match(a: str, b: str) -> Column:
    """Whether the sizes and bitmaps of two lines allow them to be similar."""
    n = [F.col(f"{side}.n") for side in (a, b)]
    # each bit that differs stands for at least one token that only one of the lines has
    differ = sum(F.bit_count(F.col(f"{a}.{k}").bitwiseXOR(F.col(f"{b}.{k}"))) for k in BITS)
    return ((n[0] >= n[1] * SIMILARITY - 1e-9) & (n[1] >= n[0] * SIMILARITY - 1e-9)
            & (differ <= (n[0] + n[1]) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-9))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``h1``, ``h2`` of the later lines ``b`` of the ``pairs`` whose token sets are similar."""
    pairs = materialize(pairs, "line-pairs")
    paired = materialize(pairs.select(F.explode(F.array("a", "b")).alias("h1")).distinct(), "line-paired")
    sets = sets.select("h1", "h2", "t").join(_few(paired), "h1")
    both = F.size(F.array_intersect("t_a", "t_b"))
    return (pairs.join(sets.select(F.col("h1").alias("a"), F.col("t").alias("t_a")), "a")
            .join(sets.select(F.col("h1").alias("b"), "h2", F.col("t").alias("t_b")), "b")
            .where(both >= SIMILARITY * (F.size("t_a") + F.size("t_b") - both) - 1e-9)
            .select(F.col("b").alias("h1"), "h2").distinct())


def _led_pairs(met: DataFrame) -> DataFrame:
    """Each line with some of the earliest lines that have one of its first tokens in common."""
    met = met.where(F.col("place") < LEADING)
    leaders = (met.groupBy("token", F.pmod("h1", F.lit(LEADERS)).alias("part"))
               .agg(F.min(F.struct("first", "h1", "n", *BITS)).alias("lead")))
    return (met.alias("b").join(leaders, "token").where(F.col("lead.first") < F.col("b.first"))
            .where(_may_match("lead", "b")).select(F.col("lead.h1").alias("a"), F.col("b.h1").alias("b")).distinct())


def similar_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``h1``, ``h2`` of the lines that are similar to a line that first occurs earlier.

    Each line is first compared with a few early lines that share one of its first tokens. Only the lines
    that this does not settle are joined to all earlier ones: a group of lines that are similar
    to each other gives few pairs for each line, however large it is."""
    lines = _lines(docs, id_col, text_col)
    prefixes = materialize(_prefixes(lines), "line-prefixes")
    shared = prefixes.select(F.explode("t").alias("token")).groupBy("token").count().where("count > 1")
    shared = materialize(shared.select("token"), "line-shared-tokens")
    met = materialize(prefixes.select("h1", "first", "n", F.posexplode("t").alias("place", "token"))
                      .join(_few(shared), "token"), "line-tokens")
    wanted = materialize(met.select("h1").distinct(), "line-candidates")
    sets = lines.join(_few(wanted), "h1").groupBy("h1", "h2").agg(F.first("line").alias("line"))
    sets = sets.withColumn("words", _words()).select("h1", "h2", F.array_distinct(_tokens()).alias("t"))
    sets = materialize(sets.select("*", *_bitmap()), "line-sets")
    met = materialize(met.join(sets.select("h1", *BITS), "h1"), "line-bitmaps")

    settled = materialize(_similar(_led_pairs(met), sets), "line-settled")
    a, b = met.alias("a"), met.join(settled, "h1", "left_anti").alias("b")
    # the first token that two similar lines share leaves enough tokens after it in both
    rest = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    least = (F.col("a.n") + F.col("b.n")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9
    pairs = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.first") < F.col("b.first"))
                    & (rest >= least) & _may_match("a", "b"))
             .select(F.col("a.h1").alias("a"), F.col("b.h1").alias("b")).distinct())
    return settled.union(_similar(pairs, sets))


def repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_key`` (a hash of the text) and ``removed``, the positions from 0 of the lines to
    remove, for each document that has any.

    Lines are in order of document id, then position. A line goes if an earlier one is equal but
    for outer blanks, or if it first occurs after a line whose shingles have a Jaccard similarity of 0.8
    or more; a line of fewer words than a shingle is a single token. Blank lines stay. Rows equal in id and text are one document."""
    lines = _lines(docs, id_col, text_col).drop("line")
    again = (lines.groupBy("h1", "h2").agg(F.min(F.expr(PLACE)).alias("first"), F.max(F.expr(PLACE)).alias("last"))
             .where("first < last").select("h1", "h2", "first"))
    similar = similar_lines(docs, id_col=id_col, text_col=text_col)
    marks = (again.withColumn("all", F.lit(False))
             .unionByName(similar.withColumn("all", F.lit(True)), allowMissingColumns=True)
             .groupBy("h1", "h2").agg(F.max("all").alias("all"), F.min("first").alias("first")))
    marks = materialize(marks, "line-marks")
    return (lines.join(marks, ["h1", "h2"]).where(F.col("all") | (F.expr(PLACE) > F.col("first")))
            .groupBy("id", "text_key").agg(F.collect_set("pos").alias("removed")))


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` names; a text may become empty. Null texts
    stay null, and all other columns stay as they are."""
    removed = materialize(repeated_lines(docs, id_col=id_col, text_col=text_col), "repeated-lines").select(
        F.col("id").alias("line_id"), F.col("text_key").alias("line_key"), F.col("removed").alias("line_removed"))
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("line_removed"))
    kept = F.transform(F.array(F.split(F.col(text_col), "\n")), lambda lines: F.array_join(
        F.transform(left(lines), lambda i: F.get(lines, i)), "\n"))[0]
    return (docs.join(removed, F.col(id_col).eqNullSafe(F.col("line_id"))
                      & (F.xxhash64(text_col) == F.col("line_key")), "left")
            .withColumn(text_col, F.when(F.col("line_removed").isNull(), F.col(text_col)).otherwise(kept))
            .select(*docs.columns))
