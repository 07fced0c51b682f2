"""Personal data found by weak supervision.

Patterns propose spans. Labelers vote for or against each: its format, gazetteers (mail domains,
calling codes, card issuers, reserved addresses), cue words before it, and what it touches.
Expectation-maximisation over the counts of vote combinations estimates how reliable each labeler is
and how likely each combination is personal data; a logistic span classifier is trained on those
likelihoods. Spans of the four strict kinds always stay; the classifier decides on the loose ones."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.logistic import fit_logistic
from aerolake.session import materialize

#: Strict kinds first, in the order of the results.
KINDS = ("email", "ip", "card", "phone", "local_phone", "national_id")
STRICT = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: All number patterns lie within such a region.
_REGION = re.compile(r"[+0-9][ ().0-9+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])")
_NATIONAL_ID = re.compile(r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Gazetteers: common mail domain endings; calling codes; first digits of card issuers; address
#: ranges that no person has.
MAIL_ENDINGS = frozenset("com org net edu gov de fr es it uk nl eu info io co us ca ch at be".split())
CALLING_CODES = ("1", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44",
                 "45", "46", "47", "48", "49", "51", "52", "54", "55", "56", "57", "61", "62", "63",
                 "64", "65", "66", "7", "81", "82", "84", "86", "90", "91", "92", "98")
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
RESERVED_ADDRESSES = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

CUES_FOR = frozenset("phone tel telephone call mobile fax contact mail email e-mail card visa ssn "
                     "address telefon handy anruf téléphone courriel teléfono correo".split())
CUES_AGAINST = frozenset("version release isbn order ref invoice page figure section item model "
                         "commande seite página".split())
N_FEATURES = len(KINDS) + 4 + 4 + 3


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, at sign and dotted domain, each character read once or twice."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def find_candidates(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every strict span, and of loose ones that touch no strict one."""
    found = [(0, a, b) for a, b in _emails(text)]
    for region in _REGION.finditer(text):
        a, b = region.span()
        if b - a < 7:
            continue
        strict = []
        for m in _IP.finditer(text, a, b):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                strict.append((1, *m.span()))
        for m in _CARD.finditer(text, a, b):
            digits = re.sub("[ -]", "", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                strict.append((2, *m.span()))
        for m in _PHONE.finditer(text, a, b):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                strict.append((3, *m.span()))
        for kind, loose in ((4, _LOCAL_PHONE), (5, _NATIONAL_ID)):
            for m in loose.finditer(text, max(0, a - 1), b):
                if all(m.end() <= s or e <= m.start() for _, s, e in strict):
                    strict.append((kind, *m.span()))
        found += strict
    return sorted(found)


def _side(c: str) -> int:
    """0 for none or a blank, 1 a letter, 2 a digit, 3 anything else."""
    return 0 if not c or c.isspace() else 1 if c.isalpha() else 2 if c.isdigit() else 3


def describe(text: str, kind: int, start: int, end: int) -> tuple[list[int], list[int]]:
    """The labelers' votes (1 for, -1 against, 0 none) and the numbers of the features that hold."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    words = {w.strip(".,:;()\"'").lower() for w in text[max(0, start - 40):start].split()[-3:]}
    before, after = _side(text[start - 1:start]), _side(text[end:end + 1])
    if kind == 0:
        known = 1 if span.rsplit(".", 1)[1].lower() in MAIL_ENDINGS else -1
    elif kind == 1:
        known = -1 if span.startswith(RESERVED_ADDRESSES) else 0
    elif kind == 2:
        known = 1 if digits.startswith(CARD_ISSUERS) else -1
    else:
        known = 1 if kind == 3 and digits.startswith(CALLING_CODES) else 0
    votes = [1 if kind < STRICT else 0, known,
             1 if words & CUES_FOR else -1 if words & CUES_AGAINST else 0,
             -1 if before in (1, 2) or after in (1, 2) else 1 if not before else 0]
    variety = 0 if len(set(digits)) <= 2 else 1 if len(set(digits)) <= 5 else 2
    base = len(KINDS)
    return votes, [kind, base + before, base + 4 + after, base + 8 + variety]


def estimate_truth(votes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How likely each combination of votes is personal data, by expectation-maximisation.

    A labeler that votes is right with its own probability for either truth; the estimates start from
    the majority and carry one pseudo-count for each outcome."""
    truth = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(100):
        mass = np.stack([count * (1 - truth), count * truth])
        prior = (mass.sum(axis=1) + 1) / (count.sum() + 2)
        says = (votes > 0).astype(float)
        voted = (votes != 0).astype(float)
        rate = (mass @ says + np.array([[.5], [1.5]])) / (mass @ voted + 2)
        odds = np.log(prior[1] / prior[0]) + (
            says * np.log(rate[1] / rate[0]) + (voted - says) * np.log((1 - rate[1]) / (1 - rate[0]))).sum(axis=1)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - truth).max() < 1e-6:
            break
        truth = new
    return truth


def personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``spans``, an array of (``kind`` as a position in
    KINDS, ``first``, ``last``) sorted by kind and start. Positions count code points, ``last`` is the
    one after the span. Null and empty texts have no spans. Every document's whole text is read once."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("first", pa.int32()), ("last", pa.int32()),
                               ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                t = text.as_py() or ""
                rows.append([dict(zip(("kind", "first", "last", "votes", "features"),
                                      (*c, *describe(t, *c)))) for c in find_candidates(t)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["id", "found"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = materialize(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        find, f"id {id_type}, found array<struct<kind:int,first:int,last:int,votes:array<int>,"
              "features:array<int>>>"), "personal-data")
    # at most a row for each combination of votes and features, however many spans there are
    seen = (found.select(F.explode("found").alias("s")).groupBy("s.votes", "s.features")
            .agg(F.count("*").alias("n")).orderBy("votes", "features").collect())
    weights = (0.0,) * (N_FEATURES + 1)
    if seen:
        count = np.array([r["n"] for r in seen], dtype=float)
        truth = estimate_truth(np.array([r["votes"] for r in seen]), count)
        active = np.zeros((len(seen), N_FEATURES))
        for row, r in zip(active, seen):
            row[r["features"]] = 1
        weights = fit_logistic(active, truth, count)
    each = F.array(*map(F.lit, weights[1:]))

    def stays(span: Column) -> Column:
        score = F.aggregate(span["features"], F.lit(weights[0]), lambda z, i: z + F.get(each, i))
        return (span["kind"] < STRICT) | (score > 0)

    return found.select(F.col("id").alias(id_col), F.transform(
        F.filter("found", stays), lambda s: F.struct(s["kind"], s["first"], s["last"])).alias("spans"))
