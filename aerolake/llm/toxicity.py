"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled text: one from word segments that toxic text
uses far more often than ordinary text, one from the ordinary text's commonest words (which the
toxic dictionary holds as well, so that plain prose costs the same under either). Every document is
cut into short windows of whole words; a window that compresses better with the toxic dictionary
has a positive *saving*. The windows' savings are turned into a probability by a logistic
calibration on labelled documents that the dictionaries were not built from."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.logistic import fit_logistic
from aerolake.session import materialize

SEGMENT = 5            # characters of a segment, the blank before a word included
WINDOW_BYTES = 48      # windows end at the first word boundary after so many bytes
LONGEST_WINDOW = 512   # text without blanks is cut here
GAP = "  "             # two blanks before each word: a match of six bytes starts at a word's start
CHANCE = 0.05          # how likely any segment is to be taken for distinctive by chance
PADDING = GAP.encode() + b"." * 48  # ends the last word, and keeps zstandard from storing a short window uncompressed


class ToxicityModel(NamedTuple):
    """Both dictionaries and the calibration: intercept and weights of ``_features``."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _segments(word: str) -> set[str]:
    return {word[i:i + SEGMENT] for i in range(max(1, len(word) - SEGMENT + 1))}


def _words_by_context(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, how many distinct words come before it, for each label ``y``. Copies of a document
    count once this way. Words have the blank before them, and those shorter than a segment the one after."""
    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: set[tuple[int, str, str]] = set()
            for y, text in zip(frame["y"], frame["text"]):
                words = text.lower().split()
                found.update((y, a, f" {b}" if len(b) + 1 >= SEGMENT else f" {b} ")
                             for a, b in zip(["", *words], words))
            yield pd.DataFrame(list(found), columns=["y", "before", "word"])

    return (texts.select("y", "text").mapInPandas(pairs, "y int, before string, word string").distinct()
            .groupBy("y", "word").agg(F.count("*").alias("n")))


def _beyond_chance(n: float, expected: float) -> float:
    """Minus the logarithm of the odds that ``n`` or more occur by chance where ``expected`` do (Chernoff)."""
    return n * math.log(n / expected) - n + expected if n > expected else 0.0


def _distinctive_segments(words: DataFrame) -> list[str]:
    """Segments at least e**2 times as frequent in toxic text, most frequent first. Each explains
    words that no earlier one explains, more of them than chance is likely to give any segment.

    Only the segments that stand out, and the words with them, come to Spark's driver."""
    @F.pandas_udf("array<string>")
    def segments(column: pd.Series) -> pd.Series:
        return column.map(lambda word: sorted(_segments(word)))

    total = {r["y"]: r["n"] for r in words.groupBy("y").agg(F.sum("n").alias("n")).collect()}
    scale = max(1, total.get(1, 0)) / max(1, total.get(0, 0))
    parts = words.select("y", "word", "n", F.explode(segments("word")).alias("segment"))
    counts = lambda y: F.sum(F.when(F.col("y") == y, F.col("n")).otherwise(0))
    rate = materialize(parts.groupBy("segment").agg(counts(1).alias("bad"), counts(0).alias("plain"))
                       .where("bad > 0"), "toxic-segments")
    least = math.log(max(1, rate.count()) / CHANCE)
    expected = (F.col("plain") + .5) * scale
    chance = F.col("bad") * F.log(F.col("bad") / expected) - F.col("bad") + expected
    good = rate.where((F.log((F.col("bad") + .5) / expected) > 2) & (F.col("bad") > expected) & (chance > least))
    usual = {r["segment"]: r["expected"] for r in good.select("segment", expected.alias("expected")).collect()}
    left = {r["word"]: r["n"] for r in parts.where("y = 1").join(good.select("segment"), "segment")
            .select("word", "n").distinct().collect()}
    chosen = []
    while left:
        support: Counter = Counter()
        for word, n in left.items():
            for s in _segments(word) & usual.keys():
                support[s] += n
        support = Counter({s: n for s, n in support.items() if _beyond_chance(n, usual[s]) > least})
        if not support:
            break
        most = max(support.values())
        # of equally frequent segments, one that starts a word
        best = min((s for s, n in support.items() if n >= .9 * most),
                   key=lambda s: (not s.startswith(" "), -support[s], s))
        following: Counter = Counter()
        following.update(w[w.find(best) + SEGMENT:][:1] for w in left if best in w)
        letter, n = min(following.items(), key=lambda f: (-f[1], f[0]))
        chosen.append(best + letter if n >= .8 * following.total() else best)
        left = {w: n for w, n in left.items() if best not in w}
    return chosen


def _compressors(toxic: bytes, ordinary: bytes) -> list[zstandard.ZstdCompressor]:
    how = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=13, chain_log=13, search_log=5, min_match=6,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_checksum=False,
        write_dict_id=False)
    return [zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=how) for d in (ordinary, toxic)]


def _windows(text: str) -> Iterator[bytes]:
    gap = GAP.encode()
    data = (GAP + GAP.join(text.lower().split())).encode("utf-8", "replace")
    at = 0
    while at < len(data):
        end = data.find(gap, at + WINDOW_BYTES, at + LONGEST_WINDOW)
        if end < 0:
            end = min(len(data), at + LONGEST_WINDOW)
        yield data[at:end] + PADDING
        at = end


def _features(texts: Iterable[str | None], toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per text: the largest saving in bytes (0 to 8), the logarithm of the number of windows that
    save 3 bytes or more, and their share of all windows."""
    plain, loaded = _compressors(toxic, ordinary)
    rows = []
    for text in texts:
        savings = [len(plain.compress(w)) - len(loaded.compress(w)) for w in _windows(text or "")]
        hits = sum(s >= 3 for s in savings)
        rows.append((min(8, max([0, *savings])), math.log1p(hits), hits / max(1, len(savings))))
    return np.array(rows, dtype=float).reshape(-1, 3)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic", sample_per_class: int = 3000) -> ToxicityModel:
    """Learn from the whole texts of the labelled documents.

    At most ``sample_per_class`` documents of either label are used, the first by hash of their id. Their
    texts stay with Spark's executors. Two thirds build the dictionaries, one third the calibration, weighted
    to the labels' true proportions. Rows without a 0/1 label or an id are not used. Without any toxic or any
    ordinary text, every document scores the share of toxic labels (0.5 without labels, rounded below)."""
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y"))
             .where("id is not null and y in (0, 1)").groupBy("id").agg(F.max("y").alias("y")))
    counts = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = known.where("y = 1").orderBy(order, "id").limit(sample_per_class).unionByName(
        known.where("y = 0").orderBy(order, "id").limit(sample_per_class))
    place = F.row_number().over(Window.partitionBy("y").orderBy(order, "id"))  # among sample_per_class rows
    chosen = chosen.withColumn("held", place % 3 == 1)
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "id"))  # 2 * sample_per_class short rows at most
    texts = materialize(texts.select("y", "held", "text"), "labelled-texts")
    words = materialize(_words_by_context(texts.where(~F.col("held"))), "labelled-words")
    segments = _distinctive_segments(words)
    usual = [r["word"] for r in words.where("y = 0").orderBy(F.desc("n"), "word").limit(20).collect()]
    common = "".join(w.rstrip().replace(" ", GAP) for w in usual[::-1])
    ordinary = (common or GAP).encode("utf-8", "replace").ljust(8, b" ")
    toxic = "".join("\n" + s.replace(" ", GAP) for s in segments[::-1]).encode() + b"\n" + ordinary
    measure = F.pandas_udf(lambda column: pd.Series(list(_features(column, toxic, ordinary))), "array<double>")
    held = texts.where("held").select("y", measure("text").alias("features")).collect() if segments else []
    if len({r["y"] for r in held}) < 2:
        share = (counts.get(1, 0) + .5) / (sum(counts.values()) + 1.01)
        return ToxicityModel(toxic, ordinary, (math.log(share / (1 - share)), 0.0, 0.0, 0.0))
    held.sort()  # the fit adds up in this order
    y = np.array([r["y"] for r in held], dtype=float)
    weight = np.where(y == 1, counts[1] / y.sum(), counts[0] / (1 - y).sum())
    return ToxicityModel(toxic, ordinary, fit_logistic(
        np.array([r["features"] for r in held]), y, weight * len(y) / weight.sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text",
                   score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score_col``: the probability, 0 to 1, that a text is toxic.

    Whole texts are scored. A null text scores as an empty one, which has no windows and gets the
    calibration's base rate. Equal texts get equal scores. A column already named ``score_col`` is
    replaced."""
    toxic, ordinary, weights = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        z = weights[0] + _features(texts, toxic, ordinary) @ np.array(weights[1:])
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return docs.withColumn(score_col, score(F.col(text_col)))
