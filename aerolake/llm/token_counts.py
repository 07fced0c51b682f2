"""Token counts from an exact histogram of encoded lengths.

Documents are aggregated by their number of tokens. Running sums over the histogram then answer, for
every context limit, how many documents and tokens fit whole, how many tokens remain when longer
documents are truncated, and which quantile a length is, without touching the documents again."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.tokens import default_vocabulary, encoder
from aerolake.session import materialize

BLOCK = 512  # lengths summed together first, so that no window holds more lengths than this


def length_histogram(docs: DataFrame, *, text_col: str = "text",
                     vocabulary: str | None = None) -> DataFrame:
    """``length`` (tokens of the whole text) and ``documents`` with that length. Null texts count as
    empty, of length 0; every row counts, repeated ones too."""
    path = vocabulary or default_vocabulary()

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encode = encoder(path)
        return pd.Series([len(encode(t)) if t else 0 for t in texts], dtype="int64")

    return (docs.select(tokens(F.col(text_col)).alias("length"))
            .groupBy("length").agg(F.count("*").alias("documents")))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row for each length that occurs, taken as a context limit.

    ``documents`` has that length, ``longer_documents`` are cut by the limit, ``fraction_within`` is
    the share of documents that fit (the smallest limit with a share of q or more is quantile q),
    ``whole_tokens`` are in documents that fit, ``truncated_tokens`` remain when longer documents are
    cut to the limit and ``all_tokens`` is the corpus. Between two rows truncated totals are linear:
    see ``truncated_total``. An empty histogram gives no rows."""
    block = F.floor(F.col("length") / BLOCK)
    histogram = materialize(histogram, "token-lengths")  # small, and read twice
    h = histogram.withColumn("block", block).withColumn("tokens", F.col("length") * F.col("documents"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    # one row for each BLOCK of lengths: bounded by the longest document, not by their number
    blocks = (h.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d_later"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t_later"),
                      F.sum("d").over(every).alias("d_all"), F.sum("t").over(every).alias("t_all")))
    inside = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(
        Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(inside), F.lit(0)) + F.col("d_later")
    longer_tokens = F.coalesce(F.sum("tokens").over(inside), F.lit(0)) + F.col("t_later")
    return (h.join(blocks, "block")
            .withColumn("longer_documents", longer)
            .withColumn("whole_tokens", F.col("t_all") - longer_tokens)
            .select(F.col("length").alias("context_limit"), "documents", "longer_documents",
                    (1 - F.col("longer_documents") / F.col("d_all")).alias("fraction_within"),
                    "whole_tokens",
                    (F.col("whole_tokens") + F.col("longer_documents") * F.col("length"))
                    .alias("truncated_tokens"), F.col("t_all").alias("all_tokens")))


def truncated_total(totals: DataFrame, limit: int) -> DataFrame:
    """One row: ``tokens`` that remain when every document is cut to ``limit`` tokens."""
    below = totals.where(F.col("context_limit") <= limit).agg(
        F.max_by(F.col("truncated_tokens") + F.col("longer_documents")
                 * (F.lit(limit) - F.col("context_limit")), "context_limit").alias("below"))
    all_docs = totals.agg(F.sum("documents").alias("n"))  # every document is longer than the limit
    return below.crossJoin(all_docs).select(  # one row each
        F.coalesce("below", F.col("n") * limit, F.lit(0)).alias("tokens"))
