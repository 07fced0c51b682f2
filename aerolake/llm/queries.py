"""The operators applied to the tables of a folder: each function takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (alignment, exact_dedup, hyperminhash, line_dedup, mixing, neighbours, packing,
                          personal_data, phrases, secrets, simhash, token_counts, toxicity)
from aerolake.session import materialize


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, told by the checksum of the id: never used to learn labels."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").where(~is_held_out())
    model = toxicity.fit_toxicity(docs, labels)
    return (toxicity.score_toxicity(docs, model, score_col="score")
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of those with the same text, the newest (largest) id."""
    return exact_dedup.exact_duplicates(_table(spark, source_dir, "documents"), keep_largest=True)


def context_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens within, and left by, every context limit over all documents."""
    docs = _table(spark, source_dir, "documents")
    return token_counts.context_totals(token_counts.length_histogram(docs))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies that it belongs to."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def _span_digests(found: DataFrame, names: tuple[str, ...], strict: int) -> DataFrame:
    """Counts of the first ``strict`` kinds, a digest of their spans, and all spans as text."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, names)), s["kind"]), s["first"], s["last"])), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{names[i]}") for i in range(strict)],
                        F.sha2(text(F.filter("spans", lambda s: s["kind"] < strict)), 256)
                        .alias("base_sha256"), text(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"))
    return _span_digests(found, tuple(r.kind for r in secrets.RULES), 3)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document."""
    found = personal_data.personal_data(_table(spark, source_dir, "documents"))
    return _span_digests(found, personal_data.KINDS, personal_data.STRICT)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat, or nearly repeat, an earlier one."""
    return line_dedup.remove_repeated_lines(_table(spark, source_dir, "documents").select("doc_id", "text"))


def mix_levels() -> dict[str, Column]:
    """The tree of a mix. Long texts are a domain of their own, so that a mix can favour them."""
    return {"domain": F.when(F.length("text") >= 8000, "long-form").otherwise("short-form"),
            "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of a training run as long as the corpus in which small sources weigh more."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    return mixing.mix_sources(docs, levels=mix_levels()).drop("text")


def language_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep company most."""
    return phrases.collocations(_table(spark, source_dir, "documents").select("lang", "text"))


def tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual those matches are."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    groups = materialize(alignment.token_groups(docs).withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return alignment.score_links(groups, alignment.link_counts(groups)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its component of documents that have most word pairs in common."""
    return hyperminhash.near_duplicates(_table(spark, source_dir, "documents").select("doc_id", "text"))
