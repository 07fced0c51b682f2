"""Exact duplicates found by sorting the texts themselves.

Spark samples splitters and range-partitions the normalised texts, sorts each partition (spilling to
disk where needed), and equal texts lie next to each other. Neighbours are compared in full. The
order is that of a text's beginning, then its digest, so that the splitters sampled on Spark's driver
stay small, then the identifier, so that a text with very many copies is spread over as many
partitions as it needs. Runs that touch a partition's edge are joined afterwards by their text, at
most two for each partition."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.session import materialize


@F.arrow_udf(T.StringType())
def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lower-case A to Z and nothing else; null becomes the empty text."""
    return pc.ascii_lower(pc.fill_null(texts, ""))


class _Run:
    """Equal texts in a row: the ids seen so far, the first being the one that stays."""

    def __init__(self, text: pa.Scalar, sha: pa.Scalar, number: int):
        self.text, self.sha, self.number, self.ids = text, sha, number, []

    def rows(self, schema: pa.Schema, edge: int | None) -> pa.RecordBatch:
        """``edge`` numbers the runs at the edges of partitions in the order of the sort."""
        ids = pa.concat_arrays(self.ids)
        n = len(ids)
        text = None if edge is None else self.text.as_py()
        first = pa.array([True] + [False] * (n - 1))
        return pa.RecordBatch.from_arrays([
            ids, pa.repeat(ids[0], n), pa.repeat(pa.scalar(n, pa.int64()), n), first,
            pa.repeat(self.sha, n),
            pa.repeat(pa.scalar(edge, pa.int64()), n),
            pa.array([text] + [None] * (n - 1), pa.string())], schema=schema)


def _runs(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    run = None
    done: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        if not len(ids):
            continue
        new = [0] if run is None or run.text != texts[0] else []
        new += [i + 1 for i in pc.indices_nonzero(
            pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1))).to_pylist()]
        if run is not None and (not new or new[0]):
            run.ids.append(ids.slice(0, new[0] if new else len(ids)))
        for at, end in zip(new, [*new[1:], len(ids)]):
            if run is not None:
                done.append(run.rows(schema, None if run.number else 2 * part))
                rows += done[-1].num_rows
            run = _Run(texts[at], batch.column(2)[at], 0 if run is None else run.number + 1)
            run.ids.append(ids.slice(at, end - at))
        if rows >= 10_000:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done, rows = [], 0
    if run is not None:
        done.append(run.rows(schema, 2 * part + (run.number > 0)))
        yield from pa.Table.from_batches(done).combine_chunks().to_batches()


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     keep_largest: bool = False) -> DataFrame:
    """One row for each row of ``docs``: its id, ``keep_id`` (the id that stays of the rows with the
    same text), ``group_size``, ``kept`` (true for exactly one row of a group) and ``text_sha256``.

    Texts are the same when they are identical once A to Z are lower-cased; a null text counts as
    empty. The smallest id stays, or the largest with ``keep_largest``; null ids only stay where a
    group has no other, and of rows equal in id and text one stays. Other columns are ignored."""
    order = F.desc_nulls_last("id") if keep_largest else F.asc_nulls_last("id")
    keys = ["begins", "sha", order]
    ordered = (docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
               .select("id", "text", F.unhex(F.sha2("text", 256)).alias("sha"),
                       F.substring("text", 1, 32).alias("begins"))
               .repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text", "sha"))
    id_type = docs.schema[id_col].dataType
    fields = [("id", id_type), ("keep_id", id_type), ("group_size", T.LongType()),
              ("first", T.BooleanType()), ("sha", T.BinaryType()), ("edge", T.LongType()),
              ("edge_text", T.StringType())]
    schema = T.StructType([T.StructField(n, t) for n, t in fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = next(batches, None)
        if head is None:
            return
        kinds = [head.schema.field(0).type] * 2 + [pa.int64(), pa.bool_(), pa.binary(), pa.int64(),
                                                   pa.string()]
        out = pa.schema([(n, k) for (n, _), k in zip(fields, kinds)])
        yield from _runs((b for part in ([head], batches) for b in part), out)

    runs = materialize(ordered.mapInArrow(find, schema), "exact-duplicates")
    edges = runs.where("edge_text is not null").select("edge", "edge_text", "keep_id", "group_size")
    whole = edges.groupBy("edge_text").agg(
        F.min_by("keep_id", "edge").alias("whole_keep"), F.min("edge").alias("owner"),
        F.sum("group_size").alias("whole_size"))
    joined = edges.select("edge", "edge_text").join(whole, "edge_text").drop("edge_text")
    here = F.col("owner").isNotNull()
    return (runs.drop("edge_text").join(F.broadcast(joined), "edge", "left")  # two rows a partition
            .select(F.col("id").alias(id_col),
                    F.when(here, F.col("whole_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("whole_size", "group_size").alias("group_size"),
                    (F.col("first") & (~here | (F.col("owner") == F.col("edge")))).alias("kept"),
                    F.lower(F.hex("sha")).alias("text_sha256")))
