"""Tables in which single days are replaced while the others stay as they are.

A change writes its days to a new folder and then appends one row for each of them to the list of versions.
That last write makes them current, all at once: what an interrupted change has written before is
never read. A day can so lose all its rows, and a change can be repeated. One writer at a time; folders of
earlier versions may be deleted once no reader needs them.

Rows carry their day as text in the column ``day``."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import functions as AF
from aerolake.operators.refine import keep_first

UNTIMED = "none"
_VERSIONS = T.StructType([T.StructField("version", T.StringType()), T.StructField("day", T.StringType()),
                          T.StructField("rows", T.LongType())])


def day_of(ts: Column | str) -> Column:
    """The ``day`` of a time; rows without one have a day of their own."""
    return F.coalesce(AF.event_date(ts), F.lit(UNTIMED))


def _versions(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(_VERSIONS).parquet(f"{table}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _VERSIONS)


def read_days(spark: SparkSession, table: str, schema: T.StructType, days: DataFrame | None = None) -> DataFrame:
    """The current rows of the table, or of ``days`` (column ``day``) alone, with their ``day``.

    Only the current folder of each wanted day is scanned."""
    found = _versions(spark, table)
    fields = [f for f in schema.fields if f.name not in ("day", "version")]
    if found.isEmpty():
        return spark.createDataFrame([], T.StructType([*fields, _VERSIONS["day"]]))
    current = found.groupBy("day").agg(F.max(F.struct("version", "rows")).alias("now")).select(
        "day", "now.version", "now.rows").where("rows > 0")
    if days is not None:
        current = current.join(days, "day", "left_semi")
    data = (spark.read.schema(T.StructType([*fields, _VERSIONS["version"], _VERSIONS["day"]]))
            .option("basePath", f"{table}/data").parquet(f"{table}/data"))
    return data.join(F.broadcast(current.drop("rows")), ["version", "day"]).select(*[f.name for f in fields], "day")


def replace_days(rows: DataFrame, table: str, days: DataFrame) -> None:
    """Make ``rows`` the whole content of ``days``, which names every day that ``rows`` has."""
    spark = rows.sparkSession
    last = _versions(spark, table).agg(F.max("version").alias("v")).first()["v"]
    version = f"{int(last.split('-')[0]) + 1 if last else 1:012d}-{uuid.uuid4().hex[:12]}"
    path = f"{table}/data/version={version}"
    rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    written = spark.read.schema(T.StructType([_VERSIONS["day"]])).option("basePath", path).parquet(path)
    size = written.groupBy("day").agg(F.count("*").alias("rows"))
    (days.select("day").distinct().join(size, "day", "left")
     .select(F.lit(version).alias("version"), "day", F.coalesce("rows", F.lit(0)).alias("rows"))
     .coalesce(1).write.mode("append").parquet(f"{table}/versions"))


def merge_first(new: DataFrame, table: str, keys: list[str], order: list[Column]) -> None:
    """Add ``new`` rows and keep one for each key, the smallest by ``order``, then by the other columns.

    A key must fix its day. The result is the same however rows are dealt over calls, and adding rows
    again changes nothing. Only the days of new rows are read, and only days that change are replaced."""
    spark = new.sparkSession
    new = new.persist()
    old = read_days(spark, table, new.schema, new.select("day").distinct())
    both = new.withColumn("is_new", F.lit(True)).unionByName(old.withColumn("is_new", F.lit(False)))
    best = keep_first(both, keys, order, both.columns).persist()  # of equal rows the old one, as false < true
    changed = best.where("is_new").select("day").distinct()
    if not changed.isEmpty():
        replace_days(best.join(changed, "day", "left_semi").drop("is_new"), table, changed)
    best.unpersist()
    new.unpersist()
