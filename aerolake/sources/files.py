"""Readers and writers for the raw, refined and curated zones.

Every reader takes a fixed schema: inference costs an extra pass over the data and turns
partition values such as ``cycle_hour=06`` into integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas as S

# One flat JSON object: strings may hold braces, '}{' and escaped quotes.
_FLAT_OBJECT = r'\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}'


def read_json_records(spark: SparkSession, path: str, schema: T.StructType = S.READING_RECORD,
                      glob: str = "*.gz") -> DataFrame:
    """Read landed gzip files of flat JSON records, written back to back or separated by
    whitespace, under date folders (``yyyy/MM/dd``). Files not matching ``glob`` are skipped.

    Each file is read whole by one task (gzip is not splittable anyway) and split into objects with
    a pattern that respects JSON strings, so ``}{`` inside a value never breaks a record."""
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(path, wholetext=True))
    objects = files.select(F.explode(F.regexp_extract_all("value", F.lit(_FLAT_OBJECT), 0)).alias("obj"))
    return objects.select(F.from_json("obj", schema, {"mode": "PERMISSIVE"}).alias("r")).select("r.*")


def read_forecast_json(spark: SparkSession, path: str) -> DataFrame:
    """Read decoded forecast JSON lines stored under ``cycle_date=/cycle_hour=`` folders.

    The fixed schema keeps both partition values as text, so ``cycle_hour`` stays ``'06'``."""
    return spark.read.schema(S.RAW_FORECAST).option("basePath", path).json(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, discovering partition folders."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", path).parquet(path)


def read_archive_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the historical archive: gzip CSV with a header, double quotes escaped by doubling,
    UTF-8, as nine text columns. Empty fields stay empty text; nothing is inferred."""
    return (spark.read.schema(S.ARCHIVE_CSV)
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("multiLine", "true").option("encoding", "UTF-8")
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE").option("recursiveFileLookup", "true")
            .csv(path))


def read_evolved(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read per-cycle Parquet files whose variable columns grow or shrink between cycles.

    ``schema`` is the union of every file's columns plus the partition columns; columns a file lacks
    read as null. Schema merging is switched on for readers that inspect file footers."""
    return spark.read.option("mergeSchema", "true").schema(schema).option("basePath", path).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, by: list[str], dynamic: bool = False,
                      max_records_per_file: int | None = None) -> None:
    """Replace a partitioned Parquet table, or with ``dynamic`` only the partitions present in ``df``.

    Rows are rebalanced on the partition columns first, so each partition is written by few tasks
    (few files) while adaptive execution still splits an oversized partition."""
    writer = df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)


def write_forecast_json(df: DataFrame, path: str) -> None:
    """Write decoded forecast rows as JSON lines per cycle; a rerun replaces only its cycles."""
    (df.hint("rebalance", "cycle_date", "cycle_hour").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("cycle_date", "cycle_hour").json(path))


def write_archive_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Copy the archive to Snappy Parquet, optionally partitioned (for example by year and month)."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").option(
            "compression", "snappy").partitionBy(*partition_by)
    writer.parquet(path)


def compact_table(spark: SparkSession, src: str, dst: str, by: list[str], schema: T.StructType | None = None,
                  max_records_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite a small-file partitioned table into few larger files per partition in a new folder.

    ``dst`` must differ from ``src``: a table is never overwritten while it is being read."""
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction writes to a new folder, never over the folder being read")
    df = read_table(spark, src, schema)
    write_partitioned(df, dst, by, max_records_per_file=max_records_per_file)
    return read_table(spark, dst, schema)


def compact_partitions(spark: SparkSession, path: str, by: list[str], staging: str, schema: T.StructType | None = None,
                       file_bytes: int = 128 << 20) -> int:
    """Rewrite only those partitions of a table that have more files than ``file_bytes`` calls for.

    The sizes come from the files' own metadata, without reading a column. The new files are written to the
    new folder ``staging`` first and then replace their partitions. Returns the number of partitions."""
    table = read_table(spark, path, schema)
    sizes = table.select(*by, "_metadata.file_path", "_metadata.file_size").distinct()
    wanted = F.greatest(F.ceil(F.sum("file_size") / file_bytes), F.lit(1)).alias("wanted")
    crowded = sizes.groupBy(*by).agg(F.count("*").alias("files"), wanted).where("files > wanted").drop("files").persist()
    count = crowded.count()
    if count:
        named = crowded.select(*[F.col(c).alias(f"crowded_{c}") for c in by], "wanted")
        same = [F.col(c).eqNullSafe(F.col(f"crowded_{c}")) for c in by]
        rows = table.join(F.broadcast(named), same).select(*table.columns, "wanted")
        number = F.pmod(F.xxhash64(*[c for c in table.columns if c not in by]), "wanted")
        rows.withColumn("new_file", number).repartition(*by, "new_file").drop("wanted", "new_file").write.partitionBy(*by).parquet(staging)
        staged = read_table(spark, staging, table.schema)
        (staged.withColumn("new_file", F.col("_metadata.file_path")).repartition(*by, "new_file").drop("new_file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))
    crowded.unpersist()
    return count
