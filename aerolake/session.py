"""Session settings the jobs rely on, and where they put the tables they write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aerolake.schemas import SOURCE_SCHEMAS


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: every time in the data model is a UTC instant."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their zone tables, stream checkpoints and lineage cuts below it, so the folder must
    be visible to every executor. Only a local session without the setting gets a fresh folder of
    its own, which then also becomes the checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="aerolake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the shared checkpoint location and
    continue from the written copy.

    Used where one intermediate result feeds several branches of a plan: Spark pushes different
    filters into each branch, which defeats exchange reuse and would recompute the input each time.
    Reading the written columns back lets every branch prune columns and push its own filters into
    the scan, and it cuts the lineage, so a lost executor never forces a recomputation from the raw
    inputs."""
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside hand Arrow functions at most ``rows`` rows at a time: for tables whose rows are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/aerolake/{name}-{uuid.uuid4().hex[:12]}"


def load_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as ``<source_dir>/<name>.parquet`` with its fixed schema."""
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
