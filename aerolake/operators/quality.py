"""Non-blocking data-quality checks: one aggregation pass per table, failing checks as rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import constants as K
from aerolake import functions as AF
from aerolake import schemas as S


log = logging.getLogger("aerolake")


def _report(table: str, agg: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Unpivot one aggregate row into (table_name, check_name, failed, total) rows."""
    parts = [F.struct(F.lit(name).alias("check_name"), F.col(failed).cast("bigint").alias("failed"),
                      F.col(total).cast("bigint").alias("total")) for name, failed, total in checks]
    return (agg.select(F.inline(F.array(*parts)))
            .select(F.lit(table).alias("table_name"), "check_name", "failed", "total"))


def null_checks(readings: DataFrame, ts: F.Column | None = None) -> DataFrame:
    """Reading checks in one pass: null value, null timestamp, a null coordinate, and pm25 values
    outside the valid range (NaN counts as above)."""
    low, high = K.PM25_RANGE
    t = F.col("timestamp") if ts is None else ts
    v = F.col("value")
    pm = F.col("parameter") == K.PPM_PARAMETER
    agg = readings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_value"),
        F.count_if(t.isNull()).alias("null_timestamp"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("null_coordinates"),
        F.count_if(pm).alias("pm25_rows"),
        F.count_if(pm & ((v < low) | (v > high) | F.isnan(v))).alias("pm25_out_of_range"))
    return _report("readings", agg, [("null_value", "null_value", "rows"),
                                     ("null_timestamp", "null_timestamp", "rows"),
                                     ("null_coordinates", "null_coordinates", "rows"),
                                     ("pm25_out_of_range", "pm25_out_of_range", "pm25_rows")])


def forecast_checks(forecast: DataFrame) -> DataFrame:
    """Forecast check: null value (NaN is a value)."""
    agg = forecast.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_value"))
    return _report("forecast", agg, [("null_value", "null_value", "rows")])


def _findings(tables: dict[str, Callable[[], DataFrame] | None]) -> list[tuple]:
    """The failing checks of all tables, in one job. They run here, since a damaged file only shows when it
    is read; the tables are then checked one by one to find out which it is."""
    missing = [(name, "read_failed", 1, None) for name, checks in tables.items() if checks is None]
    readable = {name: checks for name, checks in tables.items() if checks is not None}
    if not readable:
        return missing
    try:
        checked = reduce(DataFrame.unionByName, [checks() for checks in readable.values()])
        return missing + [tuple(r) for r in checked.filter("failed > 0").collect()]
    except (PySparkException, Py4JJavaError) as error:
        if len(readable) > 1:
            return missing + [row for name, checks in readable.items() for row in _findings({name: checks})]
        log.warning("cannot check %s: %s", *readable, error)
        return [*missing, (*readable, "read_failed", 1, None)]


def quality_report(readings: DataFrame | None, forecast: DataFrame | None, spark: SparkSession | None = None,
                   raw: bool = False) -> DataFrame:
    """The failing checks with counts; passing checks give no row. ``None`` for a table means it
    could not be read, which is itself a finding, as is a table whose files turn out to be damaged.
    ``raw`` checks landed rows, where the time is still text (null, empty or unparsable counts as null)."""
    spark = spark or (readings or forecast).sparkSession
    ts = AF.parse_timestamp("timestamp") if raw else None
    found = _findings({"readings": readings and (lambda: null_checks(readings, ts)),
                       "forecast": forecast and (lambda: forecast_checks(forecast))})
    return spark.createDataFrame(found, S.QUALITY_REPORT)


def _fingerprint(columns: list[str], names: list[str]) -> list[F.Column]:
    """Two independent hashes of ``columns``. Hashing skips nulls, so which columns are null is hashed too."""
    nulls = [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(seed), *nulls, *columns).alias(name) for seed, name in enumerate(names)]


def duplicate_counts(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, distinct keys (nulls equal), extra copies and exact copies of one table.

    One pass: distinct whole rows with their multiplicity (combined map-side), then distinct keys
    over those, then a one-row total, so the table is scanned once and copies of a hot key are
    collapsed before each shuffle. Rows and keys are told apart by 128 bits of hashes, which take far less
    memory than their texts."""
    rest = [c for c in df.columns if c not in keys]
    key = ["_k0", "_k1"]
    hashed = df.select(*_fingerprint(keys, key), *_fingerprint(rest, ["_r0", "_r1"]))
    whole = hashed.groupBy(*hashed.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(*key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
    tot = per_key.agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                      F.sum("_distinct_rows").alias("distinct_rows"))
    return tot.select(F.lit(table).alias("table_name"),
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                      F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                      (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("extra_copies"),
                      (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("distinct_rows"), F.lit(0)))
                      .cast("bigint").alias("exact_copies"))
