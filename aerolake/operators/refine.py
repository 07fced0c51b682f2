"""Refinement of raw readings and raw forecast rows into the refined zone.

Deduplication is an aggregation (``min`` of a struct whose leading fields are the survivor
order), not a window. Rows are dealt out by key before it: Spark has to sort them for such an aggregation, and
would otherwise sort each part of the input files whole, however many rows it unpacks to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import constants as K
from aerolake import functions as AF
from aerolake import schemas as S

REFINED_COLUMNS = [f.name for f in S.REFINED_READINGS.fields]
FORECAST_COLUMNS = [f.name for f in S.REFINED_FORECAST.fields]


def select_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the wanted columns that are present, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def cast_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast columns to double; text that is not a number becomes null instead of failing."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in columns if c in df.columns})


def drop_incomplete(df: DataFrame, columns: list[str] = ("value", "latitude", "longitude")) -> DataFrame:
    """Drop rows with a null in any of ``columns``. NaN, negatives and null timestamps stay."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def drop_placeholders(df: DataFrame) -> DataFrame:
    """Drop decoder placeholder rows, and with them rows of a null variable."""
    return df.filter(F.col("variable") != F.lit(K.PLACEHOLDER_VARIABLE))


def standardize_units(df: DataFrame, parameter: str = K.PPM_PARAMETER, unit: str = K.PPM_UNIT,
                      factor: float = K.PPM_FACTOR, target_unit: str = K.POLLUTANT_UNIT) -> DataFrame:
    """Scale ``parameter`` values reported exactly in ``unit`` by ``factor`` and relabel their unit.

    Both columns are computed from the old unit in one projection."""
    hit = (F.col("parameter") == parameter) & (F.col("unit") == unit)
    hit = F.coalesce(hit, F.lit(False))
    return df.withColumns({
        "value": F.when(hit, F.col("value") * factor).otherwise(F.col("value")),
        "unit": F.when(hit, F.lit(target_unit)).otherwise(F.col("unit")),
    })


def keep_first(df: DataFrame, keys: list[str], order: list[Column], columns: list[str],
               tasks: int | None = None) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (then by every other column, so the choice is
    repeatable). The copies of a key meet in one task, which sorts its rows once. Spark chooses the number
    of ``tasks`` by the rows' compressed size unless it is given."""
    rest = [c for c in columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    # not by numbers with a fraction: Spark evens out their zeros when it groups and would deal the rows out again
    dealt = [k for k in keys if df.schema[k].dataType not in (T.DoubleType(), T.FloatType())]
    agg = (df.repartition(*([tasks] if tasks else []), *dealt) if dealt else df).groupBy(*keys).agg(F.min(packed).alias("_w"))
    return agg.select(*[F.col(k) if k in keys else F.col(f"_w.{k}").alias(k) for k in columns])


def _null_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def dedupe_readings(df: DataFrame, keys: list[str] = ("location", "parameter", "timestamp"),
                    order_by: list[Column] | None = None) -> DataFrame:
    """One reading per key; the survivor is the earliest to arrive, then the smallest value."""
    order = order_by if order_by is not None else [F.col("arrival_time"), *_null_last("value")]
    return keep_first(df, list(keys), order, df.columns)


def dedupe_forecast(df: DataFrame, keys: list[str] | None = None,
                    order_by: list[Column] | None = None) -> DataFrame:
    """One forecast row per cell, variable, cycle and valid time on unrounded coordinates; the
    survivor has the smallest value, nulls last and NaN above every number."""
    keys = keys or ["latitude", "longitude", "variable", "cycle_date", "cycle_hour", "forecast_time"]
    order = order_by if order_by is not None else _null_last("value")
    # grid rows compress so well that by their size far too many would go to one task
    return keep_first(df, keys, order, df.columns, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _type_readings(raw: DataFrame) -> DataFrame:
    typed = cast_numeric(raw, ["value", "latitude", "longitude"])
    return typed.withColumn("_ts", AF.parse_timestamp("timestamp"))


def _finish_readings(df: DataFrame, ts: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        AF.station_id("location", "country").alias("station_id"),
        "location", "parameter", "value", "unit", F.col(ts).alias("timestamp"),
        "latitude", "longitude", "country", "city", "source_name", *extra)


def refine_readings(raw: DataFrame, compat: bool = False, keep_text: bool = False,
                    keep_arrival: bool = False) -> DataFrame:
    """Raw reading records to the refined readings table.

    Default: type, convert pm25 ppm values, drop rows without value or coordinates, then keep one
    row per (location, parameter, parsed instant), so ``Z`` and ``+00:00`` spellings of one time
    are one reading. ``compat`` keeps the legacy order instead: deduplicate on the raw time
    text first, then type, convert and drop; a dropped survivor then removes its key. With
    ``keep_text`` the compat output also carries the raw time text as ``_ts_text``, which together
    with location and parameter identifies a row. ``keep_arrival`` adds the arrival time of each reading."""
    base = raw.select(*[c for c in S.RAW_READINGS.fieldNames() if c in raw.columns])
    if compat:
        first = dedupe_readings(base, keys=["location", "parameter", "timestamp"])
        typed = standardize_units(_type_readings(first))
        extra = ("_ts_text",) if keep_text else ()
        typed = typed.withColumn("_ts_text", F.col("timestamp"))
        return _finish_readings(drop_incomplete(typed), "_ts", extra)
    # value * factor is null exactly when value is: filtering first lets the scan skip null values.
    typed = standardize_units(_type_readings(drop_incomplete(base)))
    kept = typed
    kept = kept.drop("timestamp").withColumnRenamed("_ts", "timestamp")
    first = dedupe_readings(kept, keys=["location", "parameter", "timestamp"])
    return _finish_readings(first, "timestamp", ("arrival_time",) if keep_arrival else ())


def refine_forecast(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Raw forecast grid rows to the refined forecast.

    Drops placeholder and null variables, keeps one row per cell, variable, cycle and valid time
    (``compat``: the legacy key without the valid time, earliest valid time breaking value
    ties), then snaps coordinates to 2 places and wraps longitudes into (-180, 180]."""
    df = cast_numeric(select_existing(raw, S.RAW_FORECAST.fieldNames()), ["value", "latitude", "longitude"])
    df = drop_placeholders(df)
    if compat:
        df = dedupe_forecast(df, keys=["latitude", "longitude", "variable", "cycle_date", "cycle_hour"],
                             order_by=[*_null_last("value"), F.col("forecast_time")])
    else:
        df = dedupe_forecast(df)
    return df.select(
        "variable", "value", "forecast_time",
        AF.snap_coordinate("latitude").alias("grid_lat"),
        AF.wrap_longitude(AF.snap_coordinate("longitude")).alias("grid_lon"),
        "cycle_date", "cycle_hour")
