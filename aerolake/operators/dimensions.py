"""Station, calendar and pollutant dimensions, and the star join onto the fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import constants as K
from aerolake import functions as AF
from aerolake import schemas as S


def station_attributes(readings: DataFrame) -> list:
    """Aggregate expressions describing a station by its earliest reading (null times last, ties
    by parameter, then the remaining columns): usable inside any ``groupBy('station_id')``."""
    first = F.min(F.struct(
        F.col("timestamp").isNull().alias("_n"), F.col("timestamp").alias("_t"), F.col("parameter").alias("_p"),
        "location", "country", "city", "latitude", "longitude", "unit", "value", "source_name"))
    return [first.alias("_first")]


def _station_columns() -> list:
    return [
        F.col("_first.location").alias("name"), F.col("_first.country").alias("country"),
        F.col("_first.city").alias("city"), F.col("_first.latitude").alias("latitude"),
        F.col("_first.longitude").alias("longitude"), F.col("_first._p").alias("sensor_type"),
        AF.assign_region("_first.latitude", "_first.longitude").alias("region"),
    ]


def dim_station(readings: DataFrame) -> DataFrame:
    """One row per station described by its earliest refined reading, with its region.

    A grouped ``min`` over a struct is combined map-side, so a station holding a third of the
    rows costs one partial row per task."""
    agg = readings.groupBy("station_id").agg(*station_attributes(readings))
    return agg.select("station_id", *_station_columns())


def time_bounds(readings: DataFrame) -> DataFrame:
    """One row: earliest and latest non-null reading time (not collected to the driver)."""
    return readings.agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def dim_date(readings: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per UTC date from the earliest reading to one day after the latest.

    With no timed reading the calendar runs from 2020-01-01 to the day after ``as_of`` (today when
    not given). Day and month names are the full English names."""
    end_fallback = F.lit(as_of) if as_of is not None else F.current_date()
    b = time_bounds(readings).select(
        F.coalesce(F.to_date("first_ts"), F.lit(dt.date.fromisoformat(K.CALENDAR_FALLBACK_START))).alias("lo"),
        F.date_add(F.coalesce(F.to_date("last_ts"), end_fallback), 1).alias("hi"))
    days = b.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return days.select(
        F.date_format("full_date", "yyyy-MM-dd").alias("date_key"), "full_date",
        F.year("full_date").alias("year"), F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"), F.quarter("full_date").alias("quarter"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.date_format("full_date", "MMMM").alias("month_name"))


def dim_pollutant(spark: SparkSession) -> DataFrame:
    """The six pollutant rows with their safe thresholds."""
    rows = [(code, name, K.POLLUTANT_UNIT, thr, cat) for _, code, name, thr, cat in K.POLLUTANTS]
    return spark.createDataFrame(rows, S.DIM_POLLUTANT)


def star_join(fact: DataFrame, stations: DataFrame, dates: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Fact rows with station, calendar and pollutant attributes (left joins on unique keys, so
    rows are never added or lost). The pollutant table has six rows and is broadcast; station and
    calendar tables grow with the data and are left to the planner's size checks."""
    st = stations.select("station_id", F.col("name").alias("station_name"), "sensor_type")
    dd = dates.select(F.col("date_key").alias("event_date"), "year", "month", "day_of_week")
    po = pollutants.select(F.col("pollutant_code").alias("parameter"), F.col("name").alias("pollutant_name"),
                           "safe_threshold", "health_category")
    j = fact.join(st, "station_id", "left").join(dd, "event_date", "left").join(F.broadcast(po), "parameter", "left")
    return j.select("station_id", "parameter", "reading_timestamp", "actual_value", "forecast_value", "region",
                    "event_date", "station_name", "sensor_type", "year", "month", "day_of_week", "pollutant_name",
                    "safe_threshold", "health_category")
