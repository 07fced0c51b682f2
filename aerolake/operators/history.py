"""Archive and live readings as one history, long-term exposure, and the error of delivered forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake import constants as K

MICRO_UNIT = "µg/m³"
KEYS = ["location", "parameter", "timestamp"]


def unified_history(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per location, parameter and time of the refined readings and the typed archive.

    A live reading wins over archive rows; among those the smallest value is kept, then the smallest unit,
    latitude and longitude. Archive rows that are shifted or lack a station, value or position
    are left out, as are live readings of -999. Concentrations are in ``ug/m3``."""
    ppm = (F.col("parameter") == "pm25") & (F.col("units") == "ppm")
    live = readings.where("value <> -999").select(*KEYS, "value", "unit", "latitude", "longitude",
                                                  F.lit(0).alias("archived"))
    old = (archive.where(~F.col("shifted")).dropna(subset=["location_id", "value", "latitude", "longitude"])
           .select(F.concat(F.lit("loc_"), F.col("location_id").cast("string")).alias("location"), "parameter",
                   F.col("datetime_utc").alias("timestamp"),
                   F.when(ppm, F.col("value") * 1000).otherwise(F.col("value")).alias("value"),
                   F.when(ppm, K.POLLUTANT_UNIT).otherwise(F.col("units")).alias("unit"),
                   "latitude", "longitude", F.lit(1).alias("archived")))
    both = live.unionByName(old).withColumn(
        "unit", F.when(F.col("unit") == MICRO_UNIT, K.POLLUTANT_UNIT).otherwise(F.col("unit")))
    first = F.min(F.struct("archived", "value", F.col("unit").isNull().alias("no_unit"), "unit", "latitude",
                           "longitude")).alias("r")
    return both.groupBy(*KEYS).agg(first).select(
        *KEYS, "r.value", "r.unit", "r.latitude", "r.longitude",
        F.when(F.col("r.archived") == 0, "live").otherwise("archive").alias("source"))


def chronic_exposure(history: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Per place, pollutant and UTC year: days with a level, their mean, the days above the safe
    threshold and the longest run of consecutive ones.

    A day's level is the mean of its values, so busy days weigh no more than others. It is rounded to
    twelve decimals for the comparison, so that the order of summing cannot lift a level over the threshold. The
    window sorts the days of one year at most."""
    safe = pollutants.select(F.col("pollutant_code").alias("parameter"), "safe_threshold")
    year = ["location", "parameter", "year"]
    days = (history.where((F.col("unit") == K.POLLUTANT_UNIT) & (F.col("value") >= 0) & ~F.isnan("value")
                          & F.col("timestamp").isNotNull())
            .groupBy("location", "parameter", F.to_date("timestamp").alias("day")).agg(F.avg("value").alias("level"))
            .join(safe, "parameter")
            .select("location", "parameter", F.year("day").alias("year"), "day", "level",
                    (F.round("level", 12) > F.col("safe_threshold")).alias("above")))
    # consecutive days less their row number give the same date
    place = F.row_number().over(Window.partitionBy(*year, "above").orderBy("day"))
    runs = (days.withColumn("run", F.date_sub("day", place)).groupBy(*year, "above", "run")
            .agg(F.count("*").alias("n"), F.sum("level").alias("levels")))
    above = F.when(F.col("above"), F.col("n")).otherwise(0)
    return runs.groupBy(*year).agg(
        F.sum("n").alias("days"), (F.sum("levels") / F.sum("n")).alias("mean_level"),
        F.sum(above).alias("days_above"), F.max(above).alias("longest_run"))


def _measured(value: str) -> Column:
    """Whether a value is a finite number and not the -999 sentinel."""
    return (F.abs(value) < float("inf")) & (F.col(value) != -999)


def forecast_error_by_lead(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Error of concentration forecasts against the readings of their hour, per pollutant and lead time.

    Of a forecast issued again, the delivery with the largest id counts. Forecasts and readings meet by
    clock hour, so that the join has equal keys even where a forecast's hour starts between two."""
    hour = F.expr("INTERVAL 1 HOUR")
    lead = F.floor((F.unix_micros("valid_time") - F.unix_micros("issued_at")) / 3_600_000_000).cast("int")
    latest = (forecasts.groupBy("location", "parameter", "issued_at", "valid_time")
              .agg(F.max_by("value", "forecast_id").alias("forecast"))
              .where(_measured("forecast") & (F.col("issued_at") <= F.col("valid_time")))
              .select("location", "parameter", "valid_time", "forecast", lead.alias("lead_hours"),
                      F.explode(F.array_distinct(F.array(
                          F.date_trunc("hour", "valid_time"),
                          F.date_trunc("hour", F.col("valid_time") + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND"))
                      ))).alias("hour")))
    actual = (readings.where(F.col("unit").isin(K.POLLUTANT_UNIT, MICRO_UNIT) & _measured("value"))
              .select(*KEYS, "value", F.date_trunc("hour", "timestamp").alias("hour")))
    error = F.col("forecast") - F.col("value")
    return (actual.join(latest, ["location", "parameter", "hour"])
            .where((F.col("timestamp") >= F.col("valid_time")) & (F.col("timestamp") < F.col("valid_time") + hour))
            .groupBy("parameter", "lead_hours")
            .agg(F.count("*").alias("pairs"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mean_abs_error"),
                 F.sqrt(F.avg(error * error)).alias("rmse")))
