"""Dashboard and planning aggregates over the refined readings, the fact table, the typed
archive, the raw feeds and the forecast grid. All are single grouped aggregations (combined
map-side) unless noted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake import constants as K
from aerolake import functions as AF
from aerolake.operators.dimensions import station_attributes


def _clean_mean(c: str) -> F.Column:
    v = F.col(c)
    return F.avg(F.when(~F.isnan(v), v))


# ---------------------------------------------------------------------------- archive panels
def _archive_kept(archive: DataFrame) -> DataFrame:
    return archive.filter(~F.col("shifted"))


def monthly_trend(archive: DataFrame) -> DataFrame:
    """Readings and mean value per UTC month and parameter of the typed archive (shifted and
    untimed rows left out; units as stored)."""
    a = _archive_kept(archive).filter(F.col("datetime_utc").isNotNull())
    return (a.groupBy(F.to_date(F.date_trunc("month", "datetime_utc")).alias("month"), "parameter")
            .agg(F.count(F.lit(1)).alias("readings"), _clean_mean("value").alias("mean_value")))


def coverage_table(archive: DataFrame) -> DataFrame:
    """Per archive station and parameter: rows, distinct UTC days, first and last time."""
    a = _archive_kept(archive).filter(F.col("datetime_utc").isNotNull() & F.col("location_id").isNotNull())
    return a.groupBy("location_id", "parameter").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.to_date("datetime_utc")).alias("days"),
        F.min("datetime_utc").alias("first_time"), F.max("datetime_utc").alias("last_time"))


def parameter_distribution(df: DataFrame) -> DataFrame:
    """Rows per parameter text (exact)."""
    return df.groupBy("parameter").agg(F.count(F.lit(1)).alias("rows"))


def archive_summary_approx(archive: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row over the typed archive: exact rows, parameters and time range; station and sensor
    counts by HyperLogLog++ (relative standard deviation ``rsd``)."""
    return archive.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("location_id", rsd).alias("stations"),
        F.approx_count_distinct("sensors_id", rsd).alias("sensors"),
        F.count_distinct("parameter").alias("parameters"),
        F.min("datetime_utc").alias("first_time"), F.max("datetime_utc").alias("last_time"))


def value_quantiles_approx(archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of non-null, non-NaN archive values per parameter and unit
    (shifted rows left out), with the exact count. ``accuracy`` bounds the rank error to n/accuracy."""
    v = F.col("value")
    a = _archive_kept(archive).filter(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (a.groupBy("parameter", "units").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("parameter", "units", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def archive_vs_live_overlap(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """Stations in both the archive (id N) and the live feed (location ``loc_N``): row counts,
    the archive's last time and the live feed's first time."""
    a = (_archive_kept(archive).filter(F.col("location_id").isNotNull())
         .groupBy("location_id").agg(F.count(F.lit(1)).alias("archive_rows"),
                                     F.max("datetime_utc").alias("archive_last")))
    canon = r"^loc_(0|[1-9][0-9]*)$"
    live = (readings.filter(F.col("location").rlike(canon))
            .groupBy("location").agg(F.count(F.lit(1)).alias("live_rows"), F.min("timestamp").alias("live_first"))
            .select(F.regexp_extract("location", canon, 1).try_cast("bigint").alias("location_id"),
                    "live_rows", "live_first"))
    return a.join(live, "location_id", "inner").select("location_id", "archive_rows", "live_rows", "archive_last",
                                                       "live_first")


# ---------------------------------------------------------------------------- live readings
def station_map(readings: DataFrame) -> DataFrame:
    """Per station: position (from its earliest reading), reading count, mean non-NaN PM2.5 and its
    band, in one aggregation."""
    v = F.col("value")
    pm = F.when((F.col("parameter") == K.PPM_PARAMETER) & ~F.isnan(v), v)
    agg = readings.groupBy("station_id").agg(*station_attributes(readings), F.count(F.lit(1)).alias("readings"),
                                             F.avg(pm).alias("mean_pm25"))
    return agg.select("station_id", F.col("_first.latitude").alias("latitude"),
                      F.col("_first.longitude").alias("longitude"), "readings", "mean_pm25",
                      AF.pm25_band("mean_pm25").alias("band"))


def current_station_levels(readings: DataFrame) -> DataFrame:
    """Latest timed reading per station and pollutant; PM2.5 rows get their colour band."""
    r = readings.filter(F.col("timestamp").isNotNull())
    g = r.groupBy("station_id", "parameter").agg(F.max_by(
        F.struct("timestamp", "value", "latitude", "longitude"),
        F.struct("timestamp", "location", "value", "latitude", "longitude")).alias("_l"))
    band = F.when(F.col("parameter") == K.PPM_PARAMETER, AF.pm25_band("_l.value"))
    return g.select("station_id", "parameter", "_l.timestamp", "_l.value", "_l.latitude", "_l.longitude",
                    band.alias("band"))


def stale_stations(readings: DataFrame, as_of: dt.datetime, max_age_hours: float = 48.0) -> DataFrame:
    """Stations whose newest reading is older than ``max_age_hours`` at ``as_of``, or untimed."""
    g = readings.groupBy("station_id").agg(F.max("timestamp").alias("latest"), F.count(F.lit(1)).alias("readings"))
    cutoff = as_of - dt.timedelta(hours=max_age_hours)
    age = (F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("latest")) / 3.6e9
    return (g.filter(F.col("latest").isNull() | (F.col("latest") < F.lit(cutoff)))
            .select("station_id", "latest", age.alias("age_hours"), "readings"))


def station_data_gaps(readings: DataFrame, as_of: dt.datetime, window_hours: int = 168) -> DataFrame:
    """Per station and pollutant with a reading in the ``window_hours`` before ``as_of``: how many
    of those clock hours have at least one reading and how many have none, with the first and last
    reading in the window. Hours are counted as distinct truncated times, so a station reporting
    every few seconds costs one partial row per hour and task."""
    start = as_of - dt.timedelta(hours=window_hours)
    ts = F.col("timestamp")
    w = readings.filter((ts >= F.lit(start)) & (ts < F.lit(as_of)))
    hours = w.select("station_id", "parameter", F.date_trunc("hour", ts).alias("hour"), "timestamp")
    per_hour = hours.groupBy("station_id", "parameter", "hour").agg(F.min("timestamp").alias("_lo"),
                                                                  F.max("timestamp").alias("_hi"))
    g = per_hour.groupBy("station_id", "parameter").agg(
        F.count(F.lit(1)).alias("hours_with_data"), F.min("_lo").alias("first_reading"),
        F.max("_hi").alias("last_reading"))
    return g.select("station_id", "parameter", F.lit(window_hours).cast("bigint").alias("hours"), "hours_with_data",
                    (F.lit(window_hours) - F.col("hours_with_data")).cast("bigint").alias("missing_hours"),
                    "first_reading", "last_reading")


def weather_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation between the reading and the interpolated forecast value per region and
    pollutant, over rows where both are present and not NaN (null when fewer than two such rows or
    no variance)."""
    a, f = F.col("actual_value"), F.col("forecast_value")
    ok = fact.filter(a.isNotNull() & f.isNotNull() & ~F.isnan(a) & ~F.isnan(f))
    varies = (F.min(a) < F.max(a)) & (F.min(f) < F.max(f))
    return ok.groupBy("region", "parameter").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(varies, F.try_divide(F.covar_pop(a, f), F.stddev_pop(a) * F.stddev_pop(f))).alias("correlation"))


def reading_arrival_lag(raw: DataFrame) -> DataFrame:
    """Per UTC arrival date: rows split by the delay between reading time and arrival
    (at most 1 h, up to 24 h, later, untimed)."""
    lag = F.unix_micros("arrival_time") - F.unix_micros(AF.parse_timestamp("timestamp"))
    h = 3_600_000_000
    return raw.groupBy(F.to_date("arrival_time").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag <= h).alias("within_1h"),
        F.count_if((lag > h) & (lag <= 24 * h)).alias("within_24h"),
        F.count_if(lag > 24 * h).alias("later"),
        F.count_if(lag.isNull()).alias("untimed"))


# ---------------------------------------------------------------------------- fact panels
def region_breakdown(fact: DataFrame) -> DataFrame:
    """Readings, stations and mean concentration per region and pollutant."""
    return fact.groupBy("region", "parameter").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("station_id").alias("stations"),
        _clean_mean("actual_value").alias("mean_value"))


def level_trend(fact: DataFrame, by: str) -> DataFrame:
    """Daily mean concentration per ``by`` (station_id or region) and pollutant; the region trend
    also counts stations. Concentrations are reported as they are; no index is computed."""
    f = fact.filter(F.col("event_date").isNotNull())
    aggs = [F.count(F.lit(1)).alias("readings")]
    if by == "region":
        aggs.append(F.count_distinct("station_id").alias("stations"))
    aggs.append(_clean_mean("actual_value").alias("mean_value"))
    return f.groupBy(by, "event_date", "parameter").agg(*aggs)


def forecast_vs_actual(fact: DataFrame) -> DataFrame:
    """Daily mean reading beside daily mean forecast value per region and pollutant."""
    f = fact.filter(F.col("event_date").isNotNull())
    return f.groupBy("event_date", "region", "parameter").agg(
        F.count(F.lit(1)).alias("readings"), _clean_mean("actual_value").alias("mean_actual"),
        F.avg("forecast_value").alias("mean_forecast"), F.count("forecast_value").alias("matched"))


def recent_measurements(fact: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest timed fact readings, ranked (ties by station, then parameter). Spark keeps a
    top-n per task and merges at most n rows per task."""
    order = [F.col("reading_timestamp").desc(), F.col("station_id").asc(), F.col("parameter").asc()]
    top = fact.filter(F.col("reading_timestamp").isNotNull()).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station_id", "parameter",
                      "reading_timestamp", "actual_value", "region")


def dataset_summary(fact: DataFrame) -> DataFrame:
    """One row: rows, distinct stations, regions and parameters, first and last event date."""
    return fact.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("station_id").alias("stations"),
        F.count_distinct("region").alias("regions"), F.count_distinct("parameter").alias("parameters"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))


def exceedance_rate_region(fact: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Share of valid fact readings above the pollutant's safe threshold per region and pollutant."""
    po = pollutants.select(F.col("pollutant_code").alias("parameter"), "safe_threshold")
    v = F.col("actual_value")
    ok = v.isNotNull() & ~F.isnan(v)
    g = fact.join(F.broadcast(po), "parameter", "inner").groupBy("region", "parameter").agg(
        F.count_if(ok).alias("readings"), F.count_if(ok & (v > F.col("safe_threshold"))).alias("exceeding"))
    return g.withColumn("share", F.try_divide(F.col("exceeding").cast("double"), F.col("readings")))


# ---------------------------------------------------------------------------- forecast grid
def forecast_cycle_completeness(raw_forecast: DataFrame, variables: list[str] = K.WEATHER_VARIABLES) -> DataFrame:
    """Every expected six-hourly cycle between the first and last present, with the variables,
    cells and rows it holds (zeros when missing) and whether all variables are present."""
    start = AF.cycle_start("cycle_date", "cycle_hour")
    f = raw_forecast.withColumn("cycle_start", start)
    bounds = f.agg(F.min("cycle_start").alias("lo"), F.max("cycle_start").alias("hi"))
    expected = bounds.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {K.CYCLE_STEP_HOURS} HOURS")))
                             .alias("cycle_start"))
    kept = f.filter(F.col("variable").isin(*variables))
    per = kept.groupBy("cycle_start").agg(
        F.count_distinct("variable").alias("variables"),
        F.count_distinct("latitude", "longitude").alias("cells"),
        F.count(F.lit(1)).alias("rows"))
    out = expected.join(per, "cycle_start", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("variables", "cells", "rows")}
    out = out.withColumns(z)
    return out.select("cycle_start", "variables", "cells", "rows",
                      (F.col("variables") == len(variables)).alias("complete"))
