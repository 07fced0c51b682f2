"""Hazard alerts, threshold exceedance and metric alarms. The same functions serve batch
DataFrames and streaming DataFrames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import constants as K
from aerolake import functions as AF


def hazard_alerts(df: DataFrame, parameters: tuple[str, ...] = K.HAZARD_PARAMETERS,
                  threshold: float = K.HAZARD_THRESHOLD) -> DataFrame:
    """One alert per record of a hazard parameter whose raw value is strictly above ``threshold``.

    NaN never alerts (Spark orders NaN above every number, so it is excluded explicitly); no unit
    conversion is applied. Adds ``subject`` and ``message``."""
    v = F.col("value")
    hit = F.col("parameter").isin(*parameters) & v.isNotNull() & ~F.isnan(v) & (v > threshold)
    return df.filter(hit).withColumns({"subject": AF.alert_subject("location"),
                                       "message": AF.alert_message("parameter", "value", "location")})


def threshold_exceedance(readings: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Each reading with its pollutant's safe threshold and whether it is strictly exceeded
    (null when the pollutant is unknown; NaN never exceeds). The pollutant table is broadcast."""
    po = pollutants.select(F.col("pollutant_code").alias("parameter"), "safe_threshold")
    j = readings.join(F.broadcast(po), "parameter", "left")
    v, t = F.col("value"), F.col("safe_threshold")
    exceeds = F.when(t.isNull(), F.lit(None).cast("boolean")).otherwise(F.coalesce(~F.isnan(v) & (v > t), F.lit(False)))
    return j.select("station_id", "parameter", "timestamp", "value", "safe_threshold", exceeds.alias("exceeds"))


def exceeding_records(records: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Raw records strictly above their pollutant's threshold (stream-static broadcast join)."""
    po = pollutants.select(F.col("pollutant_code").alias("parameter"), "safe_threshold")
    v = F.col("value")
    return (records.join(F.broadcast(po), "parameter", "inner")
            .filter(v.isNotNull() & ~F.isnan(v) & (v > F.col("safe_threshold"))))


def active_alerts(alerts: DataFrame, as_of: dt.datetime, lookback_hours: float = 24.0) -> DataFrame:
    """The latest alert per (location, parameter) that arrived in ``[as_of - lookback, as_of)``,
    ties by the larger sequence number, with the number of active alerts."""
    start = as_of - dt.timedelta(hours=lookback_hours)
    act = alerts.filter((F.col("arrival_time") >= F.lit(start)) & (F.col("arrival_time") < F.lit(as_of)))
    g = act.groupBy("location", "parameter").agg(
        F.max_by(F.struct("value", "arrival_time", "sequence_number", "subject"),
                 F.struct("arrival_time", "sequence_number")).alias("_l"),
        F.count(F.lit(1)).alias("alert_count"))
    return g.select("location", "parameter", "_l.value", "_l.arrival_time", "_l.sequence_number", "_l.subject",
                    "alert_count")


_COMPARE = {
    "GreaterThanThreshold": lambda s, t: s > t,
    "GreaterThanOrEqualToThreshold": lambda s, t: s >= t,
    "LessThanThreshold": lambda s, t: s < t,
    "LessThanOrEqualToThreshold": lambda s, t: s <= t,
}


def breaches(stat: F.Column, thr: F.Column, op: F.Column) -> F.Column:
    """True when ``stat`` breaches ``thr`` under the rule's comparison operator name."""
    expr = F.lit(False)
    for name, fn in _COMPARE.items():
        expr = F.when(op == name, fn(stat, thr)).otherwise(expr)
    return expr


def metric_alarms(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (rule, tumbling window) in alarm.

    Points match a rule on namespace, metric and dimension; windows are ``period_s`` long and
    aligned to the Unix epoch (daily windows start at 00:00 UTC); the statistic (``Sum`` or
    ``Maximum``) covers the non-null values; a window is in alarm when the statistic breaches the
    threshold in it and in the ``evaluation_periods - 1`` windows before it. Consecutive windows are found with an equi-join-free expansion, not a self join."""
    keys = ["namespace", "metric_name", "dimension_name", "dimension_value"]
    j = points.filter(F.col("value").isNotNull()).join(rules, keys, "inner")
    secs = F.unix_seconds("ts")
    period = F.col("period_s").cast("long")
    j = j.withColumn("_ws", secs - F.pmod(secs, period))
    g = j.groupBy("alarm_name", "_ws").agg(
        F.first("statistic").alias("statistic"), F.first("period_s").alias("period_s"),
        F.first("threshold").alias("threshold"), F.first("comparison_operator").alias("op"),
        F.first("evaluation_periods").alias("n"),
        F.sum("value").alias("_sum"), F.max("value").alias("_max"))
    stat = F.when(F.col("statistic") == "Maximum", F.col("_max")).otherwise(F.col("_sum"))
    g = g.withColumn("statistic_value", stat)
    breach = g.filter(breaches(F.col("statistic_value"), F.col("threshold"), F.col("op")))
    n = F.greatest(F.coalesce(F.col("n"), F.lit(1)), F.lit(1))
    # Each breaching window supports itself and the next n-1 windows; a window is in alarm when all
    # n windows ending at it breach.
    support = breach.select("alarm_name", "n", "period_s", "statistic_value", "_ws",
                            F.explode(F.sequence(F.lit(0), n - 1)).alias("_k"))
    support = support.withColumn("_target", F.col("_ws") + F.col("_k") * F.col("period_s").cast("long"))
    runs = support.groupBy("alarm_name", "_target").agg(
        F.count(F.lit(1)).alias("_c"), F.first("n").alias("n"), F.first("period_s").alias("period_s"),
        F.max(F.when(F.col("_k") == 0, F.col("statistic_value"))).alias("statistic_value"),
        F.max(F.when(F.col("_k") == 0, F.lit(True))).alias("_self"))
    alarm = runs.filter(F.col("_self") & (F.col("_c") == F.greatest(F.coalesce(F.col("n"), F.lit(1)), F.lit(1))))
    return alarm.select("alarm_name", F.timestamp_seconds("_target").alias("window_start"),
                        F.timestamp_seconds(F.col("_target") + F.col("period_s")).alias("window_end"),
                        "statistic_value")
