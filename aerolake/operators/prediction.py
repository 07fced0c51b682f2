"""Pollutant levels of the next day, predicted from past readings and the weather forecast.

One linear regression for each pollutant predicts the logarithm of a level, whose error is then even for
clean and dirty air, from what was known at the start of each past day: how the place differs from others,
how its last day differed from usual, the hour, and the forecast temperature and wind. It is fitted from
sums over groups of readings, so only a few sums for each pollutant leave the cluster."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake import constants as K
from aerolake.operators import spatial as SP
from aerolake.session import materialize

SERIES = ["location", "parameter"]
LEARNT_DAYS, PAST_DAYS = 28, 28   # days that are learnt from, and days before each that tell a place's usual level
STEADY = 8.0                      # readings that a place needs to count as much as the mean of all places
RIDGE = 10.0
FEATURES = ["one", "usual", "last_day", "morning", "noon", "temperature", "wind"]


def usable_readings(refined: DataFrame) -> DataFrame:
    """Timed readings in micrograms that are zero or more."""
    value = F.col("value")
    return refined.where((F.col("unit") == K.POLLUTANT_UNIT) & (value >= 0) & ~F.isnan(value) & F.col("timestamp").isNotNull())


def _day(ts: Column, issued_at: dt.datetime) -> Column:
    """Days of 24 hours counted from the issue: 0 is the day to predict."""
    return F.floor((F.unix_micros(ts) - F.unix_micros(F.lit(issued_at))) / 86_400_000_000).cast("int")


def _weather(places: DataFrame, forecast: DataFrame, issued_at: dt.datetime) -> DataFrame:
    """Temperature and wind at each place as forecast shortly before the start of each day."""
    start = F.timestamp_micros(F.unix_micros(F.lit(issued_at)) + F.col("day").cast("long") * 86_400_000_000)
    days = (places.withColumn("day", F.explode(F.sequence(F.lit(-LEARNT_DAYS), F.lit(0))))
            .withColumn("timestamp", start - F.expr("interval 181 minutes")))
    names = [K.PRIMARY_VARIABLE, "wind_u_10m", "wind_v_10m"]
    met = SP.weather_at_readings(days, forecast, names, K.PRIMARY_VARIABLE)
    t, u, v = (F.col(f"forecast_{n}") for n in names)
    sane = lambda x: F.coalesce(F.when(F.abs(x) < 10, x), F.lit(0.0))  # NaN and nonsense count as average weather
    return met.select("location", "day", sane((t - 288.0) / 10).alias("temperature"),
                      sane(F.sqrt(u * u + v * v) / 5 - 1).alias("wind"))


def _known(readings: DataFrame, forecast: DataFrame, issued_at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """What tells the level of each series and day, from the days before; and sums of readings by hour."""
    log = F.log1p(F.least("value", F.lit(1e9)))
    recent = readings.withColumn("day", _day(F.col("timestamp"), issued_at)).where(
        F.col("day").between(-LEARNT_DAYS - PAST_DAYS, -1))
    hours = materialize(recent.groupBy(*SERIES, "day", F.hour("timestamp").alias("hour"))
                        .agg(F.count("*").alias("n"), F.sum(log).alias("total")), "hourly-levels")
    mean = hours.groupBy("parameter").agg((F.sum("total") / F.sum("n")).alias("mean"))
    last = readings.groupBy(*SERIES).agg(F.max_by(F.struct("latitude", "longitude"), F.struct("timestamp", "latitude", "longitude"))
                                         .alias("at"))
    last = materialize(last.select(*SERIES, "at.*"), "series")
    days = hours.groupBy(*SERIES, "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).unionByName(
        last.select(*SERIES, F.lit(0).alias("day"), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total")))
    order = Window.partitionBy(*SERIES).orderBy("day")  # a row a day at most
    sums = {f"{c}_{name}": F.coalesce(F.sum(c).over(order.rangeBetween(-back, -1)), F.lit(0.0))
            for c in ("n", "total") for name, back in (("past", PAST_DAYS), ("before", 1))}
    days = days.withColumns(sums).where(F.col("day") >= -LEARNT_DAYS).join(F.broadcast(mean), "parameter", "left")
    usual = (F.col("total_past") - F.col("n_past") * F.col("mean")) / (F.col("n_past") + STEADY)
    own = F.col("mean") + F.col("usual")
    days = days.withColumn("usual", usual).withColumn(
        "last_day", (F.col("total_before") - F.col("n_before") * own) / (F.col("n_before") + STEADY))
    places = last.groupBy("location").agg(F.min(F.struct("latitude", "longitude")).alias("at")).select("location", "at.*")
    weather = _weather(places, forecast, issued_at)
    features = days.join(weather, ["location", "day"], "left").fillna(0.0, ["temperature", "wind"])
    return materialize(features.select(*SERIES, "day", "mean", "usual", "last_day", "temperature", "wind"), "features"), hours


def _with_hour(rows: DataFrame) -> DataFrame:
    angle = F.col("hour") * (np.pi / 12)
    return rows.withColumns({"one": F.lit(1.0), "morning": F.sin(angle), "noon": -F.cos(angle)})


def predict_concentration(readings: DataFrame, forecast: DataFrame, issued_at: dt.datetime, hours: int = 24) -> DataFrame:
    """The level of every series (location, parameter) in each of the ``hours`` from ``issued_at`` on.

    ``readings`` (refined and usable) and ``forecast`` (refined) must hold nothing that was not known then;
    readings timed later are left out here. A series without recent readings is predicted like an average
    place, and one whose pollutant has none at all as its latest reading."""
    readings = readings.where(F.col("timestamp") < F.lit(issued_at))
    features, sums = _known(readings, forecast, issued_at)
    learnt = _with_hour(sums.where(F.col("day") >= -LEARNT_DAYS).join(features, [*SERIES, "day"]))
    products = [F.sum(F.col(a) * F.col(b) * F.col("n")).alias(f"{a}*{b}") for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    targets = [F.sum(F.col(a) * (F.col("total") - F.col("n") * F.col("mean"))).alias(a) for a in FEATURES]
    weights = []
    for row in learnt.groupBy("parameter").agg(*products, *targets).collect():  # one row for each pollutant
        square = np.array([[row[f"{a}*{b}" if i <= j else f"{b}*{a}"] for j, b in enumerate(FEATURES)]
                           for i, a in enumerate(FEATURES)])
        fitted = np.linalg.solve(square + RIDGE * np.eye(len(FEATURES)), np.array([row[a] for a in FEATURES]))
        weights.append((row["parameter"], *map(float, fitted)))
    weights = readings.sparkSession.createDataFrame(weights, "parameter string, " + ", ".join(f"w_{f} double" for f in FEATURES))

    start = F.unix_micros(F.lit(issued_at))
    ahead = features.where("day = 0").withColumn("valid_time", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(hours - 1)), lambda h: F.timestamp_micros(start + h.cast("long") * 3_600_000_000))))
    ahead = _with_hour(ahead.withColumn("hour", F.hour("valid_time"))).join(F.broadcast(weights), "parameter", "left")
    log = F.col("mean") + sum(F.col(f) * F.coalesce(f"w_{f}", F.lit(0.0)) for f in FEATURES)
    level = F.when(log.isNotNull(), F.least(F.expm1(F.greatest(log, F.lit(0.0))), F.lit(1e9)))
    latest = readings.groupBy(*SERIES).agg(F.max_by(F.least("value", F.lit(1e9)), F.struct("timestamp", "value")).alias("latest"))
    return ahead.join(latest, SERIES).select(*SERIES, F.lit(issued_at).alias("issued_at"), "valid_time",
                                             F.coalesce(level, "latest").alias("value"))
