"""Predicted levels beat repeating the latest reading; warnings equal a comparison of all pairs."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from aerolake.operators import downwind
from aerolake.operators import prediction as P
from aerolake.operators import refine as R
from aerolake.operators import spatial as SP
from aerolake.plans import outlook
from aerolake.session import load_source
from tests.helpers import data_dir

SF = "sf0.1"


def test_prediction_beats_latest_reading(spark):
    got = outlook.predict_concentration(spark, data_dir(SF)).persist()
    raw = load_source(spark, data_dir(SF), "raw_readings")
    issued = F.lit(outlook.ISSUED_AT)
    known = P.usable_readings(R.refine_readings(raw.where(F.col("arrival_time") < issued))).where(F.col("timestamp") < issued)
    latest = known.groupBy(*P.SERIES).agg(F.max_by("value", "timestamp").alias("latest"))
    assert got.count() == 24 * latest.count() == got.select(*P.SERIES, "valid_time").distinct().count()
    assert got.where("value is null or isnan(value) or value < 0 or value = double('infinity')").count() == 0
    actual = P.usable_readings(R.refine_readings(raw)).select(*P.SERIES, F.date_trunc("hour", "timestamp").alias("valid_time"),
                                                              F.col("value").alias("actual"))
    pairs = got.join(actual, [*P.SERIES, "valid_time"]).join(latest, P.SERIES)
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")))
    errors = pairs.groupBy("parameter").agg(F.count("*").alias("n"), error("value").alias("own"), error("latest").alias("plain"))
    errors = errors.where("n >= 1000").collect()
    assert errors and all(r.own < r.plain for r in errors), errors


def test_prediction_learns_places_hours_and_persistence(spark):
    # made-up levels: each place has its own, a daily swing, and whole days that are worse, each like the day before
    issued, rnd, rows = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc), random.Random(3), []
    for place in range(12):
        shift = 0.0
        for day in range(-60, 1):
            shift = .9 * shift + rnd.gauss(0, .3)
            for hour in range(0, 24, 2):
                level = math.exp(2 + place / 6 + shift + .5 * math.sin(hour * math.pi / 12) + rnd.gauss(0, .05))
                rows.append((f"loc_{place}", "pm25", level, 50.0, 8.0, issued + dt.timedelta(days=day, hours=hour)))
    rows.append(("loc_old", "pm25", 7.0, 50.0, 8.0, issued - dt.timedelta(days=900)))
    rows.append(("loc_old", "co", 70.0, 50.0, 8.0, issued - dt.timedelta(days=900)))
    readings = spark.createDataFrame(rows, "location string, parameter string, value double, latitude double, longitude double, "
                                           "timestamp timestamp")
    none = spark.createDataFrame([], "variable string, value double, forecast_time string, grid_lat double, grid_lon double, "
                                     "cycle_date string, cycle_hour string")
    got = P.predict_concentration(readings, none, issued).withColumnRenamed("value", "level")
    latest = {(r.location, r.parameter): r.level for r in got.where("location = 'loc_old'").collect()}
    assert latest["loc_old", "co"] == 70.0 and 5 < latest["loc_old", "pm25"] < 60
    met = got.join(readings, (got.valid_time == readings.timestamp) & (got.location == readings.location))
    error = met.agg(F.avg(F.abs(F.log("level") - F.log("value"))).alias("e"), F.count("*").alias("n")).first()
    assert error.n == 144 and error.e < .45


def plain_pair(source, place):
    """Distance and bearing by vectors on the sphere."""
    (la, lo), (pa, po) = ([math.radians(x) for x in p] for p in (source, place))
    at = lambda f, l: (math.cos(f) * math.cos(l), math.cos(f) * math.sin(l), math.sin(f))
    a, b = at(la, lo), at(pa, po)
    chord = math.dist(a, b)
    east, north = (-math.sin(lo), math.cos(lo), 0.0), (-math.sin(la) * math.cos(lo), -math.sin(la) * math.sin(lo), math.cos(la))
    dot = lambda x, y: sum(i * j for i, j in zip(x, y))
    return 2 * 6371.0 * math.asin(min(1.0, chord / 2)), math.degrees(math.atan2(dot(b, east), dot(b, north)))


def test_downwind_places_equal_all_pairs(spark):
    rnd = random.Random(9)
    spot = lambda: rnd.choice([(rnd.uniform(-90, 90), rnd.uniform(-180, 180)), (rnd.uniform(88, 90), rnd.uniform(-180, 180)),
                               (rnd.uniform(-3, 3), rnd.choice([-1, 1]) * rnd.uniform(177, 180)), (50 + rnd.gauss(0, 1), rnd.gauss(0, 1))])
    sources = [(i, *spot(), rnd.choice([.01, 1.0, 5.0, 20.0, 90.0, 900.0]), rnd.uniform(0, 360)) for i in range(150)]
    places = [(i, *spot()) for i in range(250)] + [(900 + i, *s[1:3]) for i, s in enumerate(sources[:5])]
    odd = [(500, float("inf"), 0.0, 5.0, 1.0), (501, 1e300, 0.0, 5.0, 1.0), (502, None, 0.0, 5.0, 1.0), (503, 50.0, 0.0, 0.0, 1.0),
           (504, 50.0, 0.0, float("nan"), 1.0), (505, 50.0, 0.0, None, None)]
    want = {}
    for i, la, lo, speed, wind in sources:
        for k, *place in places:
            km, bearing = plain_pair((la, lo), place)
            turned = abs((bearing - wind) % 360 - 180)
            if 1e-6 < km <= 6 * 3.6 * speed and turned <= 22.5:
                want[i, k] = km
    got = downwind.downwind_places(
        spark.createDataFrame(sources + odd, "source int, latitude double, longitude double, wind_speed double, wind_dir_deg double"),
        spark.createDataFrame(places + [(999, float("nan"), 1.0)], "place int, place_latitude double, place_longitude double")).collect()
    assert len(got) == len(want) > 200 and {(r.source, r.place) for r in got} == set(want)
    assert all(abs(r.distance_km - want[r.source, r.place]) < 1e-3 for r in got)


def test_coordinates_off_the_map_match_nothing(spark):
    odd = [float("inf"), float("-inf"), float("nan"), 1e300]
    sites = spark.createDataFrame([(50.0, 8.0), *[(x, 8.0) for x in odd], *[(50.0, x) for x in odd]], "latitude double, longitude double")
    cells = spark.createDataFrame([(50.0, 8.25), (float("inf"), 8.0), (1e300, 8.0)], "grid_lat double, grid_lon double")
    for wrap in (False, True):
        assert [tuple(r)[:4] for r in SP.radius_join(sites, cells, wrap=wrap).collect()] == [(50.0, 8.0, 50.0, 8.25)]
