"""History, exposure and forecast errors on small made-up rows with results worked out by hand."""

import datetime as dt
import math

from aerolake.operators import dimensions, history

READING = ("location string, parameter string, timestamp timestamp, value double, unit string, latitude double, "
           "longitude double")
ARCHIVE = ("location_id bigint, parameter string, datetime_utc timestamp, value double, units string, "
           "latitude double, longitude double, shifted boolean")
FORECAST = ("forecast_id bigint, location string, parameter string, issued_at timestamp, valid_time timestamp, "
            "value double")


def at(day, hour=0, minute=0, month=6, year=2026):
    return dt.datetime(year, month, day, hour, minute, tzinfo=dt.timezone.utc)


def test_live_rows_win_and_archive_ties_are_settled(spark):
    live = spark.createDataFrame([
        ("loc_1", "o3", at(1), 9.0, "µg/m³", 1.0, 1.0), ("loc_1", "o3", at(2), -999.0, "ug/m3", 1.0, 1.0)], READING)
    archive = spark.createDataFrame([
        (1, "o3", at(1), 3.0, "ug/m3", 1.0, 1.0, False),  # the live row is kept
        (1, "o3", at(2), math.nan, "ug/m3", 1.0, 1.0, False), (1, "o3", at(2), 5.0, None, 1.0, 1.0, False),
        (1, "o3", at(2), 5.0, "ppm", 1.0, 1.0, False),
        (2, "pm25", None, 0.5, "ppm", 1.0, 1.0, False), (2, "pm25", None, 0.7, "ppm", 1.0, 1.0, False),
        (3, "o3", at(1), 1.0, "ppm", 1.0, 1.0, True), (None, "o3", at(1), 1.0, "ppm", 1.0, 1.0, False),
        (3, "o3", at(1), None, "ppm", 1.0, 1.0, False)], ARCHIVE)
    rows = history.unified_history(live, archive).select("location", "value", "unit", "source").collect()
    assert sorted(map(tuple, rows)) == [("loc_1", 5.0, "ppm", "archive"), ("loc_1", 9.0, "ug/m3", "live"),
                                        ("loc_2", 500.0, "ug/m3", "archive")]
    assert history.unified_history(live.limit(0), archive.limit(0)).count() == 0


def test_runs_end_with_gaps_calm_days_and_the_year(spark):
    days = [(at(30, month=12), 20.0), (at(31, month=12), 20.0), (at(1, month=1, year=2027), 20.0),
            (at(3, month=1, year=2027), 16.0), (at(4, month=1, year=2027), 10.0), (at(4, 5, month=1, year=2027), 20.0),
            (at(5, month=1, year=2027), 16.0), (at(6, month=1, year=2027), 16.0), (at(7, month=1, year=2027), 15.0),
            (at(8, month=1, year=2027), math.nan), (at(8, month=1, year=2027), -1.0)]
    rows = [("loc_1", "pm25", t, v, "ug/m3", 1.0, 1.0) for t, v in days] + [("loc_2", "o3", at(1), 5.0, "ug/m3", 1.0, 1.0)]
    found = history.chronic_exposure(spark.createDataFrame(rows, READING), dimensions.dim_pollutant(spark)).collect()
    # on 4 January the mean is exactly the threshold, which is not above it
    assert sorted((r.location, r.year, r.days, r.days_above, r.longest_run) for r in found) == [
        ("loc_1", 2026, 2, 2, 2), ("loc_1", 2027, 6, 4, 2), ("loc_2", 2026, 1, 0, 0)]


def test_forecast_hours_need_not_start_on_the_clock_hour(spark):
    forecasts = spark.createDataFrame([
        (1, "loc_1", "o3", at(1), at(1, 3, 30), 10.0),
        (2, "loc_1", "o3", at(1), at(1, 6), 10.0), (3, "loc_1", "o3", at(1), at(1, 6), None),  # issued again, empty
        (4, "loc_1", "o3", at(2), at(1, 3), 10.0),  # issued after its hour
        (5, "loc_1", "o3", at(1, 1), at(1, 3), math.inf)], FORECAST)
    readings = spark.createDataFrame([
        ("loc_1", "o3", at(1, hour, minute), value, unit, 1.0, 1.0) for hour, minute, value, unit in [
            (3, 29, 1.0, "ug/m3"), (3, 30, 7.0, "ug/m3"), (4, 29, 14.0, "µg/m³"), (4, 30, 1.0, "ug/m3"),
            (4, 0, 1.0, "ppm"), (4, 0, math.nan, "ug/m3"), (4, 0, -999.0, "ug/m3"), (6, 0, 1.0, "ug/m3")]], READING)
    row, = history.forecast_error_by_lead(forecasts, readings).collect()
    assert (row.lead_hours, row.pairs, row.bias, row.mean_abs_error) == (3, 2, -0.5, 3.5)
    assert math.isclose(row.rmse, math.sqrt(12.5))
