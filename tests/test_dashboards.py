"""Dashboard tables and current alerts against results worked out by hand, on made-up rows."""

import datetime as dt
import math

import pytest

from aerolake import schemas as S
from aerolake.operators import alerts, analytics, history, dimensions

UTC = dt.timezone.utc


def at(day, hour=0, month=1):
    return dt.datetime(2027, month, day, hour, tzinfo=UTC)


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def fact(spark):
    def row(station, parameter, value, time, forecast, region):
        day = time.strftime("%Y-%m-%d") if time else None
        return (station, parameter, value, "ug/m3", time, forecast, time, 1.0, 1.0, 2.0, None, None, region, day)
    return spark.createDataFrame([
        row("a", "pm25", 10.0, at(1, 1), 1.0, "north"), row("a", "pm25", 20.0, at(1, 2), None, "north"),
        row("b", "pm25", math.nan, at(1, 2), 3.0, "north"), row("b", "o3", 5.0, at(2), 7.0, "south"),
        row("a", "o3", 6.0, None, None, "south")], S.FACT)


def test_regions_and_trends(fact):
    assert rows(analytics.region_breakdown(fact), "region", "parameter", "readings", "stations", "mean_value") == [
        ("north", "pm25", 3, 2, 15.0), ("south", "o3", 2, 2, 5.5)]
    assert rows(analytics.level_trend(fact, "region"), "region", "event_date", "readings", "stations", "mean_value") == [
        ("north", "2027-01-01", 3, 2, 15.0), ("south", "2027-01-02", 1, 1, 5.0)]
    assert rows(analytics.level_trend(fact, "station_id"), "station_id", "event_date", "readings", "mean_value") == [
        ("a", "2027-01-01", 2, 15.0), ("b", "2027-01-01", 1, None), ("b", "2027-01-02", 1, 5.0)]
    assert rows(analytics.forecast_vs_actual(fact), "region", "readings", "mean_actual", "mean_forecast", "matched") == [
        ("north", 3, 15.0, 2.0, 2), ("south", 1, 5.0, 7.0, 1)]


def test_newest_readings_and_summary(fact):
    assert rows(analytics.recent_measurements(fact, 3), "rank", "station_id", "parameter") == [
        (1, "b", "o3"), (2, "a", "pm25"), (3, "b", "pm25")]
    assert [tuple(r) for r in analytics.dataset_summary(fact).collect()] == [
        (5, 2, 2, 2, "2027-01-01", "2027-01-02")]
    assert rows(analytics.parameter_distribution(fact), "parameter", "rows") == [("o3", 2), ("pm25", 3)]


def test_archive_panels(spark):
    archive = spark.createDataFrame([
        (1, "o3", at(1), 1.0, False), (1, "o3", at(1, 5), 3.0, False), (1, "o3", at(3), math.nan, False),
        (1, "o3", at(1, month=2), 8.0, False), (2, "o3", at(1), 99.0, True), (None, "o3", at(2), 5.0, False),
        (3, "o3", None, 7.0, False)],
        "location_id long, parameter string, datetime_utc timestamp, value double, shifted boolean")
    assert rows(analytics.monthly_trend(archive), "month", "readings", "mean_value") == [
        (dt.date(2027, 1, 1), 4, 3.0), (dt.date(2027, 2, 1), 1, 8.0)]
    assert rows(analytics.coverage_table(archive), "location_id", "rows", "days") == [(1, 4, 3)]


def test_active_alerts_are_the_latest_within_a_day(spark):
    found = spark.createDataFrame([
        ("a", "pm25", 50.0, at(1, 0), "1", "first"), ("a", "pm25", 60.0, at(1, 9), "2", "tie"),
        ("a", "pm25", 70.0, at(1, 9), "3", "latest"), ("a", "o3", 80.0, at(2, 0), "4", "too late"),
        ("b", "pm25", 90.0, at(1, 0) - dt.timedelta(microseconds=1), "5", "too early")],
        "location string, parameter string, value double, arrival_time timestamp, sequence_number string, subject string")
    assert rows(alerts.active_alerts(found, at(2)), "location", "parameter", "value", "subject", "alert_count") == [
        ("a", "pm25", 70.0, "latest", 3)]


def test_a_level_just_above_the_threshold_counts(spark):
    readings = spark.createDataFrame(
        [("a", "pm25", at(day), value, "ug/m3", 1.0, 1.0) for day, value in ((1, 15.0), (2, 15.0000000001))],
        "location string, parameter string, timestamp timestamp, value double, unit string, latitude double, longitude double")
    assert rows(history.chronic_exposure(readings, dimensions.dim_pollutant(spark)), "days", "days_above") == [(2, 1)]
