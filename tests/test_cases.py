"""Hand-computed cases for the refinement, spatial, calendar, quality, alert and ingest rules."""

import datetime as dt
import gzip
import math
import os

import pytest
from pyspark.sql import functions as F

from aerolake import functions as AF
from aerolake import schemas as S
from aerolake.operators import alerts as AL
from aerolake.operators import analytics as AN
from aerolake.operators import dimensions as DM
from aerolake.operators import quality as Q
from aerolake.operators import refine as R
from aerolake.operators import spatial as SP
from aerolake.sources import files, ingest

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 10, tzinfo=UTC)


def raw_row(**kw):
    base = dict(location="loc_1", parameter="pm25", value=10.0, unit="ug/m3", timestamp="2024-01-10T00:00:00Z",
                latitude=10.0, longitude=10.0, country="C1", city="city_1", source_name="openaq",
                arrival_time=T0)
    base.update(kw)
    return tuple(base[f] for f in S.RAW_READINGS.fieldNames())


def raw_df(spark, rows):
    return spark.createDataFrame(rows, S.RAW_READINGS)


def fc_row(variable="temp_2m", value=280.0, lat=10.0, lon=10.0, ft="2024-01-10T00:00:00Z",
           cd="2024-01-10", ch="00"):
    return (variable, value, lat, lon, ft, cd, ch)


def fc_df(spark, rows):
    return spark.createDataFrame(rows, S.RAW_FORECAST)


# ---------------------------------------------------------------------------- refinement
def test_ppm_conversion_only_for_pm25(spark):
    df = raw_df(spark, [raw_row(value=0.02, unit="ppm"),
                        raw_row(parameter="o3", value=0.02, unit="ppm"),
                        raw_row(parameter="pm25", value=0.02, unit="PPM", location="loc_2")])
    got = {(r.parameter, r.location): (r.value, r.unit) for r in R.refine_readings(df).collect()}
    assert got[("pm25", "loc_1")] == (20.0, "ug/m3")
    assert got[("o3", "loc_1")] == (0.02, "ppm")
    assert got[("pm25", "loc_2")] == (0.02, "PPM")


def test_station_id_empty_and_null_country(spark):
    df = raw_df(spark, [raw_row(country=""), raw_row(location="loc_2", country=None)])
    ids = sorted(r.station_id for r in R.refine_readings(df).collect())
    assert ids == ["loc_1_", "loc_2"]


def test_empty_timestamp_row_kept_with_null_time(spark):
    rows = R.refine_readings(raw_df(spark, [raw_row(timestamp="")])).collect()
    assert len(rows) == 1 and rows[0].timestamp is None


def test_one_instant_two_spellings(spark):
    df = raw_df(spark, [raw_row(timestamp="2024-01-10T00:00:00Z", value=5.0),
                        raw_row(timestamp="2024-01-10T00:00:00+00:00", value=6.0,
                                arrival_time=T0 + dt.timedelta(minutes=5))])
    default = R.refine_readings(df).collect()
    assert len(default) == 1 and default[0].value == 5.0
    assert len(R.refine_readings(df, compat=True).collect()) == 2


def test_survivor_earliest_arrival_then_smallest_value(spark):
    df = raw_df(spark, [raw_row(value=7.0, arrival_time=T0 + dt.timedelta(hours=1)),
                        raw_row(value=9.0, arrival_time=T0), raw_row(value=8.0, arrival_time=T0)])
    assert [r.value for r in R.refine_readings(df).collect()] == [8.0]


def test_compat_dropped_survivor_removes_key(spark):
    df = raw_df(spark, [raw_row(value=None, arrival_time=T0), raw_row(value=3.0, arrival_time=T0 + dt.timedelta(1))])
    assert R.refine_readings(df).count() == 1
    assert R.refine_readings(df, compat=True).count() == 0


def test_nan_and_negative_values_stay(spark):
    df = raw_df(spark, [raw_row(value=float("nan")), raw_row(location="loc_2", value=-999.0)])
    vals = sorted((r.location, r.value) for r in R.refine_readings(df).collect())
    assert math.isnan(vals[0][1]) and vals[1][1] == -999.0


def test_forecast_longitude_wrap_and_placeholders(spark):
    df = fc_df(spark, [fc_row(lon=180.0), fc_row(lon=180.25), fc_row(lon=359.75),
                       fc_row(variable="grib_chunk", lat=None, lon=None), fc_row(variable=None)])
    lons = sorted(r.grid_lon for r in R.refine_forecast(df).collect())
    assert lons == [-179.75, -0.25, 180.0]


def test_forecast_dedup_key_includes_valid_time(spark):
    df = fc_df(spark, [fc_row(value=2.0), fc_row(value=1.0), fc_row(value=None),
                       fc_row(value=5.0, ft="2024-01-10T06:00:00Z")])
    assert sorted(r.value for r in R.refine_forecast(df).collect()) == [1.0, 5.0]
    compat = R.refine_forecast(df, compat=True).collect()
    assert [(r.value, r.forecast_time) for r in compat] == [(1.0, "2024-01-10T00:00:00Z")]


def test_forecast_survivor_nan_above_numbers(spark):
    df = fc_df(spark, [fc_row(value=float("nan")), fc_row(value=3.0)])
    assert [r.value for r in R.refine_forecast(df).collect()] == [3.0]


# ---------------------------------------------------------------------------- scalar functions
def test_haversine_one_degree(spark):
    v = spark.range(1).select(AF.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert abs(v - 111.195) < 1e-3


def test_regions(spark):
    df = spark.createDataFrame([(25.0, -100.0), (26.0, -100.0), (None, 0.0), (48.0, 5.0), (30.0, 31.0)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(AF.assign_region("lat", "lon")).collect()]
    assert got == ["other", "north_america", "unknown", "europe", "other"]


def test_shortest_decimal(spark):
    vals = [187.3, 200.0, 1e7, 1.5e-5, 123456789.125, 1e16, -2.5e8]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(AF.shortest_decimal("v")).collect()]
    assert got == ["187.3", "200.0", "10000000.0", "0.000015", "123456789.125", "10000000000000000.0",
                   "-250000000.0"]


def test_pm25_band_edges(spark):
    df = spark.createDataFrame([(11.99,), (12.0,), (34.9,), (35.0,), (55.0,), (55.01,), (None,), (float("nan"),)],
                               "v double")
    got = [r[0] for r in df.select(AF.pm25_band("v")).collect()]
    assert got == ["green", "yellow", "yellow", "orange", "orange", "red", None, None]


def test_wind_direction(spark):
    df = spark.createDataFrame([(0.0, -5.0), (5.0, 0.0), (0.0, 0.0), (-3.0, 0.0), (None, 1.0)], "u double, v double")
    got = [r[0] for r in df.select(AF.wind_direction("u", "v")).collect()]
    assert got[:4] == [0.0, 270.0, 0.0, 90.0] and got[4] is None


def test_forecast_valid_time(spark):
    df = spark.createDataFrame([("20260628", "18", 6)], "d string, h string, s int")
    assert df.select(AF.forecast_valid_time("d", "h", "s")).first()[0] == "2026-06-29T00:00:00Z"


# ---------------------------------------------------------------------------- spatial
def _sites(spark, pts):
    return spark.createDataFrame(pts, "latitude double, longitude double")


def _cells(spark, pts):
    return spark.createDataFrame(pts, "grid_lat double, grid_lon double")


def test_radius_boundary_inclusive(spark):
    pairs = SP.radius_join(_sites(spark, [(0.0, 0.0), (10.0, 10.0)]),
                           _cells(spark, [(2.0, 0.0), (12.01, 10.0)])).collect()
    assert [(p.latitude, p.grid_lat, p.dist_deg) for p in pairs] == [(0.0, 2.0, 2.0)]


def test_radius_wrap(spark):
    s, c = _sites(spark, [(0.0, 179.9)]), _cells(spark, [(0.0, -179.9), (0.0, 179.0)])
    plain = {(p.grid_lon) for p in SP.radius_join(s, c).collect()}
    wrapped = {(p.grid_lon) for p in SP.radius_join(s, c, wrap=True).collect()}
    assert plain == {179.0} and wrapped == {179.0, -179.9}


def test_nearest_ties_by_cell(spark):
    nb = SP.nearest_grid_join(_sites(spark, [(0.0, 0.0)]),
                              _cells(spark, [(1.0, 0.0), (-1.0, 0.0), (0.0, 1.0), (0.0, -1.0), (0.5, 0.0)])).collect()
    assert [(r.rank, r.grid_lat, r.grid_lon) for r in sorted(nb, key=lambda r: r.rank)] == [
        (1, 0.5, 0.0), (2, -1.0, 0.0), (3, 0.0, -1.0), (4, 0.0, 1.0)]


def _neighbours(spark, rows):
    return spark.createDataFrame(rows, "latitude double, longitude double, grid_lat double, grid_lon double, "
                                       "distance_km double")


def _refined_fc(spark, rows):
    return spark.createDataFrame(rows, S.REFINED_FORECAST)


@pytest.mark.parametrize("cells, expected", [
    ([(1.0, 10.0), (2.0, 20.0)], 12.0),
    ([(0.0, 10.0), (2.0, 20.0)], 10.0),
    ([(1.0, 10.0), (1.0, None)], 10.0),
    ([(1.0, None), (2.0, None)], None),
])
def test_idw_cases(spark, cells, expected):
    nb = _neighbours(spark, [(0.0, 0.0, float(i), 0.0, km) for i, (km, _) in enumerate(cells)])
    fc = _refined_fc(spark, [("temp_2m", v, "2024-01-10T00:00:00Z", float(i), 0.0, "2024-01-10", "00")
                             for i, (_, v) in enumerate(cells)])
    got = SP.idw_interpolate(nb, fc, ["temp_2m"]).first()
    assert (got.value is None and expected is None) or abs(got.value - expected) < 1e-12


def _readings(spark, rows):
    return spark.createDataFrame(rows, S.REFINED_READINGS)


def rd(parameter="pm25", ts=dt.datetime(2024, 1, 10, 1, tzinfo=UTC), lat=10.0, lon=10.0, value=5.0):
    return ("loc_1_C1", "loc_1", parameter, value, "ug/m3", ts, lat, lon, "C1", "c", "openaq")


def test_nearest_time_and_ties(spark):
    # Instances at 00:00 (cycle 00), 06:00 (cycle 00 step +6 and cycle 06). Readings at 03:00 (tie)
    # and 05:00 pick 00:00 and 06:00 of the later cycle.
    fc = _refined_fc(spark, [
        ("temp_2m", 1.0, "2024-01-10T00:00:00Z", 10.0, 10.0, "2024-01-10", "00"),
        ("temp_2m", 2.0, "2024-01-10T06:00:00Z", 10.0, 10.0, "2024-01-10", "00"),
        ("temp_2m", 3.0, "2024-01-10T06:00:00Z", 10.0, 10.0, "2024-01-10", "06")])
    r = _readings(spark, [rd(ts=dt.datetime(2024, 1, 10, 3, tzinfo=UTC)), rd(parameter="o3", ts=dt.datetime(2024, 1, 10, 5, tzinfo=UTC)),
                          rd(parameter="no2", ts=None), rd(parameter="co", ts=dt.datetime(2023, 1, 1, tzinfo=UTC))])
    got = {x.parameter: (x.forecast_value, x.forecast_timestamp) for x in SP.build_fact(r, fc).collect()}
    assert got["pm25"] == (1.0, dt.datetime(2024, 1, 10, 0))
    assert got["o3"] == (3.0, dt.datetime(2024, 1, 10, 6))
    assert got["no2"] == (None, None)
    assert got["co"] == (1.0, dt.datetime(2024, 1, 10, 0))


def test_two_cycles_nearer_wins_compat_pools(spark):
    fc = _refined_fc(spark, [("temp_2m", 10.0, "2024-01-10T00:00:00Z", 10.0, 10.0, "2024-01-10", "00"),
                             ("temp_2m", 20.0, "2024-01-20T12:00:00Z", 10.0, 10.0, "2024-01-20", "12")])
    r = _readings(spark, [rd(ts=dt.datetime(2024, 1, 19, tzinfo=UTC))])
    assert SP.build_fact(r, fc).first().forecast_value == 20.0
    rc = r.withColumn("_ts_text", F.lit("2024-01-19T00:00:00Z"))
    assert SP.build_fact_compat(rc, fc, variables=["temp_2m"]).first().forecast_value == 15.0


def test_compat_dew_point_and_shared_slots(spark):
    cells = [(10.0, 10.25), (10.25, 10.0), (9.75, 10.0), (10.0, 9.75), (10.25, 10.25)]
    fc = _refined_fc(spark, [(v, val, "2024-01-10T00:00:00Z", la, lo, "2024-01-10", "00")
                             for la, lo in cells for v, val in (("temp_2m", 280.0), ("dewpoint_2m", 270.0))])
    params = ["pm25", "pm10", "o3", "no2", "so2"]
    r = _readings(spark, [rd(parameter=p) for p in params])
    default = SP.build_fact(r, fc).collect()
    assert len(default) == 5 and all(abs(x.forecast_value - 280.0) < 1e-9 for x in default)
    rc = r.withColumn("_ts_text", F.lit("2024-01-10T01:00:00Z"))
    compat = SP.build_fact_compat(rc, fc, variables=["temp_2m", "dewpoint_2m"]).collect()
    assert len(compat) == 4 and all(abs(x.forecast_value - 270.0) < 1e-9 for x in compat)
    assert all(x.nearest_grid_lat is None and x.forecast_timestamp == x.reading_timestamp for x in compat)


def test_unmatched_readings(spark):
    fc = _refined_fc(spark, [("temp_2m", 1.0, "2024-01-10T00:00:00Z", 10.0, 10.0, "2024-01-10", "00")])
    r = _readings(spark, [rd(), rd(parameter="o3", lat=50.0, lon=50.0)])
    assert SP.build_fact(r, fc).count() == 1
    kept = {x.parameter: x for x in SP.build_fact(r, fc, keep_unmatched=True).collect()}
    assert kept["o3"].nearest_grid_lat is None and kept["o3"].region == "other"


# ---------------------------------------------------------------------------- dimensions and quality
def test_calendar_extra_day(spark):
    r = _readings(spark, [rd(ts=dt.datetime(2024, 2, 28, tzinfo=UTC)), rd(ts=dt.datetime(2024, 2, 29, 23, tzinfo=UTC))])
    days = DM.dim_date(r).orderBy("full_date").collect()
    assert [d.date_key for d in days] == ["2024-02-28", "2024-02-29", "2024-03-01"]
    assert days[0].day_of_week == "Wednesday" and days[2].month_name == "March" and days[0].quarter == 1


def test_calendar_without_times(spark):
    r = _readings(spark, [rd(ts=None)])
    days = DM.dim_date(r, as_of=dt.date(2020, 1, 3)).collect()
    assert [d.date_key for d in days][-1] == "2020-01-04" and len(days) == 4


def test_station_from_earliest_reading(spark):
    r = _readings(spark, [rd(parameter="pm25", ts=dt.datetime(2024, 1, 2, tzinfo=UTC), lat=1.0),
                          rd(parameter="o3", ts=dt.datetime(2024, 1, 1, tzinfo=UTC), lat=40.0, lon=10.0),
                          rd(parameter="co", ts=None, lat=3.0)])
    st = DM.dim_station(r).first()
    assert (st.sensor_type, st.latitude, st.region) == ("o3", 40.0, "europe")


def test_range_check(spark):
    r = _readings(spark, [rd(value=v, ts=dt.datetime(2024, 1, 1, i, tzinfo=UTC)) for i, v in enumerate([-1.0, 0.0, 1000.0, 1001.0])])
    rep = {(x.check_name): (x.failed, x.total) for x in Q.quality_report(r, None, spark).collect()}
    assert rep["pm25_out_of_range"] == (2, 4)
    assert rep["read_failed"] == (1, None)


# ---------------------------------------------------------------------------- alerts
def test_hazard_rule(spark):
    df = raw_df(spark, [raw_row(value=150.0), raw_row(parameter="pm10", value=150.01),
                        raw_row(parameter="o3", value=999.0), raw_row(value=None), raw_row(value=float("nan"))])
    got = AL.hazard_alerts(df).collect()
    assert len(got) == 1 and got[0].message == "Hazardous pm10 reading of 150.01 detected in loc_1"
    assert got[0].subject == "Hazardous AQI Alert: loc_1"


def test_threshold_exceedance(spark):
    r = _readings(spark, [rd(value=15.0), rd(parameter="pm10", value=45.5), rd(parameter="xx", value=1.0),
                          rd(parameter="o3", value=float("nan"))])
    got = {x.parameter: x.exceeds for x in AL.threshold_exceedance(r, DM.dim_pollutant(spark)).collect()}
    assert got == {"pm25": False, "pm10": True, "xx": None, "o3": False}


def test_metric_alarm_windows(spark):
    pts = spark.createDataFrame([
        (1, "ns", "m", "d", "v", dt.datetime(2026, 6, 1, 0, 1, tzinfo=UTC), 1.0, "Count", dt.datetime(2026, 6, 1, tzinfo=UTC)),
        (2, "ns", "m", "d", "v", dt.datetime(2026, 6, 1, 0, 4, tzinfo=UTC), None, "Count", dt.datetime(2026, 6, 1, tzinfo=UTC)),
        (3, "ns", "m", "d", "v", dt.datetime(2026, 6, 1, 0, 6, tzinfo=UTC), 0.0, "Count", dt.datetime(2026, 6, 1, tzinfo=UTC)),
    ], S.METRIC_POINTS)
    rules = spark.createDataFrame([("a", "ns", "m", "d", "v", "Sum", 300, 0.0, "GreaterThanThreshold", 1)], S.ALARM_RULES)
    got = AL.metric_alarms(pts, rules).collect()
    assert [(g.window_start, g.statistic_value) for g in got] == [(dt.datetime(2026, 6, 1, 0, 0), 1.0)]


# ---------------------------------------------------------------------------- ingest
def test_latest_cycle_choice(spark):
    keys = ["gfs.20260629/00/atmos/gfs.t00z.pgrb2.0p25.f000", "gfs.20260628/12/atmos/gfs.t12z.pgrb2.0p25.f000",
            "gfs.20260628/18/atmos/gfs.t18z.pgrb2.0p25.f000.idx", "gfs.20260628/18/atmos/gfs.t18z.pgrb2b.0p25.f000",
            "gfs.20260625/18/atmos/gfs.t18z.pgrb2.0p25.f000"]
    man = spark.createDataFrame([(k, 1, dt.datetime(2026, 6, 1, tzinfo=UTC)) for k in keys], S.CYCLE_MANIFEST)
    got = ingest.latest_available_cycle(man, ingest.run_date_frame(spark, dt.date(2026, 6, 29))).first()
    assert (got.cycle_date, got.cycle_hour) == ("20260628", "12")
    none = ingest.latest_available_cycle(man, ingest.run_date_frame(spark, dt.date(2026, 6, 20))).first()
    assert none.key is None


def test_clean_archive(spark):
    # Archive rows made up for the test, one of them shifted by a column.
    rows = [("1", "10", "A \"q\", b", "2024-07-22T15:30:00+02:00", "36.1", "22.5", "pm25", "µg/m³", "-999.0"),
            ("x", "11", "B", "bad", "", "22.26", "22.262940", "ppm", "1.5")]
    got = ingest.clean_archive(spark.createDataFrame(rows, S.ARCHIVE_CSV)).collect()
    assert got[0].datetime_utc == dt.datetime(2024, 7, 22, 13, 30) and got[0].value is None and not got[0].shifted
    assert got[1].location_id is None and got[1].shifted and got[1].latitude is None and got[1].value == 1.5


def test_flatten_api_results(spark):
    # Made-up responses for the test: one good, one error status, one truncated body.
    good = ('{"meta": {}, "results": [{"datetime": {"utc": "2026-06-01T00:00:00Z"}, "value": 5.5, '
            '"coordinates": {"latitude": 1.0, "longitude": 2.0}, "locationsId": 7}, '
            '{"datetime": null, "value": null, "coordinates": null}]}')
    rows = [(1, 2, T0, 200, good), (2, 1, T0, 500, '{"error": "x"}'), (3, 5, T0, 200, '{"results": [{"va')]
    out = ingest.flatten_api_results(spark.createDataFrame(rows, S.API_RESPONSES)).orderBy("position").collect()
    assert [(o.location, o.parameter, o.value, o.timestamp, o.latitude) for o in out] == [
        ("loc_7", "pm25", 5.5, "2026-06-01T00:00:00Z", 1.0), ("loc_unknown", "pm25", None, "", None)]


def test_decode_stream_payloads(spark):
    import base64
    # Payloads made up for the test, including deliberately truncated and non-UTF-8 ones.
    js = b'{"location": "loc_1", "parameter": "pm25", "value": NaN, "timestamp": ""}\n'
    rows = [("1", "loc_1", bytearray(js), T0, "s"), ("2", "loc_1", bytearray(base64.b64encode(js)), T0, "s"),
            ("3", "loc_1", bytearray(js[:20]), T0, "s"), ("4", "loc_1", bytearray(b"\xff\xfe{}"), T0, "s"),
            ("5", "loc_1", bytearray(b""), T0, "s"), ("6", "loc_1", bytearray(b'{"value": 3.5}'), T0, "s")]
    df = spark.createDataFrame(rows, S.READING_STREAM)
    good = {r.sequence_number: r for r in ingest.decode_records(df).collect()}
    bad = sorted(r.sequence_number for r in ingest.split_bad_records(df).collect())
    assert sorted(good) == ["1", "2", "6"] and bad == ["3", "4", "5"]
    assert math.isnan(good["1"].value) and good["6"].parameter == "" and good["6"].location == ""
    assert good["6"].value == 3.5 and good["2"].location == "loc_1"


def test_read_json_records_back_to_back(spark, tmp_dir):
    # Records made up for the test, with braces and quotes inside strings.
    day = os.path.join(tmp_dir, "2026", "06", "01")
    os.makedirs(day)
    objs = ['{"location": "a}{b", "parameter": "pm25", "value": 1.5, "city": "x \\"q\\" {"}',
            '{"location": "c", "parameter": "o3", "value": NaN}', '{"location": "d", "value": null}']
    with gzip.open(os.path.join(day, "part-1.gz"), "wt") as f:
        f.write(objs[0] + objs[1] + "\n " + objs[2])
    with open(os.path.join(day, "part-2.json"), "w") as f:
        f.write('{"location": "skipped"}')
    got = files.read_json_records(spark, tmp_dir).collect()
    assert sorted(r.location for r in got) == ["a}{b", "c", "d"]
    assert [r.city for r in got if r.location == "a}{b"] == ['x "q" {']


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_fact_across_antimeridian(spark):
    fc = _refined_fc(spark, [("temp_2m", 10.0, "2024-01-10T00:00:00Z", 0.0, -179.75, "2024-01-10", "00"),
                             ("temp_2m", 20.0, "2024-01-10T00:00:00Z", 0.0, 178.0, "2024-01-10", "00")])
    r = _readings(spark, [rd(lat=0.0, lon=179.9)])
    plain = SP.build_fact(r, fc).first()
    wrapped = SP.build_fact(r, fc, wrap=True).first()
    assert plain.nearest_grid_lon == 178.0 and plain.forecast_value == 20.0
    assert wrapped.nearest_grid_lon == -179.75
    d1, d2 = _hav(0, 179.9, 0, -179.75), _hav(0, 179.9, 0, 178.0)
    exp = (10 / d1 ** 2 + 20 / d2 ** 2) / (1 / d1 ** 2 + 1 / d2 ** 2)
    assert abs(wrapped.forecast_value - exp) < 1e-9 and abs(wrapped.distance_km - d1) < 1e-9


def test_match_tolerance(spark):
    fc = _refined_fc(spark, [("temp_2m", 1.0, "2024-01-10T00:00:00Z", 10.0, 10.0, "2024-01-10", "00")])
    r = _readings(spark, [rd(ts=dt.datetime(2024, 1, 10, 2, tzinfo=UTC)), rd(parameter="o3", ts=dt.datetime(2024, 1, 11, tzinfo=UTC))])
    got = {x.parameter: x.diff_hours for x in SP.match_forecast_time(r, fc, tolerance_hours=3).collect()}
    assert got == {"pm25": -2.0}


def test_legacy_weighting(spark):
    # Cells at the site (0 km) and 0.5 degrees north: the exact hit weighs 1.0, not its own value.
    fc = _refined_fc(spark, [("dewpoint_2m", 10.0, "2024-01-10T00:00:00Z", 10.0, 10.0, "2024-01-10", "00"),
                             ("dewpoint_2m", 20.0, "2024-01-10T00:00:00Z", 10.5, 10.0, "2024-01-10", "00"),
                             ("dewpoint_2m", None, "2024-01-10T00:00:00Z", 9.75, 10.0, "2024-01-10", "00")])
    r = _readings(spark, [rd()])
    default = SP.build_fact(r, fc, variable="dewpoint_2m").first().forecast_value
    assert default == 10.0
    rc = r.withColumn("_ts_text", F.lit("2024-01-10T01:00:00Z"))
    legacy = SP.build_fact_compat(rc, fc, variables=["dewpoint_2m"]).first().forecast_value
    w2, w3 = 1 / _hav(10, 10, 10.5, 10) ** 2, 1 / _hav(10, 10, 9.75, 10) ** 2
    assert abs(legacy - (10 * 1.0 + 20 * w2) / (1.0 + w2 + w3)) < 1e-9


# ---------------------------------------------------------------------------- made-up odd inputs
def test_station_map_averages_values_of_any_size(spark):
    big = _readings(spark, [rd(parameter="pm25", value=1e21), rd(parameter="pm25", value=10.0)])
    row = AN.station_map(big).first()
    assert row.mean_pm25 == pytest.approx(5e20) and row.band == "red"
    assert AN.station_map(_readings(spark, [rd(parameter="pm25", value=1e17)])).first().mean_pm25 == 1e17


def test_partial_times_are_null(spark):
    rows = spark.createDataFrame([("12:00",), ("2024",), ("",), ("2024-01-02T03:04:05Z",)], "t string")
    got = [r.t for r in rows.select(AF.parse_timestamp("t").alias("t")).collect()]
    assert got[:3] == [None] * 3 and got[3] is not None


def test_only_single_json_objects_decode(spark):
    texts = ['{"value":1}', '{"value":1} junk', '{"value":1}{"value":2}', '{"value":1},{"value":2}',
             "{'value':1}", '{"value":NaN}', "[]", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.ok for r in rows.select(AF.is_json_object("t").alias("ok")).collect()] == [
        True, False, False, False, False, True, False, False]


def test_foreign_keys_in_the_listing_are_ignored(spark):
    keys = ["README.txt", "gfs.20261399/00/atmos/gfs.t00z.pgrb2.0p25.f000",
            "gfs.20260601/06/atmos/gfs.t06z.pgrb2.0p25.f000"]
    listing = spark.createDataFrame([(k,) for k in keys], "key string")
    assert [(str(r.run_date), r.cycle_hour) for r in ingest.latest_available_cycle(listing).collect()] == [
        ("2026-06-02", "06")]


def test_correlation_of_constant_readings_is_null(spark):
    fact = spark.createDataFrame([("europe", "o3", 1.0, 2.0), ("europe", "o3", 1.0, 3.0)],
                                 "region string, parameter string, actual_value double, forecast_value double")
    assert AN.weather_correlation(fact).first().correlation is None
