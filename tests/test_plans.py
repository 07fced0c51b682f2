"""Physical plan checks: the weather join never plans a Cartesian or nested-loop join and no job
runs Python per row; filters and column pruning reach the Parquet scans."""

import pytest

from aerolake.operators import quality as Q
from aerolake.operators import refine as R
from aerolake.operators import spatial as SP
from aerolake.plans import batch as B
from aerolake.session import load_source
from tests.helpers import data_dir

SF = "sf0.01"
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fact_plan", "build_fact_wrapped", "fact_keep_unmatched", "fact_all_variables",
                                  "match_forecast_time", "station_cycle_weather", "radius_join", "nearest_grid_cells",
                                  "build_fact_compat", "star_join", "quality_report", "duplicate_report",
                                  "decode_stream_records", "flatten_api_results", "expand_grid_messages",
                                  "metric_alarms", "station_map", "clean_archive"])
def test_no_cross_join_or_python(spark, name):
    plan = _plan(getattr(B, name)(spark, data_dir(SF)))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_refinement_pushes_filters_and_prunes(spark):
    r = B.refined_readings(spark, data_dir(SF)).select("station_id", "value")
    plan = _plan(r)
    assert "PushedFilters: [IsNotNull(value), IsNotNull(latitude), IsNotNull(longitude)]" in plan
    f = B.refined_forecast(spark, data_dir(SF)).filter("variable = 'temp_2m'").select("grid_lat", "grid_lon")
    plan = _plan(f)
    assert "EqualTo(variable,temp_2m)" in plan
    # Only key columns are needed, so the survivor's value is never read.
    assert "ReadSchema: struct<variable:string,latitude:double,longitude:double," in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = _plan(B.nearest_grid_cells(spark, data_dir(SF)))
    assert "WindowGroupLimit" in plan


def test_site_weather_is_not_shuffled_by_site(spark):
    """The weather of all sites is many times that of the cells, so only the cells' may be shuffled."""
    near = spark.createDataFrame([(1.0, 2.0, 1.0, 2.0, 5.0), (1.0, 2.0, 1.0, 2.5, 50.0)],
                                 "latitude double, longitude double, grid_lat double, grid_lon double, distance_km double")
    forecast = spark.createDataFrame(
        [("temp_2m", 280.0, "2026-06-01T00:00:00", 1.0, 2.0, "20260601", "00")],
        "variable string, value double, forecast_time string, grid_lat double, grid_lon double, cycle_date string, cycle_hour string")
    weather = SP.idw_interpolate(near, forecast)
    assert "hashpartitioning(latitude" not in weather._jdf.queryExecution().executedPlan().toString()
    assert [(r["value"], r["cells_used"]) for r in weather.collect()] == [(280.0, 1)]


def test_wide_forecast_takes_one_aggregation(spark):
    rows = [("temp_2m", 280.0), ("temp_2m", None), ("dew_point_2m", None)]
    forecast = spark.createDataFrame(rows, "variable string, value double").selectExpr(
        "*", "1D as grid_lat", "2D as grid_lon", "'t' as forecast_time", "'20260601' as cycle_date", "'00' as cycle_hour")
    wide = SP.pivot_weather(forecast, ["temp_2m", "dew_point_2m"])
    assert _plan(wide).count("Exchange hashpartitioning") == 1
    assert [tuple(r)[-2:] for r in wide.collect()] == [(280.0, None)]


def test_neighbour_search_is_dealt_over_all_tasks(spark):
    """A few bytes of sites meet very many cells, so the search must not end up in one task."""
    sites = spark.range(200).selectExpr("id / 100D as latitude", "id / 90D as longitude").distinct()
    cells = spark.range(400).selectExpr("floor(id / 20) / 4D as grid_lat", "id % 20 / 4D as grid_lon")
    found = SP.radius_join(sites, cells)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_duplicates_are_counted_without_shuffling_texts(spark):
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, 1.0), ("a", "", 0.0), ("a", None, -2.0), (None, None, None)]
    counts = Q.duplicate_counts("t", spark.createDataFrame(rows, "place string, kind string, value double"), ["place", "kind"])
    assert [tuple(r) for r in counts.collect()] == [("t", 6, 4, 2, 1)]
    assert "hashpartitioning(place" not in _plan(counts)


@pytest.mark.parametrize("compat", [False, True])
def test_files_are_not_sorted_whole_for_deduplication(spark, compat):
    """A part of a file can unpack to gigabytes, so rows are dealt out by key before any sort, and only once."""
    for table, refine in (("raw_readings", R.refine_readings), ("raw_forecast", R.refine_forecast)):
        plan = _plan(refine(load_source(spark, data_dir(SF), table), compat=compat))
        assert "Sort" in plan and plan.rindex("Exchange") > plan.rindex("Sort")
        assert plan.count("Exchange hashpartitioning") == 1
