"""Properties checked on generated inputs: the bucketed neighbour search equals a brute-force
cross join, the exact top-n equals a sort, interpolation stays within its inputs and
deduplication does not depend on partitioning."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.operators import refine as R
from aerolake.operators import spatial as SP
from aerolake.sources import files
from tests.test_cases import raw_df, raw_row

coord = st.tuples(st.integers(-360, 360).map(lambda x: x / 4.0), st.integers(-720, 719).map(lambda x: x / 4.0))


def _brute(sites, cells, radius, wrap):
    out = set()
    for la, lo in sites:
        for ga, go in cells:
            dlon = abs(lo - go)
            if wrap:
                dlon = min(dlon, 360 - dlon)
            d = math.sqrt((la - ga) * (la - ga) + dlon * dlon)
            if d <= radius:
                out.add((la, lo, ga, go))
    return out


@settings(max_examples=6, deadline=None)
@given(st.lists(coord, min_size=1, max_size=25, unique=True), st.lists(coord, min_size=1, max_size=60, unique=True),
       st.sampled_from([0.5, 2.0, 7.5]), st.booleans())
def test_bucket_join_equals_cross_join(spark, sites, cells, radius, wrap):
    cells = [(a, b if b <= 180 else b - 360) for a, b in cells]
    s = spark.createDataFrame([(float(a), float(b)) for a, b in sites], "latitude double, longitude double")
    c = spark.createDataFrame([(float(a), float(b)) for a, b in cells], "grid_lat double, grid_lon double")
    got = {(r.latitude, r.longitude, r.grid_lat, r.grid_lon) for r in SP.radius_join(s, c, radius, wrap).collect()}
    assert got == _brute(sites, cells, radius, wrap)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(0.1, 200.0), st.floats(-50.0, 350.0)), min_size=1, max_size=4))
def test_idw_between_inputs(spark, cells):
    nb = spark.createDataFrame([(0.0, 0.0, float(i), 0.0, km) for i, (km, _) in enumerate(cells)],
                               "latitude double, longitude double, grid_lat double, grid_lon double, distance_km double")
    fc = spark.createDataFrame([("temp_2m", v, "2024-01-10T00:00:00Z", float(i), 0.0, "2024-01-10", "00")
                                for i, (_, v) in enumerate(cells)],
                               "variable string, value double, forecast_time string, grid_lat double, grid_lon double, "
                               "cycle_date string, cycle_hour string")
    v = SP.idw_interpolate(nb, fc, ["temp_2m"]).first().value
    vals = [x for _, x in cells]
    assert min(vals) - 1e-9 <= v <= max(vals) + 1e-9


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_dedup_independent_of_partitioning(spark, parts):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [raw_row(location=f"loc_{i % 5}", value=float(i % 7), arrival_time=t0 + dt.timedelta(minutes=i % 13),
                    timestamp=f"2024-01-01T0{i % 3}:00:00Z") for i in range(300)]
    base = R.refine_readings(raw_df(spark, rows)).orderBy("location", "timestamp").collect()
    got = R.refine_readings(raw_df(spark, rows).repartition(parts)).orderBy("location", "timestamp").collect()
    assert got == base
    again = R.refine_readings(raw_df(spark, rows).union(raw_df(spark, rows))).orderBy("location", "timestamp").collect()
    assert again == base


def test_nearest_cells_equal_a_search_of_the_whole_radius(spark):
    """Sites on a dense grid, at its edge, among scattered cells and far from any; equal distances included."""
    sites = [(x / 4, y / 4) for x in range(-6, 14) for y in range(-6, 14)] + [(20.1, 20.1), (60.0, 60.0)]
    cells = [(x / 4, y / 4) for x in range(8) for y in range(8)] + [(20.0, 20.0), (20.5, 20.0), (21.0, 21.0)]
    s = spark.createDataFrame(sites, "latitude double, longitude double")
    c = spark.createDataFrame(cells, "grid_lat double, grid_lon double")
    whole = SP.rank_neighbours(SP.radius_join(s, c))
    columns = ["latitude", "longitude", "rank", "grid_lat", "grid_lon"]
    got = sorted(tuple(r) for r in SP.nearest_grid_join(s, c).select(*columns).collect())
    assert got == sorted(tuple(r) for r in whole.select(*columns).collect())
