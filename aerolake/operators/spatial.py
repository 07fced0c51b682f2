"""The spatial and temporal weather join: stations to their nearest forecast cells, inverse
distance weighting, and matching each reading to the nearest forecast time.

Plan shape, chosen for scale:

* Neighbour search is an equi-join on coarse buckets (one bucket is as wide as the search radius),
  never a cross join. Each site is copied into its 3 x 3 neighbouring buckets; cells are not
  copied. The join shuffles both sides by bucket and adaptive execution may split a dense bucket.
  A quarter of the radius is searched first, which settles every site on a dense grid.
  The exact distance filter and a top-k window follow; Spark applies the k-limit per map task
  before shuffling by site, so only k candidates per site and task cross the network.
* Time matching never joins a reading to every forecast time. A site's candidate times depend
  only on its set of neighbour cells, so each distinct cell set gets one timeline; its forecast
  times split the time axis into nearest-time intervals, which are cut into UTC days.
* Work is sized by distinct (site, reading day), never by sites x forecast times: those site-days
  pick up their candidate intervals, weather is interpolated only for the (site, instance) pairs
  they name, and the readings are then joined once on (site, day) with a range predicate. A
  station holding a third of all rows is spread over its days, and no per-station window over
  readings is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake import constants as K
from aerolake import functions as AF
from aerolake.session import materialize

SITE = ["latitude", "longitude"]
CELL = ["grid_lat", "grid_lon"]
CYCLE = ["cycle_date", "cycle_hour"]
MOST_DEGREES = 1e6


# ---------------------------------------------------------------------------- sites and cells
def reading_sites(readings: DataFrame) -> DataFrame:
    """Distinct non-null reading coordinates."""
    return readings.select(*SITE).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).distinct()


def grid_cells(forecast: DataFrame) -> DataFrame:
    """Distinct non-null refined grid cells over all cycles and variables."""
    return forecast.select(*CELL).filter(F.col("grid_lat").isNotNull() & F.col("grid_lon").isNotNull()).distinct()


# ---------------------------------------------------------------------------- neighbour search
def _lon_buckets(radius: float, wrap: bool) -> tuple[float, int | None]:
    if not wrap:
        return radius, None
    n = max(1, int(360.0 // radius))
    return 360.0 / n, n


def _lon_bucket(lon: Column, width: float, n: int | None) -> Column:
    if n is None:
        return F.floor(lon / width)
    return F.pmod(F.floor((lon + 180.0) / width), F.lit(n))


def _on_map(places: DataFrame, lat: str, lon: str) -> DataFrame:
    """Without places whose coordinates are NaN, infinite or too large to have a bucket."""
    return places.where((F.abs(lat) <= MOST_DEGREES) & (F.abs(lon) <= MOST_DEGREES))


def radius_join(sites: DataFrame, cells: DataFrame, radius_deg: float = K.SEARCH_RADIUS_DEG,
                wrap: bool = False) -> DataFrame:
    """All (site, cell) pairs with planar distance ``<= radius_deg`` (inclusive).

    ``wrap`` measures the longitude difference the short way round the 180 degree line. Coordinates that
    are NaN, infinite or beyond any map match nothing."""
    lon_w, n = _lon_buckets(radius_deg, wrap)
    # A few bytes for each site give very many pairs, so the number of tasks must not follow from the bytes.
    tasks = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sites, cells = _on_map(sites, *SITE).repartition(tasks, *SITE), _on_map(cells, *CELL)
    if wrap:  # longitudes lie in (-180, 180]; -180 would count the cells at 180 twice
        cells = cells.filter(F.col("grid_lon") > -180.0)
    c = cells.select(*CELL, F.floor(F.col("grid_lat") / radius_deg).alias("_bla"),
                     _lon_bucket(F.col("grid_lon"), lon_w, n).alias("_blo"))
    bla = F.floor(F.col("latitude") / radius_deg)
    blo = _lon_bucket(F.col("longitude"), lon_w, n)
    offs = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    if n is None:
        near = F.array(*[F.struct((bla + i).alias("_bla"), (blo + j).alias("_blo")) for i, j in offs])
    else:
        near = F.array_distinct(F.array(*[F.struct((bla + i).alias("_bla"), F.pmod(blo + j, F.lit(n)).alias("_blo"))
                                          for i, j in offs]))
    s = sites.select(*SITE, F.inline(near))
    pairs = s.join(c, ["_bla", "_blo"], "inner")
    dist = AF.planar_distance("latitude", "longitude", "grid_lat", "grid_lon", wrap=wrap)
    return pairs.select(*SITE, *CELL, dist.alias("dist_deg")).filter(F.col("dist_deg") <= radius_deg)


def rank_neighbours(pairs: DataFrame, by: list[str] = SITE, k: int = K.NEIGHBOURS_K) -> DataFrame:
    """Number candidate cells by distance within ``by`` (ties by grid latitude, then longitude) and
    keep ranks 1..k. The filter on ``row_number`` lets Spark limit each group before the shuffle."""
    w = Window.partitionBy(*by).orderBy("dist_deg", "grid_lat", "grid_lon")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def nearest_grid_join(sites: DataFrame, cells: DataFrame, k: int = K.NEIGHBOURS_K,
                      radius_deg: float = K.SEARCH_RADIUS_DEG, wrap: bool = False) -> DataFrame:
    """The ``k`` nearest cells of each site within the radius, ranked, with haversine km.

    Sites with no cell in range give no rows. Each site is first compared with the cells within a quarter of
    the radius; only the sites that have fewer than ``k`` there are compared with all cells in range."""
    sites, cells = materialize(sites, "sites"), materialize(cells, "cells")
    close = materialize(rank_neighbours(radius_join(sites, cells, radius_deg / 4, wrap), SITE, k), "close-cells")
    # the margin keeps rounding at the edge of the quarter from hiding a cell that is as near
    settled = close.filter((F.col("rank") == k) & (F.col("dist_deg") < radius_deg / 4 * 0.999)).select(*SITE)
    others = rank_neighbours(radius_join(sites.join(settled, SITE, "left_anti"), cells, radius_deg, wrap), SITE, k)
    ranked = close.join(settled, SITE, "left_semi").unionByName(others)
    return ranked.select(*SITE, F.col("rank").cast("int").alias("rank"), *CELL, "dist_deg",
                         AF.haversine_km("latitude", "longitude", "grid_lat", "grid_lon").alias("distance_km"))


def site_cell_sets(readings: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each distinct set of neighbour cells with its sites, their timed readings and the forecast times at
    which one of its cells has a temperature row: how many timelines the time matching keeps, and how long."""
    near = nearest_grid_join(reading_sites(readings), grid_cells(forecast))
    sites = near.groupBy(*SITE).agg(F.sort_array(F.collect_list(F.struct(*CELL))).alias("cells"))  # 4 cells at most
    timed = readings.groupBy(*SITE).agg(F.count("timestamp").alias("n"))
    sets = materialize(sites.join(timed, SITE).groupBy("cells").agg(
        F.count("*").alias("sites"), F.sum("n").alias("readings")), "cell-sets")
    instance = ["cycle_date", "cycle_hour", "forecast_time"]
    members = sets.select("cells", F.inline("cells"))
    known = forecast.where("variable = 'temp_2m'").join(members.select(*CELL).distinct(), CELL, "left_semi")
    times = (known.select(*CELL, *instance).distinct().join(members, CELL)
             .select("cells", *instance).distinct().groupBy("cells").agg(F.count("*").alias("forecast_times")))
    return sets.join(times, "cells", "left").select(
        "cells", "sites", "readings", F.coalesce("forecast_times", F.lit(0)).alias("forecast_times"))


# ---------------------------------------------------------------------------- interpolation
def cell_weather(forecast: DataFrame, variables: list[str], neighbours: DataFrame) -> DataFrame:
    """Only the cells in ``neighbours`` are aggregated: a small part of a global grid.

    Per cell, cycle and forecast time, for each variable: the sum, count and maximum of its
    non-null values and its row count. Interpolation only needs these: a cell's rows share one
    weight, so ``sum(v * w) = w * sum(v)``. Collapsing the long rows first makes the join with
    the sites as many times smaller as there are variables."""
    f = forecast.filter(F.col("variable").isin(*variables)).join(
        neighbours.select(*CELL).distinct(), CELL, "left_semi")
    aggs = []
    for v in variables:
        hit = F.col("variable") == v
        val = F.when(hit, F.col("value"))
        aggs += [F.sum(val).alias(f"_s_{v}"), F.count(val).alias(f"_n_{v}"), F.max(val).alias(f"_m_{v}"),
                 F.count_if(hit).alias(f"_c_{v}")]
    return (f.groupBy(*CELL, *CYCLE, "forecast_time").agg(*aggs)
            .withColumn("ft", AF.parse_timestamp("forecast_time")))


def _idw_sums(v: str, km: Column, power: int) -> tuple[Column, Column, Column]:
    """(interpolated value, cells with a value, rows) of variable ``v`` over joined cell sums."""
    n, sv, mv, cv = F.col(f"_n_{v}"), F.col(f"_s_{v}"), F.col(f"_m_{v}"), F.col(f"_c_{v}")
    has = n > 0
    w = AF.idw_weight(km, power)
    exact = F.max(F.when(has & (km == 0.0), mv))
    num = F.sum(F.when(has, sv * w))
    den = F.sum(F.when(has, n * w))
    return F.coalesce(exact, F.try_divide(num, den)), F.count_if(has), F.coalesce(F.sum(cv), F.lit(0))


def _site_weather(near: DataFrame, cells: DataFrame, variables: list[str], join_on: list[str],
                  power: int) -> DataFrame:
    rows = near.join(cells, join_on, "inner")
    aggs = []
    for v in variables:
        val, used, present = _idw_sums(v, F.col("distance_km"), power)
        aggs += [val.alias(f"forecast_{v}"), used.alias(f"_used_{v}"), present.alias(f"_rows_{v}")]
    return rows.groupBy(*SITE, *CYCLE, "ft").agg(*aggs)


def idw_interpolate(neighbours: DataFrame, forecast: DataFrame,
                    variables: list[str] = K.WEATHER_VARIABLES, power: int = K.IDW_POWER) -> DataFrame:
    """Interpolated value per site, cycle, forecast time and variable: ``sum(v*w) / sum(w)`` with
    ``w = 1/km^power`` over the site's cells that have a value; a cell at 0 km gives its own value.
    ``cells_used`` counts the cells with a value; a group whose cells are all null is kept with a
    null value. Groups exist where at least one of the site's cells has a row."""
    variables = list(variables)
    # Every site meets every instant, so the result is far larger than the weather of the cells. That is dealt
    # out by instant and meets the sites there (a few short rows for each), and nothing larger is shuffled.
    cw = cell_weather(forecast, variables, neighbours).drop("forecast_time").repartition(*CYCLE, "ft")
    near = F.broadcast(neighbours.select(*SITE, *CELL, "distance_km"))
    wide = _site_weather(near, cw, variables, CELL, power)
    long = wide.select(*SITE, *CYCLE, "ft", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"forecast_{v}").alias("value"),
                 F.col(f"_used_{v}").cast("int").alias("cells_used"), F.col(f"_rows_{v}").alias("_rows"))
        for v in variables])))
    return (long.filter(F.col("_rows") > 0)
            .select(*SITE, *CYCLE, F.col("ft").alias("forecast_time"), "variable", "value", "cells_used"))


# ---------------------------------------------------------------------------- time matching
def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def cell_sets(neighbours: DataFrame) -> DataFrame:
    """Each site's neighbour cells as one sorted array (``cells``), the key of its time structure:
    sites that share their cells share their forecast times, so timelines are built once per set."""
    return neighbours.groupBy(*SITE).agg(F.array_sort(F.collect_list(F.struct(*CELL))).alias("cells"))


def set_timelines(sets: DataFrame, forecast: DataFrame, match_variable: str) -> DataFrame:
    """Per cell set, the forecast instances at which one of its cells has a ``match_variable`` row:
    one row per distinct forecast time, carrying the latest cycle that offers it.

    The latest cycle is found as the largest cycle start instant (a hash aggregation), and its text
    columns come from a lookup with one row per cycle."""
    start = AF.cycle_start("cycle_date", "cycle_hour")
    rows = forecast.filter(F.col("variable") == match_variable)
    members = sets.select("cells").distinct().select("cells", F.inline("cells"))
    near = rows.join(members.select(*CELL).distinct(), CELL, "left_semi")
    cell_times = (near.select(*CELL, start.alias("cs"), AF.parse_timestamp("forecast_time").alias("ft"))
                  .filter(F.col("ft").isNotNull()).distinct())
    cycles = rows.groupBy(start.alias("cs")).agg(F.max(F.struct(*CYCLE)).alias("_c")).select(
        "cs", F.col("_c.cycle_date").alias("cycle_date"), F.col("_c.cycle_hour").alias("cycle_hour"))
    best = members.join(cell_times, CELL, "inner").groupBy("cells", "ft").agg(F.max("cs").alias("cs"))
    return best.join(cycles, "cs", "inner").select("cells", "ft", *CYCLE)


def nearest_time_intervals(timelines: DataFrame, key: str = "cells") -> DataFrame:
    """Per timeline, the interval of reading times for which each forecast time is the nearest.

    For sorted times t1 < ... < tn, time ti wins readings r with
    ``(t(i-1) + ti)/2 < r <= (ti + t(i+1))/2`` (ties go to the earlier time); the outer intervals are
    unbounded. Bounds are doubled microseconds (``lo2``, ``hi2``, null when unbounded) so midpoints
    stay exact. Each interval is cut into the UTC days it touches (``day``), between the first and
    last forecast day, for an equi-join with reading days."""
    w = Window.partitionBy(key).orderBy("ft")
    wall = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = _micros(F.col("ft"))
    iv = timelines.select(
        key, "ft", *CYCLE,
        (_micros(F.lag("ft").over(w)) + t).alias("lo2"),
        (t + _micros(F.lead("ft").over(w))).alias("hi2"),
        F.to_date(F.min("ft").over(wall)).alias("first_day"),
        F.to_date(F.max("ft").over(wall)).alias("last_day"))
    lo_day = F.coalesce(F.to_date(F.timestamp_micros(F.floor(F.col("lo2") / 2).cast("long"))), F.col("first_day"))
    hi_day = F.coalesce(F.to_date(F.timestamp_micros(F.ceil(F.col("hi2") / 2).cast("long"))), F.col("last_day"))
    return iv.select(
        key, "first_day", "last_day", "lo2", "hi2", F.col("ft").alias("forecast_timestamp"), *CYCLE,
        F.explode(F.sequence(F.greatest(lo_day, F.col("first_day")), F.least(hi_day, F.col("last_day")))).alias("day"))


def site_day_intervals(readings: DataFrame, neighbours: DataFrame, forecast: DataFrame, match_variable: str,
                       keep_unmatched: bool = False) -> DataFrame:
    """For every distinct (site, reading day): the rank-1 cell and the candidate nearest-time
    intervals of that day. Sized by distinct reading days, not by readings or by sites x times."""
    nearest = neighbours.filter(F.col("rank") == 1).select(
        *SITE, F.col("grid_lat").alias("nearest_grid_lat"), F.col("grid_lon").alias("nearest_grid_lon"),
        "distance_km")
    sets = cell_sets(neighbours)
    iv = nearest_time_intervals(set_timelines(sets, forecast, match_variable))
    bounds = iv.select("cells", "first_day", "last_day").distinct()
    site_info = nearest.join(sets, SITE, "inner").join(bounds, "cells", "left")

    days = readings.select(*SITE, F.to_date("timestamp").alias("day")).distinct()
    sd = days.join(site_info, SITE, "left" if keep_unmatched else "inner")
    # greatest/least skip nulls, so an untimed reading day must stay null explicitly.
    clamp = F.when(F.col("day").isNotNull(), F.least(F.greatest("day", "first_day"), "last_day"))
    sd = sd.withColumn("_dc", clamp).drop("first_day", "last_day")
    ivd = iv.drop("first_day", "last_day").withColumnRenamed("day", "_dc")
    return sd.join(ivd, ["cells", "_dc"], "left").drop("_dc", "cells")


def interpolate_instances(instances: DataFrame, neighbours: DataFrame, forecast: DataFrame,
                          variables: list[str], power: int = K.IDW_POWER) -> DataFrame:
    """Interpolated ``forecast_<variable>`` columns for given (site, cycle, forecast time) rows,
    from the site's neighbour cells, in one aggregation over all variables."""
    need = instances.select(*SITE, *CYCLE, F.col("forecast_timestamp").alias("ft")).filter(
        F.col("ft").isNotNull()).distinct()
    cw = cell_weather(forecast, variables, neighbours).drop("forecast_time")
    near = need.join(neighbours.select(*SITE, *CELL, "distance_km"), SITE, "inner")
    out = _site_weather(near, cw, variables, [*CELL, *CYCLE, "ft"], power)
    return out.select(*SITE, *CYCLE, F.col("ft").alias("forecast_timestamp"), *[f"forecast_{v}" for v in variables])


def weather_at_readings(readings: DataFrame, forecast: DataFrame, variables: list[str] = (K.PRIMARY_VARIABLE,),
                        match_variable: str = K.PRIMARY_VARIABLE, k: int = K.NEIGHBOURS_K,
                        radius_deg: float = K.SEARCH_RADIUS_DEG, wrap: bool = False,
                        keep_unmatched: bool = False, tolerance_hours: float | None = None) -> DataFrame:
    """Each refined reading with its nearest cell and weather interpolated at the matched time.

    Returns the reading columns plus nearest_grid_lat/lon, distance_km, forecast_timestamp,
    cycle_date, cycle_hour and ``forecast_<variable>`` for each variable. Readings whose site has
    no cell are dropped unless ``keep_unmatched``; readings with a null time, or whose cells have no
    ``match_variable`` row, keep null forecast fields, as do matches further than
    ``tolerance_hours`` from the reading when a tolerance is given. Each reading meets exactly one
    interval, so rows are never multiplied, and the readings are shuffled once."""
    variables = list(variables)
    value_cols = [f"forecast_{v}" for v in variables]
    # The neighbour table (k rows per site) feeds four branches; it is materialized once.
    neighbours = materialize(nearest_grid_join(reading_sites(readings), grid_cells(forecast), k, radius_deg, wrap))
    sd = site_day_intervals(readings, neighbours, forecast, match_variable, keep_unmatched)
    vals = interpolate_instances(sd, neighbours, forecast, variables)
    sd = sd.join(vals, [*SITE, *CYCLE, "forecast_timestamp"], "left")

    r = readings.withColumn("_day", F.to_date("timestamp")).withColumn("_r2", _micros(F.col("timestamp")) * 2)
    cond = [r["latitude"] == sd["latitude"], r["longitude"] == sd["longitude"], r["_day"].eqNullSafe(sd["day"])]
    inside = ((sd["lo2"].isNull() | (r["_r2"] > sd["lo2"])) & (sd["hi2"].isNull() | (r["_r2"] <= sd["hi2"])))
    joined = r.join(sd, cond + [inside], "inner")
    keep = [r[c] for c in readings.columns]
    near = [sd[c] for c in ["nearest_grid_lat", "nearest_grid_lon", "distance_km"]]
    timed = [sd[c] for c in ["forecast_timestamp", *CYCLE, *value_cols]]
    if tolerance_hours is not None:
        gap = F.abs(_micros(sd["forecast_timestamp"]) - _micros(r["timestamp"]))
        ok = gap <= F.lit(int(tolerance_hours * 3_600_000_000))
        timed = [F.when(ok, sd[n]).alias(n) for n in ["forecast_timestamp", *CYCLE, *value_cols]]
    return joined.select(*keep, *near, *timed)


def primary_forecast(df: DataFrame, variable: str = K.PRIMARY_VARIABLE) -> Column:
    """The column used as ``forecast_value``: the preferred variable, else the first forecast column
    by name, else null. The choice is made when the plan is built."""
    cols = sorted(c for c in df.columns if c.startswith("forecast_") and c not in ("forecast_timestamp", "forecast_value"))
    if f"forecast_{variable}" in df.columns:
        return F.col(f"forecast_{variable}")
    if cols:
        return F.col(cols[0])
    return F.lit(None).cast("double")


def fact_projection(df: DataFrame, forecast_value: Column) -> DataFrame:
    """The fourteen fact columns."""
    return df.select(
        "station_id", "parameter", F.col("value").alias("actual_value"), "unit",
        F.col("timestamp").alias("reading_timestamp"), forecast_value.alias("forecast_value"),
        "forecast_timestamp", "nearest_grid_lat", "nearest_grid_lon", "distance_km", "country", "city",
        AF.assign_region("latitude", "longitude").alias("region"),
        AF.event_date("timestamp").alias("event_date"))


def build_fact(readings: DataFrame, forecast: DataFrame, variable: str = K.PRIMARY_VARIABLE,
               wrap: bool = False, keep_unmatched: bool = False, k: int = K.NEIGHBOURS_K,
               radius_deg: float = K.SEARCH_RADIUS_DEG) -> DataFrame:
    """The fact table: each refined reading with ``variable`` interpolated from its k nearest cells
    at the nearest forecast time, plus its nearest cell, region and date."""
    m = weather_at_readings(readings, forecast, [variable], variable, k, radius_deg, wrap, keep_unmatched)
    return fact_projection(m, primary_forecast(m, variable))


def fact_all_variables(readings: DataFrame, forecast: DataFrame, variables: list[str] = K.WEATHER_VARIABLES,
                       match_variable: str = K.PRIMARY_VARIABLE) -> DataFrame:
    """Fact rows carrying every interpolated weather variable at the matched forecast time."""
    m = weather_at_readings(readings, forecast, variables, match_variable)
    return m.select(
        "station_id", "parameter", F.col("value").alias("actual_value"),
        F.col("timestamp").alias("reading_timestamp"), "forecast_timestamp",
        *[f"forecast_{v}" for v in variables],
        AF.assign_region("latitude", "longitude").alias("region"), AF.event_date("timestamp").alias("event_date"))


def match_forecast_time(readings: DataFrame, forecast: DataFrame, match_variable: str = K.PRIMARY_VARIABLE,
                        tolerance_hours: float | None = None) -> DataFrame:
    """Each timed reading with the nearest forecast instance at its cells and the signed gap in hours
    (readings whose nearest instance is further than ``tolerance_hours`` are left out)."""
    m = weather_at_readings(readings, forecast, [match_variable], match_variable, tolerance_hours=tolerance_hours)
    m = m.filter(F.col("forecast_timestamp").isNotNull() & F.col("timestamp").isNotNull())
    gap = (_micros(F.col("forecast_timestamp")) - _micros(F.col("timestamp"))) / 3.6e9
    return m.select("station_id", "parameter", F.col("timestamp").alias("reading_timestamp"),
                    "forecast_timestamp", "cycle_date", "cycle_hour", gap.alias("diff_hours"))


def station_wind(readings: DataFrame, forecast: DataFrame) -> DataFrame:
    """Wind speed and the bearing it blows from at each fact reading, from interpolated u and v."""
    m = weather_at_readings(readings, forecast, ["wind_u_10m", "wind_v_10m"], K.PRIMARY_VARIABLE)
    u, v = F.col("forecast_wind_u_10m"), F.col("forecast_wind_v_10m")
    return m.select("station_id", "parameter", F.col("timestamp").alias("reading_timestamp"),
                    u.alias("wind_u"), v.alias("wind_v"), AF.wind_speed(u, v).alias("wind_speed"),
                    AF.wind_direction(u, v).alias("wind_dir_deg"))


def levels_by_wind(readings: DataFrame, forecast: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Readings, mean level and share above the safe threshold per station, pollutant and wind direction.

    The eight sectors are centred on their bearings and include their lower bound. Calm air has no
    direction and is left out, as are readings that are negative, NaN or not in micrograms. A
    pollutant without a threshold has a null share."""
    m = weather_at_readings(readings, forecast, ["wind_u_10m", "wind_v_10m"], K.PRIMARY_VARIABLE)
    u, v = F.col("forecast_wind_u_10m"), F.col("forecast_wind_v_10m")
    sector = F.floor((AF.wind_direction(u, v) + 22.5) / 45).cast("int") % 8
    speed = AF.wind_speed(u, v)
    valid = F.col("unit").isin("ug/m3", "µg/m³") & (F.col("value") >= 0) & ~F.isnan("value") & (speed > 0) & ~F.isnan(speed)
    safe = pollutants.select(F.col("pollutant_code").alias("parameter"), "safe_threshold")
    names = F.array(*[F.lit(n) for n in K.WIND_SECTORS])
    return (m.where(valid).join(safe, "parameter", "left")
            .groupBy("station_id", "parameter", F.get(names, sector).alias("wind_from"))
            .agg(F.count("*").alias("readings"), F.avg("value").alias("mean_value"),
                 F.avg((F.col("value") > F.col("safe_threshold")).cast("double")).alias("share_above")))


# ---------------------------------------------------------------------------- legacy behaviour
def pivot_weather(forecast: DataFrame, variables: list[str] = K.WEATHER_VARIABLES) -> DataFrame:
    """Wide forecast: one row per cell, forecast time and cycle, one column per listed variable
    holding the smallest value (NaN above every number). Columns come from the list, never from
    the data, so no extra pass is needed to find them."""
    f = forecast.filter(F.col("variable").isin(*variables) & F.col("grid_lat").isNotNull()
                        & F.col("grid_lon").isNotNull())
    # One aggregation: pivot() would first keep a row for each variable, which takes many times the memory.
    return f.groupBy(*CELL, "forecast_time", *CYCLE).agg(
        *[F.min(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in variables])


def build_fact_compat(readings: DataFrame, forecast: DataFrame, variables: list[str] = K.WEATHER_VARIABLES,
                      k: int = K.NEIGHBOURS_K, radius_deg: float = K.SEARCH_RADIUS_DEG,
                      preferred: str = "2t") -> DataFrame:
    """The fact as the legacy job computed it, for comparing migrated results.

    * Neighbour slots are ranked per (station, time) across pollutants, so simultaneous
      pollutants share k cells (ties by cell, then parameter) and some readings vanish.
    * Every stored cycle and time of a cell is pooled into one average.
    * ``forecast_value`` looks for the variable ``preferred`` (absent after renaming), so the first
      forecast column by name wins: the dew point.
    * Exact hits weigh 1.0, null values keep their weight in a denominator shared by all variables.
    * Nearest-cell fields are null and ``forecast_timestamp`` repeats the reading time.

    Pooling is computed exactly from per-cell sums: ``sum(v*w)`` over a cell's rows is
    ``w * sum(v)`` and ``sum(w)`` is ``w * rows``, so no reading is joined to every stored time.
    ``readings`` should carry ``_ts_text`` (see ``refine_readings(keep_text=True)``), since two
    compat rows may share location, parameter and instant."""
    neighbours = nearest_grid_join(reading_sites(readings), grid_cells(forecast), k, radius_deg)
    cand = readings.join(neighbours.select(*SITE, *CELL, "dist_deg", "distance_km"), SITE, "inner")
    tie = [c for c in ("parameter", "location", "_ts_text") if c in readings.columns]
    w = Window.partitionBy("station_id", "timestamp").orderBy("dist_deg", "grid_lat", "grid_lon", *tie)
    slots = cand.withColumn("_slot", F.row_number().over(w)).filter(F.col("_slot") <= k)

    present = sorted(variables)
    wide = pivot_weather(forecast, present)
    per_cell = wide.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_rows"),
                                       *[F.sum(v).alias(f"_s_{v}") for v in present])
    j = slots.join(per_cell, CELL, "left")
    wt = AF.idw_weight_compat("distance_km")
    rows = F.coalesce(F.col("_rows"), F.lit(1))
    key = ["location", "parameter", "_ts_text"] if "_ts_text" in readings.columns else readings.columns
    first = [F.first(c).alias(c) for c in readings.columns if c not in key]
    agg = j.groupBy(*key).agg(*first, F.sum(wt * rows).alias("_den"),
                              *[F.sum(wt * F.col(f"_s_{v}")).alias(f"_n_{v}") for v in present])
    chosen = f"forecast_{preferred}" if preferred in present else f"forecast_{present[0]}"
    out = agg.withColumns({f"forecast_{v}": F.try_divide(F.col(f"_n_{v}"), F.col("_den")) for v in present})
    out = out.withColumns({"forecast_timestamp": F.col("timestamp"), "nearest_grid_lat": F.lit(None).cast("double"),
                           "nearest_grid_lon": F.lit(None).cast("double"), "distance_km": F.lit(None).cast("double")})
    return fact_projection(out, F.col(chosen))
