"""Places that smoke from a hazardous reading will reach on the wind.

How far the wind carries differs from reading to reading, so the search for places has no common radius. On
the unit sphere, space is cut into cubes at several sizes. A reading looks into one cube of the smallest size
that is as wide as its reach; places are entered into their own cube of every size and all 26 around it.
There is no seam at the poles or at 180 degrees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake import constants as K
from aerolake import functions as AF
from aerolake.operators import spatial as SP

SIZES = 12               # cubes are 2, 1, 1/2 ... earth radii wide, the smallest about 6 km
HOURS_AHEAD = 6.0
HALF_ANGLE_DEG = 22.5
KM_PER_HOUR = 3.6        # a wind of one metre a second


def _cube(lat: Column, lon: Column, size: Column) -> list[Column]:
    """The cube of a point: its size, then its place along each axis."""
    phi, lam = F.radians(lat), F.radians(lon)
    axes = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return [size.alias("size"), *[F.floor(x * F.pow(F.lit(2.0), size - 1)).alias(n) for x, n in zip(axes, "xyz")]]


def bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial great-circle bearing from the first point to the second, in (-180, 180]."""
    p1, p2, d = F.radians(lat1), F.radians(lat2), F.radians(lon2 - lon1)
    return F.degrees(F.atan2(F.sin(d) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(d)))


def downwind_places(sources: DataFrame, places: DataFrame, hours: float = HOURS_AHEAD,
                    half_angle_deg: float = HALF_ANGLE_DEG) -> DataFrame:
    """Each row of ``sources`` (``latitude``, ``longitude``, ``wind_speed`` in m/s, ``wind_dir_deg``, from where it
    blows) with every row of ``places`` (``place_latitude``, ``place_longitude``) that its air reaches within
    ``hours``, with ``distance_km`` and ``hours_away``.

    A place counts if its bearing is at most ``half_angle_deg`` off the wind, which is taken as constant. A place
    at the source itself does not count, nor do calm air and coordinates that are not on the map."""
    known = lambda df, *cs: df.where(" and ".join(f"abs({c}) <= {SP.MOST_DEGREES}" for c in cs))
    sources = known(sources, "latitude", "longitude", "wind_dir_deg").where("wind_speed > 0 and not isnan(wind_speed)")
    places = known(places, "place_latitude", "place_longitude")
    reach = F.col("wind_speed") * (KM_PER_HOUR * hours / K.EARTH_RADIUS_KM)  # an arc, longer than its chord
    size = F.least(F.greatest(F.floor(1 - F.log2(reach) - 1e-9), F.lit(0)), F.lit(SIZES - 1)).cast("int")
    sources = sources.select("*", F.struct(*_cube(F.col("latitude"), F.col("longitude"), size)).alias("cube"))

    near = F.expr("flatten(flatten(transform(array(-1, 0, 1), i -> transform(array(-1, 0, 1), j -> transform("
                  "array(-1, 0, 1), k -> named_struct('size', size, 'x', x + i, 'y', y + j, 'z', z + k))))))")
    entered = places.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1)))).select(
        *places.columns, *_cube(F.col("place_latitude"), F.col("place_longitude"), F.col("step")))
    entered = entered.select(*places.columns, F.explode(near).alias("cube"))

    ends = [F.col(c) for c in ("latitude", "longitude", "place_latitude", "place_longitude")]
    met = sources.join(entered, "cube").drop("cube").withColumn("distance_km", AF.haversine_km(*ends))
    met = met.withColumn("hours_away", F.col("distance_km") / (KM_PER_HOUR * F.col("wind_speed")))
    off = F.abs(F.pmod(bearing(*ends) - F.col("wind_dir_deg"), F.lit(360.0)) - 180.0)  # it blows the other way
    turned = F.least(off, 360.0 - off)
    return met.where((F.col("distance_km") > 0) & (F.col("hours_away") <= hours) & (turned <= half_angle_deg))


def downwind_warnings(readings: DataFrame, forecast: DataFrame, stations: DataFrame) -> DataFrame:
    """The stations that smoke will reach within six hours, for every hazardous particulate reading.

    Only the hazardous readings are joined to the weather."""
    hazards = readings.where(F.col("parameter").isin(*K.HAZARD_PARAMETERS) & (F.col("value") > K.HAZARD_THRESHOLD)
                             & ~F.isnan("value"))
    wind = SP.weather_at_readings(hazards, forecast, ["wind_u_10m", "wind_v_10m"], K.PRIMARY_VARIABLE)
    u, v = F.col("forecast_wind_u_10m"), F.col("forecast_wind_v_10m")
    sources = wind.select("station_id", "location", "parameter", F.col("timestamp").alias("reading_timestamp"), "value",
                          "latitude", "longitude", AF.wind_speed(u, v).alias("wind_speed"),
                          AF.wind_direction(u, v).alias("wind_dir_deg"))
    places = stations.select(F.col("station_id").alias("warned_station_id"), "name",
                             F.col("latitude").alias("place_latitude"), F.col("longitude").alias("place_longitude"))
    return downwind_places(sources, places).where("name <> location").select(
        "station_id", "parameter", "reading_timestamp", "value", "warned_station_id", "distance_km", "hours_away")
