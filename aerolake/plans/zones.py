"""Zone layout of one lakehouse root and the writes at zone boundaries.

Every job writes below a caller-supplied root::

    <root>/refined/air_quality                 refined readings (unpartitioned)
    <root>/refined/weather_forecast            refined forecast (cycle_date, cycle_hour)
    <root>/curated/fact_air_quality_weather    fact (event_date, region)
    <root>/curated/dim_station | dim_date | dim_pollutant
    <root>/curated/reading_history             archive and live readings (year, month)
    <root>/errors/stream                       undecodable stream records
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from aerolake.sources import files

log = logging.getLogger("aerolake")

REFINED_READINGS = "refined/air_quality"
REFINED_FORECAST = "refined/weather_forecast"
FACT = "curated/fact_air_quality_weather"
DIM_STATION = "curated/dim_station"
DIM_DATE = "curated/dim_date"
DIM_POLLUTANT = "curated/dim_pollutant"
HISTORY = "curated/reading_history"
ERRORS = "errors/stream"
ALERTS = "curated/hazard_alerts"
ARCHIVE = "raw/reading_archive"


def path(root: str, zone_table: str) -> str:
    return f"{root.rstrip('/')}/{zone_table}"


def write_counted(df: DataFrame, dest: str, by: list[str] | None = None, dynamic: bool = False,
                  name: str | None = None) -> int:
    """Write ``df`` (replacing the table, or only its touched partitions with ``dynamic``) and return
    the written row count, observed during the write instead of by a second pass."""
    obs = Observation(f"rows_{abs(hash(dest))}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if by:
        files.write_partitioned(counted, dest, by, dynamic=dynamic)
    else:
        files.write_table(counted, dest)
    rows = int(obs.get.get("rows", 0)) if obs.get else 0
    log.info("wrote %d rows to %s", rows, name or dest)
    return rows
