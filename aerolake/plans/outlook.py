"""Jobs that look ahead: tomorrow's levels and places that smoke will reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions import cycle_start
from aerolake.operators import dimensions as DM
from aerolake.operators import downwind, prediction
from aerolake.operators import refine as R
from aerolake.plans.batch import refined_inputs
from aerolake.session import load_source, materialize, use_utc

ISSUED_AT = dt.datetime(2026, 6, 28, tzinfo=dt.timezone.utc)


def predict_concentration(spark: SparkSession, source_dir: str, issued_at: dt.datetime = ISSUED_AT) -> DataFrame:
    """Every station's pollutant levels for the 24 hours from ``issued_at``, from what had arrived by then."""
    use_utc(spark)
    raw = load_source(spark, source_dir, "raw_readings").where(F.col("arrival_time") < F.lit(issued_at))
    cycles = load_source(spark, source_dir, "raw_forecast").where(cycle_start("cycle_date", "cycle_hour") < F.lit(issued_at))
    readings = materialize(prediction.usable_readings(R.refine_readings(raw)), "known-readings")
    return prediction.predict_concentration(readings, materialize(R.refine_forecast(cycles), "known-forecast"), issued_at)


def downwind_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stations that smoke from each hazardous particulate reading will reach within six hours."""
    use_utc(spark)
    readings, forecast = refined_inputs(spark, source_dir)
    return downwind.downwind_warnings(readings, forecast, DM.dim_station(readings))
