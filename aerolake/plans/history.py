"""Jobs over all years of readings and over delivered concentration forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators import dimensions as DM
from aerolake.operators import history as H
from aerolake.plans import batch as B
from aerolake.plans import zones as Z
from aerolake.session import load_source, run_folder
from aerolake.sources import files


def _history(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.unified_history(B.refined_readings(spark, source_dir), B.typed_archive(spark, source_dir))


def unified_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the archive and the live readings, write the history by year and month, and return it."""
    history = _history(spark, source_dir)
    dated = history.withColumns({"year": F.year("timestamp"), "month": F.month("timestamp")})
    path = Z.path(run_folder(spark, "unified_history"), Z.HISTORY)
    Z.write_counted(dated, path, by=["year", "month"], name="history")
    return files.read_table(spark, path, dated.schema).select(*history.columns)


def chronic_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly exposure per place and pollutant over the whole history."""
    return H.chronic_exposure(_history(spark, source_dir), DM.dim_pollutant(spark))


def forecast_error_by_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bias, mean absolute error and root mean square error of forecasts per pollutant and lead time."""
    readings = B.refined_readings(spark, source_dir)
    return H.forecast_error_by_lead(load_source(spark, source_dir, "concentration_forecast"), readings)
