"""aerolake: a Spark-native lakehouse for pollutant sensor readings and gridded weather forecasts.

The package is a set of pure DataFrame / Column functions:

* ``aerolake.functions``  -- scalar Column expressions (ids, time parsing, distances, regions, bands).
* ``aerolake.sources``    -- readers, writers, catalog registration and ingest of landed feeds.
* ``aerolake.operators``  -- refinement, the spatial/temporal weather join, dimensions, quality
  checks, alerts and dashboard aggregates.
* ``aerolake.streaming``  -- Structured Streaming consumers (alerts, archive, incremental refine,
  metric alarms).
* ``aerolake.plans``      -- whole jobs that read a folder of source tables and run end to end.
"""

__all__ = ["constants", "schemas"]
