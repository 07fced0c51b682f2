"""Batch jobs and reports over a folder of source tables.

Each public function takes ``(spark, source_dir)``: ``source_dir`` holds the landed tables as
``<name>.parquet`` (raw_readings, raw_forecast, reading_stream, api_responses, grid_messages,
cycle_manifest, archive_csv, metric_points, alarm_rules). Jobs that write tables put them below a
new run folder in the shared checkpoint location and return what they wrote, read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from aerolake import schemas as S
from aerolake.functions import encode_record
from aerolake.operators import alerts as AL
from aerolake.operators import analytics as AN
from aerolake.operators import dimensions as DM
from aerolake.operators import quality as Q
from aerolake.operators import refine as R
from aerolake.operators import spatial as SP
from aerolake.plans import zones as Z
from aerolake.session import load_source, materialize, run_folder, use_utc
from aerolake.sources import catalog, files, ingest

UTC = dt.timezone.utc


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return load_source(spark, source_dir, name)


def refined_readings(spark: SparkSession, source_dir: str, compat: bool = False) -> DataFrame:
    """Refined readings of the landed raw readings (a plan, nothing written)."""
    return R.refine_readings(_src(spark, source_dir, "raw_readings"), compat=compat)


def refined_forecast(spark: SparkSession, source_dir: str, compat: bool = False) -> DataFrame:
    """Refined forecast of the decoded raw forecast rows (a plan, nothing written)."""
    return R.refine_forecast(_src(spark, source_dir, "raw_forecast"), compat=compat)


def refined_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Refined readings and forecast, materialized in the shared checkpoint folder because the
    weather join reads each of them in several branches."""
    return (materialize(refined_readings(spark, source_dir)), materialize(refined_forecast(spark, source_dir)))


def fact_plan(spark: SparkSession, source_dir: str, **kw) -> DataFrame:
    """The fact table over the raw tables, from materialized refined inputs."""
    return SP.build_fact(*refined_inputs(spark, source_dir), **kw)


def typed_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine-text-column archive typed (ids, UTC times, doubles, shifted flag)."""
    return ingest.clean_archive(_src(spark, source_dir, "archive_csv"))


# ---------------------------------------------------------------------------- zone jobs on a root
def refine_readings_to(raw: DataFrame, root: str, compat: bool = False) -> int:
    """Replace the refined readings table under ``root``; returns the written row count."""
    return Z.write_counted(R.refine_readings(raw, compat=compat), Z.path(root, Z.REFINED_READINGS),
                           name="refined readings")


def refine_forecast_to(raw: DataFrame, root: str, compat: bool = False, dynamic: bool = False) -> int:
    """Replace the refined forecast table (or, with ``dynamic``, only the cycles present)."""
    return Z.write_counted(R.refine_forecast(raw, compat=compat), Z.path(root, Z.REFINED_FORECAST),
                           by=["cycle_date", "cycle_hour"], dynamic=dynamic, name="refined forecast")


def read_refined(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The refined readings and forecast tables written under ``root``."""
    r = files.read_table(spark, Z.path(root, Z.REFINED_READINGS), S.REFINED_READINGS)
    f = files.read_table(spark, Z.path(root, Z.REFINED_FORECAST), S.REFINED_FORECAST)
    return r, f


def build_fact_to(spark: SparkSession, root: str, dynamic: bool = False, fact: DataFrame | None = None,
                  cycles: tuple[str, str] | None = None) -> int:
    """Compute the fact from the refined tables under ``root`` and replace the fact table
    (partitioned by event_date and region). ``cycles`` (first and last cycle_date, inclusive)
    restricts the forecast read to those cycle folders, which Spark prunes at listing time."""
    if fact is None:
        r, f = read_refined(spark, root)
        if cycles is not None:
            f = f.filter(F.col("cycle_date").between(*cycles))
        fact = SP.build_fact(r, f)
    return Z.write_counted(fact, Z.path(root, Z.FACT), by=S.FACT_PARTITIONS, dynamic=dynamic, name="fact")


def build_dimensions_to(spark: SparkSession, root: str, readings: DataFrame | None = None,
                        as_of: dt.date | None = None) -> DataFrame:
    """Write dim_station, dim_date and dim_pollutant under ``root``; one row per table with its count."""
    if readings is None:
        readings = files.read_table(spark, Z.path(root, Z.REFINED_READINGS), S.REFINED_READINGS)
    counts = [
        ("dim_station", Z.write_counted(DM.dim_station(readings), Z.path(root, Z.DIM_STATION), name="dim_station")),
        ("dim_date", Z.write_counted(DM.dim_date(readings, as_of), Z.path(root, Z.DIM_DATE), name="dim_date")),
        ("dim_pollutant", Z.write_counted(DM.dim_pollutant(spark), Z.path(root, Z.DIM_POLLUTANT), name="dim_pollutant")),
    ]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _try_read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        df = files.read_table(spark, path, schema)
        df.schema  # resolve now, so a missing folder is reported here
        return df
    except AnalysisException:
        return None


def lakehouse_run(spark: SparkSession, raw_readings: DataFrame, raw_forecast: DataFrame, root: str,
                  as_of: dt.date | None = None) -> DataFrame:
    """The scheduled batch: refine forecast and readings, report quality, build the fact and the
    dimensions, writing every table under ``root``. Returns the quality findings (which never stop
    the run). Every write replaces its table, so a rerun leaves identical tables."""
    use_utc(spark)
    refine_forecast_to(raw_forecast, root)
    refine_readings_to(raw_readings, root)
    r = _try_read(spark, Z.path(root, Z.REFINED_READINGS), S.REFINED_READINGS)
    f = _try_read(spark, Z.path(root, Z.REFINED_FORECAST), S.REFINED_FORECAST)
    # The findings are a handful of rows; they are kept so the run can log and return them.
    findings = Q.quality_report(r, f, spark).collect()
    Z.log.info("quality findings: %s", findings)
    build_fact_to(spark, root)
    build_dimensions_to(spark, root, as_of=as_of)
    return spark.createDataFrame(findings, S.QUALITY_REPORT)


def lakehouse_run_from_files(spark: SparkSession, readings_path: str, forecast_path: str, root: str,
                             as_of: dt.date | None = None) -> DataFrame:
    """The scheduled batch over landed files: gzip JSON reading records (with their ``arrival_time``) below
    ``readings_path`` and decoded forecast JSON lines in cycle folders below ``forecast_path``."""
    use_utc(spark)
    return lakehouse_run(spark, files.read_json_records(spark, readings_path, S.RAW_READINGS),
                         files.read_forecast_json(spark, forecast_path), root, as_of)


# ---------------------------------------------------------------------------- refinement jobs
def refine_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refine landed raw readings and replace the refined readings table; returns the table."""
    root = run_folder(spark, "refine_readings")
    refine_readings_to(_src(spark, source_dir, "raw_readings"), root)
    return files.read_table(spark, Z.path(root, Z.REFINED_READINGS), S.REFINED_READINGS)


def refine_readings_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The readings refinement in the legacy step order (raw-text deduplication first)."""
    root = run_folder(spark, "refine_readings_compat")
    refine_readings_to(_src(spark, source_dir, "raw_readings"), root, compat=True)
    return files.read_table(spark, Z.path(root, Z.REFINED_READINGS), S.REFINED_READINGS)


def refine_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refine decoded forecast rows and replace the refined forecast table, partitioned by cycle."""
    root = run_folder(spark, "refine_forecast")
    refine_forecast_to(_src(spark, source_dir, "raw_forecast"), root)
    return files.read_table(spark, Z.path(root, Z.REFINED_FORECAST), S.REFINED_FORECAST).select(
        *S.REFINED_FORECAST.fieldNames())


def refine_forecast_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast refinement with the legacy key, which omits the valid time."""
    root = run_folder(spark, "refine_forecast_compat")
    refine_forecast_to(_src(spark, source_dir, "raw_forecast"), root, compat=True)
    return files.read_table(spark, Z.path(root, Z.REFINED_FORECAST), S.REFINED_FORECAST).select(
        *S.REFINED_FORECAST.fieldNames())


# ---------------------------------------------------------------------------- fact jobs
def build_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship job: refine both inputs, write them, read them back, build the fact and replace the
    fact table partitioned by event_date and region; returns the fact table."""
    root = run_folder(spark, "build_fact")
    refine_forecast_to(_src(spark, source_dir, "raw_forecast"), root)
    refine_readings_to(_src(spark, source_dir, "raw_readings"), root)
    build_fact_to(spark, root)
    return files.read_table(spark, Z.path(root, Z.FACT), S.FACT).select(*S.FACT_COLUMNS)


def build_fact_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact as the legacy job computed it (see :func:`aerolake.operators.spatial.build_fact_compat`)."""
    r = materialize(R.refine_readings(_src(spark, source_dir, "raw_readings"), compat=True, keep_text=True))
    f = materialize(refined_forecast(spark, source_dir, compat=True))
    return SP.build_fact_compat(r, f)


def build_fact_wrapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with a neighbour search that wraps across the 180 degree meridian."""
    return fact_plan(spark, source_dir, wrap=True)


def fact_keep_unmatched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact keeping readings with no cell in range (null weather fields)."""
    return fact_plan(spark, source_dir, keep_unmatched=True)


def fact_all_variables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with all eight interpolated weather variables."""
    return SP.fact_all_variables(*refined_inputs(spark, source_dir))


def station_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wind speed and direction at each fact reading."""
    return SP.station_wind(*refined_inputs(spark, source_dir))


def levels_by_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pollution rose: each station's pollutant levels by the direction the wind comes from."""
    return SP.levels_by_wind(*refined_inputs(spark, source_dir), DM.dim_pollutant(spark))


def match_forecast_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each timed reading with its nearest forecast instance and the gap in hours."""
    return SP.match_forecast_time(*refined_inputs(spark, source_dir))


def radius_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site-cell pairs within 2 degrees (no wrap)."""
    return SP.radius_join(SP.reading_sites(refined_readings(spark, source_dir)),
                          SP.grid_cells(refined_forecast(spark, source_dir)))


def radius_join_wrapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site-cell pairs within 2 degrees, longitudes wrapping at the antimeridian."""
    return SP.radius_join(SP.reading_sites(refined_readings(spark, source_dir)),
                          SP.grid_cells(refined_forecast(spark, source_dir)), wrap=True)


def nearest_grid_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four nearest cells of each site, ranked, with great-circle distances."""
    return SP.nearest_grid_join(SP.reading_sites(refined_readings(spark, source_dir)),
                                SP.grid_cells(refined_forecast(spark, source_dir)))


def site_cell_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sets of neighbour cells with the sites, readings and forecast times of each."""
    return SP.site_cell_sets(*refined_inputs(spark, source_dir))


def station_cycle_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interpolated weather per site, cycle, forecast time and variable."""
    f = materialize(refined_forecast(spark, source_dir))
    nb = SP.nearest_grid_join(SP.reading_sites(refined_readings(spark, source_dir)), SP.grid_cells(f))
    return SP.idw_interpolate(nb, f)


def pivot_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide forecast: one column per weather variable."""
    return SP.pivot_weather(refined_forecast(spark, source_dir))


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows enriched with station, calendar and pollutant attributes."""
    r, f = refined_inputs(spark, source_dir)
    return DM.star_join(SP.build_fact(r, f), DM.dim_station(r), DM.dim_date(r), DM.dim_pollutant(spark))


def compact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table, then rewrite it into few files per partition in a new folder."""
    root = run_folder(spark, "compact_table")
    refine_forecast_to(_src(spark, source_dir, "raw_forecast"), root)
    refine_readings_to(_src(spark, source_dir, "raw_readings"), root)
    build_fact_to(spark, root)
    out = files.compact_table(spark, Z.path(root, Z.FACT), Z.path(root, Z.FACT + "_compacted"),
                              S.FACT_PARTITIONS, S.FACT)
    return out.select(*S.FACT_COLUMNS)


# ---------------------------------------------------------------------------- dimensions
def dim_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the station dimension built from the refined readings; returns it."""
    root = run_folder(spark, "dim_station")
    Z.write_counted(DM.dim_station(refined_readings(spark, source_dir)), Z.path(root, Z.DIM_STATION))
    return files.read_table(spark, Z.path(root, Z.DIM_STATION), S.DIM_STATION)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the calendar dimension built from the refined readings; returns it."""
    root = run_folder(spark, "dim_date")
    Z.write_counted(DM.dim_date(refined_readings(spark, source_dir)), Z.path(root, Z.DIM_DATE))
    return files.read_table(spark, Z.path(root, Z.DIM_DATE), S.DIM_DATE)


def build_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three dimensions; one row per table with its written row count."""
    root = run_folder(spark, "build_dimensions")
    return build_dimensions_to(spark, root, readings=refined_readings(spark, source_dir))


# ---------------------------------------------------------------------------- quality
def _src_or_none(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """A source table, or None when it cannot be read (reported as a finding, never raised)."""
    try:
        df = _src(spark, source_dir, name)
        df.schema
        return df
    except AnalysisException:
        return None


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing checks on the refined readings and forecast; an unreadable input is a finding."""
    raw_r = _src_or_none(spark, source_dir, "raw_readings")
    raw_f = _src_or_none(spark, source_dir, "raw_forecast")
    return Q.quality_report(None if raw_r is None else R.refine_readings(raw_r),
                            None if raw_f is None else R.refine_forecast(raw_f), spark)


def quality_report_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing checks on the raw reading and forecast inputs; an unreadable input is a finding."""
    return Q.quality_report(_src_or_none(spark, source_dir, "raw_readings"),
                            _src_or_none(spark, source_dir, "raw_forecast"), spark, raw=True)


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated records per raw input under each table's natural key."""
    parts = [
        Q.duplicate_counts("raw_readings", _src(spark, source_dir, "raw_readings"),
                           ["location", "parameter", "timestamp"]),
        Q.duplicate_counts("raw_forecast", _src(spark, source_dir, "raw_forecast"),
                           ["latitude", "longitude", "variable", "cycle_date", "cycle_hour", "forecast_time"]),
        Q.duplicate_counts("reading_stream", _src(spark, source_dir, "reading_stream"), ["sequence_number"]),
        Q.duplicate_counts("archive_csv", _src(spark, source_dir, "archive_csv"), S.ARCHIVE_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_lakehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole scheduled batch run into a new root; returns the quality findings."""
    root = run_folder(spark, "build_lakehouse")
    return lakehouse_run(spark, _src(spark, source_dir, "raw_readings"), _src(spark, source_dir, "raw_forecast"), root)


def register_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the batch, then expose each written table to SQL and count it through SQL."""
    root = run_folder(spark, "register_tables")
    lakehouse_run(spark, _src(spark, source_dir, "raw_readings"), _src(spark, source_dir, "raw_forecast"), root)
    tables = [
        ("refined_air_quality", Z.REFINED_READINGS, S.REFINED_READINGS, None),
        ("refined_weather_forecast", Z.REFINED_FORECAST, S.REFINED_FORECAST, ["cycle_date", "cycle_hour"]),
        ("fact_air_quality_weather", Z.FACT, S.FACT, S.FACT_PARTITIONS),
        ("dim_station", Z.DIM_STATION, S.DIM_STATION, None),
        ("dim_date", Z.DIM_DATE, S.DIM_DATE, None),
        ("dim_pollutant", Z.DIM_POLLUTANT, S.DIM_POLLUTANT, None),
    ]
    out = None
    for name, zt, schema, by in tables:
        catalog.register_table(spark, name, Z.path(root, zt), _partition_last(schema, by), by)
        one = catalog.table_summary(spark, name, bool(by))
        out = one if out is None else out.unionByName(one)
    return spark.createDataFrame(out.collect(), "table_name string, partitions bigint, row_count bigint")


def _partition_last(schema: T.StructType, by: list[str] | None) -> T.StructType:
    """The schema with partition columns moved last, the order a partitioned table declares them."""
    if not by:
        return schema
    rest = [f for f in schema.fields if f.name not in by]
    parts = [next(f for f in schema.fields if f.name == b) for b in by]
    return T.StructType(rest + parts)


# ---------------------------------------------------------------------------- ingest
def flatten_api_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed API responses as flat reading records."""
    return ingest.flatten_api_results(_src(spark, source_dir, "api_responses"))


def api_poll_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Poller health per day and pollutant."""
    return ingest.api_poll_health(_src(spark, source_dir, "api_responses"))


def publish_readings_to(responses: DataFrame, sink: str) -> None:
    """Flatten landed API responses and append each reading with a value, as a keyed JSON record,
    to the lasting reading stream ``sink`` (a Parquet folder). Earlier records stay."""
    fetched, published = Observation("fetched_readings"), Observation("published_readings")
    flat = ingest.flatten_api_results(responses).observe(fetched, F.count(F.lit(1)).alias("rows"))
    pub = flat.filter(F.col("value").isNotNull()).select(
        "response_id", "position", F.col("location").alias("partition_key"),
        encode_record(S.READING_FIELDS).alias("data"))
    pub.observe(published, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(sink)
    Z.log.info("fetched %s readings, published %s records", fetched.get.get("rows"), published.get.get("rows"))


def publish_latest_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed API responses published to a new reading stream sink; returns its records."""
    sink = run_folder(spark, "published_records")
    publish_readings_to(_src(spark, source_dir, "api_responses"), sink)
    return files.read_table(spark, sink)


def expand_grid_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded forecast messages as long grid-point rows of the eight surface variables."""
    return ingest.expand_grid_messages(_src(spark, source_dir, "grid_messages"))


def latest_available_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each run date, the newest listed step-0 cycle of the three days before it."""
    return ingest.latest_available_cycle(_src(spark, source_dir, "cycle_manifest"))


def decode_cycle_to(spark: SparkSession, manifest: DataFrame, messages: DataFrame, as_of: dt.datetime,
                    out: str) -> DataFrame:
    """Decoder job: choose the newest listed cycle for ``as_of``'s date, expand its surface messages
    and write them as JSON lines under that cycle's folder only (a rerun replaces just that cycle).
    Returns the written rows; when no cycle is listed nothing is written and the result is empty."""
    run = ingest.run_date_frame(spark, as_of.astimezone(UTC).date())
    chosen = ingest.latest_available_cycle(manifest, run).filter(F.col("key").isNotNull())
    picked = chosen.select(F.col("cycle_date").alias("_d"), F.col("cycle_hour").alias("_h"))
    msgs = messages.join(F.broadcast(picked), (messages["cycle_date"] == picked["_d"])
                         & (messages["cycle_hour"] == picked["_h"]), "left_semi")
    rows = ingest.expand_grid_messages(msgs)
    cycle = chosen.first()
    if cycle is None:
        Z.log.warning("no forecast cycle listed for %s", as_of.date())
        return spark.createDataFrame([], S.RAW_FORECAST)
    files.write_forecast_json(rows, out)
    try:
        day = dt.datetime.strptime(cycle["cycle_date"], "%Y%m%d").date().isoformat()
        return (files.read_forecast_json(spark, out).select(*S.RAW_FORECAST.fieldNames())
                .where((F.col("cycle_date") == day) & (F.col("cycle_hour") == cycle["cycle_hour"])))
    except AnalysisException:
        return spark.createDataFrame([], S.RAW_FORECAST)


def decode_forecast_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The decoder run for 2026-06-29 06:00 UTC over the listing and decoded messages."""
    out = run_folder(spark, "decoded_forecast")
    return decode_cycle_to(spark, _src(spark, source_dir, "cycle_manifest"), _src(spark, source_dir, "grid_messages"),
                           dt.datetime(2026, 6, 29, 6, 0, tzinfo=UTC), out)


def decode_stream_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded reading stream payloads (undecodable ones left out)."""
    return ingest.decode_records(_src(spark, source_dir, "reading_stream"))


def split_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write undecodable stream records to the errors area and return them."""
    bad = ingest.split_bad_records(_src(spark, source_dir, "reading_stream")).select(
        "sequence_number", "partition_key", "data", "arrival_time")
    root = run_folder(spark, "split_bad_records")
    Z.write_counted(bad, Z.path(root, Z.ERRORS), name="errors")
    return files.read_table(spark, Z.path(root, Z.ERRORS))


def clean_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text archive typed."""
    return typed_archive(spark, source_dir)


# ---------------------------------------------------------------------------- alerts
def hazard_alerts_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hazard alert rule over the landed raw readings."""
    a = AL.hazard_alerts(_src(spark, source_dir, "raw_readings"))
    return a.select("location", "parameter", "value", "timestamp", "arrival_time", "subject", "message")


def stream_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hazard alerts of the reading stream records, computed in batch."""
    dec = ingest.decode_records(_src(spark, source_dir, "reading_stream"))
    return AL.hazard_alerts(dec).select(*S.ALERTS.fieldNames())


def active_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest alert per location and pollutant in the 24 h before 2026-06-29 00:00 UTC."""
    return AL.active_alerts(stream_alerts(spark, source_dir), dt.datetime(2026, 6, 29, tzinfo=UTC), 24.0)


def threshold_exceedance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each refined reading flagged against its pollutant's safe threshold."""
    return AL.threshold_exceedance(refined_readings(spark, source_dir), DM.dim_pollutant(spark))


def metric_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule window in alarm over the service metric points."""
    return AL.metric_alarms(_src(spark, source_dir, "metric_points"), _src(spark, source_dir, "alarm_rules"))


# ---------------------------------------------------------------------------- dashboards
def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Historical dashboard: readings and mean value per UTC month and parameter of the typed archive."""
    return AN.monthly_trend(typed_archive(spark, source_dir))


def coverage_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage panel: rows, distinct days and first/last time per archive station and parameter."""
    return AN.coverage_table(typed_archive(spark, source_dir))


def parameter_distribution_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per parameter text in the historical archive, shifted rows included."""
    return AN.parameter_distribution(_src(spark, source_dir, "archive_csv"))


def parameter_distribution_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per pollutant in the fact table."""
    return AN.parameter_distribution(fact_plan(spark, source_dir))


def dataset_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of the fact: rows, stations, regions, parameters, first and last date."""
    return AN.dataset_summary(fact_plan(spark, source_dir))


def dataset_summary_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive summary with HyperLogLog station and sensor counts and exact other figures."""
    return AN.archive_summary_approx(typed_archive(spark, source_dir))


def value_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of archive values per parameter and unit, with exact counts."""
    return AN.value_quantiles_approx(typed_archive(spark, source_dir))


def archive_vs_live_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations in both the archive and the live feed, with row counts and time ranges."""
    return AN.archive_vs_live_overlap(typed_archive(spark, source_dir), refined_readings(spark, source_dir))


def station_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station map panel: position, reading count, mean PM2.5 and its colour band per station."""
    return AN.station_map(refined_readings(spark, source_dir))


def current_station_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-level map: the latest timed reading per station and pollutant, PM2.5 banded."""
    return AN.current_station_levels(refined_readings(spark, source_dir))


def stale_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations whose newest reading is over 48 h old at 2026-06-29 00:00 UTC, or untimed."""
    return AN.stale_stations(refined_readings(spark, source_dir), dt.datetime(2026, 6, 29, tzinfo=UTC), 48.0)


def station_data_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours with and without readings per station and pollutant in the week before 2026-06-29 00:00 UTC."""
    return AN.station_data_gaps(refined_readings(spark, source_dir), dt.datetime(2026, 6, 29, tzinfo=UTC), 168)


def weather_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of readings with interpolated temperature per region and pollutant in the fact."""
    return AN.weather_correlation(fact_plan(spark, source_dir))


def reading_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing delay of raw readings per arrival date: within 1 h, 24 h, later, untimed."""
    return AN.reading_arrival_lag(_src(spark, source_dir, "raw_readings"))


def region_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings, stations and mean concentration per region and pollutant in the fact."""
    return AN.region_breakdown(fact_plan(spark, source_dir))


def level_trend_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station trend panel: daily mean concentration per station and pollutant."""
    return AN.level_trend(fact_plan(spark, source_dir), "station_id")


def level_trend_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional trend panel: daily readings, stations and mean per region and pollutant."""
    return AN.level_trend(fact_plan(spark, source_dir), "region")


def forecast_vs_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean reading beside daily mean interpolated temperature per region and pollutant."""
    return AN.forecast_vs_actual(fact_plan(spark, source_dir))


def recent_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent-measurements panel: the 100 newest timed fact readings, ranked."""
    return AN.recent_measurements(fact_plan(spark, source_dir), 100)


def exceedance_rate_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of valid fact readings above the pollutant's safe threshold per region and pollutant."""
    return AN.exceedance_rate_region(fact_plan(spark, source_dir), DM.dim_pollutant(spark))


def forecast_cycle_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every expected six-hourly cycle with its variables, cells and rows (zeros when missing)."""
    return AN.forecast_cycle_completeness(_src(spark, source_dir, "raw_forecast"))
