"""Obligations of the jobs beyond their rows: layouts, reruns, registration, compaction,
round trips and approximation bounds."""

import glob
import json
import math
import os

from pyspark.sql import functions as F

from aerolake import schemas as S
from aerolake.plans import batch as B
from aerolake.plans import zones as Z
from aerolake.session import load_source, run_folder
from aerolake.sources import files, ingest
from tests.helpers import data_dir, same_rows

SF = "sf0.01"


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def test_forecast_partitions_keep_two_digit_hours(spark):
    root = run_folder(spark, "test-forecast")
    B.refine_forecast_to(load_source(spark, data_dir(SF), "raw_forecast"), root)
    hours = {os.path.basename(p) for p in glob.glob(_local(Z.path(root, Z.REFINED_FORECAST)) + "/*/cycle_hour=*")}
    assert hours == {"cycle_hour=00", "cycle_hour=06", "cycle_hour=12", "cycle_hour=18"}


def test_lakehouse_rerun_identical(spark):
    raw_r = load_source(spark, data_dir(SF), "raw_readings")
    raw_f = load_source(spark, data_dir(SF), "raw_forecast")
    root = run_folder(spark, "test-lakehouse")
    first = B.lakehouse_run(spark, raw_r, raw_f, root).collect()
    tables = {}
    for zt, schema in [(Z.REFINED_READINGS, S.REFINED_READINGS), (Z.FACT, S.FACT), (Z.DIM_STATION, S.DIM_STATION),
                       (Z.DIM_DATE, S.DIM_DATE), (Z.DIM_POLLUTANT, S.DIM_POLLUTANT), (Z.REFINED_FORECAST, S.REFINED_FORECAST)]:
        tables[zt] = files.read_table(spark, Z.path(root, zt), schema).collect()
    second = B.lakehouse_run(spark, raw_r, raw_f, root).collect()
    assert same_rows(first, second)
    for zt, schema in [(Z.REFINED_READINGS, S.REFINED_READINGS), (Z.FACT, S.FACT), (Z.DIM_STATION, S.DIM_STATION),
                       (Z.DIM_DATE, S.DIM_DATE), (Z.DIM_POLLUTANT, S.DIM_POLLUTANT), (Z.REFINED_FORECAST, S.REFINED_FORECAST)]:
        assert same_rows(files.read_table(spark, Z.path(root, zt), schema).collect(), tables[zt]), zt
    fact = files.read_table(spark, Z.path(root, Z.FACT), S.FACT).select(*S.FACT_COLUMNS)
    assert fact.exceptAll(B.fact_plan(spark, data_dir(SF))).count() == 0


def test_register_tables_counts(spark):
    got = {r.table_name: (r.partitions, r.row_count) for r in B.register_tables(spark, data_dir(SF)).collect()}
    assert got["refined_air_quality"] == (0, B.refined_readings(spark, data_dir(SF)).count())
    assert got["fact_air_quality_weather"][1] == B.fact_plan(spark, data_dir(SF)).count()
    assert got["refined_weather_forecast"][0] > 100 and got["dim_pollutant"] == (0, 6)


def test_compaction_few_files(spark):
    out = B.compact_table(spark, data_dir(SF))
    paths = out.inputFiles()
    per_part = {}
    for p in paths:
        per_part.setdefault(os.path.dirname(p), 0)
        per_part[os.path.dirname(p)] += 1
    assert max(per_part.values()) <= 2
    assert out.count() == B.fact_plan(spark, data_dir(SF)).count()


def test_decoder_writes_only_the_chosen_cycle(spark):
    out = run_folder(spark, "test-decoder")
    import datetime as dt
    msgs = load_source(spark, data_dir(SF), "grid_messages")
    man = load_source(spark, data_dir(SF), "cycle_manifest")
    when = dt.datetime(2026, 6, 29, 6, tzinfo=dt.timezone.utc)
    n = B.decode_cycle_to(spark, man, msgs, when, out).count()
    dirs = glob.glob(_local(out) + "/cycle_date=*/cycle_hour=*")
    assert len(dirs) == 1 and n > 0
    assert B.decode_cycle_to(spark, man, msgs, when, out).count() == n
    assert len(glob.glob(_local(out) + "/cycle_date=*/cycle_hour=*")) == 1
    # an earlier run's cycle in the same folder is not returned
    before = when - dt.timedelta(days=2)
    cycle = ingest.latest_available_cycle(man, ingest.run_date_frame(spark, before.date())).first()
    relabelled = msgs.withColumns({c: F.lit(cycle[c]) for c in ("cycle_date", "cycle_hour")})
    earlier = B.decode_cycle_to(spark, man, relabelled, before, out)
    assert earlier.select("cycle_date", "cycle_hour").distinct().count() == 1
    assert len(glob.glob(_local(out) + "/cycle_date=*/cycle_hour=*")) == 2
    assert B.decode_cycle_to(spark, man, msgs, when, out).count() == n
    none = B.decode_cycle_to(spark, man, msgs, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), run_folder(spark, "x"))
    assert none.count() == 0


def test_published_records_parse_back(spark):
    pub = B.publish_latest_readings(spark, data_dir(SF))
    flat = B.flatten_api_results(spark, data_dir(SF)).filter(F.col("value").isNotNull())
    got = {}
    for r in pub.collect():
        text = bytes(r.data).decode("utf-8")
        assert text.endswith("\n") and text.count("\n") == 1
        obj = json.loads(text)
        assert list(obj) == S.READING_FIELDS
        got[(r.response_id, r.position)] = tuple(obj[f] for f in S.READING_FIELDS)
    exp = {(r.response_id, r.position): tuple(r[f] for f in S.READING_FIELDS) for r in flat.collect()}
    assert got == exp


def test_publishing_keeps_earlier_records(spark):
    sink = run_folder(spark, "test-publish")
    responses = load_source(spark, data_dir(SF), "api_responses")
    parts = [responses.filter(F.col("response_id") % 2 == i) for i in range(2)]
    for part in parts:
        B.publish_readings_to(part, sink)
    want = B.publish_latest_readings(spark, data_dir(SF))
    got = spark.read.parquet(sink)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_decode_partitions_input(spark):
    src = load_source(spark, data_dir(SF), "reading_stream")
    good = ingest.decode_records(src).count()
    bad = ingest.split_bad_records(src).count()
    assert good + bad == src.count()


def test_approximate_summary_bounds(spark):
    got = B.dataset_summary_approx(spark, data_dir(SF)).first()
    typed = B.typed_archive(spark, data_dir(SF))
    exact = typed.agg(F.count_distinct("location_id").alias("s"), F.count_distinct("sensors_id").alias("n"),
                      F.count(F.lit(1)).alias("rows")).first()
    assert abs(got.stations - exact.s) <= 0.05 * exact.s and abs(got.sensors - exact.n) <= 0.05 * exact.n
    assert got.rows == exact.rows


def test_quantile_ranks_within_bound(spark):
    got = {(r.parameter, r.units): r for r in B.value_quantiles_approx(spark, data_dir(SF)).collect()}
    typed = B.typed_archive(spark, data_dir(SF)).filter(~F.col("shifted") & F.col("value").isNotNull()
                                                         & ~F.isnan("value"))
    groups = {}
    for r in typed.select("parameter", "units", "value").collect():
        groups.setdefault((r.parameter, r.units), []).append(r.value)
    assert set(groups) == set(got)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            tol = max(1, int(0.01 * n))
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol, (k, q)


def test_quality_report_unreadable_input(spark, tmp_dir):
    import shutil
    shutil.copytree(os.path.join(data_dir(SF), "raw_forecast.parquet"), os.path.join(tmp_dir, "raw_forecast.parquet")) \
        if os.path.isdir(os.path.join(data_dir(SF), "raw_forecast.parquet")) else \
        shutil.copy(os.path.join(data_dir(SF), "raw_forecast.parquet"), os.path.join(tmp_dir, "raw_forecast.parquet"))
    got = {(r.table_name, r.check_name): (r.failed, r.total) for r in B.quality_report(spark, tmp_dir).collect()}
    assert got[("readings", "read_failed")] == (1, None)
    assert ("forecast", "null_value") in got


def test_quality_report_damaged_input(spark, tmp_dir):
    for name in ("raw_readings", "raw_forecast"):  # made-up files that are not Parquet
        with open(os.path.join(tmp_dir, f"{name}.parquet"), "wb") as f:
            f.write(b"PAR1 damaged on purpose PAR1")
    for report in (B.quality_report, B.quality_report_raw):
        got = sorted(tuple(r) for r in report(spark, tmp_dir).collect())
        assert got == [("forecast", "read_failed", 1, None), ("readings", "read_failed", 1, None)]
