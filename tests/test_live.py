"""Lasting streams: any order, batching and restart gives the same tables."""

import json
import random

from pyspark.sql import functions as F

from aerolake import schemas as S
from aerolake.sources import day_table
from aerolake.streaming import live


def landed(df, folder, parts=1):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_day_table_replaces_and_empties_days(spark, tmp_dir):
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v int, day string")
    table = f"{tmp_dir}/t"
    assert day_table.read_days(spark, table, rows((1, 1, "a")).schema).count() == 0
    day_table.replace_days(rows((1, 1, "a"), (2, 2, "b")), table, rows((0, 0, "a"), (0, 0, "b")))
    day_table.replace_days(rows((3, 3, "b")), table, rows((0, 0, "b")))
    read = lambda days=None: {tuple(r) for r in day_table.read_days(spark, table, rows((1, 1, "a")).schema, days).collect()}
    assert read() == {(1, 1, "a"), (3, 3, "b")} and read(rows((0, 0, "b"))) == {(3, 3, "b")}
    day_table.replace_days(rows((9, 9, "a")).where("k = 0"), table, rows((0, 0, "a")))
    assert read() == {(3, 3, "b")}
    # data written by a change that never finished is not read
    rows((7, 7, "b")).write.partitionBy("day").parquet(f"{table}/data/version=000000000009-x")
    assert read() == {(3, 3, "b")}
    day_table.merge_first(rows((3, 1, "b"), (4, 4, "c"), (4, 5, "c")), table, ["k"], [F.col("v")])
    versions = spark.read.parquet(f"{table}/versions").count()
    day_table.merge_first(rows((3, 2, "b"), (4, 4, "c")), table, ["k"], [F.col("v")])
    assert read() == {(3, 1, "b"), (4, 4, "c")} and spark.read.parquet(f"{table}/versions").count() == versions


def test_day_table_scans_current_days_only(spark, tmp_dir):
    rows = spark.range(40).select("id", (F.col("id") % 20).cast("string").alias("day"))
    day_table.replace_days(rows, f"{tmp_dir}/t", rows)
    df = day_table.read_days(spark, f"{tmp_dir}/t", rows.schema, spark.createDataFrame([("3",)], "day string"))
    assert "dynamicpruning" in df._jdf.queryExecution().toString()


def body(*results):
    """A made-up API response."""
    return json.dumps({"results": [{"datetime": {"utc": t}, "value": v, "coordinates": {"latitude": la, "longitude": lo},
                                    "sensorsId": 1, "locationsId": i} for i, t, v, la, lo in results]})


def test_live_feed(spark, tmp_dir):
    t, u = "2026-06-01T10:00:00Z", "2026-06-02T10:00:00+00:00"
    polls = [
        (1, 2, "2026-06-01 11:00:00.000001", 200, body((1, t, 9.0, 1.0, 2.0), (2, t, None, 1.0, 2.0), (3, None, 5.0, 1.0, 2.0))),
        (2, 2, "2026-06-01 11:00:00.000002", 200, body((1, t, 4.0, 1.0, 2.0), (1, u, 3.0, 1.0, 2.0), (4, u, 1.0, None, 2.0))),
        (3, 2, "2026-06-01 11:00:00.000001", 200, body((1, t, 9.0, 0.5, 7.0), (3, None, 6.0, 1.0, 2.0))),
        (4, 2, "2026-06-01 12:00:00", 500, "oops"),
        (5, 2, "2026-06-03 12:00:00", 200, body((1, u, 2.0, 1.0, 2.0)))]
    rows = spark.createDataFrame(polls, "response_id long, parameter_id int, t string, status int, body string").select(
        "response_id", "parameter_id", F.to_timestamp("t").alias("fetched_at"), "status", "body")
    want = {("loc_1", "2026-06-01 10:00:00", 9.0, 0.5), ("loc_1", "2026-06-02 10:00:00", 3.0, 1.0), ("loc_3", "None", 5.0, 1.0)}
    for name, order in (("one", [[1, 2, 3, 4, 5]]), ("many", [[1], [2], [], [3, 4], [5]]), ("late", [[5], [2, 4], [3], [1]])):
        root = f"{tmp_dir}/{name}"
        for ids in order:
            if ids:
                landed(rows.where(F.col("response_id").isin(ids)), f"{root}/polls")
            live.live_feed(spark, f"{root}/polls", root)
        got = live.read_refined(spark, f"{root}/refined")
        assert got.columns == S.REFINED_READINGS.fieldNames()
        assert sorted((r.location, str(r.timestamp), r.value, r.latitude) for r in got.collect()) == sorted(want), name
        assert spark.read.parquet(f"{root}/stream").count() == 8


def test_late_hazards_join_episodes(spark, tmp_dir):
    rnd = random.Random(1)
    hours = [0, 6, 12.5, 23, 26, 40, 45.9, 52, 52, 300, 305, 310.5, 317] + [rnd.randrange(400, 900) for _ in range(60)]
    rows = [("loc_1", "pm25", 151.0 + i % 7, float(h)) for i, h in enumerate(hours)] + [
        ("loc_1", "pm10", 900.0, 3.0), ("loc_2", "pm25", 200.0, 3.0), ("loc_2", "pm25", 150.0, 4.0), ("loc_2", "o3", 999.0, 4.0),
        ("loc_2", "pm25", float("nan"), 5.0), ("loc_2", "pm25", None, 6.0), ("loc_2", "pm25", 300.0, None)]
    want, best = set(), {}
    for place, parameter, value, hour in rows:
        if parameter != "o3" and value is not None and value > 150 and hour is not None:
            best[place, parameter, hour] = max(value, best.get((place, parameter, hour), 0))
    for key in {k[:2] for k in best}:
        run = []
        for hour in sorted(h for *k, h in best if tuple(k) == key) + [1e9]:
            if run and hour - run[-1] > 6:
                want.add((*key, run[0], run[-1], len(run), max(best[*key, h] for h in run)))
                run = []
            run.append(hour)
    raw = spark.createDataFrame(rows, "location string, parameter string, value double, hour double").select(
        "location", "parameter", "value", F.date_format(F.timestamp_seconds(F.col("hour") * 3600), "yyyy-MM-dd'T'HH:mm:ss'Z'")
        .alias("timestamp"))
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    for f in S.RAW_READINGS.fields:
        if f.name not in raw.columns:
            raw = raw.withColumn(f.name, F.lit(None).cast(f.dataType))
    for name, batches in (("one", 1), ("many", 4)):
        root = f"{tmp_dir}/{name}"
        for part in range(batches):
            landed(raw.where(F.pmod(F.xxhash64("timestamp"), F.lit(batches)) == part).select(*S.RAW_READINGS.fieldNames()),
                   f"{root}/landed", 2)
            live.hazard_episodes_stream(spark, f"{root}/landed", root)
        live.add_hazards(raw, root)  # all of them once more
        got = {(r.location, r.parameter, r.started_at.timestamp() / 3600, r.ended_at.timestamp() / 3600, r.hazards, r.peak_value)
               for r in live.read_episodes(spark, root).collect()}
        assert got == want


def test_live_feed_refines_many_small_files_at_once(spark, tmp_dir):
    """Each batch renews whole days, so the number of batches must not follow the number of archive files."""
    polls = [(i, 2, f"2026-06-0{i} 11:00:00", 200, body((i, "2026-06-01T10:00:00Z", 9.0, 1.0, 2.0))) for i in (1, 2, 3)]
    rows = spark.createDataFrame(polls, "response_id long, parameter_id int, t string, status int, body string").select(
        "response_id", "parameter_id", F.to_timestamp("t").alias("fetched_at"), "status", "body")
    landed(rows, f"{tmp_dir}/polls", 3)
    live.live_feed(spark, f"{tmp_dir}/polls", tmp_dir, max_files_per_trigger=1)
    assert live.read_refined(spark, f"{tmp_dir}/refined").count() == 3
    assert spark.read.parquet(f"{tmp_dir}/refined/versions").select("version").distinct().count() == 1
