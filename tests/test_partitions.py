"""Single partitions of tables replaced, emptied and compacted; alarms that need several windows."""

import datetime as dt

from pyspark.sql import functions as F

from aerolake import schemas as S
from aerolake.operators import alerts as AL
from aerolake.sources import files
from aerolake.streaming import consumers as C

DAY = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_only_crowded_partitions_are_rewritten(spark, tmp_dir):
    table = f"{tmp_dir}/t"
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).cast("string").alias("part"))
    rows.where("part = '1'").coalesce(1).write.partitionBy("part").parquet(table)
    rows.where("part is null or part = '2'").repartition(6).write.mode("append").partitionBy("part").parquet(table)
    names = lambda: {r[0] for r in files.read_table(spark, table, rows.schema).select("_metadata.file_path").distinct().collect()}
    before = names()
    assert files.compact_partitions(spark, table, ["part"], f"{tmp_dir}/staged", rows.schema) == 2
    after = names()
    assert len(before) == 13 and len(after) == 3 and len(before & after) == 1
    kept = files.read_table(spark, table, rows.schema).select(*rows.columns)
    assert kept.exceptAll(rows).count() == 0 and kept.count() == 3000
    assert files.compact_partitions(spark, table, ["part"], f"{tmp_dir}/again", rows.schema) == 0


def test_streamed_alarms_over_several_periods(spark, tmp_dir):
    high = {0, 1, 2, 3, 7, 8, 10, 11, 12, 20}  # minutes in breach
    points = [(i, "ns", "m", "d", "v", DAY + dt.timedelta(minutes=i), 9.0 if i in high else 1.0, "Count",
               DAY + dt.timedelta(minutes=i)) for i in range(30)]
    points.append((99, "ns", "m", "d", "v", DAY + dt.timedelta(days=2), 1.0, "Count", DAY + dt.timedelta(days=2)))
    rules = spark.createDataFrame([(f"a{n}", "ns", "m", "d", "v", "Maximum", 60, 5.0, "GreaterThanThreshold", n) for n in (1, 2, 3)],
                                  S.ALARM_RULES)
    rows = spark.createDataFrame(points, S.METRIC_POINTS)
    for part in ("point_id < 12", "point_id between 12 and 30", "point_id = 99"):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/points")
    outs = C.metric_alarms_stream(spark, f"{tmp_dir}/points", rules, f"{tmp_dir}/alarms", f"{tmp_dir}/checkpoints")
    got = {tuple(r) for o in outs for r in spark.read.parquet(o).collect()}
    want = {tuple(r) for r in AL.metric_alarms(rows, rules).collect()}
    assert got == want and len(want) == len(high) + 6 + 3
