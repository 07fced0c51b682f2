"""Streaming consumers.

Sources are folders of landed Parquet files (any key/value stream source can replace them);
``max_files_per_trigger`` bounds each micro-batch. ``available_now=True`` drains what has landed
in bounded batches and stops, which is how scheduled runs and tests use them; otherwise the query
runs on a processing-time trigger."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aerolake import schemas as S
from aerolake.operators import alerts as AL
from aerolake.operators import dimensions as DM
from aerolake.operators import refine as R
from aerolake.sources import day_table, ingest

ARCHIVE_SCHEMA = T.StructType([T.StructField("sequence_number", T.StringType()), T.StructField("data", T.BinaryType()),
                               T.StructField("ingest_date", T.StringType())])


def read_landed(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """A streaming DataFrame over landed Parquet files, oldest first, in bounded batches."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false").parquet(path))


def start(writer: DataStreamWriter, available_now: bool, interval: str) -> StreamingQuery:
    """Start a stream that takes what has landed and stops, or one that looks for more at every interval."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _finish(queries: list[StreamingQuery], available_now: bool) -> list[StreamingQuery]:
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def alerts_query(records: DataFrame, alerts_path: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute", publish=None, dedupe_within: str | None = None) -> StreamingQuery:
    """Decode stream records and append one hazard alert per qualifying record to a Parquet table.

    Every delivery alerts, so a re-polled reading alerts again; ``dedupe_within`` (for example
    ``"24 hours"``) instead drops repeats of a (location, parameter, reading time) that arrive within
    that long of the first, with state bounded by an arrival-time watermark. ``publish(batch_df,
    batch_id)``, when given, also receives each micro-batch of alerts (for example to hand subject
    and message to a notification service); the table is written first, and the callback must
    tolerate a replayed ``batch_id`` after a restart."""
    decoded = ingest.decode_records(records)
    if dedupe_within:
        decoded = decoded.withWatermark("arrival_time", dedupe_within).dropDuplicatesWithinWatermark(
            ["location", "parameter", "timestamp"])
    alerts = AL.hazard_alerts(decoded).select(*S.ALERTS.fieldNames())
    if publish is None:
        w = alerts.writeStream.format("parquet").option("path", alerts_path).option("checkpointLocation", checkpoint) \
            .outputMode("append")
        return start(w, available_now, interval)

    def both(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{alerts_path}/batch={batch_id}")
        publish(df, batch_id)

    w = alerts.writeStream.foreachBatch(both).option("checkpointLocation", checkpoint)
    return start(w, available_now, interval)


def errors_query(records: DataFrame, errors_path: str, checkpoint: str, available_now: bool = True,
                 interval: str = "1 minute") -> StreamingQuery:
    """Append stream records whose payload cannot be decoded to the errors area."""
    bad = ingest.split_bad_records(records).select("sequence_number", "partition_key", "data", "arrival_time")
    w = bad.writeStream.format("parquet").option("path", errors_path).option("checkpointLocation", checkpoint)
    return start(w, available_now, interval)


def archive_query(records: DataFrame, archive_path: str, checkpoint: str, available_now: bool = True,
                  interval: str = "60 seconds", with_arrival: bool = False) -> StreamingQuery:
    """Archive every record unchanged as gzip JSON lines in folders by UTC arrival date, if asked for with
    the exact arrival time."""
    out = records.select(F.date_format("arrival_time", "yyyy-MM-dd").alias("ingest_date"), "sequence_number", "data",
                         *(["arrival_time"] if with_arrival else []))
    w = (out.writeStream.format("json").option("compression", "gzip").partitionBy("ingest_date")
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
         .option("path", archive_path).option("checkpointLocation", checkpoint))
    return start(w, available_now, interval)


def hazard_alerts_stream(spark: SparkSession, source: str, alerts_path: str, errors_path: str, checkpoints: str,
                         max_files_per_trigger: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """The alert consumer: alerts to the alert table, undecodable records to the errors area, as two
    queries with separate checkpoints over one stream."""
    rec = read_landed(spark, source, S.READING_STREAM, max_files_per_trigger)
    qs = [alerts_query(rec, alerts_path, f"{checkpoints}/alerts", available_now),
          errors_query(rec, errors_path, f"{checkpoints}/errors", available_now)]
    return _finish(qs, available_now)


def archive_stream(spark: SparkSession, source: str, archive_path: str, checkpoint: str,
                   max_files_per_trigger: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """The raw archive consumer."""
    rec = read_landed(spark, source, S.READING_STREAM, max_files_per_trigger)
    return _finish([archive_query(rec, archive_path, checkpoint, available_now)], available_now)


def fan_out(spark: SparkSession, source: str, root: str, checkpoints: str, max_files_per_trigger: int = 1,
            available_now: bool = True) -> dict[str, str]:
    """Feed the archive, the alerts and the errors area from one stream with independent queries.

    Returns the sink folders by name."""
    sinks = {"archive": f"{root}/raw/reading_archive", "alerts": f"{root}/curated/hazard_alerts",
             "errors": f"{root}/errors/stream"}
    rec = read_landed(spark, source, S.READING_STREAM, max_files_per_trigger)
    qs = [archive_query(rec, sinks["archive"], f"{checkpoints}/archive", available_now),
          alerts_query(rec, sinks["alerts"], f"{checkpoints}/alerts", available_now),
          errors_query(rec, sinks["errors"], f"{checkpoints}/errors", available_now)]
    _finish(qs, available_now)
    return sinks


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the stream archive back (ingest_date stays text)."""
    return spark.read.schema(ARCHIVE_SCHEMA).json(path).select("ingest_date", "sequence_number", "data")


def sink_rows(spark: SparkSession, sinks: dict[str, str]) -> DataFrame:
    """Row count held by each sink folder."""
    parts = []
    for name, p in sinks.items():
        df = read_archive(spark, p) if name == "archive" else spark.read.parquet(p)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sink"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------- incremental refinement
_KEYS = ["location", "parameter", "timestamp"]


def _existing_keys(spark: SparkSession, target: str, days: DataFrame) -> DataFrame | None:
    """Keys that the target holds for ``days``; only their folders are read."""
    schema = T.StructType([*[S.REFINED_READINGS[k] for k in _KEYS], T.StructField("day", T.StringType())])
    try:
        have = spark.read.schema(schema).parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return have.join(F.broadcast(days.where("day > ''")), "day").select(*_KEYS)  # no day is ''; the filter prunes folders


def refine_batch(batch: DataFrame, target: str) -> None:
    """Refine one micro-batch and append only keys the target does not hold yet, in folders by day.

    Within the batch the earliest arrival wins (then the smallest value); across batches the first
    batch to deliver a key wins. The anti-join against the target also makes a replayed batch
    idempotent, so a restart after a failure never appends a key twice."""
    refined = R.refine_readings(batch).withColumn("day", day_table.day_of("timestamp")).persist()
    have = _existing_keys(batch.sparkSession, target, refined.select("day").distinct())
    out = refined
    if have is not None:
        out = refined.join(have, [refined[k].eqNullSafe(have[k]) for k in _KEYS], "left_anti")
    out.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(target)
    refined.unpersist()


def read_incremental(spark: SparkSession, target: str) -> DataFrame:
    """The refined readings that ``refine_incremental`` has appended."""
    return spark.read.schema(S.REFINED_READINGS).parquet(target).select(*S.REFINED_READINGS.fieldNames())


def refine_incremental(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Refine raw reading records as they land, appending to the refined readings table."""
    raw = read_landed(spark, source, S.RAW_READINGS, max_files_per_trigger)
    w = raw.writeStream.foreachBatch(lambda df, _id: refine_batch(df, target)).option("checkpointLocation", checkpoint)
    q = start(w, available_now, "5 minutes")
    return _finish([q], available_now)[0]


# ---------------------------------------------------------------------------- threshold flags
def threshold_exceedance_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                                max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Flag raw records above their pollutant's safe threshold as they arrive (stream-static join
    with the six-row pollutant table)."""
    raw = read_landed(spark, source, S.RAW_READINGS, max_files_per_trigger)
    hits = AL.exceeding_records(raw, DM.dim_pollutant(spark)).select(
        "location", "parameter", "timestamp", "value", "safe_threshold", "arrival_time")
    w = hits.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return _finish([start(w, available_now, "1 minute")], available_now)[0]


# ---------------------------------------------------------------------------- metric alarms
def metric_alarms_stream(spark: SparkSession, source: str, rules: DataFrame, out: str, checkpoints: str,
                         lateness: str = "2 hours", max_files_per_trigger: int = 1,
                         available_now: bool = True) -> list[str]:
    """Evaluate the alarm rules continuously: a windowed aggregation for each distinct rule period,
    with an event-time watermark of ``lateness`` so late points still count and window state is
    dropped once closed. A window is emitted when the watermark passes its end.

    For rules with several evaluation periods a second aggregation counts the windows in breach over
    as many periods, moving on by one; the rule is in alarm where all of them are, and the row describes the
    last. Returns the output folders, one for each period and number of periods."""
    points = read_landed(spark, source, S.METRIC_POINTS, max_files_per_trigger).filter(F.col("value").isNotNull())
    keys = ["namespace", "metric_name", "dimension_name", "dimension_value"]
    rules = rules.withColumn("evaluation_periods", F.greatest(F.coalesce("evaluation_periods", F.lit(1)), F.lit(1)))
    kinds = sorted({(r["period_s"], r["evaluation_periods"]) for r in
                    rules.select("period_s", "evaluation_periods").distinct().collect()})
    outs = []
    for p, n in kinds:
        rp = rules.filter((F.col("period_s") == p) & (F.col("evaluation_periods") == n))
        j = points.withWatermark("ts", lateness).join(rp, keys, "inner")
        g = j.groupBy("alarm_name", F.window("ts", f"{p} seconds")).agg(
            F.sum("value").alias("_sum"), F.max("value").alias("_max"), F.first("statistic").alias("statistic"),
            F.first("threshold").alias("threshold"), F.first("comparison_operator").alias("op"))
        stat = F.when(F.col("statistic") == "Maximum", F.col("_max")).otherwise(F.col("_sum"))
        res = g.select("alarm_name", "window", stat.alias("statistic_value"), "threshold", "op")
        res = res.filter(AL.breaches(F.col("statistic_value"), F.col("threshold"), F.col("op")))
        if n > 1:
            run = F.window(F.window_time("window"), f"{n * p} seconds", f"{p} seconds")
            res = (res.groupBy("alarm_name", run.alias("run"))
                   .agg(F.count("*").alias("_n"), F.max(F.struct("window", "statistic_value")).alias("_last"))
                   .where(F.col("_n") == n).select("alarm_name", "_last.*"))
        res = res.select("alarm_name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "statistic_value")
        name = f"period={p}" if n == 1 else f"period={p}-times-{n}"
        w = res.writeStream.format("parquet").outputMode("append").option("path", f"{out}/{name}") \
            .option("checkpointLocation", f"{checkpoints}/{name}")
        _finish([start(w, available_now, "1 minute")], available_now)
        outs.append(f"{out}/{name}")
    return outs
