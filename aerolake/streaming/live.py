"""Lasting streams that feed each other: polled readings to a stream, an archive and a refined table, and
hazards to episodes. Every step has its own checkpoint, so it goes on where it stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolake import constants as K
from aerolake import functions as AF
from aerolake import schemas as S
from aerolake.operators import alerts as AL
from aerolake.operators import refine as R
from aerolake.sources import day_table, ingest
from aerolake.streaming import consumers as C

READING_KEY = ["location", "parameter", "timestamp"]
ARCHIVED = T.StructType([*C.ARCHIVE_SCHEMA.fields, S.READING_STREAM["arrival_time"]])
EPISODE_GAP_HOURS = 6
BATCH_BYTES = 512 << 20  # of archive files in one batch
_HAZARDS = T.StructType([S.REFINED_READINGS[c] for c in ("location", "parameter", "timestamp", "value")])
_RUNS = T.StructType([*_HAZARDS.fields[:2], T.StructField("started_at", T.TimestampType()),
                      T.StructField("ended_at", T.TimestampType()), T.StructField("hazards", T.LongType()),
                      T.StructField("peak_value", T.DoubleType())])


# ---------------------------------------------------------------------------- polls to refined readings
def poll_records(responses: DataFrame) -> DataFrame:
    """Reading stream records of landed API responses, one for each reading with a value, arriving when
    the response was fetched."""
    flat = ingest.flatten_api_results(responses, keep=("fetched_at",)).where(F.col("value").isNotNull())
    return flat.select(
        F.concat(F.lpad(F.col("response_id").cast("string"), 40, "0"), F.lpad(F.col("position").cast("string"), 16, "0"))
        .alias("sequence_number"),
        F.col("location").alias("partition_key"), AF.encode_record(S.READING_FIELDS).alias("data"),
        F.col("fetched_at").alias("arrival_time"), F.lit("poll").alias("shard_id"))


def refine_archived(batch: DataFrame, target: str) -> None:
    """Merge archived stream records into the refined readings: the first to arrive stays."""
    decoded = ingest.decode_records(batch, keep=("arrival_time",))
    refined = R.refine_readings(decoded, keep_arrival=True).withColumn("day", day_table.day_of("timestamp"))
    day_table.merge_first(refined, target, READING_KEY, [F.col(c) for c in ("arrival_time", "value", "latitude", "longitude")])


def read_refined(spark: SparkSession, target: str) -> DataFrame:
    """The refined readings that ``refine_archived`` keeps in ``target``."""
    schema = T.StructType([*S.REFINED_READINGS.fields, S.READING_STREAM["arrival_time"]])
    return day_table.read_days(spark, target, schema).select(*S.REFINED_READINGS.fieldNames())


def live_feed(spark: SparkSession, polls: str, root: str, max_files_per_trigger: int = 100,
              available_now: bool = True) -> list[StreamingQuery]:
    """Carry landed API responses (Parquet files in ``polls``) through the whole live path below ``root``:
    ``stream``, to which every poll adds its records; ``archive``, gzip JSON by arrival date; and
    ``refined``, for ``read_refined``.

    Each step reads what the one before has committed. With ``available_now`` each takes all there is and
    stops; otherwise all three go on running. Stopping anywhere and starting again loses and repeats nothing."""
    stream, archive, refined = (f"{root}/{name}" for name in ("stream", "archive", "refined"))
    files = max_files_per_trigger

    def publish(now: bool) -> StreamingQuery:
        records = poll_records(C.read_landed(spark, polls, S.API_RESPONSES, files))
        writer = records.writeStream.format("parquet").option("path", stream)
        return C.start(writer.option("checkpointLocation", f"{root}/_checkpoints/stream"), now, "1 minute")

    def keep(now: bool) -> StreamingQuery:
        return C.archive_query(C.read_landed(spark, stream, S.READING_STREAM, files), archive,
                               f"{root}/_checkpoints/archive", now, with_arrival=True)

    def refine(now: bool) -> StreamingQuery:
        # Every batch renews the days it touches, and the archive has a file for each day and writing task: counted
        # in files, the batches and so the renewals of a day would grow with the number of tasks.
        records = spark.readStream.schema(ARCHIVED).option("maxBytesPerTrigger", BATCH_BYTES).json(archive)
        writer = records.writeStream.foreachBatch(lambda batch, _id: refine_archived(batch, refined))
        return C.start(writer.option("checkpointLocation", f"{root}/_checkpoints/refined"), now, "5 minutes")

    steps = (publish, keep, refine)
    queries = []
    for step in steps:  # a step's folder exists once it has run
        queries.append(step(True))
        queries[-1].awaitTermination()
    return queries if available_now else [step(False) for step in steps]


# ---------------------------------------------------------------------------- hazards to episodes
def _runs(rows: DataFrame, by: list[str], gap_hours: float) -> DataFrame:
    """Join rows (``started_at``, ``ended_at``, ``hazards``, ``peak_value``) that lie at most ``gap_hours`` apart."""
    order = Window.partitionBy(*by).orderBy("started_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    far = F.unix_micros("started_at") - F.unix_micros(before) > int(gap_hours * 3_600_000_000)
    opened = rows.withColumn("opens", F.coalesce(far, F.lit(True)).cast("int"))
    return (opened.withColumn("run", F.sum("opens").over(order)).groupBy(*by, "run")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("hazards").alias("hazards"), F.max("peak_value").alias("peak_value")).drop("run"))


def add_hazards(batch: DataFrame, root: str, gap_hours: float = EPISODE_GAP_HOURS) -> None:
    """Add the hazardous readings of ``batch`` to the incident log below ``root``.

    ``hazards`` holds each hazard once; ``runs`` joins those of one day, and is renewed for every day
    that the batch names, so that a repeated batch also completes one that was interrupted."""
    spark = batch.sparkSession
    hazards = (AL.hazard_alerts(batch).withColumn("timestamp", AF.parse_timestamp("timestamp"))
               .where(F.col("timestamp").isNotNull())
               .select("location", "parameter", "timestamp", "value", day_table.day_of("timestamp").alias("day"))).persist()
    days = hazards.select("day").distinct()
    if not days.isEmpty():
        day_table.merge_first(hazards, f"{root}/hazards", READING_KEY, [-F.col("value")])
        now = day_table.read_days(spark, f"{root}/hazards", _HAZARDS, days)
        single = now.select("location", "parameter", "day", F.col("timestamp").alias("started_at"),
                            F.col("timestamp").alias("ended_at"), F.lit(1).cast("long").alias("hazards"),
                            F.col("value").alias("peak_value"))
        day_table.replace_days(_runs(single, ["location", "parameter", "day"], gap_hours), f"{root}/runs", days)
    hazards.unpersist()


def hazard_episodes_stream(spark: SparkSession, source: str, root: str, gap_hours: float = EPISODE_GAP_HOURS,
                           max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Log hazardous readings as they land, however late; ``read_episodes`` gives the incidents."""
    raw = C.read_landed(spark, source, S.RAW_READINGS, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(lambda batch, _id: add_hazards(batch, root, gap_hours))
    query = C.start(writer.option("checkpointLocation", f"{root}/_checkpoints/hazards"), available_now, "1 minute")
    if available_now:
        query.awaitTermination()
    return query


def read_episodes(spark: SparkSession, root: str, gap_hours: float = EPISODE_GAP_HOURS) -> DataFrame:
    """One row for each episode: hazards of one place and pollutant, each at most ``gap_hours`` after the one
    before. Joins the runs of days, of which a place has a handful a day however often it reports."""
    runs = day_table.read_days(spark, f"{root}/runs", _RUNS).drop("day")
    return _runs(runs, ["location", "parameter"], gap_hours).select(*_RUNS.fieldNames())
