"""Turn landed feeds into reading and forecast rows: API responses, stream payloads, decoded
forecast messages, the forecast bucket listing and the text archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import constants as K
from aerolake import functions as AF
from aerolake import schemas as S


# ---------------------------------------------------------------------------- API responses
def flatten_api_results(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One reading record per element of ``results`` in each successful response.

    Responses with a non-200 status or a body that is not JSON with a results array give no
    rows and never stop the others. ``position`` is the element's 0-based index. ``keep`` names
    columns of the responses to add."""
    parsed = (responses.filter(F.col("status") == 200)
              .select("response_id", "parameter_id", *keep,
                      F.from_json("body", S.API_BODY, {"mode": "PERMISSIVE"}).alias("b"))
              .filter(F.col("b.results").isNotNull()))
    items = parsed.select("response_id", "parameter_id", *keep,
                          F.posexplode("b.results").alias("position", "r"))
    loc = F.col("r.locationsId")
    return items.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        F.when(loc.isNull(), F.lit("loc_unknown")).otherwise(F.concat(F.lit("loc_"), loc.cast("string"))).alias("location"),
        AF.pollutant_code("parameter_id").alias("parameter"),
        F.col("r.value").alias("value"),
        F.lit(K.POLLUTANT_UNIT).alias("unit"),
        F.coalesce(F.col("r.datetime.utc"), F.lit("")).alias("timestamp"),
        F.col("r.coordinates.latitude").alias("latitude"),
        F.col("r.coordinates.longitude").alias("longitude"),
        F.lit("").alias("country"),
        F.lit("").alias("city"),
        F.lit("openaq").alias("source_name"), *keep,
    )


def api_poll_health(responses: DataFrame) -> DataFrame:
    """Per fetch date and parameter id: responses, failures, delivered results and results with
    no location id."""
    parsed = responses.select(
        F.to_date("fetched_at").alias("fetch_date"), "parameter_id",
        F.when(F.col("status") == 200, F.from_json("body", S.API_BODY, {"mode": "PERMISSIVE"}).getField("results")).alias("res"))
    ok = F.col("res").isNotNull()
    return parsed.groupBy("fetch_date", "parameter_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~ok).alias("failed"),
        F.coalesce(F.sum(F.when(ok, F.size("res"))), F.lit(0)).cast("bigint").alias("results"),
        F.coalesce(F.sum(F.when(ok, F.size(F.filter("res", lambda r: r["locationsId"].isNull())))), F.lit(0))
        .cast("bigint").alias("unknown_location"),
    )


# ---------------------------------------------------------------------------- stream payloads
def _payload_text(data: F.Column) -> F.Column:
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_payloads(records: DataFrame, data_col: str = "data") -> DataFrame:
    """Attach ``_json``: the payload as JSON text when it is a UTF-8 JSON object, or base64 text of
    one; null when it is neither (empty, truncated, not UTF-8, not JSON)."""
    raw = _payload_text(F.col(data_col))
    b64 = _payload_text(F.try_to_binary(F.regexp_replace(F.col(data_col).cast("string"), r"\s", ""), F.lit("base64")))
    return records.withColumn(
        "_json", F.when(AF.is_json_object(raw), raw).when(AF.is_json_object(b64), b64))


def decode_records(records: DataFrame, keep: tuple[str, ...] = ("sequence_number", "arrival_time")) -> DataFrame:
    """Decode stream payloads into reading fields with the consumer's defaults.

    Fields are taken by name: a missing ``parameter`` or ``location`` becomes '' and a missing
    ``value`` 0; other missing fields are null. Undecodable rows are left out (see
    :func:`split_bad_records`)."""
    dec = decode_payloads(records).filter(F.col("_json").isNotNull())
    dec = dec.withColumn("_r", F.from_json("_json", S.READING_RECORD, {"mode": "PERMISSIVE"})) \
             .withColumn("_k", F.map_keys(AF.json_fields("_json")))

    def field(name: str, default):
        v = F.col(f"_r.{name}")
        return F.when(F.array_contains("_k", name), v).otherwise(F.lit(default)) if default is not None else v

    out = [F.col(c) for c in keep]
    for f in S.READING_RECORD.fields:
        default = {"location": "", "parameter": "", "value": 0.0}.get(f.name)
        out.append(field(f.name, default).cast(f.dataType).alias(f.name))
    return dec.select(*out)


def split_bad_records(records: DataFrame) -> DataFrame:
    """Stream records whose payload cannot be decoded, with their columns unchanged."""
    return decode_payloads(records).filter(F.col("_json").isNull()).drop("_json")


# ---------------------------------------------------------------------------- forecast messages
def surface_variables_table(spark: SparkSession) -> DataFrame:
    """The eight kept (short name, level type, level) triples and their variable names."""
    schema = "short_name string, type_of_level string, level int, variable string"
    return spark.createDataFrame(K.SURFACE_VARIABLES, schema)


def select_surface_messages(messages: DataFrame, variables: DataFrame) -> DataFrame:
    """Keep messages whose (short name, level type, level) is a surface variable, and name them.

    The variable table has eight fixed rows, so it is broadcast."""
    return messages.join(F.broadcast(variables), ["short_name", "type_of_level", "level"], "inner")


def expand_grid_messages(messages: DataFrame, variables: DataFrame | None = None) -> DataFrame:
    """One long row per grid point of the surface messages: coordinates and value rounded to 4
    places with ties to even, the valid time ``cycle start + step`` as ISO text, ``yyyyMMdd``
    cycle dates rewritten as ``yyyy-MM-dd`` and two-digit hours."""
    if variables is None:
        variables = surface_variables_table(messages.sparkSession)
    kept = select_surface_messages(messages, variables)
    pts = kept.select(
        "variable", "cycle_date", "cycle_hour", "step",
        F.inline(F.arrays_zip(F.col("latitudes").alias("la"), F.col("longitudes").alias("lo"),
                              F.col("values").alias("va"))))
    return pts.select(
        "variable",
        F.bround("va", 4).alias("value"),
        F.bround("la", 4).alias("latitude"),
        F.bround("lo", 4).alias("longitude"),
        AF.forecast_valid_time("cycle_date", "cycle_hour", "step").alias("forecast_time"),
        F.date_format(F.to_date("cycle_date", "yyyyMMdd"), "yyyy-MM-dd").alias("cycle_date"),
        F.lpad("cycle_hour", 2, "0").alias("cycle_hour"),
    )


# ---------------------------------------------------------------------------- bucket listing
def listed_step0_cycles(manifest: DataFrame) -> DataFrame:
    """Cycles whose 0.25 degree step-0 file is listed: (cycle_day date, cycle_date yyyyMMdd,
    cycle_hour, key). Index, pgrb2b and other resolutions do not count."""
    k = F.col("key")
    d, h1, h2 = (F.regexp_extract(k, K.STEP0_KEY_PATTERN, i) for i in (1, 2, 3))
    return (manifest.filter(k.rlike(K.STEP0_KEY_PATTERN))
            .select(d.alias("cycle_date"), h1.alias("cycle_hour"), h2.alias("_h2"), "key")
            .filter((F.col("cycle_hour") == F.col("_h2")) & F.col("cycle_hour").isin(*K.CYCLE_HOURS))
            .select(F.try_to_date("cycle_date", "yyyyMMdd").alias("cycle_day"), "cycle_date", "cycle_hour", "key")
            .filter(F.col("cycle_day").isNotNull()))


def latest_available_cycle(manifest: DataFrame, run_dates: DataFrame | None = None,
                           days: int = K.CYCLE_LOOKBACK_DAYS) -> DataFrame:
    """For each run date, the newest listed step-0 cycle of the ``days`` days before it (or nulls).

    Without ``run_dates`` (one ``run_date`` date column) every date from the day after the earliest
    to the day after the latest cycle date named in the listing is evaluated. Candidates are
    expanded to the run dates they serve, so the lookup is an equi-join, not a range join."""
    if run_dates is None:
        named = manifest.select(F.try_to_date(F.regexp_extract("key", r"^gfs\.(\d{8})/", 1), "yyyyMMdd").alias("d")) \
                        .filter(F.col("d").isNotNull())
        bounds = named.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        run_dates = bounds.select(F.explode(F.sequence(F.date_add("lo", 1), F.date_add("hi", 1))).alias("run_date"))
    cand = listed_step0_cycles(manifest).select(
        "cycle_date", "cycle_hour", "key",
        F.explode(F.sequence(F.date_add("cycle_day", 1), F.date_add("cycle_day", days))).alias("run_date"),
        F.struct("cycle_day", "cycle_hour").alias("_order"))
    best = cand.groupBy("run_date").agg(F.max_by(F.struct("cycle_date", "cycle_hour", "key"), "_order").alias("c"))
    return (run_dates.join(best, "run_date", "left")
            .select("run_date", F.col("c.cycle_date").alias("cycle_date"),
                    F.col("c.cycle_hour").alias("cycle_hour"), F.col("c.key").alias("key")))


def run_date_frame(spark: SparkSession, run_date: dt.date) -> DataFrame:
    """A one-row ``run_date`` frame for :func:`latest_available_cycle`."""
    return spark.createDataFrame([(run_date,)], "run_date date")


# ---------------------------------------------------------------------------- archive
_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _as_double(c: F.Column) -> F.Column:
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def clean_archive(archive: DataFrame) -> DataFrame:
    """Type the nine-text-column archive: ids to integers, offset times to UTC instants, numbers to
    doubles with the -999 sentinel as null, and ``shifted`` for rows whose parameter is a number
    (a coordinate slipped one column). Text columns are kept as they are."""
    value = _as_double(F.col("value"))
    return archive.select(
        F.when(F.col("location_id").rlike(_INTEGER), F.col("location_id").try_cast("bigint")).alias("location_id"),
        F.when(F.col("sensors_id").rlike(_INTEGER), F.col("sensors_id").try_cast("bigint")).alias("sensors_id"),
        "location",
        AF.parse_timestamp("datetime").alias("datetime_utc"),
        _as_double(F.col("lat")).alias("latitude"),
        _as_double(F.col("lon")).alias("longitude"),
        "parameter", "units",
        F.when(value != -999.0, value).alias("value"),
        F.coalesce(F.col("parameter").rlike(_NUMBER), F.lit(False)).alias("shifted"),
    )


