"""Fixed schemas of every table the jobs read or write; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, I, L, B = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A reading record as the poller emits it (ten flat fields).
READING_RECORD = _struct(
    ("location", S), ("parameter", S), ("value", D), ("unit", S), ("timestamp", S),
    ("latitude", D), ("longitude", D), ("country", S), ("city", S), ("source_name", S),
)
READING_FIELDS = [f.name for f in READING_RECORD.fields]

# Landed readings: a record plus the instant it landed.
RAW_READINGS = _struct(*[(f.name, f.dataType) for f in READING_RECORD.fields], ("arrival_time", TS))

REFINED_READINGS = _struct(
    ("station_id", S), ("location", S), ("parameter", S), ("value", D), ("unit", S),
    ("timestamp", TS), ("latitude", D), ("longitude", D), ("country", S), ("city", S),
    ("source_name", S),
)

RAW_FORECAST = _struct(
    ("variable", S), ("value", D), ("latitude", D), ("longitude", D), ("forecast_time", S),
    ("cycle_date", S), ("cycle_hour", S),
)

REFINED_FORECAST = _struct(
    ("variable", S), ("value", D), ("forecast_time", S), ("grid_lat", D), ("grid_lon", D),
    ("cycle_date", S), ("cycle_hour", S),
)

FACT = _struct(
    ("station_id", S), ("parameter", S), ("actual_value", D), ("unit", S),
    ("reading_timestamp", TS), ("forecast_value", D), ("forecast_timestamp", TS),
    ("nearest_grid_lat", D), ("nearest_grid_lon", D), ("distance_km", D), ("country", S),
    ("city", S), ("region", S), ("event_date", S),
)
FACT_COLUMNS = [f.name for f in FACT.fields]
FACT_PARTITIONS = ["event_date", "region"]

DIM_STATION = _struct(
    ("station_id", S), ("name", S), ("country", S), ("city", S), ("latitude", D),
    ("longitude", D), ("sensor_type", S), ("region", S),
)
DIM_DATE = _struct(
    ("date_key", S), ("full_date", T.DateType()), ("year", I), ("month", I), ("day", I),
    ("quarter", I), ("day_of_week", S), ("month_name", S),
)
DIM_POLLUTANT = _struct(
    ("pollutant_code", S), ("name", S), ("unit", S), ("safe_threshold", D), ("health_category", S),
)

ARCHIVE_COLUMNS = ["location_id", "sensors_id", "location", "datetime", "lat", "lon", "parameter", "units", "value"]
ARCHIVE_CSV = _struct(*[(c, S) for c in ARCHIVE_COLUMNS])

CLEAN_ARCHIVE = _struct(
    ("location_id", L), ("sensors_id", L), ("location", S), ("datetime_utc", TS),
    ("latitude", D), ("longitude", D), ("parameter", S), ("units", S), ("value", D),
    ("shifted", T.BooleanType()),
)

READING_STREAM = _struct(
    ("sequence_number", S), ("partition_key", S), ("data", B), ("arrival_time", TS), ("shard_id", S),
)

API_RESPONSES = _struct(
    ("response_id", L), ("parameter_id", I), ("fetched_at", TS), ("status", I), ("body", S),
)

# The part of a latest-readings response body the poller uses.
API_BODY = T.StructType([
    T.StructField("results", T.ArrayType(_struct(
        ("datetime", _struct(("utc", S), ("local", S))),
        ("value", D),
        ("coordinates", _struct(("latitude", D), ("longitude", D))),
        ("sensorsId", L),
        ("locationsId", L),
    )), True),
])

GRID_MESSAGES = _struct(
    ("message_id", L), ("short_name", S), ("type_of_level", S), ("level", I), ("step", I),
    ("cycle_date", S), ("cycle_hour", S), ("chunk", I),
    ("latitudes", T.ArrayType(D)), ("longitudes", T.ArrayType(D)), ("values", T.ArrayType(D)),
)

CYCLE_MANIFEST = _struct(("key", S), ("size", L), ("last_modified", TS))

METRIC_POINTS = _struct(
    ("point_id", L), ("namespace", S), ("metric_name", S), ("dimension_name", S),
    ("dimension_value", S), ("ts", TS), ("value", D), ("unit", S), ("received_at", TS),
)
ALARM_RULES = _struct(
    ("alarm_name", S), ("namespace", S), ("metric_name", S), ("dimension_name", S),
    ("dimension_value", S), ("statistic", S), ("period_s", I), ("threshold", D),
    ("comparison_operator", S), ("evaluation_periods", I),
)

ALERTS = _struct(
    ("sequence_number", S), ("arrival_time", TS), ("location", S), ("parameter", S), ("value", D),
    ("subject", S), ("message", S),
)

QUALITY_REPORT = _struct(("table_name", S), ("check_name", S), ("failed", L), ("total", L))

SOURCE_SCHEMAS = {
    "raw_readings": RAW_READINGS,
    "raw_forecast": RAW_FORECAST,
    "reading_stream": READING_STREAM,
    "api_responses": API_RESPONSES,
    "grid_messages": GRID_MESSAGES,
    "cycle_manifest": CYCLE_MANIFEST,
    "archive_csv": ARCHIVE_CSV,
    "metric_points": METRIC_POINTS,
    "alarm_rules": ALARM_RULES,
}
