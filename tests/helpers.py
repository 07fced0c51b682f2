"""Comparison helpers: Spark results against DuckDB reference results, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ["raw_readings", "raw_forecast", "reading_stream", "api_responses", "grid_messages",
                 "cycle_manifest", "archive_csv", "metric_points", "alarm_rules", "concentration_forecast"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return v.item()
    if isinstance(v, dict):  # a struct
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (1, float(f"{v:.12g}"))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, (int,)):
        return (1, float(v))
    return (2, str(v))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, check_columns: bool = True) -> None:
    """The Spark DataFrame and the DuckDB query return the same multiset of rows."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = normalize(cur.fetchall())
    got = normalize(spark_df.collect())
    if check_columns:
        assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    bad = [(g, e) for g, e in zip(got, expected) if not all(_close(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} expected {bad[0][1]}"


def same_rows(a, b, rel: float = 0.0) -> bool:
    """Equal multisets of rows, NaN equal to NaN."""
    x, y = normalize(a), normalize(b)
    return len(x) == len(y) and all(len(r) == len(t) and all(_close(u, v, rel) for u, v in zip(r, t))
                                    for r, t in zip(x, y))
