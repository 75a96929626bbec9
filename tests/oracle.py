"""Compare a Spark result with a DuckDB statement over the same Parquet tables.

Rows are compared as multisets after normalising values: maps become sorted
item lists, arrays lists, intervals seconds, timestamps naive UTC, and
floating-point numbers are rounded.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["posts", "export_files", "landing_objects", "archive_objects", "archive_contents", "compaction_runs", "events"]


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck_connect(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(base_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.timedelta):
        return ("sec", round(v.total_seconds(), 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
