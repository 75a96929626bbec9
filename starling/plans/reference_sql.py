"""Reference SQL: plain statements of what some queries return.

Each ``sql/<query>.sql`` file states a query's result over the input tables
(registered as views named after them) in portable SQL that DuckDB runs.
The tests compare the Spark jobs with these statements on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
