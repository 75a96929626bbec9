"""Column expressions for landing-area object keys and archive keys.

A landing file lives at ``source/<event>/<yyyy-MM-dd>/<HH>_<MM>_file_<n>.csv``
and is archived into ``target/<event>/<yyyy-MM-dd>/<HH>.csv.gz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date folder of a landing key.
LANDING_DATE = r"^\d{4}-\d{2}-\d{2}$"
# A landing file name starts with its hour, 00 to 23; the rest is free.
LANDING_HOUR_PREFIX = r"^([01][0-9]|2[0-3])"
# A well-formed archive key.
ARCHIVE_KEY = r"^target/([^/]+)/(\d{4}-\d{2}-\d{2})/([01][0-9]|2[0-3])\.csv\.gz$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_segments(path: str | Column) -> Column:
    return F.split(_col(path), "/")


def landing_event(path: str | Column) -> Column:
    """Second '/'-segment of the key (the event type), NULL if absent."""
    return F.try_element_at(path_segments(path), F.lit(2))


def landing_parts(path: str | Column) -> dict[str, Column]:
    """Event, date, hour, validity and reject reason of a landing key.

    A key is valid when it has exactly four segments 'source/EVENT/DATE/NAME',
    DATE reads yyyy-MM-dd and NAME starts with an hour 00 to 23. The reason
    for an invalid key is 'segments', 'date' or 'hour', checked in that order.
    """
    seg = path_segments(path)
    n = F.size(seg)
    first = F.element_at(seg, 1)
    date = F.try_element_at(seg, F.lit(3))
    name = F.try_element_at(seg, F.lit(4))
    shape_ok = (n == 4) & (first == "source")
    date_ok = date.rlike(LANDING_DATE)
    hour_ok = name.rlike(LANDING_HOUR_PREFIX)
    valid = shape_ok & date_ok & hour_ok
    reason = (
        F.when(~shape_ok, F.lit("segments"))
        .when(~date_ok, F.lit("date"))
        .when(~hour_ok, F.lit("hour"))
    )
    return {
        "event": F.when(valid, F.element_at(seg, 2)),
        "event_date": F.when(valid, date),
        "hour": F.when(valid, F.substring(name, 1, 2)),
        "valid": valid,
        "reason": reason,
    }


def with_landing_parts(df, path: str = "path"):
    """Add event, event_date, hour and valid columns parsed from ``path``."""
    parts = landing_parts(path)
    return df.withColumns(
        {k: parts[k] for k in ("event", "event_date", "hour", "valid")}
    )


def target_key(event: str | Column, event_date: str | Column, hour: str | Column) -> Column:
    """Archive key of an event hour: target/EVENT/DATE/HH.csv.gz."""
    return F.format_string("target/%s/%s/%s.csv.gz", _col(event), _col(event_date), _col(hour))


def hour_start_utc(event_date: str | Column, hour: str | Column) -> Column:
    """Start of the named hour as a UTC timestamp, independent of session zone."""
    return F.concat(_col(event_date), F.lit("T"), _col(hour), F.lit(":00:00Z")).try_cast("timestamp")


def archive_key_parts(key: str | Column) -> dict[str, Column]:
    """Event, date and hour of an archive key of the exact form, else NULLs."""
    k = _col(key)
    ok = k.rlike(ARCHIVE_KEY)
    return {
        "event": F.when(ok, F.regexp_extract(k, ARCHIVE_KEY, 1)),
        "event_date": F.when(ok, F.regexp_extract(k, ARCHIVE_KEY, 2)),
        "hour": F.when(ok, F.regexp_extract(k, ARCHIVE_KEY, 3)),
    }


def ensure_trailing_newline(body: str | Column) -> Column:
    """A non-empty body ended by '\\n' (added if missing); empty or NULL gives ''."""
    b = _col(body)
    return (
        F.when(b.isNull() | (b == ""), F.lit(""))
        .when(b.endswith("\n"), b)
        .otherwise(F.concat(b, F.lit("\n")))
    )
