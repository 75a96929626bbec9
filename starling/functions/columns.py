"""Column expressions shared by the post and landing jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar-date token as it appears in export file names, e.g. 2022-11-03.
DATE_TOKEN = r"(\d{4}-\d{2}-\d{2})"

# A hashtag: '#' followed by ASCII letters, digits or underscores.
ASCII_HASHTAG = r"#[A-Za-z0-9_]+"

# A hashtag in any script: letters, combining marks, decimal digits and
# connector punctuation (such as '_'); a hyphen ends the tag.
UNICODE_HASHTAG = r"#[\p{L}\p{M}\p{Nd}\p{Pc}]+"

# The timestamp forms a post's created_at may take to count as a time:
# yyyy-MM-dd, 'T' or a blank, HH:mm:ss, then an optional 'Z'; read as UTC.
POST_TIME_FORM = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})Z?$"

# The strict export form, yyyy-MM-ddTHH:mm:ssZ.
STRICT_POST_TIME_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path: str | Column) -> Column:
    """Text after the last '/' of a path (the whole path if it has none)."""
    return F.element_at(F.split(_col(path), "/"), -1)


def file_date(path: str | Column) -> Column:
    """The day an export file stands for.

    The first yyyy-MM-dd in the file name (the last '/'-segment); failing
    that, the first one anywhere in the path; failing that, ''. A dated
    folder therefore never overrides a dated file name.
    """
    p = _col(path)
    in_name = F.regexp_extract(last_segment(p), DATE_TOKEN, 1)
    anywhere = F.regexp_extract(p, DATE_TOKEN, 1)
    return F.when(in_name != "", in_name).otherwise(anywhere)


def file_date_or_null(path: str | Column) -> Column:
    """Like :func:`file_date` but NULL instead of '' for undated files."""
    d = file_date(path)
    return F.when(d != "", d)


def hashtags(text: str | Column, unicode: bool = False) -> Column:
    """Every hashtag in the text, left to right, repeats and case kept.

    No word boundary is needed before '#', so 'x/#frag' gives '#frag'. With
    ``unicode=False`` only ASCII word characters count, so '#Café' gives
    '#Caf'; with ``unicode=True`` letters of any script are kept. NULL text
    gives NULL and empty text gives an empty array.
    """
    pattern = UNICODE_HASHTAG if unicode else ASCII_HASHTAG
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def post_time(created_at: str | Column) -> Column:
    """created_at as a UTC timestamp, or NULL when it is not in a time form.

    Accepts yyyy-MM-dd, 'T' or a blank, HH:mm:ss and an optional 'Z'. The
    text is normalised to ISO-8601 with an explicit 'Z' before the cast, so
    the result does not depend on the session time zone; impossible dates
    such as 2022-02-30 give NULL.
    """
    c = _col(created_at)
    iso = F.regexp_replace(c, POST_TIME_FORM, "$1T$2Z")
    return F.when(c.rlike(POST_TIME_FORM), iso.try_cast("timestamp"))


def floor_to_seconds(ts: str | Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))
