"""Column expressions: file dates, hashtags, post times and landing keys."""

from starling.functions.columns import (
    file_date,
    file_date_or_null,
    floor_to_seconds,
    hashtags,
    last_segment,
    post_time,
)
from starling.functions.landing import (
    archive_key_parts,
    ensure_trailing_newline,
    hour_start_utc,
    landing_parts,
    target_key,
    with_landing_parts,
)

__all__ = [
    "archive_key_parts",
    "ensure_trailing_newline",
    "file_date",
    "file_date_or_null",
    "floor_to_seconds",
    "hashtags",
    "hour_start_utc",
    "landing_parts",
    "last_segment",
    "post_time",
    "target_key",
    "with_landing_parts",
]
