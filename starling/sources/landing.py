"""The landing area as tables: versions, current files and archive listings.

``landing_objects`` is a version log (one row per object version, delete
markers included). The current state of a path is its latest version by
``modified_at`` then ``version_id``; a path whose latest version is a delete
marker is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.landing import archive_key_parts, landing_parts, target_key

VERSION_ORDER = ("modified_at", "version_id")


def latest_versions(objects: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per path: its latest version, delete markers included.

    Adds ``versions`` (all rows of the path) and ``live_versions`` (rows that
    are not delete markers). Uses ``max_by`` so the reduction runs as a
    partial (map-side) aggregate: only one candidate per path and partition
    crosses the shuffle.
    """
    cols = columns or ["version_id", "modified_at", "size_bytes", "is_delete_marker", "body"]
    cols = [c for c in cols if c != "path"]
    latest = F.max_by(F.struct(*cols), F.struct(*VERSION_ORDER)).alias("v")
    return (
        objects.groupBy("path")
        .agg(
            latest,
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(~F.col("is_delete_marker"), 1)).alias("live_versions"),
        )
        .select("path", "v.*", "versions", "live_versions")
    )


def current_files(objects: DataFrame, with_body: bool = False) -> DataFrame:
    """Current landing files (latest version not a delete marker) with parsed keys.

    Columns: path, version_id, modified_at, size_bytes, [body], versions,
    live_versions, event, event_date, hour, valid, reason.
    """
    cols = ["version_id", "modified_at", "size_bytes", "is_delete_marker"]
    if with_body:
        cols.append("body")
    parts = landing_parts("path")
    return (
        latest_versions(objects, cols)
        .where(~F.col("is_delete_marker"))
        .drop("is_delete_marker")
        .withColumns(parts)
    )


def valid_current_files(objects: DataFrame, with_body: bool = False) -> DataFrame:
    return current_files(objects, with_body).where("valid").drop("valid", "reason")


def current_files_in_hours(objects: DataFrame, hours: DataFrame, with_body: bool = True) -> DataFrame:
    """Current valid files of the given (event, event_date, hour) rows only.

    A key's hour is read from the key itself, so versions are narrowed to
    the wanted hours *before* the latest version of each path is found:
    only bodies of those hours cross the shuffle.
    """
    keys = ["event", "event_date", "hour"]
    parts = landing_parts("path")
    scoped = (
        objects.withColumns({k: parts[k] for k in keys})
        .where(parts["valid"])
        .join(hours.select(*keys).distinct(), keys, "left_semi")
        .drop(*keys)
    )
    return valid_current_files(scoped, with_body=with_body)


def valid_versions_and_markers(objects: DataFrame) -> DataFrame:
    """Every version whose path is a valid landing key, delete markers included."""
    return objects.withColumns(landing_parts("path")).where("valid").drop("valid", "reason")


def valid_versions(objects: DataFrame) -> DataFrame:
    """Every non-marker version whose path is a valid landing key."""
    return valid_versions_and_markers(objects.where(~F.col("is_delete_marker")))


def archives_by_hour(archives: DataFrame) -> DataFrame:
    """Archive listing keyed by (event, event_date, hour) for well-formed keys."""
    parts = archive_key_parts("archive_key")
    return (
        archives.withColumns(parts)
        .where(F.col("event").isNotNull())
        .select(
            "event",
            "event_date",
            "hour",
            "archive_key",
            F.col("modified_at").alias("archive_modified_at"),
        )
    )


def with_archive_flag(hours: DataFrame, archives: DataFrame) -> DataFrame:
    """Add target_key and archive_existed (the listing holds target_key).

    Left join on the key string; the listing has one row per key, so the
    join never multiplies rows.
    """
    keyed = hours.withColumn("target_key", target_key("event", "event_date", "hour"))
    listed = archives.select(F.col("archive_key").alias("target_key")).distinct().withColumn(
        "archive_existed", F.lit(True)
    )
    return keyed.join(listed, "target_key", "left").withColumn(
        "archive_existed", F.coalesce(F.col("archive_existed"), F.lit(False))
    )
