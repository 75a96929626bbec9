"""Landing-area reports: manifest, new files, hours, rejects and coverage.

All of these read the version log ``landing_objects`` (and the archive
listing) as tables. Reductions per path use partial aggregates; file bodies
are only read by the operators that need them, and Parquet column pruning
keeps the ``body`` column out of every other scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import hour_start_utc, landing_parts
from starling.functions.landing import landing_event
from starling.sources.landing import (
    archives_by_hour,
    current_files,
    latest_versions,
    valid_current_files,
    valid_versions,
    with_archive_flag,
)

HOUR_KEY = ["event", "event_date", "hour"]


def file_manifest(objects: DataFrame) -> DataFrame:
    """Current valid landing files with event, date and hour from the path."""
    return valid_current_files(objects).select(
        "path",
        "event",
        "event_date",
        "hour",
        "modified_at",
        "size_bytes",
        "version_id",
        F.col("live_versions").alias("versions"),
    )


def files_modified_since(objects: DataFrame, since=None) -> DataFrame:
    """Current valid files with modified_at >= since (inclusive, no upper bound)."""
    files = valid_current_files(objects)
    if since is not None:
        files = files.where(F.col("modified_at") >= F.lit(since).cast("timestamp"))
    return files.select("path", "event", "event_date", "hour", "modified_at")


def touched_hours(objects: DataFrame, since=None) -> DataFrame:
    """Distinct event hours of current valid files modified since the cut-off."""
    return (
        files_modified_since(objects, since)
        .groupBy(*HOUR_KEY)
        .agg(F.count(F.lit(1)).alias("new_files"), F.max("modified_at").alias("latest_modified"))
    )


def files_by_hour(objects: DataFrame) -> DataFrame:
    """Per event hour: all current valid paths (sorted) and their total bytes."""
    return (
        valid_current_files(objects)
        .groupBy(*HOUR_KEY)
        .agg(F.sort_array(F.collect_list("path")).alias("paths"), F.sum("size_bytes").alias("total_bytes"))
    )


def event_discovery(objects: DataFrame) -> DataFrame:
    """Event types under 'source/' among current objects, with their file count."""
    cur = latest_versions(objects, ["version_id", "modified_at", "is_delete_marker"])
    seg = F.split(F.col("path"), "/")
    return (
        cur.where(~F.col("is_delete_marker"))
        .where((F.size(seg) >= 3) & (F.element_at(seg, 1) == "source"))
        .select(landing_event("path").alias("event"))
        .groupBy("event")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def compaction_rejects(objects: DataFrame) -> DataFrame:
    """Current paths that cannot be placed in an event hour, with the reason."""
    return current_files(objects).where(~F.col("valid")).select("path", "reason", "modified_at", "size_bytes")


def landing_arrival_lateness(objects: DataFrame) -> DataFrame:
    """Per event and lateness bucket: versions and the largest lateness.

    Lateness is modified_at minus the end of the hour named in the path.
    """
    v = valid_versions(objects).select(
        "event",
        ((F.unix_micros("modified_at") - F.unix_micros(hour_start_utc("event_date", "hour"))) - F.lit(3600 * 1_000_000)).alias("late_us"),
    ).where(F.col("late_us").isNotNull())
    bucket = (
        F.when(F.col("late_us") <= 0, F.lit("on_time"))
        .when(F.col("late_us") <= F.lit(86400 * 1_000_000), F.lit("same_day"))
        .otherwise(F.lit("later"))
    )
    return v.groupBy("event", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.max("late_us") / F.lit(1_000_000)).cast("bigint").alias("max_lateness"),
    )


def _data_lines(body) -> F.Column:
    """Lines after the first that are not empty once a trailing '\\r' is removed."""
    lines = F.split(body, "\n")
    # A final empty piece (body ending in '\n') is not a line.
    n = F.size(lines)
    lines = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, n - 1)).otherwise(lines)
    rest = F.when(F.size(lines) > 1, F.slice(lines, 2, F.size(lines))).otherwise(F.array().cast("array<string>"))
    return F.size(F.filter(rest, lambda x: F.regexp_replace(x, "\r$", "") != ""))


def landing_hour_stats(objects: DataFrame) -> DataFrame:
    """Per event hour: files, bytes, data lines, versions and last change."""
    files = valid_current_files(objects, with_body=True)
    return files.groupBy(*HOUR_KEY).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.sum(F.coalesce(_data_lines(F.col("body")), F.lit(0))).cast("bigint").alias("data_lines"),
        F.sum("live_versions").cast("bigint").alias("versions"),
        F.max("modified_at").alias("last_modified"),
    )


def archive_coverage(objects: DataFrame, archives: DataFrame) -> DataFrame:
    """Landing hours against archived hours: create, update, stale, orphaned."""
    files = (
        valid_current_files(objects)
        .groupBy(*HOUR_KEY)
        .agg(F.count(F.lit(1)).alias("files"), F.max("modified_at").alias("newest"))
    )
    arch = (
        archives_by_hour(archives)
        .groupBy(*HOUR_KEY)
        .agg(F.max("archive_modified_at").alias("archive_modified_at"))
    )
    j = files.join(arch, HOUR_KEY, "full_outer")
    return j.select(
        *HOUR_KEY,
        F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files"),
        F.col("archive_modified_at").isNotNull().alias("has_archive"),
        "archive_modified_at",
        F.coalesce(
            F.col("archive_modified_at").isNotNull() & (F.col("newest") > F.col("archive_modified_at")),
            F.lit(False),
        ).alias("stale"),
    )


def landing_latest_versions(objects: DataFrame) -> DataFrame:
    """The present state of every path, deleted ones included.

    rewritten: the path has two or more live versions with different bodies,
    decided from per-path min and max of a body digest, so bodies never
    gather in one place.
    """
    digest = F.when(~F.col("is_delete_marker"), F.sha2(F.coalesce(F.col("body"), F.lit("")), 256))
    per_path = objects.groupBy("path").agg(
        F.max_by(
            F.struct("version_id", "modified_at", "size_bytes", "is_delete_marker"),
            F.struct("modified_at", "version_id"),
        ).alias("v"),
        F.count(F.lit(1)).alias("versions"),
        F.count(digest).alias("live"),
        F.min(digest).alias("dmin"),
        F.max(digest).alias("dmax"),
    )
    return per_path.select(
        "path",
        "v.version_id",
        "v.modified_at",
        "v.size_bytes",
        F.col("v.is_delete_marker").alias("deleted"),
        "versions",
        ((F.col("live") >= 2) & (F.col("dmin") != F.col("dmax"))).alias("rewritten"),
    )


def duplicate_landing_bodies(objects: DataFrame) -> DataFrame:
    """Groups of current valid files with byte-identical non-empty bodies.

    Files are grouped by the SHA-256 and the length of the body, so bodies
    themselves are not shuffled into groups.
    """
    files = valid_current_files(objects, with_body=True).where(
        F.col("body").isNotNull() & (F.col("body") != "")
    )
    g = files.groupBy(F.sha2(F.col("body"), 256).alias("digest"), F.length(F.col("body")).alias("chars")).agg(
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.count(F.lit(1)).alias("files"),
        F.max(F.octet_length(F.col("body"))).cast("bigint").alias("size_bytes"),
    )
    return g.where(F.col("files") >= 2).select(
        F.element_at("paths", 1).alias("first_path"), "paths", "files", "size_bytes"
    )


def deleted_file_guard(objects: DataFrame, archives: DataFrame) -> DataFrame:
    """Archived hours that lost a file already compacted into them.

    A deleted path (latest version a delete marker) was compacted if one of
    its earlier live versions is not newer than its hour's archive.
    """
    cur = latest_versions(objects, ["version_id", "modified_at", "is_delete_marker"])
    deleted = cur.where(F.col("is_delete_marker")).select("path")
    parts = landing_parts("path")
    live = (
        objects.where(~F.col("is_delete_marker"))
        .join(deleted, "path", "left_semi")
        .withColumns(parts)
        .where("valid")
        .groupBy("path", *HOUR_KEY)
        .agg(F.min("modified_at").alias("first_live"))
    )
    arch = archives_by_hour(archives)
    j = live.join(arch, HOUR_KEY, "inner").where(F.col("first_live") <= F.col("archive_modified_at"))
    return j.groupBy(*HOUR_KEY, "archive_key").agg(F.count(F.lit(1)).alias("deleted_files")).select(
        *HOUR_KEY, "deleted_files", "archive_key"
    )


def scheduled_compaction_plan(runs: DataFrame, objects: DataFrame, archives: DataFrame) -> DataFrame:
    """Which versions each scheduled run takes, and which hours it rebuilds.

    A version belongs to the run whose [interval_start, interval_end) holds
    its modified_at; a failed or skipped run hands its versions to the next
    run in state success or running. The interval lookup is an equi-join on
    a half-hour slot number (a run is expanded to the slots it overlaps), so
    no range join or cross product is needed. The run table is one row per
    scheduled run - sized by the schedule, not the data.
    """
    from pyspark.sql import Window

    slot = 1800
    takes = F.col("state").isin("success", "running")
    w = Window.orderBy("run_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    r = runs.select(
        "run_id",
        "interval_start",
        "interval_end",
        F.min(F.when(takes, F.col("run_id"))).over(w).alias("taker"),
    )
    start_s = F.unix_seconds("interval_start")
    end_s = F.unix_seconds("interval_end")
    r = r.withColumn(
        "slot",
        F.explode(F.sequence(F.floor(start_s / slot), F.floor((end_s - 1) / slot))),
    )
    v = valid_versions(objects).select(
        "event", "event_date", "hour", "modified_at", F.floor(F.unix_seconds("modified_at") / slot).alias("slot")
    )
    j = v.join(r, "slot", "inner").where(
        (F.col("interval_start") <= F.col("modified_at")) & (F.col("modified_at") < F.col("interval_end"))
    )
    j = j.where(F.col("taker").isNotNull())
    out = j.groupBy(F.col("taker").alias("run_id"), *HOUR_KEY).agg(F.count(F.lit(1)).alias("new_files"))
    return with_archive_flag(out, archives).select(
        "run_id", *HOUR_KEY, "new_files", "archive_existed"
    )
