"""Emptying the archives of hours whose landing files hold nothing any more.

A producer may withdraw an hour by rewriting its files as empty ones. The
hour's archive then still holds the withdrawn lines, until it is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import target_key
from starling.functions.codecs import gunzip_whole
from starling.functions.landing import landing_parts
from starling.operators.landing import HOUR_KEY, deleted_file_guard
from starling.plans.archive_append import published_archives
from starling.plans.archives import move_into_place
from starling.plans.compaction_job import write_hour_archives
from starling.sources.landing import latest_versions
from starling.sources.tables import read_archive_objects, read_landing_objects, read_table, stored, work_dir
from starling.streaming.file_streams import archive_files


def hours_without_text(objects: DataFrame, archives: DataFrame, since=None) -> DataFrame:
    """Touched hours of which every current file is empty, with their ``file_count``.

    Hours that lost a file already archived are left out. Bodies are only
    tested where they are read; none is shuffled.
    """
    marked = objects.withColumn("has_text", F.coalesce(F.octet_length("body") > 0, F.lit(False)))
    files = latest_versions(marked, ["modified_at", "is_delete_marker", "has_text"]).where("NOT is_delete_marker").withColumns(landing_parts("path"))
    touched = F.lit(True) if since is None else F.col("modified_at") >= F.lit(since).cast("timestamp")
    hours = files.where("valid").groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("file_count"), F.max("has_text").alias("has_text"), F.max(touched).alias("touched"))
    return hours.where("touched AND NOT has_text").select(*HOUR_KEY, "file_count").join(deleted_file_guard(objects, archives), HOUR_KEY, "left_anti")


def empty_withdrawn_hours(objects: DataFrame, archives: DataFrame, contents: DataFrame, root: str, since=None) -> DataFrame:
    """Put a gzip file of nothing at the key of each hour that :func:`hours_without_text` finds.

    ``contents`` has the bytes of the archives that are not below
    ``<root>/target`` yet. Returns one row per hour with the size of the archive
    that was replaced (NULL: there was none) and the text of the new one.
    """
    spark = objects.sparkSession
    hours = hours_without_text(objects, archives, since).withColumn("target_key", target_key(*HOUR_KEY))
    size = F.octet_length("content").cast("long").alias("replaced_bytes")
    published = published_archives(spark, root).select("archive_key", size)
    before = published.unionByName(contents.select("archive_key", size).join(published, "archive_key", "left_anti"))
    hours = stored(hours.join(before.withColumnRenamed("archive_key", "target_key"), "target_key", "left"), "hours_without_text")
    staging = work_dir(spark, "empty_hours")
    write_hour_archives(hours.select(*HOUR_KEY, F.lit("").alias("path"), F.lit("").alias("body")), staging)
    written = archive_files(spark, staging).select("path", *HOUR_KEY, gunzip_whole(F.col("content")).cast("string").alias("content"))
    report = stored(hours.join(written, HOUR_KEY), "emptied_archives")
    move_into_place(spark, report, root)
    return report.select(*HOUR_KEY, "file_count", "target_key", "replaced_bytes", "content")


def compaction_empty_hours(spark: SparkSession, base_dir: str, since=None, root: str | None = None) -> DataFrame:
    """Replace the archives of hours without text by empty ones below ``root`` (by default a fresh work folder)."""
    return empty_withdrawn_hours(
        read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir), read_table(spark, base_dir, "archive_contents"),
        root or work_dir(spark, "compaction_empty_hours"), since,
    )
