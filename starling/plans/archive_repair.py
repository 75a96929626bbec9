"""Restoring data that earlier runs lost from archives.

The audit names the landing files that an archive should hold and does not. The
version log still has their text, also of files deleted since, so an archive is
repaired by adding it behind what is left. Files that arrived after the archive
was written are added along with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.codecs import gunzip_whole
from starling.operators.landing import HOUR_KEY
from starling.plans.archive_append import added_versions, extend_archives, finish_stopped_run, published_archives
from starling.plans.archives import audit_archives
from starling.sources.landing import VERSION_ORDER, archives_by_hour, valid_versions_and_markers
from starling.sources.tables import read_archive_objects, read_landing_objects, read_table, stored, work_dir


def versions_to_restore(objects: DataFrame, damaged: DataFrame) -> DataFrame:
    """Which version of which landing file each damaged archive needs.

    ``damaged`` has the archives with their time and ``missing_paths``. A file
    written anew since then is taken as it is now; another missing file as it
    was when the archive was written.
    """
    then = F.col("modified_at") <= F.col("archived_at")
    order = F.struct(*VERSION_ORDER)
    paths = (
        valid_versions_and_markers(objects.select("path", *VERSION_ORDER, "is_delete_marker"))
        .join(damaged, HOUR_KEY)
        .groupBy(*HOUR_KEY, "path", F.array_contains("missing_paths", F.col("path")).alias("missing"))
        .agg(
            F.max_by(F.when(~then & ~F.col("is_delete_marker"), F.col("version_id")), order).alias("late"),
            F.max_by("version_id", F.when(then, order)).alias("expected"),
        )
    )
    wanted = F.coalesce("late", F.when(F.col("missing"), F.col("expected")))
    return paths.select(*HOUR_KEY, "path", wanted.alias("version_id")).where("version_id IS NOT NULL")


def repair_archives(objects: DataFrame, archives: DataFrame, contents: DataFrame, root: str) -> DataFrame:
    """Add what the audit misses to each archive that lacks files, below ``<root>/target``.

    ``contents`` has the bytes of the archives that are not there yet. An
    archive that cannot be read is built anew from its files; its old bytes are
    kept in ``<root>/replaced``. Unreadable archives for which no file is known
    are listed in ``<root>/unrepairable``. All others are left alone. No version
    is added twice, also not when the job is run again.

    Returns one row per repaired archive: the files added, and the size and
    SHA-256 of its whole new text.
    """
    spark = objects.sparkSession
    done = finish_stopped_run(spark, root)
    published = published_archives(spark, root)
    held = published.unionByName(contents.select("archive_key", "content").join(published, "archive_key", "left_anti"))
    audit = stored(audit_archives(archives, held, objects), "archive_audit")
    audit.where("NOT readable AND expected_files = 0").select("archive_key").write.mode("overwrite").parquet(f"{root}/unrepairable")

    times = archives_by_hour(archives).groupBy(*HOUR_KEY, "archive_key").agg(F.max("archive_modified_at").alias("archived_at"))
    damaged = audit.where(F.size("missing_paths") > 0).join(times, "archive_key")
    wanted = versions_to_restore(objects, damaged).join(added_versions(done), ["path", "version_id"], "left_anti")
    files = objects.where(F.octet_length("body") > 0).select("path", "version_id", "body").join(wanted, ["path", "version_id"])
    files = stored(files.select(*HOUR_KEY, "path", "version_id", "body"), "restored_files")
    added = files.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("new_files"), F.sort_array(F.collect_list(F.struct("path", "version_id"))).alias("added"))

    repaired = done.select(*HOUR_KEY, F.lit(True).alias("repaired")).distinct()
    planned = damaged.join(added, HOUR_KEY, "left").join(repaired, HOUR_KEY, "left").where("added IS NOT NULL OR repaired IS NULL")
    old = planned.join(held, "archive_key", "left").withColumn("text", gunzip_whole(F.col("content")))
    old = stored(old.withColumn("old_bytes", F.octet_length("text").cast("long")).fillna(0, ["new_files", "old_bytes"]), "damaged_archives")
    old.where("NOT readable").select("archive_key", "content").write.mode("append").parquet(f"{root}/replaced")

    planned = old.drop("content", "text")
    before = old.select(*HOUR_KEY, F.lit("").alias("path"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"))  # sorts before every path
    report = extend_archives(planned, before.unionByName(files.drop("version_id")), done, root)
    return report.select(
        "archive_key", "readable", F.coalesce(F.col("added.path"), F.array().cast("array<string>")).alias("added_paths"),
        F.octet_length("content").cast("long").alias("content_bytes"), F.sha2("content", 256).alias("content_sha256"),
    )


def archive_repair(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Repair the stored archives that lack files; repaired ones are put below ``<root>/target``."""
    return repair_archives(
        read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir), read_table(spark, base_dir, "archive_contents"),
        root or work_dir(spark, "archive_repair"),
    )
