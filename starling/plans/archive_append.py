"""Adding new landing files to archives that already exist.

Rebuilding an hour needs all of its landing files. Where they are purged after
some time, an archive may hold lines that exist nowhere else, so late files are
added behind what it holds instead.

Every run keeps a journal: which versions went into which archive, and where
the finished file waits. It is written before any archive is replaced. A run
that stops half-way is finished by the next one, and no version is ever added
twice. Repairs of archives keep the same journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import archive_key_parts, target_key
from starling.functions.codecs import gunzip_whole
from starling.operators.landing import HOUR_KEY
from starling.plans.archives import move_into_place
from starling.plans.compaction_job import write_hour_archives
from starling.sources.landing import archives_by_hour, valid_current_files
from starling.sources.tables import read_archive_objects, read_landing_objects, read_table, stored, work_dir
from starling.streaming.file_streams import archive_files
from starling.streaming.tables import read_log, write_batch

JOURNAL = (
    "event string, event_date string, hour string, target_key string, path string, new_files bigint, old_bytes bigint, "
    "added array<struct<path: string, version_id: bigint>>"
)


def published_archives(spark: SparkSession, root: str) -> DataFrame:
    """The archives below ``<root>/target``: archive_key and content. None if there is no such folder."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = fs.Path(f"{root}/target")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], "archive_key string, content binary")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder.toString())
    return files.select(F.regexp_extract("path", "(target/[^/]+/[^/]+/[^/]+)$", 1).alias("archive_key"), "content")


def finish_stopped_run(spark: SparkSession, root: str) -> DataFrame:
    """The journal below ``root``, once all archives that it lists are in place."""
    done = read_log(spark, f"{root}/appended", JOURNAL)
    move_into_place(spark, done, root)
    return done


def added_versions(done: DataFrame) -> DataFrame:
    """path and version_id of every landing file that the journal ``done`` lists."""
    return done.select(F.explode("added").alias("a")).select("a.path", "a.version_id")


def extend_archives(planned: DataFrame, pieces: DataFrame, done: DataFrame, root: str) -> DataFrame:
    """Write the ``pieces`` of each ``planned`` hour as one archive, journal them, then replace the old archives.

    Returns ``planned`` with each archive's key and its new ``content``, as bytes.
    """
    spark = planned.sparkSession
    staging = work_dir(spark, "extended_archives")
    write_hour_archives(stored(pieces, "archive_pieces"), staging)
    written = archive_files(spark, staging).select("path", *HOUR_KEY, gunzip_whole(F.col("content")).alias("content"))
    report = stored(planned.join(written, HOUR_KEY).withColumn("target_key", target_key(*HOUR_KEY)), "extended_archives")
    last = done.agg(F.max("batch")).first()[0]
    columns = [c for c in done.columns if c != "batch"]
    write_batch(report.select(*columns), f"{root}/appended", 0 if last is None else last + 1)
    move_into_place(spark, report, root)
    return report


def new_landing_files(objects: DataFrame, archives: DataFrame, added: DataFrame) -> DataFrame:
    """Valid current files that are newer than their hour's archive, if there is one, and not among ``added``.

    ``archived`` tells whether the hour has an archive.
    """
    listed = archives_by_hour(archives).groupBy(*HOUR_KEY).agg(F.max("archive_modified_at").alias("archived_at"))
    files = valid_current_files(objects).join(listed, HOUR_KEY, "left").where("archived_at IS NULL OR modified_at > archived_at")
    return files.join(added, ["path", "version_id"], "left_anti").select(*HOUR_KEY, "path", "version_id", F.col("archived_at").isNotNull().alias("archived"))


def append_new_files(objects: DataFrame, archives: DataFrame, contents: DataFrame, root: str) -> DataFrame:
    """Add landing files that arrived since their hour's archive was written to that archive.

    ``archives`` lists the archives with their times, and ``contents`` has the
    bytes of those that are not below ``<root>/target`` yet. An archive keeps
    all that it holds; the new bodies follow in binary path order, and every
    piece ends with a newline. Archives that are no complete gzip files are
    listed in ``<root>/unreadable`` and left as they are; so are all hours
    without a new file.

    Returns one row per changed hour: its new files, the size of the old text
    and the whole new text.
    """
    spark = objects.sparkSession
    done = finish_stopped_run(spark, root)
    new = stored(new_landing_files(objects, archives, added_versions(done)), "new_landing_files")
    hours = new.groupBy(*HOUR_KEY, "archived").agg(F.count(F.lit(1)).alias("new_files"), F.collect_list(F.struct("path", "version_id")).alias("added"))

    published = published_archives(spark, root)
    given = contents.select("archive_key", "content").join(archives, "archive_key", "left_semi").join(published, "archive_key", "left_anti")
    old = given.unionByName(published).withColumns(archive_key_parts("archive_key")).join(hours, HOUR_KEY, "left_semi")
    old = stored(old.select(*HOUR_KEY, gunzip_whole(F.col("content")).cast("string").alias("text")), "old_archives")

    planned = hours.join(old.select(*HOUR_KEY, F.octet_length("text").cast("long").alias("old_bytes"), F.lit(True).alias("held")), HOUR_KEY, "left")
    unreadable = (F.col("archived") | F.col("held").isNotNull()) & F.col("old_bytes").isNull()
    planned = stored(planned.withColumn("unreadable", unreadable), "planned_archives")
    planned.where("unreadable").select(target_key(*HOUR_KEY).alias("archive_key"), "new_files").write.mode("overwrite").parquet(f"{root}/unreadable")
    planned = planned.where("NOT unreadable").drop("unreadable", "archived", "held").fillna(0, ["old_bytes"])

    bodies = objects.select("path", "version_id", "body").join(new, ["path", "version_id"]).join(planned, HOUR_KEY, "left_semi").select(*HOUR_KEY, "path", "body")
    before = old.where("text IS NOT NULL").select(*HOUR_KEY, F.lit("").alias("path"), F.col("text").alias("body"))  # sorts before every path
    report = extend_archives(planned, bodies.unionByName(before), done, root)
    return report.select(*HOUR_KEY, "new_files", "old_bytes", F.col("content").cast("string").alias("content"))


def archive_append(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Add new landing files to the stored archives; changed archives are put below ``<root>/target``."""
    return append_new_files(
        read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir), read_table(spark, base_dir, "archive_contents"),
        root or work_dir(spark, "archive_append"),
    )
