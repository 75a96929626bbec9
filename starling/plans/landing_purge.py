"""Removing landing files whose content is safe in their hour's archive.

The landing area is a version log, so a file is removed by a delete marker: the
log keeps its old versions until the store expires them. A purged hour must no
longer be rebuilt from its landing files; late files are added to its archive
(:mod:`starling.plans.archive_append`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.records import unzipped
from starling.operators.landing import HOUR_KEY
from starling.sources.landing import archives_by_hour, valid_current_files
from starling.sources.tables import read_archive_objects, read_landing_objects, read_table, stored, work_dir


def files_older_than_archive(objects: DataFrame, archives: DataFrame) -> DataFrame:
    """Valid current files last modified no later than their hour's archive, with its key."""
    listed = archives_by_hour(archives).groupBy(*HOUR_KEY, "archive_key").agg(F.max("archive_modified_at").alias("archived_at"))
    files = valid_current_files(objects).join(listed, HOUR_KEY).where("modified_at <= archived_at")
    return files.select("archive_key", "path", "version_id", "modified_at", "size_bytes")


def held_bodies(contents: DataFrame, bodies: DataFrame) -> DataFrame:
    """Whether each archive holds each of its ``bodies`` as often as ``copies`` says: archive_key, digest and held.

    Archives that are no complete gzip files give no rows. An archive's text
    comes first in its task and its bodies follow one by one in path order,
    which is the order they were archived in, so most are found right behind
    the last one. Only one archive's text is in memory at a time.
    """
    texts = contents.select("archive_key", F.lit("").alias("path"), F.lit(None).cast("string").alias("digest"), F.lit(0).cast("long").alias("copies"), F.col("content").alias("data"))
    pieces = texts.unionByName(bodies).repartition("archive_key").sortWithinPartitions("archive_key", "path")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, text, at = None, b"", 0
        for batch in batches:
            found: list[tuple] = []
            for row in zip(*(batch[c] for c in ("archive_key", "digest", "copies", "data")), strict=True):
                key, digest, copies, data = (value.as_py() for value in row)
                if digest is None:
                    try:
                        opened, text, at = key, b"".join(unzipped(data or b"")), 0
                    except ValueError:
                        opened = None
                elif key == opened:
                    place = text.find(data, at) if copies == 1 else -1
                    at = max(at, place)
                    found.append((key, digest, place >= 0 or not data or text.count(data) >= copies))
            keys, digests, held = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(digests, pa.string()), pa.array(held, pa.bool_())], names=["archive_key", "digest", "held"])

    return pieces.mapInArrow(search, "archive_key string, digest string, held boolean")


def purge_archived_files(objects: DataFrame, archives: DataFrame, contents: DataFrame, root: str) -> DataFrame:
    """Find the landing files that can go, and write a delete marker for each.

    A file can go if its hour's archive is readable, no older than the file,
    and holds its body byte for byte. Where files of an hour have the same
    body, the archive must hold it once for each of them, or all of them stay.
    Empty files can always go.

    ``<root>/delete_markers`` gets rows to add to the version log, and
    ``<root>/not_held`` the files that are older than their archive and missing
    from it. Both replace those of an earlier run. Returns the purged files:
    path, archive_key and size_bytes.
    """
    files = files_older_than_archive(objects, archives)
    data = F.coalesce("body", F.lit("")).cast("binary")
    files = stored(objects.select("path", "version_id", data.alias("data")).join(files, ["path", "version_id"]).withColumn("digest", F.sha2("data", 256)), "purge_candidates")

    bodies = files.groupBy("archive_key", "digest").agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("copies"), F.any_value("data").alias("data"))
    held = held_bodies(contents.join(files, "archive_key", "left_semi"), bodies)
    judged = stored(files.drop("data").join(held, ["archive_key", "digest"]), "purge_verdicts")

    report = ["path", "archive_key", "size_bytes"]
    judged.where("NOT held").select(*report).write.mode("overwrite").parquet(f"{root}/not_held")
    purged = judged.where("held")
    newest = objects.agg(F.coalesce(F.max("version_id"), F.lit(0))).first()[0]
    purged.select(
        (F.monotonically_increasing_id() + F.lit(newest + 1)).alias("version_id"), "path",
        F.greatest(F.current_timestamp(), "modified_at").cast(objects.schema["modified_at"].dataType).alias("modified_at"),
        F.lit(0).cast("long").alias("size_bytes"), F.lit(True).alias("is_delete_marker"), F.lit(None).cast("string").alias("body"),
    ).write.mode("overwrite").parquet(f"{root}/delete_markers")
    return purged.select(*report)


def landing_purge(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The landing files that the stored archives make superfluous; their delete markers are put below ``root``."""
    return purge_archived_files(
        read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir), read_table(spark, base_dir, "archive_contents"),
        root or work_dir(spark, "landing_purge"),
    )
