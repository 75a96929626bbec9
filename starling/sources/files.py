"""Readers for files on a filesystem or object store (not tables).

* :func:`read_export_csv` reads export CSV files with Spark's own multi-line
  CSV reader, by header name, every column a string, each row tagged with its
  file and file day. A multi-line CSV file cannot be split, so parallelism
  comes from the number of files.
* :func:`landing_manifest` lists a landing folder tree with the
  ``binaryFile`` source, selecting only path, modification time and length,
  so no file body is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import file_date, hashtags, landing_parts
from starling.sources.tables import POST_COLUMNS


def read_export_csv(spark: SparkSession, paths: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Export CSV rows with source_file, tweet_date and hashtags.

    Columns are looked up by header name; a column missing from the files is
    NULL. Values are not trimmed, and an empty unquoted field reads as NULL.
    ``paths`` may be files, folders or globs (e.g. ``exports/*.CSV``).
    """
    wanted = columns or POST_COLUMNS
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(paths)
    )
    present = set(raw.columns)
    cols = [F.col(f"`{c}`") if c in present else F.lit(None).cast("string").alias(c) for c in wanted]
    path = F.col("_metadata.file_path")
    return raw.select(*cols, path.alias("source_file")).withColumns(
        {"tweet_date": file_date(F.url_decode(F.col("source_file"))), "hashtags": hashtags("text")}
    )


def landing_manifest(spark: SparkSession, landing_root: str) -> DataFrame:
    """Files under ``<landing_root>/source`` with key, modification time, size and parsed hour."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(f"{landing_root}/source")
        .select("path", "modificationTime", "length")
    )
    key = F.regexp_extract(F.col("path"), r"(source/.*)$", 1)
    return listing.select(
        key.alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    ).withColumns(landing_parts("path"))


def landing_files_modified_since(spark: SparkSession, landing_root: str, since) -> DataFrame:
    """Valid landing files modified at or after ``since`` (inclusive, no upper bound)."""
    m = landing_manifest(spark, landing_root).where("valid")
    return m.where(F.col("modified_at") >= F.lit(since).cast("timestamp")).drop("valid", "reason")
