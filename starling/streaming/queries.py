"""Streaming jobs run over the tables under ``base_dir``, returning their final state.

Each function starts its stream over the table's Parquet data (the folder or
file new data lands in), processes everything available, stops, and returns
the stored result. State and output live under ``job_root`` (by default a
fresh folder under the session's checkpoint directory); calling again with
the same ``job_root`` resumes from the checkpoint and takes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.sources.tables import read_archive_objects, table_path, work_dir
from starling.streaming import jobs


def _job(spark: SparkSession, name: str, job_root: str | None) -> jobs.StreamJob:
    return jobs.StreamJob(job_root or work_dir(spark, name))


def _table_stream(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    """Stream a table that is one Parquet file or a folder of part files."""
    path = table_path(base_dir, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return jobs.table_stream(spark, base_dir, schema, file_glob=f"{name}.parquet")
    return jobs.table_stream(spark, path, schema)


def streaming_posts_per_user_day(spark: SparkSession, base_dir: str, job_root: str | None = None) -> DataFrame:
    job = _job(spark, "streaming_posts_per_user_day", job_root)
    stream = _table_stream(spark, base_dir, "posts", jobs.POSTS_SCHEMA)
    jobs.posts_per_user_day_stream(stream, job)
    return jobs.read_posts_per_user_day(spark, job)


def streaming_hashtag_counts(spark: SparkSession, base_dir: str, job_root: str | None = None) -> DataFrame:
    job = _job(spark, "streaming_hashtag_counts", job_root)
    stream = _table_stream(spark, base_dir, "posts", jobs.POSTS_SCHEMA)
    jobs.hashtag_counts_stream(stream, job)
    return jobs.read_hashtag_counts(spark, job)


def streaming_screen_name_changes(spark: SparkSession, base_dir: str, job_root: str | None = None) -> DataFrame:
    job = _job(spark, "streaming_screen_name_changes", job_root)
    stream = _table_stream(spark, base_dir, "posts", jobs.POSTS_SCHEMA)
    jobs.screen_name_changes_stream(stream, job)
    return jobs.read_screen_name_changes(spark, job)


def streaming_quote_reply_latency(spark: SparkSession, base_dir: str, job_root: str | None = None) -> DataFrame:
    job = _job(spark, "streaming_quote_reply_latency", job_root)
    stream = _table_stream(spark, base_dir, "posts", jobs.POSTS_SCHEMA)
    jobs.quote_reply_latency_stream(stream, job)
    return jobs.read_quote_reply_latency(spark, job)


def streaming_export_ingest(spark: SparkSession, base_dir: str, job_root: str | None = None) -> DataFrame:
    job = _job(spark, "streaming_export_ingest", job_root)
    stream = _table_stream(spark, base_dir, "export_files", jobs.EXPORT_FILES_SCHEMA)
    jobs.export_ingest_stream(stream, job)
    return jobs.read_ingested_posts(spark, job)


def landing_ledger_stream(spark: SparkSession, base_dir: str, job_root: str | None = None) -> DataFrame:
    job = _job(spark, "landing_ledger_stream", job_root)
    stream = _table_stream(spark, base_dir, "landing_objects", jobs.LANDING_SCHEMA)
    jobs.landing_ledger_stream(stream, job)
    return jobs.read_ledger(spark, job)


def compaction_stream(spark: SparkSession, base_dir: str, job_root: str | None = None) -> DataFrame:
    job = _job(spark, "compaction_stream", job_root)
    archives = read_archive_objects(spark, base_dir)
    stream = _table_stream(spark, base_dir, "landing_objects", jobs.LANDING_SCHEMA)
    jobs.compaction_stream(stream, archives, job)
    return jobs.read_compaction_hours(spark, job, archives)
