"""Structured Streaming jobs over posts, export files and landing versions.

Each job reads its source as a file stream, keeps progress in a checkpoint
folder, and writes through ``foreachBatch`` into batch-keyed tables (see
:mod:`starling.streaming.tables`), so a stop, restart or replayed batch
neither loses nor repeats data. ``trigger`` is ``'available_now'`` (process
what has arrived, then stop) or a processing-time interval such as
``'30 minutes'``.

Counts use Spark's stateful streaming aggregation (state in the checkpoint,
update output mode). Results that depend on order - handle changes, reply
ordinals, hourly archives - are recomputed per micro-batch for only the keys
(users, parent posts, hours) that the batch touched, from the rows stored so
far, so late rows may fall anywhere in the past.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starling.functions import file_date, hashtags, landing_parts
from starling.operators import handles, replies
from starling.operators.compaction import hour_contents
from starling.operators.landing import HOUR_KEY, deleted_file_guard
from starling.plans.compaction_job import write_hour_archives
from starling.sources.exports import export_records, ingest_rows, quarantined
from starling.sources.landing import current_files_in_hours, valid_versions, with_archive_flag
from starling.streaming.tables import (
    key_bucket,
    latest_by_marker,
    read_latest,
    read_log,
    touched_buckets,
    write_batch,
)

POSTS_SCHEMA = ", ".join(
    f"{c} string"
    for c in [
        "status_id", "user_id", "created_at", "screen_name", "text", "source",
        "reply_to_status_id", "reply_to_user_id", "is_quote", "lang", "is_retweet",
        "retweet_count", "favourites_count", "followers_count", "export_file",
    ]
)
LANDING_SCHEMA = (
    "version_id bigint, path string, modified_at timestamp, size_bytes bigint, "
    "is_delete_marker boolean, body string"
)
EXPORT_FILES_SCHEMA = "path string, modified_at timestamp, size_bytes bigint, content binary"


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder``, the folder new files land in.

    ``file_glob`` limits the stream to matching file names (for a folder
    that holds several tables). Files older than the newest seen are still
    taken: the age limit is lifted, since late files are expected.
    """
    r = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _start(writer, checkpoint: str, trigger: str) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    q = w.start()
    if trigger == "available_now":
        q.awaitTermination()
    return q


@dataclass
class StreamJob:
    """Where a streaming job keeps its state and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


# ---- running counts ----------------------------------------------------------

COUNTS_SCHEMA = "tweet_date string, user_id string, num_tweets bigint"


def posts_per_user_day_stream(posts: DataFrame, job: StreamJob, trigger: str = "available_now") -> StreamingQuery:
    """Running post counts per (file day, user), upserted after every batch."""
    counts = (
        posts.select(file_date("export_file").alias("tweet_date"), "user_id")
        .groupBy("tweet_date", "user_id")
        .agg(F.count(F.lit(1)).alias("num_tweets"))
    )
    sink = job.table("counts")
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, sink, bid))
    return _start(writer, job.checkpoint, trigger)


def read_posts_per_user_day(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_latest(spark, job.table("counts"), COUNTS_SCHEMA, ["tweet_date", "user_id"])


TAG_COUNTS_SCHEMA = "tweet_date string, hashtag string, occurrences bigint, posts bigint"


def hashtag_counts_stream(posts: DataFrame, job: StreamJob, trigger: str = "available_now") -> StreamingQuery:
    """Running per-day tag counts: matches and posts holding the tag."""
    tags = hashtags("text")
    per_tag = F.transform(
        F.array_distinct(tags),
        lambda t: F.struct(t.alias("hashtag"), F.size(F.filter(tags, lambda x: x == t)).alias("n")),
    )
    rows = posts.where(F.col("text").isNotNull()).select(
        file_date("export_file").alias("tweet_date"), F.explode(per_tag).alias("t")
    )
    counts = rows.groupBy("tweet_date", F.col("t.hashtag").alias("hashtag")).agg(
        F.sum("t.n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("posts")
    )
    sink = job.table("counts")
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, sink, bid))
    return _start(writer, job.checkpoint, trigger)


def read_hashtag_counts(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_latest(spark, job.table("counts"), TAG_COUNTS_SCHEMA, ["tweet_date", "hashtag"])


# ---- order-dependent results, recomputed per touched key ------------------

HANDLE_ROWS_SCHEMA = "user_id string, created_at string, status_id string, screen_name string"
CHANGES_SCHEMA = "user_id string, screen_name string, old_screen_name string, change_date string"


def _null_safe(c: str):
    return F.coalesce(F.concat(F.lit("v"), F.col(c)), F.lit("n"))


def _semi_null_safe(df: DataFrame, keys: DataFrame, col: str, key_col: str) -> DataFrame:
    enc = _null_safe
    k = keys.select(enc(key_col).alias("_k")).distinct()
    return df.withColumn("_k", enc(col)).join(k, "_k", "left_semi").drop("_k")


def screen_name_changes_stream(posts: DataFrame, job: StreamJob, trigger: str = "available_now") -> StreamingQuery:
    """Handle changes kept current as posts arrive in any order.

    Each batch appends its rows to a stored history, then recomputes the
    change log of the users it touched from their whole stored history, so
    a late row between two earlier rows adds or retracts changes.
    """
    history, changes, marks = job.table("history"), job.table("changes"), job.table("marks")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("user_id", "created_at", "status_id", "screen_name").withColumn("bucket", key_bucket("user_id"))
        write_batch(rows, history, batch_id, partition_by="bucket")
        mine = spark.read.parquet(f"{history}/batch={batch_id:020d}")
        touched = mine.select("user_id").distinct()
        buckets = touched_buckets(mine)
        hist = (
            read_log(spark, history, HANDLE_ROWS_SCHEMA + ", bucket int")
            .where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id))
            .drop("batch", "bucket")
        )
        sub = _semi_null_safe(hist, touched, "user_id", "user_id")
        write_batch(handles.screen_name_changes(sub), changes, batch_id)
        write_batch(touched, marks, batch_id)

    writer = posts.writeStream.foreachBatch(on_batch)
    return _start(writer, job.checkpoint, trigger)


def read_screen_name_changes(spark: SparkSession, job: StreamJob) -> DataFrame:
    return latest_by_marker(spark, job.table("changes"), CHANGES_SCHEMA, job.table("marks"), ["user_id"])


REPLY_ROWS_SCHEMA = (
    "status_id string, user_id string, created_at string, reply_to_status_id string, "
    "reply_to_user_id string, is_quote string, export_file string"
)
LATENCY_SCHEMA = (
    "reply_to_status_id string, reply_date string, reply_user_id string, original_user_id string, "
    "reply_delay interval day to second, tweet_number int"
)


def quote_reply_latency_stream(posts: DataFrame, job: StreamJob, trigger: str = "available_now") -> StreamingQuery:
    """Quote-reply latency kept current whichever of reply and parent comes first.

    A batch affects the parent ids its quote-replies point to and the ids of
    its own rows (as possible parents). Their pairs and ordinals are
    recomputed from all stored rows, so a late reply renumbers its siblings.
    """
    history, out, marks = job.table("history"), job.table("latency"), job.table("marks")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cols = [c.split(" ")[0] for c in REPLY_ROWS_SCHEMA.split(", ")]
        # Each row is stored once per role under the bucket of the parent id
        # it belongs to: as a reply by the id it points to, and as a possible
        # parent by its own id. Repeated rows stay repeated.
        as_child = batch.where(F.col("reply_to_status_id").isNotNull()).select(
            *cols, F.lit("reply").alias("role"), key_bucket("reply_to_status_id").alias("bucket")
        )
        as_self = batch.select(*cols, F.lit("parent").alias("role"), key_bucket("status_id").alias("bucket"))
        write_batch(as_child.unionByName(as_self), history, batch_id, partition_by="bucket")
        mine = batch.select(*cols)
        affected = (
            mine.where(replies.is_quote() & F.col("reply_to_status_id").isNotNull())
            .select(F.col("reply_to_status_id").alias("pid"))
            .unionByName(mine.where(F.col("status_id").isNotNull()).select(F.col("status_id").alias("pid")))
            .distinct()
        )
        buckets = touched_buckets(affected.select(key_bucket("pid").alias("bucket")))
        hist = (
            read_log(spark, history, REPLY_ROWS_SCHEMA + ", role string, bucket int")
            .where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id))
            .drop("batch", "bucket")
        )
        reply_rows = hist.where(F.col("role") == "reply").drop("role")
        parent_rows = hist.where(F.col("role") == "parent").drop("role")
        as_reply = reply_rows.join(affected, reply_rows["reply_to_status_id"] == affected["pid"], "left_semi")
        as_parent = parent_rows.join(affected, parent_rows["status_id"] == affected["pid"], "left_semi")
        pairs = replies.reply_latency_rows(as_reply, as_parent, quotes_only=True)
        write_batch(pairs, out, batch_id)
        write_batch(affected.select(F.col("pid").alias("reply_to_status_id")), marks, batch_id)

    writer = posts.writeStream.foreachBatch(on_batch)
    return _start(writer, job.checkpoint, trigger)


def read_quote_reply_latency(spark: SparkSession, job: StreamJob) -> DataFrame:
    rows = latest_by_marker(spark, job.table("latency"), LATENCY_SCHEMA, job.table("marks"), ["reply_to_status_id"])
    return rows.drop("reply_to_status_id")


# ---- export ingest ---------------------------------------------------------------

INGESTED_SCHEMA = (
    "status_id string, user_id string, created_at string, screen_name string, text string, source string, "
    "reply_to_status_id string, reply_to_user_id string, is_quote string, source_file string, "
    "tweet_date string, hashtags array<string>, path string"
)


def export_ingest_stream(export_files: DataFrame, job: StreamJob, trigger: str = "available_now") -> StreamingQuery:
    """Parse export files as they land into a posts table, quarantining bad input."""
    posts_t, quarantine_t = job.table("posts"), job.table("quarantine")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        recs = export_records(batch)
        staged = f"{job.root}/staging/batch={batch_id:020d}"
        recs.write.mode("overwrite").parquet(staged)
        recs = batch.sparkSession.read.parquet(staged)
        write_batch(ingest_rows(recs).withColumn("path", F.col("source_file")).withColumn(
            "path", F.regexp_replace("path", r"(?i)^(.*?\.zip)!.*$", "$1")
        ), posts_t, batch_id)
        write_batch(quarantined(recs), quarantine_t, batch_id)

    writer = export_files.writeStream.foreachBatch(on_batch)
    return _start(writer, job.checkpoint, trigger)


def read_ingested_posts(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Ingested posts; a file delivered twice keeps only its newest ingest."""
    return read_latest(spark, job.table("posts"), INGESTED_SCHEMA, ["path"]).drop("path")


# ---- landing versions: ledger and compaction ------------------------------------

LEDGER_SCHEMA = (
    "version_id bigint, path string, event string, event_date string, hour string, "
    "modified_at timestamp, size_bytes bigint"
)


def landing_ledger_stream(objects: DataFrame, job: StreamJob, trigger: str = "available_now") -> StreamingQuery:
    """Record every valid landing version taken, exactly once across restarts."""
    ledger = job.table("ledger")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = valid_versions(batch).select(
            "version_id", "path", "event", "event_date", "hour", "modified_at", "size_bytes"
        )
        write_batch(rows, ledger, batch_id)

    writer = objects.writeStream.foreachBatch(on_batch)
    return _start(writer, job.checkpoint, trigger)


def read_ledger(spark: SparkSession, job: StreamJob) -> DataFrame:
    return read_latest(spark, job.table("ledger"), LEDGER_SCHEMA, ["version_id"])


HOURS_SCHEMA = "event string, event_date string, hour string, file_count bigint, content string"


def compaction_stream(
    objects: DataFrame, archives: DataFrame, job: StreamJob, trigger: str = "available_now"
) -> StreamingQuery:
    """Keep hourly archives current as landing versions arrive.

    Each batch appends its versions to a stored version log, then rebuilds
    the archives of the hours its paths fall in from every current file of
    those hours (so files of any lateness, rewrites and new events are
    handled). Hours whose already-archived files were deleted are refused and
    listed in the ``refused`` table; paths that name no hour go to ``rejects``.
    """
    versions, hours_t, marks = job.table("versions"), job.table("hours"), job.table("marks")
    archive_root = job.table("archives")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parts = landing_parts("path")
        # The version log is partitioned by the date in the key, so a batch
        # reads back only the days it touches.
        # A prefix keeps partition inference from reading the value as a date.
        day = F.coalesce(F.concat(F.lit("d"), parts["event_date"]), F.lit("invalid"))
        write_batch(batch.withColumn("day", day), versions, batch_id, partition_by="day")
        mine = spark.read.parquet(f"{versions}/batch={batch_id:020d}")
        keyed = mine.withColumns(parts)
        write_batch(keyed.where(~F.col("valid")).select("path", "reason", "modified_at", "size_bytes"), job.table("rejects"), batch_id)
        touched = keyed.where("valid").select(*HOUR_KEY).distinct()
        days = [r[0] for r in mine.where(F.col("day") != "invalid").select("day").distinct().collect()]
        log = (
            read_log(spark, versions, LANDING_SCHEMA + ", day string")
            .where(F.col("day").isin(days) & (F.col("batch") <= batch_id))
            .drop("batch", "day")
        )
        refused = deleted_file_guard(log, archives).select(*HOUR_KEY)
        write_batch(touched.join(refused, HOUR_KEY, "left_semi"), job.table("refused"), batch_id)
        rebuild = touched.join(refused, HOUR_KEY, "left_anti")
        files = current_files_in_hours(log, rebuild)
        write_hour_archives(files, archive_root)
        write_batch(hour_contents(files), hours_t, batch_id)
        write_batch(touched, marks, batch_id)

    writer = objects.writeStream.foreachBatch(on_batch)
    return _start(writer, job.checkpoint, trigger)


def read_compaction_hours(spark: SparkSession, job: StreamJob, archives: DataFrame) -> DataFrame:
    hours = latest_by_marker(spark, job.table("hours"), HOURS_SCHEMA, job.table("marks"), HOUR_KEY)
    return with_archive_flag(hours, archives).select(
        *HOUR_KEY, "file_count", "content", "archive_existed", "target_key"
    )
