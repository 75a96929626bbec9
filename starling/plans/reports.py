"""Ready-to-run jobs: each reads the tables under ``base_dir`` and returns a DataFrame.

Every function takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per input table (posts, export_files, landing_objects,
archive_objects, compaction_runs). Nothing is collected: the caller decides
whether to show, count or write the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import activity, approx, compaction, coordination, graph, handles, hashtags, landing, quality, replies, timeline, typed
from starling.plans import compaction_job, ingest
from starling.sources import exports
from starling.sources.landing import current_files_in_hours
from starling.sources.tables import (
    read_archive_objects,
    read_compaction_runs,
    read_export_files,
    read_landing_objects,
    read_posts,
    stored,
    work_dir,
)

# ---- daily user activity -------------------------------------------------


def daily_user_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per post with text: its user-day's post count, client map and greatest handle."""
    return activity.daily_user_activity(read_posts(spark, base_dir), name_rule="greatest")


def daily_user_activity_latest_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """As daily_user_activity, with the handle of the user's latest post that day."""
    return activity.daily_user_activity(read_posts(spark, base_dir), name_rule="latest")


def daily_user_activity_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user-day with all hashtags, client map and greatest handle."""
    return activity.daily_user_activity_by_day(read_posts(spark, base_dir))


def posts_per_user_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.posts_per_user_day(read_posts(spark, base_dir))


def daily_client_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_client_histogram(read_posts(spark, base_dir))


def client_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.client_share_daily(read_posts(spark, base_dir))


# ---- replies ---------------------------------------------------------------


def quote_reply_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from parent to each quote-reply and its ordinal under the parent."""
    return replies.quote_reply_latency(read_posts(spark, base_dir))


def quote_reply_latency_all_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.quote_reply_latency_all_replies(read_posts(spark, base_dir))


def quote_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.quote_posts(read_posts(spark, base_dir))


def reply_parent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.reply_parent_pairs(read_posts(spark, base_dir))


def orphan_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.orphan_replies(read_posts(spark, base_dir))


def reply_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.reply_ordinal(read_posts(spark, base_dir))


def reply_delay_stats_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.reply_delay_stats_daily(read_posts(spark, base_dir))


def most_quoted_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.most_quoted_posts(read_posts(spark, base_dir))


def user_reply_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.user_reply_edges(read_posts(spark, base_dir))


def reply_user_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return replies.reply_user_mismatch(read_posts(spark, base_dir))


# ---- handles ---------------------------------------------------------------


def screen_name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post whose handle differs from the user's previous post's handle."""
    return handles.screen_name_changes(read_posts(spark, base_dir))


def frequent_renamers(spark: SparkSession, base_dir: str) -> DataFrame:
    return handles.frequent_renamers(read_posts(spark, base_dir))


def screen_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return handles.screen_name_history(read_posts(spark, base_dir))


def reply_addressee_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reply with the handle that its addressee had at that moment."""
    return handles.reply_addressee_names(read_posts(spark, base_dir))


def current_screen_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return handles.current_screen_names(read_posts(spark, base_dir))


def shared_screen_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return handles.shared_screen_names(read_posts(spark, base_dir))


# ---- hashtags --------------------------------------------------------------


def post_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.post_hashtags(read_posts(spark, base_dir))


def post_hashtags_unicode(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.post_hashtags_unicode(read_posts(spark, base_dir))


def hashtag_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.hashtag_daily_counts(read_posts(spark, base_dir))


def top_hashtags_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.top_hashtags_per_day(read_posts(spark, base_dir))


def hashtag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.hashtag_cooccurrence(read_posts(spark, base_dir))


def hashtag_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.hashtag_first_seen(read_posts(spark, base_dir))


def user_hashtag_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.user_hashtag_affinity(read_posts(spark, base_dir))


# ---- quality and time ------------------------------------------------------


def post_file_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.post_file_dates(read_posts(spark, base_dir))


def unparseable_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.unparseable_timestamps(read_posts(spark, base_dir))


def late_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_posts(read_posts(spark, base_dir))


def duplicate_post_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_post_ids(read_posts(spark, base_dir))


def post_dedup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per post id (the most recently exported copy); return the stored table."""
    out = out_dir or work_dir(spark, "post_dedup")
    quality.post_dedup(read_posts(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def posts_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.posts_quality_report(read_posts(spark, base_dir))


def user_activity_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.user_activity_streaks(read_posts(spark, base_dir))


def hourly_post_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.hourly_post_volume(read_posts(spark, base_dir))


def user_posting_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeline.user_posting_sessions(read_posts(spark, base_dir))


# ---- graph and approximate -------------------------------------------------


def reply_thread_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.reply_thread_roots(read_posts(spark, base_dir))


def reply_thread_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.reply_thread_sizes(read_posts(spark, base_dir))


def user_reply_components(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.user_reply_components(read_posts(spark, base_dir))


def user_reply_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.user_reply_rank(read_posts(spark, base_dir))


def approx_daily_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_users(read_posts(spark, base_dir))


def approx_reply_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_reply_delay_quantiles(read_posts(spark, base_dir))


def approx_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.top_hashtags(read_posts(spark, base_dir), top=20)


# ---- landing area ----------------------------------------------------------


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.file_manifest(read_landing_objects(spark, base_dir))


def files_modified_since(spark: SparkSession, base_dir: str, since=None) -> DataFrame:
    return landing.files_modified_since(read_landing_objects(spark, base_dir), since)


def touched_hours(spark: SparkSession, base_dir: str, since=None) -> DataFrame:
    return landing.touched_hours(read_landing_objects(spark, base_dir), since)


def files_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.files_by_hour(read_landing_objects(spark, base_dir))


def event_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.event_discovery(read_landing_objects(spark, base_dir))


def compaction_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.compaction_rejects(read_landing_objects(spark, base_dir))


def landing_arrival_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landing_arrival_lateness(read_landing_objects(spark, base_dir))


def landing_hour_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landing_hour_stats(read_landing_objects(spark, base_dir))


def archive_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.archive_coverage(read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir))


def landing_latest_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.landing_latest_versions(read_landing_objects(spark, base_dir))


def duplicate_landing_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.duplicate_landing_bodies(read_landing_objects(spark, base_dir))


def compaction_deleted_file_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.deleted_file_guard(read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir))


def scheduled_compaction_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return landing.scheduled_compaction_plan(
        read_compaction_runs(spark, base_dir),
        read_landing_objects(spark, base_dir),
        read_archive_objects(spark, base_dir),
    )


def hourly_compaction_content(spark: SparkSession, base_dir: str, since=None, header: str = "all") -> DataFrame:
    """Archive content per touched hour, without writing archives."""
    return compaction.hourly_compaction(
        read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir), since, header
    )


def late_file_merge_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return compaction.late_file_merge(read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir))


def compaction_resume_content(spark: SparkSession, base_dir: str) -> DataFrame:
    return compaction.compaction_resume_after_stop(
        read_compaction_runs(spark, base_dir),
        read_landing_objects(spark, base_dir),
        read_archive_objects(spark, base_dir),
    )


# ---- jobs that write ------------------------------------------------------


def hourly_compaction(spark: SparkSession, base_dir: str, since=None, archive_root: str | None = None) -> DataFrame:
    """Rebuild one gzip archive per touched hour; return the rebuilt hours.

    Archives go to ``archive_root`` (by default a fresh folder under the
    session's checkpoint directory); rejects and guarded hours are written
    beside them.
    """
    root = archive_root or work_dir(spark, "hourly_compaction")
    res = compaction_job.run_hourly_compaction(
        read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir), f"{root}/archives", since
    )
    res.rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    res.guarded.write.mode("overwrite").parquet(f"{root}/guarded")
    return res.hours


def hourly_compaction_header_once(spark: SparkSession, base_dir: str, since=None, archive_root: str | None = None) -> DataFrame:
    """Hourly compaction keeping only the first file's header line per archive."""
    root = archive_root or work_dir(spark, "hourly_compaction_header_once")
    res = compaction_job.run_hourly_compaction(
        read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir), f"{root}/archives", since, header="once"
    )
    return res.hours


def late_file_merge(spark: SparkSession, base_dir: str, archive_root: str | None = None) -> DataFrame:
    """Rebuild the archives of hours that received files after they were archived.

    Archives of hours whose archived files were deleted stay as they are.
    """
    objects, archives = read_landing_objects(spark, base_dir), read_archive_objects(spark, base_dir)
    late = compaction.late_file_merge(objects, archives)
    safe = late.select(*landing.HOUR_KEY).join(landing.deleted_file_guard(objects, archives), landing.HOUR_KEY, "left_anti")
    root = archive_root or work_dir(spark, "late_file_merge")
    compaction_job.write_hour_archives(current_files_in_hours(objects, safe), f"{root}/archives")
    return late


def compaction_resume_after_stop(spark: SparkSession, base_dir: str, archive_root: str | None = None) -> DataFrame:
    """After failed or skipped runs, rebuild every hour touched since the first of them."""
    objects = read_landing_objects(spark, base_dir)
    out = compaction.compaction_resume_after_stop(
        read_compaction_runs(spark, base_dir), objects, read_archive_objects(spark, base_dir)
    )
    root = archive_root or work_dir(spark, "compaction_resume")
    compaction_job.write_hour_archives(current_files_in_hours(objects, out), f"{root}/archives")
    return out


def csv_multiline_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.csv_multiline_scan(read_export_files(spark, base_dir))


def zip_csv_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows of zipped CSV files; archives that cannot be read are listed in ``<out_dir>/unreadable``."""
    zips = read_export_files(spark, base_dir).where("endswith(path, '.zip')")
    records = stored(exports.export_records(zips), "zip_records")
    out = out_dir or work_dir(spark, "zip_csv_scan")
    exports.unreadable_archives(records).write.mode("overwrite").parquet(f"{out}/unreadable")
    return exports.zip_rows(records)


def export_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.export_file_report(read_export_files(spark, base_dir))


def export_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse all export files into a stored posts table (plus quarantine); return the posts."""
    out = out_dir or work_dir(spark, "export_ingest")
    return ingest.ingest_exports(read_export_files(spark, base_dir), out).posts


def activity_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest exports, store the three daily reports, return their row counts."""
    out = out_dir or work_dir(spark, "activity_report_run")
    return ingest.activity_report_run(spark, read_export_files(spark, base_dir), out)


def hashtag_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return hashtags.hashtag_trends(read_posts(spark, base_dir))


def coordinated_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return coordination.coordinated_accounts(read_posts(spark, base_dir))


def posts_typed_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the posts with typed columns in ``<out_dir>/posts``, replacing an earlier table."""
    path = f"{out_dir or work_dir(spark, 'posts_typed_table')}/posts"
    typed.typed_posts(read_posts(spark, base_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
