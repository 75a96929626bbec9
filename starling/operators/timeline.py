"""Activity over time: posting streaks, hourly volume and posting sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import file_date_or_null, floor_to_seconds, post_time
from starling.operators.replies import is_quote
from starling.operators.sequence import hot_keys, split_lag, split_running_sum


def user_activity_streaks(posts: DataFrame) -> DataFrame:
    """Runs of consecutive file days on which each user posted.

    Posts are first reduced to one row per (user, day), so the window that
    finds the runs (date minus its rank is constant within a run) sees at
    most one row per day for any user.
    """
    days = (
        posts.select("user_id", file_date_or_null("export_file").alias("d"))
        .where(F.col("user_id").isNotNull() & F.col("d").isNotNull())
        .select("user_id", F.to_date("d").alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("user_id", "day")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    w = Window.partitionBy("user_id").orderBy("day")
    grouped = days.withColumn("grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    return grouped.groupBy("user_id", "grp").agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("posts").cast("bigint").alias("posts"),
    ).drop("grp")


def hourly_post_volume(posts: DataFrame) -> DataFrame:
    """Posts, distinct users and quotes per UTC hour of creation time."""
    t = post_time("created_at")
    return (
        posts.select(floor_to_seconds(t, 3600).alias("hour_start"), "user_id", is_quote().alias("q"))
        .where(F.col("hour_start").isNotNull())
        .groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("user_id").alias("users"),
            F.count(F.when(F.col("q"), 1)).alias("quotes"),
        )
    )


def user_posting_sessions(posts: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Split each user's posts into sessions broken by more than ``gap_seconds``.

    Posts at the same second are counted together first; the gap test and
    the running session number then use the split window helpers, so a very
    active account is spread over many tasks.
    """
    t = post_time("created_at")
    per_second = (
        posts.where(F.col("user_id").isNotNull())
        .select("user_id", F.unix_seconds(t).alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("user_id", "ts")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    hot = hot_keys(per_second, "user_id")
    lagged = split_lag(per_second, "user_id", ["ts"], ["ts"], hot=hot)
    starts = lagged.withColumn(
        "new", F.when(F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_seconds), 1).otherwise(0)
    )
    numbered = split_running_sum(starts, "user_id", ["ts"], "new", name="session_no", hot=hot)
    return numbered.groupBy("user_id", "session_no").agg(
        F.timestamp_seconds(F.min("ts")).alias("session_start"),
        F.timestamp_seconds(F.max("ts")).alias("session_end"),
        F.sum("n").cast("bigint").alias("posts"),
    ).drop("session_no")
