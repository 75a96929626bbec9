"""Per user and file day: post counts, client histograms and handles.

A user-day is (tweet_date, user_id), where tweet_date is the day the export
file stands for (see :func:`starling.functions.file_date`). A NULL user_id is
a user of its own. All aggregates are partial (map-side) aggregates, so a user
that writes a large share of the posts never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import file_date, hashtags

DAY_KEY = ["tweet_date", "user_id"]


def with_post_fields(posts: DataFrame, date_from: str = "export_file") -> DataFrame:
    """Add tweet_date (from the export file name) and the ASCII hashtag list."""
    return posts.withColumns({"tweet_date": file_date(date_from), "hashtags": hashtags("text")})


def posts_per_user_day(posts: DataFrame, date_from: str = "export_file") -> DataFrame:
    """Rows per (tweet_date, user_id), repeats and NULL-text rows included."""
    return (
        posts.select(file_date(date_from).alias("tweet_date"), "user_id")
        .groupBy(*DAY_KEY)
        .agg(F.count(F.lit(1)).alias("num_tweets"))
    )


def _source_counts(posts: DataFrame, date_from: str) -> DataFrame:
    """(tweet_date, user_id, source, n): the first level of the histogram."""
    return (
        posts.select(file_date(date_from).alias("tweet_date"), "user_id", "source")
        .groupBy(*DAY_KEY, "source")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def client_histogram(posts: DataFrame, date_from: str = "export_file") -> DataFrame:
    """Per user-day: map from exact source text to its row count, and NULL sources.

    Counting per (user-day, source) first keeps the second level small: the
    map is built from at most one entry per distinct client. Entries are
    sorted by client so the map's iteration order is stable.
    """
    entry = F.when(F.col("source").isNotNull(), F.struct(F.col("source"), F.col("n").cast("int")))
    return (
        _source_counts(posts, date_from)
        .groupBy(*DAY_KEY)
        .agg(
            F.sort_array(F.collect_list(entry)).alias("_entries"),
            F.sum(F.when(F.col("source").isNull(), F.col("n")).otherwise(0)).alias("null_sources"),
        )
        .select(
            *DAY_KEY,
            F.map_from_entries("_entries").alias("tweet_sources"),
            F.col("null_sources").cast("bigint"),
        )
    )


def user_day_summary(posts: DataFrame, date_from: str = "export_file", name_rule: str = "greatest") -> DataFrame:
    """One row per user-day: num_tweets, tweet_sources and screen_name, in one pass.

    The first level groups by (user-day, client) - NULL client included - and
    carries the row count and the best handle of each group; the second
    level sums the counts, keeps the best handle of the bests, and builds the
    client map from the non-NULL clients. Both levels are partial
    aggregates, so a very active user-day is combined on the map side.
    """
    base = posts.select(
        file_date(date_from).alias("tweet_date"), "user_id", "source", "screen_name", "created_at", "status_id"
    )
    if name_rule == "greatest":
        first = F.max("screen_name").alias("name")
        second = F.max("name").alias("screen_name")
    elif name_rule == "latest":
        # Latest post of the day among rows with a handle: greatest created_at
        # text, then status_id text, then handle (NULLs lowest in each).
        key = F.when(F.col("screen_name").isNotNull(), F.struct("created_at", "status_id", "screen_name"))
        first = F.max(key).alias("name")
        second = F.max("name").alias("best")
    else:
        raise ValueError(f"unknown name_rule {name_rule!r}")
    per_client = base.groupBy(*DAY_KEY, "source").agg(F.count(F.lit(1)).alias("n"), first)
    entry = F.when(F.col("source").isNotNull(), F.struct(F.col("source"), F.col("n").cast("int")))
    out = per_client.groupBy(*DAY_KEY).agg(
        F.sum("n").alias("num_tweets"),
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("tweet_sources"),
        second,
    )
    if name_rule == "latest":
        out = out.withColumn("screen_name", F.col("best.screen_name")).drop("best")
    return out.select(*DAY_KEY, F.col("num_tweets").cast("bigint"), "tweet_sources", "screen_name")


def daily_user_activity(
    posts: DataFrame, name_rule: str = "greatest", date_from: str = "export_file"
) -> DataFrame:
    """Per post with text: its user-day's count, client map and handle, and its tags.

    One output row per post whose text is not NULL (posts with NULL text are
    still counted). ``name_rule='greatest'`` picks the greatest handle of the
    day in binary order; ``'latest'`` the handle on the day's latest post.
    The per-post side joins the one-row-per-user-day summary; adaptive
    execution splits the join if one user-day is very large.
    """
    summary = user_day_summary(posts, date_from, name_rule)
    per_post = posts.where(F.col("text").isNotNull()).select(
        file_date(date_from).alias("tweet_date"), "user_id", hashtags("text").alias("hashtags")
    )
    joined = per_post.join(
        summary, [per_post[k].eqNullSafe(summary[k]) for k in DAY_KEY], "inner"
    )
    return joined.select(
        per_post["tweet_date"],
        per_post["user_id"],
        summary["num_tweets"],
        per_post["hashtags"],
        summary["tweet_sources"],
        summary["screen_name"],
    )


def daily_user_activity_by_day(posts: DataFrame, date_from: str = "export_file") -> DataFrame:
    """One row per user-day with all its hashtags (sorted, repeats kept).

    Tags are counted per (user-day, tag) first, so only distinct tags are
    collected and sorted; each is then repeated by its count.
    """
    tags = (
        posts.select(file_date(date_from).alias("tweet_date"), "user_id", F.explode(hashtags("text")).alias("tag"))
        .groupBy(*DAY_KEY, "tag")
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
        .groupBy(*DAY_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("tag", "n"))).alias("counted"))
        .select(*DAY_KEY, F.flatten(F.transform("counted", lambda x: F.array_repeat(x["tag"], x["n"]))).alias("hashtags"))
    )
    summary = user_day_summary(posts, date_from, "greatest")
    out = summary.join(tags, [summary[k].eqNullSafe(tags[k]) for k in DAY_KEY], "left")
    return out.select(
        summary["tweet_date"],
        summary["user_id"],
        "num_tweets",
        F.coalesce(tags["hashtags"], F.array().cast("array<string>")).alias("hashtags"),
        "tweet_sources",
        "screen_name",
    )


def daily_client_histogram(posts: DataFrame, date_from: str = "export_file") -> DataFrame:
    return client_histogram(posts, date_from)


def client_share_daily(posts: DataFrame, date_from: str = "export_file") -> DataFrame:
    """Each client's share of a file day's posts; blanks around the name trimmed.

    The day totals come from a window over the already aggregated
    (day, client) rows, which hold one row per client and day.
    """
    per_client = (
        posts.select(file_date(date_from).alias("tweet_date"), F.regexp_replace(F.col("source"), r"^\s+|\s+$", "").alias("client"))
        .groupBy("tweet_date", "client")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    day = Window.partitionBy("tweet_date")
    return per_client.withColumn("share", F.col("posts") / F.sum("posts").over(day))
