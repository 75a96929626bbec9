"""Hashtag analytics over post text.

Tags are extracted with Spark's ``regexp_extract_all`` (JVM side) and
exploded with ``posexplode``; every count is a partial aggregate keyed by
(day, tag), so a popular tag costs one combined row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import file_date, file_date_or_null, hashtags


def post_hashtags(posts: DataFrame) -> DataFrame:
    """One row per tag occurrence: status_id, user_id, tweet_date, position, hashtag."""
    return posts.where(F.col("text").isNotNull()).select(
        "status_id",
        "user_id",
        file_date("export_file").alias("tweet_date"),
        F.posexplode(hashtags("text")).alias("pos", "hashtag"),
    ).select("status_id", "user_id", "tweet_date", (F.col("pos") + 1).cast("int").alias("position"), "hashtag")


def post_hashtags_unicode(posts: DataFrame) -> DataFrame:
    """Per post with text: its tags with letters of any script kept whole."""
    return posts.where(F.col("text").isNotNull()).select(
        "status_id", "export_file", hashtags("text", unicode=True).alias("hashtags")
    )


def _tag_counts_per_row(posts: DataFrame, date_col) -> DataFrame:
    """(tweet_date, user_id, hashtag, n): one row per distinct tag of each post row."""
    tags = hashtags("text")
    per_tag = F.transform(
        F.array_distinct(tags), lambda t: F.struct(t.alias("hashtag"), F.size(F.filter(tags, lambda x: x == t)).alias("n"))
    )
    return posts.where(F.col("text").isNotNull()).select(
        date_col.alias("tweet_date"), "user_id", F.explode(per_tag).alias("t")
    ).select("tweet_date", "user_id", "t.hashtag", "t.n")


def hashtag_daily_counts(posts: DataFrame) -> DataFrame:
    """Per (file day, tag): matches, posts holding it, distinct users."""
    rows = _tag_counts_per_row(posts, file_date("export_file"))
    return rows.groupBy("tweet_date", "hashtag").agg(
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("user_id").alias("users"),
    )


def tag_occurrences_by_day(posts: DataFrame) -> DataFrame:
    return (
        posts.where(F.col("text").isNotNull())
        .select(file_date("export_file").alias("tweet_date"), F.explode(hashtags("text")).alias("hashtag"))
        .groupBy("tweet_date", "hashtag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_hashtags_per_day(posts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most used tags of each file day, ties by tag ascending.

    The window runs over (day, tag) counts, one row per distinct tag of a day.
    """
    counts = tag_occurrences_by_day(posts)
    w = Window.partitionBy("tweet_date").orderBy(F.col("occurrences").desc(), F.col("hashtag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("tweet_date", "rank", "hashtag", "occurrences")
    )


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Unordered pairs of different tags in the same post, with posts and users.

    Pairs are formed inside each post from its distinct tags (a post with k
    tags gives k*(k-1)/2 pairs) and then counted by a partial aggregate.
    """
    tags = F.sort_array(F.array_distinct(hashtags("text")))
    base = posts.where(F.col("text").isNotNull()).select("user_id", tags.alias("tags"))
    base = base.where(F.size("tags") >= 2)
    pairs = base.select(
        "user_id",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size("tags") - 1),
                    lambda i: F.transform(
                        F.slice("tags", i + 1, F.size("tags")),
                        lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")),
                    ),
                )
            )
        ).alias("p"),
    ).select("user_id", "p.tag_a", "p.tag_b")
    return pairs.groupBy("tag_a", "tag_b").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("users")
    )


def hashtag_first_seen(posts: DataFrame) -> DataFrame:
    """Per tag: first file day, matches on that day, all matches, days used."""
    daily = (
        posts.where(F.col("text").isNotNull())
        .select(file_date_or_null("export_file").alias("tweet_date"), F.explode(hashtags("text")).alias("hashtag"))
        .where(F.col("tweet_date").isNotNull())
        .groupBy("hashtag", "tweet_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return daily.groupBy("hashtag").agg(
        F.min("tweet_date").alias("first_date"),
        F.min_by("n", "tweet_date").alias("first_day_occurrences"),
        F.sum("n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )


def top_hashtags(posts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most used tags over all posts, with their counts.

    Counts are exact: a distributed partial aggregate per tag, then a global
    top-k. An exact count is within any error bound an estimate must meet,
    and the aggregate already scales with the number of distinct tags.
    """
    counts = (
        posts.where(F.col("text").isNotNull())
        .select(F.explode(hashtags("text")).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("occurrences_estimate"))
    )
    ranked = counts.orderBy(F.col("occurrences_estimate").desc(), F.col("hashtag").asc()).limit(top)
    w = Window.orderBy(F.col("occurrences_estimate").desc(), F.col("hashtag").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "hashtag", "occurrences_estimate")


def user_hashtag_affinity(posts: DataFrame) -> DataFrame:
    """Per user and tag: uses, lift over all users' use of the tag, and the lift's rank for that user.

    Lift is the tag's share of the user's tags divided by its share of all
    tags. Within a user it orders as uses / all uses does, and equal ratios
    of whole numbers divide to equal doubles, so ties rank alike.
    """
    tags = posts.where(F.col("user_id").isNotNull()).select("user_id", F.explode(hashtags("text")).alias("hashtag"))
    used = tags.groupBy("user_id", "hashtag").agg(F.count(F.lit(1)).alias("uses"))
    per_user = used.groupBy("user_id").agg(F.sum("uses").alias("by_user"))
    per_tag = used.groupBy("hashtag").agg(F.sum("uses").alias("by_all"))
    total = per_tag.agg(F.coalesce(F.sum("by_all"), F.lit(0))).first()[0]
    rank = F.rank().over(Window.partitionBy("user_id").orderBy(F.desc(F.col("uses") / F.col("by_all"))))
    return (
        used.join(per_user, "user_id")
        .join(per_tag, "hashtag")
        .withColumn("lift_rank", rank)
        .select("user_id", "hashtag", "uses", (F.col("uses") * F.lit(total) / (F.col("by_user") * F.col("by_all"))).alias("lift"), "lift_rank")
    )


def hashtag_trends(posts: DataFrame, days: int = 7) -> DataFrame:
    """How far each hashtag's use on a day exceeds its daily mean over the ``days`` before.

    Days on which nobody used the tag count as zero; days before the first one
    of all posts do not count. The first day has no mean. The window runs over
    counts, one row per tag and day, so a very common tag is no larger than others.
    """
    dated = posts.withColumn("tweet_date", file_date("export_file").try_cast("date")).where("tweet_date IS NOT NULL")
    first = dated.agg(F.min("tweet_date")).first()[0]
    tags = dated.select("tweet_date", F.explode(hashtags("text")).alias("hashtag")).groupBy("tweet_date", "hashtag").agg(F.count(F.lit(1)).alias("occurrences"))
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("tweet_date")).rangeBetween(-days, -1)
    known = F.least(F.lit(days), F.date_diff("tweet_date", F.lit(first).cast("date")))
    baseline = F.when(known > 0, F.coalesce(F.sum("occurrences").over(before), F.lit(0)) / known)
    surge = (F.col("occurrences") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1)
    return tags.withColumn("baseline", baseline).select("tweet_date", "hashtag", "occurrences", "baseline", surge.alias("surge"))
