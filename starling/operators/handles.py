"""Screen-name (handle) history per user, read from raw posts.

A user's posts are ordered by created_at text, then status_id text, NULLs
first; a NULL user_id is one user of its own. The previous-row lookups use
:func:`starling.operators.sequence.split_lag`, which splits the posts of a
hot user (one with a large share of all rows) into ranges of equal size, so
such an account does not serialise the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import post_time
from starling.operators.sequence import hot_keys, split_lag, split_latest, split_running_sum
from starling.sources.tables import stored

HISTORY_ORDER = ["created_at", "status_id", "screen_name"]


def with_previous_name(posts: DataFrame) -> DataFrame:
    """Add old_screen_name: the handle on the user's previous post row."""
    base = posts.select("user_id", "created_at", "status_id", "screen_name")
    out = split_lag(base, "user_id", HISTORY_ORDER, ["screen_name"])
    return out.withColumnRenamed("prev_screen_name", "old_screen_name")


def name_change_rows(posts: DataFrame) -> DataFrame:
    """Rows whose handle differs from the previous row's, both non-NULL."""
    return with_previous_name(posts).where(F.col("screen_name") != F.col("old_screen_name"))


def screen_name_changes(posts: DataFrame) -> DataFrame:
    """Every post whose handle differs from the one on the user's previous post.

    The first post of a user never counts, and a NULL handle between two
    names hides that change. change_date is the first ten characters of
    created_at.
    """
    return name_change_rows(posts).select(
        "user_id",
        "screen_name",
        "old_screen_name",
        F.substring("created_at", 1, 10).alias("change_date"),
    )


def frequent_renamers(posts: DataFrame) -> DataFrame:
    """Users with at least one handle change, by number of changes."""
    changes = (
        name_change_rows(posts)
        .withColumn("d", F.substring("created_at", 1, 10))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.min("d").alias("first_change"),
            F.max("d").alias("last_change"),
        )
    )
    names = posts.groupBy("user_id").agg(F.count_distinct("screen_name").alias("distinct_names"))
    out = changes.join(names, changes["user_id"].eqNullSafe(names["user_id"]), "left")
    return out.select(changes["user_id"], "changes", "distinct_names", "first_change", "last_change")


def _named(posts: DataFrame) -> DataFrame:
    """The rows that count for a user's handle history."""
    return posts.where(
        F.col("user_id").isNotNull() & F.col("screen_name").isNotNull() & F.col("created_at").isNotNull()
    ).select("user_id", "created_at", "status_id", "screen_name")


def _name_runs(rows: DataFrame, key: str, order: list[str], posts: Column) -> DataFrame:
    """Maximal sequences of consecutive rows with the same handle, numbered within each ``key``."""
    hot = hot_keys(rows, key)
    marked = split_lag(rows, key, order, ["screen_name"], hot=hot)
    marked = marked.withColumn(
        "starts", F.when(F.col("prev_screen_name").eqNullSafe(F.col("screen_name")), 0).otherwise(1)
    )
    numbered = split_running_sum(marked, key, order, "starts", name="run_no", hot=hot)
    return numbered.groupBy(key, "run_no").agg(
        F.first("screen_name").alias("screen_name"),
        F.min_by("created_at", F.struct(*order)).alias("valid_from"),
        F.sum(posts).alias("posts"),
    )


def _intervals(runs: DataFrame) -> DataFrame:
    """Each run of a user with the start of the next one.

    The next run is run_no + 1 of the same user: an equi-join on unique
    (user, run) keys, so an account with very many runs is not one task.
    """
    nxt = runs.select(
        F.col("user_id").alias("n_user"), (F.col("run_no") - 1).alias("n_prev"), F.col("valid_from").alias("valid_to")
    )
    joined = runs.join(nxt, (runs["user_id"] == nxt["n_user"]) & (runs["run_no"] == nxt["n_prev"]), "left")
    return joined.select(
        "user_id",
        "screen_name",
        "valid_from",
        "valid_to",
        "posts",
        F.col("n_user").isNull().alias("is_current"),
    )


def screen_name_history(posts: DataFrame) -> DataFrame:
    """Validity intervals of each user's handles (a type-2 dimension).

    Uses rows with user, handle and created_at present. A run is a maximal
    sequence of consecutive rows with the same handle; returning to an
    earlier handle starts a new run. valid_to is the next run's valid_from.
    """
    return _intervals(_name_runs(_named(posts), "user_id", HISTORY_ORDER, F.lit(1)))


def history_day(created_at: str = "created_at") -> Column:
    """The first ten characters of created_at, filled up if there are fewer: days in the order of the history."""
    return F.rpad(created_at, 10, "\0")


def screen_name_days(posts: DataFrame) -> DataFrame:
    """The handle history cut at the ends of days: a user's runs within each day, by their ``place`` in it.

    A day's runs follow from that day's posts alone, so new posts change only
    their own days. :func:`join_screen_name_days` puts the history together.
    """
    rows = _named(posts).withColumn("user_day", F.concat(history_day(), "user_id"))
    runs = _name_runs(rows, "user_day", HISTORY_ORDER, F.lit(1))
    return runs.select(
        F.expr("substring(user_day, 11)").alias("user_id"), F.left("user_day", F.lit(10)).alias("day"),
        F.col("run_no").alias("place"), "screen_name", "valid_from", "posts",
    )


def join_screen_name_days(days: DataFrame) -> DataFrame:
    """:func:`screen_name_history` of the posts from which :func:`screen_name_days` made ``days``."""
    rows = days.withColumnRenamed("valid_from", "created_at")
    # Stored, as each run is also looked up as the next one of another.
    return _intervals(stored(_name_runs(rows, "user_id", ["day", "place"], F.col("posts")), "name_runs"))


def current_screen_names(posts: DataFrame) -> DataFrame:
    """Each user's latest known handle, when it was last seen and names used."""
    base = posts.where(F.col("user_id").isNotNull() & F.col("screen_name").isNotNull())
    latest = F.max_by(
        F.struct("screen_name", "created_at"), F.struct("created_at", "status_id", "screen_name")
    )
    return base.groupBy("user_id").agg(
        latest.alias("l"), F.count_distinct("screen_name").alias("names_used")
    ).select("user_id", "l.screen_name", F.col("l.created_at").alias("last_seen"), "names_used")


def reply_addressee_names(posts: DataFrame) -> DataFrame:
    """Each reply with the handle that the user it addresses had at that time.

    The handle is looked up on the addressee's own posts, so it is found even
    if the parent post is missing: the latest one with a handle that is not
    later than the reply. Of posts in the same second, the one with the
    greatest status_id counts, then the greatest handle. Without such a post,
    or if the reply has no readable time, name and time are NULL.

    Posts and replies are put in one order per user instead of being joined,
    so no pairs of a busy user's posts and the replies to them are formed.
    """
    at = post_time("created_at")
    named = F.col("user_id").isNotNull() & F.col("screen_name").isNotNull() & at.isNotNull()
    seen = posts.where(named).select(
        F.col("user_id").alias("addressee"), at.alias("at"), F.lit(False).alias("is_reply"), "status_id", "screen_name",
        F.lit(None).cast("string").alias("user_id"), F.struct("screen_name", at.alias("seen_at")).alias("sighting"),
    )
    asked = posts.where(F.col("reply_to_user_id").isNotNull()).select(
        F.col("reply_to_user_id").alias("addressee"), at.alias("at"), F.lit(True).alias("is_reply"), "status_id", "screen_name",
        "user_id", F.lit(None).cast(seen.schema["sighting"].dataType).alias("sighting"),
    )
    order = ["at", "is_reply", "status_id", "screen_name"]  # replies without a time come first and find nothing
    found = split_latest(seen.unionByName(asked), "addressee", order, "sighting")
    return found.where("is_reply").select(
        "status_id", "user_id", F.col("addressee").alias("reply_to_user_id"),
        F.col("latest.screen_name").alias("addressee_name"), F.col("latest.seen_at").alias("seen_at"),
    )


def shared_screen_names(posts: DataFrame) -> DataFrame:
    """Handles used by two or more distinct user ids."""
    base = posts.where(F.col("user_id").isNotNull() & F.col("screen_name").isNotNull())
    return (
        base.groupBy("screen_name")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("posts"))
        .where(F.col("users") >= 2)
    )
