"""Reply edges: replies paired with their parent posts.

A reply points to its parent through ``reply_to_status_id``; the parent is
every posts row whose ``status_id`` equals it as text (repeated parent rows
multiply pairs). Pairs are an equi-join on that id. A viral parent is a hot
join key; adaptive execution's skew-join handling splits it, and the
per-parent ordinal uses :func:`starling.operators.sequence.split_row_number`
so no parent's replies have to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import file_date, post_time
from starling.operators.sequence import MIN_HOT_ROWS, largest_keys, split_row_number

# Order of a parent's replies; the columns after the first two only break ties.
ORDINAL_ORDER = [
    "reply_created_at",
    "reply_status_id",
    "reply_export_file",
    "reply_user_id",
    "reply_to_user_id",
    "parent_created_at",
    "parent_export_file",
    "parent_user_id",
]

QUOTE_FLAG = "TRUE"  # The export's exact quote flag value; 'true' does not count.


def is_quote(col: str = "is_quote") -> Column:
    return F.col(col) == F.lit(QUOTE_FLAG)


def quote_posts(posts: DataFrame) -> DataFrame:
    """Rows whose is_quote is exactly 'TRUE'."""
    return posts.where(is_quote()).select(
        "status_id", "user_id", "created_at", "reply_to_status_id", "reply_to_user_id", "export_file"
    )


def _replies(posts: DataFrame, quotes_only: bool) -> DataFrame:
    r = posts.where(F.col("reply_to_status_id").isNotNull())
    if quotes_only:
        r = r.where(is_quote())
    return r.select(
        F.col("status_id").alias("reply_status_id"),
        F.col("user_id").alias("reply_user_id"),
        F.col("created_at").alias("reply_created_at"),
        "reply_to_status_id",
        "reply_to_user_id",
        F.col("is_quote").alias("reply_is_quote"),
        F.col("export_file").alias("reply_export_file"),
    )


def _parents(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("status_id").isNotNull()).select(
        F.col("status_id").alias("parent_status_id"),
        F.col("user_id").alias("parent_user_id"),
        F.col("created_at").alias("parent_created_at"),
        F.col("export_file").alias("parent_export_file"),
    )


def reply_pairs(
    posts: DataFrame, quotes_only: bool = False, how: str = "inner", parent_rows: DataFrame | None = None
) -> DataFrame:
    """Each reply row beside each parent row with the same id.

    ``how='left'`` keeps replies without a parent, with NULL parent columns.
    Parents are looked up in ``parent_rows`` (default: ``posts`` itself).
    """
    replies = _replies(posts, quotes_only)
    parents = _parents(posts if parent_rows is None else parent_rows)
    return replies.join(parents, replies["reply_to_status_id"] == parents["parent_status_id"], how)


def reply_parent_pairs(posts: DataFrame) -> DataFrame:
    pairs = reply_pairs(posts, quotes_only=False, how="left")
    return pairs.select(
        "reply_status_id",
        "reply_user_id",
        "reply_created_at",
        "reply_to_status_id",
        "parent_user_id",
        "parent_created_at",
        F.col("parent_status_id").isNotNull().alias("matched"),
    )


def viral_parents(reply_rows: DataFrame, parent_rows: DataFrame, quotes_only: bool, min_rows: int = MIN_HOT_ROWS) -> list:
    """Parent ids with very many pairs, counted from the ids alone, before anything is joined."""
    replies = _replies(reply_rows, quotes_only).select(F.col("reply_to_status_id").alias("id"), F.lit(1).alias("r"), F.lit(0).alias("p"))
    parents = _parents(parent_rows).select(F.col("parent_status_id").alias("id"), F.lit(0).alias("r"), F.lit(1).alias("p"))
    counts = replies.unionAll(parents).groupBy("id").agg((F.sum("r") * F.sum("p")).alias("pairs"))
    return largest_keys(counts, min_rows)


def with_reply_ordinal(pairs: DataFrame, viral: list, name: str = "tweet_number") -> DataFrame:
    """Number the pairs of each parent 1..n by reply created_at, then reply id.

    NULLs sort first. Pairs that tie on both (a post exported twice, or a
    parent id on several rows) are ordered by the reply's export file, then
    the parent row's time and file, so the numbering is reproducible. The
    pairs of each ``viral`` parent (see :func:`viral_parents`) spread over
    many tasks.
    """
    return split_row_number(pairs, "reply_to_status_id", ORDINAL_ORDER, name, hot=viral)


def reply_latency(posts: DataFrame, quotes_only: bool = True) -> DataFrame:
    """Delay from parent to reply, and the reply's ordinal under its parent.

    Columns: reply_date (the reply's file day), reply_user_id,
    original_user_id (the parent author as the reply records it),
    reply_delay (interval day to second, signed; NULL when a created_at is
    not a time) and tweet_number.
    """
    return reply_latency_rows(posts, posts, quotes_only).drop("reply_to_status_id")


def reply_latency_rows(reply_rows: DataFrame, parent_rows: DataFrame, quotes_only: bool = True) -> DataFrame:
    """Latency rows keyed by reply_to_status_id, pairing replies with parent rows."""
    pairs = reply_pairs(reply_rows, quotes_only=quotes_only, how="inner", parent_rows=parent_rows)
    pairs = with_reply_ordinal(pairs, viral_parents(reply_rows, parent_rows, quotes_only))
    return pairs.select(
        "reply_to_status_id",
        file_date("reply_export_file").alias("reply_date"),
        "reply_user_id",
        F.col("reply_to_user_id").alias("original_user_id"),
        delay_interval(post_time("reply_created_at"), post_time("parent_created_at")).alias("reply_delay"),
        "tweet_number",
    )


def quote_reply_latency(posts: DataFrame) -> DataFrame:
    return reply_latency(posts, quotes_only=True)


def quote_reply_latency_all_replies(posts: DataFrame) -> DataFrame:
    return reply_latency(posts, quotes_only=False)


def reply_ordinal(posts: DataFrame) -> DataFrame:
    pairs = with_reply_ordinal(reply_pairs(posts, quotes_only=True, how="inner"), viral_parents(posts, posts, True))
    return pairs.select("reply_status_id", "reply_to_status_id", "reply_created_at", "tweet_number")


def delay_interval(later: Column, earlier: Column) -> Column:
    """later - earlier as an interval day to second, from epoch microseconds.

    Subtracting two timestamps directly goes through the session's local
    time, so a daylight-saving change between them would shift the result;
    microsecond arithmetic does not depend on the session time zone.
    """
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)"))


def delay_seconds(pairs: DataFrame) -> Column:
    return F.unix_seconds(post_time("reply_created_at")) - F.unix_seconds(post_time("parent_created_at"))


def orphan_replies(posts: DataFrame) -> DataFrame:
    """Replies whose parent id matches no status_id, with the kind of id.

    A left anti-join: only the distinct parent ids cross the shuffle from the
    parent side.
    """
    ids = posts.select(F.col("status_id").alias("sid")).where(F.col("sid").isNotNull()).distinct()
    replies = posts.where(F.col("reply_to_status_id").isNotNull()).select(
        "status_id", "user_id", "reply_to_status_id"
    )
    orphans = replies.join(ids, replies["reply_to_status_id"] == ids["sid"], "left_anti")
    kind = (
        F.when(F.col("reply_to_status_id") == "NA", F.lit("na"))
        .when(F.col("reply_to_status_id").rlike(r"[^0-9]"), F.lit("not_numeric"))
        .otherwise(F.lit("missing"))
    )
    return orphans.withColumn("kind", kind)


def reply_delay_stats_daily(posts: DataFrame) -> DataFrame:
    """Per reply day: matched quote-reply pairs and their delay in seconds."""
    pairs = reply_pairs(posts, quotes_only=True, how="inner")
    d = pairs.select(file_date("reply_export_file").alias("reply_date"), delay_seconds(pairs).alias("delay"))
    return d.groupBy("reply_date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("delay").alias("timed"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"),
    )


def most_quoted_posts(posts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` parent ids drawing the most quote-replies.

    Counting is a partial aggregate per parent id; ranking the per-parent
    counts is a global top-k, which Spark runs as a per-partition top-k
    followed by a merge of at most ``top`` rows per partition.
    """
    q = posts.where(
        is_quote() & F.col("reply_to_status_id").isNotNull() & (F.col("reply_to_status_id") != "NA")
    )
    counts = q.groupBy("reply_to_status_id").agg(
        F.count(F.lit(1)).alias("quote_replies"),
        F.count_distinct("user_id").alias("replying_users"),
    )
    ranked = counts.orderBy(F.col("quote_replies").desc(), F.col("reply_to_status_id").asc()).limit(top)
    # At most ``top`` ids: broadcast them to find which are present as posts.
    wanted = F.broadcast(ranked.select(F.col("reply_to_status_id").alias("sid")))
    ids = posts.select(F.col("status_id").alias("sid")).join(wanted, "sid", "left_semi").distinct()
    present = ranked.join(ids, ranked["reply_to_status_id"] == ids["sid"], "left")
    w = Window.orderBy(F.col("quote_replies").desc(), F.col("reply_to_status_id").asc())
    return present.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "reply_to_status_id",
        "quote_replies",
        "replying_users",
        F.col("sid").isNotNull().alias("present"),
    )


def user_reply_edges(posts: DataFrame) -> DataFrame:
    """Weighted who-replies-to-whom graph using the parent's real author."""
    pairs = reply_pairs(posts, quotes_only=False, how="inner")
    return (
        pairs.where(F.col("reply_user_id").isNotNull() & F.col("parent_user_id").isNotNull())
        .groupBy(F.col("reply_user_id").alias("from_user"), F.col("parent_user_id").alias("to_user"))
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.count(F.when(F.col("reply_is_quote") == QUOTE_FLAG, 1)).alias("quote_replies"),
        )
    )


def reply_user_mismatch(posts: DataFrame) -> DataFrame:
    """Pairs whose recorded parent author differs from the parent's user_id."""
    pairs = reply_pairs(posts, quotes_only=False, how="inner")
    return pairs.where(~F.col("reply_to_user_id").eqNullSafe(F.col("parent_user_id"))).select(
        "reply_status_id",
        "reply_to_status_id",
        F.col("reply_to_user_id").alias("recorded_user_id"),
        "parent_user_id",
    )
