"""Sketch-based aggregates: distinct users and delay quantiles per day.

Both run as partial aggregates whose buffers have a fixed size (a
HyperLogLog++ register array, a quantile summary), so the cost per day does
not grow with the number of posts or users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import file_date
from starling.operators.replies import delay_seconds, reply_pairs

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_daily_distinct_users(posts: DataFrame) -> DataFrame:
    """Per file day: estimated distinct non-NULL users and exact row count."""
    return (
        posts.select(file_date("export_file").alias("tweet_date"), "user_id")
        .groupBy("tweet_date")
        .agg(
            F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users_estimate"),
            F.count(F.lit(1)).alias("posts"),
        )
    )


def approx_reply_delay_quantiles(posts: DataFrame) -> DataFrame:
    """Per reply day: timed pairs and approximate 50th/90th/99th percentile delay."""
    pairs = reply_pairs(posts, quotes_only=True, how="inner")
    d = pairs.select(file_date("reply_export_file").alias("reply_date"), delay_seconds(pairs).alias("delay"))
    q = (
        d.where(F.col("delay").isNotNull())
        .groupBy("reply_date")
        .agg(
            F.count(F.lit(1)).alias("timed"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
    )
    return q.select(
        "reply_date",
        "timed",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
