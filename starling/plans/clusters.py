"""Cluster users by posting behaviour to surface bot-like accounts.

Per-user features are built with distributed aggregates over the posts:

* ``log_posts``      - log(1 + rows),
* ``clients``        - distinct client applications,
* ``active_hours``   - distinct UTC hours of day with a post,
* ``burst_rate``     - share of posts sharing their second with another post
                       of the same user,
* ``reply_rate``     - share of rows that are replies,
* ``quote_rate``     - share of rows flagged as quotes,
* ``rename_rate``    - handle changes (as the change log counts them) per row.

Features are standardised and clustered with Spark ML's k-means. Each user
row carries its cluster, its features and the cluster's size, so the small,
extreme clusters (high volume, bursts, renames) stand out.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import post_time
from starling.operators import handles
from starling.sources.tables import read_posts, stored

FEATURES = ["log_posts", "clients", "active_hours", "burst_rate", "reply_rate", "quote_rate", "rename_rate"]


def user_features(posts: DataFrame) -> DataFrame:
    """One row per non-NULL user_id with the behaviour features."""
    p = posts.where(F.col("user_id").isNotNull())
    t = post_time("created_at")
    base = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("source").alias("clients"),
        F.count_distinct(F.floor(F.pmod(F.unix_seconds(t), F.lit(86400)) / 3600)).alias("active_hours"),
        F.count(F.when(F.col("reply_to_status_id").isNotNull(), 1)).alias("replies"),
        F.count(F.when(F.col("is_quote") == "TRUE", 1)).alias("quotes"),
    )
    per_second = (
        p.select("user_id", F.unix_seconds(t).alias("s"))
        .where(F.col("s").isNotNull())
        .groupBy("user_id", "s")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("burst_posts"))
    )
    renames = handles.name_change_rows(p).groupBy("user_id").agg(F.count(F.lit(1)).alias("renames"))
    f = base.join(per_second, "user_id", "left").join(renames, "user_id", "left").fillna(0)
    return f.select(
        "user_id",
        "posts",
        F.log1p("posts").alias("log_posts"),
        F.col("clients").cast("double"),
        F.col("active_hours").cast("double"),
        (F.col("burst_posts") / F.col("posts")).alias("burst_rate"),
        (F.col("replies") / F.col("posts")).alias("reply_rate"),
        (F.col("quotes") / F.col("posts")).alias("quote_rate"),
        (F.col("renames") / F.col("posts")).alias("rename_rate"),
    )


def cluster_users(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """k-means over standardised features; adds cluster and cluster_size."""
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled).drop("raw", "features")
    sizes = out.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, "cluster").select("user_id", "cluster", "cluster_size", "posts", *FEATURES)


def user_activity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users clustered by posting behaviour (volume, clients, hours, bursts, replies, renames)."""
    # Stored, as scaling, clustering and counting each go through the features.
    return cluster_users(stored(user_features(read_posts(spark, base_dir)), "user_features"))
