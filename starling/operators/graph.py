"""Reply graphs: thread roots, thread sizes, user communities and user rank.

The iterative algorithms run as a loop of DataFrame joins and aggregates.
Each round's state is checkpointed to the session's checkpoint directory,
which cuts the lineage (plans stay small, and a lost executor recomputes one
round, not the whole history). Only a row count per round reaches the
driver, to decide when to stop.

* Thread roots use pointer jumping: every unresolved post jumps to its
  ancestor's ancestor, so a chain of length L resolves in O(log L) rounds.
  A round that resolves nothing proves the rest lie on or lead into cycles.
* Components alternate large-star and small-star steps until nothing moves.
* Rank is the damped power iteration with dangling mass spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.replies import reply_pairs
from starling.sources.tables import work_root


def _checkpoint(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def reply_parents(posts: DataFrame) -> DataFrame:
    """(node, parent): distinct post ids and their parent id when that is a post.

    A post whose rows name different parents takes the smallest in binary
    order. Roots have a NULL parent; a self-reply is its own parent.
    """
    ids = posts.select(F.col("status_id").alias("node")).where(F.col("node").isNotNull()).distinct()
    links = (
        posts.where(F.col("status_id").isNotNull() & F.col("reply_to_status_id").isNotNull())
        .select(F.col("status_id").alias("node"), F.col("reply_to_status_id").alias("parent"))
        .distinct()
    )
    links = links.join(ids.withColumnRenamed("node", "parent"), "parent", "left_semi")
    parent = links.groupBy("node").agg(F.min("parent").alias("parent"))
    return ids.join(parent, "node", "left")


def thread_roots(parents: DataFrame) -> DataFrame:
    """(node, root, depth, is_reply) by pointer jumping over (node, parent).

    Nodes on or leading into a cycle keep NULL root and depth.
    """
    state = parents.select(
        "node",
        F.col("parent").isNotNull().alias("is_reply"),
        F.col("parent").alias("anc"),
        F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(F.col("parent").isNull(), F.col("node")).alias("root"),
        F.when(F.col("parent").isNull(), F.lit(0)).alias("depth"),
    )
    state = _checkpoint(state)
    open_count = state.where(F.col("root").isNull()).count()
    while open_count:
        look = state.select(
            F.col("node").alias("l_node"),
            F.col("anc").alias("l_anc"),
            F.col("dist").alias("l_dist"),
            F.col("root").alias("l_root"),
            F.col("depth").alias("l_depth"),
        )
        done = state.where(F.col("root").isNotNull())
        todo = state.where(F.col("root").isNull())
        stepped = todo.join(look, todo["anc"] == look["l_node"], "left").select(
            "node",
            "is_reply",
            F.when(F.col("l_root").isNull(), F.col("l_anc")).alias("anc"),
            F.when(F.col("l_root").isNull(), F.col("dist") + F.col("l_dist")).otherwise(F.col("dist")).alias("dist"),
            F.col("l_root").alias("root"),
            F.when(F.col("l_root").isNotNull(), F.col("dist") + F.col("l_depth")).alias("depth"),
        )
        state = _checkpoint(done.unionByName(stepped))
        new_open = state.where(F.col("root").isNull()).count()
        if new_open == open_count:
            break
        open_count = new_open
    return state.select("node", "root", F.col("depth").cast("int").alias("depth"), "is_reply")


def reply_thread_roots(posts: DataFrame) -> DataFrame:
    """Per distinct post: the root of its reply chain and its depth under it."""
    roots = thread_roots(reply_parents(posts))
    return roots.select(
        F.col("node").alias("status_id"), F.col("root").alias("root_status_id"), "depth", "is_reply"
    )


def reply_thread_sizes(posts: DataFrame) -> DataFrame:
    """Per thread root with at least one reply: posts, deepest chain, users."""
    roots = thread_roots(reply_parents(posts)).where(F.col("root").isNotNull())
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("posts"), F.max("depth").alias("max_depth"))
    users = (
        posts.select(F.col("status_id").alias("node"), "user_id")
        .join(roots.select("node", "root"), "node", "inner")
        .groupBy("root")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return (
        sizes.where(F.col("posts") >= 2)
        .join(users, "root", "left")
        .select(
            F.col("root").alias("root_status_id"),
            "posts",
            F.col("max_depth").cast("int").alias("max_depth"),
            F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
        )
    )


def user_edges(posts: DataFrame) -> DataFrame:
    """(src, dst, w): reply author to parent author, both present and different."""
    pairs = reply_pairs(posts, quotes_only=False, how="inner")
    return (
        pairs.where(
            F.col("reply_user_id").isNotNull()
            & F.col("parent_user_id").isNotNull()
            & (F.col("reply_user_id") != F.col("parent_user_id"))
        )
        .groupBy(F.col("reply_user_id").alias("src"), F.col("parent_user_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, label): label is the smallest vertex of v's component.

    ``edges`` has the columns ``src`` and ``dst`` of any one orderable type;
    loops and repeats are ignored. Alternates the large-star and small-star
    steps until the edge set stops changing: each step links a vertex's
    neighbours to the smallest of them, so long chains shrink by a factor per
    round instead of one link. Every step is a partial aggregate and an
    equi-join, and no neighbour list is ever collected.
    """
    und = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    )
    state = _checkpoint(und.distinct())
    mark = _edge_mark(state)
    while True:
        both = state.unionByName(state.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        nearest = both.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("m"))
        large = state.join(nearest, "lo").select("hi", F.least("lo", "m").alias("lo")).distinct()
        large = _checkpoint(large)
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = large.join(smallest, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        state = _checkpoint(moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct())
        last, mark = mark, _edge_mark(state)
        if mark == last:
            break
    roots = state.select(F.col("lo").alias("v"), F.col("lo").alias("label")).distinct()
    return state.select(F.col("hi").alias("v"), F.col("lo").alias("label")).unionByName(roots)


def _edge_mark(edges: DataFrame) -> tuple:
    """Count and order-free checksums of an edge set, to see whether it changed."""
    h = F.xxhash64("hi", "lo")
    row = edges.agg(F.count(F.lit(1)), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(h, 32))).first()
    return tuple(row)


def user_reply_components(posts: DataFrame) -> DataFrame:
    """Per user on a reply edge: its component's smallest user_id and size."""
    labels = connected_components(user_edges(posts))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("user_id"), F.col("label").alias("component"), "component_size"
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 400
) -> DataFrame:
    """(vertex, rank) of a weighted directed graph; ranks sum to 1.

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + D/N), where D is
    the rank held by vertices without out-edges. Stops when the L1 change
    of a round is below ``tol``. One small aggregate per round returns both
    the change and the next round's dangling mass to the driver.
    """
    spark = edges.sparkSession
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    norm = _checkpoint(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p")))
    verts = _checkpoint(
        edges.select(F.col("src").alias("v")).unionByName(edges.select(F.col("dst").alias("v"))).distinct()
        .join(out.withColumnRenamed("src", "v"), "v", "left")
        .select("v", F.col("out").isNull().alias("dangling"))
    )
    stats = verts.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("dangling"), 1)).alias("d")).first()
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], "v string, rank double")
    ranks = _checkpoint(verts.select("v", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = stats["d"] / n
    for _ in range(max_rounds):
        contrib = (
            norm.join(ranks.select(F.col("v").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = _checkpoint(
            ranks.join(contrib, "v", "left").select(
                "v",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
        )
        r = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm"),
        ).first()
        ranks = new.drop("old")
        dangling_mass = r["dm"] or 0.0
        if (r["delta"] or 0.0) < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds; raise tol or max_rounds")
    return ranks.select("v", "rank")


def user_reply_rank(posts: DataFrame) -> DataFrame:
    """Influence rank of users in the reply graph (reply author to parent author)."""
    return page_rank(user_edges(posts)).select(F.col("v").alias("user_id"), "rank")
