"""Graph jobs against brute-force Python, and the split windows against plain windows."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import data_dir
from starling.operators import graph, replies
from starling.operators.sequence import _Pieces, hot_keys, split_lag, split_latest, split_row_number, split_running_sum


def _posts(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/posts.parquet")


def _parents(rows):
    ids = {r.status_id for r in rows if r.status_id is not None}
    parent = {}
    for r in rows:
        if r.status_id is not None and r.reply_to_status_id in ids:
            p = parent.get(r.status_id)
            parent[r.status_id] = r.reply_to_status_id if p is None else min(p, r.reply_to_status_id)
    return ids, parent


def test_thread_roots_brute_force(spark):
    rows = _posts(spark).select("status_id", "reply_to_status_id").collect()
    ids, parent = _parents(rows)
    want = {}
    for n in ids:
        seen, cur, depth = set(), n, 0
        while cur in parent and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        want[n] = (None, None) if cur in parent else (cur, depth)
    got = {r.status_id: (r.root_status_id, r.depth) for r in graph.reply_thread_roots(_posts(spark)).collect()}
    assert got == want


def _edges(rows):
    by_id = defaultdict(list)
    for r in rows:
        by_id[r.status_id].append(r.user_id)
    w = defaultdict(int)
    for r in rows:
        if r.reply_to_status_id is None:
            continue
        for pu in by_id.get(r.reply_to_status_id, []):
            if r.user_id is not None and pu is not None and r.user_id != pu:
                w[(r.user_id, pu)] += 1
    return w


def test_long_chain_is_one_component(spark):
    # The smallest id sits at one end and the others fall towards the other end.
    ids = [0, *range(999, 0, -1)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = graph.connected_components(edges).collect()
    assert len(got) == 1000
    assert {r.label for r in got} == {0}


def test_components_brute_force(spark):
    rows = _posts(spark).select("status_id", "user_id", "reply_to_status_id").collect()
    w = _edges(rows)
    up = {}

    def find(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for a, b in w:
        ra, rb = find(a), find(b)
        if ra != rb:
            up[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(up):
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    got = {r.user_id: (r.component, r.component_size) for r in graph.user_reply_components(_posts(spark)).collect()}
    assert got == want


def test_page_rank_power_iteration(spark):
    rows = _posts(spark).select("status_id", "user_id", "reply_to_status_id").collect()
    w = _edges(rows)
    nodes = sorted({u for e in w for u in e})
    ix = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[ix[b], ix[a]] += c
        out[ix[a]] += c
    m = m / np.where(out > 0, out, 1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nr = 0.15 / n + 0.85 * (m @ r + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            break
        r = nr
    got = {x.user_id: x.rank for x in graph.user_reply_rank(_posts(spark)).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[u] - r[ix[u]]) for u in nodes) < 1e-9


def test_hot_keys_are_bounded(spark):
    rows = [("hot",)] * 600 + [(f"k{i}",) for i in range(400)]
    df = spark.createDataFrame(rows, "k string")
    assert hot_keys(df, "k", min_rows=10) == ["hot"]
    most = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(hot_keys(df, "k", min_rows=0)) == most


@pytest.fixture()
def small_partitions(spark):
    """Keep Spark from joining the small ranges of a test into one."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_split_windows_equal_plain_windows(spark, small_partitions):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"k{rnd.randint(1, 30)}")
        t = None if rnd.random() < 0.02 else f"2022-11-{rnd.randint(1, 28):02d}T{rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}"
        if key == "hot" and rnd.random() < 0.8:
            t = "2022-11-05T10:00"  # most rows of the hot key share one minute
        rows.append((key, t, f"{i:05d}", rnd.choice(["a", "b", None]), rnd.randint(0, 3)))
    df = spark.createDataFrame(rows, "k string, t string, id string, v string, x int")
    order = ["t", "id"]
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first())
    plain = df.select(
        "id",
        F.lag("v").over(w).alias("prev_v"),
        F.row_number().over(w).cast("int").alias("rn"),
        F.sum(F.col("x").cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rs"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("lv"),
    )
    want = sorted(map(tuple, plain.select("id", "prev_v", "rn", "rs", "lv").collect()))
    for hot in (["hot", None, "k3", "absent"], []):
        a = split_lag(df, "k", order, ["v"], hot=hot).select("id", "prev_v")
        b = split_row_number(df, "k", order, "rn", hot=hot).select("id", "rn")
        c = split_running_sum(df, "k", order, "x", "rs", hot=hot).select("id", "rs")
        d = split_latest(df, "k", order, "v", "lv", hot=hot).select("id", "lv")
        assert sorted(map(tuple, a.join(b, "id").join(c, "id").join(d, "id").collect())) == want


def test_a_key_within_one_minute_is_cut_into_pieces_of_like_size(spark, small_partitions):
    rows = [("hot", "2022-11-05T10:00", f"{i:05d}") for i in range(8000)]
    pieces = _Pieces(spark.createDataFrame(rows, "k string, t string, id string"), "k", ["t", "id"], ["hot"])
    sizes = [r["count"] for r in pieces.hot_rows.groupBy("_seq_piece").count().collect()]
    assert sum(sizes) == 8000 and len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(sizes) <= 2 * 8000 / len(sizes)


def test_viral_parents_are_found_before_the_join(spark, small_partitions):
    rows = [("p", None, "FALSE")] * 2 + [("q", None, "FALSE")] + [(f"r{i}", "p", "TRUE") for i in range(6)]
    rows += [(f"s{i}", "q", "TRUE") for i in range(9)] + [(f"t{i}", "gone", "TRUE") for i in range(50)]
    posts = spark.createDataFrame(rows, "status_id string, reply_to_status_id string, is_quote string")
    for c in ("user_id", "created_at", "reply_to_user_id", "export_file"):
        posts = posts.withColumn(c, F.lit(None).cast("string"))
    assert replies.viral_parents(posts, posts, True, min_rows=10) == ["p"]
    whole = replies.reply_pairs(posts, quotes_only=True)
    cut = replies.with_reply_ordinal(whole, ["p"]).select("reply_to_status_id", "tweet_number").collect()
    assert sorted(map(tuple, cut)) == [("p", i) for i in range(1, 13)] + [("q", i) for i in range(1, 10)]
