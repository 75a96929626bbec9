"""Estimates against exact results, one row per post id, and stores that get files late or twice."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from oracle import data_dir, diff
from starling.operators import approx, hashtags
from starling.operators.replies import delay_seconds, reply_pairs
from starling.plans.clusters import user_activity_clusters
from starling.sources.tables import read_posts


def _day(file):
    """The date in the file's name, else the one in its folders."""
    found = re.search(r"\d{4}-\d{2}-\d{2}", file.rsplit("/", 1)[-1]) or re.search(r"\d{4}-\d{2}-\d{2}", file)
    return found[0] if found else ""


@pytest.fixture(scope="module")
def posts(spark):
    return read_posts(spark, data_dir("sf0.01"))


def test_distinct_users_are_close(posts):
    users, rows = defaultdict(set), Counter()
    for r in posts.select("export_file", "user_id").collect():
        users[_day(r.export_file)].add(r.user_id)
        rows[_day(r.export_file)] += 1
    got = approx.approx_daily_distinct_users(posts).collect()
    assert {r.tweet_date: r.posts for r in got} == rows
    for r in got:
        exact = len(users[r.tweet_date] - {None})
        assert abs(r.users_estimate - exact) <= max(1, 0.05 * exact)


def test_delay_quantiles_have_the_right_rank(posts):
    pairs = reply_pairs(posts, quotes_only=True, how="inner")
    delays = defaultdict(list)
    for r in pairs.select("reply_export_file", delay_seconds(pairs).alias("delay")).where("delay IS NOT NULL").collect():
        delays[_day(r.reply_export_file)].append(r.delay)
    got = approx.approx_reply_delay_quantiles(posts).collect()
    assert got and {r.reply_date: r.timed for r in got} == {d: len(x) for d, x in delays.items()}
    for r in got:
        day = delays[r.reply_date]
        for share, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, up_to = sum(x < value for x in day), sum(x <= value for x in day)
            assert below - 1 <= share * len(day) <= up_to + 1


def test_top_hashtags_are_exact(posts):
    counts = Counter(t for r in posts.select("text").collect() for t in re.findall(r"#[A-Za-z0-9_]+", r.text or ""))
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:20]
    assert [(r.hashtag, r.occurrences_estimate) for r in hashtags.top_hashtags(posts).orderBy("rank").collect()] == want


def _file(spark, day, *posts):
    """One export file of made-up posts: id, user, time and handle."""
    rows = [(*p, "#tag", "app", f"exports/{day} posts.CSV") for p in posts]
    return spark.createDataFrame(rows, "status_id string, user_id string, created_at string, screen_name string, text string, source string, export_file string")


def _damage(table):
    """Make all files of a table unreadable, on purpose."""
    for part in list(Path(table).rglob("*.parquet")):
        part.with_name(f".{part.name}.crc").unlink()
        part.write_bytes(b"damaged for this test")


def test_clusters_compute_the_features_once(spark):
    result = user_activity_clusters(spark, data_dir("sf0.001"))
    assert result.inputFiles() and not any("posts.parquet" in f for f in result.inputFiles())
