"""Accounts that keep posting the same hashtags at the same time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.columns import hashtags, post_time

LEAST_BLOCKS = 8
CELL_POSTS = 12_000_000
STEP = 1 << 20


def coordinated_accounts(posts: DataFrame, seconds: int = 60, least_posts: int = 2) -> DataFrame:
    """Pairs of users with at least ``least_posts`` pairs of posts that share a hashtag within ``seconds``.

    The pairs of posts grow with the square of the posts in a minute, so they
    are never shuffled. Users are dealt into blocks, and every two blocks meet
    in a partition of their own, which holds all posts of both and can count
    their pairs of users for good. Each post is sent once per block. There are
    more blocks only where a partition would hold over ``CELL_POSTS`` posts.
    """
    blocks = max(LEAST_BLOCKS, -(-2 * posts.count() // CELL_POSTS))
    tags = F.array_join(F.array_distinct(hashtags("text")), " ")
    tagged = posts.where("user_id IS NOT NULL AND status_id IS NOT NULL").select("user_id", "status_id", F.unix_seconds(post_time("created_at")).alias("at"), tags.alias("tags"))
    tagged = tagged.where("at IS NOT NULL AND tags != ''").distinct()

    own, other = F.col("own"), F.col("other")
    low, high = F.least(own, other), F.greatest(own, other)
    dealt = tagged.withColumn("own", F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = dealt.select("user_id", "status_id", "at", "tags", (own <= other).alias("left"), (own >= other).alias("right"), (high * (high + 1) / 2 + low).cast("int").alias("cell"))

    kind = posts.schema["user_id"].dataType.simpleString()
    pairs = cells.repartitionById(blocks * (blocks + 1) // 2, "cell").mapInArrow(
        lambda batches: _joint_pairs(batches, seconds, least_posts), f"a {kind}, b {kind}, joint_posts bigint, shared_tags bigint"
    )
    return pairs.select(F.least("a", "b").alias("user_a"), F.greatest("a", "b").alias("user_b"), "joint_posts", "shared_tags")


def _codes(values: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, and the values by number."""
    coded = values.combine_chunks().dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def _key(high: np.ndarray, low: np.ndarray, size: int) -> np.ndarray:
    """One number for two, where ``low`` is below ``size``."""
    return high.astype(np.int64) * size + low


def _numbered(high: np.ndarray, low: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each different pair of two numbers, and both by that number."""
    keys, number = np.unique(_key(high, low, size), return_inverse=True)
    return number.astype(np.int32), (keys // size).astype(np.int32), (keys % size).astype(np.int32)


def _joint_pairs(batches: Iterable[pa.RecordBatch], seconds: int, least_posts: int, step: int = STEP) -> Iterator[pa.RecordBatch]:
    """Count the joint posts and shared tags of each user on the left with each on the right.

    The uses of tags on the right are sorted by tag and time, so those near a
    use on the left are one range. Ranges are read out in steps of about
    ``step`` rows, in the order of the users on the left; a user that a step
    cuts off is carried into the next one.
    """
    filled = [b for b in batches if b.num_rows]
    if not filled:
        return
    posts = pa.Table.from_batches(filled)
    del filled
    user, names = _codes(posts["user_id"])
    status, statuses = _codes(posts["status_id"])
    times, time = np.unique(posts["at"].to_numpy(), return_inverse=True)
    on_left, on_right = posts["left"].to_numpy(), posts["right"].to_numpy()
    lists = pc.split_pattern(posts["tags"], " ")
    del posts
    row = np.repeat(np.arange(len(user), dtype=np.int32), pc.list_value_length(lists).to_numpy())
    tag, tags = _codes(pc.list_flatten(lists))
    del lists

    one_block = on_left[0] and on_right[0]
    post, post_user, post_status = _numbered(user, status, len(statuses))
    interest, interest_user, _ = _numbered(user[row], tag, len(tags))
    n_users, n_posts, n_interests = len(names), len(post_user), len(interest_user)
    del user, status, statuses

    right = np.flatnonzero(on_right[row])
    place = _key(tag[right], time[row[right]], len(times))
    order = np.argsort(place)
    place, right = place[order], right[order]
    right_post, right_interest = post[row[right]], interest[right]
    del right, order, interest

    left = np.flatnonzero(on_left[row])
    left = left[np.argsort(post[row[left]])]
    left_post, left_time = post[row[left]], time[row[left]]
    earliest, latest = np.searchsorted(times, times - seconds), np.searchsorted(times, times + seconds, side="right")
    first = np.searchsorted(place, _key(tag[left], earliest[left_time], len(times)))
    near = np.searchsorted(place, _key(tag[left], latest[left_time], len(times))) - first
    ends = np.cumsum(near)
    del place, left, left_time, row, tag, time, post

    pairs = counts = shared = np.empty(0, np.int64)
    begin = 0
    while begin < len(left_post):
        before = ends[begin] - near[begin]
        stop = min(np.searchsorted(ends, before + step), len(left_post) - 1)
        stop = np.searchsorted(left_post, left_post[stop], side="right")
        size = near[begin:stop]
        a = np.repeat(left_post[begin:stop], size)
        b = np.arange(len(a)) + np.repeat(first[begin:stop] - (ends[begin:stop] - size - before), size)
        joint = post_status[a] != post_status[right_post[b]]
        if one_block:
            joint &= post_user[a] < post_user[right_post[b]]
        a, b = a[joint], b[joint]

        mine, theirs = np.divmod(np.unique(_key(a, right_post[b], n_posts)), n_posts)
        found, joined = np.unique(_key(post_user[mine], post_user[theirs], n_users), return_counts=True)
        pairs, group = np.unique(np.concatenate([pairs, found]), return_inverse=True)
        counts = np.bincount(group, np.concatenate([counts, joined]), len(pairs)).astype(np.int64)
        shared = np.unique(np.concatenate([shared, _key(post_user[a], right_interest[b], n_interests)]))

        cut_off = int(post_user[left_post[stop]]) if stop < len(left_post) else n_users
        done, shared_done = np.searchsorted(pairs, cut_off * n_users), np.searchsorted(shared, cut_off * n_interests)
        who, what = np.divmod(shared[:shared_done], n_interests)
        n_tags = np.unique(_key(who, interest_user[what], n_users), return_counts=True)[1]
        often = counts[:done] >= least_posts
        one, two = np.divmod(pairs[:done][often], n_users)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(one)), names.take(pa.array(two)), pa.array(counts[:done][often]), pa.array(n_tags[often])], ["a", "b", "joint_posts", "shared_tags"])
        pairs, counts, shared = pairs[done:], counts[done:], shared[shared_done:]
        begin = stop
