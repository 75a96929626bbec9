"""Accounts that post the same hashtags together; all posts are made up for the test."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from starling.operators.coordination import _joint_pairs, coordinated_accounts


def test_pairs_need_two_joint_posts_within_a_minute(spark):
    posts = [
        ("ada", "1", "2022-11-20T10:00:59Z", "#x #y"), ("ada", "1", "2022-11-20T10:00:59Z", "#x #y"),  # exported twice
        ("bob", "2", "2022-11-20 10:01:59", "#y and #x"),  # 60 seconds later
        ("ada", "3", "2022-11-20T11:00:00Z", "#z"),
        ("bob", "4", "2022-11-20T10:59:00Z", "#z"),
        ("cy", "5", "2022-11-20T11:01:01Z", "#z"),  # 61 seconds late
        ("dee", "6", "2022-11-20T12:00:00Z", "#v"), ("eve", "7", "2022-11-20T12:00:30Z", "#v"), ("eve", "8", "2022-11-20T11:59:30Z", "#v"),
        ("dee", "6", "yesterday", "#z"), (None, "9", "2022-11-20T12:00:00Z", "#v"), ("fay", "7", "2022-11-20T12:00:00Z", None),
        ("Gus", "10", "2022-11-20T13:00:00Z", "#w"), ("Gus", "11", "2022-11-20T13:00:10Z", "#w"),
        ("ada", "12", "2022-11-20T13:00:20Z", "#w"), ("ada", "10", "2022-11-20T13:00:20Z", "#W"),
    ]
    df = spark.createDataFrame(posts, "user_id string, status_id string, created_at string, text string")
    assert {tuple(r) for r in coordinated_accounts(df).collect()} == {("ada", "bob", 2, 3), ("dee", "eve", 2, 1), ("Gus", "ada", 2, 1)}


def test_pairs_of_posts_are_not_shuffled(spark):
    df = spark.createDataFrame([("ada", "1", "2022-11-20T10:00:59Z", "#x")], "user_id string, status_id string, created_at string, text string")
    plan = coordinated_accounts(df)._jdf.queryExecution().executedPlan().toString()
    above, pairing, below = plan.partition("MapInArrow")
    assert pairing and "Exchange" not in above and "Exchange" in below and "Join" not in plan


@pytest.mark.parametrize("one_block", [True, False])
@pytest.mark.parametrize("step", [1, 40, 1 << 20])
def test_steps_count_each_pair_of_users_once(one_block, step):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        user = rng.choice(["busy", *"abcdefgh"]) if rng.random() < 0.7 else "busy"
        left = one_block or user in ("busy", "a", "b", "c")
        rows.append({"user_id": user, "status_id": str(rng.randrange(300)), "at": rng.randrange(4000), "tags": " ".join(rng.sample(["#p", "#q", "#r"], rng.randint(1, 3))), "left": left, "right": one_block or not left})

    joint, shared = defaultdict(set), defaultdict(set)
    for x in rows:
        for y in rows:
            tags = set(x["tags"].split()) & set(y["tags"].split())
            if x["left"] and y["right"] and x["user_id"] != y["user_id"] and x["status_id"] != y["status_id"] and abs(x["at"] - y["at"]) <= 60 and tags:
                users = (x["user_id"], y["user_id"])
                if not one_block or users[0] < users[1]:
                    joint[users].add((x["status_id"], y["status_id"]))
                    shared[users] |= tags
    expected = sorted((*sorted(users), len(posts), len(shared[users])) for users, posts in joint.items() if len(posts) >= 2)

    batches = pa.Table.from_pylist(rows).to_batches(max_chunksize=90)
    found = [tuple(r.values()) for b in _joint_pairs(batches, 60, 2, step) for r in b.to_pylist()]
    assert len(expected) > 10 and sorted((*sorted(r[:2]), *r[2:]) for r in found) == expected
