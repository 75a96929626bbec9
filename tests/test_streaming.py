"""Streams stopped and restarted between arrival waves end where the batch jobs do.

The posts table is split into three files by export file name, in a made-up
arrival order that puts later days first, so rows arrive out of time order.
"""

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, spark_rows
from starling.operators import activity, handles, replies
from starling.streaming import jobs


@pytest.fixture(scope="module")
def waves(spark):
    posts = spark.read.parquet(f"{data_dir('sf0.01')}/posts.parquet")
    names = sorted(r[0] for r in posts.select("export_file").distinct().collect())
    third = len(names) // 3
    groups = [names[2 * third:], names[:third], names[third:2 * third]]
    return posts, [posts.where(F.col("export_file").isin(g)) for g in groups]


def _feed(spark, waves, scratch, start, read):
    land = f"{scratch}/landing"
    job = jobs.StreamJob(f"{scratch}/job")
    for i, w in enumerate(waves):
        w.write.mode("overwrite").parquet(f"{land}/wave={i}")
        stream = jobs.table_stream(spark, f"{land}/wave=*", jobs.POSTS_SCHEMA)
        start(stream, job)
        if i == 0:
            start(jobs.table_stream(spark, f"{land}/wave=*", jobs.POSTS_SCHEMA), job)
    return read(spark, job)


def test_counts_survive_restarts(spark, waves, scratch):
    posts, parts = waves
    got = _feed(spark, parts, scratch, jobs.posts_per_user_day_stream, jobs.read_posts_per_user_day)
    assert spark_rows(got) == spark_rows(activity.posts_per_user_day(posts))


def test_handle_changes_with_late_rows(spark, waves, scratch):
    posts, parts = waves
    got = _feed(spark, parts, scratch, jobs.screen_name_changes_stream, jobs.read_screen_name_changes)
    assert spark_rows(got) == spark_rows(handles.screen_name_changes(posts))


def test_quote_reply_latency_parents_in_any_order(spark, waves, scratch):
    posts, parts = waves
    got = _feed(spark, parts, scratch, jobs.quote_reply_latency_stream, jobs.read_quote_reply_latency)
    assert spark_rows(got) == spark_rows(replies.quote_reply_latency(posts))


def test_compaction_stream_in_waves_equals_batch(spark, scratch):
    from starling.operators.compaction import hourly_compaction

    base = data_dir("sf0.001")
    objects = spark.read.parquet(f"{base}/landing_objects.parquet")
    archives = spark.read.parquet(f"{base}/archive_objects.parquet")
    cuts = objects.selectExpr("percentile_approx(modified_at, array(0.3, 0.7))").first()[0]
    waves = [
        objects.where(F.col("modified_at") < cuts[0]),
        objects.where((F.col("modified_at") >= cuts[0]) & (F.col("modified_at") < cuts[1])),
        objects.where(F.col("modified_at") >= cuts[1]),
    ]
    land = f"{scratch}/landing"
    job = jobs.StreamJob(f"{scratch}/job")
    for i, w in enumerate(waves):
        w.write.mode("overwrite").parquet(f"{land}/wave={i}")
        stream = jobs.table_stream(spark, f"{land}/wave=*", jobs.LANDING_SCHEMA)
        jobs.compaction_stream(stream, archives, job)
    got = jobs.read_compaction_hours(spark, job, archives)
    assert spark_rows(got) == spark_rows(hourly_compaction(objects, archives))


def test_ledger_once_across_restarts(spark, scratch):
    base = data_dir("sf0.001")
    objects = spark.read.parquet(f"{base}/landing_objects.parquet")
    land = f"{scratch}/landing"
    job = jobs.StreamJob(f"{scratch}/job")
    objects.write.mode("overwrite").parquet(f"{land}/wave=0")
    for _ in range(2):
        jobs.landing_ledger_stream(jobs.table_stream(spark, f"{land}/wave=*", jobs.LANDING_SCHEMA), job)
    ledger = jobs.read_ledger(spark, job)
    assert ledger.count() == ledger.select("version_id").distinct().count()
