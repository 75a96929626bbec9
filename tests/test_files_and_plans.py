"""Round trips through real files, and the physical plans of the daily reports."""

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import data_dir, spark_rows
from starling.operators import activity, handles, replies
from starling.sources.files import landing_files_modified_since, landing_manifest, read_export_csv
from starling.sources.tables import POST_COLUMNS


def test_export_csv_round_trip(spark, scratch):
    posts = spark.read.parquet(f"{data_dir('sf0.001')}/posts.parquet").where(F.col("export_file").rlike(r"\d{4}-\d{2}-\d{2}"))
    days = [r[0] for r in posts.select(F.regexp_extract("export_file", r"(\d{4}-\d{2}-\d{2})", 1)).distinct().collect()]
    for d in sorted(days)[:3]:
        part = posts.where(F.regexp_extract("export_file", r"(\d{4}-\d{2}-\d{2})", 1) == d).select(*POST_COLUMNS)
        (
            part.coalesce(1).write.mode("overwrite")
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(f"{scratch}/csv/{d}")
        )
        (f,) = [n for n in os.listdir(f"{scratch}/csv/{d}") if n.endswith(".csv")]
        os.rename(f"{scratch}/csv/{d}/{f}", f"{scratch}/csv/{d} chatter.CSV")
    got = read_export_csv(spark, f"{scratch}/csv/*.CSV")
    want = posts.where(F.regexp_extract("export_file", r"(\d{4}-\d{2}-\d{2})", 1).isin(sorted(days)[:3]))
    def strip(df):
        return df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in POST_COLUMNS])

    assert spark_rows(strip(got)) == spark_rows(strip(want))
    assert {r.tweet_date for r in got.select("tweet_date").distinct().collect()} == set(sorted(days)[:3])


def test_landing_manifest_reads_no_bodies(spark, scratch):
    root = f"{scratch}/landing"
    stamp = dt.datetime(2023, 4, 17, 12, tzinfo=dt.timezone.utc).timestamp()
    for i, name in enumerate(["11_40_lamps.csv", "12_05_doors.csv", "notes.csv"]):
        p = f"{root}/source/ev/2023-04-17/{name}"
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w") as fh:
            fh.write("id\n1\n")
        os.utime(p, (stamp + 60 * i, stamp + 60 * i))
    m = {r.path: r for r in landing_manifest(spark, root).collect()}
    assert m["source/ev/2023-04-17/11_40_lamps.csv"].hour == "11"
    assert m["source/ev/2023-04-17/notes.csv"].reason == "hour"
    since = dt.datetime(2023, 4, 17, 12, 1)
    assert [r.path for r in landing_files_modified_since(spark, root, since).collect()] == ["source/ev/2023-04-17/12_05_doors.csv"]
    plan = landing_manifest(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_reports_plans(spark):
    posts = spark.read.parquet(f"{data_dir('sf0.001')}/posts.parquet")
    for df in (activity.daily_user_activity(posts), replies.quote_reply_latency(posts), handles.screen_name_changes(posts)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    latency = _plan(replies.quote_reply_latency(posts))
    assert "PushedFilters: [IsNotNull(is_quote), IsNotNull(reply_to_status_id), EqualTo(is_quote,TRUE)]" in latency
    # Only the columns a report needs are read from the scan.
    assert "text" not in latency.split("ReadSchema: ")[1].split("\n")[0]
