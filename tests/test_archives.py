"""Published archives and the audit of stored ones, over landing files made up for the test."""

import datetime as dt
import gzip
from hashlib import sha256
from pathlib import Path

from oracle import data_dir
from starling.plans import reports
from starling.streaming import jobs

SCHEMA = "version_id bigint, path string, modified_at timestamp, size_bytes bigint, is_delete_marker boolean, body string"
LISTING = "archive_key string, modified_at timestamp, size_bytes bigint"
DAY = "lamp_switched/2023-03-04"
T0 = dt.datetime(2023, 3, 4, 12, 0)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _version(number, name, minutes, body):
    return (number, f"source/{DAY}/{name}", _at(minutes), len(body or ""), body is None, body)


FILES = [
    _version(1, "05_10_a.csv", 0, "id\n1"),
    _version(2, "05_02_b.csv", 1, "id\n2\n"),
    _version(3, "06_00_c.csv", 2, ""),
    _version(4, "07_00_d.csv", 3, "id\né\n"),
]


def _published(root):
    return {str(p.relative_to(root)): gzip.decompress(p.read_bytes()) for p in Path(root, "target").rglob("*") if p.is_file()}


def test_late_files_change_only_their_hours_in_an_existing_folder(spark, scratch):
    base = data_dir("sf0.001")
    reports.hourly_compaction(spark, base, archive_root=scratch).count()
    stamp = lambda: {p: p.stat().st_mtime_ns for p in Path(scratch, "archives").rglob("part-*.gz")}
    before = stamp()
    late = reports.late_file_merge(spark, base, archive_root=scratch)
    hours = {f"event={r.event}/event_date={r.event_date}/hour={r.hour}" for r in late.collect()}
    after = stamp()
    changed = {str(p.parent.relative_to(Path(scratch, "archives"))) for p in after if before.get(p) != after[p]}
    assert changed <= hours and len(after) == len(before)


def test_compaction_stream_lists_rejects_and_refused_hours(spark, scratch):
    rows = [*FILES, (7, "source/notes.txt", T0, 1, False, "x"), _version(8, "05_02_b.csv", 60, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/in")
    listing = spark.createDataFrame([(f"target/{DAY}/05.csv.gz", _at(30), 1)], LISTING)
    job = jobs.StreamJob(f"{scratch}/job")
    jobs.compaction_stream(jobs.table_stream(spark, f"{scratch}/in", jobs.LANDING_SCHEMA), listing, job)
    assert [r.path for r in spark.read.parquet(job.table("rejects")).collect()] == ["source/notes.txt"]
    assert [str(r.hour).zfill(2) for r in spark.read.parquet(job.table("refused")).collect()] == ["05"]
    assert {r.hour for r in jobs.read_compaction_hours(spark, job, listing).collect()} == {"06", "07"}
