"""Archives of withdrawn hours are emptied; all files are made up for the test."""

import datetime as dt
import gzip
from pathlib import Path

from starling.plans.empty_hours import empty_withdrawn_hours

DAY = "lamp_switched/2023-03-04"
T0 = dt.datetime(2023, 3, 4, 12, 0)


def _version(number, name, minutes, body, deleted=False):
    return (number, f"source/{DAY}/{name}", T0 + dt.timedelta(minutes=minutes), len(body or ""), deleted, body)


def test_only_hours_without_any_text_are_emptied(spark, scratch):
    versions = [
        _version(1, "05_10_a.csv", 0, "id\n1\n"),
        _version(2, "05_10_a.csv", 40, ""),  # withdrawn after it was archived
        _version(3, "05_20_b.csv", 1, None),
        _version(4, "06_00_c.csv", 2, ""),
        _version(5, "06_01_d.csv", 2, "\n"),  # a blank line is text
        _version(6, "07_00_e.csv", 50, ""),  # no archive yet
        _version(7, "08_00_f.csv", 3, "id\n8\n"),
        _version(8, "08_00_f.csv", 60, None, deleted=True),  # lost a file that is in the archive
        _version(9, "08_01_g.csv", 60, ""),
        _version(10, "09_00_h.csv", 3, None, deleted=True),  # no current file
    ]
    old = {h: gzip.compress(b"id\n" + h.encode()) for h in ("05", "06", "08", "09")}
    objects = spark.createDataFrame(versions, "version_id bigint, path string, modified_at timestamp, size_bytes bigint, is_delete_marker boolean, body string")
    listing = spark.createDataFrame([(f"target/{DAY}/{h}.csv.gz", T0 + dt.timedelta(minutes=30)) for h in old], "archive_key string, modified_at timestamp")
    contents = spark.createDataFrame([(f"target/{DAY}/{h}.csv.gz", bytearray(b)) for h, b in old.items()], "archive_key string, content binary")

    found = {r.hour: (r.file_count, r.replaced_bytes, r.content) for r in empty_withdrawn_hours(objects, listing, contents, scratch).collect()}
    assert found == {"05": (2, len(old["05"]), ""), "07": (1, None, "")}
    published = {p.name: gzip.decompress(p.read_bytes()) for p in Path(scratch, "target").rglob("*") if p.is_file()}
    assert published == {"05.csv.gz": b"", "07.csv.gz": b""}
    later = empty_withdrawn_hours(objects, listing, contents, scratch, since=T0 + dt.timedelta(minutes=45)).collect()
    assert [(r.hour, r.replaced_bytes) for r in later] == [("07", len(gzip.compress(b"")))]
