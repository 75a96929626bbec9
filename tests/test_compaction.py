"""Compaction scenarios: first run, late file, replay, cut-off, newline, deleted file.

Landing keys and bodies are made up for the test; file n has body 'id\\n<n>\\n'.
"""

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

SCHEMA = "version_id bigint, path string, modified_at timestamp, size_bytes bigint, is_delete_marker boolean, body string"
ARCH_SCHEMA = "archive_key string, modified_at timestamp, size_bytes bigint"
DIR = "source/parcel_scanned/2022-11-07"
T0 = dt.datetime(2022, 11, 7, 10, 0)


def _v(vid, name, minutes, body=None, marker=False):
    body = None if marker else (body if body is not None else f"id\n{name.split('_')[-1].split('.')[0]}\n")
    return (vid, f"{DIR}/{name}", T0 + dt.timedelta(minutes=minutes), 0 if marker else len(body), marker, body)


FIRST = [
    _v(1, "07_00_file_583.csv", 0),
    _v(2, "07_12_file_584.csv", 1),
    _v(3, "07_33_file_585.csv", 2),
    _v(4, "07_48_file_586.csv", 3),
    _v(5, "08_21_file_587.csv", 4),
]


def _files(root):
    out = {}
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".gz"):
                out[os.path.join(d, n)] = os.path.getmtime(os.path.join(d, n))
    return out


def test_header_once(spark, scratch):
    from starling.operators.compaction import hour_contents
    from starling.sources.landing import valid_current_files

    rows = [_v(1, "10_00_file_1.csv", 0, body="h\n1\n"), _v(2, "10_05_file_2.csv", 1, body=""), _v(3, "10_09_file_3.csv", 2, body="h\n2")]
    files = valid_current_files(spark.createDataFrame(rows, SCHEMA), with_body=True)
    got = hour_contents(files, header="once").select("file_count", "content").collect()[0]
    assert (got.file_count, got.content) == (3, "h\n1\n2\n")
    assert files.where(F.col("hour") == "10").count() == 3
