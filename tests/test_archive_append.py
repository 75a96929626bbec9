"""Late files added to archives that hold lines of files long gone; all files are made up for the test."""

import datetime as dt
import gzip
from pathlib import Path

from starling.plans import archive_append

OBJECTS = "version_id bigint, path string, modified_at timestamp, size_bytes bigint, is_delete_marker boolean, body string"
DAY = "lamp_switched/2023-03-04"
T0 = dt.datetime(2023, 3, 4, 12, 0)


def _version(number, name, minutes, body):
    return (number, f"source/{DAY}/{name}", T0 + dt.timedelta(minutes=minutes), len(body or ""), body is None, body)


def _key(hour):
    return f"target/{DAY}/{hour}.csv.gz"


def _published(root):
    return {p.name[:2]: gzip.decompress(p.read_bytes()).decode() for p in Path(root, "target").rglob("*") if p.is_file()}


def _tables(spark, versions, stored):
    listing = [(_key(h), T0 + dt.timedelta(minutes=30), 1) for h in stored]
    contents = [(_key(h), bytearray(data)) for h, data in stored.items() if data is not None]
    return (
        spark.createDataFrame(versions, OBJECTS),
        spark.createDataFrame(listing, "archive_key string, modified_at timestamp, size_bytes bigint"),
        spark.createDataFrame(contents, "archive_key string, content binary"),
    )


STORED = {"05": gzip.compress(b"id\nlost file\n") + gzip.compress("é".encode()), "06": gzip.compress(b"id\n6\n"), "07": b"not gzip", "08": None}
FIRST = [
    _version(1, "05_10_a.csv", 0, "id\nolder\n"),
    _version(2, "05_30_c.csv", 40, "id\nc"),
    _version(3, "05_20_b.csv", 41, "id\nb\n"),
    _version(4, "06_00_d.csv", 3, "id\n6\n"),
    _version(5, "07_00_e.csv", 50, "id\n7\n"),
    _version(6, "08_00_f.csv", 50, "id\n8\n"),
    _version(7, "09_00_g.csv", 0, None),
    _version(8, "10_00_h.csv", 0, ""),
    _version(9, "11_00_i.csv", 0, "id\n11"),
]


def test_late_files_follow_what_the_archive_holds(spark, scratch):
    rows = {r.hour: tuple(r)[3:] for r in archive_append.append_new_files(*_tables(spark, FIRST, STORED), scratch).collect()}
    five = "id\nlost file\né\nid\nb\nid\nc\n"
    assert rows == {"05": (2, 15, five), "10": (1, 0, ""), "11": (1, 0, "id\n11\n")}
    assert _published(scratch) == {"05": five, "10": "", "11": "id\n11\n"}
    assert {r.archive_key for r in spark.read.parquet(f"{scratch}/unreadable").collect()} == {_key("07"), _key("08")}
    # Nothing is added twice, and later files follow what earlier runs added, also where no archive was listed.
    assert archive_append.append_new_files(*_tables(spark, FIRST, STORED), scratch).count() == 0
    later = [*FIRST, _version(10, "05_20_b.csv", 90, "id\nb2\n"), _version(11, "11_05_j.csv", 90, "more")]
    rows = {r.hour: tuple(r)[3:] for r in archive_append.append_new_files(*_tables(spark, later, STORED), scratch).collect()}
    assert rows == {"05": (1, len(five.encode()), five + "id\nb2\n"), "11": (1, 6, "id\n11\nmore\n")}
    assert _published(scratch) == {"05": five + "id\nb2\n", "10": "", "11": "id\n11\nmore\n"}
