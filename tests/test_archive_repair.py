"""Repaired archives against a plain Python version, on whole tables and on files made up for the test."""

import datetime as dt
import gzip
import re
import zlib
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pytest

from oracle import data_dir
from starling.plans.archive_append import append_new_files
from starling.plans.archive_repair import repair_archives
from starling.sources.tables import read_table

VALID = re.compile(r"source/([^/]+/\d{4}-\d{2}-\d{2})/((?:[01]\d|2[0-3]))[^/]*")
KEY = re.compile(r"target/([^/]+/\d{4}-\d{2}-\d{2})/((?:[01]\d|2[0-3]))\.csv\.gz")


def _text(data):
    try:
        return gzip.decompress(data) if data else None
    except (OSError, EOFError, zlib.error):
        return None


def _expected(versions, listing, contents):
    by_hour = defaultdict(lambda: defaultdict(list))
    for v in versions:
        if m := VALID.fullmatch(v.path):
            by_hour[m.groups()][v.path].append(v)
    out = {}
    for a in listing:
        m = KEY.fullmatch(a.archive_key)
        if not m:
            continue
        old, added, missing = _text(contents.get(a.archive_key)), [], 0
        for path, found in sorted(by_hour[m.groups()].items(), key=lambda p: p[0].encode()):
            found.sort(key=lambda v: (v.modified_at, v.version_id))
            then = [v for v in found if v.modified_at <= a.modified_at]
            lost = bool(then and then[-1].body) and (old is None or then[-1].body.encode() not in old)
            missing += lost
            late = found[-1].modified_at > a.modified_at and not found[-1].is_delete_marker
            version = found[-1] if late else then[-1] if lost else None
            if version is not None and version.body:
                added.append(version)
        if missing:
            pieces = [old or b"", *(v.body.encode() for v in added)]
            text = b"".join(p if p.endswith(b"\n") or not p else p + b"\n" for p in pieces)
            out[a.archive_key] = (old is not None, [v.path for v in added], len(text), sha256(text).hexdigest())
    return out


def _published(root):
    return {str(p.relative_to(root)): gzip.decompress(p.read_bytes()) for p in Path(root, "target").rglob("*") if p.is_file()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_tables_equal_plain_python(spark, scratch, tables):
    names = ["landing_objects", "archive_objects", "archive_contents"]
    objects, archives, contents = (read_table(spark, data_dir(tables), n) for n in names)
    held = {r.archive_key: bytes(r.content) for r in contents.collect() if r.content is not None}
    want = _expected(objects.collect(), archives.collect(), held)
    got = {r.archive_key: tuple(r)[1:] for r in repair_archives(objects, archives, contents, scratch).collect()}
    assert want and got == want
    assert {k: sha256(v).hexdigest() for k, v in _published(scratch).items()} == {k: v[3] for k, v in want.items()}


DAY = "lamp_switched/2023-03-04"
T0 = dt.datetime(2023, 3, 4, 12, 0)


def _version(number, name, minutes, body):
    return (number, f"source/{DAY}/{name}", T0 + dt.timedelta(minutes=minutes), len(body or ""), body is None, body)


def test_nothing_is_added_twice_and_old_bytes_are_kept(spark, scratch):
    key = "target/" + DAY + "/{}.csv.gz"
    versions = [
        _version(1, "05_10_a.csv", 0, "id\na"),
        _version(2, "05_20_b.csv", 1, "id\nb\n"),
        _version(3, "05_20_b.csv", 50, None),  # deleted since
        _version(4, "05_30_c.csv", 2, "id\nc\n"),
        _version(5, "05_30_c.csv", 60, "id\nc2\n"),  # written anew since
        _version(6, "06_00_d.csv", 3, "id\nd\n"),
        _version(7, "07_00_e.csv", 3, "id\ne\n"),
        _version(8, "07_00_e.csv", 70, ""),  # emptied since
    ]
    old = {"05": gzip.compress(b"id\na"), "06": b"broken", "07": b"", "08": b"broken too"}
    objects = spark.createDataFrame(versions, "version_id bigint, path string, modified_at timestamp, size_bytes bigint, is_delete_marker boolean, body string")
    listing = spark.createDataFrame([(key.format(h), T0 + dt.timedelta(minutes=30)) for h in old], "archive_key string, modified_at timestamp")
    contents = spark.createDataFrame([(key.format(h), bytearray(b)) for h, b in old.items()], "archive_key string, content binary")

    assert repair_archives(objects, listing, contents, scratch).count() == 3
    want = {key.format("05"): b"id\na\nid\nb\nid\nc2\n", key.format("06"): b"id\nd\n", key.format("07"): b""}
    assert _published(scratch) == want
    replaced = {r.archive_key: bytes(r.content) for r in spark.read.parquet(f"{scratch}/replaced").collect()}
    assert replaced == {key.format("06"): b"broken", key.format("07"): b""}
    assert [r.archive_key for r in spark.read.parquet(f"{scratch}/unrepairable").collect()] == [key.format("08")]

    assert repair_archives(objects, listing, contents, scratch).count() == 0
    changed = append_new_files(objects, listing, contents, scratch).collect()  # finds only the file that is empty now
    assert [(r.hour, r.new_files) for r in changed] == [("07", 1)] and _published(scratch) == want
