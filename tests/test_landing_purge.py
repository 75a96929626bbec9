"""Purged landing files against a plain Python version, on whole tables and on files made up for the test."""

import datetime as dt
import gzip
import re
import zlib
from collections import defaultdict

import pytest

from oracle import data_dir
from starling.plans.landing_purge import purge_archived_files
from starling.sources.tables import read_table

VALID = re.compile(r"source/([^/]+/\d{4}-\d{2}-\d{2})/((?:[01]\d|2[0-3]))[^/]*")
COLUMNS = "version_id bigint, path string, modified_at timestamp, size_bytes bigint, is_delete_marker boolean, body string"


def _expected(versions, listing, contents):
    current, hours = {}, defaultdict(list)
    for v in sorted(versions, key=lambda v: (v.modified_at, v.version_id)):
        current[v.path] = v
    for v in current.values():
        if (m := VALID.fullmatch(v.path)) and not v.is_delete_marker:
            hours["target/{}/{}.csv.gz".format(*m.groups())].append(v)
    held, missing = set(), set()
    for archive in listing:
        try:
            text = gzip.decompress(contents[archive.archive_key] or b"broken")
        except (KeyError, OSError, EOFError, zlib.error):
            continue
        files = [v for v in hours[archive.archive_key] if v.modified_at <= archive.modified_at]
        for v in files:
            copies = sum((f.body or "") == (v.body or "") for f in files)
            ok = not v.body or text.count(v.body.encode()) >= copies
            (held if ok else missing).add((v.path, archive.archive_key, v.size_bytes))
    return held, missing


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_whole_tables_equal_plain_python(spark, scratch, tables):
    objects, archives, contents = (read_table(spark, data_dir(tables), n) for n in ("landing_objects", "archive_objects", "archive_contents"))
    held, missing = _expected(objects.collect(), archives.collect(), {r.archive_key: bytes(r.content) for r in contents.collect()})
    assert held and _rows(purge_archived_files(objects, archives, contents, scratch)) == held
    assert _rows(spark.read.parquet(f"{scratch}/not_held")) == missing

    log = objects.select("version_id", "path", "modified_at", "size_bytes", "is_delete_marker", "body").unionByName(spark.read.parquet(f"{scratch}/delete_markers"))
    assert log.count() == log.select("version_id").distinct().count()
    assert purge_archived_files(log, archives, contents, f"{scratch}/again").count() == 0


def test_copies_order_and_unreadable_archives(spark, scratch):
    noon = dt.datetime(2023, 3, 4, 12, 0)
    bodies = {
        "05_a": "id\n1\n", "05_b": "id\n1\n",  # held twice
        "05_c": "id\n2\n", "05_d": "id\n2\n",  # held once, so both stay
        "05_e": "", "05_f": None, "05_g": "id\n0\n",  # archived out of path order
        "06_a": "aa", "06_b": "aa",  # two places that overlap do not count
        "07_a": "id\n3\n", "08_a": "id\n4\n",
    }
    texts = {"05": b"id\n0\nid\n1\nid\n1\nid\n2\n", "06": b"aaa", "08": b"id\n4\n"}
    files = [(i, f"source/lamp/2023-03-04/{name}.csv", noon, i, False, body) for i, (name, body) in enumerate(bodies.items())]
    key = "target/lamp/2023-03-04/{}.csv.gz"
    archives = spark.createDataFrame([(key.format(h), noon - dt.timedelta(seconds=h == "08")) for h in ("05", "06", "07", "08")], "archive_key string, modified_at timestamp")
    stored = [(key.format(h), bytearray(gzip.compress(t))) for h, t in texts.items()] + [(key.format("07"), bytearray(gzip.compress(b"id\n3\n")[:-1]))]
    got = purge_archived_files(spark.createDataFrame(files, COLUMNS), archives, spark.createDataFrame(stored, "archive_key string, content binary"), scratch)
    assert {r.path[-8:-4] for r in got.collect()} == {"05_a", "05_b", "05_e", "05_f", "05_g"}
    assert {r.path[-8:-4] for r in spark.read.parquet(f"{scratch}/not_held").collect()} == {"05_c", "05_d", "06_a", "06_b"}
