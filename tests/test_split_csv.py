"""Multi-line CSV files read in small blocks equal a plain reader's rows; all files are made up for the test."""

import random
from pathlib import Path

from starling.sources.split_csv import read_split_csv


def test_blocks_give_the_rows_of_a_plain_reader(spark, scratch):
    rng, columns, want = random.Random(6), ["id", "text", "more"], []
    parts = ["a", "é", ",", '"', "\n", "\r\n", " ", "word", "\n\n", '"\n"', ""]
    for name, end, mark in (("one.csv", "\n", ""), ("two, 2.CSV", "\r\n", "\ufeff"), ("sub/three.csv", "\n", "")):
        order = rng.sample(columns[:2], 2)
        lines = [",".join(order)]
        for i in range(3000):
            text = None if rng.random() < 0.1 else "".join(rng.choices(parts, k=rng.choice([0, 1, 3, 40])))
            row = {"id": f"{name} {i}", "text": text}
            want.append((row["id"], text, None, name))
            lines.append(",".join("" if row[c] is None else '"' + row[c].replace('"', '""') + '"' for c in order))
        path = Path(scratch, "in", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((mark + end.join(lines) + rng.choice(["", end])).encode())
    Path(scratch, "in", "header only.csv").write_text("id,text")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")  # many blocks, some inside one field
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        rows = read_split_csv(spark, f"{scratch}/in", columns).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    got = [(r.id, r.text, r.more, next(n for n in ("one.csv", "two", "three") if n in r.file)) for r in rows]
    assert sorted(got, key=str) == sorted([(*w[:3], {"two, 2.CSV": "two", "sub/three.csv": "three"}.get(w[3], w[3])) for w in want], key=str)


def test_records_of_a_file_are_not_gathered_to_meet_its_header(spark, scratch):
    Path(scratch, "one.csv").write_text('id\n"1"\n"2"\n')
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")  # as if the files were large
        rows = read_split_csv(spark, scratch, ["id"])
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in rows.collect()) == ["1", "2"]
    finally:
        spark.conf.set(limit, before)
