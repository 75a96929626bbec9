"""Repeated passages, near-duplicates and boilerplate lines against brute-force versions."""

from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starling.llm import lines, simhash, suffixes


def _cut(texts, length):
    """Remaining bytes of each text after removing strings of ``length`` bytes that start at two places or more."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((bytes(b for b, g in zip(d, gone) if not g), int((np.diff(np.append(0, gone.astype(int))) == 1).sum())))
    return out


def _repeating_texts(prose):
    passage, line = prose(60), prose(45)
    near = [prose(15) for _ in range(12)]
    return [
        *[prose(80) for _ in range(10)],
        *[f"{prose(20)} {passage} {prose(20)}" for _ in range(5)],
        *[f"{prose(3)}{line}{prose(3)}" for _ in range(20)],
        *[" ".join(near[:k] + [f"edit{k}"] + near[k:]) for k in range(12)],
        *["copied " + passage[:150] + near[0]] * 4,
        passage[:199], passage[:200], "x" * 199, "ab" * 500, "é" * 300, "", None, None, line + "\n" + line,
    ]


def test_repeats_match_brute_force(spark, prose):
    texts = _repeating_texts(prose)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("kept", F.lit("other"))
    got = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in suffixes.remove_repeats(docs.repartition(3)).collect()}
    want = _cut(texts, 200)
    assert [i for i, w in enumerate(want) if got[i] != w] == []
    assert len(got) == len(texts)


def test_later_batches_find_earlier_texts(spark, prose):
    texts = _repeating_texts(prose)
    index = suffixes.SuffixIndex(200)
    key = F.xxhash64(F.col("text").cast("binary"))
    for part in (texts[:15], texts[15:30], texts[30:40]):
        index.add(spark.createDataFrame([(t,) for t in part], "text string").select(key.alias("key"), F.col("text").cast("binary").alias("text")))
    assert [weight for weight, _ in index.levels] == [2, 1]
    docs = spark.createDataFrame(list(enumerate(texts[40:], 40)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in suffixes.remove_repeats(docs, index=index).collect()}
    want = _cut(texts, 200)
    assert [i for i in range(40, len(texts)) if got[i] != want[i][0]] == []
    assert [weight for weight, _ in index.levels] == [4]


def test_long_texts_are_cut_into_overlapping_segments(spark, prose, monkeypatch):
    monkeypatch.setattr(suffixes, "SEGMENT", 700)
    passage = prose(120)
    texts = [(prose(300) + passage + prose(200)).encode(), (prose(90) + passage).encode()]
    places = []
    for data, starts, row, offset in suffixes._segments(texts, 200):
        part, _, low, high, _, _ = suffixes.sample_places(data, starts, 200)
        for p, a, b in zip(part, low - starts[part], high - starts[part]):
            places += [(row[p], offset[p] + i) for i in range(a, b + 1)]
    assert sorted(places) == [(r, i) for r, t in enumerate(texts) for i in range(len(t) - 199)]


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.remove_repeats(docs).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert lines.drop_site_boilerplate(docs.withColumn("site", F.lit("a")), "site").count() == 0


def _fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, prose):
    base = [prose(120) for _ in range(25)]
    texts = base + [t + " " + prose(1) for t in base[:15]] + [t.replace("a", "A", 3) for t in base[5:20]] + ["", None, " \t", "one", "One two", "É é"]
    ids = [7 * i % 101 for i in range(len(texts))]
    docs = spark.createDataFrame([*zip(ids, texts), (None, base[0])], "doc_id long, text string")
    prints = [_fingerprint(t) for t in texts]
    up = {i: i for i in ids}

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, a in zip(ids, prints):
        for j, b in zip(ids, prints):
            if (a ^ b).bit_count() <= 4:
                up[max(root(i), root(j))] = min(root(i), root(j))
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.simhash % 2**64, r.component_id) for r in got if r.doc_id is not None} == {
        i: (p, root(i)) for i, p in zip(ids, prints)
    }
    assert [r.component_id for r in got if r.doc_id is None] == [root(ids[0])]


@pytest.mark.parametrize("most", [2_000_000, 2_000])
def test_links_connect_all_close_fingerprints(monkeypatch, most):
    monkeypatch.setattr(simhash, "RANGE_VARIANTS", most)
    rng = np.random.default_rng(1)
    prints = [int(x) for x in rng.integers(0, 2**63, 40)]
    for _ in range(80):
        x = prints[rng.integers(0, len(prints))]
        prints.append(x ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), replace=False)))
    prints = np.unique(np.array(prints, np.uint64))

    def groups(pairs):
        up = {int(p): int(p) for p in prints}
        for _ in range(len(prints)):
            for a, b in pairs:
                up[int(a)] = up[int(b)] = min(up[int(a)], up[int(b)])
        return up

    near = [(a, b) for a in prints for b in prints if int(a ^ b).bit_count() <= 4]
    found = simhash.linked_in_range(prints, np.full(len(prints), 2), 64, 4)
    assert groups([p for part in found for p in zip(*part)]) == groups(near)


def test_boilerplate_is_relative_to_its_site(spark):
    rows = [(i, "big", f"menu\nown {i}\n\nfooter {i % 2} ") for i in range(40)]
    rows += [(100 + i, "small", f"menu\nown {i}") for i in range(5)]
    rows += [(200, None, None), (201, None, ""), (202, "big", "menu"), (202, "big", "menu")]
    docs = spark.createDataFrame(rows, "id long, site string, text string").withColumn("removed_lines", F.lit("x"))
    got = defaultdict(list)
    for r in lines.drop_site_boilerplate(docs, "site", ratio=0.3).collect():
        got[r.id].append((r.text, r.removed_lines))
    assert got[3] == [("own 3\n", 2)]
    assert got[101] == [("own 1", 1)]
    assert got[200] == [(None, 0)] and got[201] == [("", 0)]
    assert got[202] == [("", 1)] * 2


def test_small_sites_lose_their_boilerplate(spark):
    rows = [(i, "three", f"own {i}\nfooter") for i in range(3)] + [(10, "one", "own\nfooter"), (11, "one", "own\nfooter")]
    rows += [(20 + i, "thirty", f"own {i}\nfooter" if i < 3 else f"own {i}\n{'rare' if i < 6 else i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "id long, site string, text string")
    cleaned = lines.drop_site_boilerplate(docs, "site")
    assert "Exchange hashpartitioning" not in cleaned._jdf.queryExecution().toString()  # texts are not shuffled
    got = {r.id: r.text for r in cleaned.collect()}
    assert [got[i] for i in range(3)] == ["own 0", "own 1", "own 2"]
    assert got[10] == got[11] == "own\nfooter"  # copies of a single page
    assert got[20] == "own 0\nfooter" and got[24] == "own 4\nrare"  # on a tenth of the pages, not on more


def test_page_text(spark):
    page = "<html><style>p{}</style><script>var a='<p>';</script><p>One <b>bold</b> word</p><!-- x --><div>Two<br>Three</div></html>"
    row = spark.createDataFrame([(page, "HTTPS://Www.Example.NET:80/a?b")], "h string, u string")
    assert tuple(row.select(lines.html_text(F.col("h")), lines.url_host(F.col("u"))).first()) == ("One bold word\nTwo\nThree", "www.example.net:80")


def test_copies_do_not_multiply_marks(spark, prose):
    shared = prose(60)
    texts = [f"{prose(40)} {shared} {prose(40)}".encode() for _ in range(3)]

    def marks(copies):
        index = suffixes.SuffixIndex(200)
        index.add(spark.createDataFrame([(i, bytearray(t)) for i, t in enumerate(texts)] * copies, "key long, text binary").repartition(4))
        return {r.key: len(r["__marks"]) for r in index.marks().collect()}

    few = marks(2)
    assert len(few) == 3 and marks(60) == few
