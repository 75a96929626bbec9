"""Ranked search, importance resampling and personal data against plain versions of the same rules."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import personal_data, resampling, search


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _ranking(docs, query, most):
    """All documents scored one by one."""
    counts = [(key, Counter(_words(text))) for key, text in docs]
    used = sum(bool(c) for _, c in counts)
    terms, df = sum(c.total() for _, c in counts), Counter(w for _, c in counts for w in c)
    found = []
    for key, c in counts:
        m = 50 + 50 * c.total() * used // max(terms, 1)
        score = sum(math.floor(1000 * math.log((2 * used + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(_words(query)) if w in c)
        found.append((-score, key is not None, key))
    return [(i, key, -s) for i, (s, _, key) in enumerate(sorted(x for x in found if x[0] < 0)[:most], 1)]


def test_packed_numbers():
    rng = random.Random(4)
    values = np.array([rng.getrandbits(rng.randint(0, 40)) for _ in range(3000)] + [0, 127, 128, 2**14 - 1, 2**14])
    data, ends = search.pack_numbers(values)
    assert (search.unpack_numbers(data) == values).all() and ends[-1] == len(data)
    assert len(search.unpack_numbers(np.zeros(0, np.uint8))) == 0


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(11)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 900}" for _ in range(4000)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 5, 40, 300]))) for _ in range(900)]
    texts += [texts[0]] * 200 + [None, "", "?! --", "É été É", "W5 w5,W5", "w5 " * 5000]  # copies tie
    docs = [(i if i != 3 else None, t) for i, t in enumerate(texts)]
    queries = [(0, texts[0]), (1, " ".join(rng.choices(vocabulary, k=30))), (2, "W5 É"), (3, None), (4, "unheard of"), (5, "w1 w2 w3"), (None, "w7"), (5, "w4")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("other")).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("rank", F.lit(0))
    index = search.build_index(table, shard_bytes=30_000).persist()
    assert index.select("shard").distinct().count() > 3
    got = sorted((r.item_id is None, r.item_id, r["rank"], r.doc_id is not None, r.doc_id, r.score) for r in search.search_index(index, asked, most=20).collect())
    want = sorted((item is None, item, rank, key is not None, key, score) for item, text in queries for rank, key, score in _ranking(docs, text, 20))
    assert [tuple(map(str, x)) for x in got] == [tuple(map(str, x)) for x in want]
    assert search.search_documents(table.limit(0), asked).count() == 0
    assert search.search_index(index, asked.limit(0)).count() == 0
    index.unpersist()


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_computation(spark, prose, longest):
    texts = [prose(n) for n in (5, 19, 20, 60, 300) for _ in range(30)] + [None, "", "É a É", "A-b 7"]
    target = [prose(40) for _ in range(5)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rank", F.lit("other"))
    got = {tuple(r) for r in resampling.resample_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=500).collect()}

    def buckets(text):
        w = _words(text)
        return [crc32(" ".join(w[i : i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]

    corpus, wanted = Counter(b for t in texts for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    size, target_size = corpus.total(), wanted.total()
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 500) / ((corpus[b] + 1) * (target_size + 500)))) for b in range(500)]
    rows = []
    for i, text in enumerate(texts):
        found = buckets(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    order = sorted((-score, i) for i, _, _, score in rows if len(_words(texts[i])) >= 20)
    ranks = {i: rank for rank, (_, i) in enumerate(order[: len(order) // 10], 1)}
    assert got == {(*r, ranks.get(r[0])) for r in rows}


def test_resampling_prefers_the_target_and_takes_odd_tables(spark):
    texts = [("alpha beta gamma " if i % 4 == 0 else "delta epsilon zeta ") * 10 for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = spark.createDataFrame([("gamma beta alpha " * 50,)], "text string")
    drawn = resampling.resample_documents(docs, target).where("rank IS NOT NULL").collect()
    assert len(drawn) == 40 and sum(r.doc_id % 4 == 0 for r in drawn) > 30
    assert resampling.resample_documents(docs.limit(0), target).count() == 0
    assert resampling.resample_documents(docs, target.limit(0)).where("rank IS NOT NULL").count() == 40
    same = resampling.resample_documents(docs.withColumn("doc_id", F.lit(None).cast("long")), target)
    assert sorted(r["rank"] for r in same.where("rank IS NOT NULL").collect()) == list(range(1, 41))


def _plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        number = re.sub("[^0-9]", "", m[0])
        if 16 <= len(number) <= 19 and personal_data.passes_luhn(number):
            found.append(("card", *m.span()))
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return found + [("phone", *m.span()) for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_equal_plain_search():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices("a1@.- +(é", [3, 6, 1, 3, 1, 1, 1, 1, 1], k=rng.randint(0, 45)))
        assert personal_data.pattern_spans(text) == _plain_spans(text), text
    for long in ("a" * 300_000, "1" * 300_000, "a@" * 100_000, "1.2." * 100_000, "+1" * 100_000):
        assert isinstance(personal_data.pattern_spans(long), list)  # in linear time


def test_field_finds_unseen_numbers(spark, prose):
    # All numbers and addresses are made up for the test.
    ordinary = [f"{prose(8)} {n} {prose(5)}" for n in ("17", "1998", "3.5", "4417123456789112", "12:40", "2021-04-05")]
    held_out = ["Please ring <phone>(555) 014-7743</phone> soon", "Or try <phone>555-014-2291</phone>, thanks", "ask <email>zoe@localhost</email> about it",
                "É paid with <card>4000 0012 3456 7899</card> 88 now", *ordinary]
    corpus = [*ordinary, f"{prose(4)} jo@mail.example.org {prose(3)}", "call +1 (555) 010-3344 now", None, "", prose(3000)]
    docs = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    tagger = personal_data.fit_tagger(docs)
    lines = [personal_data.marked_spans(x) for x in held_out]
    assert tagger.spans([text for text, _ in lines]) == [spans for _, spans in lines]
    odd = spark.createDataFrame([(1, lines[0][0] + " +44 20 7946 0000"), (1, None), (None, ""), (2, "\0 a@b.c\0")], "doc_id long, text string").withColumn("base", F.lit(0))
    got = personal_data.find_personal_data(odd, ["doc_id"], tagger).collect()
    assert [(r.doc_id, [tuple(s) for s in r.base], [tuple(s) for s in r.added]) for r in got][1:] == [(1, [], []), (None, [], []), (2, [("email", 2, 7)], [])]
    assert [s.kind for s in got[0].base] == ["phone"] and tuple(got[0].added[0]) == ("phone", 12, 26)
    assert personal_data.fit_tagger(docs.limit(0), marked=[]).spans(["call 555-010-3344"]) == [[]]
