"""Quality, toxicity, URL rules and vector search: exact parts by brute force, learnt parts by held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F

from starling.llm import neighbours, quality, toxicity, urls


def _traits(text):
    words = (text or "").replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r")]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
    }


def test_quality(spark, prose):
    good = [prose(80).capitalize() + "." for _ in range(60)]
    junk = [prose(50).replace(" ", "### ") for _ in range(6)] + [prose(50).replace(" ", "!! ").upper() for _ in range(6)]
    odd = [None, "", " \n\t", "a b c", "a b c d e " * 3, "é ü\n" * 9, "x y z v w u " + "x y z v w " + "q " * 7, prose(30) + "\u00a0\x0b" + prose(3)]
    texts = good + junk + odd
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("quality", F.lit("other"))
    got = {r.doc_id: r for r in quality.judge_quality(docs, ["doc_id"]).collect()}
    for i, text in enumerate(texts[:-1]):
        want, traits = _traits(text), got[i].traits.asDict()
        assert {k: traits[k] for k in want} == want, text
        failed = want["n_words"] < 10 or 100 * want["n_repeat_words"] > 20 * want["n_words"]
        assert got[i].base_failed == failed and not (failed and got[i].kept)
    assert all(got[i].kept for i in range(60))
    assert not any(got[i].kept for i in range(60, 72))
    assert quality.judge_quality(docs.limit(0), ["doc_id"]).count() == 0


def _all_segments(scores):
    """Maximal segments by their definition: split at the best one, again and again."""
    def inside(a, b):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return inside(a, i) + [(i, j)] + inside(j, b)

    return inside(0, len(scores))


def test_maximal_segments():
    rng = random.Random(1)
    for _ in range(200):
        scores = np.array([rng.uniform(-4, 3) for _ in range(rng.randint(0, 14))])
        found = toxicity.maximal_segments(scores)
        assert sorted((a, b) for a, b, _ in found) == _all_segments(scores.tolist())
        assert all(abs(scores[a:b].sum() - s) < 1e-9 for a, b, s in found)
    # A high start keeps all later segments open; the scan still takes linear time.
    mixed = np.append(np.full(1000, 1000.0), np.tile([-3.0, 2.0], 300_000))
    assert len(toxicity.maximal_segments(mixed)) == 300_001


def test_toxicity_on_held_out_texts(spark, prose):
    rng, insults = random.Random(5), ["nasty", "rotten", "vile", "awful"]  # made up for this test
    rows = []
    for i in range(600):
        words, toxic = prose(rng.randint(5, 200)).split(), i % 5 == 0
        if toxic:
            at = rng.randrange(len(words))
            words[at:at] = rng.sample(insults, 3)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([*rows, (600, None, 0), (601, "", None)], "doc_id long, text string, toxic int")
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic").where(~held))
    scored = toxicity.score_toxicity(docs, ["doc_id", "toxic"], model)
    got = scored.where(held & (F.col("doc_id") < 600)).collect()
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in got]) > 0.95
    empty = scored.where("doc_id >= 600").collect()
    assert len(empty) == 2 and all(r.passages == [] and 0 <= r.score < 0.5 for r in empty)
    blank = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic").limit(0))
    assert toxicity.score_toxicity(docs, ["doc_id"], blank).count() == 602


def test_a_toxic_passage_is_found_again(prose):
    counts = np.zeros((2, toxicity.BINS), np.float32)
    insults = [b"nasty", b"rotten", b"vile", b"awful"]  # made up for this test
    counts[0, np.unique(toxicity.word_bins(insults))] = 50
    plain = prose(3000).encode().split()
    counts[1, np.setdiff1d(toxicity.word_bins(plain), toxicity.word_bins(insults))] = 50
    model = toxicity.ToxicityModel(*counts, share=0.2, prior=4.0, drift=0.5)
    text = b" ".join(plain[:500] + insults + plain[500:900] + insults + plain[900:])
    (scores,) = model.word_scores([text])
    found = toxicity.maximal_segments(scores)
    assert [(a, b) for a, b, _ in found] == [(500, 504), (904, 908)]
    assert abs(found[0][2] - found[1][2]) < 1e-9


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    given = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"), "http://A.Example.NET/en/Y?q#f": ("a.example.net", "/en/Y", "example.net/en/", "allow"),
        "http://example.net?x": ("example.net", "", None, "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x.example.com/de/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "s://example.com/de/1#://b.net/": ("example.com", "/de/1", "example.com/de/", "block"),
    }
    pages = spark.createDataFrame([(u,) for u in given], "url string").withColumn("tokens", F.lit(1))
    got = {r.url: tuple(r)[1:] for r in urls.judge_urls(pages, ["url"], rules).collect()}
    assert {u: g[:3] for u, g in got.items()} == {u: w[:3] for u, w in given.items()}
    assert {u: got[u][3] for u, w in given.items() if w[2]} == {u: w[3] for u, w in given.items() if w[2]}
    assert urls.judge_urls(pages.limit(0), ["url"], rules).count() == 0


def test_mined_url_rules(spark):
    rows = [(["host:bets", f"host:{i}"], True) for i in range(30)] + [(["host:news", f"host:{i}"], False) for i in range(30)]
    rows += [(["host:free", "path:win"], True)] * 9 + [(["host:free"], False)] * 9 + [(["path:win"], False)] * 9 + [(None, None), ([], True)]
    labelled = spark.createDataFrame(rows, "tokens array<string>, blocked boolean")
    mined = urls.mine_block_rules(labelled, support=0.05)
    assert mined == [("host:bets",), ("host:free", "path:win")]
    cases = [["host:bets"], ["host:free", "path:win", "x"], ["host:free"], [], ["path:win", "host:news"]]
    got = spark.createDataFrame([(c,) for c in cases], "t array<string>").select(urls.matches_rule(F.col("t"), mined)).collect()
    assert [r[0] for r in got] == [True, True, False, False, False]


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 900)] + 0.4 * rng.normal(size=(900, 16))).astype(np.float32)
    vectors[100:400] = vectors[7]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0, 2.0]), (None, [1.0] * 16), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), shard_rows=250).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    exact, hits = vectors.astype(float), 0
    for q in range(0, 900, 10):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        want = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        assert len(got[q]) == 10 and all(abs(far[i] - d) < 1e-12 for d, i in got[q]) and got[q] == sorted(got[q])
        hits += len({i for _, i in got[q]} & {i for _, i in want})
    assert hits / 900 >= 0.95
    assert set(got) == set(range(0, 900, 10))
