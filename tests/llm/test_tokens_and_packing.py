"""Encoding, packing and separator search against a public tokenizer and plain loops."""

import bisect
import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from starling.llm import packing, separators, tokens

ODD = [
    "", None, " ", "  ", " a", "a ", "a  b", "a \n b", "\n\n x\n", "don't 've", "é  ü　x", "x\x1cy \x00z", "½ a½ ²",
    "日本語 テキスト" * 9, "<|endoftext|>", "a b  c", "aaaa" * 200, "=-" * 500, "ab" * 900, "x" * 70 + " y", "\U0001f600 \u200d!",
]


@pytest.fixture(scope="module")
def coder():
    return packing._encoder(tokens.tokenizer_file("byte_bpe_50k.tiktoken"))


def test_encoding_matches_the_tokenizer(spark, coder, prose):
    texts = ODD + [prose(200) for _ in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    encoded = tokens.encode_documents(docs, ["doc_id"])
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert [ids[i] for i in range(len(texts))] == [coder.encode_ordinary(t or "") for t in texts]
    back = {r.doc_id: bytes(r.data).decode() for r in tokens.decode_documents(encoded, ["doc_id"]).collect()}
    assert [back[i] for i in range(len(texts))] == [t or "" for t in texts]
    for r in tokens.coding_digests(docs, ["doc_id"]).collect():
        text, want = texts[r.doc_id] or "", ids[r.doc_id]
        assert r.n_tokens == len(want)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, want)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_pieces_fill_sequences_without_gaps(spark, coder, prose):
    texts = ODD + [prose(n) for n in (700, 1500, 3000, 40, 41, 42)] + ["same words again"] * 30
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string")
    rows = packing.pack_documents(docs.repartition(3), capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = coder.encode_ordinary(text or "") + [0]
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 256)))
        assert all(r.length == 256 for r in pieces[1:])
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
        assert sum(r.length for r in pieces) == len(ids)
    for pieces in by_sequence.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def _one_by_one(counts, capacity):
    """Sequences that best-fit opens when it places the items singly, longest first."""
    gaps, opened = [], 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect.bisect_left(gaps, length)
            opened += at == len(gaps)
            bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return opened


def test_moves_place_every_item_once():
    rng = random.Random(2)
    counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, 2049), 600)}
    moves = packing.best_fit_moves(counts, 2048)
    used = {}
    for length, start, end, first, offset in moves:
        for i in range(end - start):
            used.setdefault(first + i, []).append((offset, length))
    assert {n: sum(e - s for m, s, e, _, _ in moves if m == n) for n in counts} == counts
    for places in used.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 2048
    assert len(used) == _one_by_one(counts, 2048)
    assert packing.best_fit_moves({}, 2048) == []


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0
    assert tokens.coding_digests(docs, ["doc_id"]).count() == 0


def test_separators_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(separators, "CHUNK", 3)
    rng = np.random.default_rng(4)
    rows, want = [], set()
    for file, size in [("a", 900), ("b", 7), ("c", 40), ("d", 0), (None, 50)]:
        ids = rng.integers(0, 40, size).astype("<u2")
        if file == "b":
            ids[:] = 9  # no separator at all
        if file == "c":
            ids[:] = 0  # nothing but separators
        start = 0
        for at in np.flatnonzero(ids == 0).tolist():
            want.add((file, start, at - start))
            start = at + 1
        if start < len(ids):
            want.add((file, start, len(ids) - start))
        rows += [(file, b, ids[b * 16 : b * 16 + 16].tobytes()) for b in range(-(-size // 16))]
    rows.append(("e", 0, None))
    blocks = spark.createDataFrame(rows, "file string, block long, data binary").repartition(4)
    got = separators.count_document_tokens(blocks, 0).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_reads_token_files(spark, tmp_path):
    (tmp_path / "x.bin").write_bytes(np.arange(1, 11, dtype="<u2").tobytes())
    blocks = separators.read_token_blocks(spark, str(tmp_path), block_bytes=8)
    assert blocks.count() == 3
    assert [tuple(r)[1:] for r in separators.count_document_tokens(blocks, 7).orderBy("start").collect()] == [(0, 6), (7, 3)]


def test_reads_parts_of_token_files(spark, tmp_path):
    with open(tmp_path / "long.bin", "wb") as f:  # over 2 GB, nearly all of it a hole
        f.seek((2 << 30) + 6)
        f.write(np.array([7, 5], "<u2").tobytes())
    blocks = separators.read_token_blocks(spark, str(tmp_path), block_bytes=64 << 20)
    assert blocks.rdd.getNumPartitions() > 1
    ends = [tuple(r)[1:] for r in separators.count_document_tokens(blocks, 7).orderBy("start").collect()]
    assert ends == [(0, (1 << 30) + 3), ((1 << 30) + 4, 1)]


def test_reads_token_files_of_other_stores(spark, tmp_path):
    for n in (30, 7, 1):
        ids = np.arange(n, dtype="<u2")
        (tmp_path / f"{n}.bin").write_bytes(ids.tobytes())
        rows = separators._stored_blocks(spark, f"file:{tmp_path}/{n}.bin", 2 * n, 16, 2).orderBy("block").collect()
        assert b"".join(r.data for r in rows) == ids.tobytes()
        assert max(len(r.data) for r in rows) <= 16


def test_long_runs_without_blanks():
    ranks = tokens.tokenizer_file("byte_bpe_50k.tiktoken")
    coder, rng = tokens._coder(ranks), random.Random(9)
    own = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    for text in ("".join(rng.choices("abcdeé", k=100_000)), "a" * 5_001, "the" * 3_000, "".join(rng.choices("aab", k=2_049)), "=" * 10_000):
        assert coder.encode_texts([text])[0] == own.encode_ordinary(text)
