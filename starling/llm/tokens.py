"""Byte-level BPE encoding and decoding with numpy, many words at a time.

Words of a batch are sorted into buckets of similar length, and each bucket is
one padded matrix of token ids. In every round all rows of the matrix look up
the ranks of their neighbouring pairs in a hash table, and every row merges
its leftmost pair of the smallest rank; a row without a known pair is done and
leaves the matrix. The number of rounds is the longest row's number of merges,
and the work of a round is vectorised over all rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
PAD = np.int32(-1)
CACHE_WORDS = 500_000
#: Rows at least this wide merge every place of their best pair in a round.
WIDE = 64
#: Pieces over this size, such as long runs of letters, are merged one by one.
LONG = 2_048


def read_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes to rank, from the lines of a rank file (``base64 rank``)."""
    return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


class PairTable:
    """Hash table from a pair of token ids to the id (rank) of their merge."""

    BITS = 18

    def __init__(self, ranks: dict[bytes, int]):
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        left = np.array(keys, dtype=np.uint64)
        ids = np.array(values, dtype=np.int32)
        self.keys = np.full(1 << self.BITS, 2**64 - 1, dtype=np.uint64)
        self.ids = np.full(1 << self.BITS, NO_RANK, dtype=np.int32)
        self.probes, slot = 0, self._slot(left)
        while len(left):
            self.probes += 1
            free = np.flatnonzero(self.keys[slot] == np.uint64(2**64 - 1))
            _, first = np.unique(slot[free], return_index=True)
            taken = free[first]
            self.keys[slot[taken]], self.ids[slot[taken]] = left[taken], ids[taken]
            rest = np.ones(len(left), dtype=bool)
            rest[taken] = False
            left, ids, slot = left[rest], ids[rest], (slot[rest] + 1) & ((1 << self.BITS) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs; NO_RANK where a pair has none."""
        keys = (left.astype(np.int64).view(np.uint64) << np.uint64(32)) | right.astype(np.uint32)
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.ids[slot], NO_RANK)
        open_ = np.flatnonzero((out == NO_RANK).ravel() & (self.keys[slot] != np.uint64(2**64 - 1)).ravel())
        keys, slot, flat = keys.ravel(), slot.ravel(), out.ravel()
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & ((1 << self.BITS) - 1)
            at = self.keys[slot[open_]]
            hit = at == keys[open_]
            flat[open_[hit]] = self.ids[slot[open_[hit]]]
            open_ = open_[~hit & (at != np.uint64(2**64 - 1))]
        return flat.reshape(out.shape)


class BytePairCoder:
    """Encodes texts to token ids and back, for one vocabulary of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token = {i: t for t, i in ranks.items()}
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.pairs = PairTable(ranks)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.decimals = [b" %d" % i for i in range(max(self.token) + 1)]
        self.cache: WordCache | None = None

    def words(self, value: Callable[[list[int]], object]) -> WordCache:
        """The cache of this worker process, which later tasks use again."""
        if self.cache is None:
            self.cache = WordCache(self.encode_texts, value)
        return self.cache

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece; no merge crosses from one piece to another."""
        out: list[list[int]] = [[]] * len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(sizes, kind="stable")
        start = int(np.searchsorted(sizes[order], 1))
        while start < len(order):
            width = int(sizes[order[start]])
            if width > LONG:
                for row in order[start:].tolist():
                    out[row] = self._merge_long(pieces[row])
                break
            widest = width + max(1, width // 4)  # pieces of a bucket differ little in length
            end = min(int(np.searchsorted(sizes[order], widest, "right")), start + max(1, 2_000_000 // widest))
            rows = order[start:end]
            for row, ids in zip(rows.tolist(), self._merge([pieces[r] for r in rows], int(sizes[rows[-1]])), strict=True):
                out[row] = ids
            start = end
        return out

    def _merge_long(self, piece: bytes) -> list[int]:
        """Token ids of one very long piece, in n log n steps: a heap has the pairs, and tokens know their neighbours."""
        tokens = [piece[i : i + 1] for i in range(len(piece))]
        after, before = [*range(1, len(piece)), -1], [*range(-1, len(piece) - 1)]
        heap = [(rank, i) for i, pair in enumerate(zip(tokens, tokens[1:])) if (rank := self.ranks.get(b"".join(pair))) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            right = after[i]
            if not tokens[i] or right < 0 or self.ranks.get(tokens[i] + tokens[right]) != rank:
                continue  # one of the two has changed since
            tokens[i], tokens[right], after[i] = tokens[i] + tokens[right], b"", after[right]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0 and (new := self.ranks.get(tokens[left] + tokens[after[left]])) is not None:
                    heappush(heap, (new, left))
        return [self.ranks[t] for t in tokens if t]

    def _merge(self, pieces: list[bytes], width: int) -> list[list[int]]:
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.where(np.arange(width) < length[:, None], self.byte_ids[raw], PAD)
        done: list[list[int]] = [[]] * len(pieces)
        rows = np.arange(len(pieces))
        ranks = self._ranks(ids)
        while len(rows):
            best = ranks.min(axis=1, initial=NO_RANK)
            over = np.flatnonzero(best == NO_RANK)
            if len(over):
                real = ids[over] != PAD
                flat, ends, start = ids[over][real].tolist(), real.sum(axis=1).cumsum().tolist(), 0
                for r, end in zip(rows[over].tolist(), ends, strict=True):
                    done[r] = flat[start:end]
                    start = end
                left = best != NO_RANK
                rows, ids, ranks, best = rows[left], ids[left], ranks[left], best[left]
                if not len(rows):
                    break
            if ids.shape[1] < WIDE:
                at = ranks.argmin(axis=1)
                line = np.arange(len(rows))
                ids[line, at] = best
                drop = np.zeros(ids.shape, dtype=bool)
                drop[line, at + 1] = True
            else:
                drop = self._merge_all(ids, ranks, best)
            ids = self._compact(ids, drop)
            ranks = self._ranks(ids)
        return done

    def _ranks(self, ids: np.ndarray) -> np.ndarray:
        found = self.pairs.find(np.maximum(ids[:, :-1], 0), np.maximum(ids[:, 1:], 0))
        found[ids[:, 1:] == PAD] = NO_RANK
        return found

    @staticmethod
    def _merge_all(ids: np.ndarray, ranks: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Merge all places of each row's best pair, left to right without overlap.

        The same as merging them one by one: a pair with the new token was
        learnt later, so its rank is larger than that of the pair merged now.
        """
        hit = ranks == best[:, None]
        place = np.arange(hit.shape[1])
        before = np.maximum.accumulate(np.where(hit, -1, place), axis=1)  # last place without a hit
        hit &= (place - before) % 2 == 1
        ids[:, :-1][hit] = np.broadcast_to(best[:, None], hit.shape)[hit]
        drop = np.zeros(ids.shape, dtype=bool)
        drop[:, 1:] = hit
        return drop

    @staticmethod
    def _compact(ids: np.ndarray, drop: np.ndarray) -> np.ndarray:
        """Close the gaps of merged tokens and cut columns that no row needs."""
        keep = ~drop & (ids != PAD)
        counts = keep.sum(axis=1)
        out = np.full((len(ids), int(counts.max())), PAD, dtype=np.int32)
        out[np.arange(out.shape[1]) < counts[:, None]] = ids[keep]
        return out

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text. Equal pieces are encoded once."""
        pieces = [[t] if t[1:].isalpha() and (t[0] == " " or t[0].isalpha()) else self.pattern.findall(t) for t in texts]
        own = list(set().union(*pieces))
        ids = dict(zip(own, self.encode_pieces([p.encode() for p in own]), strict=True))
        return [ids[p[0]] if len(p) == 1 else list(chain.from_iterable(map(ids.__getitem__, p))) for p in pieces]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.token.__getitem__, ids))


class WordCache:
    """Encodings of words met before, so that a corpus pays once for a common word.

    A text may be cut before every single blank that a non-blank follows: no
    token crosses such a place. ``value`` turns a word's ids into what the
    caller wants to join per text. Once the cache holds CACHE_WORDS words, a
    new one is begun, which takes over the words that are met again; the rest
    go when that one is full too. Words over 64 characters are never kept.
    """

    ODD = re.compile(r" [\s\x00]| \Z")

    def __init__(self, encode_words, value):
        self.encode_words, self.value, self.known, self.older = encode_words, value, {}, {}

    def texts(self, texts: list[str]) -> Iterator[list]:
        """For each text, the values of its words in order."""
        split = []
        for t in texts:
            if self.ODD.search(t):
                split.append(["\0" + t])  # runs of white space: the text is one word
            else:
                first, *rest = t.split(" ") if t else [None]
                split.append([] if first is None else ["\0" + first, *rest])
        if len(self.known) > CACHE_WORDS:
            self.known, self.older = {}, self.known
        unknown = set().union(*split) - self.known.keys()
        again = unknown & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        new = list(unknown - again)
        self.known.update(zip(new, map(self.value, self.encode_words([w[1:] if w[0] == "\0" else " " + w for w in new])), strict=True))
        for words in split:
            yield list(map(self.known.__getitem__, words))
        for w in new:
            if len(w) > 64:
                del self.known[w]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file: in ``folder``, else in the folder that TOKENIZER_DIR names on this machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _coder(path: str) -> BytePairCoder:
    with open(path) as lines:
        return BytePairCoder(read_ranks(lines))


def by_size(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each; a row is never cut."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).cumsum()
        start = 0
        while start < len(batch):
            base = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, base + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def _with_columns(docs: DataFrame, keep: list[str], text: str, rows: Callable, added: T.StructType) -> DataFrame:
    """The ``keep`` columns of ``docs`` and what ``rows(texts)`` returns for each text (NULL counts as empty)."""
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"))
    schema = T.StructType([*chosen.schema.fields[:-1], *added.fields])

    def run(batches):
        for batch in by_size(batches, "__text"):
            columns = list(zip(*rows(batch["__text"].to_pylist()), strict=True))
            arrays = [pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, added.fields, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=schema.names)

    return chosen.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, keep: list[str], text: str = "text", ranks: str | None = None) -> DataFrame:
    """The ``keep`` columns and ``ids array<int>``: the token ids of each whole text.

    ``ranks`` is the path of a rank file on every machine (default: the
    50,000-token byte vocabulary in TOKENIZER_DIR). NULL and empty texts have
    no ids. Rows are independent, so nothing is shuffled.
    """

    def rows(texts):
        coder = _coder(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
        return [(ids,) for ids in coder.encode_texts(texts)]

    return _with_columns(docs, keep, text, rows, T.StructType().add("ids", T.ArrayType(T.IntegerType())))


def decode_documents(encoded: DataFrame, keep: list[str], ids: str = "ids", ranks: str | None = None) -> DataFrame:
    """The ``keep`` columns and ``data binary``: the bytes that ``ids`` stand for (NULL: none)."""
    chosen = encoded.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{ids}`").alias("__ids"))
    schema = T.StructType([*chosen.schema.fields[:-1], T.StructField("data", T.BinaryType())])

    def run(batches):
        coder = _coder(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
        for batch in batches:
            data = [coder.decode(x or []) for x in batch["__ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(data, pa.binary())], names=schema.names)

    return chosen.mapInArrow(run, schema)


def coding_digests(docs: DataFrame, keep: list[str], text: str = "text", ranks: str | None = None) -> DataFrame:
    """Encode each whole text, decode its ids again, and return digests of both.

    For comparing tokenisations between systems without moving the ids: adds
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one blank) and
    ``decoded_sha256`` (of the decoded bytes).
    """

    def rows(texts):
        coder = _coder(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
        decimal = coder.decimals
        value = lambda ids: (len(ids), b"".join(map(decimal.__getitem__, ids)), coder.decode(ids))
        for words in coder.words(value).texts(texts):
            n, ids, data = zip(*words, strict=True) if words else ((), (), ())
            yield sum(n), sha256(b"".join(ids)[1:]).hexdigest(), sha256(b"".join(data)).hexdigest()

    added = T.StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return _with_columns(docs, keep, text, rows, added)
