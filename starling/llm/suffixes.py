"""Removal of long byte strings that occur more than once, with sampled suffix arrays.

Every batch of texts gets a suffix array over sampled suffixes: of every
``length``-byte string, the suffix at its smallest ``GRAM``-byte hash. Equal
strings sample the same place, so whatever repeats shows up as neighbours in
the sorted array, at a fiftieth of the size of a full one. An entry stands for
all strings that chose it, and carries a hash of everything they cover.

The arrays form a logarithmic family: a new batch becomes a level of its own,
and while the last two levels are made of equally many batches they merge into
one. Neighbours are found by grouping the entries of all levels by hash:

* entries with equal hashes of all they cover: all their strings repeat;
* entries that share the sampled suffix only: the bytes around them are fetched
  once for each different context, and their strings are compared one by one.

So the result is that of comparing every byte position with every other. No
text meets another text: only hashes, positions and the undecided contexts
are shuffled, and a suffix that a third of all texts share is pre-aggregated.
Texts are told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tokens import by_size
from starling.sources.tables import forget, stored

GRAM = 96
SEGMENT = 1 << 20
BASE = 0x9E3779B97F4A7C15
PLACE = np.uint64(0xFFFFFF)
ENTRY = "key long, gram long, context long, at long, low long, high long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any stretches of a byte buffer, from one running sum."""

    values = np.random.default_rng(5).integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(self.powers) < n:
            steps = np.full((2, n), np.array([[BASE], [pow(BASE, -1, 2**64)]], np.uint64))
            steps[:, 0] = 1
            RollingHash.powers, RollingHash.inverse = np.cumprod(steps, axis=1)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(self.values[data] * self.powers[: n - 1], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Hash of ``data[start:end]``, for slices or arrays of positions."""
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def _segments(texts: list[bytes | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into buffers of about SEGMENT bytes: (data, starts, row, offset in the row).

    A longer text is cut into parts that overlap by ``length - 1`` bytes, so
    that every string of ``length`` bytes lies in exactly one part.
    """
    parts, size = [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(0, len(text or b"") - length + 1), SEGMENT):
            parts.append((row, offset, text[offset : offset + SEGMENT + length - 1]))
            size += len(parts[-1][2])
            if size >= SEGMENT:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    row, offset, data = zip(*parts, strict=True)
    starts = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    return np.frombuffer(b"".join(data), np.uint8), starts, np.array(row), np.array(offset)


def sample_places(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The sampled suffixes of joined texts: part, place, first and last string start, hashes.

    A string takes the leftmost of its smallest GRAM-byte hashes; strings that
    take the same place are consecutive.
    """
    gram = min(GRAM, length)
    hashes, n = RollingHash(data), len(data)
    grams = hashes.of(slice(0, n - gram + 1), slice(gram, n + 1))
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, done = length - gram + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    place = (least & PLACE).astype(np.int64)
    part = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(place)]
    string = np.flatnonzero(np.arange(len(place)) + length <= starts[part + 1])
    place = place[string]
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (np.diff(string) != 1)))
    low, high, place = string[first], string[np.append(first[1:], len(string)) - 1], place[first]
    shape = ((place - low) * length + high - low).astype(np.uint64)
    return part[low], place, low, high, grams[place], hashes.of(low, high + length) ^ _mixed(shape + np.uint64(1))


def sampled_suffixes(texts: DataFrame, length: int) -> DataFrame:
    """Entries (see ENTRY) of (key, text) rows; ``low`` to ``high`` are the string starts an entry stands for."""

    def run(batches):
        for batch in by_size(batches):
            keys = batch["key"].to_numpy()
            for data, starts, row, offset in _segments(batch["text"].to_pylist(), length):
                part, at, low, high, gram, context = sample_places(data, starts, length)
                back = offset[part] - starts[part]
                columns = [keys[row[part]], gram.view(np.int64), context.view(np.int64), at + back, low + back, high + back]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "gram", "context", "at", "low", "high"])

    return texts.mapInArrow(run, ENTRY)


class SuffixIndex:
    """The texts seen so far and the levels of their sampled suffix arrays.

    Levels and texts are tables in the session's shared work folder. With
    ``keep=False`` no batch may follow once repeats were looked for, and the
    levels are deleted as soon as they are read.
    """

    def __init__(self, length: int = 200, keep: bool = True):
        self.length, self.keep = length, keep
        self.levels: list[tuple[int, DataFrame]] = []
        self.texts: list[DataFrame] = []
        self.interim: list[DataFrame] = []

    def add(self, texts: DataFrame) -> None:
        """Add a batch of (key, text) rows, ``text`` as binary."""
        weight, level = 1, self._sorted(sampled_suffixes(texts, self.length))
        while self.levels and self.levels[-1][0] == weight:
            older, newer = self.levels.pop()[1], level
            level = self._sorted(older.unionByName(newer))
            forget(older, newer)
            weight *= 2
        self.levels.append((weight, level))
        self.texts.append(texts)

    @staticmethod
    def _sorted(entries: DataFrame) -> DataFrame:
        return stored(entries.sortWithinPartitions("gram", "context"), "suffix_level")

    def _interim(self, table: DataFrame, name: str) -> DataFrame:
        self.interim.append(stored(table, name))
        return self.interim[-1]

    def marks(self, *more: DataFrame) -> DataFrame:
        """Per text, the stretches of starts of strings that occur at another place as well, and ``more`` of them.

        A text has each stretch once, however many copies of it there are.
        """
        every = reduce(DataFrame.unionByName, more, self.repeated()).distinct()
        marks = stored(every.groupBy("key").agg(F.collect_list(F.struct("low", "high")).alias("__marks")), "suffix_marks")
        forget(*self.interim)
        self.interim = []
        return marks

    def repeated(self) -> DataFrame:
        """(key, low, high): starts of strings that occur at another place as well.

        Copies of a whole text count as one text here.
        """
        entries = reduce(DataFrame.unionByName, [level for _, level in self.levels])
        place = F.xxhash64("key", "at")
        twice = F.min(place) != F.max(place)
        shared = entries.groupBy("gram").agg(twice.alias("twice"), (F.min("context") != F.max("context")).alias("mixed"))
        # Stored by itself, so that the join below may split the entries of a frequent suffix.
        shared = self._interim(shared.where("twice").select("gram", "mixed"), "suffix_shared")
        near = self._interim(entries.join(shared, "gram"), "suffix_neighbours")
        if not self.keep:
            forget(*(level for _, level in self.levels))
            self.levels = []
        # One row for each different context of a shared suffix, and whether all of it repeats.
        one = F.min_by(F.struct("at", "low", "high"), "key")
        contexts = near.where("mixed").groupBy("gram", "context").agg(twice.alias("whole"), F.min("key").alias("key"), one.alias("place"))
        contexts = self._interim(contexts.select("context", "whole", "key", "place.*"), "suffix_contexts")
        alike = near.where(~F.col("mixed")).select("key", "low", "high")
        whole = near.where("mixed").join(contexts.where("whole").select("context"), "context", "left_semi").select("key", "low", "high")
        return alike.unionByName(whole).unionByName(self._partly(contexts))

    def _partly(self, contexts: DataFrame) -> DataFrame:
        """Compare the strings of undecided contexts one by one."""
        length = self.length
        wanted = contexts.groupBy("key").agg(F.collect_list(F.struct("context", "whole", "low", "high")).alias("wanted"))
        texts = reduce(DataFrame.unionByName, self.texts)

        def cut(batches):
            for batch in by_size(batches):
                rows = [
                    (w["context"], w["whole"], key, w["low"], text[w["low"] : w["high"] + length])
                    for key, text, ws in zip(*(batch[c].to_pylist() for c in ("key", "text", "wanted")), strict=True)
                    for w in ws
                ]
                yield pa.RecordBatch.from_pylist([dict(zip(kind.names, r, strict=True)) for r in rows], kind)

        kind = pa.schema([("context", pa.int64()), ("whole", pa.bool_()), ("key", pa.int64()), ("low", pa.int64()), ("data", pa.binary())])
        around = texts.join(wanted, "key").mapInArrow(cut, "context long, whole boolean, key long, low long, data binary")
        around = self._interim(around.dropDuplicates(["context"]), "suffix_surroundings")

        def strings(batches):
            for batch in by_size(batches, "data", SEGMENT):
                data = batch["data"].to_pylist()
                sizes = np.array([len(d) for d in data])
                counts, starts = sizes - length + 1, np.cumsum(sizes) - sizes
                row = np.repeat(np.arange(len(data)), counts)
                shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = starts[row] + shift
                found = RollingHash(np.frombuffer(b"".join(data), np.uint8)).of(at, at + length).view(np.int64)
                columns = [batch[c].to_numpy(zero_copy_only=False)[row] for c in ("context", "key", "low")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (found, columns[0], columns[1], columns[2] + shift)], names=["string", "context", "key", "low"]
                )

        schema = "string long, context long, key long, low long"
        seen = around.mapInArrow(strings, schema).groupBy("string").agg(F.min("context").alias("a"), F.max("context").alias("b"))
        again = self._interim(seen.where("a != b").select("string"), "suffix_strings")
        return around.where(~F.col("whole")).mapInArrow(strings, schema).join(again, "string").select("key", "low", F.col("low").alias("high"))


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200, index: SuffixIndex | None = None) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts anywhere else.

    Elsewhere means in the same text, in another one, or in one that ``index``
    holds from earlier batches; ``docs`` become its next batch. Overlaps count,
    and strings are judged as they were before anything was removed. Adds
    ``n_bytes``, ``n_removed``, ``removed`` (maximal runs as start and end) and
    ``kept`` (the remaining bytes) to all columns of ``docs`` but ``text``, and
    replaces columns of these names.
    NULL counts as empty; texts shorter than ``length`` lose nothing; of
    repeated rows all lose what they share.
    """
    index = index or SuffixIndex(length, keep=False)
    length = index.length
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    texts = docs.select(F.xxhash64(body).alias("key"), body.alias("text"))
    index.add(texts)
    sizes = reduce(DataFrame.unionByName, index.texts).select("key", F.octet_length("text").alias("n"))
    copies = sizes.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max("n").alias("n")).where((F.col("rows") > 1) & (F.col("n") >= length))
    marks = index.marks(copies.select("key", F.lit(0).cast("long").alias("low"), (F.col("n") - length).cast("long").alias("high")))
    span = T.StructType().add("start", "long").add("end", "long")
    added = T.StructType().add("n_bytes", "long").add("n_removed", "long").add("removed", T.ArrayType(span)).add("kept", "binary")
    others = [c for c in docs.columns if c not in (text, *added.names)]
    rest = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.xxhash64(body).alias("key"), body.alias("text"))
    arrow = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]

    def cut(batches):
        for batch in by_size(batches):
            out, marks = [], batch["__marks"]
            ends, low, high = marks.offsets.to_numpy(), *(marks.values.field(c).to_numpy() for c in ("low", "high"))
            for data, a, b in zip(batch["text"].to_pylist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, low[a:b], 1)
                np.add.at(change, high[a:b] + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
                spans = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if spans else data
                out.append((len(data), len(data) - len(kept), spans, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], names=["row", *added.names])

    joined = rest.join(marks, "key", "left").select("row", "text", "__marks")
    result = joined.mapInArrow(cut, T.StructType([joined.schema["row"], *added.fields]))
    return result.select("row.*", *added.names)
