"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most ``2 r`` bits have a value in
the middle that differs from each in at most ``r`` bits. So every distinct
fingerprint emits all its variants within ``r`` bits, and fingerprints that
meet at a variant are verified and linked.

The variants go through the shuffle as ranges, not one by one: a fingerprint
is sent to each range of variants (a value of the leading bits) that its ball
reaches, together with the number of bits it may still flip there, and the
task of the range expands the variants in memory. That sends tens of rows per
fingerprint instead of thousands, and finds the same pairs.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tokens import by_size
from starling.operators.graph import connected_components
from starling.sources.tables import stored

BITS = 64
#: Variants that one range, and one step inside a task, should hold.
RANGE_VARIANTS = 2_000_000


def simhash(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """Majority vote, bit by bit, of the XXH64 hashes of a text's word shingles.

    A-Z are lower-cased, words are split at ASCII white space, and repeated
    shingles count each time. A text of fewer words has itself as its only
    shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, seed)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(BITS, np.int64), len(words) - shingle + 1
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at : min(n, at + (1 << 16))].tolist(), ends[at + shingle - 1 :].tolist(), strict=False)
        hashes = np.fromiter([digest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text", shingle: int = 4) -> DataFrame:
    """The ``keep`` columns and ``simhash`` (a signed 64-bit integer) of each whole text; NULL counts as empty."""
    chosen = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("__text"))
    schema = T.StructType([*chosen.schema.fields[:-1], T.StructField("simhash", T.LongType())])

    def run(batches):
        for batch in by_size(batches, "__text"):
            prints = np.array([simhash(t, shingle) for t in batch["__text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))], names=schema.names)

    return chosen.mapInArrow(run, schema)


@lru_cache(maxsize=256)
def _flips(bits: int, most: int) -> np.ndarray:
    """Masks of all ways to flip up to ``most`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in c) for k in range(most + 1) for c in combinations(range(bits), k)], np.uint64)


def linked_in_range(prints: np.ndarray, left: np.ndarray, free: int, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links among fingerprints whose balls reach one range of variants.

    The variants of the range differ in their lowest ``free`` bits only, and
    ``left`` says how many of those each fingerprint may flip. A range with
    too many variants for one step is cut by its next bits. Returns pairs
    (fingerprint, smaller fingerprint) that connect all that met.
    """
    ways = [_flips(free, k) for k in range(int(left.max(initial=0)) + 1)]
    if len(prints) < 2:
        return []
    if sum(len(w) * int((left == k).sum()) for k, w in enumerate(ways)) > RANGE_VARIANTS and free > 4:
        out = []
        nibble = (prints >> np.uint64(free - 4)) & np.uint64(15)
        for value in range(16):
            still = left - np.bitwise_count(nibble ^ np.uint64(value)).astype(left.dtype)
            out += linked_in_range(prints[still >= 0], still[still >= 0], free - 4, radius)
        return out
    low = prints & np.uint64((1 << free) - 1)
    owners = [np.flatnonzero(left == k) for k in range(len(ways))]
    variants = np.concatenate([(low[o][:, None] ^ w).ravel() for o, w in zip(owners, ways, strict=True)])
    owner = np.concatenate([np.repeat(o, len(w)) for o, w in zip(owners, ways, strict=True)])
    ordered = np.sort(variants)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return []
    slot = lambda v: (v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
    table = np.zeros(1 << 22, bool)
    table[slot(shared)] = True
    maybe = table[slot(variants)]
    variants, owner = variants[maybe], owner[maybe]
    order = np.lexsort((prints[owner], variants))
    variants, owner = variants[order], owner[order]
    first = np.flatnonzero(np.append(True, variants[1:] != variants[:-1]))
    least = np.repeat(owner[first], np.diff(np.append(first, len(variants))))
    near = (owner != least) & (np.bitwise_count(prints[owner] ^ prints[least]) <= radius)
    pairs = np.unique(np.stack([owner[near], least[near]], axis=1), axis=0)
    # Keep one link per fingerprint and connected set instead of one per pair.
    label = np.arange(len(prints))
    while True:
        a, b = label[pairs[:, 0]], label[pairs[:, 1]]
        low_label, before = np.minimum(a, b), label.copy()
        np.minimum.at(label, a, low_label)
        np.minimum.at(label, b, low_label)
        label = label[label]
        if np.array_equal(label, before):
            break
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return [(prints[moved], prints[label[moved]])]


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """(src, dst): links that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one long column, ``simhash``, without repeats. ``radius``
    must be even.
    """
    half, n = radius // 2, prints.count()
    each = len(_flips(BITS, half))
    lead = min(24, max(4, int(np.ceil(np.log2(max(1, n * each / RANGE_VARIANTS))))))
    reach = [F.struct(F.lit(int(m)).cast("long").alias("mask"), F.lit(int(m).bit_count()).alias("used")) for m in _flips(lead, half)]
    ranges = prints.select("simhash", F.explode(F.array(*reach)).alias("r")).select(
        F.shiftrightunsigned("simhash", BITS - lead).bitwiseXOR(F.col("r.mask")).alias("range"),
        "simhash",
        (F.lit(half) - F.col("r.used")).alias("left"),
    )

    def meet(table: pa.Table) -> pa.Table:
        members = np.asarray(table["simhash"]).view(np.uint64)
        found = linked_in_range(members, np.asarray(table["left"]).astype(np.int64), BITS - lead, radius)
        a, b = (np.concatenate([x[i] for x in found] or [np.empty(0, np.uint64)]).view(np.int64) for i in (0, 1))
        return pa.table({"src": a, "dst": b})

    return ranges.groupBy("range").applyInArrow(meet, "src long, dst long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``simhash`` and ``component_id``.

    Documents whose fingerprints differ in ``radius`` bits or fewer are
    linked; ``component_id`` is the smallest key that links lead to, the
    row's own included. Equal fingerprints are linked at distance zero, texts
    without words among them. A NULL key never is a component's id unless it
    has no other.
    """
    prints = stored(fingerprints(docs, [key], text, shingle), "simhash")
    least = stored(prints.groupBy("simhash").agg(F.min(f"`{key}`").alias("least")), "simhash_distinct")
    links = stored(near_links(least.select("simhash"), radius).distinct(), "simhash_links")
    labels = connected_components(links).select(F.col("v").alias("simhash"), "label")
    labelled = least.join(labels, "simhash", "left").withColumn("label", F.coalesce("label", "simhash"))
    smallest = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    components = labelled.join(smallest, "label").select("simhash", "component_id")
    return prints.join(components, "simhash").select(key, "simhash", "component_id")
