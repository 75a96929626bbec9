"""Best-fit packing of tokenised documents into sequences of a fixed length.

Lengths are whole numbers up to the sequence length, so documents of one
length are interchangeable and so are sequences with equal gaps. The sweep
therefore runs over runs of equals: document lengths in falling order meet the
gaps in rising order, every length takes its successor (the smallest gap that
holds it) for as many sequences as there are, documents that want the same
gap are told apart by their rank, the gaps shrink, and the sweep goes on with
the documents that are left. The list of moves depends on the sequence
length, not on the corpus; the documents find their sequence in it by one
join on length and rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.tokens import SPLIT_PATTERN, by_size, read_ranks, tokenizer_file
from starling.sources.tables import stored

PIECES = "piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def _encoder(path: str):
    import tiktoken

    with open(path) as lines:
        return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(lines), special_tokens={})


def token_pieces(docs: DataFrame, key: str, text: str = "text", capacity: int = 2048, end_id: int = 0, ranks: str | None = None) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut only what is longer than ``capacity``.

    One row per piece: ``key``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids_crc32`` (over the ids as
    little-endian unsigned 32-bit numbers). Of a long document the first
    piece takes the remainder and all others are full. A NULL text is empty:
    one piece with the end id alone. Rows with a NULL or repeated key are
    documents of their own.
    """
    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()

    def run(batches):
        encoder = _encoder(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
        for batch in by_size(batches):
            at, rows = [], []
            for i, t in enumerate(batch["text"].to_pylist()):
                ids = np.append(encoder.encode_to_numpy(t, disallowed_special=()), np.uint32(end_id)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for k, end in enumerate(ends):
                    at.append(i)
                    rows.append((k, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            piece, start, length, crc = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                names=["key", "piece", "start", "length", "ids_crc32"],
            )

    return chosen.mapInArrow(run, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def best_fit_moves(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` items of each length; returns runs of equal moves.

    A run ``(length, first_rank, end_rank, first_sequence, offset)`` puts the
    items of these ranks into consecutive sequences, all at ``offset``.
    """
    moves: list[tuple[int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), in rising order
    opened = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, 0, 0))
            if at < len(gaps):
                gap, first, n = gaps.pop(at)
                taken = min(n, left)
                if taken < n:
                    insort(gaps, (gap, first + taken, n - taken))
            else:
                each = capacity // length
                gap, first, taken = capacity, opened, -(-left // each)
                opened += taken
            moves.append((length, rank, rank + taken, first, capacity - gap))
            if gap > length:
                insort(gaps, (gap - length, first, taken))
            rank, left = rank + taken, left - taken
    return moves


def pack_best_fit(pieces: DataFrame, order: list[str], capacity: int = 2048, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``length`` 1 to ``capacity``.

    The rows of a sequence follow each other without gaps from offset 0, and
    none crosses its end. ``order`` names columns that tell equal lengths
    apart. A frequent length is ranked in many groups at once: ranks count
    within a hash bucket and start after those of the buckets before.
    """
    spark = pieces.sparkSession
    size = F.col(f"`{length}`")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    spread = pieces.withColumn("__bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    counts = spread.groupBy(size.alias("__length"), "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    totals = {r[0]: r[1] for r in counts.groupBy("__length").agg(F.sum("__n")).collect()}  # at most ``capacity`` rows
    moves = spark.createDataFrame(
        best_fit_moves(totals, capacity), "__length long, __from long, __to long, __first long, __offset long"
    )
    before = Window.partitionBy("__length").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__length", "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy("__length", "__bucket").orderBy(*order)
    ranked = (
        spread.withColumn("__length", size.cast("long"))
        .withColumn("__rank", F.row_number().over(within) - 1)
        .join(starts, ["__length", "__bucket"])
        .withColumn("__rank", F.col("__rank") + F.col("__before"))
    )
    inside = (F.col("__rank") >= F.col("__from")) & (F.col("__rank") < F.col("__to"))
    placed = ranked.join(F.broadcast(moves.withColumnRenamed("__length", "__l")), (F.col("__length") == F.col("__l")) & inside)
    sequence = F.col("__first") + F.col("__rank") - F.col("__from")
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns], sequence.alias("sequence_id"), F.col("__offset").alias("offset"))


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048, ranks: str | None = None) -> DataFrame:
    """Tokenise ``docs`` and pack them: the pieces of :func:`token_pieces` with their places."""
    pieces = stored(token_pieces(docs, key, text, capacity, ranks=ranks), "token_pieces")
    return pack_best_fit(pieces, [key, "piece", "start", "ids_crc32"], capacity)
