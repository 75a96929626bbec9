"""Choice of the documents that look most like a target text, by importance resampling.

Every run of words is hashed into one of a fixed number of buckets. A bucket
gains what its share among the target texts exceeds its share in the corpus,
as a logarithm, and a document weighs the mean gain of its runs. Adding Gumbel
noise to the weights and taking the highest sums draws documents without
replacement, in proportion to how likely the target is to hold them.

Words are split by one byte translation; CRC-32 values are extended from a run
to the next longer one, so no joined string is ever built. Only bucket counts
(at most ``buckets`` rows) and counts by score leave the tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tokens import by_size
from starling.llm.toxicity import split_words
from starling.sources.tables import stored


def run_hashes(words: list[bytes], longest: int = 1) -> list[int]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words joined by one blank."""
    runs = last = [crc32(w) for w in words]
    for n in range(1, longest):
        last = [crc32(w, crc32(b" ", h)) for w, h in zip(words[n:], last)]
        runs = runs + last
    return runs


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 1) -> list[int]:
    """How often the runs of all ``text`` values fall into each bucket. ``text`` is binary; NULL has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            words: Counter[int] = Counter()
            for text in batch["text"].to_pylist():
                words.update(run_hashes(split_words(text), longest))
            for h, n in words.items():
                found[h % buckets] += n
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["bucket", "n"])

    total = [0] * buckets
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket, 1000 times the log-ratio of its shares in target and corpus, each smoothed by one, floored."""
    size, corpus_size, target_size = len(corpus), sum(corpus), sum(target)
    return [
        math.floor(1000 * math.log(float((t + 1) * (corpus_size + size)) / float((s + 1) * (target_size + size))))
        for s, t in zip(corpus, target, strict=True)
    ]


def gumbel_noise(key: str, seed: int) -> int:
    """1000 times a standard Gumbel variate, floored, that depends on seed and key alone."""
    u = (int(sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(u)))


def resample_documents(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
    percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, favouring those like ``target``.

    Returns for every row of ``docs`` its ``key``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1; NULL if not drawn); equal scores go to the
    smaller key. ``target`` has its texts in a column named ``text``. NULL and
    empty texts have no features and weigh 0. Rows that share a key share their
    noise, and a NULL key draws noise like an empty one. Other columns of
    ``docs`` are not read.
    """
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    gains = bucket_gains(bucket_counts(texts, buckets, longest), bucket_counts(target.select(F.col("text").cast("binary")), buckets, longest))
    names = F.coalesce(F.col("key").cast("string"), F.lit("")).alias("name")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            rows = []
            for value, name in zip(batch["text"].to_pylist(), batch["name"].to_pylist(), strict=True):
                words = split_words(value)
                found = [gains[h % buckets] for h in run_hashes(words, longest)]
                weight = sum(found) // len(found) if found else 0
                rows.append((len(words) >= least_words, len(found), weight, weight + gumbel_noise(name, seed)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.bool_(), *[pa.int64()] * 3], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"], *columns], names=schema.names)

    schema = T.StructType([texts.schema["key"]]).add("eligible", "boolean")
    for name in ("n_features", "weight", "score"):
        schema = schema.add(name, "long")
    scored = stored(texts.select("key", "text", names).mapInArrow(weigh, schema), "resampling_scores")
    ranked = scored.join(F.broadcast(_places_before(scored, percent)), ["score", "eligible"], "left")
    # Scores are whole numbers spread by noise, so no score is shared by many rows.
    place = F.row_number().over(Window.partitionBy("score", "eligible").orderBy("key"))
    drawn = ranked.where("before IS NOT NULL").withColumn("rank", F.col("before") + place)
    rest = ranked.where("before IS NULL").withColumn("rank", F.lit(None).cast("long"))
    rank = F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))
    return drawn.unionByName(rest).select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))


def _places_before(scored: DataFrame, percent: int) -> DataFrame:
    """For each score that may be drawn, how many eligible rows score higher, and how many rows are drawn.

    There are no more rows than different scores: a few ten thousand.
    """
    counts = sorted(scored.where("eligible").groupBy("score").count().collect(), reverse=True)
    ends = list(accumulate(n for _, n in counts))
    drawn = ends[-1] * percent // 100 if ends else 0
    rows = [(score, True, end - n, drawn) for (score, n), end in zip(counts, ends, strict=True) if end - n < drawn]
    return scored.sparkSession.createDataFrame(rows, "score long, eligible boolean, before long, drawn long")
