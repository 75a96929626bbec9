"""Ranked lexical search with an inverted index and Block-Max MaxScore.

``build_index`` cuts the documents into shards of bounded size and writes, for
each shard and term, a compressed posting list in blocks of BLOCK documents.
Each block keeps its largest term count and its shortest document: together
they bound what any of its postings can score, whatever the corpus statistics
turn out to be.

``search_index`` reads only the lists of the queried terms and ranks each shard
by itself. Terms whose bounds together cannot lift a document into the best
``most`` are non-essential: documents that hold only such terms are never
looked at. Documents of the essential lists are rejected by the block bounds of
the non-essential ones, and a block is decompressed only if a candidate that
may still get in lies in it. The best documents of all shards are then merged.
No step is approximate.

Scores are whole numbers, so they are equal on every machine: a term that ``df``
of ``N`` documents hold weighs ``1000 * ln((2N + 2) / (2df + 1))``, and counts
saturate as in BM25 with k1 = 2 and b = 0.5.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from starling.llm.tokens import by_size
from starling.llm.toxicity import split_words
from starling.sources.tables import stored

BLOCK = 128
#: Bytes of text after which a task begins a new shard.
SHARD_BYTES = 32_000_000
#: Queries that are searched in one pass over the index; their terms are all that is sent to the tasks.
QUERIES = 4_096
#: The row of a shard under this term, which no text can hold, has the lengths and keys of its documents.
LENGTHS = b""
BLOCK_FIELDS = [("end", pa.int32()), ("last", pa.int32()), ("most", pa.int32()), ("shortest", pa.int32())]


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers as bytes of seven bits, low bits first, and where each number ends."""
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        sizes += values >= np.uint64(1 << bits)
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        part = (values[has] >> np.uint64(7 * k)) & np.uint64(127)
        out[ends[has] - sizes[has] + k] = part | np.where(sizes[has] > k + 1, np.uint64(128), np.uint64(0))
    return out, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    """The numbers that :func:`pack_numbers` packed."""
    ends = np.flatnonzero(data < 128)
    starts = np.append(0, ends[:-1] + 1)[: len(ends)]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts) if len(starts) else np.zeros(0, np.int64)


class ShardBuilder:
    """Collects the term counts of documents and turns them into rows of the index."""

    def __init__(self):
        self.terms: defaultdict[bytes, int] = defaultdict()
        self.terms.default_factory = self.terms.__len__
        self.found: list[np.ndarray] = []
        self.keys: list[pa.Array] = []
        self.size = 0

    def add(self, keys: pa.Array, texts: list[bytes | None]) -> None:
        for text in texts:
            words = split_words(text)
            self.found.append(np.fromiter(map(self.terms.__getitem__, words), np.int32, len(words)))
            self.size += len(text or b"")
        self.keys.append(keys)

    def rows(self, shard: int) -> pa.RecordBatch:
        """One row for each term, and the row of LENGTHS. Documents are numbered by their keys' order."""
        keys = pa.concat_arrays(self.keys)
        order = pc.array_sort_indices(keys, null_placement="at_start").to_numpy()
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        lengths = np.fromiter(map(len, self.found), np.int64, len(self.found))
        pairs = np.concatenate(self.found).astype(np.int64) << 32 | np.repeat(number, lengths)
        pairs, counts = np.unique(pairs, return_counts=True)
        term, doc, lengths = pairs >> 32, pairs & 0xFFFFFFFF, lengths[order]
        starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])  # of each term's list
        df = np.diff(np.append(starts, len(term)))
        within = np.arange(len(term)) - np.repeat(starts, df)
        first = np.flatnonzero(within % BLOCK == 0)  # of each block
        step = doc - np.append(0, doc[:-1])[: len(doc)]
        step[first] = doc[first]
        data, ends = pack_numbers(np.stack([step, counts], axis=1).ravel())
        after = np.append(first[1:], len(term))[: len(first)]
        list_start = np.append(0, ends[2 * starts[1:] - 1])[: len(starts)] if len(starts) else starts
        block_list = np.searchsorted(starts, first, "right") - 1
        blocks = [
            ends[2 * after - 1] - list_start[block_list] if len(first) else first,
            doc[after - 1] if len(first) else first,
            np.maximum.reduceat(counts, first) if len(first) else first,
            np.minimum.reduceat(lengths[doc], first) if len(first) else first,
        ]
        sizes, size_ends = pack_numbers(lengths)
        names = np.array(list(self.terms), object)[term[starts]].tolist()
        bounds = np.append(list_start, len(data)).astype(np.int32) if len(starts) else np.zeros(1, np.int32)
        postings = [data[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        block_rows = np.append(np.searchsorted(first, starts), [len(first), len(first)]).astype(np.int32)
        used = int((lengths > 0).sum())
        nested = pa.StructArray.from_arrays([pa.array(b, t) for b, (_, t) in zip(blocks, BLOCK_FIELDS, strict=True)], fields=[pa.field(*f) for f in BLOCK_FIELDS])
        n = len(names) + 1
        no_keys = pa.ListArray.from_arrays(pa.array(np.append(np.zeros(n), len(keys)), pa.int32()), keys.take(pa.array(order)))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(n, shard), pa.int64()), pa.array([*names, LENGTHS], pa.binary()), pa.array(np.append(df, used), pa.int64()),
                pa.array(np.append(np.add.reduceat(counts, starts) if len(starts) else starts, lengths.sum()), pa.int64()),
                pa.ListArray.from_arrays(pa.array(block_rows), nested), pa.array([*postings, sizes.tobytes()], pa.binary()), no_keys,
            ],
            names=["shard", "term", "df", "total", "blocks", "postings", "keys"],
        )


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The inverted index of whole texts: one row per shard and term. Store it to search it more than once.

    Texts are not shuffled. NULL texts have no terms. Rows that share a key, or
    have none, are documents of their own.
    """
    chosen = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text"))
    blocks = T.ArrayType(T.StructType([T.StructField(n, T.IntegerType()) for n, _ in BLOCK_FIELDS]))
    schema = T.StructType().add("shard", "long").add("term", "binary").add("df", "long").add("total", "long")
    schema = schema.add("blocks", blocks).add("postings", "binary").add("keys", T.ArrayType(chosen.schema["key"].dataType))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, builder = TaskContext.get().partitionId() << 32, ShardBuilder()
        for batch in by_size(batches, limit=min(shard_bytes, 4_000_000)):
            builder.add(batch["key"], batch["text"].to_pylist())
            if builder.size >= shard_bytes:
                yield from _in_pieces(builder.rows(shard))
                shard, builder = shard + 1, ShardBuilder()
        if builder.keys:
            yield from _in_pieces(builder.rows(shard))

    return chosen.mapInArrow(run, schema)


def _in_pieces(rows: pa.RecordBatch, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    return (rows.slice(i, size) for i in range(0, len(rows), size))


def term_weight(documents: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


def length_factors(lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """100 for a document of average length; half of it follows the length. Exact, as the products may pass 64 bits."""
    return np.array([50 + 50 * n * documents // terms for n in lengths.tolist()], np.int64)


def saturated(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * count // (1000 * count + 20 * factor)


class PostingList:
    """A term's postings in one shard; blocks are decompressed when first needed."""

    def __init__(self, row: dict, weight: int, factors: np.ndarray, shortest: np.ndarray):
        self.data, self.weight, self.factors = np.frombuffer(row["postings"], np.uint8), weight, factors
        ends, self.last, most, _ = (np.array([b[n] for b in row["blocks"]], np.int64) for n, _ in BLOCK_FIELDS)
        self.starts, self.ends = np.append(0, ends[:-1]), ends
        self.bounds = weight * saturated(most, shortest)
        self.bound = int(self.bounds.max())
        self.open: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of a block."""
        if i not in self.open:
            steps, counts = unpack_numbers(self.data[self.starts[i] : self.ends[i]]).reshape(-1, 2).T
            docs = np.cumsum(steps)
            self.open[i] = docs, self.weight * saturated(counts, self.factors[docs])
        return self.open[i]

    def block_of(self, docs: np.ndarray) -> np.ndarray:
        """The block that may hold each document; one past the end if none does."""
        return np.searchsorted(self.last, docs)

    def add_between(self, start: int, end: int, scores: np.ndarray) -> None:
        """Add the scores of the documents from ``start`` to ``end`` to ``scores``, which begins at ``start``."""
        for i in range(int(self.block_of(np.array([start]))[0]), min(int(self.block_of(np.array([end - 1]))[0]) + 1, len(self.last))):
            docs, gained = self.block(i)
            a, b = np.searchsorted(docs, (start, end))
            scores[docs[a:b] - start] += gained[a:b]

    def bounds_at(self, docs: np.ndarray) -> np.ndarray:
        """The most that the term can add to each document, by its block."""
        return np.append(self.bounds, 0)[self.block_of(docs)]

    def scores_at(self, docs: np.ndarray) -> np.ndarray:
        """What the term adds to each of some ascending documents."""
        out, blocks = np.zeros(len(docs), np.int64), self.block_of(docs)
        for i in np.unique(blocks[blocks < len(self.last)]).tolist():
            a, b = np.searchsorted(blocks, (i, i + 1))
            held, gained = self.block(i)
            at = np.minimum(np.searchsorted(held, docs[a:b]), len(held) - 1)
            out[a:b] = np.where(held[at] == docs[a:b], gained[at], 0)
        return out


def best_documents(lists: list[PostingList], documents: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest-scoring documents of a shard, best first, and their scores; ties go to the smaller number."""
    lists = sorted(lists, key=lambda x: x.bound)
    reach = np.cumsum([x.bound for x in lists])  # what a list and all weaker ones can add together
    docs = scores = np.zeros(0, np.int64)
    start, width, least = 0, 256, 0
    while start < documents:
        essential = int(np.searchsorted(reach, least, "right"))  # later documents must score more than ``least``
        if essential == len(lists):
            break
        end = min(documents, start + width)
        gained = np.zeros(end - start, np.int64)
        for x in lists[essential:]:
            x.add_between(start, end, gained)
        found = np.flatnonzero(gained)
        gained, found = gained[found], found + start
        # What the non-essential terms up to each one can add, by their blocks.
        open_ = np.cumsum([np.zeros(len(found), np.int64), *(x.bounds_at(found) for x in lists[:essential])], axis=0)
        for i in reversed(range(essential)):
            keep = gained + open_[i + 1] > least
            found, gained, open_ = found[keep], gained[keep], open_[:, keep]
            gained = gained + lists[i].scores_at(found)
        docs, scores = np.append(docs, found), np.append(scores, gained)
        order = np.lexsort((docs, -scores))[:most]
        docs, scores = docs[order], scores[order]
        least = int(scores[-1]) if len(scores) == most else 0
        start, width = end, width * 2
    return docs[scores > 0], scores[scores > 0]


def _search(index: DataFrame, queries: list[Row], key: str, key_type: T.DataType, found_key: str, most: int) -> DataFrame:
    """Rank the documents for a bounded list of queries in one pass over their terms' lists."""
    asked = [set(split_words(bytes(q.text or b""))) for q in queries]
    spark, wanted = index.sparkSession, sorted(set().union(*asked))
    terms = spark.createDataFrame([(t,) for t in [LENGTHS, *wanted]], "term binary")
    used = index.join(F.broadcast(terms), "term", "left_semi")
    total = {bytes(r.term): r for r in used.groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total")).collect()}
    size = total.get(LENGTHS)
    weights = {t: term_weight(size.df, r.df) for t, r in total.items() if t != LENGTHS}
    ids = pa.array([q.key for q in queries], to_arrow_type(key_type))
    schema = T.StructType().add("query", "integer").add(key, key_type).add(found_key, index.schema["keys"].dataType.elementType).add("score", "long")

    def rank(shard: pa.Table) -> pa.Table:
        rows = {r["term"]: r for r in shard.drop_columns(["keys"]).to_pylist()}
        keys = pc.list_flatten(shard.filter(pc.equal(shard["term"], pa.scalar(LENGTHS, pa.binary())))["keys"]).combine_chunks()
        lengths = unpack_numbers(np.frombuffer(rows.pop(LENGTHS)["postings"], np.uint8))
        lists, out = {}, []
        if rows:
            factors = length_factors(lengths, size.df, size.total)
            for term, row in rows.items():
                shortest = length_factors(np.array([b["shortest"] for b in row["blocks"]]), size.df, size.total)
                lists[term] = PostingList(row, weights[term], factors, shortest)
        for i, words in enumerate(asked):
            docs, scores = best_documents([lists[w] for w in words if w in lists], len(lengths), most)
            out.append((np.full(len(docs), i), docs, scores))
        query, docs, scores = (np.concatenate(c).astype(np.int64) for c in zip(*out, strict=True))
        return pa.Table.from_arrays([pa.array(query, pa.int32()), ids.take(pa.array(query)), keys.take(pa.array(docs)), pa.array(scores)], names=schema.names)

    found = used.groupBy("shard").applyInArrow(rank, schema)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), found_key))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select(key, "rank", found_key, "score")


def search_index(index: DataFrame, queries: DataFrame, key: str = "item_id", text: str = "text", found_key: str = "doc_id", most: int = 50) -> DataFrame:
    """The ``most`` documents that score highest for each query: ``key``, ``rank``, ``found_key`` and ``score``.

    Equal scores are ranked by the smaller key of the document, NULL first.
    Documents without any of the query's terms are never found, and a query
    without terms finds nothing. Each row of ``queries`` is a query of its own,
    whatever its key; identical rows are asked once. Queries are taken in
    blocks of QUERIES.
    """
    key_type = queries.schema[key].dataType
    asked = queries.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("binary").alias("text")).distinct()
    found = [_search(index, block, key, key_type, found_key, most) for block in batched(asked.toLocalIterator(), QUERIES)]
    if not found:
        schema = T.StructType().add(key, key_type).add("rank", "integer").add(found_key, index.schema["keys"].dataType.elementType).add("score", "long")
        return index.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found)


def search_documents(docs: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """Index ``docs`` in the shared work folder and search them for ``queries``."""
    return search_index(stored(build_index(docs), "search_index"), queries, most=most)
