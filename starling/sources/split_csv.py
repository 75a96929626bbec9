"""Large CSV files read by many tasks, although quoted fields may hold newlines.

Spark splits text files at any newline, but a newline inside a quoted field
ends no record. Whether a block of a file begins inside such a field follows
from the number of quotes before it: every block's quotes are counted first,
and a running sum over the blocks of a file, one small row for each, tells.
Each block is then read by itself. Only the records that cross from one block
into the next, at most one a block, are put together by a shuffle.

Files are UTF-8 with an optional byte-order mark and begin with a header.
Quotes stand around whole fields only, and are doubled inside. An empty
unquoted field is NULL and an empty quoted one is ''.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.sources.tables import stored

csv.field_size_limit(sys.maxsize)

# Ship this module's code with tasks so workers need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: ``fields`` is a whole record; ``piece`` is a part of one that crosses blocks, and ``opens`` tells if it is the first.
RECORDS = "file string, block bigint, place bigint, fields array<string>, piece string, opens boolean"
ARROW = pa.schema([("file", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("fields", pa.list_(pa.string())), ("piece", pa.string()), ("opens", pa.bool_())])
BATCH_ROWS = 5_000


def _text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def parse(text: str) -> Iterator[list[str | None]]:
    """The records of CSV text; blank lines are none."""
    return (r for r in csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL) if r)


class BlockReader:
    """Cuts the lines of one block into records and the pieces at its ends."""

    def __init__(self, file: str, block: int, inside: bool):
        self.file, self.block, self.inside = file, block, inside
        self.crossing = inside  # the first record began in an earlier block
        self.held: list[str] = []
        self.place = 0

    def _piece(self, opens: bool) -> tuple:
        return self.file, self.block, self.place, None, "\n".join(self.held), opens

    def read(self, lines: pa.Array) -> Iterator[tuple]:
        quotes = pc.count_substring(lines, '"').to_numpy()
        inside = (np.cumsum(quotes) + self.inside) % 2  # after each line
        whole, texts = np.flatnonzero(inside == 0), lines.to_pylist()
        self.inside = bool(inside[-1])
        if not len(whole):
            self.held += texts
            return
        start = 0
        if self.crossing:
            start = int(whole[0]) + 1
            self.held += texts[:start]
            yield self._piece(False)
            self.crossing, self.held = False, []
        end = int(whole[-1]) + 1
        text = "\n".join([*self.held, *texts[start:end]])
        for fields in parse(text.removeprefix("\ufeff") if self.block == self.place == 0 else text):
            yield self.file, self.block, self.place, fields, None, None
            self.place += 1
        self.held = texts[end:]

    def finish(self) -> Iterator[tuple]:
        if self.held:
            yield self._piece(not self.crossing)


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Lines come in file order, a block at a time."""
    reader = None
    for batch in batches:
        file, block = batch["file"].dictionary_encode().indices.to_numpy(), batch["block"].to_numpy()
        starts = np.flatnonzero(np.append(True, (file[1:] != file[:-1]) | (block[1:] != block[:-1]))).tolist()
        for a, b in zip(starts, [*starts[1:], len(batch)]):
            key = batch["file"][a].as_py(), int(block[a])
            if reader is None or key != (reader.file, reader.block):
                if reader:
                    yield from reader.finish()
                reader = BlockReader(*key, batch["inside"][a].as_py())
            yield from reader.read(batch["value"].slice(a, b - a))
    if reader:
        yield from reader.finish()


def _in_batches(rows: Iterator[tuple], kind: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kind.types, strict=True)], schema=kind)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kind.types, strict=True)], schema=kind)


def read_split_csv(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """The ``columns`` of all records below ``paths``, found by header name, and ``file``: the path a record came from.

    Values are unchanged. Columns that a file lacks are NULL, as are the last
    ones of a short record; more fields than the header has are dropped. The
    records are kept as a table in the shared work folder.
    """
    lines = _text_lines(spark, paths)
    quotes = lines.groupBy("file", "block").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    before = F.coalesce(F.sum("quotes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # At most one row for each block of the input, and only for blocks that begin inside a field.
    inside = stored(quotes.withColumn("before", before).where("before % 2 = 1").select("file", "block", F.lit(True).alias("inside")), "csv_blocks")
    marked = lines.join(F.broadcast(inside), ["file", "block"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    found = stored(marked.mapInArrow(lambda batches: _in_batches(_read_blocks(batches), ARROW), RECORDS), "csv_records")

    in_order = Window.partitionBy("file").orderBy("block", "opens")
    pieces = found.where("piece IS NOT NULL").withColumn("record", F.sum(F.col("opens").cast("int")).over(in_order))
    joined = pieces.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("block", "opens", "place", "piece"))).alias("parts"))
    texts = joined.select("file", F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["place"].alias("place"), F.array_join("parts.piece", "\n").alias("piece"))

    def parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file, block, place, fields, None, None)
            for batch in batches
            for file, block, place, text in zip(*(batch[c].to_pylist() for c in ("file", "block", "place", "piece")), strict=True)
            for fields in parse(text.removeprefix("\ufeff") if block == place == 0 else text)
        )
        return _in_batches(rows, ARROW)

    records = found.where("piece IS NULL").unionByName(texts.mapInArrow(parse_pieces, RECORDS)).select("file", "block", "place", "fields")
    first = (F.col("block") == 0) & (F.col("place") == 0)
    headers = records.where(first).select("file", F.col("fields").alias("header"))
    # One row for each file; joined by shuffle, all records of a large file would meet in one task.
    named = records.where(~first).join(F.broadcast(headers), "file")
    return named.select(*[F.get("fields", F.nullif(F.array_position("header", c), F.lit(0)).cast("int") - 1).alias(c) for c in columns], "file")
