"""Documents and their token counts in flat token files that have no index.

A token file is a plain run of fixed-width ids in which an end-of-document id
closes each document. Every block of a file is searched on its own with one
vectorised comparison; a prefix scan over the blocks' sizes and last
separators then stitches the documents that cross block borders. Token data
is never shuffled - only each block's separator positions are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.sources.tables import local_path

CHUNK = 1024
BLOCKS = "file string, block long, data binary"


def read_token_blocks(spark: SparkSession, path: str, block_bytes: int = 4 << 20, id_bytes: int = 2) -> DataFrame:
    """(file, block, data) of binary token files of any length; every task reads only its own byte ranges.

    Files on a mounted disk are read in blocks of ``block_bytes``, a multiple of
    ``id_bytes``. In other stores see :func:`_stored_blocks`.
    """
    files = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "length")  # lists files, reads none
    mounted = F.col("file").startswith("file:")
    ranges = files.where(mounted).select("file", F.explode(F.sequence(F.lit(0), F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / block_bytes))).alias("block"))
    tasks = max(spark.sparkContext.defaultParallelism, ranges.count() // 16)

    def read(batches):
        for batch in batches:
            for file, block in zip(*(batch[c].to_pylist() for c in ("file", "block")), strict=True):
                with open(local_path(file), "rb") as f:
                    f.seek(block * block_bytes)
                    yield pa.RecordBatch.from_pydict({"file": [file], "block": [block], "data": [f.read(block_bytes)]})

    blocks = ranges.repartition(tasks).mapInArrow(read, BLOCKS)
    for file, length in files.where(~mounted & (F.col("length") > 0)).collect():
        blocks = blocks.unionByName(_stored_blocks(spark, file, length, block_bytes, id_bytes))
    return blocks


def _stored_blocks(spark: SparkSession, file: str, length: int, block_bytes: int, id_bytes: int) -> DataFrame:
    """The blocks of one file in any store that Spark reads.

    Hadoop splits a file only into records of one size, so a block is the
    largest part up to ``block_bytes`` that divides the file; a file whose
    length has small divisors only is read in many small blocks.
    """
    ids = length // id_bytes
    size = id_bytes * next(n for n in range(max(1, min(ids, block_bytes // id_bytes)), 0, -1) if ids % n == 0)
    records = spark.sparkContext.newAPIHadoopFile(
        file, "org.apache.spark.input.FixedLengthBinaryInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.BytesWritable",
        conf={"org.apache.spark.input.FixedLengthBinaryInputFormat.recordLength": str(size)},
    )
    return spark.createDataFrame(records.map(lambda r: (file, r[0], bytearray(r[1]))), BLOCKS)


def count_document_tokens(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """One row per document: ``file``, ``start`` (ids of the file before it) and ``n_tokens``.

    ``blocks`` holds (file, block, data): ``data`` is a whole number of ids of
    type ``dtype``, and blocks of a file are ordered by number. The separator
    is not counted. Two separators in a row enclose a document of no tokens;
    ids after a file's last separator are a document too. NULL data is an
    empty block, and rows with a NULL file belong to one file of that name.
    """

    def search(batches):
        for batch in batches:
            ids = [np.frombuffer(x or b"", dtype) for x in batch["data"].to_pylist()]
            found = [np.flatnonzero(x == separator) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["block"], pa.array(map(len, ids), pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                names=["file", "block", "size", "found"],
            )

    chosen = blocks.select(F.col("file").cast("string"), F.col("block").cast("long"), "data")
    found = chosen.mapInArrow(search, "file string, block long, size long, found array<long>")
    # Scan within chunks of blocks and then over the chunks, so that one large file is no single task.
    found = found.withColumn("chunk", F.floor(F.col("block") / CHUNK))
    in_chunk = Window.partitionBy("file", "chunk").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("start", F.coalesce(F.sum("size").over(in_chunk), F.lit(0)))
    found = found.withColumn("last", F.col("start") + F.array_max("found"))
    found = found.withColumn("before", F.max("last").over(in_chunk))
    chunks = found.groupBy("file", "chunk").agg(F.sum("size").alias("c_size"), F.max("last").alias("c_last"))
    over_file = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("c_start", F.coalesce(F.sum("c_size").over(over_file), F.lit(0)))
    chunks = chunks.withColumn("c_before", F.max(F.col("c_start") + F.col("c_last")).over(over_file))
    carries = chunks.select(F.col("file").alias("c_file"), F.col("chunk").alias("c_chunk"), "c_start", "c_before")
    joined = found.join(carries, F.col("file").eqNullSafe(F.col("c_file")) & (F.col("chunk") == F.col("c_chunk")))
    previous = F.coalesce(F.col("c_start") + F.col("before"), F.col("c_before"), F.lit(-1))
    ends = F.transform("found", lambda x: x + F.col("c_start") + F.col("start"))
    closed = joined.select("file", previous.alias("previous"), ends.alias("ends")).select(
        "file",
        F.explode(
            F.transform("ends", lambda e, i: F.struct((F.when(i > 0, F.get("ends", i - 1)).otherwise(F.col("previous")) + 1).alias("start"), e.alias("end")))
        ).alias("d"),
    )
    tails = (
        chunks.groupBy("file")
        .agg(F.sum("c_size").alias("end"), F.coalesce(F.max(F.col("c_start") + F.col("c_last")) + 1, F.lit(0)).alias("start"))
        .where(F.col("start") < F.col("end"))
    )
    return closed.select("file", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens")).unionByName(
        tails.select("file", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
    )
