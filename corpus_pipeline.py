"""Prepare a corpus for training: filter, clean, de-duplicate and pack documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and
returns documents for the next one; the last returns the packed pieces. Rows,
NULLs, repeated keys and extra columns are treated as the stage's operator says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import lines, packing, quality, simhash, suffixes
from starling.sources.tables import read_table, stored


def _wrapped(docs: DataFrame, *also: str) -> DataFrame:
    """``text``, the ``also`` columns, and all others inside ``doc``, where their names clash with none."""
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(others.alias("doc"), "text", *also)


def _unwrapped(found: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns with the new ``text``, and ``n_chars`` brought up to date."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject together."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return quality.judge_quality(rows, ["doc"]).where("kept").select("doc.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many of its documents."""
    return _unwrapped(lines.drop_site_boilerplate(_wrapped(docs, "source"), "source"), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last, and of rows that share an id one stays.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = stored(numbered, "numbered_documents")  # numbers must not change between reads
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id"), F.col("row"))
    groups = simhash.near_duplicates(rows.select(order.alias("order"), F.col("doc.text").alias("text")), "order")
    first = groups.where(F.col("order.row") == F.col("component_id.row")).select(F.col("order.row").alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that stand elsewhere too.

    A character of which a cut took some bytes goes as a whole.
    """
    cut = suffixes.remove_repeats(_wrapped(docs))
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return _unwrapped(cut.select("doc", text.alias("text")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored for the next."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, base_dir)
