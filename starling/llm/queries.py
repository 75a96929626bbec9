"""The corpus operators applied to whole tables under a folder.

Each function reads ``<base_dir>/<table>.parquet`` and returns one row per
input row (or piece, or match) with digests instead of bulky values, so that
results are easy to compare and store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import lines, neighbours, packing, quality, resampling, search, simhash, suffixes, tokens, toxicity, urls
from starling.llm import personal_data as pii
from starling.sources.tables import read_table, stored

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; one document in five is held out from training."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scored = toxicity.score_toxicity(docs, ["doc_id"], model)
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages",
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing every repeated 200-byte string leaves of each document."""
    docs = read_table(spark, base_dir, "documents")
    cut = suffixes.remove_repeats(docs.select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Block or allow every page by listed URL rules, and by rules mined from them."""
    return urls.judge_urls(read_table(spark, base_dir, "pages"), ["page_id"], URL_RULES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def page_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of every page without the lines that its host repeats on many pages."""
    pages = read_table(spark, base_dir, "pages")
    texts = pages.select("page_id", lines.url_host(F.col("url")).alias("host"), lines.html_text(F.col("html")).alias("text"))
    return lines.drop_site_boilerplate(stored(texts, "page_texts"), "host")  # pages are parsed once


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_codings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and what they decode to, as digests."""
    return tokens.coding_digests(read_table(spark, base_dir, "documents"), ["doc_id"])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of surface defects in every document, and whether it is good enough to keep."""
    judged = quality.judge_quality(read_table(spark, base_dir, "documents"), ["doc_id"])
    traits = [F.col("traits")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *traits, "base_failed", "kept", "quality")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to judge what a corpus gives away."""
    return search.search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn in favour of those worded like the benchmark."""
    return resampling.resample_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, cards and phone numbers in every document."""
    docs = read_table(spark, base_dir, "documents")
    found = pii.find_personal_data(docs, ["doc_id"], pii.fit_tagger(docs))
    counts = [F.size(pii.of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"), pii.span_list(pii.in_order("base", "added")).alias("spans"))
