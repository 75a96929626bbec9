"""The stages of the corpus pipeline on repeated rows and rows without ids."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_stays(spark, prose):
    a, b, c, d = (prose(120) for _ in range(4))
    rows = [(5, a), (5, a), (None, a), (7, a), (None, b), (None, b), (3, c), (None, d), (4, prose(120))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumns({c: F.lit(1) for c in ("__row", "row", "doc")})
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(5, a), (None, b), (3, c), (None, d), rows[-1]], key=str)


def test_repeated_documents_are_packed_once(spark, prose, scratch):
    texts = [prose(120).capitalize() + "." for _ in range(40)]
    rows = [*enumerate(texts), (0, texts[0]), (1, texts[1]), (None, texts[2]), *[(None, prose(120).capitalize() + ".")] * 2]
    docs = spark.createDataFrame([(i, t, f"source {n}", len(t)) for n, (i, t) in enumerate(rows)], "doc_id long, text string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in packed if r.doc_id is not None) == list(range(40))
    assert len(packed) == 41 and min(r.length for r in packed) > 100  # none was emptied
