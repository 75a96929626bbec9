"""Streams over a table give the same rows whether it is one file or a folder of part files."""

from oracle import data_dir, spark_rows
from starling.streaming import queries


def test_folder_tables(spark, scratch):
    small = data_dir("sf0.001")
    for name in ("posts", "export_files", "landing_objects"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query in (queries.streaming_posts_per_user_day, queries.streaming_export_ingest, queries.landing_ledger_stream):
        assert spark_rows(query(spark, scratch)) == spark_rows(query(spark, small)) != []


def test_export_names_with_exclamation_marks(spark, scratch):
    # The two file names are made up for this test.
    files = spark.read.parquet(f"{data_dir('sf0.001')}/export_files.parquet").where("lower(path) like '%.csv'").limit(1)
    for i in (1, 2):
        renamed = files.selectExpr(f"'exports/raw/2022-11-03 a!{i}.csv' as path", "modified_at", "size_bytes", "content")
        renamed.coalesce(1).write.mode("append").parquet(f"{scratch}/export_files.parquet")
        got = queries.streaming_export_ingest(spark, scratch, job_root=f"{scratch}/job")
    assert got.select("source_file").distinct().count() == 2
