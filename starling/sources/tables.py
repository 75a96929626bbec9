"""Readers for the Parquet tables the jobs start from.

Every reader returns a lazy DataFrame; Spark prunes unused columns and pushes
filters into the Parquet scan, so selecting a few columns of ``posts`` reads
only those column chunks.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

POST_COLUMNS = [
    "status_id",
    "user_id",
    "created_at",
    "screen_name",
    "text",
    "source",
    "reply_to_status_id",
    "reply_to_user_id",
    "is_quote",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posts")


def read_landing_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_objects")


def read_archive_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_objects")


def read_compaction_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "compaction_runs")


def read_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_files")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job state: checkpoints, stored tables, ledgers.

    Uses the cluster's ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint directory). Only a local session (``local[...]`` master, as in
    tests) may fall back to a fresh temporary folder; on a cluster a
    machine-local folder would not be shared, so the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        root = tempfile.mkdtemp(prefix="starling-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under :func:`work_root`, unique to this run of a job."""
    return "/".join([work_root(spark), "starling", *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts the lineage: later steps read the written rows instead of computing
    them again, and a lost executor costs only its own running tasks.
    """
    spark, path, cleanup = df.sparkSession, work_dir(df.sparkSession, name), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")  # the shuffles behind a written table are of no more use
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    table = spark.read.schema(df.schema).parquet(path)
    _STORED[table] = path
    return table


#: Where the tables of :func:`stored` lie, as long as they are in use.
_STORED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def forget(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        session = table.sparkSession
        path = session.sparkContext._jvm.org.apache.hadoop.fs.Path(_STORED.pop(table))
        path.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme, for code that must touch the local filesystem."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
