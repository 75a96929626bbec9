"""Ordered per-key operations that stay balanced when one key is huge.

``lag`` and ``row_number`` over ``Window.partitionBy(key)`` put every row of a
key in one task. A scheduling bot that writes a tenth of all posts, or a viral
post with millions of replies, then serialises the whole job behind one task.
Adaptive execution splits skewed joins, not windows.

These helpers first look for *hot* keys. Where there are none, they are plain
windows. Otherwise the rows of hot keys are range-partitioned by key and sort
order, so that each key becomes a run of pieces of about equal size, however
many of its rows share a minute or a second. The window runs per key and piece.
What a piece needs from the earlier ones (the last row, a count, a total) is
carried over by a small table: ranges are in key order, so there are at most as
many pieces as ranges and hot keys together, and the table can be broadcast.

Rows that tie on all columns of the sort order are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.sources.tables import stored

_PIECE = "_seq_piece"

# At most this many keys per shuffle partition are split. Any other key has
# fewer rows than each of them, so only a small part of one partition's share.
HOT_KEYS_PER_PARTITION = 4
# Keys with no more rows than this are never split: one task sorts them easily.
MIN_HOT_ROWS = 1_000_000


def largest_keys(counts: DataFrame, min_rows: int = MIN_HOT_ROWS) -> list:
    """The keys with the most rows, of those with more than ``min_rows``.

    ``counts`` has one row per key: the key, then its number of rows.
    """
    key, rows = counts.columns
    most = HOT_KEYS_PER_PARTITION * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = counts.where(F.col(rows) > min_rows).orderBy(F.col(rows).desc()).limit(most)
    return [r[0] for r in top.select(key).collect()]


def hot_keys(df: DataFrame, key: str, min_rows: int = MIN_HOT_ROWS) -> list:
    """Values of ``key``, NULL included, that hold very many rows of ``df``."""
    return largest_keys(df.groupBy(key).agg(F.count(F.lit(1)).alias("_seq_rows")), min_rows)


class _Pieces:
    """``df`` with hot keys cut into pieces, and a window over each key and piece."""

    def __init__(self, df: DataFrame, key: str, order: list[str], hot: list | None):
        self.key, self.hot_rows = key, None
        hot = hot_keys(df, key) if hot is None else hot
        self.rows = df.withColumn(_PIECE, F.lit(0))
        if hot:
            known = [k for k in hot if k is not None]
            is_hot = F.coalesce(F.col(key).isin(known), F.lit(None in hot))
            ranges = df.where(is_hot).repartitionByRange(key, *order).withColumn(_PIECE, F.spark_partition_id())
            # Stored, as ranges come from a sample and may differ when computed again.
            self.hot_rows = stored(ranges, "hot_rows")
            self.rows = self.rows.where(~is_hot).unionByName(self.hot_rows)
        in_order = [F.col(c).asc_nulls_first() for c in order]
        self.window = Window.partitionBy(key, *([_PIECE] if hot else [])).orderBy(*in_order)

    def carry(self, rows: DataFrame, of_piece: Column, before: str) -> DataFrame:
        """Add ``_seq_carry``: ``of_piece`` of the key's earlier pieces, by the window function ``before``."""
        if self.hot_rows is None:
            return rows.withColumn("_seq_carry", F.lit(None))
        pieces = self.hot_rows.groupBy(F.col(self.key).alias("_seq_key"), F.col(_PIECE).alias("_seq_no")).agg(of_piece.alias("_seq_of"))
        earlier = F.expr(f"{before} OVER (PARTITION BY _seq_key ORDER BY _seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
        carried = pieces.select("_seq_key", "_seq_no", earlier.alias("_seq_carry"))
        same = F.col(self.key).eqNullSafe(F.col("_seq_key")) & (F.col(_PIECE) == F.col("_seq_no"))
        return rows.join(F.broadcast(carried), same, "left").drop("_seq_key", "_seq_no")


def split_lag(df: DataFrame, key: str, order: list[str], values: list[str], prefix: str = "prev_", hot: list | None = None) -> DataFrame:
    """Add ``<prefix><v>``: value ``v`` on the previous row of the same key.

    Rows of a key are ordered by ``order`` ascending, NULLs first; the first
    row of a key gets NULL. ``hot`` may pass in the result of :func:`hot_keys`
    when several calls share a key.
    """
    pieces = _Pieces(df, key, order, hot)
    previous = F.lag(F.struct(*values)).over(pieces.window)
    rows = pieces.rows.withColumn("_seq_in", previous)
    rows = pieces.carry(rows, F.max_by(F.struct(*values), F.struct(*order)), "last_value(_seq_of)")
    found = F.coalesce("_seq_in", "_seq_carry")
    return rows.withColumns({f"{prefix}{v}": found[v] for v in values}).drop(_PIECE, "_seq_in", "_seq_carry")


def _split_total(df: DataFrame, key: str, order: list[str], value: Column, hot: list | None, name: str, kind: str) -> DataFrame:
    pieces = _Pieces(df, key, order, hot)
    so_far = F.sum(value).over(pieces.window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = pieces.carry(pieces.rows.withColumn("_seq_in", so_far), F.sum(value), "sum(_seq_of)")
    total = F.when(F.col("_seq_carry").isNull(), F.col("_seq_in")).otherwise(F.col("_seq_carry") + F.coalesce("_seq_in", F.lit(0)))
    return rows.withColumn(name, total.cast(kind)).drop(_PIECE, "_seq_in", "_seq_carry")


def split_row_number(df: DataFrame, key: str, order: list[str], name: str = "row_number", hot: list | None = None) -> DataFrame:
    """Add ``name``: 1..n within each key, by ``order`` ascending, NULLs first."""
    return _split_total(df, key, order, F.lit(1), hot, name, "int")


def split_running_sum(df: DataFrame, key: str, order: list[str], value: str, name: str = "running_sum", hot: list | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to this one, as a bigint.

    Same ordering rules as :func:`split_row_number`. NULLs count nothing.
    """
    return _split_total(df, key, order, F.col(value).cast("bigint"), hot, name, "bigint")


def split_latest(df: DataFrame, key: str, order: list[str], value: str, name: str = "latest", hot: list | None = None) -> DataFrame:
    """Add ``name``: the last ``value`` that is not NULL on the key's rows up to this one.

    Same ordering rules as :func:`split_row_number`. With two kinds of rows in
    ``df``, of which one has values, this looks up the state at a moment.
    """
    pieces = _Pieces(df, key, order, hot)
    so_far = pieces.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = pieces.rows.withColumn("_seq_in", F.last(value, ignorenulls=True).over(so_far))
    last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    rows = pieces.carry(rows, last, "last_value(_seq_of, true)")
    return rows.withColumn(name, F.coalesce("_seq_in", "_seq_carry")).drop(_PIECE, "_seq_in", "_seq_carry")
