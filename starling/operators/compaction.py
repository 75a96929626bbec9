"""Hourly compaction: which hours to rebuild and what each archive holds.

An archive holds every valid current landing file of its (event, date,
hour), bodies in binary path order, each non-empty body ended by a newline.
Rebuilding a touched hour from all of its files - instead of appending to the
old archive - makes a rerun or a replayed batch harmless and never loses the
earlier files of the hour.

The functions here return the archive *content* as a column, which is what a
report or a test compares. The writer in :mod:`starling.plans.compaction_job`
never builds that string: it streams the ordered bodies of each hour into one
gzip file per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.functions import ensure_trailing_newline
from starling.operators.landing import HOUR_KEY, deleted_file_guard
from starling.sources.landing import (
    archives_by_hour,
    current_files_in_hours,
    valid_current_files,
    with_archive_flag,
)


def _ordered_concat(pieces: Column, sort_key: Column) -> Column:
    """Concatenate collected (path, piece) structs in binary path order."""
    entries = F.sort_array(F.collect_list(F.struct(sort_key.alias("k"), pieces.alias("p"))))
    return F.array_join(F.transform(entries, lambda e: e["p"]), "")


def _header_once_piece(body: Column, first: Column) -> Column:
    """The first file's body whole; later bodies without their first line."""
    rest = F.when(F.locate("\n", body) > 0, F.substr(body, F.locate("\n", body) + 1)).otherwise(F.lit(""))
    return ensure_trailing_newline(F.when(first, body).otherwise(rest))


def hour_contents(files: DataFrame, header: str = "all") -> DataFrame:
    """Per event hour: file_count and content of the given current files.

    ``header='all'`` keeps every body whole; ``'once'`` keeps the header line
    of the first non-empty body only.
    """
    if header == "all":
        return files.groupBy(*HOUR_KEY).agg(
            F.count(F.lit(1)).alias("file_count"),
            _ordered_concat(ensure_trailing_newline(F.col("body")), F.col("path")).alias("content"),
        )
    if header != "once":
        raise ValueError(f"unknown header mode {header!r}")
    from pyspark.sql import Window

    nonempty = files.where(F.col("body").isNotNull() & (F.col("body") != ""))
    w = Window.partitionBy(*HOUR_KEY).orderBy("path")
    ranked = nonempty.withColumn("first", F.row_number().over(w) == 1)
    content = ranked.groupBy(*HOUR_KEY).agg(
        _ordered_concat(_header_once_piece(F.col("body"), F.col("first")), F.col("path")).alias("content")
    )
    counts = files.groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("file_count"))
    return counts.join(content, HOUR_KEY, "left").select(
        *HOUR_KEY, "file_count", F.coalesce(F.col("content"), F.lit("")).alias("content")
    )


def hours_to_rebuild(objects: DataFrame, archives: DataFrame, since=None) -> DataFrame:
    """Touched hours (valid current files modified since the cut-off) minus guarded ones."""
    files = valid_current_files(objects)
    if since is not None:
        files = files.where(F.col("modified_at") >= F.lit(since).cast("timestamp"))
    touched = files.select(*HOUR_KEY).distinct()
    guarded = deleted_file_guard(objects, archives).select(*HOUR_KEY)
    return touched.join(guarded, HOUR_KEY, "left_anti")


def hourly_compaction(objects: DataFrame, archives: DataFrame, since=None, header: str = "all") -> DataFrame:
    """One row per touched hour: file_count, content, archive_existed, target_key."""
    hours = hours_to_rebuild(objects, archives, since)
    files = current_files_in_hours(objects, hours)
    contents = hour_contents(files, header)
    return with_archive_flag(contents, archives).select(
        *HOUR_KEY, "file_count", "content", "archive_existed", "target_key"
    )


def late_file_merge(objects: DataFrame, archives: DataFrame) -> DataFrame:
    """Hours whose archive is older than one of their current files.

    Such late files are folded in by rebuilding the hour from all of its
    files, so earlier files stay and late ones take their path position.
    """
    files = valid_current_files(objects)
    arch = archives_by_hour(archives).groupBy(*HOUR_KEY).agg(F.max("archive_modified_at").alias("archived_at"))
    late = (
        files.join(arch, HOUR_KEY, "inner")
        .where(F.col("modified_at") > F.col("archived_at"))
        .groupBy(*HOUR_KEY)
        .agg(F.count(F.lit(1)).alias("late_files"))
    )
    contents = hour_contents(current_files_in_hours(objects, late))
    return late.join(contents, HOUR_KEY, "inner").select(*HOUR_KEY, "late_files", "file_count", "content")


def resume_point(runs: DataFrame) -> DataFrame:
    """interval_start of the first run (by run_id) not in state 'success'; no row if none."""
    return (
        runs.where(F.col("state") != "success")
        .agg(F.min_by("interval_start", "run_id").alias("resume_from"))
        .where(F.col("resume_from").isNotNull())
    )


def compaction_resume_after_stop(runs: DataFrame, objects: DataFrame, archives: DataFrame) -> DataFrame:
    """Rebuild every hour touched since the first run that did not succeed.

    The resume point is one row; it is joined (broadcast, one row) to the
    files instead of being collected to the driver.
    """
    point = resume_point(runs)
    files = valid_current_files(objects)
    touched = (
        files.join(F.broadcast(point), F.col("modified_at") >= F.col("resume_from"), "inner")
        .select(*HOUR_KEY, "resume_from")
        .distinct()
    )
    guarded = deleted_file_guard(objects, archives).select(*HOUR_KEY)
    touched = touched.join(guarded, HOUR_KEY, "left_anti")
    contents = hour_contents(current_files_in_hours(objects, touched))
    out = with_archive_flag(contents.join(touched, HOUR_KEY, "inner"), archives)
    return out.select(*HOUR_KEY, "file_count", "content", "archive_existed", "target_key", "resume_from")
