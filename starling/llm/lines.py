"""Boilerplate lines, found by how many of a site's pages repeat them.

A line that occurs on a large share of one site's pages (menus, notices,
footers) is boilerplate there, however rare it is elsewhere; the same line on
a site that uses it once stays.

Why this scales: the counts are partial aggregates over line hashes. A page
has a limited number of lines, so only about ``lines per page / ratio`` lines
of a site can exceed the ratio - a site's boilerplate list does not grow with
its number of pages, and pages look their site's list up in one join. The lists are
stored first, so their size is known before any page moves: below the session's
limit Spark broadcasts them and no text is shuffled; otherwise it splits the
rows of a large site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.sources.tables import stored

INLINE = r"(?is)<(?:script\b.*?</script>|style\b.*?</style>|!--.*?-->|/?(?:a|b|i|u|em|strong|span|small|code)\b[^>]*>)"
BREAKS = r"(?:<[^>]*>|\n)\s*"


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased: between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    return lower_ascii(F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def html_text(html: Column) -> Column:
    """The visible text of a page, one line per block element."""
    lines = F.split(F.regexp_replace(html, INLINE, ""), BREAKS)
    return F.array_join(F.array_remove(lines, ""), "\n")


def drop_site_boilerplate(pages: DataFrame, site: str, text: str = "text", ratio: float = 0.1) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``, and ``removed_lines`` added.

    A line (trimmed of blanks) is dropped where it occurs on more than
    ``ratio`` of its site's distinct page texts, and on two of them at least,
    as one page repeats nothing. Exact copies of a page count once, so a page
    that was crawled often is no boilerplate. NULL sites form one site of their
    own; NULL texts stay NULL; empty lines always stay. Every input row gives
    one output row.
    """
    body = F.col(f"`{text}`")
    where = F.coalesce(F.xxhash64(F.col(f"`{site}`")), F.lit(0))
    hashes = lambda t: F.transform(F.split(t, "\n"), lambda x: F.xxhash64(F.btrim(x, F.lit(" \t\r"))))
    blank = F.xxhash64(F.lit(""))
    own = pages.where(body.isNotNull()).select(where.alias("s"), F.xxhash64(body).alias("p"), F.array_distinct(hashes(body)).alias("l"))
    totals = own.select("s", "p").distinct().groupBy("s").agg(F.count(F.lit(1)).alias("pages"))
    seen = own.select("s", "p", F.explode("l").alias("line")).where(F.col("line") != blank).distinct()
    common = seen.groupBy("s", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    boilerplate = (
        common.join(totals, "s")
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy("s")
        .agg(F.collect_list("line").alias("__drop"))
        .withColumnRenamed("s", "__site")
    )
    boilerplate = stored(boilerplate, "site_boilerplate")

    def kept(lines: Column) -> Column:
        return F.filter(lines, lambda x: ~F.array_contains(F.col("__drop"), F.xxhash64(F.btrim(x, F.lit(" \t\r")))))

    joined = pages.withColumn("__site", where).join(boilerplate, "__site", "left")
    lines = F.split(body, "\n")
    after = F.when(F.col("__drop").isNull(), body).otherwise(F.array_join(kept(lines), "\n"))
    removed = F.when(F.col("__drop").isNull() | body.isNull(), 0).otherwise(F.size(lines) - F.size(kept(lines)))
    columns = [after.alias(text) if c == text else F.col(f"`{c}`") for c in pages.columns if c != "removed_lines"]
    return joined.select(*columns, removed.cast("long").alias("removed_lines"))
