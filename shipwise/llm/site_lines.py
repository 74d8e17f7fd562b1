"""Removal of lines that repeat across the pages of a site.

A line's frequency is the number of the site's pages that hold it, over all
pages of the site.  Menus, notices and slogans stand on many of a site's
pages; lines above the boilerplate ratio are dropped from every page.  Pages
with the same lines count as one, so that copies of a text don't make it
boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.frames import small_side


def _line_key(line: Column) -> Column:
    """96 bits of hash stand for a line, without white space around it."""
    bare = F.trim(line)
    return F.struct(F.xxhash64(bare).alias("a"), F.hash(bare).alias("b"))


def site_boilerplate(pages: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """Keys of each site's boilerplate lines: ``site, lines`` (an array).

    ``pages`` has ``site`` and ``text``.  At most (lines per page) /
    ``max_ratio`` lines of a site can exceed the ratio, so the arrays stay
    short however many pages a site has.
    """
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    distinct = pages.select("site", keys.alias("keys")).distinct()
    on_pages = (
        distinct.select("site", F.explode("keys").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    )
    totals = distinct.groupBy(F.col("site").alias("_site")).agg(F.count(F.lit(1)).alias("total"))
    frequent = on_pages.where(F.col("n") >= min_pages).join(totals, F.col("site").eqNullSafe(F.col("_site")))
    return frequent.where(F.col("n") > F.col("total") * max_ratio).groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(
    documents: DataFrame, site: str = "source", max_ratio: float = 0.08, min_pages: int = 5
) -> DataFrame:
    """Drop lines that stand on more than ``max_ratio`` of a site's pages.

    Returns ``row`` (all columns of ``documents``, untouched), ``text`` (the
    lines that stay, in order), ``n_lines`` and ``n_dropped``.  Lines on
    fewer than ``min_pages`` pages stay, so small sites keep their text.
    Blank lines always stay.  Null is a site of its own; null texts stay null
    and have no lines; copies of a text count as one page.
    """
    pages = documents.select(F.col(site).alias("site"), "text")
    boilerplate = small_side(site_boilerplate(pages, max_ratio, min_pages))
    rows = documents.select(F.struct("*").alias("row"))
    joined = rows.join(boilerplate, F.col(f"row.{site}").eqNullSafe(F.col("site")), "left")
    stays = lambda line: (F.trim(line) == "") | ~F.array_contains("lines", _line_key(line))
    lines = F.split("row.text", "\n")
    kept = joined.select(
        "row", F.coalesce(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(F.col("lines").isNull(), lines).otherwise(F.filter(lines, stays)).alias("kept"),
    )
    n_kept = F.coalesce(F.size("kept"), F.lit(0))
    return kept.select(
        "row", F.array_join("kept", "\n").alias("text"), F.greatest("n_lines", F.lit(0)).alias("n_lines"),
        (F.col("n_lines") - n_kept).alias("n_dropped"),
    )


def site_line_report(documents: DataFrame, **rules) -> DataFrame:
    """Every document's text without its site's boilerplate lines, with the
    number of lines it had and lost."""
    cleaned = drop_site_lines(documents, **rules)
    return cleaned.select("row.doc_id", "row.source", "text", "n_lines", "n_dropped")
