"""Remove site boilerplate: lines that a large share of a site's pages repeat.

For every site, the pages that hold a line are divided by the site's pages;
a line above ``ratio`` is boilerplate there and goes from all of the site's
texts. A line that is common elsewhere stays where it is rare. Pages with equal
texts count as one page, so copying a page doesn't turn its content into
boilerplate.

A site has at most (mean distinct lines of a page) / ratio such lines, so
they travel as one short array per site, while texts stay where they are
unless the planner finds that table too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import written
from tidemark.session import table_path

RATIO = 0.1
MIN_PAGES = 4


def _line_code(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site with boilerplate: ``site`` and ``codes``, the hashes of its lines.

    Only lines with text count, once per page, and equal texts of a site are
    one page. A line must be on at least ``min_pages`` pages, so that a site of
    one page keeps its text.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    codes = F.array_distinct(F.transform(F.coalesce(lines, F.array().cast("array<string>")), _line_code))
    # The text's hash tells pages with equal lines in another order or spacing apart.
    distinct = docs.select(F.col("source").alias("site"), F.xxhash64("text").alias("page"), codes.alias("codes")).distinct()
    pages = distinct.select("site", F.explode(F.array_append("codes", F.lit(None))).alias("code"))
    # Each page also adds one null code, so the null row of a site counts its pages.
    counts = written(pages.groupBy("site", "code").agg(F.count("*").alias("pages")).filter(F.col("code").isNull() | (F.col("pages") >= min_pages)), "line-counts")
    totals = counts.filter("code IS NULL").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    common = counts.filter("code IS NOT NULL").join(totals, F.col("site").eqNullSafe(F.col("of")))
    return common.filter(F.col("pages") > ratio * F.col("total")).groupBy("site").agg(F.collect_list("code").alias("codes"))


def drop_boilerplate(docs: DataFrame, ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` with boilerplate lines gone from ``text``, plus ``n_lines`` and ``n_dropped``.

    ``source`` names the site; rows without one form a site of their own.
    Null and empty texts stay as they are, rows that repeat a site's text count
    as one page, and all other columns pass through.
    """
    common = written(boilerplate_lines(docs.select("source", "text"), ratio, min_pages), "boilerplate")
    common = common.select(F.struct("site", "codes").alias("_boilerplate"))
    joined = docs.join(common, docs["source"].eqNullSafe(F.col("_boilerplate.site")), "left")
    lines = F.split(docs["text"], "\n")
    left = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains("_boilerplate.codes", _line_code(line)))
    left = F.when(F.col("_boilerplate").isNull(), lines).otherwise(left)
    result = joined.select(
        *(docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")),
        F.array_join(left, "\n").alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(lines) - F.size(left), F.lit(0)).alias("n_dropped"),
    )
    return result


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that its source repeats on many documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "source", "text")
    return drop_boilerplate(docs)
