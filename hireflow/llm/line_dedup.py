"""Removing the lines that a web site repeats on many of its pages.

A menu, a cookie notice or a footer stands on a large share of a site's pages,
an article's lines on one or two. So for every site (host) each line's share
of pages is measured, and lines above a given share are dropped from all its
pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.text import table

# Ends of lines in a page: line feeds, scripts and style sheets as a whole, and
# every tag but those that only mark up words within a line.
_LINE_ENDS = (r"(?is)(?=[<\n])(?:<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
              r"|<(?!/?(?:a|abbr|b|code|em|font|i|small|span|strong|sub|sup|u)\b)[^<>]*+>|\n)")
_INLINE_TAG = r"<[^<>]*+>"
_SPACE = " \t\n\x0b\f\r"
# Each host's pages are spread over so many keys where they meet its repeated lines.
HOST_PARTS = 32


def page_lines(html: Column) -> Column:
    """The non-empty lines of text of a page, trimmed, in order; none for NULL."""
    lines = F.split(F.coalesce(html, F.lit("")), _LINE_ENDS)
    return F.filter(F.transform(lines, lambda x: F.btrim(F.regexp_replace(x, _INLINE_TAG, ""), F.lit(_SPACE))), lambda x: x != "")


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL; '' where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1),
                              F.lit("")))


def _mark(line: Column) -> Column:
    """128 bits that stand for a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def boilerplate_lines(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """(host, boilerplate): marks of the lines that more than `max_share` of a
    host's pages carry, on at least `min_pages` pages.

    A host's list holds fewer than (mean distinct lines per page / max_share)
    marks, however many pages it has.
    """
    marks = pages.select("host", F.explode(F.array_distinct(F.transform("lines", _mark))).alias("mark"))
    carried = marks.groupBy("host", "mark").agg(F.count(F.lit(1)).alias("carriers")).where(F.col("carriers") >= min_pages)
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    return (carried.join(sizes, "host").where(F.col("carriers") > max_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("mark").alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, max_share: float = 0.3, min_pages: int = 3) -> DataFrame:
    """`pages` (page_id, url, html; other columns are ignored) without their sites' repeated lines.

    Returns one row per input row: page_id, host, text (the lines that stay,
    each ended by a line feed but the last), n_lines and n_dropped. Lines are
    compared exactly after trimming; a line repeated within a page counts once
    for it. Pages without a host belong to no site and keep all lines, and a
    NULL page has none.
    """
    lines = pages.select("page_id", host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines"))
    repeated = boilerplate_lines(lines.where("host <> ''"), max_share, min_pages)
    # Pages without a host match nothing and are dealt out one by one.
    own = F.xxhash64("page_id")
    lines = lines.withColumn("part", F.when(F.col("host") == "", own).otherwise(F.pmod(own, F.lit(HOST_PARTS))))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_PARTS - 1).cast("long")))
    found = lines.join(repeated.withColumn("part", parts), ["host", "part"], "left")
    stays = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("boilerplate", _mark(x))))
    return (found.select("page_id", "host", F.size("lines").cast("long").alias("n_lines"), stays.alias("stays"))
            .select("page_id", "host", F.array_join("stays", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("stays")).alias("n_dropped")))


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page's text without the lines its site repeats."""
    return drop_boilerplate(table(spark, folder, "pages"))
