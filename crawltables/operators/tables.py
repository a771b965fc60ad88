"""The page and link tables a crawl produces: de-duplication, limits, ids, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import sanitize, ustrip
from .crawl import Crawl

__all__ = [
    "URL_LIMIT", "TITLE_LIMIT", "TEXT_BYTES_LIMIT", "assign_ids", "page_rows", "link_rows",
    "page_table", "link_table", "page_rejects", "link_rejects", "reject_rows", "enrich_links",
]

# Column limits of the page and link tables: VARCHAR(200) URLs and titles,
# and TEXT (65,535 bytes) page text.
URL_LIMIT = 200
TITLE_LIMIT = 200
TEXT_BYTES_LIMIT = 65535

_LOW_BITS = (1 << 33) - 1


def assign_ids(df: DataFrame, order_by: list, id_col: str, start: int = 0) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order_by`` order, without a one-task window.

    A global sort range-partitions the rows; within a partition the row's
    position comes from ``monotonically_increasing_id``.  Per-partition counts
    (one row per partition, so their size is bounded by the partition count)
    are turned into offsets and broadcast back.  The sorted rows are
    checkpointed first so both passes see the same partitions.  For unique
    keys the ids do not depend on the partitioning.
    """
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(start) + F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_mid", "_part", "_offset")
    )


def page_rows(crawl: Crawl) -> DataFrame:
    """One candidate row per visited URL over all jobs, sanitized, with visit counts.

    Columns: ``page_url, page_title, page_html_doc, page_content (NULL),
    page_link_num, first_layer, offered``.
    """
    visited = (
        crawl.rows()
        .where("visited")
        .groupBy("url")
        .agg(F.min("layer").alias("first_layer"), F.sum("requests").alias("offered"))
    )
    pages = crawl.site.pages.where("visited").select("url", "title", "text", "link_num")
    return visited.join(pages, "url").select(
        F.col("url").alias("page_url"),
        sanitize("title").alias("page_title"),
        sanitize("text").alias("page_html_doc"),
        F.lit(None).cast("string").alias("page_content"),
        F.col("link_num").alias("page_link_num"),
        "first_layer",
        "offered",
    )


def link_rows(crawl: Crawl) -> DataFrame:
    """One candidate row per ordered (visited URL, http link as found) pair over all jobs."""
    return (
        crawl.edges()
        .groupBy("page1_url", "page2_url")
        .agg(F.min("layer").alias("first_layer"), F.sum("edges").alias("offered"))
    )


def page_rejects(pages: DataFrame) -> DataFrame:
    """Adds ``reason``: the first limit a page row breaks (url, title, text), else NULL."""
    return pages.withColumn(
        "reason",
        F.when(F.length("page_url") > URL_LIMIT, "url")
        .when(F.length("page_title") > TITLE_LIMIT, "title")
        .when(F.octet_length("page_html_doc") > TEXT_BYTES_LIMIT, "text"),
    )


def link_rejects(links: DataFrame) -> DataFrame:
    """Adds ``reason``: 'url' when either URL is over the limit, else NULL."""
    return links.withColumn(
        "reason",
        F.when((F.length("page1_url") > URL_LIMIT) | (F.length("page2_url") > URL_LIMIT), "url"),
    )


def page_table(crawl: Crawl) -> DataFrame:
    """The de-duplicated page table with new ids, ordered by first layer then URL."""
    rows = page_rows(crawl)
    return assign_ids(rows, ["first_layer", "page_url"], "page_id").select(
        "page_id", "page_url", "page_title", "page_html_doc", "page_content", "page_link_num"
    )


def link_table(crawl: Crawl) -> DataFrame:
    """The de-duplicated link table with new ids; declared id and title columns stay NULL."""
    rows = link_rows(crawl)
    return assign_ids(rows, ["first_layer", "page1_url", "page2_url"], "link_id").select(
        "link_id",
        "page1_url",
        F.lit(None).cast("bigint").alias("page1_id"),
        F.lit(None).cast("string").alias("page1_title"),
        "page2_url",
        F.lit(None).cast("bigint").alias("page2_id"),
        F.lit(None).cast("string").alias("page2_title"),
        F.col("first_layer").cast("int").alias("first_layer"),
    )


def reject_rows(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Rejected page and link keys with the reason and how many visits or edges offered them."""
    p = page_rejects(pages).where(F.col("reason").isNotNull()).select(
        F.lit("page").alias("kind"),
        F.col("page_url").alias("page1_url"),
        F.lit(None).cast("string").alias("page2_url"),
        "reason",
        F.col("offered").cast("bigint").alias("offered"),
    )
    lk = link_rejects(links).where(F.col("reason").isNotNull()).select(
        F.lit("link").alias("kind"), "page1_url", "page2_url", "reason", F.col("offered").cast("bigint").alias("offered")
    )
    return p.unionByName(lk)


def enrich_links(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Fill page1/page2 id and title from ``pages`` (``page_id, page_url, page_title``).

    The source matches ``page1_url`` exactly; the target matches ``page2_url``
    stripped of Unicode white space.  ``pages`` must be unique by URL.
    """
    p1 = pages.select(
        F.col("page_url").alias("page1_url"), F.col("page_id").alias("page1_id"), F.col("page_title").alias("page1_title")
    )
    p2 = pages.select(
        F.col("page_url").alias("_target"), F.col("page_id").alias("page2_id"), F.col("page_title").alias("page2_title")
    )
    base = links.select("link_id", "page1_url", "page2_url").withColumn("_target", ustrip("page2_url"))
    return (
        base.join(p1, "page1_url", "left")
        .join(p2, "_target", "left")
        .select("link_id", "page1_url", "page1_id", "page1_title", "page2_url", "page2_id", "page2_title")
    )
