"""Merging the snapshot's current pages into a stored page table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import sanitize
from ..operators.tables import assign_ids

__all__ = ["current_pages", "upsert_pages", "stale_pages"]


def current_pages(site_pages: DataFrame) -> DataFrame:
    """Visited pages of a site as page-table rows (sanitized), without ids."""
    return site_pages.where("visited").select(
        F.col("url").alias("page_url"),
        sanitize("title").alias("page_title"),
        sanitize("text").alias("page_html_doc"),
        F.col("link_num").alias("page_link_num"),
    )


def upsert_pages(stored: DataFrame, current: DataFrame) -> DataFrame:
    """The page table after merging ``current`` into ``stored`` by exact ``page_url``.

    A stored URL keeps its ``page_id`` and ``page_content`` and takes the
    current title, text and link count; a new URL gets an id above every
    stored id and a NULL ``page_content``; other stored rows are unchanged.
    Merging the result again with the same ``current`` changes nothing.
    """
    cur = current.select(
        "page_url",
        F.col("page_title").alias("_title"),
        F.col("page_html_doc").alias("_doc"),
        F.col("page_link_num").alias("_links"),
        F.lit(True).alias("_current"),
    )
    merged = stored.join(cur, "page_url", "left").select(
        "page_id",
        "page_url",
        F.when(F.col("_current").isNotNull(), F.col("_title")).otherwise(F.col("page_title")).alias("page_title"),
        F.when(F.col("_current").isNotNull(), F.col("_doc")).otherwise(F.col("page_html_doc")).alias("page_html_doc"),
        "page_content",
        F.when(F.col("_current").isNotNull(), F.col("_links")).otherwise(F.col("page_link_num")).alias("page_link_num"),
    )
    known = stored.select("page_url").where(F.col("page_url").isNotNull()).distinct()
    fresh = current.join(known, "page_url", "left_anti")
    start = stored.agg(F.max("page_id")).first()[0] or 0
    added = assign_ids(fresh, ["page_url"], "page_id", start).select(
        "page_id", "page_url", "page_title", "page_html_doc",
        F.lit(None).cast("string").alias("page_content"), "page_link_num",
    )
    return merged.unionByName(added)


def stale_pages(stored: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Stored pages whose current fetch disagrees with the stored copy.

    ``state`` is ``'changed'`` when the URL's current fetch is a page whose
    sanitized title or text or whose link count differs from the stored row,
    and ``'gone'`` when the current fetch is no longer a page (an error, an
    unreadable body or no title).  URLs never fetched are not reported.
    """
    cur = site_pages.select(
        F.col("url").alias("page_url"),
        "visited",
        sanitize("title").alias("_title"),
        sanitize("text").alias("_doc"),
        F.col("link_num").alias("_links"),
    )
    joined = stored.where(F.col("page_url").isNotNull()).join(cur, "page_url")
    title_changed = ~F.col("page_title").eqNullSafe(F.col("_title"))
    text_changed = ~F.col("page_html_doc").eqNullSafe(F.col("_doc"))
    links_changed = ~F.col("page_link_num").eqNullSafe(F.col("_links"))
    return joined.select(
        "page_id",
        "page_url",
        F.when(~F.col("visited"), "gone")
        .when(title_changed | text_changed | links_changed, "changed")
        .alias("state"),
        F.when(F.col("visited"), title_changed).alias("title_changed"),
        F.when(F.col("visited"), text_changed).alias("text_changed"),
        F.col("page_link_num").alias("stored_link_num"),
        F.col("_links").alias("current_link_num"),
    ).where(F.col("state").isNotNull())
