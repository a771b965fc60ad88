"""Validation jobs that run before a crawl or an import and report what they refuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import starts_http, ustrip
from ..operators.tables import enrich_links
from ..operators.frontier import WHITE_SPACE_SQL as _WS

__all__ = ["validate_crawl_jobs", "key_violations", "import_links"]


def validate_crawl_jobs(jobs: DataFrame) -> DataFrame:
    """Per job: seed pieces, usable and distinct seeds, dropped pieces and depth checks.

    Computed with array functions on each row, so it needs no shuffle.
    """
    pieces = F.split("seed_urls", ",", -1)
    seeds = F.filter(F.transform(pieces, lambda p: ustrip(p)), lambda u: starts_http(u))
    depth_ok = F.coalesce(F.col("crawl_layer_num") >= 1, F.lit(False))
    return jobs.select(
        "job_id",
        F.coalesce(F.size(pieces), F.lit(0)).cast("int").alias("pieces"),
        F.coalesce(F.size(seeds), F.lit(0)).cast("int").alias("seeds"),
        F.coalesce(F.size(F.array_distinct(seeds)), F.lit(0)).cast("int").alias("distinct_seeds"),
        depth_ok.alias("depth_ok"),
    ).select(
        "job_id", "pieces", "seeds", "distinct_seeds",
        (F.col("pieces") - F.col("seeds")).cast("int").alias("dropped"),
        "depth_ok",
        (F.col("depth_ok") & (F.col("seeds") > 0)).alias("runnable"),
    )


def key_violations(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Keys that occur more than once: ``(table_name, key_name, key_value, rows)``."""

    def dups(df, table, name, cols):
        value = F.to_json(F.struct(*cols)) if len(cols) > 1 else F.col(cols[0]).cast("string")
        return (
            df.groupBy(*cols).agg(F.count("*").alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(name).alias("key_name"), value.alias("key_value"), "rows")
        )

    return (
        dups(pages, "stored_pages", "page_id", ["page_id"])
        .unionByName(dups(pages, "stored_pages", "page_url", ["page_url"]))
        .unionByName(dups(links, "stored_links", "link_id", ["link_id"]))
        .unionByName(dups(links, "stored_links", "page1_url,page2_url", ["page1_url", "page2_url"]))
    )


def import_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Stored links with both ends' id and title filled from the stored pages.

    A URL stored twice resolves to its lowest ``page_id``, so every link row
    stays one row.
    """
    unique_pages = (
        pages.where(F.col("page_url").isNotNull())
        .groupBy("page_url")
        .agg(F.min_by(F.struct("page_id", "page_title"), F.col("page_id")).alias("p"))
        .select("page_url", "p.page_id", "p.page_title")
    )
    return enrich_links(links, unique_pages)


# DuckDB statements of the same results, used to test these jobs.

VALIDATE_CRAWL_JOBS_SQL = f"""
WITH p AS (
  SELECT job_id, crawl_layer_num,
         CASE WHEN seed_urls IS NULL THEN [] ELSE string_split(seed_urls, ',') END AS pieces
  FROM crawl_jobs
), s AS (
  SELECT job_id, crawl_layer_num, pieces,
         list_filter(list_transform(pieces, lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')),
                     lambda x: starts_with(x, 'http')) AS seeds
  FROM p
)
SELECT job_id, CAST(len(pieces) AS INTEGER) AS pieces, CAST(len(seeds) AS INTEGER) AS seeds,
       CAST(len(list_distinct(seeds)) AS INTEGER) AS distinct_seeds,
       CAST(len(pieces) - len(seeds) AS INTEGER) AS dropped,
       coalesce(crawl_layer_num >= 1, false) AS depth_ok,
       coalesce(crawl_layer_num >= 1, false) AND len(seeds) > 0 AS runnable
FROM s
"""

IMPORT_STORED_TABLES_SQL = f"""
WITH p AS (
  SELECT page_url, min(page_id) AS page_id, arg_min(page_title, page_id) AS page_title
  FROM stored_pages WHERE page_url IS NOT NULL GROUP BY page_url
)
SELECT l.link_id, l.page1_url, a.page_id AS page1_id, a.page_title AS page1_title,
       l.page2_url, b.page_id AS page2_id, b.page_title AS page2_title
FROM stored_links l
LEFT JOIN p a ON a.page_url = l.page1_url
LEFT JOIN p b ON b.page_url = regexp_replace(l.page2_url, '^{_WS}+|{_WS}+$', '', 'g')
"""
