"""Declared schemas of the crawler's tables and readers that apply them.

Every read names its schema, so a file with an unexpected column type fails
loudly instead of being inferred, and only the selected columns are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import table_path

__all__ = [
    "RESPONSES", "CRAWL_JOBS", "STORED_PAGES", "STORED_LINKS", "PROXY_RECORDS", "ROBOTS_FILES",
    "PAGE_TABLE", "LINK_TABLE", "REJECTS", "SCHEMAS", "read_table",
]

RESPONSES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

CRAWL_JOBS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("seed_urls", T.StringType()),
    T.StructField("crawl_layer_num", T.IntegerType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

# The page table as stored: one row per URL.
STORED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("page_title", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("page_html_doc", T.StringType()),
    T.StructField("page_content", T.StringType()),
    T.StructField("page_link_num", T.IntegerType()),
])
PAGE_TABLE = STORED_PAGES

# The link table as stored: one row per ordered URL pair.
STORED_LINKS = T.StructType([
    T.StructField("link_id", T.LongType()),
    T.StructField("page1_url", T.StringType()),
    T.StructField("page1_id", T.LongType()),
    T.StructField("page1_title", T.StringType()),
    T.StructField("page2_url", T.StringType()),
    T.StructField("page2_id", T.LongType()),
    T.StructField("page2_title", T.StringType()),
])
LINK_TABLE = STORED_LINKS

PROXY_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("xml", T.StringType()),
])

ROBOTS_FILES = T.StructType([
    T.StructField("robots_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("crawl_delay", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Rows a load refused, with the first limit they broke.
REJECTS = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("page1_url", T.StringType()),
    T.StructField("page2_url", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("offered", T.LongType()),
])

SCHEMAS = {
    "responses": RESPONSES,
    "crawl_jobs": CRAWL_JOBS,
    "stored_pages": STORED_PAGES,
    "stored_links": STORED_LINKS,
    "proxy_records": PROXY_RECORDS,
    "robots_files": ROBOTS_FILES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
