"""Streaming job: the latest extracted page per URL, kept up to date as fetches arrive.

Each micro-batch keeps only the newest fetch of each URL it holds, parses
those bodies, and appends one row per URL to a log table.  The page table is
the log read back with the newest row per URL (by ``fetched_at``, then
``fetch_id``) that is a page.  A replayed batch appends rows identical to the
ones it appended before, so restarts from the checkpoint neither lose rows
nor show any twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import is_success
from ..functions.udfs import parse_body

__all__ = ["newest_pages", "start_page_stream", "page_view", "compact_log"]


def newest_pages(fetches: DataFrame) -> DataFrame:
    """Per URL, the newest fetch of ``fetches`` with ``is_page``, ``title`` and ``link_num``."""
    newest = fetches.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "status", "content_type", "body"), F.struct("fetched_at", "fetch_id")).alias("r")
    ).select("url", "r.*")
    readable = is_success("status") & F.col("body").isNotNull()
    parsed = newest.select(
        "url", "fetch_id", "fetched_at", readable.alias("_readable"),
        parse_body(F.when(readable, F.col("body")), "content_type").alias("p"),
    )
    is_page = F.col("_readable") & F.col("p.title").isNotNull()
    return parsed.select(
        "url", "fetch_id", "fetched_at", is_page.alias("is_page"),
        F.when(is_page, F.col("p.title")).alias("title"),
        F.when(is_page, F.size(F.filter("p.hrefs", lambda h: F.coalesce(F.startswith(h, F.lit("http")), F.lit(False))))).cast("int").alias("link_num"),
    )


def start_page_stream(responses: DataFrame, log_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream from a streaming ``responses`` DataFrame into the log at ``log_path``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest_pages(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(log_path)

    writer = responses.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_LOGGED = ["fetch_id", "fetched_at", "is_page", "title", "link_num"]


def _newest(log: DataFrame) -> DataFrame:
    return log.groupBy("url").agg(
        F.max_by(F.struct(*_LOGGED), F.struct("fetched_at", "fetch_id")).alias("r")
    ).select("url", "r.*")


def page_view(spark: SparkSession, log_path: str, base_path: str | None = None) -> DataFrame:
    """The page table: the newest logged row per URL, when it is a page.

    ``base_path`` is an optional compacted log (see :func:`compact_log`)
    read together with the live log.
    """
    log = spark.read.parquet(log_path).select("url", *_LOGGED)
    if base_path:
        log = log.unionByName(spark.read.parquet(base_path).select("url", *_LOGGED))
    return _newest(log).where("is_page").select("url", "fetch_id", "fetched_at", "title", "link_num")


def compact_log(spark: SparkSession, log_path: str, out_path: str, base_path: str | None = None) -> None:
    """Write one newest row per URL (pages and non-pages) of the log to a new path.

    The result can serve as ``base_path`` of :func:`page_view`; non-pages are
    kept so an older page cannot come back.
    """
    log = spark.read.parquet(log_path).select("url", *_LOGGED)
    if base_path:
        log = log.unionByName(spark.read.parquet(base_path).select("url", *_LOGGED))
    _newest(log).write.parquet(out_path)
