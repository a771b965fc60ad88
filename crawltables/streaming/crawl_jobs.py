"""Streaming job: crawl each crawl job as it arrives and append its new pages.

Each micro-batch crawls its jobs over the stored snapshot (parsed once, when
the stream starts), keeps the visited URLs not yet in the page table (the
stored table plus every earlier append) and appends them with ids above the
largest id so far.  An append is one atomic Parquet job; a batch replayed
after a restart finds its rows already present and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators.crawl import Site, first_visits
from ..operators.tables import page_rows
from ..plans.saving import PAGE_COLUMNS, append_new, open_table
from ..sources.tables import PAGE_TABLE

__all__ = ["start_crawl_job_stream", "page_table_view"]


def page_table_view(spark: SparkSession, stored_pages: DataFrame, appends_path: str) -> DataFrame:
    """The page table: stored rows plus every row the stream appended."""
    return stored_pages.select(*PAGE_COLUMNS).unionByName(open_table(spark, appends_path, PAGE_TABLE))


def start_crawl_job_stream(
    spark: SparkSession,
    jobs: DataFrame,
    site: Site,
    stored_pages: DataFrame,
    appends_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start crawling a streaming ``crawl_jobs`` DataFrame, appending new pages to ``appends_path``."""
    open_table(spark, appends_path, PAGE_TABLE)

    def crawl_batch(batch: DataFrame, batch_id: int) -> None:
        rows = page_rows(first_visits(batch, site)).drop("offered")
        current = page_table_view(spark, stored_pages, appends_path)
        new = append_new(rows, current, ["page_url"], "page_id", ["first_layer", "page_url"], PAGE_COLUMNS)
        new.write.mode("append").parquet(appends_path)

    writer = jobs.writeStream.foreachBatch(crawl_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
