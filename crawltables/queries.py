"""Ready-to-run jobs: each reads the crawler's tables from a folder and returns a DataFrame.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``.  Jobs that write tables put them in a new folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import sanitize
from .operators import crawl as crawl_ops
from .operators import fetch as fetch_ops
from .operators import frontier as fr
from .operators import  stats
from .operators import tables as tb
from .operators.batches import assign_batches as split
from .operators.history import page_versions
from .operators.live import fetch_log, replay_crawl
from .plans.checks import import_links, key_violations
from .plans.checks import validate_crawl_jobs as validate
from .plans.ingest import ingest_responses as ingest
from .plans.upsert import current_pages
from .plans.upsert import stale_pages as stale
from .plans.upsert import upsert_pages as merge
from .session import scratch_path, stored
from .sources.snapshot import distinct_fetches
from .sources.snapshot import latest_responses as _latest
from .sources.tables import SCHEMAS, read_table
from .streaming.crawl_jobs import start_crawl_job_stream
from .streaming.fetch_stats import fetch_stats_view, start_fetch_stats_stream
from .streaming.pages import page_view, start_page_stream

DEFAULT_USER_AGENT = "crawltables/1.0"


def _jobs(spark, root):
    return read_table(spark, root, "crawl_jobs")


def _responses(spark, root):
    return read_table(spark, root, "responses")


def _crawl(spark, root) -> crawl_ops.Crawl:
    site = crawl_ops.stored_site(_responses(spark, root))
    return crawl_ops.crawl(_jobs(spark, root), site)


# -- frontier ---------------------------------------------------------------

def seed_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each job's seed string split on commas and stripped; layer 1, repeats kept."""
    return fr.seed_urls(_jobs(spark, root))


def _first_visits(spark, root) -> crawl_ops.Crawl:
    site = crawl_ops.stored_site(_responses(spark, root))
    return crawl_ops.first_visits(_jobs(spark, root), site)


def filter_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Seed pieces that begin with exactly ``http`` before any trimming."""
    return fr.filter_frontier(_jobs(spark, root))


def trim_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Pieces kept by the prefix filter, then stripped of white space."""
    return fr.trim_frontier(_jobs(spark, root))


def build_requests(spark: SparkSession, root: str, user_agent: str = DEFAULT_USER_AGENT) -> DataFrame:
    """Layer-1 requests with User-Agent and Referer headers."""
    return fr.build_requests(_jobs(spark, root), user_agent)


# -- stored responses ---------------------------------------------------------

def fetch_responses(spark: SparkSession, root: str) -> DataFrame:
    """Layer-1 requests answered from the latest stored fetch of each exact URL."""
    requests = fr.layer_one_requests(_jobs(spark, root)).select("job_id", "position", "url")
    asked = _responses(spark, root).join(requests.select("url"), "url", "left_semi")
    snap = _latest(asked, columns=["fetch_id", "status", "error", "body", "fetched_at"])
    return fetch_ops.answer_requests(requests, snap).select(
        "job_id", "position", "url", "fetch_id", "status", "error", "body"
    )


def successful_responses(spark: SparkSession, root: str) -> DataFrame:
    """URLs whose current stored response is 2xx."""
    snap = _latest(_responses(spark, root), columns=["fetch_id", "status", "body", "fetched_at"])
    return fetch_ops.successful_responses(snap)


def readable_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Successful URLs whose body was read, with its size in bytes."""
    # Bodies become their length before anything is shuffled.
    fetches = _responses(spark, root).withColumn("body_bytes", F.octet_length("body"))
    return fetch_ops.readable_bodies(_latest(fetches, columns=["fetch_id", "status", "body_bytes", "fetched_at"]))


def host_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per host of the fetch log: attempts, URLs, outcomes, bytes, last fetch."""
    # Only small columns reach the de-duplicating shuffle: bodies become their length first.
    fetches = _responses(spark, root).select(
        "fetch_id", "url", "status", F.octet_length("body").alias("body_bytes"), "fetched_at"
    )
    return fetch_ops.host_fetch_summary(distinct_fetches(fetches))


# -- extraction ---------------------------------------------------------------


# -- crawl --------------------------------------------------------------------

def crawl(spark: SparkSession, root: str) -> DataFrame:
    """Requests per job, layer and URL of the revisiting crawl, and whether each became a visit."""
    return _crawl(spark, root).rows().select("job_id", "layer", "url", "requests", "visited")


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges per job, layer, visited URL and link as found, counted by multiplicity."""
    return _crawl(spark, root).edges()


def next_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The frontier of layers 2 and up, with how often each URL enters its layer."""
    return _crawl(spark, root).requests.where(F.col("layer") >= 2)


def union_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page visits of all layers per job, with title and link count."""
    return _crawl(spark, root).visits()


def union_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges of all layers per job and URL pair."""
    return (
        _crawl(spark, root).edges()
        .groupBy("job_id", "page1_url", "page2_url")
        .agg(F.sum("edges").cast("bigint").alias("edges"))
    )


def crawl_no_revisit(spark: SparkSession, root: str) -> DataFrame:
    """Crawl that requests each URL at most once per job."""
    site = crawl_ops.stored_site(_responses(spark, root))
    return crawl_ops.crawl_no_revisit(_jobs(spark, root), site)


def approx_layer_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct URLs per job and layer of the revisiting crawl."""
    return stats.layer_distinct_urls(_crawl(spark, root).requests)


# -- tables -------------------------------------------------------------------

def page_table(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated page table of all jobs' crawls, with new ids."""
    return tb.page_table(_first_visits(spark, root))


def link_table(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated link table of all jobs' crawls, with new ids."""
    return tb.link_table(_first_visits(spark, root))


def enrich_links(spark: SparkSession, root: str) -> DataFrame:
    """Crawled links with both ends' page id and title from the crawled page table."""
    c = _first_visits(spark, root)
    return tb.enrich_links(tb.link_table(c), tb.page_table(c))


def reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Page and link keys of the crawl that break a column limit, written to a reject table."""
    c = _crawl(spark, root)
    path = scratch_path(spark, "rejects")
    tb.reject_rows(tb.page_rows(c), tb.link_rows(c)).write.parquet(path)
    return spark.read.parquet(path)


# -- statistics ---------------------------------------------------------------

def status_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Requests per job, layer and response code."""
    return stats.status_histogram(_crawl(spark, root).rows())


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per layer over all jobs, plus totals."""
    return stats.layer_counts(_crawl(spark, root).rows())


def fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Success and failure counts and rates per job and layer."""
    return stats.fetch_stats(_crawl(spark, root).rows())


def crawl_job_report(spark: SparkSession, root: str) -> DataFrame:
    """Per job and layer: requests, responses, readable bodies, pages, edges."""
    return stats.crawl_job_report(_crawl(spark, root).rows())


def preview(spark: SparkSession, root: str) -> DataFrame:
    """First three edges, page rows and link rows under a fixed order."""
    c = _crawl(spark, root)
    return stats.preview(c.edges(), tb.page_rows(c), tb.link_rows(c))


# -- stored snapshot and link graph -------------------------------------------

def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored backend's snapshot (latest fetch per URL) and return it."""
    snap = _latest(_responses(spark, root), attempts=True).select(
        "url", "fetch_id", "status", "error", "content_type", "body", "fetched_at", "attempts"
    )
    path = scratch_path(spark, "snapshot")
    snap.write.parquet(path)
    return spark.read.parquet(path)


def snapshot_link_graph(spark: SparkSession, root: str) -> DataFrame:
    """Every http link of every URL's current page, with how often it occurs."""
    site = crawl_ops.stored_site(_responses(spark, root))
    return site.raw_links().select(F.col("url").alias("page1_url"), "page2_url", F.col("n").alias("links"))


def _stored(spark, root):
    return read_table(spark, root, "stored_pages"), read_table(spark, root, "stored_links")


# -- proxies ------------------------------------------------------------------


# -- checks, imports, ingestion, merges ----------------------------------------

def validate_crawl_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Seed and depth checks per job; jobs that cannot run are written to a report."""
    report = validate(_jobs(spark, root))
    report.where(~F.col("runnable")).write.parquet(scratch_path(spark, "invalid_jobs"))
    return report


def import_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Stored links with both ends' ids and titles; duplicate keys go to a report."""
    pages, links = _stored(spark, root)
    key_violations(pages, links).write.parquet(scratch_path(spark, "key_violations"))
    return import_links(pages, links)


def ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """One clean decoded row per HTML fetch; other fetches are quarantined with a reason."""
    clean, quarantine = ingest(_responses(spark, root))
    clean_path = scratch_path(spark, "clean_responses")
    clean.write.parquet(clean_path)
    quarantine.write.parquet(scratch_path(spark, "quarantined_responses"))
    return spark.read.parquet(clean_path)


def upsert_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored page table with the snapshot's current pages merged in by URL."""
    site = crawl_ops.stored_site(_responses(spark, root))
    merged = merge(read_table(spark, root, "stored_pages"), current_pages(site.pages))
    path = scratch_path(spark, "page_table")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def assign_batches(spark: SparkSession, root: str, batch_rows: int = 1000) -> DataFrame:
    """Stored page rows split into ceil(n / batch_rows) balanced, repeatable write batches."""
    return split(read_table(spark, root, "stored_pages"), "page_id", batch_rows)


# -- live crawls, replayed ------------------------------------------------------

def _replayed(spark, root, agent):
    return replay_crawl(_jobs(spark, root), _responses(spark, root), read_table(spark, root, "robots_files"), agent)


def live_fetch_log(spark: SparkSession, root: str, agent: str = "examplebot") -> DataFrame:
    """Requests, robots.txt refusals, bytes and mean delay per job and host of the same crawls."""
    return fetch_log(_replayed(spark, root, agent))


# -- search and history -----------------------------------------------------------


# -- streaming ------------------------------------------------------------------

def _stream_table(spark, root, name):
    # A pattern, so that one file and a folder of part files are both read in full.
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def stream_extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Run the page stream over all stored responses and return the upserted page table."""
    log = scratch_path(spark, "page_log")
    start_page_stream(_stream_table(spark, root, "responses"), log, scratch_path(spark, "page_stream")).awaitTermination()
    return page_view(spark, log)


def stream_fetch_stats(spark: SparkSession, root: str) -> DataFrame:
    """Run the hourly fetch-outcome stream over all stored responses and return every hour."""
    sink, ckpt = scratch_path(spark, "fetch_stats"), scratch_path(spark, "fetch_stats_stream")
    start_fetch_stats_stream(_stream_table(spark, root, "responses"), sink, ckpt).awaitTermination()
    return fetch_stats_view(spark, sink, ckpt)


def stream_crawl_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Crawl jobs as they arrive and return every page row the stream appended."""
    site = crawl_ops.stored_site(_responses(spark, root))
    appends = scratch_path(spark, "page_appends")
    start_crawl_job_stream(
        spark, _stream_table(spark, root, "crawl_jobs"), site, read_table(spark, root, "stored_pages"),
        appends, scratch_path(spark, "crawl_job_stream"),
    ).awaitTermination()
    return spark.read.parquet(appends).select("page_id", "page_url", "page_title", "page_html_doc", "page_link_num")


def crawl_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per job and layer: distinct URLs first requested there and how many became pages."""
    return stats.depth_histogram(_crawl(spark, root).rows())


def stale_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages whose current fetch changed (title, text or links) or is no longer a page."""
    site = crawl_ops.stored_site(_responses(spark, root))
    return stale(read_table(spark, root, "stored_pages"), site.pages)
