"""Fetching: answering requests from stored responses, and the live HTTP backend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_success, url_host
from ..sources.snapshot import LATEST_RESPONSES_SQL as _LATEST
from .frontier import LAYER_ONE_SQL as _LAYER_ONE

__all__ = [
    "answer_requests", "successful_responses", "readable_bodies", "host_fetch_summary",
]


def answer_requests(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Left-join requests to the snapshot on the exact URL.

    A request without a stored fetch gets NULL ``fetch_id``, ``status`` and
    ``body`` and the error ``'no response'``.
    """
    snap = snapshot.select(
        "url", "fetch_id", "status", "error", "body", F.lit(True).alias("_found")
    )
    return requests.join(snap, "url", "left").select(
        *requests.columns,
        "fetch_id",
        "status",
        F.when(F.col("_found").isNull(), F.lit("no response")).otherwise(F.col("error")).alias("error"),
        "body",
    )


def successful_responses(snapshot: DataFrame) -> DataFrame:
    """URLs whose current response has a 2xx status; an older success does not count."""
    return snapshot.where(is_success("status")).select("url", "fetch_id", "status", "body")


def readable_bodies(snapshot: DataFrame) -> DataFrame:
    """Successful URLs whose body was read (``body_bytes`` is not null); an empty body passes."""
    return snapshot.where(is_success("status") & F.col("body_bytes").isNotNull()).select(
        "url", "fetch_id", F.col("body_bytes").cast("bigint").alias("body_bytes")
    )


def host_fetch_summary(fetches: DataFrame) -> DataFrame:
    """Per host: attempts, distinct URLs, outcomes, body bytes and the last fetch time.

    ``fetches`` must hold one row per fetch id, with ``body_bytes`` (NULL for
    no body).  The host is NULL for URLs without ``://`` and forms its own
    group.  Distinct URLs per host are counted in two partial-aggregation
    steps, so a host holding most of the rows never lands in one task.
    """
    st = F.col("status")
    return (
        fetches.select(url_host("url").alias("host"), "url", "status", F.col("body_bytes").alias("n"), "fetched_at")
        .groupBy("host")
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("url").alias("urls"),
            F.count_if(is_success(st)).alias("ok"),
            F.count_if(st.isNotNull() & ~is_success(st)).alias("http_error"),
            F.count_if(st.isNull()).alias("failed"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("body_bytes"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )


# DuckDB statements of the same results, used to test these jobs.

FETCH_RESPONSES_SQL = f"""
SELECT r.job_id, r.position, r.url, s.fetch_id, s.status,
       CASE WHEN s.url IS NULL THEN 'no response' ELSE s.error END AS error, s.body
FROM ({_LAYER_ONE}) r LEFT JOIN ({_LATEST}) s ON r.url = s.url
"""

SUCCESSFUL_RESPONSES_SQL = f"""
SELECT url, fetch_id, status, body FROM ({_LATEST}) WHERE status BETWEEN 200 AND 299
"""

READABLE_BODIES_SQL = f"""
SELECT url, fetch_id, CAST(octet_length(body) AS BIGINT) AS body_bytes
FROM ({_LATEST}) WHERE status BETWEEN 200 AND 299 AND body IS NOT NULL
"""

HOST_FETCH_SUMMARY_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM responses),
h AS (
  SELECT CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host, *
  FROM f
)
SELECT host, count(*) AS fetches, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND NOT status BETWEEN 200 AND 299) AS http_error,
       count(*) FILTER (WHERE status IS NULL) AS failed,
       CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS body_bytes,
       max(fetched_at) AS last_fetch
FROM h GROUP BY host
"""
