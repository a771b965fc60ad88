"""The stored backend: one current response per URL out of the raw fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

__all__ = ["latest_responses", "distinct_fetches"]

_COLUMNS = ["fetch_id", "status", "error", "content_type", "body", "fetched_at"]


def latest_responses(responses: DataFrame, columns=None, attempts: bool = False) -> DataFrame:
    """Per exact URL, the fetch with the latest ``fetched_at``, ties to the largest ``fetch_id``.

    A single ``max_by`` aggregation with map-side partial aggregation: each
    task ships one row per URL it saw, so a URL fetched millions of times (a
    hub home page) never moves all its bodies.  With ``attempts``, the count
    of the URL's distinct fetch ids (replayed copies are one) is computed
    separately over ``(url, fetch_id)`` pairs only, and joined on the URL.
    """
    cols = list(columns or _COLUMNS)
    picked = [c for c in cols if c != "fetch_id"]
    order = F.struct("fetched_at", "fetch_id")
    latest = responses.groupBy("url").agg(F.max_by(F.struct("fetch_id", *picked), order).alias("r"))
    latest = latest.select("url", *[F.col("r." + c).alias(c) for c in ["fetch_id", *picked]])
    if not attempts:
        return latest
    counts = (
        responses.select("url", "fetch_id").distinct()
        .groupBy("url").agg(F.count("*").alias("attempts"))
    )
    return latest.join(counts, "url")


def distinct_fetches(responses: DataFrame) -> DataFrame:
    """One row per fetch id: replayed copies of a fetch are identical, so any one is kept.

    The replayed ids are found from the ids alone and written first, so Spark knows their size
    and broadcasts them where that is safe.  Fetches that were never replayed then pass through
    without a shuffle, and only the replayed ones are de-duplicated.
    """
    ids = stored(responses.groupBy("fetch_id").agg(F.count("*").alias("n")).where("n > 1").select("fetch_id"), "replayed_ids")
    once = responses.join(ids, "fetch_id", "left_anti")
    copies = responses.join(ids, "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return once.unionByName(copies)


# DuckDB statement of the same snapshot, used to test it.
LATEST_RESPONSES_SQL = """
SELECT url, fetch_id, status, error, content_type, body, fetched_at, attempts FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(DISTINCT fetch_id) OVER (PARTITION BY url) AS attempts
  FROM responses
) WHERE rn = 1
"""
