"""Ingestion of the raw fetch log into clean, decoded rows and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_success
from ..operators.extract import decode_bodies
from ..sources.snapshot import distinct_fetches

__all__ = ["split_fetches", "ingest_responses"]


def split_fetches(responses: DataFrame) -> DataFrame:
    """One row per fetch id with ``reason`` NULL for a clean HTML fetch, else why not."""
    ct = F.lower(F.col("content_type"))
    return distinct_fetches(responses).withColumn(
        "reason",
        F.when(~is_success("status"), "status")
        .when(F.col("body").isNull(), "no body")
        .when(F.octet_length("body") == 0, "empty body")
        .when(F.col("content_type").isNotNull() & ~F.startswith(ct, F.lit("text/html")), "not html"),
    )


def ingest_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean decoded rows ``(fetch_id, url, status, fetched_at, charset, html)`` and the quarantine."""
    split = split_fetches(responses)
    clean = decode_bodies(
        split.where(F.col("reason").isNull()), keys=("fetch_id", "url", "status", "fetched_at")
    ).select("fetch_id", "url", "status", "fetched_at", "charset", "html")
    quarantine = split.where(F.col("reason").isNotNull()).select(
        "fetch_id", "url", "status", "error", "content_type", "fetched_at", "reason"
    )
    return clean, quarantine
