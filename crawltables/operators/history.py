"""Versions of pages over time: runs of neighbouring fetches with equal content.

Runs are found with windows over hashes, days and ids; titles and texts are joined to the first
fetch of each version at the end.  A URL's fetches are compared day by day, and what the days have
in common is carried over in one row a day, so a page fetched all the time is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import http_links
from ..session import stored

__all__ = ["page_versions"]

_TIME = ["fetched_at", "fetch_id"]


def page_versions(pages: DataFrame) -> DataFrame:
    """One row per URL and version, oldest first.

    ``pages`` has one row per fetch that is a page: ``fetch_id, url, fetched_at, title, text,
    hrefs``.  Content that comes back after other content is a new version.  The order in which
    fetches arrive does not matter.
    """
    content = F.sha2(F.to_json(F.struct("title", "text", "hrefs")), 256)
    pages = stored(
        pages.select("fetch_id", "url", "fetched_at", "title", "text", F.size(http_links("hrefs")).alias("link_num"), content.alias("content")),
        "page_fetches",
    )
    fetches = pages.select("url", F.to_date("fetched_at").alias("day"), *_TIME, "content")
    by_day, in_day = Window.partitionBy("url").orderBy("day"), Window.partitionBy("url", "day").orderBy(*_TIME)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)

    days = fetches.groupBy("url", "day").agg(F.count("*").alias("n"), F.max_by("content", F.struct(*_TIME)).alias("last"))
    days = days.select(
        "url", "day", F.lag("last").over(by_day).alias("before"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.sum("n").over(Window.partitionBy("url")).alias("n_all"),
    )
    # ``place`` counts the URL's fetches; a version starts where the content differs from the fetch before.
    placed = fetches.join(stored(days, "fetch_days"), ["url", "day"]).withColumns({
        "place": F.col("n_before") + F.row_number().over(in_day),
        "previous": F.coalesce(F.lag("content").over(in_day), "before"),
    })
    starts = placed.where("previous is null or previous != content").select("url", "day", *_TIME, "place", "n_all")
    starts = stored(starts, "version_starts")

    first = F.struct("place", "fetched_at")
    days = starts.groupBy("url", "day").agg(F.count("*").alias("n"), F.min(first).alias("first")).select(
        "url", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.lead("first").over(by_day).alias("first_after")
    )
    versions = starts.join(stored(days, "version_days"), ["url", "day"]).withColumns({
        "version": (F.col("n_before") + F.row_number().over(in_day)).cast("int"),
        "next": F.coalesce(F.lead(first).over(in_day), "first_after"),
    }).select(
        "fetch_id", "version", F.col("fetched_at").alias("valid_from"), F.col("next.fetched_at").alias("valid_to"),
        (F.coalesce("next.place", F.col("n_all") + 1) - F.col("place")).alias("fetches"),
    )
    return versions.join(pages.select("fetch_id", "url", "title", "text", "link_num"), "fetch_id").select(
        "url", "version", "fetch_id", "valid_from", "valid_to", "fetches", "title", "text", "link_num"
    )
