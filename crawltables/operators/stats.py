"""Crawl statistics: status histograms, layer counts, fetch and load rates, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_success, response_code

__all__ = [
    "status_histogram", "layer_counts", "fetch_stats", "crawl_job_report", "layer_distinct_urls",
    "load_stats", "preview",
]


def status_histogram(rows: DataFrame) -> DataFrame:
    """Requests per job, layer and response code (2xx status, else one NULL key)."""
    return (
        rows.groupBy("job_id", "layer", response_code("status").alias("response_code"))
        .agg(F.sum("requests").cast("bigint").alias("n"))
    )


def _counts(rows: DataFrame, keys: list) -> DataFrame:
    req = F.col("requests")
    ok = is_success("status")
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum(req), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.sum(F.when(ok, req).otherwise(0)), F.lit(0)).cast("bigint").alias("responses"),
        F.coalesce(F.sum(F.when(ok & F.col("readable"), req).otherwise(0)), F.lit(0)).cast("bigint").alias("readable"),
        F.coalesce(F.sum(F.when(F.col("visited"), req).otherwise(0)), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.sum(F.when(F.col("visited"), req * F.col("link_num")).otherwise(0)), F.lit(0)).cast("bigint").alias("edges"),
    )


def layer_counts(rows: DataFrame) -> DataFrame:
    """Per layer over all jobs, plus a totals row with a NULL layer.

    ``total_pages`` is the running sum of pages; the window runs over one row
    per layer, so its single partition holds only depth-many rows.
    """
    per_layer = _counts(rows, ["layer"]).drop("readable")
    running = per_layer.withColumn(
        "total_pages",
        F.sum("pages").over(Window.orderBy("layer").rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"),
    )
    totals = _counts(rows, []).drop("readable").select(
        F.lit(None).cast("int").alias("layer"), "requests", "responses", "pages", "edges",
        F.col("pages").alias("total_pages"),
    )
    return running.select("layer", "requests", "responses", "pages", "edges", "total_pages").unionByName(totals)


def crawl_job_report(rows: DataFrame) -> DataFrame:
    """Per job and layer: requests, responses, readable bodies, pages, edges, running pages."""
    per = _counts(rows, ["job_id", "layer"])
    w = Window.partitionBy("job_id").orderBy("layer").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total_pages", F.sum("pages").over(w).cast("bigint")).select(
        "job_id", "layer", "requests", "responses", "readable", "pages", "edges", "total_pages"
    )


def fetch_stats(rows: DataFrame) -> DataFrame:
    """Per job and layer: ok and failed counts and rates of the request and read stages."""
    per = _counts(rows, ["job_id", "layer"])
    return per.select(
        "job_id",
        "layer",
        F.col("responses").alias("request_ok"),
        (F.col("requests") - F.col("responses")).alias("request_failed"),
        F.try_divide(F.col("responses"), F.col("requests")).alias("request_rate"),
        F.col("readable").alias("read_ok"),
        (F.col("responses") - F.col("readable")).alias("read_failed"),
        F.try_divide(F.col("readable"), F.col("responses")).alias("read_rate"),
    )


def layer_distinct_urls(requests: DataFrame) -> DataFrame:
    """Per job and layer: exact requests and distinct URLs.

    The frontier already holds one row per job, layer and URL, so the distinct
    count is a plain row count: exact, and cheaper than a sketch over the bag.
    """
    return requests.groupBy("job_id", "layer").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.count("*").cast("bigint").alias("urls")
    )


def load_stats(
    pages: DataFrame, links: DataFrame, stored_pages: DataFrame, stored_links: DataFrame
) -> DataFrame:
    """Per target table: offered, inserted, duplicate and rejected rows and the success rate.

    ``pages`` and ``links`` are candidate rows with ``offered`` and ``reason``.
    Offered counts visits or edges; inserted counts new storable keys.
    """

    def one(kind, rows, stored, keys):
        known = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
        flagged = rows.join(known, keys, "left")
        rejected = F.col("reason").isNotNull()
        return flagged.agg(
            F.coalesce(F.sum("offered"), F.lit(0)).cast("bigint").alias("offered"),
            F.count_if(~rejected & F.col("_stored").isNull()).cast("bigint").alias("inserted"),
            F.coalesce(F.sum(F.when(rejected, F.col("offered"))), F.lit(0)).cast("bigint").alias("rejected"),
        ).select(
            F.lit(kind).alias("table_name"),
            "offered",
            "inserted",
            (F.col("offered") - F.col("inserted") - F.col("rejected")).alias("duplicate"),
            "rejected",
            F.try_divide(F.col("inserted"), F.col("offered")).alias("success_rate"),
        )

    return one("page", pages, stored_pages, ["page_url"]).unionByName(
        one("link", links, stored_links, ["page1_url", "page2_url"])
    )


def preview(edges: DataFrame, pages: DataFrame, links: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` edges, page rows and link rows under a fixed byte-wise order.

    Each part is a top-n (``orderBy().limit()``), which Spark runs as a
    per-partition top-n merged on one task; only ``3 n`` rows are ranked.
    """

    def top(df, kind, order, first, second):
        keys = [f"_k{i}" for i in range(len(order))]
        keyed = df.select(
            *[F.col(c).alias(k) for c, k in zip(order, keys)],
            first.alias("page1_url"),
            second.alias("page2_url"),
        )
        picked = keyed.orderBy(*keys).limit(n)
        ranked = picked.withColumn("rank", F.row_number().over(Window.orderBy(*keys)))
        return ranked.select(F.lit(kind).alias("kind"), F.col("rank").cast("int").alias("rank"), "page1_url", "page2_url")

    e = top(edges, "edge", ["job_id", "layer", "page1_url", "page2_url"], F.col("page1_url"), F.col("page2_url"))
    p = top(pages, "page", ["page_url"], F.col("page_url"), F.lit(None).cast("string"))
    lk = top(links, "link", ["page1_url", "page2_url"], F.col("page1_url"), F.col("page2_url"))
    return e.unionByName(p).unionByName(lk)


def depth_histogram(rows: DataFrame) -> DataFrame:
    """Per job and layer: distinct URLs first requested there, and how many became pages."""
    first = rows.groupBy("job_id", "url").agg(
        F.min("layer").alias("layer"), F.max(F.col("visited").cast("int")).alias("_visited")
    )
    return first.groupBy("job_id", "layer").agg(
        F.count("*").alias("new_urls"), F.sum("_visited").cast("bigint").alias("new_pages")
    )
