"""Breadth-first crawling over a snapshot of stored responses.

A crawl with revisits fetches a URL once per path that reaches it, so the bag
of requests grows like fan-out to the power of depth.  The frontier here is
never that bag: each layer is one row per ``(job_id, url)`` with a
``requests`` count, and the next layer multiplies counts by link
multiplicities and sums them again.  Each page is fetched and parsed once,
whatever the number of visits.

Every layer that is expanded further is reliably checkpointed, which cuts
the lineage and keeps the plan the same size at every depth.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import http_links, is_success, ustrip
from ..functions.udfs import parse_body
from ..session import checkpoint_dir, shuffle_partitions
from ..sources.snapshot import latest_responses
from .frontier import layer_one_requests

__all__ = [
    "Site", "parse_snapshot", "index_links", "stored_site", "max_depth", "Crawl", "crawl", "first_requests",
    "unseen_requests", "one_request_each", "first_visits", "crawl_no_revisit",
    "CHECKPOINT_EVERY",
]

# Layers that are expanded further are checkpointed, so no layer is computed
# twice and the lineage stays one layer deep; every few layers an empty
# frontier ends the crawl early.
CHECKPOINT_EVERY = 4


@dataclass
class Site:
    """What a crawl can learn about each URL from the stored snapshot.

    ``pages``: one row per URL of the snapshot with ``status``, ``readable``,
    ``visited`` (2xx, a body and a title), and for visited URLs ``title``,
    ``text``, ``links`` and ``link_num``; it is checkpointed, so bodies are
    parsed once.  ``targets``: per visited URL, each stripped http link with
    its multiplicity ``n``, hash-partitioned by URL and checkpointed, so every
    layer's join shuffles only the frontier.
    """

    pages: DataFrame
    targets: DataFrame

    def raw_links(self) -> DataFrame:
        """Per visited URL, each http link as found (untrimmed) with its multiplicity."""
        return (
            self.pages.where("visited")
            .select("url", F.explode("links").alias("page2_url"))
            .groupBy("url", "page2_url")
            .agg(F.count("*").alias("n"))
        )


def parse_snapshot(snap: DataFrame) -> DataFrame:
    """Site pages from one row per URL (``url, fetch_id, status, content_type, body``), checkpointed."""
    checkpoint_dir(snap.sparkSession)
    readable = is_success("status") & F.col("body").isNotNull()
    parsed = snap.select(
        "url",
        "fetch_id",
        "status",
        readable.alias("readable"),
        # Only readable bodies reach Python; the others are sent as NULL.
        parse_body(F.when(readable, F.col("body")), "content_type").alias("p"),
    )
    visited = F.col("readable") & F.col("p.title").isNotNull()
    pages = parsed.select(
        "url",
        "fetch_id",
        "status",
        "readable",
        visited.alias("visited"),
        F.when(visited, F.col("p.title")).alias("title"),
        F.when(visited, F.col("p.text")).alias("text"),
        F.when(visited, http_links(F.col("p.hrefs"))).alias("links"),
    ).withColumn("link_num", F.when(F.col("visited"), F.size("links")))
    return pages.checkpoint()


def index_links(pages: DataFrame) -> Site:
    """The site over parsed ``pages``: the link index, hash-partitioned by URL and checkpointed."""
    partitions = shuffle_partitions(pages.sparkSession)
    targets = (
        pages.where("visited")
        .select("url", F.explode("links").alias("link"))
        .select("url", ustrip("link").alias("target"))
        .repartition(partitions, "url")
        .groupBy("url", "target")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    return Site(pages, targets)


def stored_site(responses: DataFrame) -> Site:
    """Parse the current response of every URL once and index its links."""
    snap = latest_responses(responses, columns=["fetch_id", "status", "content_type", "body", "fetched_at"])
    return index_links(parse_snapshot(snap))


def max_depth(jobs: DataFrame) -> int:
    """The most layers that a job asks for."""
    value = jobs.agg(F.max("crawl_layer_num")).first()[0]
    return int(value or 0)


def _expand(frontier: DataFrame, site: Site, layer: int) -> DataFrame:
    """The next layer: every stripped http link of each visit, counts multiplied."""
    return (
        frontier.where(F.col("depth") > layer)
        .join(site.targets, "url")
        .groupBy("job_id", "depth", F.col("target").alias("url"))
        .agg(F.sum(F.col("requests") * F.col("n")).alias("requests"))
        .withColumn("layer", F.lit(layer + 1))
    )


@dataclass
class Crawl:
    """Result of a crawl: ``requests`` (job_id, layer, url, requests) and the site it ran on."""

    requests: DataFrame
    site: Site

    def rows(self) -> DataFrame:
        """Requests with what their response gave: status, readable body, visit, link count."""
        state = self.site.pages.select("url", "status", "readable", "visited", "link_num", "title")
        return self.requests.join(state, "url", "left").select(
            "job_id",
            "layer",
            "url",
            "requests",
            "status",
            F.coalesce("readable", F.lit(False)).alias("readable"),
            F.coalesce("visited", F.lit(False)).alias("visited"),
            "link_num",
            "title",
        )

    def visits(self) -> DataFrame:
        """Page visits per job, layer and URL; ``visits`` counts the paths that reached it."""
        return self.rows().where("visited").select(
            "job_id", "layer", "url", F.col("requests").alias("visits"), "title", "link_num"
        )

    def edges(self) -> DataFrame:
        """One row per job, layer, visited URL and http link as found, with ``edges`` counted."""
        visited = self.rows().where("visited").select("job_id", "layer", "url", "requests")
        return visited.join(self.site.raw_links(), "url").select(
            "job_id",
            "layer",
            F.col("url").alias("page1_url"),
            "page2_url",
            (F.col("requests") * F.col("n")).alias("edges"),
        )


def crawl(jobs: DataFrame, site: Site) -> Crawl:
    """Crawl every job's seeds to its ``crawl_layer_num`` layers, revisits counted.

    Layer 1 is the stripped seeds beginning with ``http``; layer k+1 is every
    stripped http link of every layer-k visit; the last layer's links are not
    followed.  Jobs with a NULL depth or a depth below 1 request nothing.
    """
    first = (
        layer_one_requests(jobs)
        .where(F.col("depth") >= 1)
        .groupBy("job_id", "depth", "url")
        .agg(F.count("*").alias("requests"))
        .withColumn("layer", F.lit(1))
    )
    layers = [first]
    frontier = first
    depth = max_depth(jobs)
    for layer in range(1, depth):
        frontier = _expand(frontier, site, layer)
        if layer + 1 < depth:
            # The last layer is never expanded, so only earlier ones are materialized.
            frontier = frontier.checkpoint()
            if layer % CHECKPOINT_EVERY == 0 and frontier.isEmpty():
                break
        layers.append(frontier)
    requests = reduce(DataFrame.unionByName, layers).select(
        "job_id", F.col("layer").cast("int").alias("layer"), "url", F.col("requests").cast("bigint").alias("requests")
    )
    return Crawl(requests, site)


def first_requests(jobs: DataFrame) -> DataFrame:
    """Each job's distinct layer-1 URLs, as the first frontier of a crawl without revisits."""
    seeds = layer_one_requests(jobs).where(F.col("depth") >= 1)
    return seeds.select("job_id", "depth", "url").distinct().withColumn("layer", F.lit(1))


def unseen_requests(layers: list[DataFrame], site: Site) -> DataFrame:
    """The next frontier: links of the last layer's visits to URLs that the job has not requested yet."""
    layer = len(layers)
    seen = reduce(DataFrame.unionByName, [f.select("job_id", "url") for f in layers])
    return (
        layers[-1].where(F.col("depth") > layer)
        .join(site.targets, "url")
        .select("job_id", "depth", F.col("target").alias("url"))
        .distinct()
        .join(seen, ["job_id", "url"], "left_anti")
        .withColumn("layer", F.lit(layer + 1))
    )


def one_request_each(layers: list[DataFrame]) -> DataFrame:
    """The frontiers of a crawl without revisits as one table of requests."""
    return reduce(DataFrame.unionByName, layers).select(
        "job_id", F.col("layer").cast("int").alias("layer"), "url", F.lit(1).cast("bigint").alias("requests")
    )


def first_visits(jobs: DataFrame, site: Site) -> Crawl:
    """Crawl requesting every URL at most once per job.

    Layer k+1 is the distinct stripped http links of layer k's visits minus
    every URL the job already requested.  It reaches the URLs and links of the
    crawl with revisits, in the same first layers, without counting paths,
    whose number can pass any integer in a deep crawl.
    """
    layers = [first_requests(jobs)]
    depth = max_depth(jobs)
    for layer in range(1, depth):
        frontier = unseen_requests(layers, site)
        if layer + 1 < depth:
            frontier = frontier.checkpoint()
            if layer % CHECKPOINT_EVERY == 0 and frontier.isEmpty():
                break
        layers.append(frontier)
    return Crawl(one_request_each(layers), site)


def crawl_no_revisit(jobs: DataFrame, site: Site) -> DataFrame:
    """The requests of ``first_visits``: ``job_id, layer, url, visited``."""
    return first_visits(jobs, site).rows().select("job_id", "layer", "url", "visited")
