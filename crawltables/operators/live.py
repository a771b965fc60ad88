"""Live HTTP fetching on the executors, producing rows shaped like the stored fetch log.

Requests are hash-partitioned by host and sorted, so each host is served by
one task at a time: that task waits between requests to the host as its
robots.txt asks, and honours the timeout.  Each site's robots.txt is fetched
once, from the site's own port, before its first URL, and decides which URLs
are fetched at all.  Every outcome becomes a row (``status``, ``error``, ``body``);
nothing raises.  Results are appended to a fetch table as soon as a layer is
fetched, so a URL is fetched once however many actions later read it.

A *transport* is any picklable callable
``transport(url, headers, timeout, proxy) -> (status, error, content_type, body)``;
:func:`urllib_transport` is the default.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import url_host
from ..plans.saving import open_table
from ..sources.proxies import assign_proxies
from ..sources.tables import RESPONSES
from ..sources.snapshot import latest_responses
from .crawl import Crawl, first_requests, first_visits, index_links, max_depth, one_request_each, parse_snapshot, unseen_requests
from .robots import judge_urls, site_rules, url_site
from ..session import checkpoint_dir, shuffle_partitions, stored

__all__ = ["urllib_transport", "FetchSettings", "fetch_live", "live_crawl", "replay_crawl", "fetch_log", "REFUSED"]

#: The error of URLs that robots.txt kept from being fetched.
REFUSED = "disallowed by robots.txt"

# Ship the fetch code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def urllib_transport(url, headers, timeout, proxy, max_bytes=None):
    """One GET with the standard library; HTTP errors keep their status, others give an error.

    Bodies are read whole unless ``max_bytes`` sets a limit; a longer body is then an error.
    """
    handlers = [urllib.request.ProxyHandler({"http": f"http://{proxy}"})] if proxy else []
    opener = urllib.request.build_opener(*handlers)
    request = urllib.request.Request(url, headers=dict(headers or {}))
    try:
        response = opener.open(request, timeout=timeout)
    except urllib.error.HTTPError as e:
        return e.code, None, e.headers.get("Content-Type") if e.headers else None, None
    except urllib.error.URLError as e:
        return None, str(e.reason), None, None
    except Exception as e:  # timeouts, resets, bad URLs
        return None, type(e).__name__, None, None
    status = response.status
    content_type = response.headers.get("Content-Type")
    try:
        body = response.read() if max_bytes is None else response.read(max_bytes + 1)
    except Exception as e:
        return status, f"read error: {type(e).__name__}", content_type, None
    if max_bytes is not None and len(body) > max_bytes:
        return status, "body over size limit", content_type, None
    return status, None, content_type, body


@dataclass
class FetchSettings:
    """Politeness and limits of a live fetch; ``delay`` holds for sites that name none."""

    user_agent: str = "crawltables/1.0"
    timeout: float = 10.0
    delay: float = 1.0
    respect_robots: bool = True


def _fetch_partition(transport, settings: FetchSettings):
    def run(batches):
        last: dict = {}
        for pdf in batches:
            out = {k: [] for k in ("url", "status", "error", "content_type", "body", "fetched_at", "elapsed_ms")}
            for url, headers, proxy, host, delay in zip(pdf["url"], pdf["headers"], pdf["proxy"], pdf["host"], pdf["delay"]):
                headers = dict(headers) if headers is not None else {}
                proxy = None if proxy is None or proxy != proxy else proxy
                wait = delay - (time.monotonic() - last.get(host, -1e9))
                if wait > 0:
                    time.sleep(wait)
                start = time.monotonic()
                status, error, ctype, body = transport(url, headers, settings.timeout, proxy)
                last[host] = time.monotonic()
                out["url"].append(url)
                out["status"].append(status)
                out["error"].append(error)
                out["content_type"].append(ctype)
                out["body"].append(body)
                out["fetched_at"].append(pd.Timestamp.now(tz="UTC"))
                out["elapsed_ms"].append(int((time.monotonic() - start) * 1000))
            yield pd.DataFrame(out).astype({"status": "Int32", "elapsed_ms": "Int32"})

    return run


def fetch_live(requests: DataFrame, transport=urllib_transport, settings: FetchSettings | None = None) -> DataFrame:
    """Fetch ``requests`` (``url``, ``headers``, optional ``proxy`` and ``delay``) once each, host by host."""
    settings = settings or FetchSettings()
    spark = requests.sparkSession
    partitions = shuffle_partitions(spark)
    if "proxy" not in requests.columns:
        requests = requests.withColumn("proxy", F.lit(None).cast("string"))
    if "delay" not in requests.columns:
        requests = requests.withColumn("delay", F.lit(settings.delay))
    by_host = (
        requests.select("url", "headers", "proxy", "delay", url_host("url").alias("host"))
        .repartition(partitions, "host")
        .sortWithinPartitions("host")
    )
    schema = "url string, status int, error string, content_type string, body binary, fetched_at timestamp, elapsed_ms int"
    fetched = by_host.mapInPandas(_fetch_partition(transport, settings), schema)
    return fetched.select(
        F.monotonically_increasing_id().alias("fetch_id"),
        "url", "status", "error", "content_type", "body", "fetched_at", "elapsed_ms",
    )


def live_crawl(
    spark: SparkSession,
    jobs: DataFrame,
    fetch_path: str,
    transport=urllib_transport,
    settings: FetchSettings | None = None,
    proxies: DataFrame | None = None,
) -> Crawl:
    """Crawl the jobs over live HTTP, fetching each distinct URL once.

    Each layer's URLs that are not in the fetch table yet are fetched,
    appended to ``fetch_path`` (created if missing) and parsed; the layer is
    then expanded over everything fetched so far.  A crawl restarted with the same
    ``fetch_path`` reuses what was already fetched.  With ``proxies`` (``host``,
    ``port``) plain-http requests go through them, all of one host through the same.
    """
    settings = settings or FetchSettings()
    checkpoint_dir(spark)
    agent = settings.user_agent.split("/")[0]
    parts, robots = [], []

    def fetch(urls: DataFrame) -> DataFrame:
        """Fetch distinct URLs through their proxies; ``fetch_id`` is unique within the result."""
        headers = F.create_map(F.lit("User-Agent"), F.lit(settings.user_agent), F.lit("Referer"), F.col("url"))
        if proxies is not None:
            urls = assign_proxies(urls, proxies).withColumn("proxy", F.concat("proxy_host", F.lit(":"), "proxy_port"))
        return fetch_live(urls.withColumn("headers", headers), transport, settings).checkpoint()

    def judged(urls: DataFrame) -> DataFrame:
        """Add what the robots.txt of each URL's site says, after fetching those not asked for yet."""
        if not settings.respect_robots:
            return urls.withColumns({"refused": F.lit(False), "delay": F.lit(settings.delay)})
        sites = urls.select(url_site("url").alias("site")).where("site != ''").distinct()
        if robots:
            asked = reduce(DataFrame.unionByName, robots).select("site")
            sites = sites.join(asked, "site", "left_anti")
        answers = fetch(sites.select(F.concat("site", F.lit("/robots.txt")).alias("url")))
        robots.append(answers.select(
            url_site("url").alias("site"), "status", "body", F.lit(None).cast("string").alias("crawl_delay"), "fetched_at", F.col("fetch_id").alias("robots_id")
        ))
        rules = stored(site_rules(reduce(DataFrame.unionByName, robots), agent), "robots_rules")
        return judge_urls(urls, rules, settings.delay)

    def fetch_missing(frontier: DataFrame):
        """Fetch the frontier's URLs not fetched yet; parse only those; index all pages."""
        fetched = open_table(spark, fetch_path, RESPONSES)
        if not parts:
            # Pages fetched by an earlier run of this crawl.
            parts.append(parse_snapshot(latest_responses(fetched)))
        wanted = frontier.select("url").distinct().join(fetched.select("url").distinct(), "url", "left_anti")
        wanted = stored(judged(wanted), "judged_urls")
        refused = wanted.where("refused").select(
            F.monotonically_increasing_id().alias("fetch_id"), "url", F.lit(None).cast("int").alias("status"), F.lit(REFUSED).alias("error"),
            F.lit(None).cast("string").alias("content_type"), F.lit(None).cast("binary").alias("body"),
            F.current_timestamp().alias("fetched_at"), F.lit(0).alias("elapsed_ms"),
        )
        start = (fetched.agg(F.max("fetch_id")).first()[0] or 0) + 1
        # Even ids for fetched and odd ids for refused URLs.
        new = fetch(wanted.where("not refused").select("url", "delay")).withColumn("fetch_id", F.col("fetch_id") * 2 + start)
        new = new.unionByName(refused.withColumn("fetch_id", F.col("fetch_id") * 2 + start + 1)).checkpoint()
        new.write.mode("append").parquet(fetch_path)
        parts.append(parse_snapshot(latest_responses(new)))
        return index_links(reduce(DataFrame.unionByName, parts))

    layers = [first_requests(jobs).checkpoint()]
    site = fetch_missing(layers[0])
    for _ in range(1, max_depth(jobs)):
        frontier = unseen_requests(layers, site).checkpoint()
        if frontier.isEmpty():
            break
        layers.append(frontier)
        site = fetch_missing(frontier)
    return Crawl(one_request_each(layers), site)


def replay_crawl(jobs: DataFrame, responses: DataFrame, robots_files: DataFrame, agent: str) -> DataFrame:
    """The same crawl answered from stored fetches and robots.txt files, without waiting.

    One row per job and requested URL: ``job_id, layer, url, refused, delay, status, visited`` and
    the ``body_bytes`` of its response.  Refused URLs are never parsed, and their links not followed.
    """
    rules = stored(site_rules(robots_files, agent), "robots_rules")
    current = latest_responses(responses, columns=["fetch_id", "status", "content_type", "body", "fetched_at"])
    allowed = stored(judge_urls(current, rules).where("not refused").drop("refused", "delay"), "allowed_responses")
    crawl = first_visits(jobs, index_links(parse_snapshot(allowed)))
    sizes = allowed.select("url", F.octet_length("body").cast("bigint").alias("body_bytes"))
    return judge_urls(crawl.rows(), rules).join(sizes, "url", "left").select(
        "job_id", "layer", "url", "refused", "delay", "status", "visited", F.coalesce("body_bytes", F.lit(0)).alias("body_bytes")
    )


def fetch_log(requests: DataFrame) -> DataFrame:
    """Per job and host of a crawl: fetched and refused URLs, bytes, and the mean delay of the fetched ones."""
    fetched = ~F.col("refused")
    return requests.groupBy("job_id", url_host("url").alias("host")).agg(
        F.count_if(fetched).alias("requests"), F.count_if("refused").alias("refused"),
        F.sum("body_bytes").alias("bytes"), F.avg(F.when(fetched, F.col("delay"))).alias("mean_delay"),
    )
