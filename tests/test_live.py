"""Live fetching with a stub transport: same tables as the stored backend, one fetch per URL."""

import sys
from datetime import datetime

from pyspark import cloudpickle

import crawl_fixture as fx
from crawltables.operators import crawl as crawl_ops
from crawltables.operators import tables as tb
from crawltables.operators.live import FetchSettings, fetch_log, live_crawl, replay_crawl
from crawltables.session import scratch_path
from crawltables.sources.tables import RESPONSES, ROBOTS_FILES

NOW = datetime(2026, 3, 3)


class StubTransport:
    """Answers from the made-up fetch log instead of the network."""

    def __init__(self, fetches):
        self.pages = {u: (s, None if s else "timeout", "text/html", b) for u, (_, _, s, b, _) in fx.snapshot(fetches).items()}

    def __call__(self, url, headers, timeout, proxy):
        if url.endswith("/robots.txt"):
            return (200, None, "text/plain", b"User-agent: *\nDisallow: /private\n")
        return self.pages.get(url, (None, "name or service not known", None, None))


# Executors have no copy of the tests folder: ship these classes by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(fx)


def test_live_crawl_matches_stored(spark):
    path = scratch_path(spark, "fetched")
    settings = FetchSettings(delay=0.0)
    live = live_crawl(spark, fx.jobs_df(spark), path, StubTransport(fx.FETCHES), settings)
    stored = crawl_ops.first_visits(fx.jobs_df(spark), crawl_ops.stored_site(fx.responses_df(spark)))
    assert sorted(live.requests.collect()) == sorted(stored.requests.collect())
    assert sorted(live.edges().collect()) == sorted(stored.edges().collect())
    assert {r.page_url for r in tb.page_table(live).collect()} == {r.page_url for r in tb.page_table(stored).collect()}
    fetched = spark.read.parquet(path)
    requested = {r.url for r in live.requests.select("url").distinct().collect()}
    assert fetched.count() == len(requested)
    assert {r.url for r in fetched.collect()} == requested
    # Running again with the same fetch table fetches nothing new.
    live_crawl(spark, fx.jobs_df(spark), path, StubTransport(fx.FETCHES), settings)
    assert spark.read.parquet(path).count() == len(requested)


def test_robots_refusal(spark):
    path = scratch_path(spark, "fetched")
    jobs = fx.jobs_df(spark, [(1, "http://a.test/private/x", 1)])
    live_crawl(spark, jobs, path, StubTransport(fx.FETCHES), FetchSettings(delay=0.0))
    row = spark.read.parquet(path).collect()[0]
    assert row.status is None and row.error == "disallowed by robots.txt"


class ProxyLog(StubTransport):
    """Answers with the proxy it was asked through; port 8080 of a site forbids everything."""

    def __call__(self, url, headers, timeout, proxy):
        if url == "http://a.test:8080/robots.txt":
            return 200, None, "text/plain", b"User-agent: *\nDisallow: /\n"
        return 200, None, "text/html", f"<title>{proxy}</title>".encode()


def test_proxies_and_robots_by_port(spark):
    path = scratch_path(spark, "fetched")
    seeds = "http://a.test/1,http://a.test/2,http://a.test:8080/1,https://a.test/3"
    proxies = spark.createDataFrame([("192.0.2.1", 80), ("192.0.2.2", 81)], "host string, port int")
    live_crawl(spark, fx.jobs_df(spark, [(1, seeds, 1)]), path, ProxyLog({}), FetchSettings(delay=0.0), proxies)
    rows = {r.url: r for r in spark.read.parquet(path).collect()}
    assert rows["http://a.test:8080/1"].error == "disallowed by robots.txt"
    assert bytes(rows["https://a.test/3"].body) == b"<title>None</title>"
    through = {bytes(rows[f"http://a.test/{i}"].body) for i in (1, 2)}
    assert len(through) == 1 and through < {b"<title>192.0.2.1:80</title>", b"<title>192.0.2.2:81</title>"}


class Politeness(StubTransport):
    """Made-up sites: one asks for a delay, one has no robots.txt for now, one's page links to itself 40 times."""

    def __call__(self, url, headers, timeout, proxy):
        if url.endswith("/robots.txt"):
            if "down" in url:
                return 503, None, None, None
            return 200, None, "text/plain", b"User-agent: crawltables\nDisallow: /a\nAllow: /a/b\nCrawl-delay: 0.3\n"
        return 200, None, "text/html", f"<title>t</title>{f'<a href={url}>' * 40}".encode()


def test_robots_rules_and_delays_of_a_live_crawl(spark):
    path = scratch_path(spark, "fetched")
    seeds = ",".join(f"http://slow.test/{p}" for p in ("a", "a/b", "c", "d", "e")) + ",http://down.test/"
    live = live_crawl(spark, fx.jobs_df(spark, [(1, seeds, 14)]), path, Politeness({}), FetchSettings(delay=0.0))
    assert live.rows().where("visited").count() == 4
    rows = {r.url: r for r in spark.read.parquet(path).collect()}
    assert {u for u, r in rows.items() if r.error == "disallowed by robots.txt"} == {"http://slow.test/a", "http://down.test/"}
    assert len({r.fetch_id for r in rows.values()}) == len(rows) == 6
    times = sorted(r.fetched_at for r in rows.values() if r.status == 200)
    assert all((b - a).total_seconds() >= 0.3 for a, b in zip(times, times[1:]))


def test_replayed_crawl_of_a_made_up_site(spark):
    """A refused page hides what only it links to; an old fetch of it does not count either."""
    link = lambda *paths: "<title>t</title>" + "".join(f"<a href=http://s.test{p}>" for p in paths)
    bodies = {"/": link("/no", "/yes", "/gone"), "/no": link("/hidden"), "/yes": link("/", "/deep"), "/deep": link("/more"), "/hidden": link()}
    fetches = [(i, "http://s.test" + p, 200, None, "text/html", bytearray(b.encode()), NOW, 5) for i, (p, b) in enumerate(bodies.items())]
    responses = spark.createDataFrame(fetches, RESPONSES)
    robots = spark.createDataFrame([(1, "http://s.test", 200, bytearray(b"User-agent: *\nDisallow: /no\nCrawl-delay: 4"), None, NOW)], ROBOTS_FILES)
    jobs = fx.jobs_df(spark, [(1, "http://s.test/,http://other.test:81/x", 3), (2, "http://s.test/no", 2), (3, None, 2)])
    rows = replay_crawl(jobs, responses, robots, "examplebot").cache()
    site = "http://s.test"
    assert {(r.job_id, r.layer, r.url, r.refused, r.status, r.visited) for r in rows.collect()} == {
        (1, 1, f"{site}/", False, 200, True), (1, 1, "http://other.test:81/x", False, None, False), (1, 2, f"{site}/no", True, None, False),
        (1, 2, f"{site}/yes", False, 200, True), (1, 2, f"{site}/gone", False, None, False), (1, 3, f"{site}/deep", False, 200, True),
        (2, 1, f"{site}/no", True, None, False),
    }
    size = sum(len(bodies[p]) for p in ("/", "/yes", "/deep"))
    assert {tuple(r) for r in fetch_log(rows).collect()} == {(1, "s.test", 4, 1, size, 4.0), (1, "other.test", 1, 0, 0, 1.0), (2, "s.test", 0, 1, 0, None)}
