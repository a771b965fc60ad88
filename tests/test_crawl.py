"""The crawl and its tables against a plain-Python breadth-first crawl of a made-up web."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import crawl_fixture as fx
from crawltables.operators import crawl as crawl_ops
from crawltables.operators import frontier, stats
from crawltables.operators import tables as tb


@pytest.fixture(scope="module")
def crawled(spark):
    site = crawl_ops.stored_site(fx.responses_df(spark))
    return crawl_ops.crawl(fx.jobs_df(spark), site)


def test_requests_equal_breadth_first(crawled):
    expected, _ = fx.brute_force()
    got = {(r.job_id, r.layer, r.url): r.requests for r in crawled.requests.collect()}
    assert got == dict(expected)


def test_visits_and_edges(crawled):
    _, expected_edges = fx.brute_force()
    got = {(r.job_id, r.layer, r.page1_url, r.page2_url): r.edges for r in crawled.edges().collect()}
    assert got == dict(expected_edges)
    rows = {(r.job_id, r.layer, r.url): r.visited for r in crawled.rows().collect()}
    snap = fx.snapshot()
    for (job, layer, url), visited in rows.items():
        assert visited == (fx.visit_of(snap.get(url)) is not None)


def test_edge_law(crawled):
    """Per job and layer, edges equal the summed link counts of the visits."""
    visits = crawled.visits().groupBy("job_id", "layer").agg(F.sum(F.col("visits") * F.col("link_num")).alias("n"))
    edges = crawled.edges().groupBy("job_id", "layer").agg(F.sum("edges").alias("n"))
    assert sorted(visits.collect()) == sorted(edges.collect())


def test_independent_of_partitioning(spark, crawled):
    before = sorted(crawled.requests.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        site = crawl_ops.stored_site(fx.responses_df(spark).repartition(5))
        again = crawl_ops.crawl(fx.jobs_df(spark).repartition(2), site)
        assert sorted(again.requests.collect()) == before
        ids = {r.page_url: r.page_id for r in tb.page_table(again).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert ids == {r.page_url: r.page_id for r in tb.page_table(crawled).collect()}


def test_page_and_link_tables(crawled):
    requests, edges = fx.brute_force()
    pages = tb.page_table(crawled).collect()
    snap = fx.snapshot()
    visited = {u for (_, _, u) in requests if fx.visit_of(snap.get(u))}
    assert {p.page_url for p in pages} == visited
    assert sorted(p.page_id for p in pages) == list(range(1, len(pages) + 1))
    a = next(p for p in pages if p.page_url == fx.A)
    assert a.page_title == "Page.A."           # quotes become dots, spaces vanish
    assert a.page_link_num == 4
    links = tb.link_table(crawled).collect()
    assert {(r.page1_url, r.page2_url) for r in links} == {(k[2], k[3]) for k in edges}
    assert len({r.link_id for r in links}) == len(links)
    first = {}
    for (job, layer, p1, p2) in edges:
        first[(p1, p2)] = min(layer, first.get((p1, p2), layer))
    assert {(r.page1_url, r.page2_url): r.first_layer for r in links} == first


def test_rejects_and_enrichment(crawled):
    rejects = tb.reject_rows(tb.page_rows(crawled), tb.link_rows(crawled)).collect()
    assert {(r.kind, r.reason) for r in rejects} == {("link", "url")}
    assert all(len(r.page2_url) > 200 for r in rejects)
    enriched = tb.enrich_links(tb.link_table(crawled), tb.page_table(crawled)).collect()
    ids = {r.page_url: r.page_id for r in tb.page_table(crawled).collect()}
    for r in enriched:
        assert r.page1_id == ids.get(r.page1_url)
        assert r.page2_id == ids.get(r.page2_url.strip())


def test_statistics(crawled):
    requests, edges = fx.brute_force()
    layers = {r.layer: r for r in stats.layer_counts(crawled.rows()).collect()}
    per_layer = Counter()
    for (job, layer, url), n in requests.items():
        per_layer[layer] += n
    assert {k: v.requests for k, v in layers.items() if k is not None} == dict(per_layer)
    assert layers[None].requests == sum(per_layer.values())
    assert layers[None].edges == sum(edges.values())
    hist = stats.status_histogram(crawled.rows()).collect()
    assert sum(r.n for r in hist) == sum(requests.values())
    fs = stats.fetch_stats(crawled.rows()).collect()
    for r in fs:
        assert r.request_ok + r.request_failed == sum(n for (j, l, _), n in requests.items() if (j, l) == (r.job_id, r.layer))
    distinct = stats.layer_distinct_urls(crawled.requests).collect()
    assert sum(r.urls for r in distinct) == len(requests)


def test_no_revisit(spark):
    site = crawl_ops.stored_site(fx.responses_df(spark))
    got = {(r.job_id, r.url): (r.layer, r.visited) for r in crawl_ops.crawl_no_revisit(fx.jobs_df(spark), site).collect()}
    assert got == fx.brute_force_no_revisit()


def test_depth_histogram(crawled):
    requests, _ = fx.brute_force()
    first = {}
    for (job, layer, url) in requests:
        first[(job, url)] = min(layer, first.get((job, url), layer))
    expected = Counter((job, layer) for (job, _), layer in first.items())
    got = {(r.job_id, r.layer): r.new_urls for r in stats.depth_histogram(crawled.rows()).collect()}
    assert got == dict(expected)


def test_requests_name_the_agent_and_refer_to_themselves(spark):
    jobs = fx.jobs_df(spark, [(1, f" {fx.A},/rel,,{fx.B}", 2), (2, None, 1)])
    got = frontier.build_requests(jobs, "bot/1.0").collect()
    assert sorted(map(tuple, got)) == [
        (1, 1, fx.A, {"User-Agent": "bot/1.0", "Referer": fx.A}),
        (1, 4, fx.B, {"User-Agent": "bot/1.0", "Referer": fx.B}),
    ]
