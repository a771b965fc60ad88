"""Loads, limits, ids, merges, batches and proxies."""

import pytest

import crawl_fixture as fx
from crawltables.operators import crawl as crawl_ops
from crawltables.operators import tables as tb
from crawltables.operators.batches import assign_batches
from crawltables.plans.upsert import current_pages, stale_pages, upsert_pages
from crawltables.sources.tables import PAGE_TABLE


@pytest.fixture(scope="module")
def crawled(spark):
    return crawl_ops.crawl(fx.jobs_df(spark), crawl_ops.stored_site(fx.responses_df(spark)))


def test_limits(spark):
    rows = [
        ("http://a.test/" + "x" * 186, "t", "a", 1),   # 200 characters
        ("http://a.test/" + "x" * 187, "t", "a", 1),   # 201
        ("http://b.test/", "t" * 201, "a", 1),
        ("http://c.test/", "t", "é" * 32767 + "a", 1),  # 65,535 bytes
        ("http://d.test/", "t", "é" * 32768, 1),        # 65,536 bytes
    ]
    df = spark.createDataFrame(rows, "page_url string, page_title string, page_html_doc string, offered long")
    reasons = [r.reason for r in tb.page_rejects(df).orderBy("page_url").collect()]
    assert reasons == [None, "url", "title", None, "text"]


def test_upsert_twice_changes_nothing(spark, crawled):
    stored = spark.createDataFrame(
        [(5, "old", fx.A, "old", "kept", 9), (6, "other", "http://z.test/", "z", None, 0)], PAGE_TABLE
    )
    cur = current_pages(crawled.site.pages)
    merged = upsert_pages(stored, cur).collect()
    by_url = {r.page_url: r for r in merged}
    assert by_url[fx.A].page_id == 5 and by_url[fx.A].page_content == "kept" and by_url[fx.A].page_title == "Page.A."
    assert by_url["http://z.test/"].page_title == "other"
    assert all(r.page_id > 6 for r in merged if r.page_url not in (fx.A, "http://z.test/"))
    again = upsert_pages(spark.createDataFrame([r.asDict() for r in merged], PAGE_TABLE), cur).collect()
    assert sorted(again) == sorted(merged)


def test_assign_batches(spark):
    df = spark.range(1, 2502).withColumnRenamed("id", "page_id")
    got = assign_batches(df, "page_id", 1000).collect()
    sizes = {}
    for r in got:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert sorted(sizes) == [0, 1, 2] and max(sizes.values()) <= 1300 and sum(sizes.values()) == 2501
    again = assign_batches(df.repartition(7), "page_id", 1000).collect()
    assert sorted(again) == sorted(got)


def test_stale_pages(spark, crawled):
    stored = spark.createDataFrame(
        [
            (1, "old", fx.A, "old", None, 4),           # title and text changed
            (2, "B", fx.B, "Bx", None, 2),              # text changed only
            (3, "t", fx.E, "x", None, 0),               # now untitled: gone
            (4, "z", "http://z.test/", "z", None, 0),    # never fetched: not reported
        ],
        PAGE_TABLE,
    )
    got = {r.page_url: (r.state, r.title_changed, r.text_changed) for r in stale_pages(stored, crawled.site.pages).collect()}
    assert got == {fx.A: ("changed", True, True), fx.B: ("changed", False, True), fx.E: ("gone", None, None)}
