"""Streaming jobs: their final tables equal the batch answers, and restarts change nothing."""

from pyspark.sql import functions as F

import crawl_fixture as fx
from crawltables.functions.columns import response_code
from crawltables.operators import crawl as crawl_ops
from crawltables.session import scratch_path
from crawltables.sources.tables import CRAWL_JOBS, PAGE_TABLE, RESPONSES
from crawltables.streaming import crawl_jobs, fetch_stats, pages


def _key(r):
    return tuple((v is not None, v) for v in r)


def _files(spark, df, parts):
    """Write ``df`` as several Parquet files in arrival order, one folder per part."""
    root = scratch_path(spark, "stream_in")
    rows = df.collect()
    size = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.mode("append").parquet(root)
    return root


def _late_fetches():
    # Made-up fetch log with an out-of-order row (2 hours late) and a replay.
    base = fx.FETCHES[:8]
    late = (11, fx.B, 200, fx.page("B new", [fx.C]), -120)
    return base + [late, base[1]]


def test_fetch_stats_stream_equals_batch(spark):
    df = fx.responses_df(spark, _late_fetches())
    src = _files(spark, df, 4)
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    stream = spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", 1).parquet(src)
    fetch_stats.start_fetch_stats_stream(stream, sink, ckpt).awaitTermination()
    got = sorted(fetch_stats.fetch_stats_view(spark, sink, ckpt).collect(), key=_key)
    st = F.col("status")
    expected = sorted(
        df.dropDuplicates(["fetch_id"])
        .groupBy(F.date_trunc("hour", "fetched_at").alias("hour"), response_code("status").alias("response_code"))
        .agg(F.count("*").alias("requests"), F.count_if(st.isNull()).alias("failed"),
             F.count_if(st.isNotNull() & ~st.between(200, 299)).alias("http_error"))
        .collect(),
        key=_key,
    )
    assert got == expected
    # A restart with nothing new adds nothing.
    stream = spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", 1).parquet(src)
    fetch_stats.start_fetch_stats_stream(stream, sink, ckpt).awaitTermination()
    assert sorted(fetch_stats.fetch_stats_view(spark, sink, ckpt).collect(), key=_key) == expected


def test_page_stream_keeps_latest_page(spark):
    df = fx.responses_df(spark, _late_fetches())
    src = _files(spark, df, 3)
    log, ckpt = scratch_path(spark, "log"), scratch_path(spark, "ckpt")
    stream = spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", 1).parquet(src)
    pages.start_page_stream(stream, log, ckpt).awaitTermination()
    got = {r.url: (r.fetch_id, r.title, r.link_num) for r in pages.page_view(spark, log).collect()}
    snap = fx.snapshot(_late_fetches())
    expected = {}
    for url, resp in snap.items():
        v = fx.visit_of(resp)
        if v:
            expected[url] = (resp[0], v[0], len(v[1]))
    assert got == expected
    assert got[fx.B][1] == "B"          # the late fetch is older, so it does not win
    stream = spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", 1).parquet(src)
    pages.start_page_stream(stream, log, ckpt).awaitTermination()
    assert {r.url: (r.fetch_id, r.title, r.link_num) for r in pages.page_view(spark, log).collect()} == expected
    base = scratch_path(spark, "base")
    pages.compact_log(spark, log, base)
    assert {r.url: (r.fetch_id, r.title, r.link_num) for r in pages.page_view(spark, log, base).collect()} == expected


def test_crawl_job_stream_appends_new_pages_once(spark):
    site = crawl_ops.stored_site(fx.responses_df(spark))
    jobs = fx.jobs_df(spark)
    src = _files(spark, jobs, 3)
    stored = spark.createDataFrame([(3, "old", fx.A, "old", None, 1)], PAGE_TABLE)
    appends, ckpt = scratch_path(spark, "appends"), scratch_path(spark, "ckpt")
    stream = spark.readStream.schema(CRAWL_JOBS).option("maxFilesPerTrigger", 1).parquet(src)
    crawl_jobs.start_crawl_job_stream(spark, stream, site, stored, appends, ckpt).awaitTermination()
    rows = spark.read.parquet(appends).collect()
    batch = crawl_ops.crawl(jobs, site).rows().where("visited").select("url").distinct().collect()
    assert {r.page_url for r in rows} == {r.url for r in batch} - {fx.A}
    assert len({r.page_id for r in rows}) == len(rows) and min(r.page_id for r in rows) > 3
    stream = spark.readStream.schema(CRAWL_JOBS).option("maxFilesPerTrigger", 1).parquet(src)
    crawl_jobs.start_crawl_job_stream(spark, stream, site, stored, appends, ckpt).awaitTermination()
    assert sorted(spark.read.parquet(appends).collect()) == sorted(rows)


def test_crawl_job_stream_takes_deep_crawls_and_long_titles(spark):
    """A made-up page that links to itself 40 times, crawled 14 layers deep, with a title of 201 characters."""
    site = crawl_ops.stored_site(fx.responses_df(spark, [(1, fx.A, 200, fx.page("t" * 201, [fx.A] * 40), 0)]))
    src = _files(spark, fx.jobs_df(spark, [(1, fx.A, 14)]), 1)
    appends, ckpt = scratch_path(spark, "appends"), scratch_path(spark, "ckpt")
    stream = spark.readStream.schema(CRAWL_JOBS).parquet(src)
    crawl_jobs.start_crawl_job_stream(spark, stream, site, spark.createDataFrame([], PAGE_TABLE), appends, ckpt).awaitTermination()
    assert [(r.page_url, r.page_title, r.page_link_num) for r in spark.read.parquet(appends).collect()] == [(fx.A, "t" * 201, 40)]
