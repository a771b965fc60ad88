"""Properties on small random webs: the crawl is a breadth-first expansion, whatever the graph."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import crawl_fixture as fx
from crawltables.operators import crawl as crawl_ops
from crawltables.operators import tables as tb

URLS = [f"http://h{i}.test/" for i in range(6)]


@st.composite
def webs(draw):
    fetches = []
    for i, url in enumerate(URLS):
        status = draw(st.sampled_from([200, 200, 200, 404, None]))
        links = draw(st.lists(st.sampled_from(URLS + [u + " " for u in URLS] + ["/rel", "HTTP://h1.test/"]), max_size=4))
        titled = draw(st.booleans()) or i == 0
        body = fx.page(f"t{i}" if titled else None, links) if status else None
        fetches.append((i + 1, url, status, body, i))
    seeds = draw(st.lists(st.sampled_from(URLS), min_size=1, max_size=3))
    depth = draw(st.integers(min_value=0, max_value=4))
    return fetches, [(1, ",".join(seeds), depth), (2, URLS[0], 2)]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(webs())
def test_random_webs(spark, web):
    fetches, jobs = web
    site = crawl_ops.stored_site(fx.responses_df(spark, fetches))
    c = crawl_ops.crawl(fx.jobs_df(spark, jobs), site)
    requests, edges = fx.brute_force(fetches, jobs)
    assert {(r.job_id, r.layer, r.url): r.requests for r in c.requests.collect()} == dict(requests)
    assert {(r.job_id, r.layer, r.page1_url, r.page2_url): r.edges for r in c.edges().collect()} == dict(edges)
    visits = c.visits().collect()
    assert sum(r.visits * r.link_num for r in visits) == sum(edges.values())
    got = {(r.job_id, r.url): (r.layer, r.visited) for r in crawl_ops.crawl_no_revisit(fx.jobs_df(spark, jobs), site).collect()}
    assert got == fx.brute_force_no_revisit(fetches, jobs)
    pages = tb.page_table(c).collect()
    assert sorted(r.page_id for r in pages) == list(range(1, len(pages) + 1))
