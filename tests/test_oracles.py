"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from duck_compare import assert_same_rows, duck
from crawltables import queries
from crawltables.operators import fetch, frontier
from crawltables.plans import checks
from crawltables.sources import snapshot

ORACLES = [
    ("seed_urls", frontier.SEED_URLS_SQL),
    ("filter_frontier", frontier.FILTER_FRONTIER_SQL),
    ("trim_frontier", frontier.TRIM_FRONTIER_SQL),
    ("fetch_responses", fetch.FETCH_RESPONSES_SQL),
    ("successful_responses", fetch.SUCCESSFUL_RESPONSES_SQL),
    ("readable_bodies", fetch.READABLE_BODIES_SQL),
    ("host_fetch_summary", fetch.HOST_FETCH_SUMMARY_SQL),
    ("latest_responses", snapshot.LATEST_RESPONSES_SQL),
    ("validate_crawl_jobs", checks.VALIDATE_CRAWL_JOBS_SQL),
    ("import_stored_tables", checks.IMPORT_STORED_TABLES_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[o[0] for o in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, name, sql):
    root = str(data_root / folder)
    cols, expected = duck(root, sql)
    got = getattr(queries, name)(spark, root)
    assert_same_rows(got, expected, columns=cols)
    assert expected, "the comparison should not pass on empty results"
