"""Link-graph reports checked against plain-Python versions over the stored tables."""

import numpy as np
import pytest

from crawltables import queries
from crawltables.operators.components import components
from crawltables.sources.tables import read_table

WS = " \t\n\x0b\f\r\x85\xa0                　"


def host(u):
    if u is None or "://" not in u:
        return None
    rest = u.split("://", 1)[1]
    for sep in "/?#:":
        rest = rest.split(sep, 1)[0]
    return rest.lower()


@pytest.fixture(scope="module")
def links(spark, sf001):
    return read_table(spark, sf001, "stored_links")


@pytest.fixture(scope="module")
def link_rows(links):
    return [(r.page1_url, r.page2_url) for r in links.collect()]


def test_components_of_a_long_chain(spark):
    """Each node of the chain links to the next only, so plain label passing would take 2,000 rounds."""
    chain = spark.range(2000).selectExpr("concat('n', lpad(id, 5, '0')) a", "concat('n', lpad(id + 1, 5, '0')) b")
    odd = spark.createDataFrame([("x", "y"), ("y", "x"), ("z", "z"), (None, "x"), ("x", None)], "a string, b string")
    got = {row.node: row.component for row in components(chain.union(odd)).collect()}
    assert len(got) == 2003 and {got[f"n{i:05}"] for i in range(2001)} == {"n00000"}
    assert (got["x"], got["y"]) == ("x", "x")
