"""Decoding and ingestion jobs against a plain-Python pass over the same fetch log."""

import duckdb
import pyarrow as pa

from crawltables import queries
from crawltables.functions.charset import decode_body
from crawltables.functions.html5 import extract
from crawltables.functions.udfs import PORTION_BYTES, PORTION_ROWS, decode_html, parse_body


def _fetches(root):
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT ON (fetch_id) fetch_id, url, status, content_type, body FROM read_parquet('{root}/responses.parquet')"
    ).fetchall()
    return rows


def test_ingest_responses(spark, odd):
    expected = {}
    for f, u, s, ct, b in _fetches(odd):
        html_type = ct is None or ct.lower().startswith("text/html")
        if s is not None and 200 <= s <= 299 and b and html_type:
            expected[f] = (u, s) + decode_body(b, ct)
    got = {r.fetch_id: (r.url, r.status, r.charset, r.html) for r in queries.ingest_responses(spark, odd).collect()}
    assert got == expected


def _parsed(root):
    out = {}
    for f, u, s, ct, b in _fetches(root):
        if s is not None and 200 <= s <= 299 and b is not None:
            title, text, content, hrefs = extract(decode_body(b, ct)[1])
            out[f] = (u, title, text, content, hrefs)
    return out


def test_batches_are_parsed_in_portions():
    """However many bodies a batch has, only a portion of them is parsed before its results are returned."""
    small, large = b"<title>a</title>", b"<title>b</title>" + b"x" * (PORTION_BYTES // 2)
    bodies = [small] * (2 * PORTION_ROWS + 1) + [None] + [large] * 5
    batch = (pa.array(bodies, pa.binary()), pa.array([None] * len(bodies), pa.string()))
    for parse in (parse_body, decode_html):
        portions = list(parse.func(iter([batch])))
        assert sum(map(len, portions)) == len(bodies)
        assert max(map(len, portions)) <= PORTION_ROWS
        assert max(p.nbytes for p in portions) < 5 * PORTION_BYTES
    titles = [row["title"] for p in parse_body.func(iter([batch])) for row in p.to_pylist()]
    assert titles == ["a"] * (2 * PORTION_ROWS + 1) + [None] + ["b"] * 5
