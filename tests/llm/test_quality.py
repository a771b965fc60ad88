"""Quality: shrunk shares against a plain calculation, and scores of texts with and without labelled neighbours."""

import numpy as np
import pytest

from crawltables.llm import quality

#: Made-up labels: (site, section) with good documents and all documents.
COUNTS = {("a", "x"): (38, 40), ("a", "y"): (1, 2), ("b", "x"): (2, 40), ("b", "y"): (30, 60), (None, "x"): (1, 1), ("c", None): (0, 3)}


def trust(groups):
    """From (good, all, share of the level above): the documents' worth of that share, by the method of moments."""
    chance = sum(m * (1 - m) for _, _, m in groups)
    seen = sum((g - n * m) ** 2 / n for g, n, m in groups)
    more = sum((n - 1) * m * (1 - m) for _, n, m in groups)
    return min(max(more / (seen - chance) - 1, 1.0), 1e6) if more and seen > chance else 1e6


@pytest.fixture(scope="module")
def shares(spark):
    rows = [(*group, int(i < good)) for group, (good, n) in COUNTS.items() for i in range(n)]
    return quality.posteriors(spark.createDataFrame(rows, "site string, section string, quality int"))


def plain_shares():
    overall = (sum(g for g, _ in COUNTS.values()) + 1) / (sum(n for _, n in COUNTS.values()) + 2)
    sites = {s: [sum(c[i] for k, c in COUNTS.items() if k[0] == s) for i in (0, 1)] for s, _ in COUNTS}
    k = trust([(g, n, overall) for g, n in sites.values()])
    sites = {s: (g + k * overall) / (n + k) for s, (g, n) in sites.items()}
    k = trust([(g, n, sites[s]) for (s, _), (g, n) in COUNTS.items()])
    return overall, sites, {key: (g + k * sites[key[0]]) / (n + k) for key, (g, n) in COUNTS.items()}


def test_shares_shrink_toward_the_level_above(shares):
    groups, overall = shares
    plain_overall, sites, sections = plain_shares()
    got = {(r.site, r.section): (r.site_share, r.section_share) for r in groups.collect()}
    assert overall == pytest.approx(plain_overall)
    assert got == {key: pytest.approx((sites[key[0]], share)) for key, share in sections.items()}
    # One good document does not make a perfect site.
    assert overall < got[None, "x"][1] < 0.95


def test_a_text_without_evidence_has_the_share_of_its_group(spark, shares):
    groups, overall = shares
    _, sites, sections = plain_shares()
    docs = [(1, "some text", "a", "x"), (2, None, None, "x"), (3, "", "b", "new"), (4, "text", "new", "x"), (4, "text", "new", "x"), (None, "t", "c", None)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, site string, section string")
    silent = np.zeros(quality.FEATURES + 6, np.float32)
    got = sorted(((r.doc_id or 0, r.score) for r in quality.rate(docs, silent, groups, overall).collect()))
    want = [(0, sections["c", None]), (1, sections["a", "x"]), (2, sections[None, "x"]), (3, sites["b"]), (4, overall), (4, overall)]
    assert [i for i, _ in got] == [i for i, _ in want]
    assert [s for _, s in got] == pytest.approx([s for _, s in want])
    assert quality.rate(docs.limit(0), silent, groups, overall).count() == 0


def test_words_move_the_score(spark):
    """Made-up good texts are sentences, bad ones are signs; the last two have no label."""
    good, bad = "the river runs past the old mill and on to the sea", "$$$ !!! 777 $$$ ### 777 !!!"
    docs = spark.createDataFrame([(i, f"{good if i % 2 else bad} {i}", "s", "t") for i in range(42)], "doc_id bigint, text string, site string, section string")
    labels = docs.where("doc_id < 40").selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    groups, overall = quality.posteriors(docs.join(labels, "doc_id"))
    got = {r.doc_id: r.score for r in quality.rate(docs, quality.train(docs, labels), groups, overall).collect()}
    assert got[41] > 0.9 and got[40] < 0.1
