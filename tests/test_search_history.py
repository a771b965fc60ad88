"""The full-text index, page versions and predicted links on small made-up tables."""

import math
import random
from datetime import datetime, timedelta

import regex

from crawltables import queries
from crawltables.operators.history import page_versions


def plain_versions(fetches):
    """Versions by walking through each URL's fetches in time order."""
    out = []
    for url in {f[1] for f in fetches}:
        runs = []
        for f in sorted((f for f in fetches if f[1] == url), key=lambda f: (f[2], f[0])):
            if runs and runs[-1][0][3:] == f[3:]:
                runs[-1].append(f)
            else:
                runs.append([f])
        for i, run in enumerate(runs):
            until = runs[i + 1][0][2] if i + 1 < len(runs) else None
            first = run[0]
            links = sum((h or "").startswith("http") for h in first[5])
            out.append((url, i + 1, first[0], first[2], until, len(run), first[3], first[4], links))
    return sorted(out)


def test_versions_of_made_up_pages(spark):
    """Contents that differ in one part only, come back, arrive late or share their time."""
    rng = random.Random(8)
    contents = [("t", "a", ["http://x", None]), ("t", "a", ["http://x"]), ("t", "", []), ("", "t", []), ("t", "a", [])]
    start, rows = datetime(2026, 3, 1), []
    for url, n in (("busy", 400), ("calm", 12), ("once", 1)):
        for _ in range(n):
            moment = start + timedelta(hours=rng.randrange(24 * 14))
            rows.append((len(rows), url, moment, *(contents[0] if url == "busy" and rng.random() < 0.7 else rng.choice(contents))))
    rng.shuffle(rows)
    pages = spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp, title string, text string, hrefs array<string>")
    want = plain_versions(rows)
    assert sorted(map(tuple, page_versions(pages).collect()), key=lambda r: r[:2]) == want
    assert page_versions(pages.where("false")).collect() == []
