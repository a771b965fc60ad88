"""A small made-up web (hosts under .test) and a plain-Python crawl of it to compare with."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from crawltables.functions.html5 import extract
from crawltables.sources.tables import CRAWL_JOBS, RESPONSES

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def page(title, links, extra=""):
    t = f"<title>{title}</title>" if title is not None else ""
    anchors = "".join(f'<a href="{h}">x</a>' for h in links)
    return f"<html><head>{t}</head><body><nav>{anchors}</nav>{extra}</body></html>".encode()


A, B, C, D, E = (f"http://{h}.test/" for h in "abcde")
LONG = "http://long.test/" + "x" * 190
# Made-up fetch log: (fetch_id, url, status, body, minutes after T0)
FETCHES = [
    (1, A, 200, page("Page 'A'", [B, C, A, "/rel", "HTTP://b.test/", B + " "]), 0),
    (2, B, 200, page("B", [A, D]), 1),
    (3, C, 500, None, 2),
    (4, C, 200, page("C", [D, D, E]), 3),      # a later fetch of C succeeds
    (5, D, 200, page("D", [LONG, "http://dead.test/x"]), 4),
    (6, E, 200, page(None, [A]), 5),            # untitled: no visit, no links
    (7, LONG, 404, b"gone", 6),
    (4, C, 200, page("C", [D, D, E]), 3),      # replayed copy of fetch 4
    (8, "http://empty.test/", 200, b"", 7),
    (9, "http://noread.test/", 200, None, 8),
]
JOBS = [
    (1, f" {A} , HTTP://x.test/,,{A}", 3),
    (2, f"{C}\t,{E}", 2),
    (3, A, 0),
    (4, None, 3),
    (5, B, None),
    (6, D, 1),
]


def responses_df(spark, fetches=FETCHES):
    rows = [(f, u, s, None if s else "timeout", "text/html", b, T0 + dt.timedelta(minutes=m), 5)
            for f, u, s, b, m in fetches]
    return spark.createDataFrame(rows, RESPONSES)


def jobs_df(spark, jobs=JOBS):
    return spark.createDataFrame([(j, s, d, "test", T0) for j, s, d in jobs], CRAWL_JOBS)


def _strip(s):
    return s.strip(" \t\n\x0b\f\r\x85\xa0                　")


def snapshot(fetches=FETCHES):
    latest = {}
    for f, u, s, b, m in fetches:
        if u not in latest or (m, f) > (latest[u][4], latest[u][0]):
            latest[u] = (f, u, s, b, m)
    return latest


def visit_of(resp):
    """(title, http links) when the response makes a page visit, else None."""
    if resp is None:
        return None
    f, u, s, b, m = resp
    if s is None or not 200 <= s <= 299 or b is None:
        return None
    title, _, _, hrefs = extract(b.decode("utf-8", "replace"))
    if title is None:
        return None
    return title, [h for h in hrefs if h is not None and h.startswith("http")]


def brute_force(fetches=FETCHES, jobs=JOBS):
    """Plain breadth-first expansion: a list of requests per job and layer, revisits kept."""
    snap = snapshot(fetches)
    requests, edges = Counter(), Counter()
    for job, seeds, depth in jobs:
        if seeds is None or depth is None or depth < 1:
            continue
        layer_urls = [u for u in (_strip(p) for p in seeds.split(",")) if u.startswith("http")]
        for layer in range(1, depth + 1):
            nxt = []
            for u in layer_urls:
                requests[(job, layer, u)] += 1
                v = visit_of(snap.get(u))
                if v is None:
                    continue
                for h in v[1]:
                    edges[(job, layer, u, h)] += 1
                    nxt.append(_strip(h))
            layer_urls = nxt
            if not layer_urls:
                break
    return requests, edges


def brute_force_no_revisit(fetches=FETCHES, jobs=JOBS):
    snap = snapshot(fetches)
    out = {}
    for job, seeds, depth in jobs:
        if seeds is None or depth is None or depth < 1:
            continue
        layer_urls = sorted({u for u in (_strip(p) for p in seeds.split(",")) if u.startswith("http")})
        seen = set()
        for layer in range(1, depth + 1):
            if not layer_urls:
                break
            nxt = set()
            for u in layer_urls:
                seen.add(u)
                v = visit_of(snap.get(u))
                out[(job, u)] = (layer, v is not None)
                if v:
                    nxt.update(_strip(h) for h in v[1])
            layer_urls = sorted(nxt - seen)
    return out
