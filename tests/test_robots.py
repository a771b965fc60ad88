"""Robots rules for a made-up crawler, checked case by case against typed-in answers."""

from datetime import datetime

import pytest

from crawltables.operators.robots import judge_urls, site_rules, url_site
from crawltables.session import stored

NOW = datetime(2026, 3, 3)


def judged(spark, files, urls):
    """{url: (refused, delay)} for files given as (site, status, body, header delay)."""
    rows = [(i, *f[:2], None if f[2] is None else bytearray(f[2].encode()), f[3], NOW) for i, f in enumerate(files)]
    table = spark.createDataFrame(rows, "robots_id bigint, site string, status int, body binary, crawl_delay string, fetched_at timestamp")
    rules = stored(site_rules(table, "examplebot"), "rules")
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    return {r.url: (r.refused, r.delay) for r in got}


@pytest.mark.parametrize("body,allowed,refused", [
    ("User-agent: *\nDisallow: /a\nAllow: /a/b\n", ["/", "/b", "/A", "/a/b/c"], ["/a", "/ab", "/a/c"]),
    ("User-agent: *\nDisallow: /a/b\nAllow: /a/b\nDisallow:\n", ["/a/b"], []),
    ("User-agent: *\nDisallow: /\n\nUser-agent: ExampleBot/2.0\nDisallow: /x\n", ["/", "/y"], ["/x"]),
    ("User-agent: examplebot\nDisallow: /x\r\rUser-agent: examplebot\rDisallow: /y", ["/z"], ["/x", "/y"]),
    ("User-agent: other\nUser-agent: examplebot # both\nCrawl-delay: 3\n\nSitemap: s\nDisallow: /x", ["/y"], ["/x"]),
    ("Disallow: /early\nUser-agent: examplebots\nDisallow: /\n", ["/early", "/x"], []),
    ("﻿User-agent : *\n disallow : /*.HTML$ # note\n", ["/a.html", "/a.HTML?q", "/aXHTML"], ["/a.HTML", "/b/c.HTML.HTML"]),
    ("User-agent: *\nDisallow: /item?*ref=blog\n", ["/item?id=1", "/item", "/itemXref=blog"], ["/item?id=1&ref=blog&x"]),
    ("User-agent: *\nDisallow: /caf%c3%a9\nDisallow: /über\nDisallow: /%7Ejoe\nDisallow: /a%2fb", ["/a/b"], ["/café", "/caf%C3%A9/x", "/%C3%BCber", "/~joe", "/a%2Fb"]),
    ("User-agent: *\nDisallow: /\n", ["/robots.txt"], ["", "?q", "/x#y"]),
    ("User-agent: *\nDisallow: /*a*a*a*a*a*a*a*a*b\nDisallow: /*x*yz$", ["/" + "a" * 3000, "/xyzz"], ["/aaaaaaaaab", "/x-yz-yz"]),
    ("<html>404</html>", ["/"], []),
])
def test_rules(spark, body, allowed, refused):
    got = judged(spark, [("http://h.test", 200, body, None)], ["http://H.test" + p for p in allowed + refused])
    assert {u.removeprefix("http://H.test"): r for u, (r, _) in got.items()} == {**dict.fromkeys(allowed, False), **dict.fromkeys(refused, True)}


def test_answers_sites_and_delays(spark):
    group = "User-agent: examplebot\nCrawl-delay: 2\nUser-agent: *\nDisallow: /x\nCrawl-delay: {}\n"
    files = [
        ("http://gone.test", 404, "User-agent: *\nDisallow: /", "7"), ("http://down.test", 503, None, None), ("http://cut.test", 200, None, "0"),
        ("http://none.test", None, None, None), ("https://a.test:8443", 200, "User-agent: *\nDisallow: /", None),
        ("http://a.test", 500, None, None), ("http://a.test", 200, group.format("4.5"), "9"), ("http://b.test", 200, group.format("-1").replace("2", "2,5"), "0.5"),
    ]
    urls = ["http://gone.test/x", "http://down.test/x", "http://cut.test/x", "http://none.test/x", "https://a.test:8443/", "https://a.test/", "http://u:p@A.test:80/x", "http://b.test/y", "httpx", "http://new.test:81/"]
    assert judged(spark, files, urls) == dict(zip(urls, [
        (False, 7.0), (True, 1.0), (True, 0.0), (True, 1.0), (True, 1.0), (False, 1.0), (True, 4.5), (False, 0.5), (False, 1.0), (False, 1.0),
    ]))


def test_sites_of_urls(spark):
    urls = ["HTTP://A.test:80/x", "https://a.test:443", "https://a.test:80?q", "http://a.test:8080/", "http://a.test:/", "mailto:x"]
    got = spark.createDataFrame([(u,) for u in urls], "url string").select(url_site("url")).collect()
    assert [r[0] for r in got] == ["http://a.test", "https://a.test", "https://a.test:80", "http://a.test:8080", "http://a.test", ""]
