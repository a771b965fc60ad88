"""Robots exclusion (RFC 9309) as a join: which URLs a crawler may fetch, and how long it waits.

Files are split into lines, windows tell the groups of each file apart, and every site becomes one
row with the rules that apply to one crawler.  URLs are joined with the row of their site, so a
site with most of the URLs is split like any other join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_success, ustrip
from ..session import stored

__all__ = ["url_site", "site_rules", "judge_urls", "DEFAULT_DELAY"]

#: Seconds between requests to a site that names no delay.
DEFAULT_DELAY = 1.0

_UNRESERVED = "^[-A-Za-z0-9._~]$"


def url_site(url) -> Column:
    """Scheme, host and port of a URL in lower case, without a default port; '' if it has none."""
    site = F.lower(F.regexp_replace(F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*)", 1), r"://[^@]*@", "://"))
    return F.regexp_replace(site, r"^(http://.*):80$|^(https://.*):443$|:$", "$1$2")


def _comparable(path: Column) -> Column:
    """A path with escaped non-ASCII characters and no other character escaped needlessly."""

    def one(part: Column) -> Column:
        plain = F.chr(F.conv(F.substring(part, 2, 2), 16, 10).cast("int"))
        escaped = F.when(plain.rlike(_UNRESERVED), plain).otherwise(F.upper(part))
        return F.when(F.length(part) == 3, escaped).when(part.rlike(r"[^\x00-\x7F]"), F.url_encode(part)).otherwise(part)

    parts = F.regexp_extract_all(path, F.lit(r"(?s)(%[0-9A-Fa-f]{2}|.)"), 1)
    return F.when(path.rlike(r"%|[^\x00-\x7F]"), F.array_join(F.transform(parts, one), "")).otherwise(path)


def _pattern(path: Column) -> Column:
    """A rule's path as a regular expression: ``*`` is anything, a final ``$`` the end.

    What follows a ``*`` is taken where it comes first, once and for all, which keeps matching linear.
    """
    ends = path.endswith("$")
    parts = F.split(F.when(ends, F.regexp_replace(path, r"\$$", "")).otherwise(path), r"\*")
    quoted = F.transform(parts, lambda part: F.regexp_replace(part, r"([^A-Za-z0-9/])", r"\\$1"))
    n = F.size(quoted)
    middle = F.transform(F.slice(quoted, 2, F.greatest(n - F.when(ends, 2).otherwise(1), F.lit(0))), lambda part: F.concat(F.lit("(?>.*?"), part, F.lit(")")))
    last = F.when(ends & (n > 1), F.concat(F.lit(".*"), F.element_at(quoted, -1))).otherwise("")
    return F.concat(F.lit("(?s)^"), quoted[0], F.array_join(middle, ""), last, F.when(ends, r"\z").otherwise(""))


def _delay(value: Column) -> Column:
    """Seconds, if the value is a plain decimal number."""
    return F.when(value.rlike(r"^[0-9]+(\.[0-9]+)?$"), value).try_cast("double")


def site_rules(robots_files: DataFrame, agent: str) -> DataFrame:
    """One row per site: ``site``, ``closed``, ``rules`` and ``delay`` for the crawler named ``agent``.

    The latest fetch of a site's robots.txt counts.  Its groups for ``agent`` apply together, and
    those for ``*`` only if there are none.  Without a readable file a site is closed, unless the
    answer was a 4xx.  ``delay`` is the largest Crawl-delay of the groups that apply, else the one
    sent as a header, else null.
    """
    newest = F.struct("fetched_at", "robots_id")
    files = robots_files.groupBy(F.lower("site").alias("site")).agg(F.max_by(F.struct("status", "body", "crawl_delay"), newest).alias("f"))
    files = stored(files.select("site", "f.*"), "robots_files")
    readable = is_success("status") & F.col("body").isNotNull()

    text = F.regexp_replace(F.col("body").cast("string"), "^﻿", "")
    lines = files.where(readable).select("site", F.posexplode(F.split(text, r"\r\n|\r|\n")).alias("line", "text"))
    field = F.regexp_extract("text", r"^\s*([A-Za-z-]+)\s*:", 1)
    lines = lines.select(
        "site", "line", F.lower(field).alias("field"),
        ustrip(F.regexp_replace(F.regexp_replace("text", "#.*", ""), r"^[^:]*:", "")).alias("value"),
    ).where(F.col("field").isin("user-agent", "allow", "disallow", "crawl-delay"))
    # A group starts with the first user-agent line after a rule.  Delays are no rules and end no list of agents.
    in_file = Window.partitionBy("site").orderBy("line")
    is_agent, is_rule = F.col("field") == "user-agent", F.col("field").isin("allow", "disallow")
    before = F.last(F.when(is_agent | is_rule, is_agent), ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.withColumn("starts", (is_agent & ~F.coalesce(before, F.lit(False))).cast("int"))
    lines = lines.withColumn("group", F.sum("starts").over(in_file)).where("group > 0")

    name = F.lower(F.regexp_extract("value", r"^([A-Za-z_-]+|\*)", 1))
    agents = lines.where(is_agent).select("site", "group", (name == agent.lower()).alias("own"), (name == "*").alias("any")).where("own or any")
    agents = agents.withColumn("named", F.max("own").over(Window.partitionBy("site"))).where("own or not named").select("site", "group").distinct()
    path = _comparable(F.col("value"))
    rule = F.when(is_rule & (F.col("value") != ""), F.struct(F.octet_length(path).alias("length"), (F.col("field") == "allow").alias("allow"), _pattern(path).alias("pattern")))
    applied = lines.join(agents, ["site", "group"]).groupBy("site").agg(
        F.collect_set(rule).alias("rules"), F.max(F.when(F.col("field") == "crawl-delay", _delay(F.col("value")))).alias("own_delay")
    )
    return files.join(applied, "site", "left").select(
        "site", (~readable & ~F.coalesce(F.col("status").between(400, 499), F.lit(False))).alias("closed"),
        "rules", F.coalesce("own_delay", _delay(ustrip("crawl_delay"))).alias("delay"),
    )


def judge_urls(urls: DataFrame, rules: DataFrame, default_delay: float = DEFAULT_DELAY) -> DataFrame:
    """Add ``refused`` and ``delay`` (seconds between requests) to rows with a ``url``.

    The longest rule that matches path and query decides, and of two equally long ones the one that
    allows.  ``rules`` comes from ``site_rules``, written to a table.
    """
    target = F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*([^#]*)", 1)
    target = _comparable(F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)))
    matching = F.filter("rules", lambda rule: F.rlike(F.col("target"), rule["pattern"]))
    best = F.array_max(F.transform(matching, lambda rule: F.struct(rule["length"], rule["allow"].alias("allow"))))
    judged = urls.withColumns({"site": url_site("url"), "target": target}).join(rules, "site", "left")
    refused = (F.col("target") != "/robots.txt") & (F.coalesce("closed", F.lit(False)) | ~F.coalesce(best["allow"], F.lit(True)))
    return judged.select(*urls.columns, refused.alias("refused"), F.coalesce("delay", F.lit(default_delay)).alias("delay"))
