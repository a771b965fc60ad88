"""Column expressions shared by the jobs.  All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "WHITE_SPACE", "ustrip", "starts_http", "url_host", "sanitize", "is_success",
    "response_code", "http_links",
]

# Characters with the Unicode White_Space property, as a Java regex class.
WHITE_SPACE = r"[\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

_STRIP = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def ustrip(c) -> Column:
    """Remove leading and trailing Unicode white space (``F.trim`` only removes spaces)."""
    return F.regexp_replace(c, _STRIP, "")


def starts_http(c) -> Column:
    """True when the first four characters are exactly ``http`` (case-sensitive)."""
    return F.startswith(c, F.lit("http"))


def url_host(c) -> Column:
    """Lower-cased text between ``://`` and the next ``/ ? # :``; NULL without ``://``."""
    return F.when(F.instr(c, "://") > 0, F.lower(F.regexp_extract(c, r"://([^/?#:]*)", 1)))


def sanitize(c) -> Column:
    """Quotes become dots and every U+0020 is deleted, as the page table stores text."""
    return F.translate(c, "\"' ", "..")


def is_success(status) -> Column:
    """A 2xx HTTP status."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s.between(200, 299), F.lit(False))


def response_code(status) -> Column:
    """The status when it is 2xx, else NULL: failures and error answers share one key."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s.between(200, 299), s)


def http_links(hrefs) -> Column:
    """Hrefs that are non-null and begin with ``http``, in order, repeats kept."""
    return F.filter(hrefs, lambda h: F.coalesce(starts_http(h), F.lit(False)))
