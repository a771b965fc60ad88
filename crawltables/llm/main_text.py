"""Main text of web pages by the template that the pages of one host share.

Every page is a tree of containers.  A container's path has tag names with classes and ids, digits
left out, and its token is the path and which of the page's containers with that path it is.  A
token's occurrence vector says which pages of the host have it.  Vectors are compared by a sum of
hashes, so they are never gathered.  Tokens of a host with equal vectors are one equivalence class.
Classes on at least half of the host's pages are valid, and nest as their containers do: together
they are the host's template.  Pages with the same text count once, so copies of an article do not
make a template.

The main text fills the slots of one part of the template: the innermost container that holds the
top headings and nearly all text that is not in links.  Where a page has an article or main element,
that is the part.  A page without the part is read whole.  Left out of the part are

- navigation, asides, footers and the like, by their tags, and boxes outside articles whose text is
  mostly links;
- slots that say the same on nearly all of the host's pages, and on three or more;
- forms, and containers named as adverts, comments and so on.  Such a name tells nothing where it is
  also around the heading, or where most text of the host would go with it.

Null html and pages without text give an empty text.  Rows that share an id are pages of their own.
"""

from __future__ import annotations

import hashlib
import html as references
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.columns import url_host
from ..session import stored, table_path

__all__ = ["main_text", "page_texts"]

#: Share of a host's pages that the classes of its template are on.
SUPPORT = 0.5
#: Share of a host's text that the part of the template with the main text holds.
MOST = 0.8
#: Share of the pages with a slot, and number of pages, that it must say the same on to be no main text.
SAME = 0.9
LEAST_PAGES = 3
#: The name with the most text tells nothing if its containers have this many times the text of the rest.
OUTWEIGHS = 4
#: A box with this many links, and this share of its text in links, is a menu.
MENU_LINKS = 3
MENU_SHARE = 2 / 3

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|iframe|textarea|select|button|svg)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++)""", re.IGNORECASE)
_CONTAINERS = frozenset("body article main section div nav aside header footer form ul ol table menu dialog figure details".split())
_BREAKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr td th pre blockquote br hr address caption figcaption summary".split())
_ARTICLES = frozenset(["article", "main"])
#: Containers whose names describe the page and not a place on it.
_UNNAMED = _ARTICLES | {"body"}
#: Containers that are never part of an article, whatever they hold.
_NEVER = frozenset(["nav", "aside", "footer", "menu", "dialog"])
#: Words in classes and ids of containers that are not part of an article.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo cookie cookies consent notice notices "
    "alert popup modal menu nav navbar navigation breadcrumb breadcrumbs sidebar widget footer comment comments disqus "
    "replies share sharing social related newsletter subscribe login search".split()
)


@dataclass(slots=True, eq=False)
class _Container:
    """A container of a page; ``path`` is a hash, ``nth`` counts the page's containers with that path."""

    tag: str
    parent: _Container | None
    path: int = 0
    nth: int = 1
    depth: int = 0
    names: frozenset[str] = frozenset()  # that mark it as something other than an article
    never: bool = False  # part of an article
    texts: list[str] = field(default_factory=list)
    n_chars: int = 0  # at first of its own text, then of all in it
    n_linked: int = 0
    n_links: int = 0
    kept: bool = False

    def around(self) -> Iterator[_Container]:
        """The container and all that it is in."""
        at = self
        while at:
            yield at
            at = at.parent


def _hash(text: str, before: int = 0) -> int:
    """A 56-bit hash of a text and the hash of what stands before it, the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=7, key=before.to_bytes(8)).digest())


def _telling(name: str) -> Iterator[str]:
    """The parts of a class or id that tell an aside: up to the telling word, or all if that comes first."""
    words = re.findall(r"[^\W\d_]+", name)
    for i, word in enumerate(words):
        if word in _ASIDE_WORDS:
            yield "-".join(words[: i + 1] if i else words)


class _Page:
    """The containers of a page, parents first, and its blocks of text, each with the container that it is directly in."""

    def __init__(self, html: str) -> None:
        self.root = at = _Container("", None)
        self.containers = [at]
        self.blocks: list[tuple[_Container, str]] = []
        self.heading: _Container | None = None
        self._times: Counter[int] = Counter()
        pieces: list[str] = []
        in_link, linked, links, end = False, 0, 0, 0
        for match in [*_TAG.finditer(html), None]:
            piece = html[end : match.start() if match else len(html)]
            pieces.append(piece)
            linked += in_link * len(" ".join(piece.split()))
            tag = (match[3] or "").lower() if match else "body"
            end = match.end() if match else end
            if tag == "a":
                in_link = not match[2]
                links += in_link
            if tag not in _BREAKS:
                continue
            if text := " ".join(references.unescape("".join(pieces)).split()):
                self.blocks.append((at, text))
                at.texts.append(text)
                at.n_chars += len(text)
                at.n_linked += min(linked, len(text))
                at.n_links += links
            pieces.clear()
            linked = links = 0
            if not match:
                break
            if tag == "h1" and not match[2] and not at.never and (not self.heading or self._in_header(self.heading)):
                self.heading = at
            if tag in _CONTAINERS:
                if match[2]:
                    at = next((c.parent for c in at.around() if c.tag == tag), at)
                else:
                    at = self._open(tag, match[4], at)
        for container in reversed(self.containers[1:]):
            container.parent.n_chars += container.n_chars
            container.parent.n_linked += container.n_linked
            container.parent.n_links += container.n_links
        self.around_heading = set(self.heading.around()) if self.heading else set()
        self.plain = {name for c in self.around_heading for name in c.names} - {"form", "header"}

    @staticmethod
    def _in_header(container: _Container) -> bool:
        return any("header" in c.names for c in container.around())

    def _open(self, tag: str, attributes: str, parent: _Container) -> _Container:
        names = " ".join(value.strip("\"'") for value in _NAMES.findall(attributes)).lower()
        words = [] if tag in _UNNAMED else re.findall(r"[^\W\d_]+", names)
        path = _hash(".".join([tag, *words]), parent.path)
        self._times[path] += 1
        telling = {part for name in names.split() for part in _telling(name)} if words else set()
        # The header of an article belongs to it, that of a page does not.
        if tag == "form" or tag == "header" and not any(c.tag in _ARTICLES for c in parent.around()):
            telling.add(tag)
        never = parent.never or tag in _NEVER
        self.containers.append(_Container(tag, parent, path, self._times[path], parent.depth + 1, frozenset(telling), never))
        return self.containers[-1]

    def _articles(self) -> set[_Container]:
        """The element that holds the article: one with the heading in it if there is one, else all outer ones."""
        for tag in ("article", "main"):
            if holder := next((c for c in self.containers if c.tag == tag and not c.never and c in self.around_heading), None):
                return {holder}
        for tag in ("article", "main"):
            found = {c for c in self.containers if c.tag == tag and not c.never and not any(o.names for o in c.parent.around() if o.tag != "form")}
            if found:
                return found
        return set()

    def keep(self, parts: list[tuple[int, int]], plain: set[str]) -> list[_Container]:
        """Mark the containers of the main text, given the template's parts; return the outermost named ones left out."""
        articles = self._articles()
        start = articles
        if not start:
            own = {(c.path, c.nth): c for c in self.containers}
            start = {next((own[part] for part in parts if part in own), self.root)}
        plain, left_out = plain | self.plain, []
        for c in self.containers:
            c.kept = c in start or bool(c.parent and c.parent.kept)
            if not c.kept or c in start or c in self.around_heading:
                continue
            menu = not articles and c.n_links >= MENU_LINKS and c.n_linked > MENU_SHARE * c.n_chars
            if c.never or menu:
                c.kept = False
            elif c.names - plain:
                c.kept = False
                left_out.append(c)
        return left_out


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each page: path, number, depth, characters outside links, whether the heading is in it, and what it says.

    ``page`` is a hash of what the page says.  Path 0 is there for every page and has all its text.  Names that
    tell asides are tokens with number 0.
    """
    kinds = {
        "host": pa.string(), "page": pa.int64(), "path": pa.int64(), "nth": pa.int32(), "depth": pa.int32(),
        "n_chars": pa.int64(), "heading": pa.int32(), "text_hash": pa.int64(),
    }
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0), batch.column(1)):
            page = _Page(html.as_py() or "")
            names: Counter[str] = Counter()
            for container in page.keep([], set()):
                for name in container.names - page.plain:
                    names[name] += container.n_chars - container.n_linked
            said = all_said = 0
            for container, text in page.blocks:
                all_said = _hash(text, all_said)
                said = _hash(text, said) if container.kept else said
            # From here on a container has only the text that is kept in it.
            own = {c: c.n_chars - c.n_linked for c in page.containers}
            for c in page.containers[1:]:
                own[c.parent] -= c.n_chars - c.n_linked
            own = {c: n * c.kept for c, n in own.items()}
            for c in reversed(page.containers[1:]):
                own[c.parent] += own[c]
            tokens = [
                (c.path, c.nth, c.depth, own[c], int(c in page.around_heading), _hash(" ".join(c.texts)) if c.texts else 0)
                for c in page.containers if c.kept or c is page.root
            ]
            tokens += [(_hash(name), 0, 0, n, 0, 0) for name, n in names.items()]
            rows += [(host.as_py(), said or all_said, *token) for token in tokens]
        columns = list(zip(*rows)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _templates(pages: DataFrame) -> DataFrame:
    """Per host: the parts that may hold the main text, innermost first, slots that say the same, and names that tell nothing."""
    filled = pages.select("host", "html").mapInArrow(
        _slots, "host string, page bigint, path bigint, nth int, depth int, n_chars bigint, heading int, text_hash bigint"
    )
    lowest = [F.min(c).alias(c) for c in ("depth", "n_chars", "heading", "text_hash")]
    tokens = stored(
        filled.groupBy("host", "path", "nth", "page").agg(*lowest).groupBy("host", "path", "nth").agg(
            F.sum(F.xxhash64("page").cast("decimal(38,0)")).alias("vector"), F.count("*").alias("pages"), F.min("depth").alias("depth"),
            F.sum("n_chars").alias("n_chars"), F.sum("heading").alias("headings"),
            F.min("text_hash").alias("low"), F.max("text_hash").alias("high"),
        ),
        "template_tokens",
    )
    token, named, whole = F.struct("path", "nth"), F.col("nth") == 0, F.col("path") == 0
    outer = tokens.where(named | whole).groupBy("host").agg(
        F.max(F.when(whole, F.col("pages"))).alias("all_pages"), F.max(F.when(whole, F.col("n_chars"))).alias("all_chars"),
        F.max(F.when(whole, F.col("headings"))).alias("all_headings"), F.max(F.when(named, F.col("n_chars"))).alias("most_named"),
    )
    same = (F.col("low") == F.col("high")) & (F.col("low") != 0) & (F.col("pages") >= LEAST_PAGES) & (F.col("pages") >= SAME * F.col("all_pages"))
    outweighs = (F.col("n_chars") > OUTWEIGHS * F.col("all_chars")) & (F.col("n_chars") >= MOST * F.col("most_named"))
    holds = (F.col("n_chars") > 0) & (F.col("n_chars") >= MOST * F.col("all_chars")) & (F.col("headings") >= MOST * F.col("all_headings"))
    classes = tokens.join(outer, "host").where(named | (F.col("pages") >= SUPPORT * F.col("all_pages"))).groupBy("host", "vector").agg(
        F.collect_list(F.when(~named & same, token)).alias("same"),
        F.collect_list(F.when(~named & holds, F.struct(-F.col("depth"), "path", "nth"))).alias("parts"),
        F.collect_list(F.when(named & outweighs, F.col("path"))).alias("plain"),
    )
    return stored(
        classes.groupBy("host").agg(
            F.flatten(F.collect_list("same")).alias("same"), F.sort_array(F.flatten(F.collect_list("parts"))).alias("parts"),
            F.flatten(F.collect_list("plain")).alias("plain"),
        ),
        "templates",
    )


@F.arrow_udf(StringType())
def _main_text(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for rows in batches:
        texts = []
        for html, same, parts, plain in zip(*rows):
            same = {(token["path"], token["nth"]) for token in same.as_py() or ()}
            page, plain = _Page(html.as_py() or ""), set(plain.as_py() or ())
            names = {name for c in page.containers for name in c.names if _hash(name) in plain} if plain else set()
            page.keep([(part["path"], part["nth"]) for part in parts.as_py() or ()], names)
            texts.append(" ".join(text for c, text in page.blocks if c.kept and (c.path, c.nth) not in same))
        yield pa.array(texts, pa.string())


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: ``page_id``, ``url`` and ``text``."""
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
        F.coalesce(url_host(url), F.lit("")).alias("host"),
    )
    # Both sides are read from files, so Spark can split a host with very many pages.
    return rows.join(_templates(rows), "host", "left").select("page_id", "url", _main_text.asNondeterministic()("html", "same", "parts", "plain").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = main_text(spark.read.parquet(table_path(root, "pages")))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
