"""Fill-in-the-middle texts on small made-up documents."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from crawltables.llm import fill_in_middle

TEXTS = [
    None, "", "\n", "one line", "a\nb", "a\nb\n", "\n\n\nx", "é\n ü\r\nz", "has <M> inside\nb", "a <\nb<\nc<P", "<S", "P>\n<\nS>\n",
    *("".join(f"line {i} of {n}\n" for i in range(n)) for n in range(2, 40)), "long\n" * 50_000,
]


def plain_version(doc_id, text):
    """(n, form, prefix, middle, output) by the rules, with plain strings."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(name[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    first, last = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:last], units[last:]))
    if h4 % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS + TEXTS[3:9])]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n int").repartition(3)


def test_texts_are_arranged_and_restored(docs):
    made = docs.select("doc_id", "text", fill_in_middle.fill_in_middle(F.col("doc_id"), F.col("text")).alias("made"))
    got = made.select("doc_id", "text", "made.*", fill_in_middle.restored(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(got) == len(TEXTS) + 6 and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, r.text or "")
        assert r.back == (r.text or "")


def test_digests(docs):
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = {r.doc_id: r for r in fill_in_middle.arrangement_digests(docs).collect()}
    for doc_id, text in texts.items():
        *cut, output = plain_version(doc_id, text)
        assert tuple(got[doc_id]) == (doc_id, *cut, sha256(output), sha256(text))


def test_rates(docs):
    made = fill_in_middle.arrangement_digests(docs, rate=0)
    assert {r.form for r in made.collect()} == {"plain"}
    made = fill_in_middle.arrangement_digests(docs, spm_rate=100)
    assert {r.form for r in made.collect()} == {"plain", "spm"}


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a\nb\nc"), (None, "a\nb\nc"), (1, "x")], "doc_id bigint, text string")
    got = fill_in_middle.arrangement_digests(rows).where("doc_id is null").collect()
    assert len(got) == 2 and got[0] == got[1]
    assert got[0].output_sha256 == hashlib.sha256(plain_version("", "a\nb\nc")[-1].encode()).hexdigest()
    assert fill_in_middle.arrangement_digests(rows.where("false")).collect() == []
