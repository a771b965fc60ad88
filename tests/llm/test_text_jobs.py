"""Deduplication, decontamination, tokens, language model and classifiers on small made-up texts."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from crawltables.llm import byte_bpe, decontaminate, exact_dedup, language_id, language_model, main_text, repeated_passages

ODD = [None, "", " \n", "a", "A b", "a  b", "é\x00ü", "long " * 20_000]
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = [f"word{i}" for i in range(40)]
    line = " ".join(rng.choices(words, k=30))
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(60))) + rng.choice(["", line]) for _ in range(40)]
    return list(enumerate(texts + texts[5:12]))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", True) for i, t in rows], "doc_id bigint, text string, digest string, kept boolean")


def test_exact_copies(spark, docs, rows):
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    length = {i: len(t or "") for i, t in rows}
    keep = {p: min((i for i in plain if plain[i] == p), key=lambda i: (-length[i], i)) for p in plain.values()}
    got = {r.doc_id: r for r in exact_dedup.exact_copies(docs).collect()}
    sizes = Counter(plain.values())
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in got.items()} == {
        i: (keep[p], sizes[p], keep[p] == i, hashlib.sha256(p.encode()).hexdigest()) for i, p in plain.items()
    }
    left = exact_dedup.drop_exact_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(keep.values())


@pytest.mark.parametrize("block", [500_000, 5])
def test_benchmark_passages(spark, docs, rows, block):
    """With blocks of five windows, the hits of many passes add up to the same."""
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [("i1", " ".join(split(rows[20][1])[5:25]).upper()), ("i2", "B"), ("i3", "nowhere at all"), ("i4", None)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    want = {}
    for i, text in rows:
        words, hit, found = split(text), set(), set()
        for item, passage in items:
            w = split(passage)
            for a in range(max(1, len(w) - 9)) if w else ():
                for b in range(len(words) - len(w[a : a + 10]) + 1):
                    if words[b : b + len(w[a : a + 10])] == w[a : a + 10]:
                        hit |= set(range(b, b + len(w[a : a + 10])))
                        found.add(item)
        want[i] = len(words), len(hit), sorted(found)
    got = decontaminate.find_passages(docs, bench, block_windows=block).select("doc_id", "found.*").collect()
    assert {r.doc_id: (r.n_words, sum(r.spans[1::2]) - sum(r.spans[::2]), r["items"]) for r in got} == want
    kept = decontaminate.drop_contaminated(docs, bench)
    assert {r.doc_id for r in kept.collect()} == {i for i, w in want.items() if not w[1]}
    clean = {r.doc_id: r.text for r in decontaminate.cut_passages(docs, bench).collect()}
    assert all(len(split(clean[i])) == n - hit for i, (n, hit, _) in want.items())


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(data[a : a + 100])
        want[i] = len(data), bytes(c for c, g in zip(data, gone) if not g)
    got = repeated_passages.cut_repeats(docs, block_bytes=2000).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in got} == want


def test_exact_copies_of_more_texts_than_one_field_is_made_for(spark):
    """Each range has its own bit field, so few unique texts are grouped, however many there are."""
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('text ', id div 2 + if(id < 59000, id, 0)) as text")
    facts = lambda df: sorted(map(tuple, df.collect()))
    whole = facts(exact_dedup.exact_copies(docs))
    assert facts(exact_dedup.exact_copies(docs, most_cells=1 << 18)) == whole
    assert facts(exact_dedup.drop_exact_copies(docs, most_cells=1 << 18).select("doc_id")) == sorted((r[0],) for r in whole if r[3])
    digests = docs.where("doc_id < 59000").select(F.sha2("text", 256).alias("digest"))
    ranges = exact_dedup._by_range(digests, 59_000, 1 << 18, "ranges")
    grouped = [part.where(exact_dedup._may_repeat(part, part.count())(F.col("digest"))).count() for part in ranges]
    assert len(ranges) == 4 and sum(grouped) < 59_000 / 40


def test_tokens_equal_tiktoken_and_decode(spark, docs, rows):
    plain = tiktoken.Encoding(
        "plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={}
    )
    ids = docs.select("doc_id", byte_bpe.encode(spark, F.col("text"), RANKS).alias("ids"))
    got = ids.select("doc_id", "ids", byte_bpe.decode(spark, F.col("ids"), RANKS).alias("bytes")).collect()
    assert {r.doc_id: (r.ids, bytes(r.bytes)) for r in got} == {
        i: (plain.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows
    }
    checked = docs.select("doc_id", byte_bpe.encode_checked(spark, F.col("text"), RANKS).alias("tokens")).select("doc_id", "tokens.*")
    assert {r.doc_id: (r.ids, r.round_trip) for r in checked.collect()} == {i: (plain.encode_ordinary(t or ""), True) for i, t in rows}


@pytest.mark.parametrize("remembered", [0, 3, 8])
def test_texts_with_more_pieces_than_are_remembered(monkeypatch, remembered):
    ranks = byte_bpe.read_ranks(RANKS)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    monkeypatch.setattr(byte_bpe, "REMEMBERED", remembered)
    bpe = byte_bpe.ByteBpe(ranks)
    for text in ("one two", "one two " + " ".join(str(n * 7919) for n in range(50)), "two three", "", "three four five six one"):
        assert bpe.encode(text) == plain.encode_ordinary(text)
        assert len(bpe.known) <= remembered


def test_new_pieces_of_many_texts_are_encoded_in_few_calls(monkeypatch):
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(RANKS))
    texts = [f"number {n * 7919} of many" for n in range(500)] + ["", "x" * 3000]
    alone = [bpe.encode(text) for text in texts]
    calls, merge = [], bpe._ids
    monkeypatch.setattr(bpe, "_ids", lambda pieces: calls.append(len(pieces)) or merge(pieces))
    monkeypatch.setattr(byte_bpe, "TOGETHER", 2000)
    bpe.known = {}
    assert list(bpe.encode_all(texts)) == alone
    assert len(calls) < 15


def test_language_model_probabilities(docs, rows):
    learned = [i % 3 > 0 for i, _ in rows]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for _, t in rows]
    words = Counter(w for t, use in zip(tokens, learned) if use for w in t)
    pairs = Counter(p for t, use in zip(tokens, learned) if use for p in zip([None, *t], t))
    places = words.total() + len(words) + 1
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 > 0, prior=7.0, block_bytes=5000).collect()}
    for (i, _), own in zip(rows, tokens):
        root = [(words[w] + 1) / places for w in own]
        score = sum(math.log10((pairs[p] + 7 * r) / (words[p[0]] + 7)) for p, r in zip(zip([None, *own], own), root))
        assert got[i].base_score == pytest.approx(sum(map(math.log10, root)))
        assert got[i].score == pytest.approx(score)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in words for w in own), words.total())


def test_automaton_of_a_language_model(monkeypatch):
    """Words 0 to 4 are known, 5 is not, and 0 ends each made-up text."""
    learned = [1, 2, 1, 3, 0, 4, 1, 2, 0, 0]
    times, arcs = Counter(learned), Counter(zip([0, *learned], learned))
    keys, counts = zip(*((h * 6 + w, n) for (h, w), n in arcs.items()))
    model = language_model.Automaton(np.array([times[w] for w in range(6)]), len(learned) + 6, np.array(keys), np.array(counts), 2.0)
    for state in range(7):
        assert sum(10 ** model.step(np.array([state]), np.array([w]))[0][0] for w in range(6)) == pytest.approx(1)
    root = {w: (times[w] + 1) / 16 for w in range(6)}
    words = [1, 2, 5, 2, 1, 1, 3, 0, 0, 5, 5, 4, 0]
    plain, state = [], 0
    for w in words:
        if (state, w) in arcs:
            plain.append(math.log10((arcs[state, w] + 2 * root[w]) / (times[state] + 2)))
        else:
            plain.append((math.log10(2 / (times[state] + 2)) if state is not None else 0) + math.log10(root[w]))
        state = w if w in times else None
    for stretch in (1, 3, 100):
        monkeypatch.setattr(language_model, "STRETCH", stretch)
        assert model.read(np.array(words), 0) == pytest.approx(plain)


def test_languages_of_held_out_texts(spark):
    """Made-up words of two alphabets' halves stand for two languages."""
    rng = random.Random(1)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    texts = [(i, say("abcdefg" if i % 2 else "nopqrst"), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame([*texts, (900, "12 34", "one"), (901, None, None)], "doc_id bigint, text string, lang string")
    model = language_id.train(docs.where("doc_id < 150"))
    got = {r.doc_id: r.found.nearest for r in docs.select("doc_id", language_id.identify(spark, model, F.col("text")).alias("found")).collect()}
    assert all(got[i] == lang for i, _, lang in texts) and got[900] == got[901] == "und"


def test_every_language_is_learned(spark):
    """Each of many made-up languages has two texts of its own words."""
    rng = random.Random(5)
    words = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(8)) for _ in range(420)]
    docs = spark.createDataFrame([(2 * i + k, w + " and" * k, f"l{i}") for i, w in enumerate(words) for k in (0, 1)], "doc_id bigint, text string, lang string")
    model = language_id.train(docs)
    got = docs.select("lang", language_id.identify(spark, model, F.col("text")).nearest.alias("nearest")).collect()
    assert len(set(model.languages)) == len(words) and all(r.lang == r.nearest for r in got)


def test_main_text_of_a_template(spark):
    """Made-up pages: the box that says the same on every page is part of the template."""
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><nav>Menu</nav><div class=text><h1>Head {0}</h1>"
        "<p>One &amp; <b>two</b>{0}.<p>Three\n four.<div>Read this first</div><div class='comments'>Nice</div></div>"
        "<script>var a = '<p>no</p>';</script><footer>&copy; us</footer>"
    )
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(4)] + [(9, None, None), (10, "http://b.example/", "")]
    got = {r.page_id: r.text for r in main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Head {i} One & two{i}. Three four." for i in range(4)}, 9: "", 10: ""}


def texts_of(spark, pages):
    """The main text of made-up pages of one host, in order."""
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    got = main_text.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(got)]


def test_main_text_has_all_slots_that_vary(spark):
    """The headline and the lead are beside the container with most of the text; equal boxes have their own roles."""
    page = (
        "<body><div>Welcome</div><div class=post><h1>Title {0}</h1><div class=lead>Lead {0}</div><div class=text>" + "Long {0}. " * 50 + "</div></div>"
        "<div>Seen {0} times</div><div>All rights reserved</div>"
    )
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Title {i} Lead {i} " + (f"Long {i}. " * 50).strip() for i in range(4)]


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><nav>Menu</nav><div><p>Text {0}</div>",
    "<body><article class='post comments-open'><p>Text {0}</article><div class=comments>Nice {0}</div>",
    "<body><form id=page><nav>Menu</nav><article>Text {0}</article><div class=ad>Buy {0}</div></form>",
    "<body><form><div class=login>Hi</div><div><p>Text {0}</div></form><footer>Page {0}</footer>",
    "<body><div class='page with-sidebar'><h1>Text {0}</h1><div class=sidebar>More {0}</div></div>",
    "<body><div class=box><a href=/a>Item {0}</a></div><article>Text {0}</article><div class=box>By writer {0}</div>",
    "<body><ul><li><a href=/a>Item {0}</a><li><a href=/b>Thing {0}</a><li><a href=/c>More {0}</a></ul><h1>Text</h1><p>{0}",
])
def test_names_do_not_hide_what_holds_the_article(spark, page):
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Text {i}" for i in range(4)]


@pytest.mark.parametrize("page", [
    "<body><div><h1>Head {0}</h1><div class=elementor-widget><p>{1}</div></div>",
    "<body><div class='elementor-widget elementor-widget-heading'><h1>Head {0}</h1></div><div class='elementor-widget elementor-widget-text'>{1}</div>",
    "<body><h1>Head {0}</h1><div class='post comments-open'><p>{1}</div><div class=comments>Very nice, very nice, very nice, {0} times</div>",
    "<body><header><h1>Site {0}</h1></header><div class=post><h1>Head {0}</h1><div class=share>Share {0}</div>{1}</div><div>By writer {0}</div>",
])
def test_names_around_most_text_tell_nothing(spark, page):
    text = "A long text about things. " * 10
    assert texts_of(spark, [page.format(i, text + str(i)) for i in range(4)]) == [f"Head {i} {text}{i}" for i in range(4)]


def test_sections_that_many_articles_share_stay(spark):
    pages = [f"<body><article><h1>Head {i}</h1><p>Text {i}" + "<section>How to vote</section>" * (i % 2) + "</article>" for i in range(8)]
    assert texts_of(spark, pages) == [f"Head {i} Text {i}" + " How to vote" * (i % 2) for i in range(8)]


def test_copies_of_an_article_are_no_template(spark):
    copy = "<body><article><p>The same<table><tr><td>Figures</table><section>Part two</section></article>"
    others = [f"<body><article><p>Other {i}</article>" for i in range(2)]
    assert texts_of(spark, [copy] * 3 + others) == ["The same Figures Part two"] * 3 + ["Other 0", "Other 1"]
