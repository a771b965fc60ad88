"""The filter audit against a plain version that applies the filters one after another."""

import random
import re
from itertools import permutations

from crawltables.llm import filter_audit

SCHEMA = "doc_id bigint, text string, lang string, marks string"


def plain_report(docs, labels):
    """{(part, order, step): counts}, by applying every order to every document."""
    least = {}
    for doc_id, text, _ in docs:
        least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    fails = []
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        own += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search("[#$%&*|]", text)) + "E" * (least[text] < doc_id)
        fails.append((part or "", own, *labels.get(doc_id, (0, 0))))
    report = {}
    for part in {part for part, *_ in fails}:
        own, removals = [f[1:] for f in fails if f[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [f for f in left if letter in f[0]]
                left = [f for f in left if letter not in f[0]]
                removals[letter] += len(removed)
                redundant = sum(letter in f[0] for f in own) - len(removed)
                report[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(f[0] == letter for f in own),
                    sum(f[1] == 1 for f in removed), sum(f[2] == 1 for f in removed),
                ]
        for (p, order, step), counts in report.items():
            if p == part:
                counts.append(removals[order[step - 1]])
    return report


def made_up_documents():
    """Texts that fail different filters, with copies under smaller and larger ids."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "A", "é # b", "SHOUT " * 300, " ".join(words), " ".join(words) + " $", " ".join(words[:250]).upper()]
    texts += [" ".join(rng.choices(words[:k], k=n)) for k in (20, 400) for n in (150, 260, 700)]
    docs = [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in rng.sample(range(1000), 150)]
    return docs, {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, _, _ in rng.sample(docs, 80)}


def test_smaller_ids_that_arrive_later(spark, tmp_path):
    """Three runs of one stream, each with ids below those of the run before."""
    docs, labels = made_up_documents()
    label_rows = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id bigint, quality int, toxic int")
    source, changes, state = (str(tmp_path / name) for name in ("docs", "changes", "state"))
    docs.sort(key=lambda doc: -doc[0])
    for first in range(0, len(docs), 50):
        part = [(*doc, "clash") for doc in docs[first : first + 50]]
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 2).parquet(source)
        filter_audit.start_audit_stream(stream, label_rows, changes, state, slots=5).awaitTermination()
        counters = filter_audit.part_counters(spark.read.parquet(changes))
        got = filter_audit.interaction_report(counters).collect()
        assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == plain_report(docs[: first + 50], labels)


def test_null_ids_and_repeated_rows(spark, tmp_path):
    """Rows that repeat the smallest id are no copies; null ids are the largest."""
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "b", "x"), (None, "b", "y")]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(None, 1, 1), (1, 0, 1), (1, 1, None)], "doc_id bigint, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.document_filter_audit(spark, str(tmp_path)).collect()}
    assert len(got) == 2 * 600
    copies, short = got["x", "EABCD", 1], got["x", "EABCD", 2]
    assert (copies.kept, copies.removed, short.removed, short.redundant, short.good_lost, short.toxic_lost) == (3, 1, 3, 1, 2, 2)
    assert got["y", "EABCD", 1].removed == 0


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert filter_audit.document_filter_audit(spark, str(tmp_path)).collect() == []
