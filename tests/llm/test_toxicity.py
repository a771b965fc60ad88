"""Toxicity on made-up labelled texts: accuracy on texts left out, odd rows, and scores that depend on the text alone."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawltables.llm import toxicity
from crawltables.llm.store import likely_matches
from crawltables.llm.words import ALPHANUMERIC, Powers, slices, split


def _texts(n, seed):
    """Made-up texts of neutral words; every fourth one has a made-up insult and is labelled 1."""
    rng = random.Random(seed)
    words = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(3, 30))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["grumblefoot", "snotgoblin"])
        rows.append((" ".join(text), int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = _texts(600, 1)
    return toxicity.train(pa.array([t for t, _ in rows]), np.array([y for _, y in rows]), ["en"] * len(rows))


def test_texts_left_out_of_training(spark, model):
    rows = _texts(200, 2)
    df = spark.createDataFrame(rows, "text string, toxic int")
    right = df.where((toxicity.score(spark, model, F.col("text")) >= 0.5) == (F.col("toxic") == 1)).count()
    assert right >= 190


def test_neighbours_and_empty_texts(spark, model):
    """A text's score is the same alone, beside toxic texts and beside empty ones."""
    texts = ["word1 word2", None, "snotgoblin grumblefoot word3", "", "word1 word2", "  ", "grumblefoot"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    scored = lambda rows: {r.i: r.s for r in rows.select("i", toxicity.score(spark, model, F.col("text")).alias("s")).collect()}
    together = scored(df.coalesce(1))
    alone = {i: scored(df.where(F.col("i") == i))[i] for i in range(len(texts))}
    assert together == pytest.approx(alone, abs=1e-5)
    assert together[1] == pytest.approx(together[3], abs=1e-6) == pytest.approx(together[5], abs=1e-6)


def test_toxic_documents_go_with_all_columns_kept(spark):
    labelled = [(i, t, "en", y) for i, (t, y) in enumerate(_texts(600, 3))]
    docs = spark.createDataFrame([(i, t, lang, 0.5) for i, t, lang, _ in labelled] + [(900, None, None, None)],
                                 "doc_id long, text string, lang string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, _, y in labelled] + [(None, 1), (5, None)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, toxicity.train_on_labels(docs, labels))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    clean = {i for i, _, _, y in labelled if not y} | {900}
    assert len(ids & clean) >= 0.98 * len(clean) and len(ids - clean) <= 8
    nothing = toxicity.train_on_labels(docs.limit(0), labels.limit(0))
    assert toxicity.drop_toxic(docs.limit(0), nothing).count() == 0


def test_every_labelled_text_is_learned_from(spark):
    """Made-up words that ten of many thousand labelled texts have are all known to the model."""
    rare = [f"{chr(97 + i)}oddity{i}" for i in range(20)]
    word = F.when(F.col("doc_id") < 200, F.element_at(F.array(*map(F.lit, rare)), (F.col("doc_id") % 20 + 1).cast("int"))).otherwise("common")
    docs = spark.range(24_000).toDF("doc_id").select("doc_id", F.concat_ws(" ", F.lit("some"), word).alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", (F.col("doc_id") % 50 > 0).cast("int").alias("toxic"))
    model = toxicity.train_on_labels(docs, labels, 1)
    [(_, data, offsets)] = slices(pa.array(rare))
    rows, starts = model.find(split(data, offsets, ALPHANUMERIC, Powers()))
    assert (rows[0, starts[:-1]] > 0).all()


def test_training_leaves_no_copies_of_the_model_on_disk(spark):
    """Each step sends the tasks a copy of the model of over 4 MB, which goes with the step."""
    labelled = [(i, t, "en", y) for i, (t, y) in enumerate(_texts(200, 4))]
    docs = spark.createDataFrame(labelled, "doc_id long, text string, lang string, toxic int")
    folder = Path(spark.sparkContext._temp_dir)
    before = set(folder.iterdir())
    toxicity.train_on_labels(docs, docs.select("doc_id", "toxic"), 1)
    assert sum(f.stat().st_size for f in set(folder.iterdir()) - before) < 1 << 20


def test_texts_without_labels_are_left_out_before_the_join(spark):
    """Every labelled document stays, repeated ids too, and few of the others do; keys of another type leave all rows."""
    docs = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id") - F.col("id") % 2).alias("doc_id"), F.lit("some text").alias("text"))
    labels = spark.range(0, 20_000, 40).toDF("doc_id")
    likely = likely_matches(docs, labels, "doc_id")
    assert likely.join(labels, "doc_id").count() == docs.join(labels, "doc_id").count() == 999
    assert likely.count() < 3_000
    assert likely_matches(docs, labels.limit(0), "doc_id").count() == 0
    assert likely_matches(docs, labels.select(F.col("doc_id").cast("int")), "doc_id").count() == 20_000
