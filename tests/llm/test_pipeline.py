"""The whole pipeline on made-up documents: what each step must remove goes, and the rest becomes tokens."""

import os
import random

import tiktoken

import corpus_pipeline
from crawltables.llm import byte_bpe


def test_each_step_removes_its_documents(spark, tmp_path):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(60)]
    texts = {}
    for i in range(600):  # every fourth text has a made-up insult and is labelled 1
        text = rng.choices(words, k=rng.randint(20, 40))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["grumblefoot", "snotgoblin"])
        texts[i] = " ".join(text)
    question = " ".join(rng.choices(words, k=12))
    long = rng.choices(words, k=100)
    texts |= {
        1000: " ".join(long), 1001: "  " + " ".join(long).replace(" ", "\n"), 1002: " ".join([*long[:50], "other", *long[51:]]),
        1003: f"{texts[1]} {question} {texts[2]}", 1004: None,
    }
    docs = spark.createDataFrame([(i, t, "en", "site", 1) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q1", question), ("q2", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(600) if i % 4}
    assert len(clean & set(got)) >= 0.98 * len(clean) and len({i for i in got if i < 600} - clean) <= 8
    # Of the copies the longest text stays, then the smallest id of the near copies.
    assert {i for i in got if i >= 1000} == {1001, 1004}
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(r.ids == plain.encode_ordinary(texts[i] or "") and r.n_tokens == len(r.ids) and r.round_trip for i, r in got.items())
