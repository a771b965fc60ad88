"""Packed ids and token files, against the tokenizer run on whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crawltables.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", "  ", "It's 3 o'clock", "é ́x", "a\x1cb\x85c\xa0d e", "İSTANBUL ΣΑΣ ς", "x<|endoftext|>y <|startoftext|>",
    "你好 \U0001f600‍", "tab\tand\r\nline\x0b\x0c", "long " * 30_000, "w" * 3000,
]


@settings(deadline=None, max_examples=200)
@given(st.lists(st.one_of(st.integers(0, 1), st.integers(0, 70_000), st.integers(0, 2**64 - 1)), max_size=300))
def test_packed_ids_come_back(ids):
    words, escapes = token_files.pack(np.array(ids, np.uint64))
    assert token_files.unpack(words, escapes).tolist() == ids
    assert len(escapes) == sum(i >= 2**60 for i in ids) and len(words) <= len(ids)


def test_words_hold_as_many_ids_as_fit():
    packed = lambda ids: len(token_files.pack(np.array(ids, np.uint64))[0])
    assert packed([1] * 60) == 1 and packed([1] * 61) == 2
    assert packed([32767] * 4) == 1 and packed([32768] * 4) == 2


@pytest.mark.parametrize("remembered", [1, 20, 500_000])
def test_word_by_word_equals_whole_texts(monkeypatch, remembered):
    monkeypatch.setattr(token_files, "REMEMBERED", remembered)
    whole, by_word = Tokenizer.from_file(PATH), token_files.WordTokenizer(PATH)
    for texts in (ODD[1:6], ODD[6:], ODD[1:], []):
        ids, sizes = by_word.encode(pa.array(texts, pa.string()))
        want = [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == [i for own in want for i in own] and sizes.tolist() == [len(own) for own in want]


@pytest.mark.parametrize("file_bytes", [64 << 20, 5000])
def test_files_hold_all_documents_in_order(spark, tmp_path, file_bytes):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choices(["alpha", "beta", "gamma,", "delta-1"], k=rng.randrange(80))) for _ in range(150)]
    rows = [(7 * i - 300, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string").repartition(5)
    token_files.write_tokens(docs, str(tmp_path / "ids"), PATH, end_id=1, file_bytes=file_bytes)
    got = token_files.read_tokens(spark, str(tmp_path / "ids")).collect()
    whole = Tokenizer.from_file(PATH)
    want = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t, _ in rows}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == want and len(got) == len(rows)
    assert (len({r.file for r in got}) > 1) == (file_bytes == 5000)
    files = {}
    for r in got:
        files.setdefault(r.file, []).append((r.start, r.doc_id, len(r.ids) // 4))
    runs = []
    for own in map(sorted, files.values()):
        assert [start for start, _, _ in own] == [sum(n for _, _, n in own[:i]) for i in range(len(own))]
        runs.append([-(10**9) if i is None else i for _, i, _ in own])
    assert [i for run in sorted(runs) for i in run] == sorted(-(10**9) if i is None else i for i in want)


def test_positions_in_the_whole_sequence(spark, tmp_path):
    texts = {5: "one two", 1: None, 3: "three", 9: ""}
    folder = tmp_path / "documents.parquet"
    spark.createDataFrame([*texts.items()], "doc_id bigint, text string").write.parquet(str(folder))
    whole, before, want = Tokenizer.from_file(PATH), 0, []
    for i in sorted(texts):
        ids = np.array([*whole.encode(texts[i] or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, before, len(ids), zlib.crc32(ids.tobytes())))
        before += len(ids)
    assert sorted(map(tuple, token_files.document_token_files(spark, str(tmp_path)).collect())) == want


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_files.document_token_files(spark, str(tmp_path)).collect() == []
