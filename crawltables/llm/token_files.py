"""Token ids in binary files, packed into 64-bit words.

Every text becomes the ids of a tokenizer and an end id.  Documents are written in ascending
order of their ids, so that a training job reads one long sequence, and each file can be read
by itself.

A file is a run of little-endian 64-bit words:

- blocks of whole documents: four counts (documents, ids, packed words, escapes), the document
  ids, the position in the block after each document's last id, the packed words, the escapes;
- after every block the word ``MARK``;
- an index: for each block its first word in the file and the ids before it, then the number of
  blocks; ``MARK`` again.

The top four bits of a packed word select how many ids share its other 60 bits, from 60 ids of
one bit to one of 60.  Selector 0 is an escape: the word holds the place of a longer id among the
block's escapes.  So all words of a block decode at once, whatever is in them.

Null and empty texts have the end id only.  A null document id is written as the smallest 64-bit
integer, comes first and is read back as null; rows that repeat an id keep their own ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import scratch_path, stored, table_path
from .words import slices

__all__ = ["pack", "unpack", "WordTokenizer", "write_tokens", "read_tokens", "document_token_files"]

#: Ids in a word, by selector from 1 on; each has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
#: Closes each block and the file; as text, it is the line separator of the writer.
MARK = "BLOCKEND"
#: Bytes of text in a block; a longer text is a block of its own.
BLOCK_BYTES = 1 << 22
#: Bytes of text in a file, on average.
FILE_BYTES = 64 << 20
#: Words whose ids each task remembers.
REMEMBERED = 500_000

_NO_ID = -(1 << 63)
_RUN = 1 << 13  # ids packed at once; few enough to stay in the processor's cache


def _selectors(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first id of each word and the word's selector."""
    n, places = len(ids), np.arange(len(ids), dtype=np.int32)
    selector = np.zeros(n, np.uint8)  # of a word that starts at this id
    largest = int(ids.max())
    for s, count in reversed(list(enumerate(COUNTS.tolist(), 1))):
        if not largest >> 60 // count:
            selector[: max(0, n - count + 1)] = s
            continue
        wide = ids >> np.uint64(60 // count) > 0
        next_wide = np.minimum.accumulate(np.where(wide, places, np.int32(n))[::-1])[::-1]
        fits = next_wide - places >= count
        if not fits.any():
            break  # more ids of fewer bits fit nowhere either
        selector[fits] = s
    following = (places + np.concatenate([[1], COUNTS])[selector]).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    starts = np.array(starts, np.int64)
    return starts, selector[starts]


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed words and escapes of unsigned 64-bit ids, as many ids in every word as fit."""
    runs = [(at, *_selectors(ids[at : at + _RUN])) for at in range(0, len(ids), _RUN)]
    starts = np.concatenate([np.zeros(0, np.int64), *(at + first for at, first, _ in runs)])
    chosen = np.concatenate([np.zeros(0, np.uint8), *(selectors for _, _, selectors in runs)])
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, count in enumerate(COUNTS.tolist(), 1):
        own = np.flatnonzero(chosen == s)
        for k in range(count if len(own) else 0):
            words[own] |= ids[starts[own] + k] << np.uint64(k * (60 // count))
    escaped = chosen == 0
    words[escaped] = np.arange(np.count_nonzero(escaped), dtype=np.uint64)
    return words, ids[starts[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` packed."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(np.concatenate([[1], COUNTS])[chosen])
    ids = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    for s, count in enumerate(COUNTS.tolist(), 1):
        own = np.flatnonzero(chosen == s)
        bits = 60 // count
        for k in range(count if len(own) else 0):
            ids[ends[own] - count + k] = words[own] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    escaped = chosen == 0
    ids[ends[escaped] - 1] = escapes[words[escaped].astype(np.int64)]
    return ids


class WordTokenizer:
    """A tokenizer that encodes each distinct word once.

    Its tokens must not span white space, or a letter or digit and the punctuation after it.

    Frequent words come early, so once ``REMEMBERED`` words are known, later ones are not kept.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint64), np.zeros(1, np.int32)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids end."""
        encoding = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return np.array(encoding.ids, np.uint64), np.cumsum(sizes, dtype=np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids."""
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, r"([\pL\pN])([.,;:!?]+)", r"\1 \2"))
        words = split.flatten().dictionary_encode()
        distinct, n = words.dictionary.to_numpy(zero_copy_only=False).tolist(), len(self.known)
        place = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int32, len(distinct))
        unknown = np.flatnonzero(place < 0)
        place[unknown] = np.arange(n, n + len(unknown))
        new = [distinct[i] for i in unknown.tolist()]
        ids, ends = self._word_ids(new)
        ids, ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, self.ends[-1] + ends])
        if n < REMEMBERED:
            self.known.update(zip(new[: REMEMBERED - n], range(n, n + len(new))))
            self.ends = ends[: len(self.known) + 1]
            self.ids = ids[: self.ends[-1]]
        found = pa.ListArray.from_arrays(ends, ids).take(pa.array(place).take(words.indices))
        edges = found.offsets.to_numpy()[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        return found.values.to_numpy(), np.diff(edges)


def _block(doc_ids: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> bytes:
    """The words of one block."""
    words, escapes = pack(ids)
    counts = np.array([len(doc_ids), len(ids), len(words), len(escapes)])
    return b"".join(part.astype("<u8").tobytes() for part in (counts, doc_ids.view(np.uint64), ends, words, escapes))


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", file_bytes: int = FILE_BYTES
) -> None:
    """Write the ids of all documents to new binary files at ``path``, in ascending order of ``doc_id``.

    Spark's own writer commits the files, so ``path`` may be in any of its stores, and tasks that
    are run again leave no second copy.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        known = WordTokenizer(SparkFiles.get(name))
        index, at, before = [], 0, 0
        for batch in batches:
            keys = batch.column(0).fill_null(_NO_ID).to_numpy()
            texts = batch.column(1).fill_null("")
            for row, _, offsets in slices(texts, BLOCK_BYTES):
                n = len(offsets) - 1
                ids, sizes = known.encode(texts.slice(row, n))
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, np.uint64(end_id))
                block = _block(keys[row : row + n], ids, ends + np.arange(1, n + 1))
                index += [at, before]
                at, before = at + len(block) // 8 + 1, before + len(ids)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])
        closing = np.array([*index, len(index) // 2], "<u8").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([closing], pa.binary())], ["block"])

    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    ordered = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(-(-size // file_bytes) or 1, "doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(encoded, "block binary").select(F.col("block").cast("string"))
    blocks.write.option("lineSep", MARK).text(path)


def _documents(content: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """The documents of one file, block by block."""
    n_blocks = int(content[-2]) if len(content) else 0
    index = content[len(content) - 2 - 2 * n_blocks : -2].reshape(-1, 2).astype(np.int64) if n_blocks else []
    for at, before in index:
        n_docs, _, n_words, n_escapes = content[at : at + 4].astype(np.int64)
        parts = np.split(content[at + 4 : at + 4 + 2 * n_docs + n_words + n_escapes], np.cumsum([n_docs, n_docs, n_words]))
        keys, ends = parts[0].view(np.int64), parts[1].astype(np.int64)
        ids = unpack(parts[2], parts[3]).astype(f"<u{bits // 8}")
        offsets = np.concatenate([[0], ends]) * ids.itemsize
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(keys, mask=keys == _NO_ID),
                pa.array(before + np.concatenate([[0], ends[:-1]])),
                pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), n_docs, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids)]
                ).cast(pa.binary()),
            ],
            ["doc_id", "start", "ids"],
        )


def read_tokens(spark: SparkSession, path: str, bits: int = 32) -> DataFrame:
    """Per document in the files at ``path``: ``file``, ``doc_id``, ``start`` (ids before it in the file) and ``ids``.

    ``ids`` are the bytes of little-endian unsigned integers of ``bits`` bits.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                for docs in _documents(np.frombuffer(content.as_buffer(), "<u8"), bits):
                    files = pa.array([file.as_py()] * len(docs), pa.string())
                    yield pa.RecordBatch.from_arrays([files, *docs.columns], ["file", *docs.schema.names])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(decoded, "file string, doc_id bigint, start bigint, ids binary")


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's ids are in one long training sequence, read back from its files.

    ``tokenizers`` is the folder with the tokenizer; the default is the environment variable TOKENIZER_DIR.
    """
    path = scratch_path(spark, "token_files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(table_path(root, "documents")), path, tokenizer, end_id=1)
    docs = read_tokens(spark, path).select(
        "file", "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    docs = stored(docs, "read_back")
    # One row for each file; a file holds all rows of its document ids.
    files = docs.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.max(F.col("doc_id").isNull()).alias("nulls"), F.min("doc_id").alias("least"))
    earlier = Window.orderBy(F.desc("nulls"), "least").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return docs.join(files, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
