"""Benchmark decontamination: find benchmark passages in training texts and cut them out.

Words are runs of ASCII letters, digits and non-ASCII characters, ignoring the case
of A-Z.  Each benchmark item gives the hashes of all its 10-word windows (an item of
fewer words is one window).  This hash set is broadcast; tasks slide the same windows
over every text and compare the words of each hit, so a chance hash match counts for
nothing.

The hash set is broadcast in blocks of bounded size.  A usual benchmark is one block;
a larger one takes more passes, each adding its hits to those found before.

Null and empty texts have no words and no hits.  An item without words occurs nowhere.
Items that share an id count as one item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, table_path
from .store import share
from .words import ALPHANUMERIC, Powers, Words, sliding, slices, split

__all__ = ["find_passages", "drop_contaminated", "cut_passages", "contaminated_documents"]

WINDOW = 10
#: Most windows in one broadcast block, about 100 MB.
BLOCK_WINDOWS = 500_000
_FOUND = "struct<n_words: bigint, spans: array<bigint>, items: array<string>>"


def _joined(words: Words, first: int, size: int) -> bytes:
    """Words as lower-case text with single spaces."""
    ends = zip(words.start[first : first + size], words.end[first : first + size])
    return b" ".join(words.data[a:b].tobytes().lower() for a, b in ends)


def _item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """(size, hash, words, item) for every window of every item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                words = split(data, offsets, ALPHANUMERIC, powers)
                for n in range(1, size + 1):
                    texts, first, hashes = sliding(words, n)
                    if n < size:
                        own = words.counts()[texts] == n
                        texts, first, hashes = texts[own], first[own], hashes[own]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(texts), n, np.int32)),
                            pa.array(hashes.view(np.int64)),
                            pa.array([_joined(words, i, n) for i in first], pa.binary()),
                            batch.column(0).take(pa.array(texts + row)),
                        ],
                        ["size", "hash", "words", "item"],
                    )

    chosen = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text))
    return chosen.mapInArrow(cut, "size int, hash bigint, words binary, item string").distinct()


class PassageIndex:
    """The windows of one block of benchmark items."""

    def __init__(self, rows: pa.Table) -> None:
        items: dict[tuple[int, int, bytes], list[str]] = {}
        for size, value, words, item in zip(*(rows[c].to_pylist() for c in ("size", "hash", "words", "item"))):
            items.setdefault((size, value, words), []).append(item)
        self.items = items
        self.by_size = {}
        for size in sorted({key[0] for key in items}):
            hashes = np.unique(np.array([key[1] for key in items if key[0] == size], np.int64).view(np.uint64))
            # A small table of low bits turns away most windows before the search.
            likely = np.zeros(1 << 20, bool)
            likely[hashes & np.uint64(0xFFFFF)] = True
            self.by_size[size] = hashes, likely

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, list[str]]]:
        """(text, first word, size, items) of every window that occurs."""
        for size, (hashes, likely) in self.by_size.items():
            texts, first, values = sliding(words, size)
            near = np.flatnonzero(likely[values & np.uint64(0xFFFFF)])
            at = np.minimum(np.searchsorted(hashes, values[near]), len(hashes) - 1)
            for i in near[hashes[at] == values[near]]:
                key = size, int(values[i].view(np.int64)), _joined(words, first[i], size)
                if key in self.items:
                    yield int(texts[i]), int(first[i]), size, self.items[key]


def _merged(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping or touching spans as one flat list: start, end, start, end."""
    flat: list[int] = []
    for start, end in sorted(spans):
        if flat and start <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [start, end]
    return flat


def _search(load: Callable[[], PassageIndex]) -> Callable[..., Column]:
    """A function of (text, hits found before) that adds the hits of one block."""

    @F.arrow_udf(_FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index, powers = load(), Powers()
        for texts, before in batches:
            counts = np.zeros(len(texts), np.int64)
            spans: dict[int, list] = {}
            names: dict[int, set] = {}
            for i in np.flatnonzero(before.is_valid().to_numpy(zero_copy_only=False)):
                flat = before[i]["spans"].as_py()
                spans[i] = list(zip(flat[::2], flat[1::2]))
                names[i] = set(before[i]["items"].as_py())
            for row, data, offsets in slices(texts):
                words = split(data, offsets, ALPHANUMERIC, powers)
                counts[row : row + len(offsets) - 1] = words.counts()
                for t, first, size, hit in index.hits(words):
                    start = first - int(words.first[t])
                    spans.setdefault(row + t, []).append((start, start + size))
                    names.setdefault(row + t, set()).update(hit)
            yield pa.StructArray.from_arrays(
                [
                    pa.array(counts),
                    pa.array([_merged(spans.get(i, [])) for i in range(len(texts))], pa.list_(pa.int64())),
                    pa.array([sorted(names.get(i, [])) for i in range(len(texts))], pa.list_(pa.string())),
                ],
                ["n_words", "spans", "items"],
            )

    return search.asNondeterministic()


def find_passages(
    docs: DataFrame, items: DataFrame, found: str = "found", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", window: int = WINDOW, block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """``docs`` with a column ``found``: its word count, the hit word spans and the occurring items.

    ``spans`` lists the first word and the word after the last of each hit run, in order.
    """
    all_windows = _item_windows(items, item_id, item_text, window)
    blocks = -(-all_windows.count() // block_windows) or 1
    docs = docs.withColumn(found, F.lit(None).cast(_FOUND))
    for block in range(blocks):
        part = all_windows.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == block)
        load = share(docs.sparkSession, PassageIndex(part.toArrow()))

        docs = docs.withColumn(found, _search(load)(F.col(text), F.col(found)))
        if block + 1 < blocks:
            docs = stored(docs, f"passages_{block}")
    return docs


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark window occurs, all columns as they are."""
    found = find_passages(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), items, **options)
    return found.where(F.size("found.spans") == 0).select("doc.*")


def cut_passages(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents, with every benchmark passage cut out of the text column.

    Each hit run goes, from its first word up to the next word that stays.
    """

    @F.arrow_udf("string")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        powers = Powers()
        for texts, spans in batches:
            result = []
            for row, data, offsets in slices(texts):
                words = split(data, offsets, ALPHANUMERIC, powers)
                for t, (a, b) in enumerate(zip(offsets, offsets[1:])):
                    flat = spans[row + t].as_py()
                    if not flat:
                        result.append(texts[row + t].as_py())
                        continue
                    keep, at = [], a
                    starts = words.start[words.first[t] : words.first[t + 1]]
                    for first, after in zip(flat[::2], flat[1::2]):
                        keep.append(data[at : starts[first]].tobytes())
                        at = starts[after] if after < len(starts) else b
                    result.append(b"".join([*keep, data[at:b].tobytes()]).decode())
            yield pa.array(result, pa.string())

    found = find_passages(docs.select(F.struct("*").alias("doc"), F.col(text).alias("text")), items, **options)
    clean = found.select("doc", cut("text", "found.spans").alias("clean"))
    return clean.select(F.col("doc").withField(f"`{text}`", F.col("clean")).alias("doc")).select("doc.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and how many items occur in it."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(table_path(root, "benchmark")))
    ends = F.aggregate(
        F.transform("found.spans", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"), lambda a, b: a + b
    )
    return found.select(
        "doc_id",
        "found.n_words",
        ends.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )
