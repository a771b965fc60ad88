"""Removal of passages of 100 bytes or more that occur earlier in the corpus, exact to the byte.

A byte goes if some 100-byte string over it also starts earlier: in a document with a smaller id,
or earlier in the same one.  Strings lie within one document and are judged on the input.

Comparing all 100-byte strings of a corpus would take a key per byte, so two steps narrow them down:

1. Every 100-byte string contains a marker, its 20-byte sequence of least hash (the first of equals).
   Equal strings have equal markers, and neighbouring strings mostly share one, so there are about 40
   times fewer markers than bytes.  Corpus-wide counts show which markers occur more than once.
2. Only strings with such a marker are looked up.  Documents lie in blocks in the order of their ids, so
   a string starts earlier if an earlier block has it, or an earlier place in its own block.

Null text counts as empty.  Rows that share an id follow each other in the order of their texts; a null
id comes last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, table_path
from .counting import block_counts, coarse, counts_of, pack, range_edges, unpack
from .store import share
from .words import mix, slices

__all__ = ["cut_repeats", "document_repeats"]

LENGTH = 100
_MARKER = 20
BLOCK_BYTES = 4 << 20

_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class _Strings:
    """Hashes of the byte strings of one slice of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        n = len(data)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers(_BASE, n), out=self.total[1:])
        self.down = _powers(pow(_BASE, -1, 2**64), n)
        ends = np.repeat(offsets[1:], np.diff(offsets))
        self.starts = np.flatnonzero(np.arange(n) + LENGTH <= ends)

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        return mix((self.total[at + size] - self.total[at]) * self.down[at])

    def markers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct markers, each string's marker, and the strings' places."""
        if not len(self.starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), self.starts
        places = np.arange(len(self.down) - _MARKER + 1)
        hashes = self.hashes(places, _MARKER)
        # The high half of the hash decides, then the place.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        span, width = LENGTH - _MARKER + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])[self.starts]
        new = np.diff(least, prepend=~least[:1]) != 0
        return hashes[(least[new] & np.uint64(0xFFFFFFFF)).astype(np.int64)], np.cumsum(new) - 1, self.starts


def _in_order(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def _strings(block: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, _Strings]]:
    for chunk in block["text"].chunks:
        for first, data, offsets in slices(chunk):
            yield first, data, offsets, _Strings(data, offsets)


def _markers(block: pa.Table, n_blocks: int) -> np.ndarray:
    return coarse(np.concatenate([np.zeros(0, np.uint64), *(s.markers()[0] for *_, s in _strings(block))]), n_blocks)


def _suspects(block: pa.Table, answers: pa.Table, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the block, and hashes, of the strings whose marker occurs more than once."""
    found = list(_strings(block))
    markers = [s.markers() for *_, s in found]
    names = np.concatenate([np.zeros(0, np.uint64), *(m[0] for m in markers)])
    repeated = counts_of(coarse(names, n_blocks), answers) > 1
    places, hashes, marker_at, byte_at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0, 0
    for (_, data, _, strings), (names, which, starts) in zip(found, markers):
        chosen = starts[repeated[marker_at : marker_at + len(names)][which]]
        places.append(chosen + byte_at)
        hashes.append(strings.hashes(chosen, LENGTH))
        marker_at, byte_at = marker_at + len(names), byte_at + len(data)
    return np.concatenate(places), np.concatenate(hashes)


def _blocks(docs: DataFrame, doc_id: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Documents in blocks of consecutive ids."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    limits = rows.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 100 * n)).first()[0] or []
    load = share(docs.sparkSession, np.unique(np.array(limits if n > 1 else [])))

    @F.arrow_udf("bigint")
    def block(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        limits = load()
        for ids in batches:
            found = np.searchsorted(limits, ids.fill_null(0).to_numpy(zero_copy_only=False))
            yield pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), len(limits), found).astype(np.int64))

    return rows.withColumn("block", block("doc_id")), n


def _earlier(blocks: DataFrame, counts: DataFrame, n_ranges: int) -> DataFrame:
    """For each block, in the order of its suspect strings' hashes, a bit: an earlier block has the string."""

    def ask(block: pa.Table, answers: pa.Table) -> pa.Table:
        hashes = np.unique(_suspects(_in_order(block), answers, n_ranges)[1])
        parts = np.split(hashes, range_edges(hashes, n_ranges))
        rows = [(i, pack(keys)) for i, keys in enumerate(parts) if len(keys)]
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * len(rows), pa.int64()),
            "part": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary()),
        })

    def answer(part: pa.Table) -> pa.Table:
        part = part.sort_by("block")
        keys = [unpack(k.as_py()) for k in part["keys"]]
        together = np.concatenate(keys)
        later = np.ones(len(together), bool)
        later[np.unique(together, return_index=True)[1]] = False
        bits = [np.packbits(b).tobytes() for b in np.split(later, np.cumsum([len(k) for k in keys])[:-1])]
        sizes = pa.array([len(k) for k in keys], pa.int64())
        return pa.table({"block": part["block"], "part": part["part"], "n_keys": sizes, "earlier": pa.array(bits, pa.binary())})

    asked = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(ask, "block bigint, part int, keys binary")
    return asked.groupBy("part").applyInArrow(answer, "block bigint, part int, n_keys bigint, earlier binary")


def cut_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` lists the first byte and the byte after the last of each removed run; ``kept`` is the rest, as
    binary, because a run may end within a character.
    """
    blocks, n = _blocks(docs, doc_id, text, block_bytes)
    counts = stored(
        block_counts(blocks, lambda b: [(m := _markers(_in_order(b), n), np.ones(len(m), bool))], n), "marker_counts"
    )
    earlier = stored(_earlier(blocks, counts, n), "earlier_strings")
    answers = counts.select("block", "kind", "part", "counts", F.lit(None).cast("bigint").alias("n_keys"), F.lit(None).cast("binary").alias("earlier"))
    answers = answers.union(earlier.select("block", F.lit(-1), "part", F.lit(None).cast("binary"), "n_keys", "earlier"))

    def cut(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = _in_order(block)
        places, hashes = _suspects(block, answers, n)
        own = answers.filter(pc.equal(answers["kind"], -1)).sort_by("part")
        bits = [np.unpackbits(np.frombuffer(e.as_py(), np.uint8), count=k.as_py()) for k, e in zip(own["n_keys"], own["earlier"])]
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        repeated = np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)[which]
        repeated |= first[which] != np.arange(len(which))
        size = sum(len(data) for _, data, _, _ in _strings(block))
        edges = np.zeros(size + LENGTH + 1, np.int32)
        edges[places[repeated]] += 1
        edges[places[repeated] + LENGTH] -= 1
        gone = np.cumsum(edges[:size]) > 0
        spans, kept, lengths, at = [], [], [], 0
        for chunk in block["text"].chunks:
            for _, data, offsets in slices(chunk):
                for a, b in zip(offsets, offsets[1:]):
                    out = gone[at + a : at + b]
                    spans.append(np.flatnonzero(np.diff(out, prepend=False, append=False)))
                    kept.append(data[a:b][~out].tobytes())
                    lengths.append(b - a)
                at += len(data)
        return pa.table({
            "doc_id": block["doc_id"], "n_bytes": pa.array(lengths, pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.int64())), "kept": pa.array(kept, pa.binary()),
        })

    kind = docs.schema[doc_id].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, spans array<bigint>, kept binary"
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and what is left."""
    found = cut_repeats(spark.read.parquet(table_path(root, "documents")))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
