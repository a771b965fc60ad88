"""Corpus-wide counts of far more keys than one task can hold, asked for by blocks of rows.

Every block of rows names its distinct keys once, sorted and packed by hash range.
Each range adds up what all blocks say and answers every block in the order of its keys,
so an answer carries counts only.  Ranges grow in number with the data, and a frequent
key reaches its range at most once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = ["BLOCK_BYTES", "in_blocks", "block_counts", "counts_of", "coarse", "pack", "unpack", "range_edges"]

BLOCK_BYTES = 8 << 20

#: For one kind of keys: their hashes, one for each occurrence, and which occurrences count.
Keys = tuple[np.ndarray, np.ndarray]


def in_blocks(rows: DataFrame, content: str, key: list[Column], block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Add a column ``block`` that deals rows into blocks of about ``block_bytes`` of ``content``."""
    size = rows.agg(F.sum(F.octet_length(content))).first()[0] or 0
    n_blocks = -(-size // block_bytes) or 1
    return rows.withColumn("block", F.pmod(F.xxhash64(*key), F.lit(n_blocks))), n_blocks


def range_edges(keys: np.ndarray, n: int) -> np.ndarray:
    """Where the second and later of ``n`` equal hash ranges start in sorted keys."""
    return np.searchsorted(keys, np.array([(i << 64) // n for i in range(1, n)], np.uint64))


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, with the n-th bytes of all of them together, so that they compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The keys that ``pack`` packed."""
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def coarse(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """Keys with only as many bits as tell nearly all of them apart, to find out which may repeat.

    A block has far fewer than 2**24 keys, so fewer than 1 in 250 meet a different key by chance.
    """
    return keys & ~np.uint64((1 << (32 - (n_blocks - 1).bit_length())) - 1)


def _squeeze(counts: np.ndarray) -> bytes:
    """Counts, mostly small, in few bytes."""
    planes = np.ascontiguousarray(counts.view(np.uint8).reshape(-1, 8).T)
    return len(counts).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unsqueeze(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * n, codec="zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def block_counts(blocks: DataFrame, keys_of: Callable[[pa.Table], list[Keys]], n_ranges: int) -> DataFrame:
    """Answers for ``counts_of``: how often each block's keys count in all blocks together.

    ``keys_of`` gives the keys of a block, kind by kind.  Of each kind and range, one row also has
    ``n_keys`` and ``n_times``: the distinct keys that count at all, and how often all of them do.
    """

    def ask(block: pa.Table) -> pa.Table:
        rows = []
        for kind, (keys, counting) in enumerate(keys_of(block)):
            distinct = np.unique(keys)
            own, times = np.unique(keys[counting], return_counts=True)
            counts = np.zeros(len(distinct), np.int32)
            counts[np.searchsorted(distinct, own)] = times
            edges = range_edges(distinct, n_ranges)
            parts = zip(np.split(distinct, edges), np.split(counts, edges))
            rows += [(kind, i, pack(k), c.tobytes()) for i, (k, c) in enumerate(parts) if len(k)]
        kinds, parts, keys, counts = zip(*rows) if rows else ((), (), (), ())
        return pa.table({
            "block": pa.array([block["block"][0].as_py()] * len(rows), pa.int64()), "kind": pa.array(kinds, pa.int32()),
            "part": pa.array(parts, pa.int32()), "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary()),
        })

    def answer(questions: pa.Table) -> pa.Table:
        keys = [unpack(k.as_py()) for k in questions["keys"]]
        distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
        times = np.concatenate([np.frombuffer(c.as_py(), np.int32) for c in questions["counts"]])
        total = np.bincount(which, weights=times, minlength=len(distinct)).astype(np.int64)
        answers = [_squeeze(a) for a in np.split(total[which], np.cumsum([len(k) for k in keys])[:-1])]
        n_keys, n_times = np.zeros((2, len(answers)), np.int64)
        n_keys[0], n_times[0] = (total > 0).sum(), total.sum()
        return pa.table({
            "block": questions["block"], "kind": questions["kind"], "part": questions["part"],
            "counts": pa.array(answers, pa.binary()), "n_keys": n_keys, "n_times": n_times,
        })

    questions = blocks.groupBy("block").applyInArrow(ask, "block bigint, kind int, part int, keys binary, counts binary")
    return questions.groupBy("kind", "part").applyInArrow(
        answer, "block bigint, kind int, part int, counts binary, n_keys bigint, n_times bigint"
    )


def counts_of(keys: np.ndarray, answers: pa.Table, kind: int = 0) -> np.ndarray:
    """The count of every one of a block's keys, from the answers to that block."""
    own = answers.filter(pc.equal(answers["kind"], kind)).sort_by("part")["counts"]
    counts = np.concatenate([np.zeros(0, np.int64), *(_unsqueeze(c.as_py()) for c in own)])
    return counts[np.unique(keys, return_inverse=True)[1]]
