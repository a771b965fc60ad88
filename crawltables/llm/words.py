"""Words of whole texts as numpy arrays: positions and 64-bit hashes for many texts at once.

A column of texts is handled in slices of a few hundred kilobytes, so memory stays flat
whatever the batch size; one longer text is a slice of its own.  Words are maximal
runs of word bytes.  The separators of every rule here are ASCII, so working on
UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

__all__ = ["ALPHANUMERIC", "NOT_SPACE", "Words", "slices", "Powers", "split", "hash_prefixes", "pair", "sliding", "windows", "mix"]

SLICE_BYTES = 1 << 18

_bytes = np.arange(256)
#: Bytes of words separated by white space (space and U+0009 to U+000D).
NOT_SPACE = ~((_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D)))
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = (
    (_bytes >= 0x80)
    | ((_bytes >= ord("0")) & (_bytes <= ord("9")))
    | ((_bytes >= ord("a")) & (_bytes <= ord("z")))
    | ((_bytes >= ord("A")) & (_bytes <= ord("Z")))
)

# A random value for each byte, the same for upper and lower case ASCII letters.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """The words of a slice of texts; ``first`` has each text's first word and, last, their number."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    total: np.ndarray  # running sum of the bytes' hash terms
    scale: np.ndarray  # what takes a word's terms to the start of the text

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def slices(
    texts: pa.Array, limit: int = SLICE_BYTES, rows: int = 1 << 12
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, their bytes, and each text's offset in them.

    A null counts as an empty text.  A run has at most ``rows`` texts.
    """
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        after = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        after = min(max(after, row + 1), row + rows, len(texts))
        yield row, data[offsets[row] : offsets[after]], offsets[row : after + 1] - offsets[row]
        row = after


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Powers:
    """Powers of the hash base and of its inverse, kept for the longest slice seen so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n >= len(self.up):
            self.up, self.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        return self.up, self.down


def split(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, powers: Powers) -> Words:
    """Find and hash the words of one slice, ignoring the case of ASCII letters."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    changes = inside[1:] != inside[:-1]
    # A word that touches the end of its text ends there, also if the next text starts with one.
    joined = offsets[1:-1]
    joined = np.unique(joined[inside[joined] & inside[joined + 1]])
    edges = np.flatnonzero(changes)
    if len(joined):
        edges = np.sort(np.concatenate([edges, joined, joined]))
    start, end = edges[0::2], edges[1::2]
    up, down = powers.of(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets), total, down)


def hash_prefixes(words: Words, size: int) -> np.ndarray:
    """Hashes of the words' first ``size`` bytes, apart from those of whole words."""
    end = np.minimum(words.end, words.start + size)
    return mix((words.total[end] - words.total[words.start]) * words.scale[words.start] + np.uint64(size))


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs of hashes."""
    return mix(left * _STEP + right)


def sliding(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` consecutive words within a text: (text, first word, hash)."""
    n = len(words.hash)
    texts = np.repeat(np.arange(len(words.first) - 1), words.counts())
    first = np.flatnonzero(words.first[1:][texts] - np.arange(n) >= size)
    value = np.zeros(max(0, n - size + 1), np.uint64)
    for k in range(size if n >= size else 0):
        value = value * _STEP + words.hash[k : n - size + 1 + k]
    return texts[first], first, mix(value[first] + np.uint64(size))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The (text, hash) of each run of ``size`` words; a shorter text, unless empty, is one window."""
    texts, _, hashes = sliding(words, size)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    value = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        value[more] = value[more] * _STEP + words.hash[words.first[short][more] + k]
    value = mix(value + counts[short].astype(np.uint64))
    return np.concatenate([texts, short]), np.concatenate([hashes, value])
