"""Fill-in-the-middle training texts, arranged with a piece table.

A text is cut into prefix, middle and suffix, and the middle goes to the end, so that a
model learns to fill gaps.  A document is a list of descriptors (buffer, start, end) over
two buffers that never change: the text, and the sentinels.  Cutting splits descriptors,
an arrangement permutes them, and the inverse permutation restores the text.  Hashes read
the descriptors one by one, so no step copies the text.

Cuts fall between lines and depend on the id and ``seed`` alone, so every run repeats them.
Forms: ``psm`` is <P>prefix<S>suffix<M>middle, ``spm`` is <S>suffix<P>prefix<M>middle and
``plain`` the text as it is: for texts that are empty or hold a sentinel, and for the share
that ``rate`` leaves alone.  Null counts as empty.  A null id cuts like the id ''.  Repeated
rows come out alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

__all__ = ["PieceTable", "Cut", "arrange", "restore", "fill_in_middle", "restored", "arrangement_digests", "document_arrangements"]

SENTINELS = b"<P><S><M>"
_MARKS = [SENTINELS[i : i + 3] for i in (0, 3, 6)]
#: The order of the pieces prefix, middle, suffix, <P>, <S> and <M> in each form.
FORMS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

_COUNTS = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


@dataclass(frozen=True)
class PieceTable:
    """Text as descriptors (buffer, start, end) over buffers that never change."""

    buffers: tuple[bytes, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        """One piece: the whole text."""
        return cls((text, SENTINELS), ((0, 0, len(text)),))

    def cut(self, piece: int, *at: int) -> PieceTable:
        """Split a piece at ascending positions of its buffer; parts may be empty."""
        buffer, start, end = self.pieces[piece]
        edges = [start, *at, end]
        parts = tuple((buffer, a, b) for a, b in zip(edges, edges[1:]))
        return PieceTable(self.buffers, self.pieces[:piece] + parts + self.pieces[piece + 1 :])

    def with_sentinels(self) -> PieceTable:
        """The same with one piece for each sentinel at the end."""
        return PieceTable(self.buffers, self.pieces + tuple((1, i, i + 3) for i in (0, 3, 6)))

    def permuted(self, order: tuple[int, ...]) -> PieceTable:
        """The pieces in another order."""
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def spans(self) -> Iterator[memoryview]:
        """The bytes of each piece, without a copy."""
        return (memoryview(self.buffers[buffer])[start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        """All pieces joined."""
        return b"".join(self.spans())

    def sha256(self) -> str:
        """Hash of the joined pieces, read one by one."""
        digest = hashlib.sha256()
        for span in self.spans():
            digest.update(span)
        return digest.hexdigest()


@dataclass(frozen=True)
class Cut:
    """How one text is arranged: its lines, form, and the characters of prefix and middle (None if plain)."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def _characters(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes: all but the continuation bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def arrange(text: bytes, doc_id: str, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> tuple[Cut, PieceTable]:
    """Cut a text between lines and move its middle to the end.

    ``rate`` and ``spm_rate`` are the percentages of texts that are cut, and of those the share in form ``spm``.
    """
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == ord("\n")) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    n, table = len(ends), PieceTable.of(text)
    name = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(name[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or draws[2] % 100 >= rate or any(mark in text for mark in _MARKS):
        return Cut(n, "plain", None, None), table
    first, last = (int(ends[k - 1]) if k else 0 for k in sorted(draw % (n + 1) for draw in draws[:2]))
    form = "spm" if draws[3] % 100 < spm_rate else "psm"
    cut = Cut(n, form, _characters(data[:first]), _characters(data[first:last]))
    return cut, table.cut(0, first, last).with_sentinels().permuted(FORMS[form])


def restore(output: bytes, form: str) -> PieceTable:
    """The text that an arranged text was made of, from that text and its form alone."""
    table = PieceTable.of(output)
    if form == "plain":
        return table
    order = FORMS[form]
    edges = sorted(at for mark in _MARKS for at in (output.index(mark), output.index(mark) + 3))
    # The first edge is the start of the text, so the piece before it is empty and goes.
    parts = PieceTable(table.buffers, table.cut(0, *edges).pieces[1:])
    inverse = tuple(order.index(i) for i in range(len(order)))
    return PieceTable(table.buffers, parts.permuted(inverse).pieces[:3])


def _arranged(
    kind: str, row: Callable[[Cut, PieceTable], tuple], doc_id: Column, text: Column, seed: int, rate: int, spm_rate: int
) -> Column:
    """A struct with what ``row`` makes of every arranged text, and how it was cut."""
    fields = [field.split() for field in f"{kind}, {_COUNTS}".split(", ")]

    @F.arrow_udf(f"struct<{kind}, {_COUNTS}>")
    def made(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for name, value in zip(ids, texts):
            raw = value.as_buffer().to_pybytes() if value.is_valid else b""
            cut, table = arrange(raw, name.as_py() or "", seed, rate, spm_rate)
            rows.append((*row(cut, table), cut.n, cut.form, cut.prefix_chars, cut.middle_chars))
        columns = list(zip(*rows)) or [()] * len(fields)
        kinds = {"bigint": pa.int64(), "string": pa.string()}
        return pa.StructArray.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields)], [name for name, _ in fields])

    return made.asNondeterministic()(doc_id.cast("string"), text)


def fill_in_middle(doc_id: Column, text: Column, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> Column:
    """A struct: the arranged text (``output``), its lines ``n``, ``form``, ``prefix_chars`` and ``middle_chars``."""
    return _arranged("output string", lambda cut, table: (table.text().decode(),), doc_id, text, seed, rate, spm_rate)


def restored(output: Column, form: Column) -> Column:
    """The texts that arranged texts were made of; null for null."""

    @F.arrow_udf("string")
    def undone(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs, forms)
        return pa.array([restore(o.as_buffer().to_pybytes(), f.as_py()).text().decode() if o.is_valid else None for o, f in pairs], pa.string())

    return undone(output, form)


def arrangement_digests(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100, spm_rate: int = 50
) -> DataFrame:
    """Per document how it was cut, a hash of the arranged text, and one of the text restored from that.

    Arranged texts stay inside the task, one at a time.
    """

    def digests(cut: Cut, table: PieceTable) -> tuple[str, str]:
        return table.sha256(), restore(table.text(), cut.form).sha256()

    found = _arranged("output_sha256 string, restored_sha256 string", digests, F.col(doc_id), F.col(text), seed, rate, spm_rate)
    made = docs.select(F.col(doc_id).alias("doc_id"), found.alias("made"))
    return made.select(
        "doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars", "made.output_sha256", "made.restored_sha256"
    )


def document_arrangements(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut and arranged for fill-in-the-middle training, with hashes of both directions."""
    return arrangement_digests(spark.read.parquet(table_path(root, "documents")))
