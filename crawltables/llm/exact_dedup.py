"""Exact deduplication: two Bloom passes find the texts that may repeat, and only those shuffle.

Texts are equal when they are the same after deleting white space.  The first
pass marks two cells of a bit field for every text hash and keeps the cells that
were marked more than once.  The second pass looks each hash up: a text with a
cell marked once is unique and passes straight through; the others are grouped
by hash, which also clears up chance hits.

A bit field never has more than 64 MB.  Hashes of more texts than one field is made
for are split into ranges, each with a field of its own; the rows are written by range
first, so that both passes of a range read its rows alone.

Of equal texts the one with the most characters stays, then the smallest doc_id
(null last); of fully repeated rows, one.  Null text counts as empty, and all
empty texts are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, table_path

__all__ = ["exact_copies", "drop_exact_copies", "document_copies"]

#: Cells of the bit field per text; about 1 in 70 unique texts is then grouped needlessly.
CELLS_PER_TEXT = 16
#: Most cells of one field, which is broadcast: 64 MB, for 34 million texts.
MOST_CELLS = 1 << 29
_SEGMENT = 1 << 16


def _digest(text: Column) -> Column:
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


def _cells(hashes: pa.Array, n_cells: int) -> np.ndarray:
    """Two cells for each hash, one from either half of its bits."""
    values = hashes.to_numpy(zero_copy_only=False).view(np.uint64)
    halves = np.stack([values >> np.uint64(32), values & np.uint64(0xFFFFFFFF)], axis=1)
    return ((halves * np.uint64(n_cells)) >> np.uint64(32)).astype(np.int64)


def _by_range(rows: DataFrame, n_texts: int, most_cells: int, name: str) -> list[DataFrame]:
    """The rows in as many ranges of ``digest`` as fields are needed; equal digests share a range."""
    n_ranges = -(-n_texts * CELLS_PER_TEXT // most_cells) or 1
    if n_ranges == 1:
        return [rows]
    part = F.pmod(F.xxhash64(F.lit("range"), "digest"), F.lit(n_ranges)).cast("int")
    split = stored(rows.withColumn("digest_range", part), name, "digest_range")
    return [split.where(F.col("digest_range") == i).drop("digest_range") for i in range(n_ranges)]


def _may_repeat(digests: DataFrame, n_texts: int) -> Callable[[Column], Column]:
    """From a column ``digest``, a test that is true for every digest that occurs twice and for few others."""
    n_cells = _SEGMENT * -(-max(1, n_texts) * CELLS_PER_TEXT // _SEGMENT)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, times = np.unique(_cells(batch.column(0), n_cells), return_counts=True)
            cells = np.repeat(cells, np.minimum(times, 2))
            edges = np.flatnonzero(np.diff(cells // _SEGMENT, prepend=-1))
            marks = [part.tobytes() for part in np.split((cells % _SEGMENT).astype(np.uint16), edges[1:])]
            segments = pa.array((cells[edges] // _SEGMENT).astype(np.int32))
            yield pa.RecordBatch.from_arrays([segments, pa.array(marks[: len(edges)], pa.binary())], ["segment", "marks"])

    def merge(group: pa.Table) -> pa.Table:
        times = np.zeros(_SEGMENT, np.int64)
        for marks in group["marks"]:
            np.add.at(times, np.frombuffer(marks.as_py(), np.uint16), 1)
        return pa.table({"segment": group["segment"][:1].cast(pa.int32()), "bits": [np.packbits(times > 1).tobytes()]})

    marked = digests.select(F.xxhash64("digest")).mapInArrow(mark, "segment int, marks binary")
    field = np.zeros(n_cells // 8, np.uint8)
    for row in marked.groupBy("segment").applyInArrow(merge, "segment int, bits binary").collect():
        at = row.segment * _SEGMENT // 8
        field[at : at + _SEGMENT // 8] = np.frombuffer(row.bits, np.uint8)
    shared = digests.sparkSession.sparkContext.broadcast(field)

    @F.arrow_udf("boolean")
    def look_up(hashes: pa.Array) -> pa.Array:
        cells = _cells(hashes, n_cells)
        return pa.array(((shared.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(axis=1))

    return lambda digest: look_up(F.xxhash64(digest))


def exact_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", most_cells: int = MOST_CELLS
) -> DataFrame:
    """One row per document: the id of the document that stays for its text, and its group's size.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space).
    """
    rows = stored(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.coalesce(F.length(text), F.lit(0)).alias("length"),
            _digest(F.col(text)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text_digests",
    )
    return reduce(DataFrame.unionByName, map(_copies, _by_range(rows, rows.count(), most_cells, "digest_ranges")))


def _copies(rows: DataFrame) -> DataFrame:
    """``exact_copies`` of the digests of one range."""
    may_repeat = _may_repeat(rows, rows.count())
    best = F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    # Written first, so that the join below shuffles both sides and Spark can split a hot text.
    groups = stored(
        rows.where(may_repeat(F.col("digest"))).groupBy("digest").agg(F.count("*").alias("group_size"), F.min(best).alias("best"))
        .where("group_size > 1").select("digest", "group_size", "best.keep_id", "best.keep_row"),
        "repeated_texts",
    )
    unique = rows.where(~may_repeat(F.col("digest"))).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"),
    )
    alone = F.col("group_size").isNull()
    grouped = rows.where(may_repeat(F.col("digest"))).join(groups, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    return unique.unionByName(grouped)


def drop_exact_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", most_cells: int = MOST_CELLS
) -> DataFrame:
    """The documents without copies, all columns as they are.

    Each task keeps one document of each repeated text before anything is shuffled.
    """
    order = F.struct(-F.coalesce(F.length(f"doc.{text}"), F.lit(0)), F.col(f"doc.{doc_id}").isNull(), F.col(f"doc.{doc_id}"))

    def first_of_copies(rows: DataFrame) -> DataFrame:
        may_repeat = _may_repeat(rows.select("digest"), rows.count())
        first = rows.where(may_repeat(F.col("digest"))).groupBy("digest").agg(F.min_by("doc", order).alias("doc"))
        return rows.where(~may_repeat(F.col("digest"))).select("doc.*").union(first.select("doc.*"))

    rows = docs.select(F.struct("*").alias("doc"), _digest(F.col(text)).alias("digest"))
    return reduce(DataFrame.union, map(first_of_copies, _by_range(rows, docs.count(), most_cells, "documents_by_range")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return exact_copies(spark.read.parquet(table_path(root, "documents")))
