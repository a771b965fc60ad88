"""Intermediate tables and labelled models shared by the jobs of this package."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

__all__ = ["share", "lend", "held_out", "spread", "likely_matches"]

#: Cells of the bit field per key; about 1 in 16 rows without a match then stays.
CELLS_PER_KEY = 16
#: Most cells of the field, which is broadcast: 64 MB.  With more keys, more rows without a match stay.
MOST_CELLS = 1 << 29

Value = TypeVar("Value")


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a model with its class's code; tasks call the result once to get it."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)


@contextmanager
def lend(spark: SparkSession, value: Value) -> Iterator[Callable[[], Value]]:
    """As ``share``, for jobs that end within the block: the copies on the disks of driver and executors go with its end."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    try:
        yield lambda: pickle.loads(packed.value)
    finally:
        packed.destroy()


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id as text; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def spread(doc_id: Column) -> Column:
    """A number from 0 to 1 that depends on the id alone, for samples that every run repeats."""
    return F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / float(1 << 30)


def likely_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows that a join with ``keys`` on column ``key`` finds, and few others.

    Long rows that have no match are left out before the join, so they are not shuffled for it.
    """
    if rows.schema[key].dataType != keys.schema[key].dataType:
        return rows  # Equal values of two types have different hashes.
    n_cells = min(max(1, keys.count()) * CELLS_PER_KEY, MOST_CELLS)
    cell = F.pmod(F.xxhash64(key), F.lit(n_cells))
    marks = keys.groupBy(F.bitmap_bucket_number(cell + 1).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell + 1)).alias("bits"))
    field = np.zeros((-(-n_cells // (1 << 15)), 1 << 12), np.uint8)
    for row in marks.collect():
        field[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(field.ravel())

    @F.arrow_udf("boolean")
    def marked(cells: pa.Array) -> pa.Array:
        at = cells.to_numpy()
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return rows.where(marked(cell))
