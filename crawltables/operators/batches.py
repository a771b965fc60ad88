"""Splitting a table into write batches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import assign_ids

__all__ = ["assign_batches"]


def assign_batches(df: DataFrame, key: str, batch_rows: int = 1000) -> DataFrame:
    """``(key, batch)`` with ``k = ceil(n / batch_rows)`` batches of at most ``ceil(n / k)`` rows.

    Rows are numbered in key order and dealt round-robin, so every batch
    occurs, sizes differ by at most one, and the split is the same for any
    partitioning.  ``key`` must be unique.
    """
    n = df.count()
    k = max(1, math.ceil(n / batch_rows))
    numbered = assign_ids(df.select(key), [key], "_row")
    return numbered.select(key, F.pmod(F.col("_row") - 1, F.lit(k)).cast("int").alias("batch"))
