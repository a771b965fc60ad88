"""Intermediate tables: what they leave on disk."""

import time

from pyspark.sql import functions as F

from crawltables.session import stored


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_tables_keep_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = spark.range(100_000).groupBy((F.col("id") % 1000).alias("k")).agg(F.count("*").alias("n"))
    table = stored(counts, "counts")
    until = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert counts is not None and table.count() == 1000  # the plan is still in use: nothing was left to the garbage collector
