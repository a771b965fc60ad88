"""Session helpers: where checkpoints and job tables go.

Jobs that must survive executor loss cut their lineage with reliable
checkpoints or written tables in the shared folder named by
``spark.checkpoint.dir``.  A local session without that setting gets a fresh
folder of its own, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

__all__ = ["checkpoint_dir", "scratch_path", "stored", "table_path", "shuffle_partitions"]

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir`` when needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crawltables-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a table this run writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex}/{name}"


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it ends, not when the driver next collects garbage."""
    if spark.conf.get(_RELEASE, "false") == "true":  # set by the user, or by a write in another thread
        yield
        return
    spark.conf.set(_RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.unset(_RELEASE)


def stored(df: DataFrame, name: str, *folders: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder, in one folder for each value of the columns ``folders``, and read it back.

    Later steps start from the files, so a lost executor costs no earlier work, every use sees
    the same rows, and Spark knows their size when it chooses how to join them.  The shuffles
    of the write are deleted with its end, so a job of many steps needs disk for one of them at a time.
    ``options`` are those of the Parquet writer.
    """
    path = scratch_path(df.sparkSession, name)
    with _shuffles_released(df.sparkSession):
        df.write.partitionBy(*folders).options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or the default parallelism when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
