"""How quality filters interact: what each removes in every order of applying them.

A stream reads the documents in available-now micro-batches.  For each text, keyed state
holds the smallest document id seen so far, because a copy fails the filter for repeated texts
only if a smaller id has the same text.  When a smaller id arrives, the document held before has
become a copy: the stream takes it back out of its counter and adds it to the one for failed
copies.  The counters say, for each part of the corpus, how many documents fail exactly which
filters, and all reports follow from them.  Texts are dealt into slots by hash, and one call
updates all texts of a slot.

Filters, by letter: A has under 200 words; B repeats over half of its words; C has over 3 %
capital letters A-Z; D holds one of # $ % & * |; E repeats the text of a smaller id.

Copies that meet in one batch of a task are added up before they are shuffled, so a text that
much of the corpus repeats reaches its state in few rows.  Null texts count as empty, null
parts as '', and a null id is larger than all others.  Rows that repeat one id and text stand or
fall together.  Documents without a label count as neither good nor toxic.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import scratch_path, stored, table_path

__all__ = ["marked_texts", "start_audit_stream", "part_counters", "interaction_report", "document_filter_audit"]

LETTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY, GOOD, TOXIC = (1 << i for i in range(7))
_FAILS = GOOD - 1

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_NO_ID = (1 << 63) - 1
_HELD = ["key", "doc_id", "part", "marks", "n"]
#: Texts whose state is read and written together.
SLOT_TEXTS = 1024
#: Bytes of a text that are split into words at once.
_PART = 1 << 22


def _word_counts(text: bytes) -> tuple[int, int]:
    """All and distinct words of a text."""
    n, distinct, at = 0, set(), 0
    while at < len(text):
        end = _SPACE.search(text, at + _PART)
        end = end.start() if end else len(text)
        words = text[at:end].split()
        n += len(words)
        distinct.update(words)
        at = end
    return n, len(distinct)


def _failed(text: bytes) -> int:
    """The filters that a text fails by itself."""
    n, distinct = _word_counts(text)
    characters = np.count_nonzero(np.frombuffer(text, np.int8) >= -64)  # all bytes but those that continue a character
    return (
        SHORT * (n < 200)
        + REPETITIVE * (100 * distinct < 50 * n)
        + CAPITALS * (100 * (len(text) - len(text.translate(None, _UPPER))) > 3 * characters)
        + SYMBOLS * (len(text.translate(None, b"#$%&*|")) < len(text))
    )


def marked_texts(text: Column) -> Column:
    """A struct of a text's hash (``key``) and the filters that it fails by itself (``marks``)."""

    @F.arrow_udf("struct<key: binary, marks: int>")
    def marked(texts: pa.Array) -> pa.Array:
        raws = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]
        keys = [hashlib.blake2b(raw, digest_size=16).digest() for raw in raws]
        return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), pa.array(map(_failed, raws), pa.int32())], ["key", "marks"])

    return marked.asNondeterministic()(text)


def _add_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for all that one text, part and set of marks has at the text's smallest id, and one for the rest."""
    for rows in batches:
        rows["later"] = rows["doc_id"] > rows.groupby("key")["doc_id"].transform("min")
        added = rows.groupby(["slot", "key", "part", "marks", "later"], as_index=False).agg(doc_id=("doc_id", "min"), n=("n", "sum"))
        yield added.drop(columns="later")


def _changes(slot: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new rows of a slot's texts change in the counters.

    The state has the rows that each text has at its smallest id.
    """
    rows = pd.concat(batches, ignore_index=True)[_HELD].assign(new=True)
    if state.exists:
        held = pa.ipc.open_stream(state.get[0]).read_pandas()
        rows = pd.concat([held.assign(new=False), rows], ignore_index=True)
    copy = rows["doc_id"] > rows.groupby("key")["doc_id"].transform("min")
    first = rows[~copy].groupby(["key", "doc_id", "part", "marks"], as_index=False)["n"].sum()
    table, packed = pa.Table.from_pandas(first, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, table.schema) as stream:
        stream.write_table(table)
    state.update((packed.getvalue().to_pybytes(),))
    retracted = rows[copy & ~rows["new"]]
    added = rows[copy | rows["new"]]
    changes = pd.concat([retracted.assign(n=-retracted["n"]), added.assign(marks=added["marks"].where(~copy, added["marks"] | COPY))])
    yield changes.groupby(["part", "marks"], as_index=False)["n"].sum()


def start_audit_stream(
    docs: DataFrame, labels: DataFrame, changes_path: str, checkpoint_path: str, slots: int,
    doc_id: str = "doc_id", text: str = "text", part: str = "lang",
) -> StreamingQuery:
    """Stream documents into a table of counter changes until the available files are read.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  ``slots`` should be about the number of
    texts divided by ``SLOT_TEXTS``.  Started again with the same paths and slots, the stream goes
    on with files that have come since.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        (F.when(F.max(F.col("quality") == 1), GOOD).otherwise(0) + F.when(F.max(F.col("toxic") == 1), TOXIC).otherwise(0)).alias("labelled")
    )
    found = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(part, F.lit("")).alias("part"), marked_texts(F.col(text)).alias("t"))
    rows = found.join(known, "doc_id", "left").select(
        F.pmod(F.xxhash64("t.key"), F.lit(slots)).alias("slot"), "t.key", F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "part",
        (F.col("t.marks") + F.coalesce("labelled", F.lit(0))).alias("marks"), F.lit(1).cast("bigint").alias("n"),
    )
    added = rows.mapInPandas(_add_copies, "slot bigint, key binary, part string, marks int, doc_id bigint, n bigint")
    changes = added.groupBy("slot").applyInPandasWithState(
        _changes, "part string, marks int, n bigint", "texts binary", "append", GroupStateTimeout.NoTimeout
    )
    writer = changes.writeStream.outputMode("append").format("parquet").option("path", changes_path)
    return writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()


def part_counters(changes: DataFrame) -> DataFrame:
    """Documents of each ``part`` by what they fail and how they are labelled (``marks``)."""
    return changes.groupBy("part", "marks").agg(F.sum("n").alias("n")).where("n > 0")


def interaction_report(counters: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step in it, from the counters of ``part_counters``."""
    steps = [
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"),
                 F.lit(sum(1 << LETTERS.index(f) for f in order[:i])).alias("earlier"), F.lit(1 << LETTERS.index(order[i])).alias("own"))
        for order in permutations(LETTERS) for i in range(len(LETTERS))
    ]
    fails, n = F.col("marks").bitwiseAND(_FAILS), F.col("n")
    caught, gone = fails.bitwiseAND(F.col("own")) > 0, fails.bitwiseAND(F.col("earlier")) > 0
    total = lambda condition: F.sum(F.when(condition, n).otherwise(0))
    removed = caught & ~gone
    report = counters.select("*", F.inline(F.array(*steps))).groupBy("part", "filter_order", "step", "own").agg(
        total(~caught & ~gone).alias("kept"),
        total(removed).alias("removed"),
        total(caught & gone).alias("redundant"),
        total(fails == F.col("own")).alias("unique_fails"),
        total(removed & (F.col("marks").bitwiseAND(GOOD) > 0)).alias("good_lost"),
        total(removed & (F.col("marks").bitwiseAND(TOXIC) > 0)).alias("toxic_lost"),
    )
    shares = report.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return report.join(shares, ["part", "own"]).drop("own")


def document_filter_audit(spark: SparkSession, root: str, batches: int = 4) -> DataFrame:
    """What five quality filters remove from each language, for every order of applying them.

    The files are read in about ``batches`` micro-batches, so that a failure repeats only one of them.
    """
    # A pattern, so that one file and a folder of part files are both read in full.
    path = table_path(root, "documents")
    docs = spark.read.parquet(path)
    stream = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", -(-len(docs.inputFiles()) // batches) or 1)
    changes = scratch_path(spark, "counter_changes")
    start_audit_stream(
        stream.parquet(f"{path[:-1]}[{path[-1]}]"), stored(spark.read.parquet(table_path(root, "labels")), "labels"),
        changes, scratch_path(spark, "audit_stream"), -(-docs.count() // SLOT_TEXTS) or 1,
    ).awaitTermination()
    return interaction_report(part_counters(spark.read.schema("part string, marks int, n bigint").parquet(changes)))
