"""Text quality from a document's own words and from the record of the site it comes from.

A logistic classifier over hashed three-byte sequences and a few measures of the text gives each
document's evidence.  Sites and their sections get posteriors by empirical Bayes: a section's share of
good documents is shrunk toward its site's, and a site's toward the corpus, the more so the fewer
documents it has.  How strongly depends on how much the groups of a level really differ, which is
estimated from all groups (method of moments).  The section's posterior is then the prior that the
document's evidence updates.

The classifier learns from a sample of at most ``sample`` labelled documents; group counts cover all
labelled ones.  Null texts count as empty; a null site or section is a group like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, table_path
from .store import held_out, share, spread
from .words import NOT_SPACE, Powers, slices, split

__all__ = ["train", "evidence", "posteriors", "rate", "document_quality"]

SAMPLE = 6000
FEATURES = 2048
_MEASURES = 6
_CODES = np.random.default_rng(5).integers(0, FEATURES, (3, 256), dtype=np.int32)
_bytes = np.arange(256)
_LETTER = (_bytes >= 0x80) | np.isin(_bytes | 32, np.arange(ord("a"), ord("z") + 1))
_DIGIT = (_bytes >= ord("0")) & (_bytes <= ord("9"))


def _features(texts: pa.Array) -> np.ndarray:
    """One row per text: three-byte sequences scaled to length 1, and measures of the text."""
    rows, powers = [np.zeros((0, FEATURES + _MEASURES), np.float32)], Powers()
    for _, data, offsets in slices(texts, rows=256):
        n, sizes = len(offsets) - 1, np.diff(offsets)
        text = np.repeat(np.arange(n), sizes)
        code = (_CODES[0][data[:-2]] + _CODES[1][data[1:-1]] + _CODES[2][data[2:]]) % FEATURES
        within = text[:-2] == text[2:]
        counts = np.bincount((text[:-2] * FEATURES + code)[within], minlength=n * FEATURES).reshape(n, FEATURES)
        grams = np.log1p(counts)
        grams /= np.maximum(np.linalg.norm(grams, axis=1, keepdims=True), 1e-9)
        words = split(data, offsets, NOT_SPACE, powers)
        owner, n_words = np.repeat(np.arange(n), words.counts()), np.maximum(words.counts(), 1)
        distinct = np.unique(np.stack([owner.astype(np.uint64), words.hash]), axis=1)[0].astype(np.int64)
        letters, digits = (np.bincount(text, weights=kind[data], minlength=n) / np.maximum(sizes, 1) for kind in (_LETTER, _DIGIT))
        measures = [
            letters, digits, np.bincount(distinct, minlength=n) / n_words, np.log1p(n_words) / 10,
            np.minimum(sizes / n_words / 20, 2), np.ones(n),
        ]
        rows.append(np.concatenate([grams, np.stack(measures, axis=1)], axis=1).astype(np.float32))
    return np.concatenate(rows)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = 300) -> np.ndarray:
    """Weights of the classifier, learned from ``labels`` (``doc_id``, ``quality`` of 0 or 1)."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    halves = [known.where(F.col("quality") == y).orderBy(spread(F.col("doc_id"))).limit(sample // 2) for y in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(halves[0].union(halves[1])), "doc_id").toArrow().sort_by("doc_id")
    x = _features(rows["text"].combine_chunks()) if len(rows) else np.zeros((0, FEATURES + _MEASURES), np.float32)
    y = rows["quality"].to_numpy().astype(np.float32)
    weights, mean, square = np.zeros((3, x.shape[1]), np.float32)
    # Both classes weigh the same, so the output is evidence without a prior.
    share_of = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum())).astype(np.float32)
    for step in range(1, rounds + 1 if len(y) else 1):
        gradient = x.T @ ((1 / (1 + np.exp(-x @ weights)) - y) * share_of) + 1e-5 * weights
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def evidence(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """The log-odds that a text's own words give for good quality."""
    load = share(spark, weights)

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = load()
        for texts in batches:
            parts = [_features(texts[i : i + 256]) @ weights for i in range(0, len(texts), 256)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))

    return weigh.asNondeterministic()(text)


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents' worth of trust the level above deserves, from how much groups differ beyond chance."""
    n, good = F.col("n"), F.col("good")
    chance = F.sum(mean * (1 - mean))
    spread_of = F.sum((good - n * mean) ** 2 / n)
    size = F.sum(n * mean * (1 - mean)) - F.sum(mean * (1 - mean))
    expected, seen, more = groups.where("n > 0").agg(chance, spread_of, size).first()
    if not more or seen <= expected:
        return 1e6  # no difference beyond chance
    return float(np.clip(more / (seen - expected) - 1, 1.0, 1e6))


def posteriors(labelled: DataFrame) -> tuple[DataFrame, float]:
    """The expected share of good documents per (``site``, ``section``), and that of all documents.

    ``labelled`` has one row per labelled document: ``site``, ``section`` and ``quality``.
    """
    sections = stored(
        labelled.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("quality").alias("good")), "section_labels"
    )
    n, good = sections.agg(F.sum("n"), F.sum("good")).first()
    overall = ((good or 0) + 1) / ((n or 0) + 2)
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    trust = _strength(sites, F.lit(overall))
    sites = sites.select(F.col("site").alias("of_site"), ((F.col("good") + trust * overall) / (F.col("n") + trust)).alias("site_share"))
    joined = stored(sections.join(sites, F.col("site").eqNullSafe(F.col("of_site"))).drop("of_site"), "site_shares")
    trust = _strength(joined, F.col("site_share"))
    share_of = (F.col("good") + trust * F.col("site_share")) / (F.col("n") + trust)
    return stored(joined.select("site", "section", "site_share", share_of.alias("section_share")), "section_shares"), overall


def rate(docs: DataFrame, weights: np.ndarray, groups: DataFrame, overall: float) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``site``, ``section``) with the probability of good quality as ``score``.

    A section without labels takes the share of its site, and a site without labels that of the corpus.
    """
    weighed = docs.select("doc_id", "site", "section", evidence(docs.sparkSession, weights, F.col("text")).alias("evidence"))
    sections = groups.select(F.struct("site", "section").alias("of_section"), "section_share")
    sites = stored(groups.groupBy(F.struct("site").alias("of_site")).agg(F.first("site_share").alias("site_share")), "sites")
    joined = weighed.join(sections, F.struct("site", "section").eqNullSafe(F.col("of_section")), "left").join(
        sites, F.struct("site").eqNullSafe(F.col("of_site")), "left"
    )
    prior = F.coalesce("section_share", "site_share", F.lit(overall))
    return joined.select("doc_id", (1 / (1 + F.exp(-F.col("evidence")) * (1 - prior) / prior)).alias("score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from labels of the four fifths that are not held out.

    Sites are the documents' sources, and their sections the languages.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select(
        "doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section")
    )
    labels = spark.read.parquet(table_path(root, "labels")).where(~held_out(F.col("doc_id"), 5, 0))
    labelled = docs.select("doc_id", "site", "section").join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    groups, overall = posteriors(labelled)
    rated = rate(docs, train(docs, labels), groups, overall)
    return rated.select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
