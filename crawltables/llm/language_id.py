"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed three-byte sequences of letters, scaled to
length 1.  Each language's training vectors are clustered, because one language has
several kinds of text, and a text gets the language of the centroid with the largest
cosine.  Texts farther from every centroid than nearly all training texts are
rejected as unknown.

Document frequencies come from all training texts; the clusters from a sample of about
``sample`` texts, shared evenly among languages.  However many languages there are, each
has some texts in it.  Null texts and texts without a letter have no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, table_path
from .store import held_out, share, spread
from .words import slices

__all__ = ["LanguageModel", "train", "identify", "document_languages", "UNKNOWN"]

UNKNOWN = "und"
FEATURES = 4096
CLUSTERS = 4
SAMPLE = 4000
#: Texts of each language in the sample, if it has as many.
LEAST_TEXTS = 20
#: Share of the training sample that lies beyond the distance at which texts are rejected.
REJECTED = 0.001

_bytes = np.arange(256)
_LOWER = np.where((_bytes >= ord("A")) & (_bytes <= ord("Z")), _bytes + 32, _bytes)
# Letters and bytes of non-ASCII characters count; all else is a word border.
_LETTERS = np.where(((_LOWER >= ord("a")) & (_LOWER <= ord("z"))) | (_bytes >= 0x80), _LOWER, 0).astype(np.uint8)
_CODES = np.random.default_rng(3).integers(0, FEATURES, (3, 256), dtype=np.int32)


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in each text."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, FEATURES), np.float32)
    letters = _LETTERS[data]
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    feature = (_CODES[0][a] + _CODES[1][b] + _CODES[2][c]) % FEATURES
    text = np.repeat(np.arange(n), np.diff(offsets))
    within = (text[:-2] == text[2:]) & (b > 0)
    cells = np.bincount((text[:-2] * FEATURES + feature)[within], minlength=n * FEATURES)
    return cells.reshape(n, FEATURES).astype(np.float32)


@dataclass
class LanguageModel:
    """Weights of the features, the centroids and the language of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_similarity: float = 0.0

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF vectors of length 1; zero for a text without letters."""
        weights = np.log1p(counts) * self.idf
        return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text and its cosine."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length 1 by k-means on the sphere, starting from texts far apart."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        far = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.concatenate([centroids, vectors[far : far + 1]])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centroids))])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-9), centroids)
    return centroids.astype(np.float32)


def train(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", clusters: int = CLUSTERS, sample: int = SAMPLE
) -> LanguageModel | None:
    """Learn from the texts that have a language; None if there are none."""

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column(0), rows=256):
                total += (_counts(data, offsets) > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"feature": np.arange(FEATURES, dtype=np.int32), "texts": total})

    spark = docs.sparkSession
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), spread(F.struct(doc_id, text)).alias("at")
    )
    sizes = stored(labelled.groupBy("lang").agg(F.count("*").alias("texts"), F.min("at").alias("first")), "languages")
    n_languages, n_texts = sizes.agg(F.count("*"), F.sum("texts")).first()
    if not n_languages:
        return None
    counted = labelled.select("text").mapInArrow(frequencies, "feature int, texts bigint").groupBy("feature").sum("texts")
    texts_with = np.zeros(FEATURES)
    for feature, n in counted.collect():
        texts_with[feature] = n
    idf = np.log((1 + n_texts) / (1 + texts_with)).astype(np.float32) + 1
    start = LanguageModel(idf, np.zeros((1, FEATURES), np.float32), [])
    # The first text is always in, so chance leaves no language out.
    taken = (F.col("at") * F.col("texts") < max(LEAST_TEXTS, sample / n_languages)) | (F.col("at") == F.col("first"))
    chosen = stored(labelled.join(sizes, "lang").where(taken).select("lang", "text", "at"), "language_sample")

    def cluster(group: pa.Table) -> pa.Table:
        texts = group.sort_by([("at", "ascending"), ("text", "ascending")])["text"].combine_chunks()
        vectors = np.concatenate([start.vectors(_counts(data, offsets)) for _, data, offsets in slices(texts, rows=256)])
        found = [c.tobytes() for c in _clusters(vectors, clusters)]
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(found), group["lang"].type), "centroid": pa.array(found, pa.binary())})

    def similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load()
        for batch in batches:
            for _, data, offsets in slices(batch.column(0), rows=256):
                yield pa.RecordBatch.from_pydict({"similarity": model.nearest(_counts(data, offsets))[1].astype(float)})

    kind = docs.schema[lang].dataType.simpleString()
    found = chosen.groupBy("lang").applyInArrow(cluster, f"lang {kind}, centroid binary").toArrow().sort_by([("lang", "ascending"), ("centroid", "ascending")])
    model = LanguageModel(idf, np.stack([np.frombuffer(c.as_py(), np.float32) for c in found["centroid"]]), found["lang"].to_pylist())
    load = share(spark, model)
    nearest = chosen.select("text").mapInArrow(similarities, "similarity double").toArrow()["similarity"]
    model.least_similarity = float(np.quantile(nearest.to_numpy(), REJECTED))
    return model


def identify(spark: SparkSession, model: LanguageModel | None, text: Column) -> Column:
    """The struct (language, nearest, similarity) of a text column.

    ``nearest`` is the language of the nearest centroid; ``language`` is the same, or "und" when
    the text is too far from it.  Both are "und" for a text without letters.
    """
    load = share(spark, model)

    @F.arrow_udf("struct<language: string, nearest: string, similarity: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load() or LanguageModel(np.ones(FEATURES), np.zeros((1, FEATURES)), [UNKNOWN], 1.0)
        names = np.array(model.languages, object)
        for texts in batches:
            parts = [model.nearest(_counts(data, offsets)) for _, data, offsets in slices(texts, rows=256)]
            best = np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)])
            cosine = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
            nearest = names[best]
            language = np.where(cosine >= model.least_similarity, nearest, UNKNOWN)
            yield pa.StructArray.from_arrays(
                [pa.array(language, pa.string()), pa.array(nearest, pa.string()), pa.array(cosine)],
                ["language", "nearest", "similarity"],
            )

    none = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(UNKNOWN).alias("nearest"), F.lit(0.0).alias("similarity"))
    return F.when(text.rlike(r"\p{L}"), classify.asNondeterministic()(text)).otherwise(none)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    out = held_out(F.col("doc_id"), 5, 0)
    model = train(docs.where(~out))
    found = docs.select("doc_id", out.alias("held_out"), identify(spark, model, F.col("text")).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.nearest").alias("lang_pred"), F.col("found.similarity").alias("score")
    )
