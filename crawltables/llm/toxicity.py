"""Toxicity scores from a small convolutional network over hashed word embeddings.

A word's embedding is the sum of those of its hash and of the hashes of its first 4
and 6 bytes, so inflected forms share what is learned.  Filters of one, two and three
words slide over the text, each keeps its highest answer, and a logistic layer weighs
them.

``train_on_labels`` learns from every labelled text.  Spark counts the words, and the texts are
dealt into blocks.  In each round, every block goes on training the same network on its own texts,
and the new network is the mean of what they found; an embedding's mean is that of the blocks that
have the word.  Toxic and other texts count the same in all, however few there are of either.

The decision threshold is calibrated by language, on the fifth of the labelled texts that training
leaves out, and folded into the score: 0.5 is the threshold in every language.  The
language comes from the words of the text.  An empty or null text gets the score of a text
without known words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, table_path
from .counting import in_blocks
from .store import held_out, lend, likely_matches, share
from .words import ALPHANUMERIC, Powers, Words, hash_prefixes, slices, split

__all__ = ["ToxicityModel", "train", "score", "drop_toxic", "document_toxicity", "train_on_labels"]

ROUNDS = 3
#: How often a block reads its texts in each round.
PASSES = 2
SLOTS = 1 << 20
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Places after each text, so that the widest filter fits into an empty one.
_EMPTY = max(WIDTHS)
#: A hash gets an embedding of its own if it occurs in so many labelled texts; else it is unknown.
LEAST_TEXTS = 4
#: Hashes that training gathers before it adds them to its counts.
_WAITING = 1 << 20
#: Steps of a changed value, and of a logit, which are added up as whole numbers: their sums are the same in any order.
_STEPS = 1 << 24
_LOGIT_STEPS = 1 << 10


@dataclass
class ToxicityModel:
    """Embeddings found by hash, filters by width, and thresholds by language."""

    slots: np.ndarray  # low bits of a hash -> row of its embedding, 0 for none
    checks: np.ndarray  # high bits of the hash that owns the row
    rows: np.ndarray
    filters: dict[int, np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float
    languages: np.ndarray | None = None  # row -> log-probability by language
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def layers(self) -> list[np.ndarray]:
        return [*self.filters.values(), self.biases, self.weights]

    def values(self) -> np.ndarray:
        """All that training changes, in rows as wide as an embedding: the embeddings, then everything else."""
        others = np.concatenate([*(p.ravel() for p in self.layers()), [self.bias]])
        return np.concatenate([self.rows, np.pad(others, (0, -len(others) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def change(self, rows: np.ndarray, by: np.ndarray) -> None:
        """Add to some rows of ``values``."""
        values = self.values()
        values[rows] += by
        self.rows, others = values[: len(self.rows)].astype(np.float32), values[len(self.rows) :].ravel()
        for layer in self.layers():
            layer[...], others = others[: layer.size].reshape(layer.shape), others[layer.size :]
        self.bias = float(others[0])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Embedding rows of the words, with three empty places after each text, and each text's first place."""
        counts = words.counts()
        starts = np.concatenate([[0], np.cumsum(counts + _EMPTY)])
        place = np.arange(len(words.hash)) + _EMPTY * np.repeat(np.arange(len(counts)), counts)
        rows = np.zeros((3, starts[-1]), np.int32)
        for found, hashes in zip(rows, _word_hashes(words)):
            row = self.slots[hashes & np.uint64(SLOTS - 1)]
            found[place] = np.where(self.checks[row] == (hashes >> np.uint64(32)).astype(np.uint32), row, 0)
        return rows, starts

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Answers of all filters at every place but the last two."""
        x = self.rows[rows[0]] + self.rows[rows[1]] + self.rows[rows[2]]
        n = len(x) - 2
        return np.concatenate([sum(x[k : k + n] @ f[k] for k in range(w)) for w, f in self.filters.items()], axis=1)

    def logits(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The network's output for each text."""
        # Filters that start at a text's last two places would reach into the next text.
        runs = np.stack([starts[:-1], starts[1:] - _EMPTY + 1], axis=1).ravel()
        best = np.maximum.reduceat(self.answers(np.pad(rows, ((0, 0), (0, 2)))), runs, axis=0)[::2]
        return np.tanh(best + self.biases) @ self.weights + self.bias

    def language(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The likeliest language of each text by its words."""
        return np.add.reduceat(self.languages[rows[0]], starts[:-1], axis=0).argmax(axis=1)

    def scores(self, words: Words) -> np.ndarray:
        """From 0 to 1; 0.5 is the threshold of the text's language."""
        rows, starts = self.find(words)
        return 1 / (1 + np.exp(self.thresholds[self.language(rows, starts)] - self.logits(rows, starts)))


def _word_hashes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return words.hash, hash_prefixes(words, 4), hash_prefixes(words, 6)


def _texts_with(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Each text's distinct hashes, one after the other."""
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    return hashes[np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])[: len(hashes)]]


def _count_texts(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of all words and, by label, how many texts have each."""
    powers, hashes, counts = Powers(), np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)

    def add(label: int, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        new, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
        both = np.union1d(hashes, new)
        total = np.zeros((2, len(both)), np.int64)
        total[:, np.searchsorted(both, hashes)] = counts
        total[label, np.searchsorted(both, new)] += times
        return both, total

    for label in (0, 1):
        waiting = []
        for _, data, offsets in slices(texts.filter(pa.array(toxic == label))):
            words = split(data, offsets, ALPHANUMERIC, powers)
            waiting += [_texts_with(words, h) for h in _word_hashes(words)]
            if sum(map(len, waiting)) > _WAITING:
                (hashes, counts), waiting = add(label, waiting), []
        hashes, counts = add(label, waiting)
    return hashes, counts


def _start(hashes: np.ndarray, odds: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """A model whose first embedding dimension says how much more toxic texts have the word."""
    slots, checks = np.zeros(SLOTS, np.int32), np.zeros(len(hashes) + 1, np.uint32)
    strongest = np.argsort(np.abs(odds))  # of hashes with one slot, the most telling has it
    slots[hashes[strongest] & np.uint64(SLOTS - 1)] = strongest + 1
    checks[1:] = (hashes >> np.uint64(32)).astype(np.uint32)
    rows = rng.normal(0, 0.05, (len(hashes) + 1, DIMENSIONS)).astype(np.float32)
    rows[0] = 0
    rows[1:, 0] = odds
    filters = {w: rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    filters[1][0, 0, 0] = 1
    weights = rng.normal(0, 0.1, len(WIDTHS) * FILTERS).astype(np.float32)
    weights[0] = 2
    biases = np.zeros(len(weights), np.float32)
    biases[0] = -2
    return ToxicityModel(slots, checks, rows, filters, biases, weights, 0.0)


def _fit(
    model: ToxicityModel, found: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator, rounds: int, weights: tuple[float, float] = (1, 1)
) -> None:
    """Stochastic gradient descent (Adam for the layers, AdaGrad for the embeddings); ``weights`` by label."""
    layers = model.layers()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    embedding_squares = np.full(len(model.rows), 1e-3, np.float32)
    step = 0
    for _ in range(rounds if found else 0):
        order = rng.permutation(len(found))
        for chosen in np.array_split(order, max(1, len(order) // 32)):
            step += 1
            rows = np.concatenate([found[i] for i in chosen], axis=1)
            starts = np.concatenate([[0], np.cumsum([found[i].shape[1] for i in chosen])])
            answers = model.answers(rows)
            at = np.stack([answers[a : b - _EMPTY + 1].argmax(axis=0) + a for a, b in zip(starts, starts[1:])])
            best = np.tanh(np.take_along_axis(answers, at, axis=0) + model.biases)
            wrong = 1 / (1 + np.exp(-(best @ model.weights + model.bias))) - toxic[chosen]
            wrong = (wrong * np.take(weights, toxic[chosen]) / len(chosen)).astype(np.float32)
            back = wrong[:, None] * model.weights * (1 - best**2)
            gradients, of_rows = [], np.zeros((rows.shape[1], DIMENSIONS), np.float32)
            x = model.rows[rows[0]] + model.rows[rows[1]] + model.rows[rows[2]]
            for i, (width, f) in enumerate(model.filters.items()):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                places, error = at[:, own], back[:, own]
                gradients.append(np.stack([np.einsum("tfd,tf->df", x[places + k], error) for k in range(width)]))
                for k in range(width):
                    np.add.at(of_rows, places + k, error[:, :, None] * f[k].T)
            gradients += [back.sum(axis=0), wrong @ best]
            for p, g, (m, v) in zip(layers, gradients, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            model.bias -= 0.1 * float(wrong.sum())
            touched = np.flatnonzero(of_rows.any(axis=1))
            for row in rows[:, touched]:
                np.add.at(embedding_squares, row, (of_rows[touched] ** 2).sum(axis=1))
                np.add.at(model.rows, row, -0.05 * of_rows[touched] / np.sqrt(embedding_squares[row])[:, None])
            model.rows[0] = 0


def _threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the widest gap among cuts with the fewest errors; toxic and clean texts have a weight at each logit."""
    order = np.argsort(logits)
    logits, toxic, clean = np.concatenate([[-8.0], logits[order], [8.0]]), toxic[order], clean[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]])
    gaps = np.where(errors <= errors.min() + 1e-6, np.diff(logits), -1)
    return float(np.clip(logits[gaps.argmax()] + gaps.max() / 2, -4, 4))


def train(texts: pa.Array, toxic: np.ndarray, languages: list[str | None], rounds: int = 6, least: int = 100) -> ToxicityModel:
    """Learn from texts and their labels; a language with fewer than ``least`` texts shares the common threshold."""
    rng = np.random.default_rng(7)
    check = np.arange(len(toxic)) % 5 == 0 if len(toxic) >= 50 else np.zeros(len(toxic), bool)
    hashes, (clean, bad) = _count_texts(texts.filter(pa.array(~check)), toxic[~check])
    known, n_bad = clean + bad >= LEAST_TEXTS, toxic[~check].sum()
    odds = np.log((bad[known] + 3) / (clean[known] + 3)) - np.log((n_bad + 3) / ((~check).sum() - n_bad + 3))
    model = _start(hashes[known], odds, rng)
    powers, found = Powers(), []
    for _, data, offsets in slices(texts):
        rows, starts = model.find(split(data, offsets, ALPHANUMERIC, powers))
        found += [rows[:, a:b] for a, b in zip(starts, starts[1:])]
    _fit(model, [f for f, c in zip(found, check) if not c], toxic[~check], rng, rounds)
    names = np.array([name or "" for name in languages], object)
    common = [name for name in sorted(set(names)) if name and (names == name).sum() >= least]
    usual = np.ones((len(common) or 1, len(model.rows)))
    for i, name in enumerate(common):
        own = np.flatnonzero(names == name)
        for some in np.array_split(own, len(own) // 256 + 1):
            usual[i] += np.bincount(np.concatenate([found[j][0] for j in some]), minlength=len(model.rows))
    usual[:, 0] = 1
    model.languages = np.log(usual / usual.sum(axis=1, keepdims=True)).T.astype(np.float32)
    model.languages[0] = 0
    part = np.flatnonzero(check) if check.any() else np.arange(len(toxic))
    if len(part):
        # One text at a time: the answers of all filters take many times the memory of the text.
        logits, spoken = (
            np.concatenate([answer(found[i], np.array([0, found[i].shape[1]])) for i in part])
            for answer in (model.logits, model.language)
        )
        own = toxic[part]
        shared = _threshold(logits, own, 1 - own)
        model.thresholds = np.array([
            _threshold(logits[spoken == i], own[spoken == i], 1 - own[spoken == i]) if (spoken == i).sum() >= least // 5 else shared
            for i in range(usual.shape[0])
        ])
    return model


def score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The toxicity of a text column, from 0 to 1."""
    load = share(spark, model)

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, powers = load(), Powers()
        for texts in batches:
            parts = [model.scores(split(data, offsets, ALPHANUMERIC, powers)) for _, data, offsets in slices(texts)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]).astype(np.float64))

    return rate.asNondeterministic()(text)


def _word_odds(texts: DataFrame, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that enough texts have, one for each slot, and how much more toxic texts have them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1 << 12):
                some = batch.slice(start, 1 << 12)
                hashes, (clean, bad) = _count_texts(some["text"], some["toxic"].to_numpy())
                yield pa.record_batch({"hash": hashes.view(np.int64), "clean": clean, "bad": bad})

    counts = texts.select("text", "toxic").mapInArrow(count, "hash bigint, clean bigint, bad bigint")
    counts = counts.groupBy("hash").agg(F.sum("clean").alias("clean"), F.sum("bad").alias("bad")).where(F.col("clean") + F.col("bad") >= LEAST_TEXTS)
    odds = F.log((F.col("bad") + 3) / (F.col("clean") + 3)) - float(np.log((n_toxic + 3) / (n_clean + 3)))
    rated = counts.select("hash", odds.alias("odds"), F.col("hash").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"))
    best = F.max(F.struct(F.abs("odds"), "hash", "odds")).alias("best")
    table = stored(rated.groupBy("slot").agg(best).select("slot", "best.hash", "best.odds"), "word_odds").toArrow().sort_by("slot")
    return table["hash"].to_numpy().view(np.uint64), table["odds"].to_numpy()


def _found(model: ToxicityModel, texts: pa.Array) -> Iterator[np.ndarray]:
    """Embedding rows of each text."""
    powers = Powers()
    for _, data, offsets in slices(texts):
        rows, starts = model.find(split(data, offsets, ALPHANUMERIC, powers))
        yield from (rows[:, a:b] for a, b in zip(starts, starts[1:]))


def _train_round(model: ToxicityModel, blocks: DataFrame, weights: tuple[float, float], turn: int) -> None:
    """Every block trains the model on its texts; the model becomes the mean of the results."""

    def fit(block: pa.Table) -> pa.Table:
        own, block = load(), block.sort_by("key")
        before = own.values()
        texts = block["text"].combine_chunks()
        _fit(own, list(_found(own, texts)), block["toxic"].to_numpy(), np.random.default_rng([turn, block["block"][0].as_py()]), PASSES, weights)
        steps = np.rint((own.values() - before) * _STEPS).astype(np.int64)
        rows = np.flatnonzero(steps.any(axis=1))
        return pa.table({"row": rows} | {f"d{i}": steps[rows, i] for i in range(DIMENSIONS)})

    names = [f"d{i}" for i in range(DIMENSIONS)]
    with lend(blocks.sparkSession, model) as load:
        changes = blocks.groupBy("block").applyInArrow(fit, "row bigint, " + ", ".join(f"{n} bigint" for n in names))
        mean = stored(changes.groupBy("row").agg(*[(F.sum(n) / F.count("*") / _STEPS).alias(n) for n in names]), "mean_changes").toArrow()
    model.change(mean["row"].to_numpy(), np.stack([mean[n].to_numpy() for n in names], axis=1))


def _learn_languages(model: ToxicityModel, texts: DataFrame, common: list[str]) -> None:
    """How often each language has each word, over all texts of the languages in ``common``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load()
        for batch in batches:
            spoken = np.array(batch["language"])
            for start in range(0, len(batch), 1 << 12):
                found = [f[0] for f in _found(model, batch["text"].slice(start, 1 << 12))]
                language = np.repeat(spoken[start : start + (1 << 12)], [len(f) for f in found])
                pairs, times = np.unique(language * len(model.rows) + np.concatenate(found), return_counts=True)
                yield pa.record_batch({"pair": pairs, "n": times})

    usual = np.ones((len(common) or 1, len(model.rows)))
    if common:
        numbers = F.array_position(F.array(*map(F.lit, common)), F.col("lang")) - 1
        spoken = texts.where(F.col("lang").isin(common)).select("text", numbers.alias("language"))
        with lend(texts.sparkSession, model) as load:
            counts = spoken.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
            counts = stored(counts, "language_words").toArrow()
        usual.ravel()[counts["pair"].to_numpy()] += counts["n"].to_numpy()
    usual[:, 0] = 1
    model.languages = np.log(usual / usual.sum(axis=1, keepdims=True)).T.astype(np.float32)
    model.languages[0] = 0


def _calibrate(model: ToxicityModel, texts: DataFrame, weights: tuple[float, float], least: int) -> None:
    """Set the threshold of each language from the answers to all ``texts``."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load()
        for batch in batches:
            found = [(f, np.array([0, f.shape[1]])) for f in _found(model, batch["text"])]
            logits = np.array([model.logits(*f)[0] for f in found], float).clip(-8, 8)
            spoken = np.array([model.language(*f)[0] for f in found], np.int64)
            yield pa.record_batch({"language": spoken, "step": np.rint(logits * _LOGIT_STEPS).astype(np.int64), "toxic": batch["toxic"]})

    with lend(texts.sparkSession, model) as load:
        answers = texts.select("text", "toxic").mapInArrow(answer, "language bigint, step bigint, toxic bigint")
        table = answers.groupBy("language", "step").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toArrow()
    table = table.sort_by([("language", "ascending"), ("step", "ascending")])
    spoken, steps, toxic, n = (table[c].to_numpy() for c in ("language", "step", "toxic", "n"))
    clean, toxic, logits = (n - toxic) * weights[0], toxic * weights[1], steps / _LOGIT_STEPS
    if len(n):
        shared = _threshold(logits, toxic, clean)
        own = [spoken == i for i in range(model.languages.shape[1])]
        model.thresholds = np.array([_threshold(logits[o], toxic[o], clean[o]) if n[o].sum() >= least // 5 else shared for o in own])


def train_on_labels(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, least: int = 100) -> ToxicityModel:
    """Learn from all labelled documents; a language with fewer than ``least`` of them shares the common threshold.

    ``labels`` has ``doc_id`` and ``toxic``; a document with two different labels counts as toxic.
    Documents that share an id all have its label.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("bigint").alias("toxic"))
    known = stored(known, "labels")
    rows = likely_matches(docs.select("doc_id", "text", "lang"), known, "doc_id").join(known, "doc_id")
    rows = stored(rows.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).alias("text"), "lang", "toxic"), "labelled_texts", compression="zstd")
    groups = rows.groupBy("lang").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    n, n_toxic = sum(g.n for g in groups), sum(g.toxic for g in groups)
    weights = (n / 2 / max(n - n_toxic, 1), n / 2 / max(n_toxic, 1))
    aside = F.pmod("key", F.lit(5)) == 0 if n >= 50 else F.lit(False)
    training = rows.where(~aside)
    model = _start(*_word_odds(training, n_toxic, n - n_toxic), np.random.default_rng(7))
    blocks, _ = in_blocks(training, "text", [F.col("key")])
    for turn in range(rounds):
        _train_round(model, blocks, weights, turn)
    _learn_languages(model, rows, sorted(g.lang for g in groups if g.lang and g.n >= least))
    _calibrate(model, rows.where(aside) if n >= 50 else rows, weights, least)
    return model


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents that score below 0.5, all columns as they are."""
    rated = docs.select(F.struct("*").alias("doc"), score(docs.sparkSession, model, F.col(text)).alias("score"))
    return rated.where("score < 0.5").select("doc.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from labels of the four fifths that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    model = train_on_labels(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    rated = docs.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), score(spark, model, F.col("text")).alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
