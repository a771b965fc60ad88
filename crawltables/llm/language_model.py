"""Log-probabilities of texts under a backoff automaton over words.

States are the words of the training texts, and one for the start of a text.  An arc
leads from a state to each word that followed it in training; a failure arc leads to
the root, which knows how often each word occurs at all.  A text is read once from left
to right: each word either follows an arc of the current state or takes the failure arc
and then an arc of the root, and becomes the next state.

With c for counts in training, N tokens and V distinct ones, the root gives a word
(c + 1) / (N + V + 1); all unknown words share one such place.  A state h seen c(h) times
gives its arcs (c(h, w) + K p) / (c(h) + K) and its failure arc K / (c(h) + K), where p is
the root's probability and K the strength of that prior.  Every state's probabilities sum to 1.

Counts cover all training texts and grow with them, so no task holds them all.
Documents are dealt into blocks of bounded size; a block asks for the counts of its own
words and pairs, once each, and builds the part of the automaton that its texts visit.
The texts of a block are read in many stretches side by side.  A stretch starts in the
state that the word before it leads to.

Tokens are runs of anything but white space, with A-Z in lower case, and one end per
text.  Null and empty texts have the end alone.  Rows that share an id are texts of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, table_path
from .counting import BLOCK_BYTES, block_counts, counts_of, in_blocks
from .store import held_out
from .words import NOT_SPACE, Powers, pair, slices, split

__all__ = ["score_texts", "document_likelihoods"]

PRIOR = 100.0
_END = np.uint64(0x5851F42D4C957F2D)
_WORDS = 0
#: Tokens of a stretch.
STRETCH = 1024


@dataclass
class Tokens:
    """Tokens of many texts: their own hashes, those of the states before them, and their text."""

    word: np.ndarray
    state: np.ndarray
    text: np.ndarray

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """What the counts of words and of pairs are kept by."""
        return self.word, pair(self.state, self.word)


def _tokens(texts: pa.ChunkedArray) -> Tokens:
    powers, words, owners, row = Powers(), [], [], 0
    for chunk in texts.chunks:
        for first, data, offsets in slices(chunk):
            found = split(data, offsets, NOT_SPACE, powers)
            words.append(np.insert(found.hash, found.first[1:], _END))
            owners.append(np.repeat(np.arange(len(offsets) - 1) + row + first, found.counts() + 1))
        row += len(chunk)
    word = np.concatenate([np.zeros(0, np.uint64), *words])
    return Tokens(word, np.concatenate([[_END], word])[:-1].astype(np.uint64), np.concatenate([np.zeros(0, np.int64), *owners]))


class Automaton:
    """States, arcs and failure arcs over words numbered from 0; state i follows word i, and the last state is the root.

    Weights are log10 probabilities.  ``times`` has the training count of every word, ``places`` those of all
    words with one more for each word and for the unknown.  Arcs are ``state * len(times) + word``, with their counts.
    """

    def __init__(self, times: np.ndarray, places: int, arcs: np.ndarray, arc_times: np.ndarray, prior: float) -> None:
        self.n = len(times)
        share = (times + 1) / places
        self.root = np.log10(share)
        self.failure = np.log10(prior / (np.append(times, 0) + prior))
        self.next = np.where(times > 0, np.arange(self.n), self.n)
        self.arcs, first = np.unique(arcs, return_index=True)
        state, word = np.divmod(self.arcs, self.n)
        self.weight = np.log10((arc_times[first] + prior * share[word]) / (times[state] + prior))
        # One that no state has, so that every search ends at an arc.
        self.arcs, self.weight = np.append(self.arcs, np.iinfo(np.int64).max), np.append(self.weight, 0.0)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each state: its weight, by an arc or else by the failure arc and the root, and the next state."""
        wanted = state * self.n + word
        arc = np.searchsorted(self.arcs, wanted)
        return np.where(self.arcs[arc] == wanted, self.weight[arc], self.failure[state] + self.root[word]), self.next[word]

    def read(self, words: np.ndarray, start: int) -> np.ndarray:
        """The weight of every word of a sequence, from the state after the word ``start``."""
        n_stretches = -(-len(words) // STRETCH)
        side_by_side = np.zeros((n_stretches, STRETCH), np.int64)
        side_by_side.ravel()[: len(words)] = words
        state = self.next[np.append(start, side_by_side[:-1, -1])]
        weights = np.empty((STRETCH, n_stretches))
        for i, word in enumerate(np.ascontiguousarray(side_by_side.T)):
            weights[i], state = self.step(state, word)
        return weights.T.ravel()[: len(words)]


def _sums(values: np.ndarray, tokens: Tokens, n: int) -> np.ndarray:
    return np.bincount(tokens.text, weights=values, minlength=n)


def score_texts(
    docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", prior: float = PRIOR, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every text by the words and word pairs of those for which ``training`` holds.

    Columns: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 by word counts alone) and ``score`` (log10 by the automaton).
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training")
    )
    blocks, n_blocks = in_blocks(rows, "text", [F.col("doc_id"), F.col("text")], block_bytes)

    def learn(block: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        tokens = _tokens(block["text"])
        learned = block["training"].to_numpy()[tokens.text]
        return [(keys, learned) for keys in tokens.keys()]

    counts = stored(block_counts(blocks, learn, n_blocks), "word_counts")
    known, times = counts.where(F.col("kind") == _WORDS).agg(F.sum("n_keys"), F.sum("n_times")).first()
    n_train, places = times or 0, (times or 0) + (known or 0) + 1

    def read(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, n = _tokens(block["text"]), len(block)
        word, arc = (counts_of(keys, answers, kind) for kind, keys in enumerate(tokens.keys()))
        _, first, words = np.unique(tokens.word, return_index=True, return_inverse=True)
        end = words[-1]  # every text ends with it, and starts in the state after it
        arcs = np.append(end, words[:-1]) * len(first) + words
        automaton = Automaton(word[first], places, arcs[arc > 0], arc[arc > 0], prior)
        return pa.table({
            "doc_id": block["doc_id"],
            "training": block["training"],
            "n_tokens": np.bincount(tokens.text, minlength=n),
            "n_known": _sums(word > 0, tokens, n).astype(np.int64),
            "train_tokens": np.full(n, n_train),
            "base_score": _sums(automaton.root[words], tokens, n),
            "score": _sums(automaton.read(words, end), tokens, n),
        })

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = (
        f"doc_id {kind}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(read, schema)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is, by a model of the six sevenths of documents that are not held out."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    out = held_out(F.col("doc_id"), 7, 2)
    scored = score_texts(docs, ~out)
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
