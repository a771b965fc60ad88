"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The model is written straight from the vocabulary: every token's bytes become
printable characters (one for each byte), its score is its negative rank, and the
text is not normalised.  Merging the best-scored pair first is then merging the
lowest rank first.  A text is cut by the split pattern, each piece is encoded by
itself, and a piece that is a token as a whole is that token.  Decoding joins the
bytes of the ids.

Null and empty texts have no ids.  Special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

__all__ = ["read_ranks", "sentencepiece_model", "ByteBpe", "encode", "decode", "encode_checked", "token_digests", "document_tokens"]

#: Contractions, letters, digits and other signs with a space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as Unicode has it; the regex module's own \s also takes U+001C to U+001F.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces whose ids each task remembers; when full, it starts afresh.
REMEMBERED = 200_000
#: Characters of texts whose new pieces are encoded in one call, as each call starts threads of its own.
TOGETHER = 1 << 18

# Bytes as characters that no normaliser or white-space rule touches.
_CHARS = [chr(0x100 + b) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of lines ``base64(token) rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _field(number: int, value: bytes | str | int | float) -> bytes:
    """One protocol buffer field."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model whose piece 0 is "unknown" and whose piece r + 1 is the r-th token by rank."""
    pieces = [_field(1, "<unk>") + _field(2, 0.0) + _field(3, 2)]
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        pieces.append(_field(1, "".join(_CHARS[b] for b in token)) + _field(2, -float(rank)) + _field(3, 1))
    trainer = _field(3, 2) + _field(4, len(pieces))  # model type BPE
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no added, removed or escaped spaces
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes and decodes texts; made once for each task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.by_piece = sorted(ranks.values())
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.pieces = regex.compile(
            pattern.replace(r"[^\s", rf"[^{_SPACE}").replace(r"\s", f"[{_SPACE}]").replace(r"\S", f"[^{_SPACE}]")
        ).findall
        self.known: dict[str, tuple[int, ...]] = {}

    def _ids(self, pieces: set[str]) -> dict[str, tuple[int, ...]]:
        """The ids of each piece."""
        found, merge = {}, []
        for piece in pieces:
            whole = self.ranks.get(piece.encode())
            if whole is None:
                merge.append(piece)
            else:
                found[piece] = (whole,)
        as_chars = ["".join(map(_CHARS.__getitem__, piece.encode())) for piece in merge]
        for piece, ids in zip(merge, self.processor.encode(as_chars, num_threads=1)):
            found[piece] = tuple(self.by_piece[i - 1] for i in ids)
        return found

    def _known(self, pieces: set[str]) -> dict[str, tuple[int, ...]]:
        """The ids of these pieces, and of others."""
        known = self.known
        if new := pieces.difference(known):
            found = self._ids(new)
            if len(known) + len(found) > REMEMBERED:
                # These texts still need what they share with earlier ones, however many pieces they have.
                found |= {piece: known[piece] for piece in pieces.intersection(known)}
                known = found
                self.known = found if len(found) <= REMEMBERED else {}
            else:
                known.update(found)
        return known

    def encode_all(self, texts: Iterable[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        for some in _together(texts):
            pieces = [self.pieces(text) for text in some]
            known = self._known(set(chain.from_iterable(pieces)))
            for own in pieces:
                yield list(chain.from_iterable(map(known.__getitem__, own)))

    def encode(self, text: str) -> list[int]:
        """The ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _together(texts: Iterable[str]) -> Iterator[list[str]]:
    """Neighbouring texts, about ``TOGETHER`` characters at a time."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield some
            some, size = [], 0
    if some:
        yield some


def _shared(spark: SparkSession, ranks_path: str) -> str:
    """Send the rank file to every executor; returns its name there."""
    spark.sparkContext.addFile(ranks_path)
    return os.path.basename(ranks_path)


def _lists(rows: Iterator[list[int]]) -> pa.ListArray:
    """An Arrow array of lists, gathered as plain 32-bit numbers."""
    values, ends = array("i"), array("i", [0])
    for row in rows:
        values.extend(row)
        ends.append(len(values))
    return pa.ListArray.from_arrays(pa.array(np.frombuffer(ends, np.int32)), pa.array(np.frombuffer(values, np.int32)))


def encode(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """The token ids of a text column, as array<int>."""
    name = _shared(spark, ranks_path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(read_ranks(SparkFiles.get(name)))
        for texts in batches:
            yield _lists(bpe.encode_all(t.as_py() or "" for t in texts))

    return ids(text)


def encode_checked(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """A struct of the token ids (``ids``) and whether they decode to the text exactly (``round_trip``).

    One worker does both, so a task holds the vocabulary once and decoded texts never leave it.
    """
    name = _shared(spark, ranks_path)

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def checked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(read_ranks(SparkFiles.get(name)))
        for texts in batches:
            same = []

            def encoded() -> Iterator[list[int]]:
                for text, ids in zip(texts, bpe.encode_all(t.as_py() or "" for t in texts)):
                    same.append(bpe.decode(ids) == (text.as_py() or "").encode())
                    yield ids

            ids = _lists(encoded())
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return checked.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, ranks_path: str) -> Column:
    """The bytes that a column of token ids stands for, as binary; null for null."""
    name = _shared(spark, ranks_path)

    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in read_ranks(SparkFiles.get(name)).items()}
        for lists in batches:
            yield pa.array(
                [None if not x.is_valid else b"".join(map(tokens.__getitem__, x.as_py())) for x in lists], pa.binary()
            )

    return joined(ids)


def token_digests(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the number of tokens, a hash of the ids, and a hash of what the ids decode to.

    Texts, ids and decoded bytes stay inside the task, a few documents at a time.
    """
    name = _shared(docs.sparkSession, ranks_path)

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(read_ranks(SparkFiles.get(name)))
        numbers = {rank: str(rank) for rank in bpe.tokens}
        for texts in batches:
            rows = []
            for ids in bpe.encode_all(t.as_py() or "" for t in texts):
                listed = ",".join(map(numbers.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    found = docs.select(F.col(doc_id).alias("doc_id"), digest.asNondeterministic()(F.col(text)).alias("tokens"))
    return found.select("doc_id", "tokens.*")


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens in the many-language vocabulary: their number, and hashes of ids and decoded text.

    ``tokenizers`` is the folder with the rank file; the default is the environment variable TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(root, "documents"))
    return token_digests(docs, os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
