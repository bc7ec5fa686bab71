"""Byte-level BPE encoding and decoding with a model built from a rank file."""

from __future__ import annotations

import base64
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fimkit.llm.remembered import Remembered, slices
from fimkit.llm.worker_memory import tidy_batches, without_cycle_search

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_FIRST = 0x100
_RARE_SPACES = (c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")
_GAPS = ["  ", " \n", "\n ", *_RARE_SPACES]
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token and rank on each line) in order of rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranked[i] for i in range(len(ranked))]


def as_characters(data: bytes) -> str:
    """One letter for each byte: none is white space or changes under normalisation."""
    return (np.frombuffer(data, np.uint8).astype("<u2") + _FIRST).tobytes().decode("utf-16-le")


def _field(number: int, value: int | float | bytes) -> bytes:
    """A field of a protocol-buffer message."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    data, n = b"", len(value) if isinstance(value, bytes) else value
    while n > 127:
        data, n = data + bytes([n & 127 | 128]), n >> 7
    head = bytes([number << 3 | (2 if isinstance(value, bytes) else 0)])
    return head + data + bytes([n]) + (value if isinstance(value, bytes) else b"")


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; low ranks merge first.

    Normalisation is the identity: nothing is added, removed or escaped.
    """
    pieces = [(as_characters(t), -float(rank), _NORMAL) for rank, t in enumerate(tokens)] + [("<unk>", 0.0, _UNKNOWN)]
    model = [_field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind)) for piece, score, kind in pieces]
    trainer = _field(3, _BPE) + _field(4, len(pieces))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*model, _field(2, trainer), _field(3, normaliser)])


def _has_gaps(text: str) -> bool:
    """Whether a space may have white space or an end of the text beside it."""
    return any(gap in text for gap in _GAPS) or text[:1] == " " or text[-1:] == " "


class Codec:
    """Encodes texts; remembers the ids of recent words.

    A single space between two visible characters always begins a piece of the
    pattern, so texts are cut there first, and the pattern only has to run on
    words that were not seen lately.
    """

    def __init__(self, tokens: list[bytes]):
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.cut = re.compile(r"(?<=\S) (?=\S)").split
        self.simple = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?*$%&#()]*)").fullmatch
        self.split = regex.compile(PATTERN).findall
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.pieces = Remembered(self._merged, 200_000)
        self.words = Remembered(lambda words: self.pieces([self._pieces(w) for w in words]), 250_000)

    def _pieces(self, word: str) -> list[str]:
        """Pieces of a word that follows a space."""
        if parts := self.simple(word):
            return [" " + parts[1], parts[2]] if parts[2] else [" " + word]
        return self.split(" " + word)

    def _merged(self, pieces: list[str]) -> list[bytes]:
        data = [x.encode() for x in pieces]
        letters = as_characters(b"\xff".join(data)).split(as_characters(b"\xff")) if data else []
        merged = self.model.encode(letters, num_threads=1)
        whole = map(self.ranks.get, data)
        return [array("i", ids if rank is None else [rank]).tobytes() for ids, rank in zip(merged, whole, strict=True)]

    @without_cycle_search()
    def encode(self, texts: list[str]) -> pa.ListArray:
        words = [self.cut(t) if _has_gaps(t) else t.split(" ") for t in texts]
        begun = self.pieces([self.split(w[0]) for w in words])
        ids = [a + b for a, b in zip(begun, self.words([w[1:] for w in words]), strict=True)]
        sizes = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.frombuffer(b"".join(ids), np.int32)))


@lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...]) -> Codec:
    return Codec(list(tokens))


def encode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``id``, ``ids``.

    Texts are split by ``PATTERN`` and each piece is merged on its own, without
    special tokens. A piece that is a token as a whole stays whole. A null text
    counts as empty and gives no ids; other columns are ignored.
    """
    tokens = tuple(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], codec.encode(batch["text"].to_pylist())], ["id", "ids"])
        codec.words.forget()
        codec.pieces.forget()

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.mapInArrow(tidy_batches(run), "id long, ids array<int>")


def joined(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes of the tokens of each list, one after the other; null ids give no bytes."""
    held = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *held]), pa.int32()), tokens.take(ids.flatten()))
    return pc.binary_join(lists, b"")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that ``ids`` stand for: ``id``, ``ids``, ``data``. Null ids give no bytes."""
    tokens = tuple(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(tokens, pa.binary())
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], joined(batch["ids"], known)], ["id", "ids", "data"])

    return encoded.select("id", "ids").mapInArrow(tidy_batches(run), "id long, ids array<int>, data binary")
