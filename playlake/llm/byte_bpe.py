"""Byte-level BPE encoding and decoding as a tree reduction over pieces of a text.

A text longer than ``LEAF`` characters is halved until the pieces are short. A piece
is encoded only between its first and last *safe cut*, a place where a word character
is followed by a space or line feed: the split pattern always ends a match there, so
the tokens between two safe cuts are the same whatever stands outside them. The text
before the first and after the last safe cut stays open. Joining two neighbours
encodes the window made of the left one's open end and the right one's open start. A
piece without a safe cut is all window, which so keeps growing until cuts on both
sides close it. The join is associative, and nothing outside a window is encoded twice.
Decoding joins the bytes of halves in the same way.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from playlake.llm.text_arrays import slices

#: The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 1 << 15
_SAFE_CUT = re.compile(r"(?<=[\w!-~])(?=[ \n])")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file, by default the 50k vocabulary in the folder TOKENIZER_DIR. The
    driver reads it once, and the tasks get its bytes (under 1 MB) with their code."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def codec(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=table, special_tokens={})


class _Piece:
    """Open text, or an open start, tokens between safe cuts, and an open end."""

    def __init__(self, start: str, tokens: list[int] | None = None, end: str = ""):
        self.start, self.tokens, self.end = start, tokens, end


def _leaf(bpe: tiktoken.Encoding, text: str) -> _Piece:
    first = _SAFE_CUT.search(text)
    if not first:
        return _Piece(text)
    a = b = first.start()
    for cut in _SAFE_CUT.finditer(text, a):
        b = cut.start()
    return _Piece(text[:a], bpe.encode_ordinary(text[a:b]), text[b:])


def _join(bpe: tiktoken.Encoding, left: _Piece, right: _Piece) -> _Piece:
    if left.tokens is None and right.tokens is None:
        return _leaf(bpe, left.start + right.start)
    if left.tokens is None:
        opening = _leaf(bpe, left.start + right.start)
        if opening.tokens is None:
            return _Piece(opening.start, right.tokens, right.end)
        return _Piece(opening.start, opening.tokens + bpe.encode_ordinary(opening.end) + right.tokens, right.end)
    if right.tokens is None:
        closing = _leaf(bpe, left.end + right.start)
        if closing.tokens is None:
            return _Piece(left.start, left.tokens, closing.start)
        return _Piece(left.start, left.tokens + bpe.encode_ordinary(closing.start) + closing.tokens, closing.end)
    return _Piece(left.start, left.tokens + bpe.encode_ordinary(left.end + right.start) + right.tokens, right.end)


def _reduced(bpe: tiktoken.Encoding, text: str, leaf: int) -> _Piece:
    if len(text) <= leaf:
        return _leaf(bpe, text)
    half = len(text) // 2
    return _join(bpe, _reduced(bpe, text[:half], leaf), _reduced(bpe, text[half:], leaf))


def encode_text(bpe: tiktoken.Encoding, text: str, leaf: int = LEAF) -> list[int]:
    if len(text) <= leaf:
        return bpe.encode_ordinary(text)
    whole = _reduced(bpe, text, leaf)
    return bpe.encode_ordinary(whole.start) + (whole.tokens or []) + bpe.encode_ordinary(whole.end)


def decode_tokens(bpe: tiktoken.Encoding, tokens: np.ndarray, leaf: int = LEAF) -> bytes:
    if len(tokens) <= leaf:
        return bpe.decode_bytes(tokens.tolist())
    half = len(tokens) // 2
    return decode_tokens(bpe, tokens[:half], leaf) + decode_tokens(bpe, tokens[half:], leaf)


def _encoder(ranks: bytes, leaf: int):
    def rows(batches):
        bpe = codec(ranks)
        for batch in batches:
            for part in slices(batch):
                ids = [np.array(encode_text(bpe, t or "", leaf), "<u4") for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "n_tokens", "tokens"])

    return rows


def _decoder(ranks: bytes, leaf: int):
    def rows(batches):
        bpe = codec(ranks)
        for batch in batches:
            for part in slices(batch, "tokens"):
                texts = [decode_tokens(bpe, np.frombuffer(t or b"", "<u4"), leaf)
                         for t in part.column("tokens").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 [*part.schema.names, "decoded"])

    return rows


def encode(docs: DataFrame, ranks: bytes, leaf: int = LEAF) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens`` of every row: its ids packed as
    little-endian unsigned 32-bit integers.

    NULL and empty text have no tokens. Repeated rows are encoded each for itself;
    other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _encoder(ranks, leaf), f"doc_id {kind}, n_tokens bigint, tokens binary")


def decode(encoded: DataFrame, ranks: bytes, leaf: int = LEAF) -> DataFrame:
    """The rows of ``encode`` with ``decoded``, the bytes their tokens stand for. NULL
    tokens give no bytes."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "n_tokens", "tokens").mapInArrow(
        _decoder(ranks, leaf), f"doc_id {kind}, n_tokens bigint, tokens binary, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: bytes, leaf: int = LEAF) -> DataFrame:
    """The rows of ``decode`` over those of ``encode``, in one pass. Two passes in a row
    would need two Python workers for each running task, and executors keep them."""
    encoded, decoded = _encoder(ranks, leaf), _decoder(ranks, leaf)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decoded(encoded(batches)), f"doc_id {kind}, n_tokens bigint, tokens binary, decoded binary")
