"""Byte-level BPE encoding and decoding over a published rank file."""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache
from typing import Optional

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, functions as F

from flowload.llm.tables import prepare_workers, text_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern published with the rank files: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same pattern for texts in Latin letters only, which the standard library splits faster.
LATIN_PATTERN = (SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", r"[^\sA-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f0-9]")
                 .replace(r"\p{L}", r"[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]").replace(r"\p{N}", "[0-9]"))
NO_PAIR = 1 << 62
# Distinct pieces of text whose ids a worker remembers, and the longest of them in characters.
REMEMBERED_PIECES, REMEMBERED_CHARS = 600_000, 48


class PairTree:
    """Segment tree over byte positions; the root holds the leftmost smallest pair rank.

    A position that no longer starts a part, or whose part has no right neighbour it can merge
    with, holds ``NO_PAIR``. Rank and position are kept as one number, so the smaller of two
    children is the lower rank and, among equal ranks, the position further left.
    """

    __slots__ = ("leaves", "nodes")

    def __init__(self, ranks: list[int]):
        self.leaves = leaves = 1 << (len(ranks) - 1).bit_length()
        lowest = [r * leaves + i if r < NO_PAIR else NO_PAIR for i, r in enumerate(ranks)]
        lowest += [NO_PAIR] * (leaves - len(ranks))
        levels = [lowest]
        while len(lowest) > 1:
            lowest = list(map(min, lowest[::2], lowest[1::2]))
            levels.append(lowest)
        self.nodes = [NO_PAIR]
        for level in reversed(levels):
            self.nodes += level

    def update(self, position: int, rank: int) -> None:
        """Set the rank of one position and repair the nodes above it, as far as they change."""
        nodes, i = self.nodes, self.leaves + position
        nodes[i] = rank * self.leaves + position if rank < NO_PAIR else NO_PAIR
        while i > 1:
            left, right = nodes[i & ~1], nodes[i | 1]
            i >>= 1
            lowest = left if left < right else right
            if nodes[i] == lowest:
                break
            nodes[i] = lowest


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one piece: the pair of neighbours with the lowest rank merges first, the
    leftmost of equals, until no neighbours form a known token.

    Each merge updates the pairs of the merged part and of its left neighbour, so a piece of n
    bytes takes n log n steps.
    """
    if piece in ranks:
        return (ranks[piece],)
    size, known = len(piece), ranks.get
    after, before = list(range(1, size + 2)), list(range(-1, size))
    tree = PairTree([*(known(piece[i:i + 2], NO_PAIR) for i in range(size - 1)), NO_PAIR])
    nodes, update, position = tree.nodes, tree.update, tree.leaves - 1
    while nodes[1] != NO_PAIR:
        start = nodes[1] & position
        gone = after[start]
        after[start] = end = after[gone]
        before[end] = start
        update(gone, NO_PAIR)
        update(start, known(piece[start:after[end]], NO_PAIR) if end < size else NO_PAIR)
        if start:
            left = before[start]
            update(left, known(piece[left:end], NO_PAIR))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return tuple(ids)


class PieceIds(dict):
    """Token ids (little-endian, 4 bytes each) of the pieces that the split pattern makes, worked
    out on demand."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())
        self.split_any = regex.compile(SPLIT_PATTERN).findall
        self.split_latin = re.compile(LATIN_PATTERN).findall
        self.not_latin = re.compile(r"[^\t\n\r -~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]").search

    def __missing__(self, piece: str) -> bytes:
        ids = merge(piece.encode(), self.ranks)
        ids = struct.pack(f"<{len(ids)}i", *ids)
        if len(piece) <= REMEMBERED_CHARS and len(self) < REMEMBERED_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        pieces = (self.split_any if self.not_latin(text) else self.split_latin)(text)
        return np.frombuffer(b"".join([self[piece] for piece in pieces]), "<i4")

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes of every list of ids. Arrow puts the bytes of all tokens in a row, so only the
        places where the lists end have to be found."""
        found = self.tokens.take(ids.flatten())
        if found.null_count:
            raise ValueError("ids without a token")
        ends = np.frombuffer(found.buffers()[1], np.int32, len(found) + 1)
        lists = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[lists]), found.buffers()[2]])


@lru_cache(maxsize=1)
def vocabulary(folder: Optional[str], name: str = RANK_FILE) -> PieceIds:
    """Loaded once per worker; the folder defaults to the worker's own TOKENIZER_DIR."""
    return PieceIds(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def with_token_ids(docs: DataFrame, text_col: str = "text", name: str = "ids",
                   tokenizer_dir: Optional[str] = None) -> DataFrame:
    """``docs`` with the token ids of every whole text; a null or empty text has none."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        words = vocabulary(tokenizer_dir)
        ids = [words.encode(t or "") for part in text_slices(texts) for t in part]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))

    # Marked so that a plan which reads the ids twice, say to decode them, does not encode twice.
    return docs.withColumn(name, encode.asNondeterministic()(F.col(text_col)))


def with_decoded(tokens: DataFrame, ids_col: str = "ids", name: str = "decoded",
                 tokenizer_dir: Optional[str] = None) -> DataFrame:
    """``tokens`` with the bytes that the ids stand for; null ids give no bytes."""
    prepare_workers(tokens.sparkSession)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary(tokenizer_dir).decode(ids)

    return tokens.withColumn(name, decode(F.col(ids_col)))
