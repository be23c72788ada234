"""Documents packed into token sequences of fixed length by swap-based local search."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from typing import Optional
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from flowload.llm.tables import prepare_workers, stored, text_slices

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces packed together in one task.
GROUP_PIECES = 20_000

# What the tokenizer takes as one word, for lower-case text in Latin-1: letters in a row, one digit, or other signs.
_LETTERS, _NUMBERS, _SPACE = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u00ff", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be", "\t-\r \u0085\u00a0"
_WORDS = re.compile(f"[{_LETTERS}]+|[{_NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^{_SPACE}{_LETTERS}{_NUMBERS}]+").findall
# Marks the end of a word, in the ranks and in the text.
_END = "\0"
# The vocabulary writes every byte as a printable sign: bytes that are none in Latin-1 follow from 256 on.
_BYTE_OF_SIGN = {chr(b): b for b in range(256)} | {chr(256 + i): b for i, b in enumerate([*range(33), *range(127, 161), 173])}


class TokenIds:
    """Token ids of whole texts.

    In this vocabulary a token's id is also the rank of its merge, so ranked byte pairs give the same
    ids as the tokenizer in a fraction of its time, once the text is cut into words. That is done for
    texts of western letters and signs; the tokenizer itself reads all others.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            word = token.removesuffix("</w>")
            ranks[bytes(map(_BYTE_OF_SIGN.__getitem__, word)) + (_END.encode() if word != token else b"")] = rank
        self.pairs = Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})

    def of(self, text: str) -> np.ndarray:
        """The ids that the tokenizer gives for the text, without special tokens."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            western = False
        else:
            western = _END not in text
        if western:
            words = _WORDS(text.lower())
            ids = self.pairs.encode_ordinary(_END.join([*words, ""]))
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4")


@lru_cache(maxsize=1)
def token_ids(folder: Optional[str], name: str) -> TokenIds:
    """Loaded once per worker; the folder defaults to the worker's own TOKENIZER_DIR."""
    return TokenIds(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
                 tokenizer_dir: Optional[str] = None, with_ids: bool = False) -> DataFrame:
    """Every document's tokens, ended by ``END_OF_DOCUMENT`` and cut only if longer than ``size``.

    Returns identifier, ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids_crc32``, and the ``ids`` themselves if wanted. A null text is an empty one: one token.
    """
    prepare_workers(docs.sparkSession)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    @F.arrow_udf("array<struct<length:long,ids_crc32:long,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        known, rows = token_ids(tokenizer_dir, TOKENIZER_FILE), []
        for part in text_slices(texts):
            for text in part:
                ids = known.of(text or "").tobytes() + end
                own = [ids[i:i + 4 * size] for i in range(0, len(ids), 4 * size)]
                rows.append([{"length": len(p) // 4, "ids_crc32": crc32(p), "ids": p if with_ids else None}
                             for p in own])
        return pa.array(rows, pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64()),
                                                  ("ids", pa.binary())])))

    # Spark would filter out empty lists first, and call a deterministic function once more for that.
    cut = cut.asNondeterministic()
    pieces = docs.select(F.col(id_col), cut(F.col(text_col)).alias("pieces")).select(id_col, F.posexplode("pieces"))
    return pieces.select(id_col, F.col("pos").alias("piece"), (F.col("pos").cast("long") * size).alias("start"),
                         "col.length", "col.ids_crc32", *(["col.ids"] if with_ids else []))


def bins_in_order(lengths: list[int], size: int) -> list[list[int]]:
    """Bins of piece numbers, filled in the order of arrival: a piece that has no room opens the next."""
    bins: list[list[int]] = []
    room = -1
    for i, length in enumerate(lengths):
        if length > room:
            bins.append([])
            room = size
        bins[-1].append(i)
        room -= length
    return bins


class LooseLengths:
    """The pieces that may still move, by length; bit n of ``held`` is set if there is one of length n."""

    def __init__(self) -> None:
        self.pieces: dict[int, set[int]] = {}
        self.held = 0

    def add(self, piece: int, length: int) -> None:
        self.pieces.setdefault(length, set()).add(piece)
        self.held |= 1 << length

    def remove(self, piece: int, length: int) -> None:
        self.pieces[length].remove(piece)
        if not self.pieces[length]:
            self.held &= ~(1 << length)

    def longest(self, most: int) -> int:
        """The greatest length up to ``most``, or -1."""
        return (self.held & ((1 << (most + 1)) - 1)).bit_length() - 1


def best_exchange(own: dict[int, list[int]], room: int, loose: LooseLengths) -> tuple[int, int, tuple[int, ...]]:
    """What fills a bin most: tokens gained, the length to take in, and the pieces given for it.

    ``own`` are the bin's pieces by length; none, one or two of them go. Of equal gains the longest
    incoming piece is taken, as short ones are easier to place later.
    """
    longest = loose.longest(room)
    best, given = (longest, longest), ()
    for first, pieces in own.items():
        longest = loose.longest(room + first)
        if (longest - first, longest) > best:
            best, given = (longest - first, longest), (pieces[0],)
        for second, others in own.items():
            if second < first or (second == first and len(pieces) < 2):
                continue
            longest = loose.longest(room + first + second)
            if (longest - first - second, longest) > best:
                best, given = (longest - first - second, longest), (pieces[0], others[-1])
    return *best, given


def improve(lengths: list[int], bins: list[list[int]], size: int) -> list[list[int]]:
    """Local search: pieces move, or are exchanged for one or two shorter ones, between underfull bins.

    The fullest bin is filled from all emptier ones until no change is left for it, then the next.
    Every change moves tokens from an emptier to a fuller bin, so the sum of squared fills grows and
    the search ends: when the bins are as few as their tokens allow, or none can be filled further.
    """
    contents = [set(b) for b in bins]
    fills = [sum(lengths[i] for i in b) for b in bins]
    home = {i: b for b, own in enumerate(bins) if fills[b] < size for i in own}
    loose = LooseLengths()
    for i in home:
        loose.add(i, lengths[i])
    fullest = [(-fill, b) for b, fill in enumerate(fills) if fill < size]
    heapify(fullest)
    count, fewest = len(bins), -(-sum(lengths) // size)
    done = set()
    while fullest and count > fewest:
        fill, target = heappop(fullest)
        if target in done or -fill != fills[target]:
            continue  # the bin has changed since; it stands in the heap again
        done.add(target)
        for i in contents[target]:
            loose.remove(i, lengths[i])
        while fills[target] < size:
            own: dict[int, list[int]] = {}
            for i in sorted(contents[target]):
                own.setdefault(lengths[i], []).append(i)
            gain, length, given = best_exchange(own, size - fills[target], loose)
            if gain <= 0:
                break
            taken = next(iter(loose.pieces[length]))
            source = home[taken]
            loose.remove(taken, length)
            contents[source].remove(taken)
            contents[target].add(taken)
            for i in given:
                contents[target].remove(i)
                contents[source].add(i)
                home[i] = source
                loose.add(i, lengths[i])
            fills[target] += gain
            fills[source] -= gain
            if contents[source]:
                heappush(fullest, (-fills[source], source))
            else:
                count -= 1
                done.add(source)
    return [sorted(b) for b in contents if b]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (any table with a ``length`` of 1 to ``size``) with ``sequence_id`` and ``offset``.

    The pieces are dealt at random over groups of about ``group_pieces``, and each group is packed
    by one task; a group wastes less than a sequence more than one large packing would.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    columns = pieces.columns

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["ids_crc32", "length"], kind="stable", ignore_index=True)
        lengths = rows["length"].tolist()
        bins = improve(lengths, bins_in_order(lengths, size), size)
        order = np.array([i for b in bins for i in b])
        which = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        rows = rows.iloc[order]
        rows = rows.assign(sequence_id=rows["_group"].astype("int64") * 2**32 + which)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[[*columns, "sequence_id", "offset"]]

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*[c for c in columns if c != "ids"]), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack_group, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
                   tokenizer_dir: Optional[str] = None, with_ids: bool = False) -> DataFrame:
    """All documents packed into as few sequences of at most ``size`` tokens as the search finds.

    One row per piece, as ``token_pieces`` gives it, with its sequence and its place there. Equal
    and repeated rows are packed one by one; an empty table gives no rows.
    """
    pieces = token_pieces(docs, id_col, text_col, size, tokenizer_dir, with_ids)
    if not with_ids:
        return pack(stored(pieces, "token-pieces"), size)
    # Packing needs only the lengths. The ids are many times larger and join their places afterwards.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    packed = pack(pieces.drop("ids"), size)
    return (packed.join(pieces.select("_row", "ids"), "_row")
            .select(*[c for c in pieces.columns if c != "_row"], "sequence_id", "offset"))
