"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from flowload.llm.components import connected_components
from flowload.llm.tables import prepare_workers, stored, text_slices

BITS = 64
HASH_SEED = 42
# Shingles whose hash bits are counted at a time, so a very long text needs little memory.
COUNTED_AT_ONCE = 1 << 16
# The eight bits of every byte value, lowest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, ASCII letters lower-cased, repeats included.

    A bit is set if more than half of the shingles' hashes have it. A text with fewer words than
    a shingle is one shingle; a text without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[start:start + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            seen = np.bincount(part[:, byte], minlength=256)
            counts[byte * 8:byte * 8 + 8] += seen @ BYTE_BITS
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text_col: str, name: str, shingle: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of every whole text as a signed 64-bit number."""
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t, shingle) for part in text_slices(texts) for t in part]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn(name, fingerprints(F.col(text_col)))


@lru_cache
def _balls(max_bits: int, blocks: int) -> list[tuple[np.uint64, np.ndarray]]:
    """Per hidden block of bits: the mask of visible bits, and the flips of up to half the radius."""
    half, odd = divmod(max_bits, 2)
    edges = np.linspace(0, BITS, blocks + 1).astype(int) if odd else [0, 0]
    balls = []
    for low, high in zip(edges[:-1], edges[1:]):
        visible = [b for b in range(BITS) if not low <= b < high]
        flips = [sum(1 << b for b in some) for n in range(half + 1) for some in combinations(visible, n)]
        balls.append((np.uint64(sum(1 << b for b in visible)), np.array(flips, np.uint64)))
    return balls


def _linked(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints of one bucket that a chain of small distances connects:
    one link less than members, never all pairs."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            for other in rest[near]:
                yield one, other
                reached.append(other)
            rest = rest[~near]


def near_fingerprints(prints: DataFrame, col: str, max_bits: int = 3, blocks: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints at most ``max_bits`` bits apart, enough of
    them to connect whatever such links connect.

    Every fingerprint emits all its variants within half the radius; two fingerprints within the
    radius meet in at least one variant. An odd radius leaves one bit over: the bits are cut into
    ``blocks`` blocks, and variants are made once with each block hidden. One of the hidden blocks
    holds a differing bit, and the others then lie within twice half the radius. More blocks make
    longer keys, hence fewer chance meetings, but more variants (132 for 3 bits and 3 blocks).
    Fingerprints that meet are verified bit by bit inside their bucket, which holds every distinct
    fingerprint once, so copies of a text add nothing to it.
    """
    balls = _balls(max_bits, blocks)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for start in range(0, len(whole), 1024):
                own = whole[start:start + 1024]
                for visible, flips in balls:
                    keys = ((own & visible)[:, None] ^ flips).ravel()
                    yield pa.record_batch([keys.view(np.int64), np.repeat(own, len(flips)).view(np.int64)],
                                          names=["variant", "fingerprint"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
            rows = np.concatenate([held, rows], axis=1)
            last = np.searchsorted(rows[0], rows[0][-1]) if rows.size else 0
            yield _bucket_links(rows[:, :last], max_bits)
            held = rows[:, last:]
        yield _bucket_links(held, max_bits)

    distinct = prints.select(F.col(col).alias("fingerprint")).where(F.col(col).isNotNull()).distinct()
    return (distinct.mapInArrow(variants, "variant long, fingerprint long")
            .repartition("variant").sortWithinPartitions("variant", "fingerprint")
            .mapInArrow(links, "a long, b long"))


def _bucket_links(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links inside each bucket of ``rows`` (variants, fingerprints), sorted by both."""
    variants, prints = rows[0], rows[1].view(np.uint64)
    starts = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]]) if len(variants) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(variants)])
    first = starts[sizes == 2]
    near = first[np.bitwise_count(prints[first] ^ prints[first + 1]) <= max_bits]
    found = [np.stack([prints[near], prints[near + 1]], axis=1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        pairs = list(_linked(np.unique(prints[start:start + size]), max_bits))
        found.append(np.array(pairs, np.uint64).reshape(-1, 2))
    pairs = np.unique(np.concatenate(found), axis=0).view(np.int64)
    return pa.record_batch([np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1])], names=["a", "b"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3, blocks: int = 3) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; a group is all
    that links connect. Returns one row per input row: the identifier, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest identifier of the group. Null, empty and blank
    texts share fingerprint 0 and link like any other; repeated rows stay repeated; a row without
    identifier belongs to its group but never names it; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    rows = stored(with_fingerprint(rows, "body", "print", shingle).select("id", "print"), "fingerprints")
    groups = connected_components(near_fingerprints(rows, "print", max_bits, blocks), "a", "b")
    smallest = rows.groupBy("print").agg(F.min("id").alias("low"))
    placed = smallest.join(groups, smallest.print == groups.node, "left")
    named = placed.select("print", "low", F.coalesce("component", "print").alias("group"))
    lowest = named.groupBy("group").agg(F.min("low").alias("component_id"))
    names = named.join(lowest, "group").select("print", "component_id")
    return (rows.join(names, "print")
            .select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    "component_id"))
