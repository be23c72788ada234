"""Repeated substrings of documents, found by sorting suffixes bucket by bucket.

A byte is repeated if it lies in a string of ``length`` bytes that also starts earlier. Sorting all
suffixes of a corpus would show every such string, but needs many times the corpus in shuffled
suffixes. Here a sample of positions, the *anchors*, is chosen by content so that every string of
``length`` bytes owns exactly one, at the same place in each of its copies. Suffixes can then only
be equal inside the bucket of their anchor; buckets with a single member are dropped before any
suffix is made, and the others are sorted one at a time.
"""

from __future__ import annotations

from itertools import islice
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from flowload.llm.tables import SLICE_ROWS, prepare_workers, stored

LENGTH = 100
ANCHOR_BYTES = 32
_BASE = 0x9E3779B97F4A7C15
# Random-looking value of every byte, so that runs of equal bytes hash well.
_BYTES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) ^ np.uint64(0x8CB92BA72F3D8DD7)
# Low bits of a ranked anchor that hold its position; longer texts are read in parts.
_PLACE_BITS = 22
_PART = (1 << _PLACE_BITS) - 1024


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every substring of ``length`` bytes, joined from substrings of doubling length."""
    size = len(data) - length + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    block, width, total, done = _BYTES[data], 1, None, 0
    while True:
        if length & width:
            own = block[done:done + size]
            total = own.copy() if total is None else total * np.uint64(pow(_BASE, width, 1 << 64)) + own
            done += width
        if 2 * width > length:
            return total
        block = block[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + block[width:]
        width *= 2


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor position, first string and number of strings for every anchor of a text.

    The anchor of a string is its leftmost part of ``ANCHOR_BYTES`` with the smallest hash.
    Neighbouring strings mostly share it, so there are few anchors.
    """
    found = []
    for start in range(0, max(1, len(data) - length + 1), _PART):
        hashes = rolling_hashes(data[start:start + _PART + length - 1], ANCHOR_BYTES)
        if len(hashes) < length - ANCHOR_BYTES + 1:
            break
        mixed = hashes ^ (hashes >> np.uint64(31))
        mixed *= np.uint64(_BASE)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least = sliding_least((mixed & ~low) | np.arange(len(mixed), dtype=np.uint64), length - ANCHOR_BYTES + 1)
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        place = (least[first] & low).astype(np.int64)
        found.append((mixed[place].view(np.int64), place + start, first + start, np.diff(np.r_[first, len(least)])))
    if not found:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found))


def repeated_in_buckets(anchor: np.ndarray, offset: np.ndarray, count: np.ndarray, slices: list[bytes], length: int,
                        earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of the slices have an earlier equal one.

    Slices come by bucket and, inside it, in document order; each starts with the first of its
    ``count`` strings, ``offset`` bytes before its anchor. ``earlier`` has the keys of strings
    already met in the first bucket. Returns (flag, slice number, key) of every string.
    """
    sizes = np.array([len(s) for s in slices])
    starts = np.cumsum(sizes) - sizes
    hashes = rolling_hashes(np.frombuffer(b"".join(slices), np.uint8), length)
    which = np.repeat(np.arange(len(slices)), count)
    step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    keys = hashes[starts[which] + step] ^ anchor.view(np.uint64)[which]
    keys = keys * np.uint64(_BASE) + (offset[which] - step).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    flags = np.zeros(len(keys), bool)
    flags[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    if len(earlier):
        flags |= np.isin(keys, earlier)
    return flags, which, keys


def _runs(flags: np.ndarray, which: np.ndarray, row: np.ndarray, first: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Neighbouring flagged strings as (row, first string, number of strings)."""
    step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    opens = flags & ~(np.r_[False, flags[:-1]] & (step > 0))
    begin = np.flatnonzero(opens)
    size = np.add.reduceat(flags.astype(np.int64), begin) if len(begin) else np.empty(0, np.int64)
    own = which[begin]
    return pa.record_batch([row[own], first[own] + step[begin], size], names=["row", "first", "strings"])


def merged_spans(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Byte ranges covered by runs of repeated strings; ranges that overlap or touch become one."""
    spans: list[tuple[int, int]] = []
    for run in sorted(runs, key=lambda r: r["first"]):
        start, end = run["first"], run["first"] + run["strings"] + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, row, body) to (anchor, row, spot); a spot is the first string owned by the anchor,
        the anchor's distance from it and the number of strings, in one number."""
        for batch in batches:
            rows, bodies = batch.column(1).to_numpy(), batch.column(2)
            for start in range(0, len(rows), SLICE_ROWS):
                found = [(np.empty(0, np.int64), np.empty(0, np.int64), 0)]
                for body in bodies.slice(start, SLICE_ROWS):
                    anchor, place, first, count = anchors(np.frombuffer(body.as_buffer(), np.uint8), length)
                    found.append((anchor, first << 16 | (place - first) << 8 | count, len(anchor)))
                sizes = [n for *_, n in found[1:]]
                yield pa.record_batch([np.concatenate([f[0] for f in found]),
                                       np.repeat(rows[start:start + SLICE_ROWS], sizes),
                                       np.concatenate([f[1] for f in found])], names=["anchor", "row", "spot"])
    return find


def _cut_slices(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(id, row, body, spots) to one slice of the text for every shared anchor."""
        for batch in batches:
            anchor, spot = batch.column(3).flatten().flatten()
            counts = batch.column(3).value_lengths().to_numpy()
            owner = pa.array(np.repeat(np.arange(len(counts)), counts))
            places, pieces = iter(spot.to_pylist()), []
            for body, count in zip(batch.column(2), counts.tolist()):
                data = body.as_py()
                pieces += [data[s >> 16:(s >> 16) + (s & 255) + length - 1] for s in islice(places, count)]
            yield pa.record_batch([anchor, batch.column(0).take(owner), batch.column(1).take(owner), spot,
                                   pa.array(pieces, pa.binary())], names=["anchor", "id", "row", "spot", "slice"])
    return cut


def _sort_buckets(length: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slices in bucket and document order to runs of strings that have an earlier equal one."""
        met, bucket, last = np.empty(0, np.uint64), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, row, spot = (batch.column(i).to_numpy() for i in (0, 2, 3))
            # A row that repeats identifier and text brings the same slices again: once is enough.
            new = np.r_[(anchor[0], row[0], spot[0]) != last,
                        (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (spot[1:] != spot[:-1])]
            last = anchor[-1], row[-1], spot[-1]
            if not new.any():
                continue
            anchor, row, spot = anchor[new], row[new], spot[new]
            slices = batch.column(4).filter(pa.array(new)).to_pylist()
            first, offset, count = spot >> 16, spot >> 8 & 255, spot & 255
            flags, which, keys = repeated_in_buckets(anchor, offset, count, slices, length,
                                                     met if anchor[0] == bucket else met[:0])
            own = np.unique(keys[anchor[which] == anchor[-1]])
            met, bucket = np.union1d(met, own) if anchor[-1] == bucket else own, anchor[-1]
            yield _runs(flags, which, row, first, count)
    return sort


def drop_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that repeat earlier ones.

    Texts are read as UTF-8 bytes, null as none. A byte goes if a string of ``length`` bytes around
    it also starts earlier: in a document with a smaller identifier, or further left in the same.
    All strings are judged on the input. Returns the identifier, ``kept`` (the remaining bytes),
    ``spans`` (removed byte ranges that neither overlap nor touch) and ``n_bytes`` (before). Rows with one
    identifier and different texts have a fixed, arbitrary order; rows that repeat identifier and text are treated alike and
    count as one. Rows without identifier come first.

    Copies of a whole text are settled by a pre-aggregation and make no anchors, so a large group
    of copies adds nothing to the buckets. Buckets are read as a stream: only the keys of one
    bucket's distinct strings are held.
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    rows = rows.select("id", F.xxhash64("id", "body").alias("row"), "body")
    texts = stored(rows.select("id", "row", F.sha2("body", 256).alias("text")), "text-digests")
    first = texts.groupBy("text").agg(F.min(F.struct("id", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = (texts.join(first, "text").where(~F.struct("id", "row").eqNullSafe(F.col("first")))
              .select("row", F.lit(True).alias("copy")).distinct())
    # Each of the three steps below reads the whole texts by row; Spark shuffles them once.
    found = rows.join(copies, "row", "left_anti").select("id", "row", "body")
    found = found.mapInArrow(_find_anchors(length), "anchor long, row long, spot long")
    shared = found.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
    spots = shared.groupBy("row").agg(F.collect_list(F.struct("anchor", "spot")).alias("spots"))
    runs = (rows.join(spots, "row").select("id", "row", "body", "spots")
            .mapInArrow(_cut_slices(length), "anchor long, id long, row long, spot long, slice binary")
            .repartition("anchor").sortWithinPartitions("anchor", "id", "row", "spot")
            .mapInArrow(_sort_buckets(length), "row long, first long, strings long")
            .groupBy("row").agg(F.collect_list(F.struct("first", "strings")).alias("runs")))

    @F.arrow_udf("struct<kept:binary,spans:array<struct<start:long,end:long>>>")
    def cut(bodies: pa.Array, repeated: pa.Array, copy: pa.Array) -> pa.Array:
        kept, removed = [], []
        for body, own, whole in zip(bodies, repeated, copy.to_pylist()):
            data = body.as_py()
            spans = [(0, len(data))] if whole and len(data) >= length else merged_spans(own.as_py() or [], length)
            edges = [0, *(e for span in spans for e in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else data)
            removed.append([{"start": a, "end": b} for a, b in spans])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "spans"])

    done = rows.join(runs, "row", "left").join(copies, "row", "left")
    return (done.select("id", F.octet_length("body").cast("long").alias("n_bytes"), cut("body", "runs", "copy").alias("cut"))
            .select(F.col("id").alias(id_col), "n_bytes", "cut.kept", "cut.spans"))
