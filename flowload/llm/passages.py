"""Repeated passages removed by hashing lines, sentences and windows of words."""

from __future__ import annotations

import re
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from flowload.llm.substrings import sliding_least
from flowload.llm.tables import free_shuffles, prepare_workers, stored, text_slices

# Repeated stretches are removed only where neighbours together have this many words.
MIN_WORDS = 20
# Whole repeated lines are removed from this many words on; shorter ones are equal by chance.
MIN_LINE_WORDS = 3
# A window's key is the smallest hash of so many neighbouring words in it.
KEY_WORDS = 6
# The tables of keys have a bit for about so many bytes of text, up to 128 MiB. A full table costs time, not results.
BYTES_A_BIT = 8
MIN_KEY_BITS, MAX_KEY_BITS = 16, 30
# A stretch of words is one number: its first word, its number of words, and whether it is a whole line.
PLACE, SIZE = "shiftright({0}, 32)", "shiftright({0} & 4294967295L, 1)"
_BASE = np.uint64(0x9E3779B97F4A7C15)

_WORDS = re.compile(r"[^ \t\n\r\v\f]+").finditer
_SENTENCES = re.compile(rb"(?<=[.!?]) ").split
# Marks of words: x is repeated, l is repeated with its whole line.
_MARKED, _LINES = re.compile(b"[xl]+").finditer, re.compile(b"l+").finditer


def lines(text: str) -> list[bytes]:
    """The lines that have words, in ASCII lower case with single spaces."""
    return [b" ".join(words) for line in text.encode().lower().split(b"\n") if (words := line.split())]


def counted(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of texts that follow each other."""
    sizes = np.array([body.count(b" ") + 1 for body in bodies], np.int64)
    return np.cumsum(sizes) - sizes, sizes


def joined_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` neighbouring hashes."""
    size = max(0, len(hashes) - length + 1)
    total = np.zeros(size, np.uint64)
    for i in range(length):
        total = total * _BASE + hashes[i:i + size]
    return (total ^ (total >> np.uint64(31))) * _BASE


def word_hashes(bodies: list[bytes]) -> np.ndarray:
    words = b" ".join(bodies).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_runs(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window of ``length`` words; key, digest, first window and number of windows of
    every run of neighbouring windows with one key. Equal windows have equal keys."""
    if len(hashes) < length:
        return (np.empty(0, np.uint64),) * 3 + (np.empty(0, np.int64),) * 2
    own = min(KEY_WORDS, length)
    keys, windows = sliding_least(joined_hashes(hashes, own), length - own + 1), joined_hashes(hashes, length)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return windows, keys[first], np.add.reduceat(windows, first), first, np.diff(np.r_[first, len(keys)])


def unit_digests(whole_lines: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Digests of the lines, and the sentences with theirs. Lines have a seed, so that a line is only equal to a line."""
    sentences = [part for line in whole_lines for part in _SENTENCES(line)]
    return (np.fromiter((xxh3_64_intdigest(line, 1) for line in whole_lines), np.uint64, len(whole_lines)),
            sentences, np.fromiter(map(xxh3_64_intdigest, sentences), np.uint64, len(sentences)))


def key_tables(docs: DataFrame, text_col: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit tables of the keys that more than one run has, and of those whose runs differ.

    Lines and sentences that occur more than once are in the first table too, by their digests.
    """
    letters = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    bits = min(MAX_KEY_BITS, max(MIN_KEY_BITS, (letters // BYTES_A_BIT).bit_length()))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                keys, digests = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
                for text in part:
                    whole_lines = lines(text)
                    _, key, digest, _, count = window_runs(word_hashes(whole_lines), length)
                    # A run this long can repeat itself, so its windows are compared one by one.
                    long = count > length
                    of_lines, _, of_sentences = unit_digests(whole_lines)
                    keys += [key, key[long], of_lines, of_sentences]
                    digests += [digest, ~digest[long], of_lines, of_sentences]
                # Half of a digest is enough to tell the runs of one key apart.
                yield pa.record_batch([np.concatenate(keys).view(np.int64), (np.concatenate(digests) >> np.uint64(32)).astype(np.uint32).view(np.int32)],
                                      names=["key", "run"])

    found = (docs.select(text_col).where(F.col(text_col).isNotNull()).mapInArrow(runs, "key long, run int")
             .groupBy("key").agg(F.count("*").alias("n"), F.min("run").alias("low"), F.max("run").alias("high")).where("n > 1"))
    bit = "shiftleft(1L, cast(key & 63 AS int))"
    cells = (found.groupBy(F.expr(f"shiftright(key & {(1 << bits) - 1}, 6)").alias("cell"))
             .agg(F.expr(f"bit_or({bit})").alias("shared"), F.expr(f"bit_or(if(low = high, 0L, {bit}))").alias("mixed")).toArrow())
    tables = np.zeros((2, 1 << (bits - 6)), np.uint64)
    for table, name in zip(tables, ("shared", "mixed")):
        table[cells["cell"].to_numpy()] = cells[name].to_numpy().view(np.uint64)
    return tables[0], tables[1]


def in_table(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    cells = (keys & np.uint64(64 * len(table) - 1)) >> np.uint64(6)
    return (table[cells.astype(np.int64)] >> (keys & np.uint64(63)) & np.uint64(1)).astype(bool)


def stretches(text: str, tables: tuple[np.ndarray, np.ndarray], length: int,
              min_line_words: int) -> tuple[np.ndarray, ...]:
    """Digest, first word, number of words, whether it is a whole line and number of own windows, of
    all that may be repeated: lines, sentences and runs of windows; then the digests of those windows.

    A run has windows of its own where other runs with its key differ, so that a part of it may be repeated.
    """
    whole_lines = lines(text)
    line_first, line_sizes = counted(whole_lines)
    line_digests, sentences, own = unit_digests(whole_lines)
    enough = (line_sizes >= min_line_words) & in_table(line_digests, tables[0])
    own_first, own_sizes = counted(sentences)
    # A longer sentence is found by the windows in it.
    again = in_table(own, tables[0]) & (own_sizes < length)
    own, own_first, own_sizes = own[again], own_first[again], own_sizes[again]
    windows, keys, runs, first, count = window_runs(word_hashes(whole_lines), length)
    mixed = in_table(keys, tables[1])
    kept = in_table(keys, tables[0]) | mixed
    inner = np.where(mixed, count, 0)
    digests = np.concatenate([line_digests[enough], own, runs[kept]]).view(np.int64)
    units = enough.sum() + len(own)
    return (digests, np.concatenate([line_first[enough], own_first, first[kept]]),
            np.concatenate([line_sizes[enough], own_sizes, count[kept] + length - 1]), np.arange(len(digests)) < enough.sum(),
            np.r_[np.zeros(units, np.int64), inner[kept]], windows[np.repeat(mixed, count)].view(np.int64))


def cut_repeats(text: str, repeated: list[int], min_words: int) -> tuple[str, list[dict]]:
    """The text without repeated lines and runs of at least ``min_words`` repeated words, and the
    removed spans.

    ``repeated`` has stretches of words, see ``PLACE`` and ``SIZE``.
    Whole lines go with their line end; inside a line the white space on one side of a run goes too.
    """
    words = [found.span() for found in _WORDS(text)]
    marks = bytearray(len(words))
    for spot in sorted(repeated, key=lambda spot: spot & 1):
        place, size = spot >> 32, (spot & 0xFFFFFFFF) >> 1
        marks[place:place + size] = (b"l" if spot & 1 else b"x") * size
    spans, kept, at = [], [], 0
    runs = [found.span() for found in _MARKED(marks)]
    removed = [part for a, b in runs
               for part in ([(a, b)] if b - a >= min_words else [found.span() for found in _LINES(marks, a, b)])]
    for first, after in removed:
        start, end = words[first][0], words[after - 1][1]
        before = words[first - 1][1] if first else 0
        behind = words[after][0] if after < len(words) else len(text)
        opening, closing = text.rfind("\n", before, start) + 1, text.find("\n", end, behind) + 1
        if first and not opening:
            start = before
        elif closing or after == len(words):
            start, end = opening, closing or len(text)
        else:
            end = behind
        spans.append({"start": start, "end": end})
        kept.append(text[at:start])
        at = end
    return "".join([*kept, text[at:]]), spans


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS, spans: str = "removed_spans",
                           min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from the text and listed in the column ``spans``.

    A word is repeated if it lies in a window of ``min_words`` words, or in a sentence, that also
    stands earlier, by identifier and place, without overlap. So a passage is found wherever it
    begins and ends, with or without sentence ends. Repeated words go where at least ``min_words``
    of them are neighbours, so short common sentences stay. A whole line that stands earlier as a
    line goes from ``min_line_words`` words on. Words are separated by ASCII white
    space and compared in ASCII lower case. Spans are character offsets in the original text. A
    null text stays null; all rows stay, also those left empty. Rows that repeat an identifier and
    its text count as one document: both keep what is first in either. Rows without identifier come
    first. A column of ``docs`` named like ``spans`` is replaced.

    Lines and sentences are compared only where their digest occurs again, and windows where their
    key, a hash of a few of their words, does. Counts per digest are combined before the shuffle, and the join back splits digests that very many documents share. Two
    different stretches share a 64-bit digest by chance about once in 10^19 pairs.
    """
    prepare_workers(docs.sparkSession)
    # Sent once to each Python worker, and not with every task.
    tables = docs.sparkSession.sparkContext.broadcast(key_tables(docs, text_col, min_words))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_slices(batch.column(2)):
                found = [stretches(text, tables.value, min_words, min_line_words) for text in part]
                take = pa.array(np.repeat(np.arange(start, start + len(part)), [len(f[0]) for f in found]))
                start += len(part)
                hashes, places, sizes, whole, counts, windows = (np.concatenate(x) for x in zip(*found))
                ends = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
                yield pa.record_batch([batch.column(0).take(take), batch.column(1).take(take), pa.array(hashes),
                                       pa.array(places << 32 | sizes << 1 | whole), pa.ListArray.from_arrays(ends, pa.array(windows))],
                                      names=["id", "row", "digest", "spot", "windows"])

    @F.arrow_udf("struct<text:string,spans:array<struct<start:int,end:int>>>")
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows, start = [], 0
        for part in text_slices(texts):
            marks = repeated.slice(start, len(part)).to_pylist()
            start += len(part)
            rows += [cut_repeats(t, m, min_words) if t and m else (t, []) for t, m in zip(part, marks)]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array([t for t, _ in rows], pa.string()),
                                           pa.array([s for _, s in rows], kind)], ["text", "spans"])

    key = F.xxhash64(F.col(id_col), F.col(text_col))
    found = (docs.select(F.col(id_col).cast("long").alias("id"), key.alias("row"), F.col(text_col).alias("body"))
             .where("body IS NOT NULL")
             .mapInArrow(digests, "id long, row long, digest long, spot long, windows array<long>"))
    found = stored(found, "stretches")
    tables.destroy()
    free_shuffles(docs.sparkSession)

    def first_places(rows: DataFrame, name: str) -> DataFrame:
        """The earliest place of every digest that occurs again."""
        return stored(rows.groupBy("digest").agg(F.min(F.struct("id", "row", "spot")).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("digest", F.col("first.row").alias("first_row"), F.col("first.spot").alias("first_spot")), name)

    def beside_first(rows: DataFrame, first: DataFrame, how: str = "inner") -> DataFrame:
        """The rows, and whether the earliest place of their digest lies before them without overlap."""
        later = F.expr(f"""coalesce(row != first_row OR {PLACE.format('spot')} >= {PLACE.format('first_spot')}
                                    + least({SIZE.format('spot')}, {int(min_words)}), false)""")
        return rows.join(first, "digest", how).withColumn("later", later)

    first = first_places(found, "first-places")
    # A run that stands earlier as a whole needs no look at its windows, so near copies compare few of them.
    single = (beside_first(found.where("size(windows) > 0"), first, "left").where("NOT later")
              .select("id", "row", F.expr(PLACE.format("spot")).alias("place"), F.posexplode("windows").alias("at", "digest"))
              .select("id", "row", "digest", F.expr(f"shiftleft(place + at, 32) | {2 * int(min_words)}L").alias("spot")))
    single = stored(single, "windows")
    first_windows = first_places(single, "first-windows")
    free_shuffles(docs.sparkSession)
    repeats = (beside_first(found, first).where("later").select("row", "spot")
               .unionByName(beside_first(single, first_windows).where("later").select("row", "spot"))
               .groupBy("row").agg(F.collect_set("spot").alias("spots")))
    # The columns travel as one struct, so none of them can clash with the names used here.
    whole = docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("other"),
                        F.col(text_col).alias("body"), key.alias("row"))
    done = whole.join(repeats, "row", "left").select("other", cut("body", "spots").alias("cut"))
    columns = [F.col("cut.text").alias(c) if c == text_col else F.col("other")[c].alias(c)
               for c in docs.columns if c != spans]
    return done.select(*columns, F.col("cut.spans").alias(spans))
