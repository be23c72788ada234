"""Word sequences that stand together more often than apart, by dynamic itemset counting."""

from __future__ import annotations

import math
from functools import partial
from itertools import chain
from typing import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F
from xxhash import xxh3_64_intdigest

from flowload.llm.tables import prepare_workers, stored
from flowload.session import new_run_dir

# Parts of the texts that are counted one after the other, over and over.
SHARDS = 3
# Bytes of text that a task counts at a time.
SLICE_BYTES = 4_000_000
# Bytes of text for a task, where there are tasks enough: each sends a table and its own distinct phrases.
TASK_BYTES = 256_000_000
# The table of each length has 2 to the power of these places, a byte each. A full one costs time, not results.
MIN_PLACE_BITS, MAX_PLACE_BITS = 16, 26
# Bytes of text for one place, up to twice as many; a distinct phrase of two words comes with about 30.
BYTES_A_PLACE = 60
BLOCK_PLACES = 1 << 16
NEVER = 255
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = "size int, block int, totals binary"


def run_lengths(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.diff(np.r_[first, len(keys)])


def distinct_phrases(words: list[np.ndarray], n_words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of equally long columns of word numbers, and how often each occurs."""
    known, key = [np.arange(n_words)], words[0]
    for i, column in enumerate(words[1:]):
        if i:
            known.append(run_lengths(key)[0])
            key = np.searchsorted(known[-1], key)
        key = key * n_words + column
    found, counts = run_lengths(key)
    columns = []
    for distinct in reversed(known[:len(words) - 1]):
        columns.append(found % n_words)
        found = distinct[found // n_words]
    return [found, *columns[::-1]], counts


def places(hashes: Iterable[np.ndarray], bits: int) -> np.ndarray:
    """Where the table of its length has the phrase made of words with these hashes."""
    total = np.uint64(0)
    for part in hashes:
        total = (total + part) * _BASE
        total ^= total >> np.uint64(29)
    return (total * _BASE >> np.uint64(64 - bits)).astype(np.int32)


def clean_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in ASCII lower case where every run of marks that end a piece is a single full stop."""
    for batch in batches:
        text = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch.column(1), "")), r"[.,;:!?\n-\r]+", " . ")
        yield pa.record_batch([pc.fill_null(batch.column(0), "und"), text, batch.column(2)], names=["lang", "text", "shard"])


def word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, distinct words, number of each word and number of its piece, ``SLICE_BYTES`` at a time."""
    held, size = [], 0
    for batch in chain(_short_batches(batches), [None]):
        if held and (batch is None or size + batch.nbytes > SLICE_BYTES):
            table = pa.Table.from_batches(held)
            for lang in table["lang"].unique().to_pylist():
                own = table.filter(pc.equal(table["lang"], lang))["text"]
                yield lang, *_words(pa.concat_arrays(own.chunks))
            held, size = [], 0
        if batch is not None:
            held.append(batch)
            size += batch.nbytes


def _short_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a quarter of ``SLICE_BYTES`` at most, also where texts are long."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(1, 4 * batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    lists = pc.ascii_split_whitespace(texts)
    # Both marks are there to be found in any texts.
    coded = pa.concat_arrays([pa.array([".", ""], texts.type), lists.flatten()]).dictionary_encode()
    codes = coded.indices.to_numpy()
    text = np.repeat(np.arange(-1, len(lists), dtype=np.int32), np.r_[2, pc.list_value_length(lists).to_numpy()])
    codes, text = codes[codes != 1], text[codes != 1]
    ends = codes == 0
    piece = np.cumsum(ends | np.r_[True, text[1:] != text[:-1]], dtype=np.int32)
    return coded.dictionary, codes[~ends].astype(np.int64), piece[~ends]


def countable_phrases(lang: str, names: pa.Array, codes: np.ndarray, piece: np.ndarray,
                      starts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first words of the phrases to count, from which step on, and their places.

    ``starts`` has, for phrases of each length, the step from which longer ones around them may be
    counted. A phrase waits for both of its parts, the one without its last and the one without its
    first word.
    """
    seed, bits = xxh3_64_intdigest(lang), len(starts[0]).bit_length() - 1
    hashes = np.fromiter((xxh3_64_intdigest(w, seed) for w in names.to_pylist()), np.uint64, len(names))
    begin = np.zeros(len(codes), np.uint8)
    for size, start in enumerate(starts, 1):
        live = np.flatnonzero(begin < NEVER)
        at = places((hashes[codes[live + i]] for i in range(size)), bits)
        yield live, begin[live], at
        allowed = np.full(len(codes), NEVER, np.uint8)
        allowed[live] = np.maximum(start[at], begin[live])
        begin = np.full(len(codes), NEVER, np.uint8)
        inside = np.flatnonzero(piece[:-size] == piece[size:])
        begin[inside] = np.maximum(allowed[inside], allowed[inside + 1])


def count_places(batches: Iterator[pa.RecordBatch], step: int, tables: Broadcast, shards: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """How many phrases to count in this step each place got, up to ``min_count``, in blocks of places."""
    starts = tables.value
    totals = [np.zeros(len(start), np.uint8) for start in starts]
    for part in word_slices(batches):
        for total, (_, begin, at) in zip(totals, countable_phrases(*part, starts)):
            found, counts = run_lengths(at[(begin <= step) & (step - begin.astype(np.int16) < shards)])
            total[found] = np.minimum(total[found] + counts, min_count)
    for size, total in enumerate(totals):
        blocks = total.reshape(-1, min(BLOCK_PLACES, len(total)))
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch({"size": np.full(len(used), size, np.int32), "block": used.astype(np.int32),
                               "totals": pa.array([blocks[i].tobytes() for i in used], pa.binary())})


def add_blocks(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """One block for each length and block number, with the sums up to ``min_count``."""
    sums = {}
    for batch in batches:
        for size, block, totals in zip(*(column.to_pylist() for column in batch.columns)):
            more = np.frombuffer(totals, np.uint8).astype(np.uint16)
            sums[size, block] = np.minimum(sums.get((size, block), 0) + more, min_count).astype(np.uint8)
    if sums:
        yield pa.record_batch({"size": pa.array([k[0] for k in sums], pa.int32()), "block": pa.array([k[1] for k in sums], pa.int32()),
                               "totals": pa.array([v.tobytes() for v in sums.values()], pa.binary())})


def count_phrases(batches: Iterator[pa.RecordBatch], tables: Broadcast) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases whose place got enough, and as size 0 of all words."""
    starts = tables.value
    for lang, names, codes, piece in word_slices(batches):
        found = [(0, pa.array([""]), np.array([len(codes)]))]
        for size, (first, _, at) in enumerate(countable_phrases(lang, names, codes, piece, starts), 1):
            first = first[starts[size - 1][at] < NEVER]
            if len(first):
                words, counts = distinct_phrases([codes[first + i] for i in range(size)], len(names))
                found.append((size, pc.binary_join_element_wise(*[names.take(pa.array(w)) for w in words], " "), counts))
        for size, phrases, counts in found:
            yield pa.record_batch({"lang": pa.repeat(lang, len(counts)), "size": pa.repeat(pa.scalar(size, pa.int32()), len(counts)),
                                   "phrase": phrases, "n": counts})


def frequent_phrases(docs: DataFrame, text_col: str, lang_col: str, longest: int, min_count: int, shards: int) -> DataFrame:
    """``(lang, size, phrase, n)`` of the phrases with ``min_count`` occurrences; size 0 counts all words of a language.

    The texts are counted shard by shard in a cycle. Words are counted from the start. As soon as
    both parts of a longer phrase have ``min_count`` occurrences, it is counted too, from the next
    shard on until the cycle is back there. So phrases of all lengths are counted in the same scans.

    These counts are kept in a table for each length, where phrases can share a place, so a place
    has at least the count of each. A last scan counts exactly what may be frequent by them.
    """
    if not 1 < min_count < 256 or longest * shards >= NEVER:
        raise ValueError(f"min_count {min_count} is not between 2 and 255, or {longest} words in {shards} shards are too many steps")
    spark = docs.sparkSession
    prepare_workers(spark)
    path = new_run_dir(spark, "phrase-texts")
    (docs.select(lang_col, text_col, (F.monotonically_increasing_id() % shards).alias("shard"))
     .mapInArrow(clean_texts, "lang string, text string, shard long").write.partitionBy("shard").parquet(path))
    texts = spark.read.schema("lang string, text string, shard long").parquet(path)
    letters = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_PLACE_BITS, max(MIN_PLACE_BITS, int(math.log2(letters / BYTES_A_PLACE + 1))))
    starts = [np.full(1 << bits, NEVER, np.uint8) for _ in range(longest)]
    seen = [np.zeros(1 << bits, np.uint8) for _ in starts]

    def tasks(parts: int) -> int:
        return max(spark.sparkContext.defaultParallelism, math.ceil(letters / parts / TASK_BYTES))

    step, latest = 0, 0
    while step < latest + shards:
        tables = spark.sparkContext.broadcast(starts)
        shard = texts.where(F.col("shard") == step % shards).select("lang", "text").coalesce(tasks(shards))
        blocks = (shard.mapInArrow(partial(count_places, step=step, tables=tables, shards=shards, min_count=min_count), _BLOCKS)
                  .repartition("size", "block").mapInArrow(partial(add_blocks, min_count=min_count), _BLOCKS).toArrow())
        tables.destroy()
        for size, block, totals in zip(*(column.to_pylist() for column in blocks.columns)):
            more = np.frombuffer(totals, np.uint8).astype(np.uint16)
            own = slice(block * len(more), (block + 1) * len(more))
            seen[size][own] = np.minimum(seen[size][own] + more, min_count)
            reached = (seen[size][own] == min_count) & (starts[size][own] == NEVER)
            if reached.any():
                starts[size][own][reached] = step + 1
                # Nothing longer waits for the longest phrases.
                latest = step + 1 if size + 1 < longest else latest
        step += 1
    tables = spark.sparkContext.broadcast(starts)
    found = (texts.select("lang", "text").coalesce(tasks(1)).mapInArrow(partial(count_phrases, tables=tables), "lang string, size int, phrase string, n long")
             .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(f"n >= {int(min_count)} OR size = 0"))
    return stored(found, "frequent-phrases")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 4, min_count: int = 30,
                 top: int = 2000, absorbed: int = 80, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together most often for how common they are.

    A phrase has 2 to ``longest`` words and at least ``min_count`` occurrences ``a``, overlapping
    ones included. Cut in two, its parts have ``l`` and ``r`` occurrences; ``score`` is
    2,000,000 a / (l + r), rounded down, at the cut that gives the least (the first of equal ones).
    A phrase goes if a longer one around it has ``absorbed`` per cent of its occurrences or more.
    Equal scores are ordered by ``a``, then by the phrase's bytes. ``n`` counts the language's words.

    Words are separated by spaces and tabs, compared in ASCII lower case, and no phrase crosses a
    line end or one of ``. , ; : ! ?``. A null text has no words; a null language is ``und``. Every
    row counts, repeated ones too. Other columns are not read.
    """
    found = frequent_phrases(docs, text_col, lang_col, longest, min_count, shards)
    words, found = found.where("size = 0").select("lang", "n"), found.where("size > 0")
    parts = F.split("phrase", " ")
    longer = found.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), parts.alias("words"))

    def joined(first: str, count: str) -> Column:
        return F.expr(f"array_join(slice(words, {first}, {count}), ' ')")

    cuts = (longer.select("lang", "phrase", "a", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut"))
            .select("lang", "phrase", "a", "cut", joined("1", "cut").alias("left"), joined("cut + 1", "size - cut").alias("right")))
    counts = found.select("lang", "phrase", "n")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals, because 2,000,000 times a count can pass 64 bits.
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)")
    scored = (cuts.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = (longer.where("size > 2").select("lang", "a", "words", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("own"))
             .select("lang", "a", "words", "own", F.explode(F.expr("sequence(1, size - own + 1)")).alias("start"))
             .groupBy("lang", joined("start", "own").alias("phrase")).agg(F.max("a").alias("around")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.coalesce(F.expr("cast(around AS decimal(20, 0)) * 100") < F.expr(f"cast(a AS decimal(20, 0)) * {int(absorbed)}"), F.lit(True))))
    # First the best of each of many parts of a language, then the best of those.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= top).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
