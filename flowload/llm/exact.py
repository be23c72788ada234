"""Exact de-duplication by sorting whole texts until equal ones are neighbours."""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import Column, DataFrame, Window, functions as F

# A text with more copies than this is dealt over several partitions.
SLICE_COPIES = 1000
# At most this many texts count as heavily copied, so their table is always small.
HEAVY_TEXTS = 1 << 16
HEAD_CHARS = 16


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                normalise: Optional[Callable[[Column], Column]] = None) -> DataFrame:
    """Every row with the copies of its text counted and judged.

    Returns ``row`` (a struct of the columns besides the text), ``body`` (the compared text),
    ``keep_id`` (identifier of the copy that stays: the ``smallest`` or ``largest``),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are compared in full after ``normalise``
    (default: no change); then the text itself also stays in ``row``. Null counts as the empty text. Of rows that repeat an identifier and its
    text one stays; a row without identifier stays only if all its copies lack one. An empty table
    gives no rows.

    The rows are range-partitioned by the first characters and the hash of the text, with
    splitters that Spark samples, and sorted by the whole text; equal texts are then neighbours and
    are compared in full. The few texts with thousands of copies are dealt over slices by
    identifier, so no partition holds them all, and their totals come from a pre-aggregation.
    """
    best, order = {"smallest": (F.min, "asc_nulls_last"), "largest": (F.max, "desc_nulls_last")}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    carried = [c for c in docs.columns if normalise or c != text_col]
    rows = docs.select(F.struct(*carried).alias("row"), F.col(id_col).alias("id"),
                       (normalise(text) if normalise else text).alias("body"))
    rows = rows.withColumn("hash", F.xxhash64("body"))

    heavy_copies = max(SLICE_COPIES, docs.count() // HEAVY_TEXTS)
    heavy = (rows.groupBy("hash").agg(F.count("*").alias("copies")).where(F.col("copies") > heavy_copies)
             .select("hash", F.ceil(F.col("copies") / heavy_copies).alias("slices")))
    rows = rows.join(F.broadcast(heavy), "hash", "left")
    totals = (rows.where("slices IS NOT NULL").groupBy(F.sha2("body", 256).alias("text_sha256"))
              .agg(best("id").alias("all_keep"), F.count("*").alias("all_size")))

    dealt = rows.select("row", "id", "body", "hash", F.substring("body", 1, HEAD_CHARS).alias("head"),
                        F.coalesce(F.pmod(F.xxhash64("id"), "slices"), F.lit(0)).alias("slice"))
    equal = Window.partitionBy("head", "hash", "slice", "body").orderBy(getattr(F.col("id"), order)())
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    judged = (dealt.repartitionByRange("head", "hash", "slice")
              .select("row", "id", "body", F.first("id").over(group).alias("own_keep"),
                      F.count("*").over(group).alias("own_size"), F.row_number().over(equal).alias("place"),
                      F.sha2("body", 256).alias("text_sha256")))
    judged = (judged.join(F.broadcast(totals), "text_sha256", "left")
              .withColumn("keep_id", F.coalesce("all_keep", "own_keep"))
              .withColumn("group_size", F.coalesce("all_size", "own_size")))
    # Rows without identifier share one slice, so at most one of them is first when none has one.
    kept = (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    return judged.select("row", "body", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                normalise: Optional[Callable[[Column], Column]] = None) -> DataFrame:
    """``docs`` with one row for each distinct text, chosen as in ``with_copies``; a text that was
    null comes back empty."""
    kept = with_copies(docs, id_col, text_col, keep, normalise).where("kept")
    return kept.select(*(F.col("body").alias(c) if c == text_col and not normalise else F.col("row")[c].alias(c)
                         for c in docs.columns))
