"""Shards of near-equal size through fixed virtual slots and a versioned slot-to-shard map."""

from __future__ import annotations

import heapq
import json
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flowload.llm.tables import stored
from flowload.session import join_path, new_run_dir

SLOTS = 4096
# Parts of a slot that may go to different shards if the slot alone is too large for one.
CELLS = 32
# Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8


def with_slots(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Identifier, size, checksum and virtual slot of every row.

    The slot comes from the text, so equal texts share it; the cell inside the slot comes from the
    identifier. Neither depends on other rows. A null text has no bytes and the checksum of the
    empty text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(text), F.lit(slots)).cast("int").alias("slot"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(CELLS)).cast("int").alias("cell"))


def place_slots(sizes: dict[tuple[int, int], int], shards: int,
                current: Optional[Sequence[Sequence[int]]] = None, slots: int = SLOTS,
                tolerance: float = 0.01) -> list[list[int]]:
    """The shard of every slot: one number, or one for each cell of a slot that is too large.

    ``sizes`` has the bytes of every (slot, cell). Without ``current`` the largest slots are placed
    first, each on the emptiest shard. With it the map is edited: slots leave the fullest shard for
    the emptiest until no move brings the two closer, so a new shard receives slots and nothing
    else is reshuffled.
    """
    fair = sum(sizes.values()) / shards
    whole = [0] * slots
    for (slot, _), size in sizes.items():
        whole[slot] += size
    split = {s for s in range(slots) if whole[s] > fair / 2 or current and len(current[s]) > 1}
    units = {(s, None): whole[s] for s in range(slots) if s not in split}
    units |= {(s, c): sizes.get((s, c), 0) for s in split for c in range(CELLS)}
    held: list[dict] = [{} for _ in range(shards)]
    if current:
        for (slot, cell), size in units.items():
            held[current[slot][(cell or 0) % len(current[slot])]][slot, cell] = size
        loads = [sum(h.values()) for h in held]
        while True:
            full, free = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
            gap = loads[full] - loads[free]
            fits = [(size, unit) for unit, size in held[full].items() if 0 < size < gap]
            if gap <= tolerance * fair or not fits:
                break
            size, unit = min(fits, key=lambda x: abs(x[0] - gap / 2))
            held[free][unit] = held[full].pop(unit)
            loads[full], loads[free] = loads[full] - size, loads[free] + size
    else:
        heap = [(0, shard) for shard in range(shards)]
        for unit, size in sorted(units.items(), key=lambda x: (-x[1], x[0][0], x[0][1] or 0)):
            load, shard = heapq.heappop(heap)
            held[shard][unit] = size
            heapq.heappush(heap, (load + size, shard))
    placed = {unit: shard for shard, own in enumerate(held) for unit in own}
    return [[placed[s, c] for c in range(CELLS)] if s in split else [placed[s, None]] for s in range(slots)]


def write_map(spark: SparkSession, path: str, version: int, shards: Sequence[Sequence[int]]) -> None:
    """Store one version of the slot-to-shard map below ``path``; earlier versions stay."""
    text = F.lit(json.dumps([{"slot": i, "shards": list(s)} for i, s in enumerate(shards)]))
    rows = spark.range(1).select(F.explode(F.from_json(text, "array<struct<slot:int,shards:array<int>>>")).alias("m"))
    rows.select("m.*").coalesce(1).write.parquet(join_path(path, f"version={version}"))


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """``(slot, shards)`` of one version of the map."""
    return spark.read.schema("slot int, shards array<int>").parquet(join_path(path, f"version={version}"))


def slot_sizes(rows: DataFrame) -> DataFrame:
    """Bytes and rows of every slot and cell: at most ``SLOTS * CELLS`` rows, whatever the input."""
    return rows.groupBy("slot", "cell").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def rebalance(spark: SparkSession, path: str, version: int, sizes: DataFrame, shards: int) -> int:
    """Edit the stored map for new sizes or another shard count; returns the new version."""
    rows = {r.slot: r.shards for r in read_map(spark, path, version).collect()}
    now = {(r.slot, r.cell): r.bytes for r in sizes.collect()}
    edited = place_slots(now, shards, [rows[i] for i in range(len(rows))], len(rows))
    write_map(spark, path, version + 1, edited)
    return version + 1


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    map_path: Optional[str] = None) -> DataFrame:
    """Every row with its shard (0 to ``shards`` - 1) and its gapless position there.

    Shards hold nearly the same number of bytes. Rows are hashed into fixed virtual slots, the
    bytes of each slot are summed, and the slots are dealt to shards by a map that is stored as
    version 1 below ``map_path`` (default: a new folder) and can be edited later by ``rebalance``.
    Returns identifier, ``size``, ``text_crc32``, ``shard``, ``position`` (in the shard, from
    0) and ``virtual_slot``. Repeated rows and rows without identifier are placed like others; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = with_slots(docs, id_col, text_col)
    sizes = stored(slot_sizes(rows), "slot-sizes")
    path = map_path or new_run_dir(spark, "slot-map")
    write_map(spark, path, 1, place_slots({(r.slot, r.cell): r.bytes for r in sizes.collect()}, shards))
    shard = F.get("shards", F.when(F.size("shards") > 1, F.col("cell")).otherwise(0))
    before = Window.partitionBy("shard").orderBy("slot", "cell").rowsBetween(Window.unboundedPreceding, -1)
    places = (sizes.join(read_map(spark, path, 1), "slot").select("slot", "cell", "rows", shard.alias("shard"))
              .select("slot", "cell", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("slot", "cell").orderBy("id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(inside)).join(F.broadcast(places), ["slot", "cell"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place") - 1).alias("position"), F.col("slot").alias("virtual_slot")))
