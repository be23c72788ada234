"""The tree of shared beginnings of conversations, with what sharing each node would save."""

from __future__ import annotations

import hashlib
from functools import partial
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from flowload.llm.tables import prepare_workers, stored

# Turns that one balanced-parentheses sequence holds at a time; a longer conversation has its own.
SHARD_TURNS = 200_000
# Parentheses of a block whose least and greatest excess are kept.
BLOCK = 64

_NODES = """side long, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long,
n_children long, n_leaves long, saved long, size long, ends_sha256 string, ends string"""


class Parentheses:
    """A tree written as balanced parentheses, with the excess and its range of every block."""

    def __init__(self, steps: np.ndarray):
        self.steps = steps
        self.excess = np.cumsum(steps, dtype=np.int64)
        # Levels of blocks: the least excess of BLOCK parentheses, of two such blocks, of four and so on.
        padded = np.append(self.excess, np.full(-len(steps) % BLOCK, np.iinfo(np.int64).max))
        self.least = [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.least[-1]) > 1:
            low = self.least[-1]
            self.least.append(np.append(low, np.full(len(low) % 2, np.iinfo(np.int64).max)).reshape(-1, 2).min(axis=1))
        # "()" pairs that begin at or before each place.
        self.leaf_rank = np.cumsum((steps == 1) & (np.append(steps[1:], 1) == -1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing parenthesis of each opening one: the next place where the excess falls below it."""
        target, found = self.excess[opens] - 1, np.full(len(opens), -1, np.int64)
        left, at = self._scan(target, found, np.arange(len(opens)), opens + 1)
        # The next block that reaches the target: up while all blocks of a level's pair stay above it, then down.
        block, level = at // BLOCK, np.zeros(len(left), np.int64)
        rising = np.arange(len(left))
        while len(rising):
            for k in np.unique(level[rising]):
                here = rising[level[rising] == k]
                here = here[self.least[k][block[here]] > target[left[here]]]
                block[here] += 1
                up = here[block[here] % 2 == 0]
                block[up] //= 2
                level[up] += 1
            least = np.array([self.least[k][b] for k, b in zip(level[rising], block[rising])])
            rising = rising[least > target[left[rising]]]
        while level.any():
            for k in np.unique(level[level > 0]):
                here = np.flatnonzero(level == k)
                first = block[here] * 2
                block[here] = first + (self.least[k - 1][first] > target[left[here]])
                level[here] -= 1
        self._scan(target, found, left, block * BLOCK)
        return found

    def _scan(self, target: np.ndarray, found: np.ndarray, left: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look from ``at`` to the end of its block; return what is not found, at the next block."""
        passed = [(left[:0], at[:0])]
        while len(left):
            hit = self.excess[at] == target[left]
            found[left[hit]] = at[hit]
            left, at = left[~hit], at[~hit] + 1
            over = at % BLOCK == 0
            passed.append((left[over], at[over]))
            left, at = left[~over], at[~over]
        return tuple(np.concatenate(x) for x in zip(*passed))


def range_least(values: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least of ``values[first:after]`` for many ranges, none of them empty."""
    level, result = np.frexp((after - first).astype(float))[1] - 1, np.empty(len(first), values.dtype)
    least = values
    for k in range(int(level.max()) + 1):
        here = level == k
        result[here] = np.minimum(least[first[here]], least[after[here] - (1 << k)])
        least = np.minimum(least[:-(1 << k)], least[1 << k:]) if len(least) > 1 << k else least
    return result


def shared_turns(turns: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many first turns each conversation has in common with the one before it."""
    common = np.r_[0, np.minimum(sizes[1:], sizes[:-1])]
    rows = np.repeat(np.arange(len(sizes)), common)
    depth = np.arange(len(rows)) - np.repeat(np.cumsum(common) - common, common)
    differs = np.flatnonzero((turns[starts[rows] + depth] != turns[starts[rows - 1] + depth]).any(axis=1))
    result = common.copy()
    np.minimum.at(result, rows[differs], depth[differs])
    return result


def shard_nodes(convs: np.ndarray, turns: np.ndarray, text_bytes: np.ndarray, sizes: np.ndarray, shard: int) -> pa.RecordBatch:
    """The nodes of sorted conversations; those on the first and the last one's way are ``spine``.

    A spine node can go on in the next shard. Its counts leave out everything below it that is on
    the spine too, so that the parts of all shards can be added.
    """
    starts = np.cumsum(sizes) - sizes
    shared = shared_turns(turns, starts, sizes)
    opened, closed = sizes - shared, np.r_[0, sizes[:-1] - shared[1:]]
    # The root opens first and closes last.
    runs = np.r_[1, np.c_[closed, opened].ravel(), sizes[-1] + 1]
    signs = np.r_[1, np.tile([-1, 1], len(sizes)), -1]
    tree = Parentheses(np.repeat(signs, runs).astype(np.int8))
    opens = np.flatnonzero(tree.steps == 1)
    closes = tree.find_close(opens)
    n = len(opens)
    node = np.arange(n)
    depth = tree.excess[opens] - 1
    size = (closes - opens + 1) // 2
    # Rows below a node: from the one that opens it to the one that closes it.
    row_ends = 1 + np.cumsum(closed + opened)
    first = np.r_[0, np.repeat(np.arange(len(sizes)), opened)]
    after = np.searchsorted(row_ends, closes, side="right")
    n_convs, conv = after - first, range_least(convs, first, after)
    own_bytes = np.r_[0, text_bytes[starts[first[1:]] + depth[1:] - 1]]
    savings = np.r_[0, np.cumsum((n_convs - 1) * own_bytes)]
    saved = savings[node + size] - savings[node]
    leaves = tree.leaf_rank[closes] - tree.leaf_rank[opens] + (size == 1)
    order = np.lexsort((node, depth))
    levels = depth[order] * n + order
    parent = np.r_[-1, order[np.searchsorted(levels, (depth[1:] - 1) * n + node[1:]) - 1]]

    spine = (first == 0) & (node <= sizes[0]) | (after == len(sizes))
    inner = np.flatnonzero(~spine)
    n_children = np.bincount(parent[1:], minlength=n)
    n_children[spine] = 0
    hanging = inner[spine[parent[inner]]]
    for total, part in ((n_children, np.ones(n, np.int64)), (leaves, leaves), (saved, saved)):
        own = part[hanging]
        total[spine] = 0
        np.add.at(total, parent[hanging], own)

    # Conversations that end at a node follow each other, in order of their identifiers.
    ends = np.full(n, None, object)
    last = np.cumsum(opened)
    runs = np.flatnonzero(np.r_[True, opened[1:] > 0])
    for a, b in zip(runs.tolist(), np.r_[runs[1:], len(sizes)].tolist()):
        ends[last[a]] = ",".join(map(str, convs[a:b].tolist()))
    keys = np.full(n, None, object)
    keys[0] = b""
    for i in np.flatnonzero(spine)[1:]:
        keys[i] = hashlib.md5(keys[parent[i]] + turns[starts[first[i]] + depth[i] - 1].tobytes()).digest()

    # The way to the last conversation repeats the nodes it shares with the first one's, without their counts.
    ways = [np.flatnonzero(spine & (node <= sizes[0])), np.flatnonzero(after == len(sizes))]
    row = np.concatenate([inner, *ways])
    side = np.repeat([-1, 2 * shard, 2 * shard + 1], [len(inner), len(ways[0]), len(ways[1])])
    counted = (side % 2 == 0) | (side < 0) | (row > sizes[0])
    hashes = [hashlib.sha256((e or "").encode()).hexdigest() for e in ends[inner]] + [None] * (len(row) - len(inner))
    below_spine = (row > 0) & spine[parent[row]]
    return pa.record_batch({
        "side": side, "key": pa.array(keys[row], pa.binary()),
        "parent_key": pa.array(np.where(below_spine, keys[parent[row]], None), pa.binary()),
        "depth": depth[row], "conv_id": conv[row], "parent_conv_id": pa.array(conv[parent[row]], mask=below_spine | (row == 0)),
        "n_convs": n_convs[row] * counted, "n_children": n_children[row] * counted, "n_leaves": leaves[row] * counted,
        "saved": saved[row] * counted, "size": own_bytes[row], "ends_sha256": pa.array(hashes, pa.string()),
        "ends": pa.array(np.where(counted & (side >= 0), ends[row], None), pa.string())})


def sorted_nodes(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of the sorted conversations of one partition, ``shard_turns`` turns at a time."""
    shard, held, turns = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch.column("turns").flatten()) + len(batch)
        if turns >= shard_turns:
            yield _one_shard(held, shard)
            shard, held, turns = shard + 1, [], 0
    if turns:
        yield _one_shard(held, shard)


def _one_shard(batches: list[pa.RecordBatch], shard: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    column = {name: table.column(name).chunk(0) for name in table.column_names}
    turns = np.frombuffer(b"".join(column["turns"].flatten().to_pylist()), np.uint64).reshape(-1, 2)
    return shard_nodes(column["conv_id"].to_numpy(), turns, column["text_bytes"].flatten().to_numpy(),
                       pc.list_value_length(column["turns"]).to_numpy().astype(np.int64), shard)


def joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the parts of each key, which follow each other; only one part is held at a time."""
    key, digest = None, None
    for batch in batches:
        keys, hashes = [], []
        for own, part in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own == key:
                digest.update(b"," + part.encode())
                continue
            if digest:
                keys.append(key)
                hashes.append(digest.hexdigest())
            key, digest = own, hashlib.sha256(part.encode())
        yield pa.record_batch({"key": pa.array(keys, pa.binary()), "hash": pa.array(hashes, pa.string())})
    if digest:
        yield pa.record_batch({"key": pa.array([key], pa.binary()), "hash": pa.array([digest.hexdigest()])})


def prefix_nodes(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns",
                 shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one at depth 0.

    ``turns_col`` is an array of structs with ``role`` and ``text``; null counts as empty, in the
    array's place as well. The members of a node are the conversations that begin with it:
    ``n_convs`` of them, ``conv_id`` the smallest. ``parent_conv_id`` is the same of the beginning
    one turn shorter. ``n_children`` and ``n_leaves`` count the next turns and the nodes without any
    below it, itself included. ``saved`` is what storing every shared turn once spares below and at
    the node, in UTF-8 bytes of text. ``ends_sha256`` is the SHA-256 of the identifiers of the
    conversations that end there, in order, joined by commas.

    Conversations without identifier are left out; repeated rows count each time. No rows give no
    nodes. Other columns are not read.

    Conversations are sorted by their turns and dealt out in ranges, so a very common beginning, or a
    whole conversation repeated very often, is spread over many tasks. Each range becomes
    a tree of balanced parentheses. Only the nodes on the way to its first and last conversation can
    go on in the next range; their parts are added afterwards.
    """
    spark = conversations.sparkSession
    prepare_workers(spark)
    turns = F.coalesce(F.col(turns_col), F.array())
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    ways = (conversations.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("conv_id"),
                    F.transform(turns, lambda t: F.unhex(F.md5(F.concat_ws(":", F.length(role(t)), role(t), text(t))))).alias("turns"),
                    F.transform(turns, lambda t: F.octet_length(text(t)).cast("long")).alias("text_bytes")))
    nodes = stored(ways.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                   .mapInArrow(partial(sorted_nodes, shard_turns=shard_turns), _NODES), "prefix-nodes")
    spine, inner = nodes.where("side >= 0"), nodes.where("side < 0")

    merged = spine.groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("depth").alias("depth"), F.min("side").alias("owner"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"), F.max("size").alias("size"))
    merged = stored(merged, "prefix-spines")
    on_spine = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    merged = (merged.join(on_spine, "key", "left")
              .withColumn("n_children", F.expr("n_children + coalesce(more, 0)"))
              .withColumn("n_leaves", F.expr("n_leaves + if(n_children = 0, 1, 0)"))
              .withColumn("saved", F.expr("saved + (n_convs - 1) * size")))
    # Each node belongs to one way; adding from the end of every way gives what lies below each node.
    below = Window.partitionBy("side").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    totals = (spine.select("side", "key").join(merged, "key")
              .select("key", *[F.sum(F.expr(f"if(side = owner, {c}, 0)")).over(below).alias(c) for c in ("n_leaves", "saved")])
              .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
    hashes = (spine.where("ends IS NOT NULL").select("key", "side", "ends").repartition("key").sortWithinPartitions("key", "side")
              .mapInArrow(joined_hashes, "key binary, hash string"))
    merged = (merged.drop("n_leaves", "saved").join(totals, "key").join(hashes, "key", "left")
              .withColumn("ends_sha256", F.coalesce("hash", F.sha2(F.lit("").cast("binary"), 256))))
    columns = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    open_ended = (merged.select("parent_key", *columns)
                  .unionByName(inner.where("parent_key IS NOT NULL").select("parent_key", *columns)))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    done = (open_ended.join(parents, "parent_key", "left").drop("parent_key")
            .unionByName(inner.where("parent_key IS NULL").select("parent_conv_id", *columns)))
    return done.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256")
