"""Structured Streaming jobs over landed files.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off and a file is read once. Writes go through ``foreachBatch`` into versioned targets. Each commit
records the stream and the micro-batch it came from, so a batch that is delivered again after a
restart is skipped, while versions from other loads or earlier streams never stand in its way.
"""

from __future__ import annotations

from typing import Callable, Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flowload.operators import cdc
from flowload.operators.load import Target, fit_schema, load_append, load_overwrite, widened_schema


# How many tasks list folders and files. Spark's own 10,000 means one each, which takes much longer than listing them.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: Optional[int] = None, **options) -> DataFrame:
    """New files below ``path`` as a stream; files already seen by the checkpoint are skipped."""
    spark.conf.set(LISTING_TASKS, min(int(spark.conf.get(LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism))
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", timeout_seconds: Optional[int] = None) -> None:
    """Process everything available now through ``handler(batch, batch_id)``, then stop."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          every: str = "1 minute", output_mode: str = "append", name: Optional[str] = None):
    """Run ``handler`` continuously, one micro-batch per ``every`` (a processing-time trigger);
    returns the running query. The checkpoint makes a restarted query resume after the last
    committed micro-batch."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler).trigger(processingTime=every))
    if name:
        writer = writer.queryName(name)
    return writer.start()


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
QUERY_ID = "sql.streaming.queryId"


def _origin(batch: DataFrame, batch_id: int, stream: Optional[str]) -> dict:
    """What a commit records of its micro-batch: the query and the number that Spark gave it.

    Spark keeps the query id in the checkpoint. It survives restarts and is new with a new
    checkpoint, where the numbers start again, so a name alone would not tell batches apart.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID)
    return {"stream": stream or query_id or "unnamed", "query": query_id, "batch": batch_id}


def _is_applied(target: Target, origin: dict) -> bool:
    return any(v.details.get("origin") == origin for v in target.versions())


def append_batches(target: Target, stream: Optional[str] = None, event: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """Handler appending each micro-batch of a stream once, as the next version of ``target``.

    A new column or a wider type is taken over as by any append. A batch that is delivered again
    after a restart is skipped. A new checkpoint reads the source from its start: with ``event``,
    the columns that identify a row, rows that the target already has are then left out. Without
    it they are added again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        origin = _origin(batch, batch_id, stream)
        if _is_applied(target, origin):
            return
        stored = target.read() if event else None
        if stored is not None:
            batch = batch.join(stored.select(*event), list(event), "left_anti").select(*batch.columns)
        load_append(target, batch, info={"origin": origin})

    return handle


# Appended micro-batch results after which the next micro-batch writes a compacted full state.
COMPACT_EVERY = 16


def _append_or_compact(target: Target, rows: DataFrame, origin: dict, keys: Sequence[str],
                       payload: Sequence[str], op: str, compact_every: int) -> None:
    """Append per-key state rows as a new version, or, after ``compact_every`` appends since the
    last full version, write the folded state as a full version instead."""
    versions = target.versions()
    last_full = max((i for i, v in enumerate(versions) if v.kind in ("full", "link")), default=-1)
    appended = len(versions) - last_full - 1
    if versions and appended + 1 >= compact_every:
        folded = cdc.fold_state(target.read().unionByName(rows, allowMissingColumns=True), keys, payload, op)
        target.write(folded, "full", info={"origin": origin})
    else:
        # Columns that only a snapshot has are null in changes.
        stored = target.read()
        load_append(target, rows if stored is None else fit_schema(rows, widened_schema(stored.schema, rows.schema)),
                    info={"origin": origin})


def apply_change_batches(target: Target, keys: Sequence[str], seq: Callable[[], Column],
                         payload: Sequence[str], op: str = "op",
                         compact_every: int = COMPACT_EVERY, stream: Optional[str] = None) -> Callable[[DataFrame, int], None]:
    """Handler folding each micro-batch of change events into the stored state of ``target``.

    A micro-batch writes only its own per-key winners (with offsets, deletes as tombstones) as an
    appended version, so its cost follows the batch, not the table; every ``compact_every``
    appends the next micro-batch writes the folded state as a new full version instead. Readers
    fold with ``change_state``: the greatest offset per key wins, so late, replayed and repeated
    events change nothing they should not.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        origin = _origin(batch, batch_id, stream)
        if _is_applied(target, origin):
            return
        latest = cdc.latest_per_key(batch, keys, seq(), payload, op)
        _append_or_compact(target, latest, origin, keys, payload, op, compact_every)

    return handle


def load_snapshot(target: Target, snapshot: DataFrame, schema: T.StructType, keys: Sequence[str], seq: Callable[[], Column],
                  payload: Sequence[str], op: str = "op") -> int:
    """Fill ``target`` with a table as it was before the first change of its log.

    ``apply_change_batches`` then streams the log, whose rows have this ``schema``, into the same
    target, and ``change_state`` reads it. Applying all changes once more, as a lost checkpoint
    makes it happen, changes nothing: every key keeps the offset of its last change, also deleted ones.
    """
    events = snapshot.sparkSession.createDataFrame([], schema)
    return load_overwrite(target, cdc.snapshot_state(snapshot, events, keys, seq(), payload, op))


def fold_state_batches(target: Target, keys: Sequence[str], payload: Sequence[str], op: str = "op",
                       compact_every: int = COMPACT_EVERY, stream: Optional[str] = None) -> Callable[[DataFrame, int], None]:
    """Handler storing the per-key updates a stateful stream emits (keys, ``op``, payload,
    ``_seq``), compacted like ``apply_change_batches``; read them back with ``change_state``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        origin = _origin(batch, batch_id, stream)
        if _is_applied(target, origin):
            return
        rows = batch.select(*keys, op, *payload, cdc.SEQ)
        _append_or_compact(target, rows, origin, keys, payload, op, compact_every)

    return handle


def change_state(target: Target, keys: Sequence[str], payload: Sequence[str], op: str = "op") -> DataFrame:
    """The folded state of a change-apply target: one row per key with its winning event,
    tombstones included (``cdc.live_rows`` hides them)."""
    return cdc.fold_state(target.read(), keys, payload, op)


def latest_by_key(stream: DataFrame, keys: Sequence[str], seq: Column, payload: Sequence[str],
                  op: str = "op") -> DataFrame:
    """Streaming aggregation keeping, in the state store, each key's event with the greatest
    offset seen so far; an older event arriving later loses the ``max`` and is dropped.

    The keys' state is kept by RocksDB on the executors' disks, so it may be larger than their
    memory; ``latest_state`` reads it. What the stream emits never goes back to an older offset.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    row = F.struct(seq.alias("s"), F.col(op).alias("op"), *[F.col(c) for c in payload])
    return (stream.groupBy(*keys).agg(F.max(row).alias("_w"))
            .select(*keys, F.col("_w.op").alias(op), *[F.col(f"_w.{c}").alias(c) for c in payload],
                    F.col("_w.s").alias(cdc.SEQ)))


def latest_state(spark: SparkSession, checkpoint: str, keys: Sequence[str], payload: Sequence[str], op: str = "op") -> DataFrame:
    """What a ``latest_by_key`` stream has in its state store after its last batch: one row per key
    with its winning event, deleted keys included (``cdc.live_rows`` hides them)."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(*[F.col(f"key.{k}").alias(k) for k in keys], F.col("value.max.op").alias(op),
                        *[F.col(f"value.max.{c}").alias(c) for c in payload], F.col("value.max.s").alias(cdc.SEQ))


def current_by_key(updates: DataFrame, keys: Sequence[str], payload: Sequence[str], op: str = "op") -> DataFrame:
    """Current rows from the stored state updates of ``latest_by_key``: the greatest offset per
    key, tombstones hidden."""
    return cdc.live_rows(cdc.fold_state(updates, keys, payload, op), op)
