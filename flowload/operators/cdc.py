"""Change data capture: applying ordered change events to a target.

A change row has an operation (``r`` snapshot read, ``c`` create, ``u`` update, ``d`` delete),
key columns, payload columns and an offset that orders events of the source log. The latest
event per key wins regardless of arrival order; repeated deliveries of an event collapse.
Per-key winners come from one ``max(struct(offset, row))`` aggregation, which is combined
map-side and so stays balanced when one key holds a large share of the log.

A stored target keeps the offset of each key's last applied event and, for deleted keys, a
tombstone row; an older event arriving later therefore cannot overwrite or resurrect a key,
and re-applying a batch changes nothing.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from flowload.functions.offsets import binlog_offset, file_number

SEQ = "_seq"
DELETED = "_deleted"


def with_binlog_seq(changes: DataFrame, log_file: str = "log_file", log_pos: str = "log_pos") -> DataFrame:
    """Add ``_seq`` = sortable ``struct(file_no, pos)`` of a binary-log offset."""
    return changes.withColumn(SEQ, binlog_offset(log_file, log_pos))


def read_changes_after(changes: DataFrame, after: Column, seq: Column) -> DataFrame:
    """Change events strictly after offset ``after`` (same shape as ``seq``); rows unchanged."""
    return changes.where(seq > after)


def binlog_position(log_file: str, log_pos: int) -> Column:
    """Literal offset of a ``(file, position)`` pair, comparable with ``binlog_offset``."""
    return binlog_offset(F.lit(log_file), F.lit(log_pos))


def latest_offset_after(stored) -> Optional[Column]:
    """Offset literal to resume after, from a stored ``[log_file, log_pos]``; ``None`` before the first run."""
    if not stored:
        return None
    return binlog_position(stored[0], int(stored[1]))


def latest_per_key(changes: DataFrame, keys: Sequence[str], seq: Column,
                   payload: Sequence[str], op: str = "op",
                   last_non_delete: bool = False) -> DataFrame:
    """Per key the event with the greatest offset: ``keys``, ``op``, payload, ``_seq``.

    With ``last_non_delete`` the payload of the latest earlier non-delete event is also
    returned (``_prev_<col>``), which a soft delete keeps on the deleted row.
    """
    row = F.struct(seq.alias("s"), F.col(op).alias("op"), *[F.col(c) for c in payload])
    aggs = [F.max(row).alias("_w")]
    if last_non_delete:
        aggs.append(F.max(F.when(F.col(op) != "d", row)).alias("_p"))
    best = changes.groupBy(*keys).agg(*aggs)
    cols = [*keys, F.col("_w.op").alias(op), *[F.col(f"_w.{c}").alias(c) for c in payload],
            F.col("_w.s").alias(SEQ)]
    if last_non_delete:
        cols += [F.col(f"_p.{c}").alias(f"_prev_{c}") for c in payload]
    return best.select(*cols)


def changes_to_rows(latest: DataFrame, keys: Sequence[str], payload: Sequence[str], op: str = "op",
                    deletes: str = "hard") -> DataFrame:
    """Target rows from per-key winners: a delete removes the key (``hard``) or keeps it with
    ``_deleted = true`` and the last non-delete values (``soft``)."""
    is_del = F.col(op) == "d"
    if deletes == "hard":
        return latest.where(~is_del).select(*keys, *payload)
    if deletes == "soft":
        return latest.select(*keys, *[F.when(is_del, F.col(f"_prev_{c}")).otherwise(F.col(c)).alias(c)
                                      for c in payload],
                             is_del.alias(DELETED))
    raise ValueError(f"deletes {deletes!r} must be hard or soft")


def apply_changes(changes: DataFrame, keys: Sequence[str], seq: Column, payload: Sequence[str],
                  op: str = "op", deletes: str = "hard") -> DataFrame:
    """All change events applied to an empty target."""
    latest = latest_per_key(changes, keys, seq, payload, op, last_non_delete=(deletes == "soft"))
    return changes_to_rows(latest, keys, payload, op, deletes)


def apply_to_snapshot(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], seq: Column,
                      payload: Sequence[str], op: str = "op",
                      after: Optional[Column] = None) -> DataFrame:
    """Snapshot then changes: the latest change per key after the snapshot's offset decides.

    A delete removes the key; other operations set the payload columns (nulls included) and keep
    the snapshot-only columns, which are null for keys the snapshot lacks. Keys without changes
    keep their snapshot row. One aggregation of the log and one join on the key.
    """
    keys = list(keys)
    if after is not None:
        changes = changes.where(seq > after)
    latest = latest_per_key(changes, keys, seq, payload, op)
    s = snapshot.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in snapshot.columns if c not in keys],
                        F.lit(True).alias("_in_snap"))
    j = s.join(latest, keys, "full_outer")
    has_change = F.col(SEQ).isNotNull()
    out = j.where(~(has_change & (F.col(op) == "d")))
    cols = [F.col(k) for k in keys]
    for c in snapshot.columns:
        if c in keys:
            continue
        if c in payload:
            cols.append(F.when(has_change, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            cols.append(F.col(f"_s_{c}").alias(c))
    for c in payload:
        if c not in snapshot.columns:
            cols.append(F.col(c))
    return out.select(*cols)


def merge_state(state: Optional[DataFrame], batch: DataFrame, keys: Sequence[str], seq: Column,
                payload: Sequence[str], op: str = "op") -> DataFrame:
    """Fold a batch of change events into a stored state with offsets and tombstones.

    State rows: keys, ``op``, payload, ``_seq``. An event replaces a key's state only when its
    offset is greater; equal offsets (a replay) and older ones (late events) change nothing.
    """
    keys = list(keys)
    latest = latest_per_key(batch, keys, seq, payload, op)
    if state is None:
        return latest
    cols = [*keys, op, *payload, SEQ]
    return fold_state(state.select(*cols).unionByName(latest.select(*cols)), keys, payload, op)


def fold_state(state: DataFrame, keys: Sequence[str], payload: Sequence[str], op: str = "op") -> DataFrame:
    """Collapse state rows (full state plus appended per-key winners) to one row per key: the
    greatest ``_seq`` wins, so folding in any order, or twice, gives the same state.

    Other columns are those that only a snapshot has (see ``snapshot_state``): they stay as the
    snapshot gave them, also through a delete and a later create, and are null for other keys.
    """
    keys = list(keys)
    row = F.struct(F.col(SEQ).alias("s"), F.col(op).alias("op"), *[F.col(c) for c in payload])
    kept = [c for c in state.columns if c not in (*keys, op, *payload, SEQ)]
    found = [F.max(F.struct(*kept)).alias("_k")] if kept else []
    best = state.groupBy(*keys).agg(F.max(row).alias("_w"), *found)
    return best.select(*keys, F.col("_w.op").alias(op), *[F.col(f"_w.{c}").alias(c) for c in payload],
                       *[F.col(f"_k.{c}").alias(c) for c in kept], F.col("_w.s").alias(SEQ))


def snapshot_state(snapshot: DataFrame, events: DataFrame, keys: Sequence[str], seq: Column, payload: Sequence[str],
                   op: str = "op") -> DataFrame:
    """A snapshot as state rows that every change event supersedes: operation ``r`` without offset.

    ``events`` only gives the types of the payload and the offset, it can be empty. Payload
    columns that the snapshot lacks are null.
    """
    shape = latest_per_key(events.limit(0), keys, seq, payload, op)
    return shape.unionByName(snapshot.withColumn(op, F.lit("r")), allowMissingColumns=True)


def live_rows(state: DataFrame, op: str = "op") -> DataFrame:
    """Readers' view of a state: tombstones hidden."""
    return state.where(F.col(op) != "d")


def current_offset(changes: DataFrame, log_file: str = "log_file", log_pos: str = "log_pos") -> DataFrame:
    """One row: the greatest offset (the position a next run resumes after) and the number of
    distinct offsets."""
    best = F.max(F.struct(file_number(log_file).alias("f"), F.col(log_pos).alias("p"), F.col(log_file).alias("n")))
    distinct = changes.select(log_file, log_pos).distinct()
    return distinct.agg(best.alias("_m"), F.count(F.lit(1)).alias("changes")).select(
        F.col("_m.n").alias(log_file), F.col("_m.p").alias(log_pos), F.col("changes"))


def late_events(changes: DataFrame, keys: Sequence[str], seq: Column, arrival: Column,
                bucket: Column) -> DataFrame:
    """Distinct events that arrived after an event of the same key with a greater offset.

    Arrival order is ``(arrival, seq)``. Rows are grouped per key into arrival ``bucket``s
    (e.g. the hour of arrival): the greatest offset of all earlier buckets comes from a small
    per-(key, bucket) aggregate, the running maximum inside a bucket from a window over that
    bucket only, so no task holds all events of a hot key.
    """
    keys = list(keys)
    rows = changes.distinct().withColumn("_seq", seq).withColumn("_arr", arrival).withColumn("_b", bucket)
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max("_seq").alias("_bmax"))
    w_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.withColumn("_before", F.max("_bmax").over(w_b)).select(*keys, "_b", "_before")
    w_in = (Window.partitionBy(*keys, "_b").orderBy("_arr", "_seq")
            .rowsBetween(Window.unboundedPreceding, -1))
    inside = rows.withColumn("_inside", F.max("_seq").over(w_in))
    j = inside.join(prior, [*keys, "_b"])
    top = F.greatest(F.col("_inside"), F.col("_before"))
    return j.where(top.isNotNull() & (top > F.col("_seq"))).select(*changes.columns)


def consecutive_gaps(changes: DataFrame, keys: Sequence[str], seq: Column, ts: str,
                     bucket: Column) -> DataFrame:
    """Per key: ``changes``, first and last ``ts`` in offset order, and the largest difference in
    seconds between consecutive events (null for one event).

    Events are split per key into offset ``bucket``s (e.g. the log file); gaps inside a bucket
    come from a window over that bucket, gaps across bucket edges from the per-bucket first and
    last events, so a hot key never lands in one task whole.
    """
    keys = list(keys)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = (changes.withColumn("_seq", seq).withColumn("_b", bucket)
            .withColumn("_t", F.timestamp_diff("MICROSECOND", epoch, F.col(ts)) / F.lit(1_000_000.0)))
    w_in = Window.partitionBy(*keys, "_b").orderBy("_seq")
    inner = rows.withColumn("_gap", F.col("_t") - F.lag("_t").over(w_in))
    per_bucket = inner.groupBy(*keys, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_gap").alias("_g"),
        F.min(F.struct("_seq", "_t", F.col(ts).alias("v"))).alias("_first"),
        F.max(F.struct("_seq", "_t", F.col(ts).alias("v"))).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_b")
    edges = per_bucket.withColumn("_edge", F.col("_first._t") - F.lag(F.col("_last._t")).over(w_b))
    return edges.groupBy(*keys).agg(
        F.sum("_n").alias("changes"),
        F.min("_first").getField("v").alias("first_change"),
        F.max("_last").getField("v").alias("last_change"),
        F.greatest(F.max("_g"), F.max("_edge")).alias("max_gap_seconds"))


def table_status(runs: DataFrame, table_col: str = "table_name", flow_col: str = "flow_name",
                 status_col: str = "status", started_col: str = "started_at") -> DataFrame:
    """Replicated table status from its (latest-snapshot) run log: ``tracked`` since the first
    succeeded run, else ``waiting_for_migration``."""
    ok = F.col(status_col) == "succeeded"
    return (runs.groupBy(flow_col, table_col)
            .agg(F.min(F.when(ok, F.col(started_col))).alias("since"))
            .select(flow_col, table_col,
                    F.when(F.col("since").isNotNull(), "tracked").otherwise("waiting_for_migration").alias("status"),
                    "since"))


def capture_lag(changes: DataFrame, committed: str = "modified_on", captured: str = "captured_at",
                late_seconds: int = 3600, event: Sequence[str] = ("log_file", "log_pos")) -> DataFrame:
    """Per capture day: distinct events, those captured more than ``late_seconds`` after their
    commit, and the mean and largest lag in seconds.

    Events are de-duplicated on their offset columns; lags are summed as whole microseconds, so
    the mean does not depend on the order rows are added in. One partially aggregated group-by.
    """
    events = changes.dropDuplicates(list(event))
    lag_us = F.timestamp_diff("MICROSECOND", F.col(committed), F.col(captured))
    return (events.select(F.to_date(F.col(captured)).alias("capture_day"), lag_us.alias("_lag"))
            .groupBy("capture_day")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("_lag") > F.lit(late_seconds * 1_000_000)).alias("late_events"),
                 (F.sum("_lag") / F.count("_lag") / F.lit(1_000_000.0)).alias("avg_lag_seconds"),
                 (F.max("_lag") / F.lit(1_000_000.0)).alias("max_lag_seconds")))
