"""Structured Streaming jobs on files landed by the tests: a restart between triggers, a batch of
files delivered a second time, and late events; the stream results must equal the batch apply."""

import os

import pytest
from pyspark.sql import functions as F

from flowload.functions.offsets import binlog_offset
from flowload.operators import cdc
from flowload.operators.load import Target
from flowload.streaming import stream as sm
from tests.test_cdc import EVENTS, SCHEMA, brute_latest


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def arrival_steps():
    ordered = sorted(EVENTS, key=lambda e: e[6])
    half = len(ordered) // 2
    return ordered[:half], ordered[half:]


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "checkpoint"), str(tmp_path / "target")


def test_stream_apply_equals_batch_apply(spark, folders):
    landing, checkpoint, root = folders
    schema = spark.createDataFrame([], SCHEMA).schema
    first, second = arrival_steps()
    target = Target(spark, root, "orders")
    handler = sm.apply_change_batches(target, ["id"], binlog_offset, ["v", "log_file", "log_pos"])
    land(spark, first, os.path.join(landing, "step=1"))
    sm.run_available(sm.stream_files(spark, landing, schema, max_files_per_trigger=1, recursiveFileLookup="true"),
                     handler, checkpoint)
    # restart: a new query on the same checkpoint; one early file arrives again, plus the rest
    land(spark, second, os.path.join(landing, "step=2"))
    land(spark, first[:3], os.path.join(landing, "step=again"))
    restarted = Target(spark, root, "orders")
    sm.run_available(sm.stream_files(spark, landing, schema, max_files_per_trigger=1, recursiveFileLookup="true"),
                     sm.apply_change_batches(restarted, ["id"], binlog_offset, ["v", "log_file", "log_pos"]),
                     checkpoint)
    state = sm.change_state(Target(spark, root), ["id"], ["v", "log_file", "log_pos"])
    live = {r.id: r.v for r in cdc.live_rows(state).collect()}
    assert live == {k: e[4] for k, e in brute_latest(EVENTS).items() if e[2] != "d"}
    batch = cdc.apply_changes(spark.createDataFrame(EVENTS, SCHEMA), ["id"], binlog_offset(), ["v"])
    assert live == {r.id: r.v for r in batch.collect()}


def test_replayed_micro_batch_changes_nothing(spark, folders):
    _, _, root = folders
    target = Target(spark, root, "orders")
    handler = sm.apply_change_batches(target, ["id"], binlog_offset, ["v"])
    first, second = arrival_steps()
    handler(spark.createDataFrame(first, SCHEMA), 0)
    handler(spark.createDataFrame(second, SCHEMA), 1)
    before = sorted(target.read().collect())
    handler(spark.createDataFrame(second, SCHEMA), 1)
    assert target.current_version() == 2
    assert sorted(target.read().collect()) == before


@pytest.mark.parametrize("compact_every", [1, 2, 3, 100])
def test_compaction_keeps_the_folded_state(spark, folders, compact_every):
    _, _, root = folders
    target = Target(spark, root, "orders")
    handler = sm.apply_change_batches(target, ["id"], binlog_offset, ["v"], compact_every=compact_every)
    ordered = sorted(EVENTS, key=lambda e: e[6])
    for i in range(0, len(ordered), 3):
        handler(spark.createDataFrame(ordered[i:i + 3], SCHEMA), i // 3)
    kinds = [v.kind for v in target.versions()]
    if compact_every <= len(kinds):
        assert "full" in kinds
    live = {r.id: r.v for r in cdc.live_rows(sm.change_state(target, ["id"], ["v"])).collect()}
    assert live == {k: e[4] for k, e in brute_latest(EVENTS).items() if e[2] != "d"}


def test_state_store_latest_per_key(spark, folders):
    landing, checkpoint, root = folders
    schema = spark.createDataFrame([], SCHEMA).schema
    updates = Target(spark, root, "updates")
    first, second = arrival_steps()
    for step, rows in (("1", first), ("2", second)):
        land(spark, rows, os.path.join(landing, f"step={step}"))
        agg = sm.latest_by_key(sm.stream_files(spark, landing, schema, recursiveFileLookup="true"),
                               ["id"], binlog_offset(), ["v"])
        sm.run_available(agg, sm.fold_state_batches(updates, ["id"], ["v"], compact_every=2), checkpoint,
                         output_mode="update")
    got = {r.id: (r.op, r.v) for r in sm.current_by_key(Target(spark, root).read(), ["id"], ["v"]).collect()}
    assert got == {k: (e[2], e[4]) for k, e in brute_latest(EVENTS).items() if e[2] != "d"}
    state = sm.latest_state(spark, checkpoint, ["id"], ["v"])
    assert {r.id: (r.op, r.v) for r in state.collect()} == {k: (e[2], e[4]) for k, e in brute_latest(EVENTS).items()}


def test_dropped_files_are_read_once(spark, folders):
    landing, checkpoint, root = folders
    target = Target(spark, root, "lines")
    lines = spark.createDataFrame([(f"f{i % 3}", i, f"line {i}") for i in range(30)],
                                  "file_path string, line_no bigint, line string")
    for step in ("f0", "f1", "f2"):
        lines.where(F.col("file_path") == step).coalesce(1).write.mode("append").parquet(
            os.path.join(landing, f"drop={step}"))
        stream = sm.stream_files(spark, landing, lines.schema, recursiveFileLookup="true")
        sm.run_available(stream, sm.append_batches(target), checkpoint)
    got = Target(spark, root).read()
    assert got.count() == 30 and sorted(got.collect()) == sorted(lines.collect())


def test_continuous_apply_after_a_seeded_offset(spark, folders):
    landing, checkpoint, root = folders
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, EVENTS, os.path.join(landing, "step=1"))
    seed = cdc.binlog_position("srcdb-bin.2", 10)
    changes = cdc.read_changes_after(sm.stream_files(spark, landing, schema, recursiveFileLookup="true"), seed,
                                     binlog_offset())
    target = Target(spark, root, "orders")
    query = sm.start(changes, sm.apply_change_batches(target, ["id"], binlog_offset, ["v"]), checkpoint, "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    live = {r.id: r.v for r in cdc.live_rows(sm.change_state(Target(spark, root), ["id"], ["v"])).collect()}
    after = [e for e in EVENTS if (int(e[0].rsplit(".", 1)[1]), e[1]) > (2, 10)]
    assert live == {k: e[4] for k, e in brute_latest(after).items() if e[2] != "d"}


def test_stream_into_a_loaded_target_keeps_every_batch(spark, tmp_path):
    target = Target(spark, str(tmp_path / "target"))
    rows = spark.range(8)
    target.write(rows.where("id < 3"), "full")
    first, second = sm.append_batches(target, "one"), sm.append_batches(target, "two")
    for _ in range(2):  # the second time is a replay
        first(rows.where("id >= 3 AND id < 6"), 0)
    second(rows.where("id >= 6"), 0)  # another checkpoint counts from 0 again
    assert sorted(r.id for r in target.read().collect()) == list(range(8))
