"""Stored markers, required columns, conditions and loops, widening merges, and histories of hot keys, on small rows."""

import datetime as dt
import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from flowload.operators import flows as fl, history, load as ld, steps as st, sync
from flowload.operators.mapping import ColumnDelta, map_columns
from flowload.spec import DateRange, Epoch, RunningNumber, TableSpec
from flowload.streaming import stream as sm

DAY = dt.datetime(2025, 1, 1)


def target(spark, path, name="t"):
    return ld.Target(spark, str(path / name), name)


def failing(*_):
    raise ld.LoadError("no connection")


@pytest.mark.parametrize("moves_on", [False, True])
def test_numeric_markers_leave_no_gap_and_no_overlap(spark, tmp_path, moves_on):
    spec = TableSpec("t", "incremental", "n", running_number=RunningNumber(), loading_mode="append", update_increment_on_failures=moves_on)
    loaded = target(spark, tmp_path)
    runs = [sync.run_table(spark.createDataFrame([(i,) for i in [*range(top), None]], "n long"), loaded, spec, load=load)
            for top, load in [(3, sync.load_batch), (5, failing), (5, sync.load_batch), (9, sync.load_batch), (9, sync.load_batch)]]
    assert [r.status for r in runs] == ["succeeded", "failed", "succeeded", "succeeded", "succeeded"]
    assert [r.marker for r in runs] == [2, 4 if moves_on else 2, 4, 8, 8]
    assert sorted(r.n for r in loaded.read().collect()) == [n for n in range(9) if not moves_on or n not in (3, 4)]
    assert [r.rows_after for r in runs] == [3, 3, 3 if moves_on else 5, 7 if moves_on else 9, 7 if moves_on else 9]


def test_an_epoch_run_starts_after_its_marker(spark, tmp_path):
    spec = TableSpec("t", "incremental", "e", epoch=Epoch(start_value=10), loading_mode="append")
    rows = spark.createDataFrame([(0,), (5,), (10,), (11,), (None,)], "e long")
    loaded = target(spark, tmp_path)
    assert [sync.run_table(rows, loaded, spec).rows_extracted for _ in range(2)] == [2, 0]


def test_a_failed_table_keeps_target_and_marker_and_the_others_go_on(spark, tmp_path):
    since = DateRange(start_date="2025-01-01")
    specs = [TableSpec("a", "incremental", "at", date_range=since, keys=("id",), columns=[ColumnDelta("v", mode="REQUIRED")]),
             TableSpec("b", loading_mode="overwrite")]
    first, second = [(1, DAY, "x"), (2, DAY, None)], [(1, DAY, "x"), (2, DAY, "y")]
    targets = {name: target(spark, tmp_path, name) for name in "ab"}
    results = []
    for rows in (first, second):
        frame = spark.createDataFrame(rows, "id long, at timestamp_ntz, v string")
        results.append(sync.run_tables({"a": frame, "b": frame}, targets, specs, "2025-02-01"))
    (status, (a, b)), (later, (a2, _)) = results
    assert (status, a.status, a.rows_extracted, a.rows_after, a.marker, b.status) == ("partially succeeded", "failed", 2, 0, "2025-01-01", "succeeded")
    assert "v" in a.error and later == "succeeded" and a2.rows_after == 2


def test_required_columns_stop_a_null(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, v string")
    assert map_columns(rows.where("id = 1"), [ColumnDelta("v", alias="w", mode="REQUIRED")]).collect()[0].w == "a"
    with pytest.raises(Exception, match="REQUIRED column w holds nulls"):
        map_columns(rows, [ColumnDelta("v", alias="w", mode="REQUIRED")]).collect()


def test_conditions_and_loops(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, n int")
    loop = fl.ForEach("key", ["a", "none", "b"], [
        fl.Step("own", "select * from {rows} where k = :key"),
        fl.Condition(fl.has_rows("own"), [st.Branch("equals", 0, "skip")]),
        fl.Step("sum", "select sum(n) as total from {own}")])
    bad = fl.Step("bad", "select cast(k as int) as code from {rows}", disable_errors=True)
    known, log = fl.run_flow(spark, [bad, loop, fl.Step("after", "select 1 as one")], inputs={"rows": rows})
    assert log == [("bad", 0, None, "failed", None), ("own", 1, "a", "succeeded", 2), ("sum", 1, "a", "succeeded", 1),
                   ("own", 2, "none", "succeeded", 0), ("sum", 2, "none", "skipped", None), ("own", 3, "b", "succeeded", 1),
                   ("sum", 3, "b", "succeeded", 1), ("after", 0, None, "succeeded", 1)]
    assert set(known) == {"rows", "after"}
    stop = fl.Condition(fl.has_rows("bad"), [st.Branch("equals", 0, "stop")])
    assert [s.status for s in fl.run_flow(spark, [stop, loop], inputs={"rows": rows})[1]] == ["skipped"] * 6
    with pytest.raises(st.FlowFailed) as failed:
        fl.run_flow(spark, [bad, fl.Condition(fl.has_rows("bad"), [st.Branch("equals", 0, "fail")])], inputs={"rows": rows})
    assert [s.step for s in failed.value.log] == ["bad"]


def test_a_flow_without_own_variables_gets_those_of_the_environment(spark):
    rows = [(1, "environment", None, "days", "5", DAY), (2, "flow", "other", "days", "9", DAY)]
    variables = spark.createDataFrame(rows, "var_id long, scope string, flow_name string, var_name string, var_value string, updated_at timestamp_ntz")
    found, _ = st.resolve_variables(variables, ["mine"])
    assert {(r.flow_name, r.var_value) for r in found.collect()} == {("mine", "5"), ("other", "9")}


@pytest.mark.parametrize("method", ["merge", "delete_insert", "switch_tables", "insert_on_conflict"])
def test_merges_keep_every_digit_or_are_refused(spark, tmp_path, method):
    loaded = target(spark, tmp_path)
    ld.load_overwrite(loaded, spark.createDataFrame([(1, 5, decimal.Decimal("1.50"))], "id int, n int, d decimal(12,2)"))
    batch = spark.createDataFrame([(2 ** 40, 2 ** 53 + 1, decimal.Decimal("1.2345"))], "id long, n long, d decimal(18,4)")
    ld.load_merge(loaded, batch, ["id"], method)
    assert sorted(map(tuple, loaded.read().collect())) == [(1, 5, decimal.Decimal("1.5")), (2 ** 40, 2 ** 53 + 1, decimal.Decimal("1.2345"))]
    for column in ("n double", "n string", "n date"):
        with pytest.raises(ld.LoadError, match="column n"):
            ld.load_merge(loaded, spark.createDataFrame([(1, None)], f"id int, {column}"), ["id"], method)


def test_partition_merges_take_one_row_of_a_repeated_key(spark, tmp_path):
    batch = spark.createDataFrame([(1, "m", 1), (1, "m", 2), (2, "m", 3)], "id int, month string, v int")
    for i in range(2):
        ld.merge_partitions(spark, str(tmp_path / "p"), batch, ["id"], ["month"], str(tmp_path / f"s{i}"))
    assert sorted((r.id, r.v) for r in spark.read.parquet(str(tmp_path / "p")).collect()) == [(1, 2), (2, 3)]


def test_a_named_stream_with_a_new_checkpoint_loses_and_repeats_nothing(spark, tmp_path):
    landing, loaded = str(tmp_path / "landing"), target(spark, tmp_path)

    def run(rows, schema, checkpoint):
        folder = os.path.join(landing, checkpoint)
        spark.createDataFrame(rows, schema).write.parquet(folder)
        stream = sm.stream_files(spark, landing, spark.createDataFrame([], schema).schema, recursiveFileLookup="true")
        sm.run_available(stream, sm.append_batches(loaded, stream="named", event=["id"]), str(tmp_path / f"checkpoint-{checkpoint}"))

    run([(i, i) for i in range(3)], "id long, v int", "a")
    run([(i, i) for i in range(3, 8)], "id long, v int", "b")
    assert sorted(map(tuple, loaded.read().collect())) == [(i, i) for i in range(8)]
    late = spark.createDataFrame([(8, 2 ** 40, "new")], "id long, v long, more string")
    sm.append_batches(loaded, event=["id"])(late, 0)
    assert {tuple(r) for r in loaded.read().where("id > 6").collect()} == {(7, 7, None), (8, 2 ** 40, "new")}


def test_history_of_a_hot_key_equals_a_plain_replay(spark):
    draw = random.Random(2)
    events = [(draw.choice([1, 1, 1, 2, 3]), i // 40, i % 40, draw.choice("ccuuurd"), draw.choice([None, "x", "y"]), DAY + dt.timedelta(i)) for i in range(400)]
    want, current = [], {}
    for key, *_, op, value, at in events:
        version = current.get(key)
        if version and (op == "d" or version[2] != value):
            version[4] = at
            current[key] = None
        if op != "d" and not current.get(key):
            current[key] = [key, 1 + sum(w[0] == key for w in want), value, at, None]
            want.append(current[key])
    shuffled = events + events[:50]
    draw.shuffle(shuffled)
    rows = spark.createDataFrame(shuffled, "id int, file int, pos int, op string, v string, at timestamp_ntz")
    got = history.version_history(rows, ["id"], F.struct("file", "pos"), F.col("file"), ["v"], "at")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want), key=str)


def test_opaque_offsets_need_an_arrival_sequence(spark):
    rows = spark.createDataFrame([("b:9", 5, "new"), ("a:1", 3, "old"), ("a:1", 7, "old")], "token string, seq long, v string")
    assert sorted(map(tuple, history.first_deliveries(rows, ["token"], "seq").collect())) == [("a:1", 3, "old"), ("b:9", 5, "new")]
    for arrival in (None, "absent"):
        with pytest.raises(ValueError, match="arrival sequence"):
            history.first_deliveries(rows, ["token"], arrival)
