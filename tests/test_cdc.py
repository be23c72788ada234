"""Change apply on a small built change log holding out-of-order arrivals, exact re-deliveries,
updates after deletes, null payloads and file names whose numbers sort differently as text.
Every result is compared with a brute-force Python evaluation of the same rule."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowload.functions.offsets import binlog_offset, file_number, lsn_offset, offset_key
from flowload.operators import cdc
from flowload.operators.runs import latest_snapshot

T0 = dt.datetime(2025, 3, 1)
SCHEMA = "log_file string, log_pos bigint, op string, id bigint, v string, modified_on timestamp_ntz, captured_at timestamp_ntz"


def ev(file_no, pos, op, key, v, minute_modified, hour_captured):
    return (f"srcdb-bin.{file_no}", pos, op, key, v, T0 + dt.timedelta(minutes=minute_modified),
            T0 + dt.timedelta(hours=hour_captured))


EVENTS = [
    ev(1, 10, "c", 1, "a1", 0, 0), ev(1, 20, "u", 1, "a2", 5, 1), ev(2, 5, "u", 1, "a3", 9, 2),
    ev(1, 30, "c", 2, "b1", 1, 0), ev(2, 10, "d", 2, None, 20, 2), ev(1, 40, "u", 2, "b-late", 3, 30),
    ev(1, 50, "d", 3, None, 2, 1), ev(3, 1, "u", 3, "c-after-delete", 40, 3),
    ev(1, 60, "c", 4, "d1", 4, 1), ev(1, 60, "c", 4, "d1", 4, 1),
    ev(9, 7, "u", 5, "e9", 30, 4), ev(10, 2, "u", 5, "e10", 31, 4), ev(10, 1, "c", 5, "e-late", 29, 50),
    ev(2, 50, "u", 6, None, 12, 2), ev(1, 70, "c", 6, "f1", 6, 1),
    ev(3, 9, "d", 7, None, 41, 5),
]


def SEQ(e):
    """Offset of a built event: file number, then position."""
    return int(e[0].rsplit(".", 1)[1]), e[1]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(EVENTS, SCHEMA)


def brute_latest(events):
    best = {}
    for e in set(events):
        if e[3] not in best or SEQ(e) > SEQ(best[e[3]]):
            best[e[3]] = e
    return best


def test_apply_changes_hard_deletes(log):
    got = {r.id: r.v for r in cdc.apply_changes(log, ["id"], binlog_offset(), ["v"]).collect()}
    expected = {k: e[4] for k, e in brute_latest(EVENTS).items() if e[2] != "d"}
    assert got == expected
    assert got[5] == "e10" and 2 not in got and got[3] == "c-after-delete" and got[6] is None


def test_apply_changes_soft_deletes(log):
    got = {r.id: (r.v, r._deleted) for r in cdc.apply_changes(log, ["id"], binlog_offset(), ["v"], deletes="soft")
           .collect()}
    expected = {}
    for k, e in brute_latest(EVENTS).items():
        if e[2] == "d":
            earlier = brute_latest([x for x in EVENTS if x[3] == k and x[2] != "d"])
            expected[k] = (earlier[k][4] if k in earlier else None, True)
        else:
            expected[k] = (e[4], False)
    assert got == expected
    assert got[2] == ("b-late", True) and got[7] == (None, True)


def test_snapshot_then_changes(spark, log):
    snapshot = spark.createDataFrame([(1, "s1", "x"), (2, "s2", "y"), (8, "s8", "z")], "id bigint, v string, extra string")
    got = {r.id: (r.v, r.extra) for r in cdc.apply_to_snapshot(snapshot, log, ["id"], binlog_offset(), ["v"]).collect()}
    latest = brute_latest(EVENTS)
    assert got[1] == ("a3", "x") and got[8] == ("s8", "z") and 2 not in got
    assert got[5] == ("e10", None)
    assert set(got) == {1, 8} | {k for k, e in latest.items() if e[2] != "d"}


@pytest.mark.parametrize("order", [0, 1, 2])
def test_folding_batches_in_any_arrival_order_equals_one_apply(spark, order):
    shuffled = list(EVENTS)
    random.Random(order).shuffle(shuffled)
    batches = [shuffled[i:i + 4] for i in range(0, len(shuffled), 4)]
    batches.insert(2, batches[0])  # a batch delivered again
    state = None
    for b in batches:
        state = cdc.merge_state(state, spark.createDataFrame(b, SCHEMA), ["id"], binlog_offset(), ["v"])
        state = spark.createDataFrame(state.collect(), state.schema)
    got = {r.id: r.v for r in cdc.live_rows(state).collect()}
    assert got == {k: e[4] for k, e in brute_latest(EVENTS).items() if e[2] != "d"}
    # tombstones stay in the state with their offset
    tombstones = {r.id: (r._seq.file_no, r._seq.pos) for r in state.where("op = 'd'").collect()}
    assert tombstones == {2: (2, 10), 7: (3, 9)}


def test_late_events_match_brute_force(log):
    got = sorted((r.log_file, r.log_pos) for r in
                 cdc.late_events(log, ["id"], binlog_offset(), F.col("captured_at"),
                                 F.date_trunc("day", F.col("captured_at"))).collect())
    rows = set(EVENTS)
    expected = sorted({(a[0], a[1]) for a in rows
                       if any(b[3] == a[3] and b[6] < a[6] and SEQ(b) > SEQ(a) for b in rows)})
    assert got == expected
    assert ("srcdb-bin.1", 40) in got and ("srcdb-bin.10", 1) in got


def test_consecutive_gaps_match_brute_force(log):
    got = {r.id: (r.changes, r.first_change, r.last_change, r.max_gap_seconds)
           for r in cdc.consecutive_gaps(log.distinct(), ["id"], binlog_offset(), "modified_on",
                                         file_number("log_file")).collect()}
    expected = {}
    for k in {e[3] for e in EVENTS}:
        evs = sorted({e for e in EVENTS if e[3] == k}, key=SEQ)
        gaps = [(b[5] - a[5]).total_seconds() for a, b in zip(evs, evs[1:])]
        expected[k] = (len(evs), evs[0][5], evs[-1][5], max(gaps) if gaps else None)
    assert got == expected


def test_offsets(spark):
    df = spark.createDataFrame([("srcdb-bin.000042", 4), ("a.b.9", 1), ("a.b.10", 1)], "f string, p bigint")
    assert [r.n for r in df.select(file_number("f").alias("n")).collect()] == [42, 9, 10]
    ordered = [r.f for r in df.orderBy(binlog_offset("f", "p")).collect()]
    assert ordered == ["a.b.9", "a.b.10", "srcdb-bin.000042"]
    lsn = spark.createDataFrame([("16/B374D848",), ("0/1",), ("123",)], "l string")
    assert [r.o for r in lsn.select(lsn_offset("l").alias("o")).collect()] == [0x16 * 2 ** 32 + 0xB374D848, 1, 123]
    with pytest.raises(ValueError):
        offset_key("mongodb")
    assert offset_key("mongodb", arrival="seq") is not None


def test_changes_after_and_current_offset(log):
    after = cdc.read_changes_after(log, cdc.binlog_position("srcdb-bin.2", 10), binlog_offset())
    assert sorted(SEQ((r.log_file, r.log_pos)) for r in after.collect()) == \
        sorted(SEQ(e) for e in EVENTS if SEQ(e) > (2, 10))
    row = cdc.current_offset(log).first()
    assert (row.log_file, row.log_pos, row.changes) == ("srcdb-bin.10", 2, len({(e[0], e[1]) for e in EVENTS}))
    assert cdc.latest_offset_after(None) is None


def test_table_status_from_run_log(spark):
    runs = spark.createDataFrame([
        (1, "cdc_a", "t1", "running", T0, T0), (1, "cdc_a", "t1", "succeeded", T0, T0 + dt.timedelta(1)),
        (2, "cdc_a", "t2", "failed", T0, T0), (3, "cdc_a", "t2", "succeeded", T0, T0 - dt.timedelta(1)),
        (3, "cdc_a", "t2", "running", T0, T0),   # an older snapshot said succeeded; the latest is running
    ], "run_id bigint, flow_name string, table_name string, status string, started_at timestamp_ntz, "
       "polled_at timestamp_ntz")
    got = {r.table_name: r.status for r in cdc.table_status(latest_snapshot(runs)).collect()}
    assert got == {"t1": "tracked", "t2": "waiting_for_migration"}
