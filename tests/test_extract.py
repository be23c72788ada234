"""Extraction windows, chunks, markers, change tracking and system versions on small built rows,
each checked against a brute-force Python evaluation of the same rule."""

import datetime as dt

import pytest

from flowload.operators import extract as ex
from flowload.spec import DateRange, Epoch, RunningNumber, SpecError, TableSpec

D = dt.datetime


@pytest.fixture(scope="module")
def stamps(spark):
    """Timestamps on and around chunk edges, plus nulls and a repeated value."""
    values = [D(2025, 1, 30, 23, 59, 59), D(2025, 1, 31), D(2025, 2, 27, 23), D(2025, 2, 28), D(2025, 3, 30),
              D(2025, 3, 31), D(2025, 3, 31), D(2025, 4, 29, 12), D(2025, 4, 30), D(2025, 5, 31, 0, 0, 0, 1),
              D(2025, 6, 30, 23, 59, 59, 999999), D(2025, 7, 1), None, None, D(2025, 3, 1), D(2025, 3, 3, 23),
              D(2025, 3, 4), D(2025, 3, 31, 12)]
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, ts timestamp_ntz"), values


def test_date_range_half_open_and_inclusive(stamps):
    df, values = stamps
    lo, hi = D(2025, 3, 1), D(2025, 3, 31)
    got = sorted(r.id for r in ex.extract_range(df, "ts", ex.ts_lit(lo), ex.ts_lit(hi)).collect())
    assert got == [i for i, v in enumerate(values) if v is not None and lo <= v < hi]
    got = sorted(r.id for r in ex.extract_range(df, "ts", ex.ts_lit(lo), ex.ts_lit(hi), include_end=True).collect())
    assert got == [i for i, v in enumerate(values) if v is not None and lo <= v <= hi]


@pytest.mark.parametrize("unit,size,lo,hi", [
    ("days", 3, D(2025, 3, 1), D(2025, 4, 1)),
    ("months", 1, D(2025, 1, 31), D(2025, 7, 1)),
    ("weeks", 2, D(2025, 1, 1), D(2025, 7, 2)),
    ("hours", 12, D(2025, 3, 30), D(2025, 4, 1)),
    ("years", 1, D(2024, 2, 29), D(2025, 7, 1)),
])
def test_chunks_partition_the_window(spark, stamps, unit, size, lo, hi):
    df, values = stamps
    chunks = ex.count_by_chunk(df, "ts", lo, hi, unit, size).orderBy("chunk_id").collect()
    assert chunks[0].lo == lo and chunks[-1].hi == hi
    for a, b in zip(chunks, chunks[1:]):
        assert a.hi == b.lo and a.lo < a.hi
    for c in chunks:
        assert c.rows == sum(1 for v in values if v is not None and c.lo <= v < c.hi), c
    assert sum(c.rows for c in chunks) == sum(1 for v in values if v is not None and lo <= v < hi)


def test_month_chunks_clamp_to_month_end(spark, stamps):
    df, _ = stamps
    chunks = ex.count_by_chunk(df, "ts", D(2025, 1, 31), D(2025, 7, 1), "months", 1).orderBy("chunk_id").collect()
    assert [c.lo for c in chunks] == [D(2025, 1, 31), D(2025, 2, 28), D(2025, 3, 31), D(2025, 4, 30),
                                      D(2025, 5, 31), D(2025, 6, 30)]


def test_empty_chunks_count_zero(spark):
    df = spark.createDataFrame([(1, D(2025, 3, 2))], "id bigint, ts timestamp_ntz")
    chunks = ex.count_by_chunk(df, "ts", D(2025, 3, 1), D(2025, 3, 10), "days", 3).orderBy("chunk_id").collect()
    assert [c.rows for c in chunks] == [1, 0, 0]


def test_track_forward_has_no_gap_or_overlap(stamps):
    df, values = stamps
    run1, _, marker = ex.extract_since(df, "ts", None, D(2025, 3, 31), start_date=D(2025, 1, 31))
    assert marker == D(2025, 3, 31)
    run2, _, marker2 = ex.extract_since(df, "ts", marker, D(2025, 7, 1), start_date=D(2025, 1, 31))
    ids = [r.id for r in run1.union(run2).collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == [i for i, v in enumerate(values) if v is not None and D(2025, 1, 31) <= v < D(2025, 7, 1)]
    assert marker2 == D(2025, 7, 1)


def test_running_number_and_epoch(spark):
    rows = [(i, v) for i, v in enumerate([None, 0, 5, 10, 11, 20, 25, -3])]
    df = spark.createDataFrame(rows, "id bigint, x bigint")
    got = sorted(r.x for r in ex.extract_running_number(df, "x", 5, 20, include_end=True).collect())
    assert got == [5, 10, 11, 20]
    got = sorted(r.x for r in ex.extract_running_number(df, "x", None, 20, after_marker=10).collect())
    assert got == [11]
    got = sorted(r.x for r in ex.extract_epoch(df, "x", None, 11).collect())
    assert got == [5, 10]
    with pytest.raises(SpecError):
        ex.extract_epoch(df, "x", 0, 11)


def test_running_number_chunks(spark):
    df = spark.createDataFrame([(v,) for v in [99, 100, 129, 130, 131, 190, 400]], "x bigint")
    got = {(r.chunk_id, r.chunk_lo, r.chunk_hi) for r in ex.chunk_running_number(df, "x", 100, 30).collect()}
    assert got == {(0, 100, 130), (1, 130, 160), (3, 190, 220), (10, 400, 430)}


def test_spec_driven_extract_and_custom_increment(spark):
    df = spark.createDataFrame([(1, None, D(2025, 6, 5)), (2, D(2025, 6, 2), D(2025, 1, 1)),
                                (3, D(2025, 5, 2), D(2025, 6, 9)), (4, None, None)],
                               "id bigint, modified timestamp_ntz, created timestamp_ntz")
    spec = TableSpec(name="t", extract_method="incremental", incremental_field="coalesce(modified, created)",
                     is_custom_incremental=True, date_range=DateRange(start_date="2025-06-01", end_date="2025-07-01"))
    rows, nxt = ex.extract_with_spec(df, spec, as_of="2025-07-01")
    assert sorted(r.id for r in rows.collect()) == [1, 2]
    spec = TableSpec(name="t", extract_method="incremental", incremental_field="id",
                     running_number=RunningNumber(2, 3, include_end_value=True))
    rows, _ = ex.extract_with_spec(df, spec)
    assert sorted(r.id for r in rows.collect()) == [2, 3]
    all_rows, _ = ex.extract_with_spec(df, TableSpec(name="t"))
    assert all_rows.count() == 4


def test_next_marker_rules():
    assert ex.next_date_marker(D(2025, 6, 1), D(2025, 7, 1), True) == D(2025, 7, 1)
    assert ex.next_date_marker(D(2025, 6, 1), D(2025, 7, 1), False) == D(2025, 6, 1)
    assert ex.next_date_marker(D(2025, 6, 1), D(2025, 7, 1), False, update_on_failures=True) == D(2025, 7, 1)


def test_change_tracking_net_operation(spark):
    changes = spark.createDataFrame([
        (1, 3, "I"), (1, 5, "U"),          # net U at 5
        (2, 4, "I"), (2, 4, "U"),          # same version: U beats I
        (3, 6, "U"), (3, 6, "D"),          # same version: D beats U
        (4, 7, "U"),                       # key not in the base table
        (5, 1, "U"),                       # at or below the synced version
        (6, 2, "D"), (6, 8, "I"),          # re-inserted after a delete
    ], "id bigint, change_version bigint, operation string")
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "e"), (6, "f")], "id bigint, v string")
    got = {r.id: (r.change_op, r.change_version, r.v)
           for r in ex.extract_change_tracking(changes, base, ["id"], 1).collect()}
    assert got == {1: ("U", 5, "a"), 2: ("U", 4, "b"), 3: ("D", 6, None), 4: ("D", 7, None), 6: ("I", 8, "f")}


def test_system_versions(spark):
    versions = spark.createDataFrame([
        (1, "free", D(2025, 1, 1), D(2025, 3, 1)), (1, "pro", D(2025, 2, 20), None),   # overlap
        (2, "pro", D(2025, 3, 15), None), (3, "free", D(2024, 1, 1), D(2025, 3, 15)),
    ], "id bigint, tier string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted((r.id, r.tier) for r in ex.extract_as_of(versions, "2025-03-15").collect())
    assert got == [(1, "pro"), (2, "pro")]
    got = sorted((r.id, r.tier) for r in ex.extract_as_of(versions, "2025-02-25").collect())
    assert got == [(1, "free"), (1, "pro"), (3, "free")]
    started = {(r.id, r.tier): r.is_closed for r in ex.extract_versions(versions, "2025-01-01", "2025-03-01").collect()}
    assert started == {(1, "free"): True, (1, "pro"): False}


def test_epoch_bounds_must_be_positive():
    with pytest.raises(SpecError):
        Epoch(-5, 10).validate()
    Epoch(1, 10).validate()


def test_window_bounds_do_not_move_with_the_session_time_zone(spark, stamps):
    df, values = stamps
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark.range(1).select(ex.ts_lit("2025-03-31 00:00:00").alias("t")).first().t == D(2025, 3, 31)
        got = sorted(r.id for r in ex.extract_range(df, "ts", ex.ts_lit("2025-03-31"), ex.ts_lit("2025-04-30")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [i for i, v in enumerate(values) if v is not None and D(2025, 3, 31) <= v < D(2025, 4, 30)]
