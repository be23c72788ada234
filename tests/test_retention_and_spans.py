"""Removal of old versions, variables kept between runs, and spans of time, on small rows."""

import datetime as dt
import os
import random

import pytest

from flowload.operators import history, load as ld, retention
from flowload.operators.extract import ts_lit
from flowload.operators.variables import FlowVariable, VariableStore

DAY = dt.datetime(2025, 1, 30)


def hours(n):
    return DAY + dt.timedelta(hours=n)


def numbers(spark, *values):
    return spark.createDataFrame([(v, v) for v in values], "id long, v long")


def ids(frame):
    return sorted(r.id for r in frame.collect())


def test_cleanup_keeps_what_staying_versions_share(spark, tmp_path):
    target = ld.Target(spark, str(tmp_path / "t"))
    ld.load_overwrite(target, numbers(spark, 1))
    ld.load_overwrite(target, numbers(spark, 2))
    ld.load_append(target, numbers(spark, 3))
    ld.load_append(target, numbers(spark, 4))
    target.note({"marker": 4})
    # Version 4 consists of the files of versions 2 and 3 too.
    assert retention.remove_unneeded(target, keep=1).versions == [1]
    assert ids(ld.Target(spark, target.root).read()) == [2, 3, 4] and target.latest_info("marker") == 4
    with pytest.raises(ld.LoadError):
        target.as_of(1)


@pytest.mark.parametrize("method", ["merge", "switch_tables"])
def test_cleanup_after_merges(spark, tmp_path, method):
    target = ld.Target(spark, str(tmp_path / "t"))
    for n in range(1, 5):
        ld.load_merge(target, numbers(spark, n), ["id"], method)
    with pytest.raises(ld.LoadError):
        retention.unneeded(target, keep=0)
    with pytest.raises(ld.LoadError):
        retention.unneeded(target, in_use=[9])
    # Another object did not write these files, so it lists them and leaves them alone.
    other = ld.Target(spark, target.root)
    assert retention.unneeded(other, 1, [2]).versions == [1, 3] and retention.remove_unneeded(other, 1, [2]) == ([], [])
    found = retention.remove_unneeded(target, 1, [2])
    assert found.versions == [1, 3] and not any(os.path.exists(path) for path in found.paths)
    assert ids(target.as_of(2).read()) == [1, 2] and ids(target.read()) == [1, 2, 3, 4]
    assert retention.remove_unneeded(target, 1, [2]) == ([], [])
    ld.load_merge(target, numbers(spark, 5), ["id"], method)
    assert ids(target.read()) == [1, 2, 3, 4, 5]


def test_variables_last_from_run_to_run(spark, tmp_path):
    own = [FlowVariable("today", clear_value_on_start=True), FlowVariable("total", 10)]
    store = VariableStore(spark, str(tmp_path), own)
    assert store.run("a", lambda v: {"today": 1, "total": v["total"] + 1}) == {"today": 1, "total": 11}
    store = VariableStore(spark, str(tmp_path), own)
    assert store.start("b") == {"today": None, "total": 11}
    with pytest.raises(ZeroDivisionError):
        store.run("b", lambda v: {"total": 1 / 0})
    with pytest.raises(ValueError):
        store.run("b", lambda v: {"other": 1})
    store.run("b", lambda v: {})
    assert store.run("a", lambda v: {"total": v["total"] + 5}) == {"today": None, "total": 15}  # repeated
    assert sorted(map(tuple, store.history("run string, today long, total long").collect())) == [("a", None, 15), ("b", None, 11)]


def test_gaps_and_overlaps_match_every_hour(spark):
    draw = random.Random(4)
    rows = [(draw.choice("aaab"), s, s + draw.randrange(-1, 9), draw.random() < 0.6) for s in (draw.randrange(1500) for _ in range(260))]
    rows += rows[:9] + [("c", 5, 5, True), ("d", 1, 2, False)]
    spans = spark.createDataFrame([(k, hours(s), hours(e), good) for k, s, e, good in rows], "k string, s timestamp_ntz, e timestamp_ntz, good boolean")
    gaps = history.uncovered_spans(spans.where("good"), ["k"], "s", "e")
    got = {(r.k, r.gap_start, r.gap_end): r.n for r in history.with_overlaps(gaps, spans.where("NOT good"), ["k"], "s", "e", "n").collect()}
    expected = {}
    for key in "abcd":
        covered = sorted({h for k, s, e, good in rows if k == key and good for h in range(s, e)})
        for last, following in zip(covered, covered[1:]):
            if following > last + 1:
                expected[key, hours(last + 1), hours(following)] = sum(
                    k == key and not good and s < e and s < following and e > last + 1 for k, s, e, good in rows)
    assert got == expected and len(got) > 20


def test_one_version_counts_at_each_moment(spark):
    draw = random.Random(8)
    rows = [(draw.randrange(4), draw.choice([None, 1, 2]), draw.choice("xy"), s, draw.choice([None, s + draw.randrange(-2, 12)]))
            for s in (draw.randrange(30) for _ in range(24))]
    versions = spark.createDataFrame([(i, n, t, hours(s), e if e is None else hours(e)) for i, n, t, s, e in rows + rows[:5]],
                                     "id int, seats int, tier string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {}
    for r in history.spans_that_count(versions, ["id"], ["seats", "tier"], ts_lit(hours(40))).collect():
        for h in range(40):
            if r.span_start <= hours(h) < r.span_end:
                assert (r.id, h) not in got
                got[r.id, h] = (r.seats, r.tier)
    expected = {}
    for i in range(4):
        for h in range(40):
            held = [(s, -1 if n is None else n, t) for k, n, t, s, e in rows if k == i and s <= h < (40 if e is None else e)]
            if held:
                _, seats, tier = max(held)
                expected[i, h] = (None if seats < 0 else seats, tier)
    assert got == expected
