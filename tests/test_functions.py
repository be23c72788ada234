"""Smaller building blocks on built rows: global row numbers, file readers, schema alignment,
audits, mapping documents, version history and offsets of other source families."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F, types as T

from flowload.functions.offsets import offset_key
from flowload.functions.ranking import global_row_number
from flowload.operators import extract as ex, load as ld, runs as rl
from flowload.sources.files import read_delimited, read_files


def test_global_row_number_follows_the_order(spark):
    rnd = random.Random(7)
    # a value repeated many times, so one range holds a large share of the rows
    values = [rnd.randint(0, 50) for _ in range(1500)] + [13] * 1500
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    got = global_row_number(df, ["v", "id"], "rn", partitions=6).collect()
    expected = {i: n for n, (v, i) in enumerate(sorted((v, i) for i, v in enumerate(values)), start=1)}
    assert {r.id: r.rn for r in got} == expected


def test_read_delimited_keeps_bad_rows_in_the_corrupt_column(spark, tmp_path):
    path = tmp_path / "in.csv"
    # made-up records for the test
    path.write_text('id,name,amount\n1,"Ann, A.",1.50\n2,"multi\nline",2\nx,bad,3\n4,short\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("amount", T.DoubleType())])
    rows = {r.id: r for r in read_delimited(spark, str(path), schema).collect()}
    assert rows[1].name == "Ann, A." and rows[1].amount == 1.5 and rows[1]._corrupt is None
    assert rows[2].name == "multi\nline"
    assert rows[None]._corrupt.startswith("x,bad")
    assert rows[4]._corrupt == "4,short"
    again = read_files(spark, str(path), "csv", schema, header="true", multiLine="true")
    assert again.count() == 4


def test_align_schema_without_new_columns(spark):
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType())])
    batch = spark.createDataFrame([(1, 2, "x")], "id int, n int, extra string")
    out = ld.align_schema(batch, target, add_new_columns=False)
    assert out.columns == ["id", "n"] and out.schema["id"].dataType == T.LongType()
    with pytest.raises(ld.LoadError):
        ld.align_schema(spark.createDataFrame([("a",)], "id string"), target)


def test_run_log_load_audit(spark):
    before = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    batch = spark.createDataFrame([(2,), (4,), (4,)], "id bigint")
    after = spark.createDataFrame([(1,), (2,), (4,)], "id bigint")
    row = rl.load_audit(spark, "t", before, batch, after, ["id"]).first()
    assert (row.rows_before, row.rows_extracted, row.inserted, row.updated, row.deleted, row.rows_after) == \
        (3, 3, 1, 1, 1, 3)
    first = rl.load_audit(spark, "t", None, batch, batch.distinct(), ["id"]).first()
    assert (first.rows_before, first.inserted, first.updated) == (0, 2, 0)


def test_versions_from_events(spark):
    t = dt.datetime(2025, 1, 1)
    events = spark.createDataFrame([(1, t, "a"), (1, t + dt.timedelta(1), "b"), (2, t, "x"), (1, t + dt.timedelta(3), "c")],
                                   "id bigint, ts timestamp_ntz, v string")
    got = {(r.id, r.v): (r.valid_from, r.valid_to) for r in ex.versions_from_events(events, ["id"], "ts").collect()}
    assert got == {(1, "a"): (t, t + dt.timedelta(1)), (1, "b"): (t + dt.timedelta(1), t + dt.timedelta(3)),
                   (1, "c"): (t + dt.timedelta(3), None), (2, "x"): (t, None)}


def test_offset_families(spark):
    df = spark.createDataFrame([("0x0000002A000001F00003", 7, 3), ("0x0000002A000001E00009", 5, 1)],
                               "lsn string, scn bigint, seq bigint")
    ordered = [r.scn for r in df.orderBy(offset_key("mssql", lsn="lsn")).collect()]
    assert ordered == [5, 7]
    assert [r.scn for r in df.orderBy(offset_key("oracle", scn="scn")).collect()] == [5, 7]
    assert [r.scn for r in df.orderBy(offset_key("mysql_gtid", arrival="seq")).collect()] == [5, 7]
    with pytest.raises(ValueError):
        offset_key("db2")


def test_versions_across_buckets_match_brute_force(spark):
    rnd = random.Random(3)
    t = dt.datetime(2025, 1, 1)
    # one key with a long history across many days, others short
    rows = [(1 if i % 2 else rnd.randint(2, 9), t + dt.timedelta(hours=rnd.randint(0, 24 * 20), seconds=i), i)
            for i in range(400)]
    events = spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, n bigint")
    got = {r.n: r.valid_to for r in ex.versions_from_events(events, ["id"], "ts").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for a, nxt in zip(mine, mine[1:] + [None]):
            expected[a[2]] = nxt[1] if nxt else None
    assert got == expected
