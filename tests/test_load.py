"""Versioned targets and the merge family on small built rows, checked against brute-force Python
merges, plus the invariants a load must keep: merging twice equals once, an overwrite may read
its own target, a failed load leaves the previous version."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from flowload.operators import load as ld

SCHEMA = "id bigint, name string, amount decimal(12,2), region string"
TARGET_ROWS = [(1, "a", 10, "eu"), (2, "b", None, "us"), (3, "c", 30, None), (4, "d", 40, "eu")]
# batch: updates of 2 and 3 (one payload value null), a new key 5, and key 9 only once
BATCH_SCHEMA = "id bigint, name string, amount decimal(12,2)"
BATCH_ROWS = [(2, "B", 22), (3, "C", None), (5, "E", 50), (9, None, 90)]


def frame(spark, rows, schema):
    from decimal import Decimal
    fixed = [tuple(Decimal(v) if i == 2 and v is not None else v for i, v in enumerate(r)) for r in rows]
    return spark.createDataFrame(fixed, schema)


def as_dicts(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda d: d["id"])


def brute_merge(target, batch, method):
    """Reference merge over dicts keyed by id."""
    t = {r[0]: dict(zip(("id", "name", "amount", "region"), r)) for r in target}
    out = dict(t)
    for r in batch:
        b = dict(zip(("id", "name", "amount"), r))
        if method in ("merge", "insert_on_conflict"):
            row = dict(t.get(b["id"], {"region": None}))
            row.update(b)
        elif method in ("delete_insert", "switch_tables"):
            row = dict(b, region=None)
        elif method == "insert_ignore":
            row = t.get(b["id"], dict(b, region=None))
        out[b["id"]] = row
    return sorted(({k: (float(v) if k == "amount" and v is not None else v) for k, v in r.items()}
                   for r in out.values()), key=lambda d: d["id"])


def normalised(df):
    return [{k: (float(v) if k == "amount" and v is not None else v) for k, v in d.items()} for d in as_dicts(df)]


@pytest.fixture
def target(spark, tmp_path):
    t = ld.Target(spark, str(tmp_path / "target"), "t")
    ld.load_overwrite(t, frame(spark, TARGET_ROWS, SCHEMA))
    return t


@pytest.mark.parametrize("method,on_conflict", [("merge", "update"), ("insert_on_conflict", "update"),
                                                ("delete_insert", "update"), ("switch_tables", "update"),
                                                ("merge", "nothing")])
@pytest.mark.parametrize("broadcast_bytes", [0, ld.DEFAULT_BROADCAST_BYTES])
def test_merge_methods_match_brute_force(spark, target, method, on_conflict, broadcast_bytes):
    batch = frame(spark, BATCH_ROWS, BATCH_SCHEMA)
    ld.load_merge(target, batch, ["id"], method, on_conflict=on_conflict, broadcast_bytes=broadcast_bytes)
    expected = brute_merge(TARGET_ROWS, BATCH_ROWS, "insert_ignore" if on_conflict == "nothing" else method)
    assert normalised(target.read()) == expected
    assert target.read().columns == ["id", "name", "amount", "region"]


@pytest.mark.parametrize("method", ["merge", "delete_insert", "switch_tables"])
def test_merging_twice_equals_once(spark, target, method):
    batch = frame(spark, BATCH_ROWS, BATCH_SCHEMA)
    ld.load_merge(target, batch, ["id"], method)
    once = normalised(target.read())
    ld.load_merge(target, batch, ["id"], method)
    assert normalised(target.read()) == once


def test_switch_tables_commits_one_link(spark, target):
    before = target.current_version()
    ld.load_merge(target, frame(spark, BATCH_ROWS, BATCH_SCHEMA), ["id"], "switch_tables")
    last = target.versions()[-1]
    assert last.kind == "link" and last.version == before + 1


def test_batch_deduplicated_before_merge(spark, target):
    rows = [(2, "old", 1, dt.datetime(2025, 1, 1)), (2, "new", 2, dt.datetime(2025, 2, 1)),
            (2, "new", 2, dt.datetime(2025, 2, 1)), (7, "x", None, None), (7, "y", 5, dt.datetime(2025, 1, 5))]
    batch = frame(spark, rows, BATCH_SCHEMA + ", ts timestamp_ntz")
    ld.load_merge(target, batch, ["id"], "merge", order=[F.col("ts")])
    got = {r.id: r.name for r in target.read().collect()}
    assert got[2] == "new" and got[7] == "y"


def test_null_keys(spark, target):
    batch = frame(spark, [(None, "n", 1), (1, "A", 11)], BATCH_SCHEMA)
    with pytest.raises(ld.LoadError):
        ld.load_merge(target, batch, ["id"], "merge")
    assert normalised(target.read()) == brute_merge(TARGET_ROWS, [], "merge")
    ld.load_merge(target, batch, ["id"], "merge", null_keys="insert")
    got = target.read()
    assert got.where(F.col("id").isNull()).count() == 1
    assert got.where(F.col("id") == 1).first().name == "A"


def test_merge_with_deletes_and_audit(spark, target):
    batch = frame(spark, [(2, "B", 22), (8, "H", 80)], BATCH_SCHEMA)
    deletes = spark.createDataFrame([(4,), (99,)], "id bigint")
    ld.load_merge(target, batch, ["id"], "merge", deletes=deletes, audit=True)
    assert sorted(r.id for r in target.read().collect()) == [1, 2, 3, 8]
    audit = target.audit_rows().first()
    assert (audit.rows_before, audit.rows_extracted, audit.inserted, audit.updated, audit.deleted,
            audit.rows_after, audit.zero_rows) == (4, 2, 1, 1, 1, 4, False)


def test_overwrite_may_read_its_own_target(spark, target):
    old = target.live_paths()
    ld.load_overwrite(target, target.read().where(F.col("region") == "eu"))
    assert sorted(r.id for r in target.read().collect()) == [1, 4]
    # the old version's files are untouched
    assert spark.read.parquet(*old).count() == len(TARGET_ROWS)


def test_failed_load_keeps_previous_version(spark, target):
    version = target.current_version()
    bad = frame(spark, [(1, "x", 1)], BATCH_SCHEMA).withColumn("amount", F.lit("not a number").cast("int") / 0)
    with pytest.raises(Exception):
        ld.load_overwrite(target, bad.select("id", F.assert_true(F.lit(False)).alias("name")))
    target.refresh()
    assert target.current_version() == version
    assert len(as_dicts(target.read())) == len(TARGET_ROWS)


def test_committed_version_is_not_rewritten(spark, tmp_path):
    t = ld.Target(spark, str(tmp_path / "t"), "t")
    df = spark.createDataFrame([(1,)], "id bigint")
    assert ld.load_append(t, df, version=1) == 1
    assert ld.load_append(t, df, version=1) == 1
    assert t.read().count() == 1
    ld.load_append(t, df)
    assert t.read().count() == 2
    # a second reader sees the same commits
    assert ld.Target(spark, str(tmp_path / "t")).read().count() == 2


def test_dedupe_latest_ties_and_unorderable_columns(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, None, "z"), (1, 5, "b"), (2, None, "q"), (2, None, "p")]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v string")
    got = {r.k: (r.o, r.v) for r in ld.dedupe_latest(df, ["k"], [F.col("o")]).collect()}
    assert got == {1: (5, "b"), 2: (None, "q")}
    with_map = df.withColumn("m", F.create_map(F.col("v"), F.col("o")))
    got = {r.k: r.v for r in ld.dedupe_latest(with_map, ["k"], [F.col("o")]).collect()}
    assert got == {1: "b", 2: "q"}


def test_partitioned_target_takes_appends_and_a_merge(spark, tmp_path):
    t = ld.Target(spark, str(tmp_path / "t"), "t")
    ld.load_overwrite(t, spark.createDataFrame([("007", 1, 10), ("b", 2, 20)], "p string, id int, n int"),
                      partition_by=["p"])
    ld.load_append(t, spark.createDataFrame([("b", 3, 30, "new")], "p string, id int, n int, extra string"))
    ld.load_append(t, spark.createDataFrame([(4, 2 ** 40)], "id int, n bigint"))
    expected = {1: ("007", 10, None), 2: ("b", 20, None), 3: ("b", 30, "new"), 4: (None, 2 ** 40, None)}
    assert {r.id: (r.p, r.n, r.extra) for r in t.read().collect()} == expected
    ld.load_merge(t, spark.createDataFrame([("b", 2, 21), ("c", 5, 50)], "p string, id int, n int"), ["id"])
    expected |= {2: ("b", 21, None), 5: ("c", 50, None)}
    assert {r.id: (r.p, r.n, r.extra) for r in ld.Target(spark, t.root).read().collect()} == expected
    assert any(d.startswith("p=") for d in os.listdir(t.live_paths()[0]))


def test_evolve_append_widens_and_refuses_narrowing(spark, tmp_path):
    t = ld.Target(spark, str(tmp_path / "t"), "t")
    ld.load_overwrite(t, spark.createDataFrame([(1, 10, "x")], "id bigint, n int, s string"))
    ld.evolve_append(t, spark.createDataFrame([(2, 20, 7)], "id bigint, n int, extra bigint"))
    got = sorted(t.read().collect(), key=lambda r: r.id)
    assert t.read().columns == ["id", "n", "s", "extra"]
    assert (got[0].extra, got[1].s, got[1].extra) == (None, None, 7)
    ld.evolve_append(t, spark.createDataFrame([(3, 2 ** 40)], "id bigint, n bigint"))
    assert sorted(r.n for r in t.read().collect()) == [10, 20, 2 ** 40]
    with pytest.raises(ld.LoadError):
        ld.evolve_append(t, spark.createDataFrame([(4, "many")], "id bigint, n string"))
    assert t.read().count() == 3


def test_bad_record_budget(spark):
    df = spark.createDataFrame([(1, False), (2, True), (3, True)], "id bigint, bad boolean")
    good, bad = ld.split_bad_records(df, F.col("bad"), 2)
    assert [r.id for r in good.collect()] == [1] and bad.count() == 2
    with pytest.raises(ld.LoadError):
        ld.split_bad_records(df, F.col("bad"), 1)


def test_chunked_export_and_read_back(spark, tmp_path):
    df = spark.range(0, 2500).withColumn("s", F.concat(F.lit("line,\"quoted\"\n"), F.col("id").cast("string")))
    path = ld.export_files(df.repartition(3), str(tmp_path / "csv"), "csv", compression="gzip", rows_per_file=400)
    back = ld.read_exported(spark, path, df.schema, "csv")
    assert ld.max_rows_per_file(back) <= 400
    assert sorted(back.collect()) == sorted(df.collect())
    assert all(f.endswith(".csv.gz") for f in os.listdir(path) if f.startswith("part-"))


def test_partitioned_load_replaces_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "p")
    base = spark.createDataFrame([(1, "2025-01"), (2, "2025-01"), (3, "2025-02")], "id bigint, month string")
    ld.load_partitioned(base, path, "month")
    ld.load_partitioned(spark.createDataFrame([(9, "2025-02")], "id bigint, month string"), path, "month")
    assert sorted((r.id, r.month) for r in spark.read.parquet(path).collect()) == \
        [(1, "2025-01"), (2, "2025-01"), (9, "2025-02")]


def test_split_and_stage_by_day(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 31, 23)), (2, dt.datetime(2025, 2, 1)),
                                (3, dt.datetime(2025, 2, 1, 5))], "id bigint, ts timestamp_ntz")
    root = ld.stage_by_day(df, str(tmp_path / "zone"), "ts")
    days = sorted(d for d in os.listdir(root) if d.startswith("day="))
    assert days == ["day=2025-01-31", "day=2025-02-01"]
    assert spark.read.parquet(os.path.join(root, "day=2025-02-01")).count() == 2
    root = ld.load_split(df, "events", str(tmp_path / "split"), "ts", "month")
    assert sorted(d for d in os.listdir(root) if d.startswith("target_table=")) == \
        ["target_table=events_202501", "target_table=events_202502"]


def test_reconcile_and_soft_delete(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, None)], "id bigint, v string")
    source = spark.createDataFrame([(2,), (3,), (3,), (None,)], "id bigint")
    kept, removed = ld.reconcile_deletes(target, source, ["id"])
    assert sorted(r.v or "" for r in kept.collect()) == ["", "b", "b2"]
    assert [r.id for r in removed.collect()] == [1]
    flagged = spark.createDataFrame([(1, True), (2, None), (3, False)], "id bigint, is_deleted boolean")
    assert sorted(r.id for r in ld.apply_soft_delete(flagged, "is_deleted").collect()) == [2, 3]
    assert [r.is_deleted for r in ld.apply_soft_delete(flagged, "is_deleted", "flag").orderBy("id").collect()] == \
        [True, False, False]


def test_named_dataframes(spark, tmp_path):
    root = str(tmp_path / "frames")
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    ld.write_dataframe(df, root, "ids")
    ld.write_dataframe(df, root, "ids")
    assert ld.read_dataframe(spark, root, "ids").count() == 2
    ld.write_dataframe(df, root, "ids", "append")
    assert ld.read_dataframe(spark, root, "ids").count() == 4
    with pytest.raises(ld.LoadError):
        ld.read_dataframe(spark, root, "missing")


def test_distribution(spark):
    df = spark.range(0, 1000).withColumn("k", F.col("id") % 7)
    hashed = ld.distribute(df, "hash", ["k"], 5)
    assert hashed.rdd.getNumPartitions() == 5
    tagged = hashed.withColumn("pid", F.spark_partition_id())
    per_key = tagged.groupBy("k").agg(F.countDistinct("pid").alias("p")).collect()
    assert all(r.p == 1 for r in per_key)
    even = ld.distribute(df, "round_robin", partitions=4)
    sizes = even.withColumn("pid", F.spark_partition_id()).groupBy("pid").count().collect()
    # each input partition deals its rows round-robin from its own start, so sizes differ by at
    # most the number of input partitions
    spread = max(r["count"] for r in sizes) - min(r["count"] for r in sizes)
    assert len(sizes) == 4 and spread <= df.rdd.getNumPartitions()
    assert ld.distribute(df) is df
    with pytest.raises(ld.LoadError):
        ld.distribute(df, "round_robin")
    with pytest.raises(ld.LoadError):
        ld.distribute(df, "random", ["k"])


def test_write_layout_from_deltas(spark, tmp_path):
    from flowload.operators.mapping import ColumnDelta, map_columns, write_layout
    df = spark.createDataFrame([(1, "2025-01", "b", 3), (2, "2025-02", "a", 1), (3, "2025-01", "a", 2)],
                               "id bigint, month string, region string, n int")
    deltas = [ColumnDelta("month", alias="period", is_partition=True), ColumnDelta("n", cluster_key=2),
              ColumnDelta("region", cluster_key=1), ColumnDelta("id", is_selected=False, cluster_key=0)]
    partition_by, cluster_by = write_layout(deltas)
    assert (partition_by, cluster_by) == (["period"], ["region", "n"])
    t = ld.Target(spark, str(tmp_path / "t"), "t")
    ld.load_overwrite(t, map_columns(df, deltas), partition_by=partition_by, sort_within=cluster_by)
    assert sorted(d for d in os.listdir(t.live_paths()[0]) if d.startswith("period=")) == \
        ["period=2025-01", "period=2025-02"]
    assert t.read().count() == 3


def test_jdbc_arguments_are_checked(spark):
    from flowload.sources import tables
    df = spark.range(1)
    with pytest.raises(ld.LoadError):
        ld.load_jdbc(df, "jdbc:none", "t", mode="merge")
    with pytest.raises(tables.SourceError):
        tables.read_jdbc_table(spark, "jdbc:none", "t", "id", partitions=0)


def test_partition_scoped_merge(spark, tmp_path):
    path, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    schema = "id bigint, v string, ts int, month string"
    rows = [(1, "a", 0, "2025-01"), (2, "b", 0, "2025-01"), (3, "c", 0, "2025-02"), (4, "d", 0, "2025-03"),
            (5, "e", 0, None)]
    assert ld.merge_partitions(spark, path, spark.createDataFrame(rows, schema), ["id"], ["month"], staging + "0")
    untouched = sorted(os.listdir(os.path.join(path, "month=2025-03")))
    # key 2 arrives twice: the later ts wins
    batch = spark.createDataFrame([(2, "B", 2, "2025-01"), (6, "f", 1, "2025-02"), (7, "g", 1, None),
                                   (2, "B-old", 1, "2025-01")], schema)
    touched = ld.merge_partitions(spark, path, batch, ["id"], ["month"], staging + "1", order=[F.col("ts")])
    assert sorted(touched, key=str) == sorted([("2025-01",), ("2025-02",), (None,)], key=str)
    got = sorted((r.id, r.v, r.month) for r in spark.read.parquet(path).select("id", "v", "month").collect())
    assert got == [(1, "a", "2025-01"), (2, "B", "2025-01"), (3, "c", "2025-02"), (4, "d", "2025-03"),
                   (5, "e", None), (6, "f", "2025-02"), (7, "g", None)]
    # a partition the batch does not touch keeps its files
    assert sorted(os.listdir(os.path.join(path, "month=2025-03"))) == untouched
    with pytest.raises(ld.LoadError):
        ld.merge_partitions(spark, path, spark.createDataFrame([(None, "x", 0, "2025-01")], schema),
                            ["id"], ["month"], staging + "2")


def test_hot_partition_value_is_split_across_tasks(spark, tmp_path):
    # one day holds most rows, one value is null
    rows = [(i, "2025-01-01" if i % 4 else ("2025-01-02" if i % 8 else None)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id bigint, day string")
    spread = ld.spread_by_partition(df, ["day"], rows_per_file=500)
    tagged = spread.withColumn("pid", F.spark_partition_id())
    tasks = {r.day: r.n for r in tagged.groupBy("day").agg(F.countDistinct("pid").alias("n")).collect()}
    assert tasks["2025-01-01"] >= 4 and tasks["2025-01-02"] == 1 and tasks[None] == 1
    assert sorted(tuple(r) for r in spread.collect()) == rows
    root = ld.stage_by_day(df.withColumn("ts", F.to_timestamp_ntz(F.coalesce("day", F.lit("2025-01-03")))),
                           str(tmp_path / "zone"), "ts", rows_per_file=500)
    hot = [f for f in os.listdir(os.path.join(root, "day=2025-01-01")) if f.endswith(".parquet")]
    assert len(hot) >= 4
    assert spark.read.parquet(root).count() == 4000


def test_many_small_partition_values_share_tasks(spark, tmp_path):
    df = spark.range(600).selectExpr("id", "id div 2 AS day")
    spread = ld.spread_by_partition(df, ["day"])
    assert spread.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread.write.partitionBy("day").parquet(str(tmp_path / "days"))
    files = [f for _, _, names in os.walk(tmp_path / "days") for f in names if f.endswith(".parquet")]
    assert len(files) == 300 and spark.read.parquet(str(tmp_path / "days")).count() == 600


def test_rolling_repull_merge(spark, tmp_path):
    from flowload.plans.loads import rolling_merge
    d = dt.date(2025, 6, 1)

    def pulled(hour):
        return dt.datetime(2025, 6, 10, hour)

    schema = ("report_date date, campaign_id bigint, ad_id bigint, impressions bigint, link_clicks bigint, "
              "spend double, conversions double, currency string, pulled_at timestamp_ntz")
    rows = [(d, 1, 10, 100, 5, 1.0, None, "USD", pulled(1)),
            (d, 1, 10, 100, 7, 1.0, 2.0, "USD", pulled(5)),            # later pull revises clicks
            (d - dt.timedelta(40), 1, 10, 50, 1, 0.5, 1.0, "USD", pulled(1)),   # outside the 30 days
            (d + dt.timedelta(1), 2, 20, 10, 1, 0.1, None, "EUR", pulled(2))]
    source = spark.createDataFrame(rows, schema)
    target = ld.Target(spark, str(tmp_path / "ads"), "ads")
    rolling_merge(target, source, d + dt.timedelta(2))
    got = {(r.report_date, r.ad_id): (r.link_clicks, r.conversions) for r in target.read().collect()}
    assert got == {(d, 10): (7, 2.0), (d + dt.timedelta(1), 20): (1, None)}
    # an older pull landing later does not replace the stored figures
    late = spark.createDataFrame([(d, 1, 10, 100, 3, 1.0, 0.0, "USD", pulled(0))], schema)
    rolling_merge(target, late, d + dt.timedelta(3))
    assert {(r.report_date, r.ad_id): r.link_clicks for r in target.read().collect()}[(d, 10)] == 7


def test_spread_handles_map_columns(spark):
    df = spark.createDataFrame([(i, "a" if i % 5 else "b", {"k": i}) for i in range(200)],
                               "id bigint, day string, attrs map<string, bigint>")
    spread = ld.spread_by_partition(df, ["day"], rows_per_file=50)
    assert spread.count() == 200 and spread.columns == df.columns


def test_history_lists_every_commit(spark, target):
    ld.load_merge(target, frame(spark, BATCH_ROWS, BATCH_SCHEMA), ["id"], "switch_tables", info={"marker": "m1"})
    rows = target.history().orderBy("version").collect()
    assert [(r.version, r.kind) for r in rows] == [(1, "full"), (2, "link")]
    assert json.loads(rows[1].info) == {"marker": "m1"} and rows[0].info is None
