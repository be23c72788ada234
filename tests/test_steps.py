"""Logic-flow steps, user Python steps and run-log reports on small built rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowload.operators import flows as fl, pystep, runs as rl, steps as st

T0 = dt.datetime(2025, 3, 1)


def test_multi_value_parsing_names_the_variable():
    assert st.parse_multi_value("v", '["a", " B "]') == ["a", " B "]
    with pytest.raises(st.StepError, match="'countries'"):
        st.parse_multi_value("countries", "DE,FR")
    with pytest.raises(st.StepError, match="'ids'"):
        st.parse_multi_value("ids", "[1, 2]")


def test_values_rows_and_errors(spark):
    variables = spark.createDataFrame([(1, '["a","b"]'), (2, "[]"), (3, "not json"), (4, '{"a": 1}'),
                                       (5, '[" x ", "X"]')], "var_id bigint, var_value string")
    good, bad = st.values_rows(variables, keep=["var_id"])
    assert sorted(tuple(r) for r in good.collect()) == [(1, 0, "a"), (1, 1, "b"), (5, 0, " x "), (5, 1, "X")]
    assert sorted(r.var_id for r in bad.collect()) == [3, 4]


def test_bound_values_are_data_not_sql(spark):
    df = spark.createDataFrame([(1, "paid"), (2, "x' or 1=1"), (3, "shipped")], "id bigint, status string")
    sql = "select id from {t} where status = :s"
    assert [r.id for r in st.bind(spark, sql, {"s": "x' or 1=1"}, t=df).collect()] == [2]
    assert st.bind(spark, sql, {"s": "nothing' or '1'='1"}, t=df).count() == 0
    many = "select id from {t} where array_contains(:ss, status) order by id"
    assert [r.id for r in st.bind(spark, many, {"ss": ["paid", "shipped"]}, t=df).collect()] == [1, 3]
    assert st.bind(spark, many, {"ss": []}, t=df).count() == 0


def test_guard_takes_first_true_branch():
    branches = [st.Branch("less_than", 1, "fail"), st.Branch("greater_than", "1000000", "stop")]
    assert st.guard(0, branches) == "fail"
    assert st.guard(5, branches) == "run"
    assert st.guard(2000000, branches) == "stop"
    assert st.guard(None, branches, otherwise="skip") == "skip"
    assert st.compare_values("10", "greater_than", "9")          # numbers compare as numbers
    assert not st.compare_values("b10", "greater_than", "b9")    # text compares as text
    assert st.compare_values("2.0", "equals", 2)


def test_route_first_match_with_null_operands(spark):
    df = spark.createDataFrame([(1, "cancelled", 5000.0, "EUR"), (2, "paid", None, None), (3, "paid", 1000.0, "USD"),
                                (4, "Cancelled", 1.0, "usd"), (5, "paid", 10.0, "USD")],
                               "id bigint, status string, amount double, currency string")
    branches = [st.Branch("equals", "cancelled", "void", "status"),
                st.Branch("greater_than_or_equal", 1000, "large", "amount"),
                st.Branch("not_equals", "USD", "foreign", "currency")]
    got = {r.id: r.route for r in st.route(df, branches, "normal").collect()}
    assert got == {1: "void", 2: "normal", 3: "large", 4: "foreign", 5: "normal"}


def test_chain_error_policy_and_names(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    chain = [fl.Step("s1", "select id from {orders} where id > :min"),
             fl.Step("s2", "select missing from {orders}", disable_errors=True),
             fl.Step("s3", "select * from {orders}", is_enabled=False),
             fl.Step("s4", lambda spark_, out: out["s1"].agg(F.count(F.lit(1)).alias("n")))]
    outputs, log = fl.run_flow(spark, chain, {"min": 1}, inputs={"orders": orders})
    assert [(s.step, s.status, s.rows) for s in log] == [("s1", "succeeded", 2), ("s2", "failed", None), ("s3", "skipped", None), ("s4", "succeeded", 1)]
    assert outputs["s4"].first().n == 2 and "s2" not in outputs
    with pytest.raises(st.StepError, match="s2"):
        fl.run_flow(spark, [fl.Step("s2", "select missing from {orders}")], inputs={"orders": orders})


def test_sql_script_returns_last_statement(spark):
    df = spark.createDataFrame([(1, 5), (2, 50)], "id bigint, n int")
    script = "DECLARE lo INT DEFAULT 10; SET lo = lo * 2; SELECT id FROM {t} WHERE n > lo;"
    assert [r.id for r in st.bind(spark, "BEGIN " + script + " END", None, t=df).collect()] == [2]
    assert [r.x for r in st.sql_script(spark, "DECLARE x INT DEFAULT 3; SELECT x + 1 AS x;").collect()] == [4]


def test_scalar_and_multi_value_variables(spark):
    df = spark.createDataFrame([(1, "USD"), (2, "usd"), (3, None), (4, "USD")], "id bigint, c string")
    assert st.sql_to_scalar(df.agg(F.max("id"))) == 4
    with pytest.raises(st.StepError):
        st.sql_to_scalar(df.select("c"))
    with pytest.raises(st.StepError):
        st.sql_to_scalar(df.where("false").select("c"))
    with pytest.raises(st.StepError):
        st.sql_to_scalar(df)
    assert sorted(r.value for r in st.sql_to_values(df.select("c")).collect()) == ["USD", "usd"]


def test_variable_resolution(spark):
    rows = [(1, "environment", None, "region", "eu", T0), (2, "environment", None, "Region", "us", T0),
            (3, "flow", "f1", "region", "apac", T0), (4, "flow", "f1", "region", "latam", T0 + dt.timedelta(1)),
            (5, "flow", "f2", "only_f2", "x", T0), (6, "environment", None, "bad.name", "x", T0),
            (7, "flow", "f2", "$cost", "x", T0)]
    variables = spark.createDataFrame(rows, "var_id bigint, scope string, flow_name string, var_name string, "
                                            "var_value string, updated_at timestamp_ntz")
    resolved, rejected = st.resolve_variables(variables)
    got = {(r.flow_name, r.var_name): (r.var_value, r.origin) for r in resolved.collect()}
    assert got == {("f1", "region"): ("latam", "flow"), ("f1", "Region"): ("us", "environment"),
                   ("f2", "region"): ("eu", "environment"), ("f2", "Region"): ("us", "environment"),
                   ("f2", "only_f2"): ("x", "flow")}
    assert sorted(r.var_id for r in rejected.collect()) == [6, 7]


def test_for_each_value_counts_every_value(spark):
    values = spark.createDataFrame([("DE",), ("FR",), ("DE",), ("XX",)], "value string")
    data = spark.createDataFrame([(1, "DE", True), (2, "de", False), (3, "FR", False), (4, None, True)],
                                 "id bigint, country string, deleted boolean")
    got = {r.value: (r.n, r.gone) for r in st.for_each_value(
        values, data, "value", "country", [F.count(F.lit(1)).alias("n"), F.count_if("deleted").alias("gone")]).collect()}
    assert got == {"DE": (1, 1), "FR": (1, 0), "XX": (0, 0)}


def stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per-key count, smallest and largest value of a batch."""
    g = pdf.groupby("k", dropna=False, sort=False)
    out = g.agg(n=("x", "size"), lo=("x", "min"), hi=("x", "max")).reset_index()
    out["k"] = out["k"].astype("Int64")
    return out[["k", "n", "lo", "hi"]]


def combine(pdf: pd.DataFrame) -> pd.DataFrame:
    g = pdf.groupby("k", dropna=False, sort=False)
    out = g.agg(n=("n", "sum"), lo=("lo", "min"), hi=("hi", "max")).reset_index()
    out["k"] = out["k"].astype("Int64")
    return out[["k", "n", "lo", "hi"]]


def test_group_step_split_equals_whole_groups(spark):
    # one key holds most rows, one key is null
    rows = [(7 if i % 3 else (None if i % 7 == 0 else i % 11), float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, x double").repartition(6)
    schema = "k bigint, n bigint, lo double, hi double"
    whole = pystep.python_group_step(df, ["k"], stats, schema)
    split = pystep.python_group_step(df, ["k"], stats, schema, combine=combine)

    def rows(frame):
        return sorted((tuple(r) for r in frame.collect()), key=lambda t: (t[0] is None, t[0] or 0))

    expected = rows(df.groupBy("k").agg(F.count(F.lit(1)), F.min("x"), F.max("x")))
    assert rows(whole) == expected
    assert rows(split) == expected
    # small Arrow batches and early compaction: keys span batches on both sides of the shuffle
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        many = spark.createDataFrame([(i % 97 if i % 3 else 7, float(i)) for i in range(5000)], "k bigint, x double")
        small = pystep.python_group_step(many.repartition(5), ["k"], stats, schema, combine=combine, compact_rows=40)
        assert rows(small) == rows(many.groupBy("k").agg(F.count(F.lit(1)), F.min("x"), F.max("x")))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_map_step(spark):
    df = spark.createDataFrame([(1, " A@B.io "), (2, None), (3, "no-at")], "id bigint, e string")

    def lower(pdf):
        return pd.DataFrame({"id": pdf["id"], "e": pdf["e"].map(lambda s: None if s is None else s.strip().lower())})

    got = {r.id: r.e for r in pystep.python_map_step(df, lower, "id bigint, e string").collect()}
    assert got == {1: "a@b.io", 2: None, 3: "no-at"}


RUNS_SCHEMA = ("run_id bigint, run_group_id bigint, flow_name string, status string, started_at timestamp_ntz, "
               "ended_at timestamp_ntz, polled_at timestamp_ntz, time_limit_seconds bigint, error_message string")


def run(run_id, group, status, seconds=None, limit=None, polled=0):
    end = None if seconds is None else T0 + dt.timedelta(seconds=seconds)
    return (run_id, group, "flow", status, T0, end, T0 + dt.timedelta(minutes=polled), limit, None)


def test_group_status_rules(spark):
    rows = [run(1, 1, "succeeded"), run(2, 1, " SUCCEEDED"),
            run(3, 2, "failed"), run(4, 2, "Failed "),
            run(5, 3, "failed"), run(6, 3, "canceled"), run(7, 3, "succeeded"),
            run(8, 4, "succeeded"), run(9, 4, "running"),
            run(10, 5, "warning"), run(11, 5, "succeeded"), run(12, 5, "timeout_unknown"),
            run(13, 6, "skipped"), run(14, 6, "canceled"),
            run(15, 7, "running", polled=0), run(15, 7, "succeeded", polled=5)]
    df = rl.latest_snapshot(spark.createDataFrame(rows, RUNS_SCHEMA))
    got = {r.run_group_id: (r.status, r.runs, r.failed, list(r.unknown_statuses)) for r in rl.group_status(df).collect()}
    assert got == {1: ("succeeded", 2, 0, []), 2: ("failed", 2, 2, []), 3: ("partially succeeded", 3, 1, []),
                   4: ("running", 2, 0, []), 5: ("unknown", 3, 0, ["timeout_unknown", "warning"]),
                   6: ("succeeded", 2, 0, []), 7: ("succeeded", 1, 0, [])}


def test_threshold_reports_and_window(spark):
    rows = [run(1, 1, "failed", seconds=100, limit=50), run(2, 1, "warning"), run(3, 1, "succeeded", 10, 50),
            run(4, 1, "succeeded", 60, None)]
    df = spark.createDataFrame(rows, RUNS_SCHEMA)
    got = sorted((r.report, r.run_id) for r in rl.threshold_reports(df).collect())
    assert got == [("failure", 1), ("over_limit", 1), ("warning", 2)]
    assert sorted((r.report, r.run_id) for r in rl.threshold_reports(df, failures=False, warnings=False).collect()) \
        == [("over_limit", 1)]
    assert rl.threshold_reports(df, False, False, False).count() == 0
    assert rl.runs_in_window(df, T0, T0 + dt.timedelta(1)).count() == 4
    with pytest.raises(rl.RunLogError):
        rl.runs_in_window(df, T0, None)


def test_sql_steps_to_table_dataframe_and_files(spark, tmp_path):
    from flowload.operators import load as ld
    orders = spark.createDataFrame([(1, "paid", 10.0), (2, "new", 5.0), (3, "paid", 7.5)],
                                   "id bigint, status string, amount double")
    target = ld.Target(spark, str(tmp_path / "t"), "t")
    sql = "select status, count(*) as n from {o} where amount > :min group by status"
    st.sql_to_table(spark, sql, target, "overwrite", variables={"min": 6}, o=orders)
    st.sql_to_table(spark, sql, target, "overwrite", variables={"min": 6}, o=orders)
    assert sorted(tuple(r) for r in target.read().collect()) == [("paid", 2)]
    st.sql_to_table(spark, "select 'new' as status, 9 as n", target, "merge", keys=["status"])
    st.sql_to_table(spark, "select 'paid' as status, 1 as n", target, "merge", keys=["status"])
    assert sorted(tuple(r) for r in target.read().collect()) == [("new", 9), ("paid", 1)]
    st.sql_to_table(spark, "select 'x' as status, 0 as n", target, "append")
    assert target.read().count() == 3
    with pytest.raises(st.StepError):
        st.sql_to_table(spark, sql, target, "merge", variables={"min": 0}, o=orders)
    root = str(tmp_path / "frames")
    st.sql_to_dataframe(spark, "select * from {o}", root, "orders", o=orders)
    assert ld.read_dataframe(spark, root, "orders").count() == 3
    path = st.sql_to_files(spark, "select id, status from {o}", str(tmp_path / "files"), "json", o=orders)
    assert ld.read_exported(spark, path, orders.select("id", "status").schema, "json").count() == 3
