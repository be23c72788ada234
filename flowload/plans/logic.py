"""Logic-flow jobs: SQL steps with bound variables, scripts, guards, routing, chains, variable
resolution and user Python steps."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.operators import load as ld
from flowload.operators.extract import extract_range, ts_lit
from flowload.operators import steps as st
from flowload.operators import flows as fl
from flowload.operators import pystep
from flowload.operators.variables import FlowVariable, VariableStore
from flowload.session import join_path, new_run_dir, read_table

AS_OF = "2025-07-01 00:00:00"


def _variables(spark, source_dir):
    return read_table(spark, source_dir, "flow_variables")


def flow_variable(spark: SparkSession, variables: DataFrame, flow: str, name: str) -> str:
    """Effective scalar value of one variable for one flow (flow value over environment value)."""
    of_flow = variables.where((F.col("var_name") == name) & ((F.col("scope") == "environment") | (F.col("flow_name") == flow)))
    resolved, _ = st.resolve_variables(of_flow, [flow])
    return st.sql_to_scalar(resolved.where((F.col("flow_name") == flow) & (F.col("var_name") == name))
                            .select("var_value"))


RECENT_ORDERS_STEP = """
select * from {orders}
where modified_on >= timestampadd(DAY, -cast(:lookback_days as int), cast(:as_of as timestamp_ntz))
  and modified_on < cast(:as_of as timestamp_ntz)
"""

DAILY_ROLLUP_STEP = """
select cast(modified_on as date) as day, status, count(*) as orders, sum(amount) as amount_sum
from {recent} group by cast(modified_on as date), status
"""

DAILY_ROLLUP_SQL = """
with v as (
  select cast(coalesce(
    (select var_value from flow_variables where scope = 'flow' and flow_name = 'logic_daily_rollup'
       and var_name = 'lookback_days' order by updated_at desc limit 1),
    (select var_value from flow_variables where scope = 'environment' and var_name = 'lookback_days'
       order by updated_at desc limit 1)) as integer) as n)
select cast(modified_on as date) as day, status, count(*) as orders, cast(sum(amount) as decimal(22,2)) as amount_sum
from shop_orders, v
where modified_on >= timestamp '2025-07-01 00:00:00' - n * interval 1 day and modified_on < timestamp '2025-07-01 00:00:00'
group by 1, 2
"""


def daily_rollup_logic_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve ``lookback_days``, select recent orders, guard on their count, write a daily rollup."""
    lookback = flow_variable(spark, _variables(spark, source_dir), "logic_daily_rollup", "lookback_days")
    variables = {"lookback_days": lookback, "as_of": AS_OF}
    orders = read_table(spark, source_dir, "shop_orders")

    outputs, _ = fl.run_flow(spark, [fl.Step("recent", RECENT_ORDERS_STEP),
                                     fl.Condition(fl.has_rows("recent"), [st.Branch("equals", 0, "fail")]),
                                     fl.Step("rollup", DAILY_ROLLUP_STEP)],
                             variables, inputs={"orders": orders})
    target = ld.Target(spark, join_path(new_run_dir(spark, "daily_rollup"), "rollup"), "daily_rollup")
    ld.load_overwrite(target, outputs["rollup"])
    return target.read()


COUNTRY_CURRENCY_STEP = """
with per_account as (
  select account_id, currency, count(*) as orders, sum(amount) as amount_sum
  from {orders} group by account_id, currency)
select a.country_code, p.currency, cast(sum(p.orders) as bigint) as orders,
       cast(sum(p.amount_sum) as decimal(22,2)) as amount_sum
from per_account p join {accounts} a on a.account_id = p.account_id
group by a.country_code, p.currency
"""

COUNTRY_CURRENCY_SQL = """
select a.country_code, o.currency, count(*) as orders, cast(sum(o.amount) as decimal(22,2)) as amount_sum
from shop_orders o join accounts a on a.account_id = o.account_id group by 1, 2
"""


def sql_step_to_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A SQL step joining orders to accounts, written to a table in overwrite mode.

    The step aggregates orders per account before the join, so a heavy account never lands in
    one join task whole.
    """
    frames = {"orders": read_table(spark, source_dir, "shop_orders"),
              "accounts": read_table(spark, source_dir, "accounts")}
    target = ld.Target(spark, join_path(new_run_dir(spark, "sql_step_to_table"), "table"), "country_currency")
    for _ in range(2):
        st.sql_to_table(spark, COUNTRY_CURRENCY_STEP, target, "overwrite", **frames)
    return target.read()


VARIABLES_FROM_SQL = """
select 'max_modified' as name, strftime(max(modified_on), '%Y-%m-%d %H:%M:%S.%f') as value from shop_orders
union all select distinct 'currencies', currency from shop_orders where currency is not null
"""


def sql_step_to_variable(spark: SparkSession, source_dir: str) -> DataFrame:
    """A scalar variable (latest modification) and a multi-value variable (currencies) from SQL."""
    orders = read_table(spark, source_dir, "shop_orders")
    scalar = st.sql_to_scalar(st.bind(spark, "select date_format(max(modified_on), 'yyyy-MM-dd HH:mm:ss.SSSSSS') "
                                             "from {orders}", None, orders=orders))
    values = st.sql_to_values(st.bind(spark, "select currency from {orders}", None, orders=orders))
    one = spark.createDataFrame([("max_modified", scalar)], "name string, value string")
    return one.unionByName(values.select(F.lit("currencies").alias("name"), "value"))


CAMPAIGN_TOTALS_STEP = "select campaign_id, count(*) as rows, sum(spend) as spend_sum from {ads} group by campaign_id"
CAMPAIGN_TOTALS_SQL = "select campaign_id, count(*) as rows, sum(spend) as spend_sum from ad_stats group by campaign_id"


def sql_step_to_dataframe(spark: SparkSession, source_dir: str) -> DataFrame:
    """A SQL step's result stored as the dataframe ``campaign_totals`` and read back by name."""
    root = new_run_dir(spark, "dataframes")
    st.sql_to_dataframe(spark, CAMPAIGN_TOTALS_STEP, root, "campaign_totals",
                        ads=read_table(spark, source_dir, "ad_stats"))
    return ld.read_dataframe(spark, root, "campaign_totals")


FAILED_RUNS_STEP = "select run_id, flow_name, started_at, error_message from {runs} where status = 'failed'"
FAILED_RUNS_SQL = "select run_id, flow_name, started_at, error_message from flow_runs where status = 'failed'"


def sql_step_to_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """A SQL step's result exported as newline-delimited JSON files and read back."""
    runs = read_table(spark, source_dir, "flow_runs")
    path = join_path(new_run_dir(spark, "sql_step_to_files"), "files")
    st.sql_to_files(spark, FAILED_RUNS_STEP, path, "json", runs=runs)
    schema = st.bind(spark, FAILED_RUNS_STEP, None, runs=runs).schema
    return ld.read_exported(spark, path, schema, "json")


ORDERS_SCRIPT = """
BEGIN
  DECLARE lo TIMESTAMP_NTZ DEFAULT TIMESTAMP_NTZ '2025-06-01 00:00:00';
  DECLARE hi TIMESTAMP_NTZ;
  SET hi = lo + INTERVAL 30 DAYS;
  SELECT order_id, status FROM {orders} WHERE modified_on >= lo AND modified_on < hi;
END
"""

SCRIPT_RESULT_SQL = """
select order_id, status from shop_orders
where modified_on >= timestamp '2025-06-01 00:00:00' and modified_on < timestamp '2025-07-01 00:00:00'
"""


def sql_script(spark: SparkSession, source_dir: str) -> DataFrame:
    """A multi-statement SQL script with declared variables; the last statement's rows."""
    return st.bind(spark, ORDERS_SCRIPT, None, orders=read_table(spark, source_dir, "shop_orders"))


BOUND_STEP = """
select order_id, status from {orders}
where modified_on >= timestampadd(DAY, -cast(:lookback_days as int), cast(:as_of as timestamp_ntz))
  and modified_on < cast(:as_of as timestamp_ntz)
  and array_contains(:statuses, status)
"""

BOUND_RESULT_SQL = """
select order_id, status from shop_orders
where modified_on >= timestamp '2025-06-24 00:00:00' and modified_on < timestamp '2025-07-01 00:00:00'
  and status in ('paid', 'shipped')
"""


def variable_binding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flow variables bound into a SQL step as parameters, scalar and multi-value."""
    variables = {"lookback_days": "7", "statuses": st.parse_multi_value("statuses", '["paid","shipped"]'),
                 "as_of": AS_OF}
    return st.bind(spark, BOUND_STEP, variables, orders=read_table(spark, source_dir, "shop_orders"))


MULTI_VALUE_ROWS_SQL = """
with m as (
  select var_id, scope, flow_name, var_name, from_json(var_value, '["VARCHAR"]') as arr from flow_variables
  where is_multi_value and json_valid(var_value) and json_type(var_value::json) = 'ARRAY')
select var_id, scope, flow_name, var_name, cast(generate_subscripts(arr, 1) - 1 as integer) as pos, unnest(arr) as value
from m
"""


def multi_value_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Multi-value variables as one row per value; values that are not JSON arrays are reported."""
    multi = _variables(spark, source_dir).where(F.col("is_multi_value"))
    good, bad = st.values_rows(multi, keep=["var_id", "scope", "flow_name", "var_name"])
    root = new_run_dir(spark, "multi_value_rows")
    ld.load_append(ld.Target(spark, join_path(root, "errors"), "variable_errors"), bad.select("var_id", "var_name"))
    return good


COUNTRY_COUNTS_SQL = """
with v as (select distinct unnest(from_json(var_value, '["VARCHAR"]')) as value from flow_variables
           where scope = 'environment' and var_name = 'country_list')
select v.value, count(a.account_id) as accounts, count(*) filter (where a.is_deleted) as deleted
from v left join accounts a on a.country_code = v.value group by v.value
"""


def for_each_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account counts for every value of the environment variable ``country_list`` in one pass."""
    variables = _variables(spark, source_dir)
    env = variables.where((F.col("scope") == "environment") & (F.col("var_name") == "country_list"))
    values, _ = st.values_rows(env, keep=["var_id"])
    return st.for_each_value(values, read_table(spark, source_dir, "accounts"), "value", "country_code",
                             [F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("is_deleted")).alias("deleted")])


GUARD_SQL = """
with c as (select count(*) as n from shop_orders
           where modified_on >= timestamp '2025-06-30 00:00:00' and modified_on < timestamp '2025-07-01 00:00:00')
select n as operand, case when n < 1 then 'fail' when n > 1000000 then 'stop' else 'run' end as action from c
"""

GUARD_BRANCHES = [st.Branch("less_than", 1, "fail"), st.Branch("greater_than", 1000000, "stop")]


def row_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The operand of a row guard and the action of its first true branch."""
    orders = read_table(spark, source_dir, "shop_orders")
    operand = extract_range(orders, "modified_on", ts_lit("2025-06-30"), ts_lit("2025-07-01")).count()
    action = st.guard(operand, GUARD_BRANCHES, "run")
    return spark.createDataFrame([(operand, action)], "operand bigint, action string")


ROUTES_SQL = """
select order_id, case when status = 'cancelled' then 'void' when amount >= 1000 then 'large'
                      when currency <> 'USD' then 'foreign' else 'normal' end as route
from shop_orders
"""

ROUTE_BRANCHES = [st.Branch("equals", "cancelled", "void", "status"),
                  st.Branch("greater_than_or_equal", 1000, "large", "amount"),
                  st.Branch("not_equals", "USD", "foreign", "currency")]


def branch_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order routed to the first matching branch, else ``normal``."""
    return st.route(read_table(spark, source_dir, "shop_orders"), ROUTE_BRANCHES, "normal").select("order_id", "route")


STEP_LOG_SQL = """
select 's1' as step, 'succeeded' as status, (select count(*) from shop_orders) as rows
union all select 's2', 'failed', null
union all select 's3', 'skipped', null
union all select 's4', 'succeeded', 1
"""


def step_error_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """A chain where a failing step with errors disabled and a disabled step are logged, not fatal."""
    chain = [fl.Step("s1", "select order_id, status from {orders}"),
             fl.Step("s2", "select no_such_column from {orders}", disable_errors=True),
             fl.Step("s3", "select * from {orders}", is_enabled=False),
             fl.Step("s4", "select count(*) as n from {s1}")]
    _, log = fl.run_flow(spark, chain, inputs={"orders": read_table(spark, source_dir, "shop_orders")})
    return spark.createDataFrame([(s.step, s.status, s.rows) for s in log], "step string, status string, rows bigint")


COUNTRY_EXPORT_SQL = """
with recent as (select * from shop_orders where modified_on >= timestamp '2025-06-01' and modified_on < timestamp '2025-07-01'),
countries as (
  select cast(pos as integer) as pass, list[pos] as value from (
    select list, unnest(generate_series(1, len(list))) as pos from (
      select cast(var_value as json)::varchar[] as list from flow_variables
      where scope = 'environment' and var_name = 'country_list' order by updated_at desc, var_id desc limit 1))),
passes as (select pass, value, count(a.account_id) as n, count(*) filter (a.is_deleted) as removed
           from countries left join accounts a on a.country_code = value group by pass, value)
select 'recent' as step, 0 as pass, null as value, 'succeeded' as status, (select count(*) from recent) as row_count
union all select 'codes', 0, null, if((select bool_and(try_cast(status as integer) is not null) from recent), 'succeeded', 'failed'), null
union all select 'rollup', 0, null, 'succeeded', (select count(distinct status) from recent)
union all select 'select', pass, value, 'succeeded', n from passes
union all select 'export', pass, value, if(n > 0, 'succeeded', 'skipped'), if(n > 0, n, null) from passes
union all select 'removed', pass, value, if(n > 0, 'succeeded', 'skipped'), if(n > 0, removed, null) from passes
"""


def country_export_logic_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """The step log of a flow that exports the accounts of each listed country as files of their own.

    Before that it rolls up the orders of a month. One of its steps fails on real data, which is
    logged and does not end the flow; a country without accounts is passed over.
    """
    countries = st.parse_multi_value("country_list", st.sql_to_scalar(
        st.environment_values(_variables(spark, source_dir)).where("var_name = 'country_list'").select("env_value")))
    exports = join_path(new_run_dir(spark, "country_export"), "files")

    def export(session: SparkSession, known: dict) -> DataFrame:
        path = join_path(exports, f"country={known['country']}")
        ld.export_files(known["select"], path, "json", options={"ignoreNullFields": "false"})
        return ld.read_exported(session, path, known["select"].schema, "json")

    _, log = fl.run_flow(spark, [
        fl.Step("recent", """select * from {orders} where modified_on >= timestamp_ntz '2025-06-01'
                             and modified_on < timestamp_ntz '2025-07-01'"""),
        fl.Step("codes", "select order_id, cast(status AS int) as code from {recent}", disable_errors=True),
        fl.Condition(fl.has_rows("recent"), [st.Branch("equals", 0, "fail")]),
        fl.Step("rollup", "select status, count(*) as orders from {recent} group by status"),
        fl.ForEach("country", countries, [
            fl.Step("select", "select * from {accounts} where country_code = :country"),
            fl.Condition(fl.has_rows("select"), [st.Branch("equals", 0, "skip")]),
            fl.Step("export", export, is_written=True),
            fl.Step("removed", "select * from {select} where is_deleted")]),
    ], inputs={"orders": read_table(spark, source_dir, "shop_orders"), "accounts": read_table(spark, source_dir, "accounts")})
    return spark.createDataFrame(log, fl.LOG_SCHEMA)


RESOLVED_VARIABLES_SQL = """
with ok as (select * from flow_variables where not (contains(var_name, '.') or contains(var_name, '$'))),
env as (select var_name, var_value from (
          select *, row_number() over (partition by var_name order by updated_at desc, var_id desc) as rn
          from ok where scope = 'environment') where rn = 1),
fl as (select flow_name, var_name, var_value from (
          select *, row_number() over (partition by flow_name, var_name order by updated_at desc, var_id desc) as rn
          from ok where scope = 'flow') where rn = 1),
flows as (select distinct flow_name from flow_variables where scope = 'flow'),
inherited as (select flows.flow_name, env.var_name, env.var_value from flows cross join env)
select coalesce(f.flow_name, i.flow_name) as flow_name, coalesce(f.var_name, i.var_name) as var_name,
       coalesce(f.var_value, i.var_value) as var_value,
       case when f.var_value is not null then 'flow' else 'environment' end as origin
from inherited i full outer join fl f on f.flow_name = i.flow_name and f.var_name = i.var_name
"""


def variable_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective variables per flow; names with ``.`` or ``$`` go to the rejected output."""
    resolved, rejected = st.resolve_variables(_variables(spark, source_dir))
    root = new_run_dir(spark, "variable_resolution")
    ld.load_append(ld.Target(spark, join_path(root, "rejected"), "rejected_variables"), rejected)
    return resolved


# ---------------------------------------------------------------------------------------------
# Python steps
# ---------------------------------------------------------------------------------------------

def normalise_emails(batch: pd.DataFrame) -> pd.DataFrame:
    """User step: trimmed lower-case email and its domain (after the last ``@``)."""
    norm = batch["email_address"].map(lambda s: None if s is None else s.strip().lower())
    domain = norm.map(lambda s: None if s is None or "@" not in s else s.rsplit("@", 1)[1])
    return pd.DataFrame({"account_id": batch["account_id"], "email_norm": norm, "domain": domain})


EMAIL_DOMAINS_SQL = """
select account_id, lower(trim(email_address)) as email_norm,
       case when strpos(lower(trim(email_address)), '@') > 0
            then regexp_extract(lower(trim(email_address)), '@([^@]*)$', 1) end as domain
from accounts
"""


def python_map_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """A user Python step over the accounts dataframe, row batch by row batch."""
    accounts = read_table(spark, source_dir, "accounts").select("account_id", "email_address")
    return pystep.python_map_step(accounts, normalise_emails, "account_id bigint, email_norm string, domain string")


GROUP_SCHEMA = "account_id bigint, orders bigint, first_order timestamp_ntz, last_order timestamp_ntz, max_amount decimal(12,2)"


def _max_decimal(values: pd.Series):
    present = [v for v in values if v is not None and not (isinstance(v, float) and pd.isna(v))]
    return max(present) if present else None


def _per_account(pdf: pd.DataFrame, count_col: str, count_how: str, first_col: str, last_col: str,
                 amount_col: str) -> pd.DataFrame:
    groups = pdf.groupby("account_id", dropna=False, sort=False)
    out = groups.agg(orders=(count_col, count_how), first_order=(first_col, "min"), last_order=(last_col, "max"))
    out["max_amount"] = groups[amount_col].agg(_max_decimal)
    out = out.reset_index()
    out["account_id"] = out["account_id"].astype("Int64")
    return out[["account_id", "orders", "first_order", "last_order", "max_amount"]]


def order_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """User step: per account in a batch of orders, count, first and last order, largest amount."""
    return _per_account(pdf, "order_id", "size", "created_on", "created_on", "amount")


def combine_order_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    """Combine the partial rows of each account."""
    return _per_account(pdf, "orders", "sum", "first_order", "last_order", "max_amount")


ACCOUNT_ORDER_STATS_SQL = """
select account_id, count(*) as orders, min(created_on) as first_order, max(created_on) as last_order,
       max(amount) as max_amount from shop_orders group by account_id
"""


def python_group_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """A user Python step per account (a null account is a group of its own).

    The user code is given in two parts: ``order_stats`` summarises any batch of orders per
    account, ``combine_order_stats`` merges such summaries. The first runs on every Arrow batch
    where the rows are, so the account holding a large share of the orders is spread over all
    tasks; only the small summaries are shuffled by account and combined.
    """
    orders = read_table(spark, source_dir, "shop_orders").select("order_id", "account_id", "created_on", "amount")
    return pystep.python_group_step(orders, ["account_id"], order_stats, GROUP_SCHEMA, combine=combine_order_stats,
                     partial_schema=GROUP_SCHEMA)


BAD_ORDERS_STEP = """
select cast(created_on as date) as day, count(*) as bad from {orders}
where created_on >= cast(:first as timestamp_ntz) and created_on < timestampadd(DAY, 1, cast(:last as timestamp_ntz)) and amount < 0
group by cast(created_on as date)
"""

ALERT_VARIABLES_SQL = """
with days as (select cast(d as date) as run_day from unnest(generate_series(timestamp '2025-01-01', timestamp '2025-06-30', interval 1 day)) as t(d)),
bad as (select cast(created_on as date) as run_day, count(*) as n from shop_orders where amount < 0 group by 1)
select run_day, n as bad_today, cast(sum(n) over (order by run_day) as bigint) as bad_total,
       last_value(if(n > 0, run_day, null) ignore nulls) over (order by run_day) as last_bad_day
from days left join bad using (run_day)
"""


def daily_alert_variables(spark: SparkSession, source_dir: str) -> DataFrame:
    """A daily flow that counts orders with a negative amount, from January to June 2025, and what it remembers.

    ``bad_today`` is cleared when a run starts; ``bad_total`` and ``last_bad_day`` last. The days of
    this back-fill are counted in one pass over the orders, and then every run takes its own day.
    """
    first, last = dt.date(2025, 1, 1), dt.date(2025, 6, 30)
    counted = st.bind(spark, BAD_ORDERS_STEP, {"first": str(first), "last": str(last)}, orders=read_table(spark, source_dir, "shop_orders"))
    bad = {r.day: r.bad for r in counted.collect()}
    store = VariableStore(spark, new_run_dir(spark, "daily_alerts"),
                          [FlowVariable("bad_today", clear_value_on_start=True), FlowVariable("bad_total"), FlowVariable("last_bad_day")])

    for day in (first + dt.timedelta(n) for n in range((last - first).days + 1)):
        found = bad.get(day, 0)
        store.run(str(day), lambda values: {} if not found else {
            "bad_today": found, "bad_total": (values["bad_total"] or 0) + found, "last_bad_day": str(day)})
    return (store.history("run date, bad_today long, bad_total long, last_bad_day date").withColumnRenamed("run", "run_day"))
