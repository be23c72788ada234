"""Load jobs: incremental merges, the merge methods, file targets, partitioned and split loads,
CSV drops with a bad-record budget, and load audits.

Every job writes below a fresh folder of the session's work root and returns what it reads
back from the target, so the result is the loaded table, not the in-memory batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from flowload.functions.offsets import binlog_offset
from flowload.operators import extract as ex
from flowload.operators import load as ld
from flowload.operators import retention, sync
from flowload.operators.mapping import ColumnDelta, map_columns
from flowload.session import join_path, new_run_dir, read_table
from flowload.sources.files import parse_delimited_lines, read_json_lines, write_json_lines
from flowload.spec import DateRange, Epoch, RunningNumber, TableSpec


def _orders(spark, source_dir):
    return read_table(spark, source_dir, "shop_orders")


# ---------------------------------------------------------------------------------------------
# incremental flows
# ---------------------------------------------------------------------------------------------

ORDER_DELTAS = [ColumnDelta("currency", alias="currency_code"), ColumnDelta("modified_epoch", is_selected=False),
                ColumnDelta("order_id", is_key=True)]


def incremental_run(orders: DataFrame, target: ld.Target, spec: TableSpec, as_of) -> int:
    """One run of an incremental flow: window from the stored marker, map, merge; the new marker
    and the load audit are recorded with the target version the run commits."""
    marker = target.latest_info("marker")
    rows, _, nxt = ex.extract_date_range(orders, spec.incremental_field, spec.date_range, as_of, marker)
    batch = map_columns(rows, ORDER_DELTAS)
    return ld.load_merge(target, batch, spec.keys, spec.merge_method, order=[F.col(spec.incremental_field)],
                         info={"marker": nxt}, audit=True)


ORDERS_MERGED_SQL = """
select order_id, account_id, status, amount, currency as currency_code, created_on, modified_on from shop_orders
where modified_on >= timestamp '2025-01-01 00:00:00' and modified_on < timestamp '2025-07-01 00:00:00'
"""


def incremental_orders_target(spark: SparkSession, source_dir: str, name: str) -> ld.Target:
    """The orders target after a bounded first run and an open track-forward run."""
    # both specs are validated when built, before the source is opened
    first = TableSpec(name="shop_orders", extract_method="incremental", incremental_field="modified_on",
                      date_range=DateRange(start_date="2025-01-01", end_date="2025-04-01"), keys=("order_id",))
    forward = TableSpec(name="shop_orders", extract_method="incremental", incremental_field="modified_on",
                        date_range=DateRange(start_date="2025-01-01"), keys=("order_id",))
    target = ld.Target(spark, join_path(new_run_dir(spark, name), "target"), "shop_orders")
    orders = _orders(spark, source_dir)
    incremental_run(orders, target, first, "2025-04-01")
    incremental_run(orders, target, forward, "2025-07-01")
    return target


def orders_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders loaded by a bounded first run and an open track-forward run, merged on order_id."""
    return incremental_orders_target(spark, source_dir, "orders_incremental_merge").read()


RUN_AUDITS_SQL = """
with w1 as (select distinct order_id from shop_orders
            where modified_on >= timestamp '2025-01-01 00:00:00' and modified_on < timestamp '2025-04-01 00:00:00'),
w2 as (select distinct order_id from shop_orders
       where modified_on >= timestamp '2025-04-01 00:00:00' and modified_on < timestamp '2025-07-01 00:00:00'),
n1 as (select count(*) as n from w1), n2 as (select count(*) as n from w2),
u as (select count(*) as n from w2 where order_id in (select order_id from w1))
select 1 as run_no, timestamp '2025-04-01 00:00:00' as marker, 'shop_orders' as table_name, cast(0 as bigint) as rows_before,
       n1.n as rows_extracted, n1.n as inserted, cast(0 as bigint) as updated, cast(0 as bigint) as deleted,
       n1.n as rows_after, n1.n = 0 as zero_rows from n1
union all
select 2, timestamp '2025-07-01 00:00:00', 'shop_orders', n1.n, n2.n, n2.n - u.n, u.n, cast(0 as bigint),
       n1.n + n2.n - u.n, n2.n = 0 from n1, n2, u
"""


def incremental_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The load audit of every run of the incremental orders flow, with the marker each run stored.

    ``rows_extracted`` counts the batch after de-duplication per key; the audit and the marker are
    recorded in the same commit as the target version, so they can never disagree with it.
    """
    target = incremental_orders_target(spark, source_dir, "incremental_load_audit")
    rows = [(run_no, ex.as_datetime(v.details["marker"]), v.details["audit"])
            for run_no, v in enumerate((v for v in target.versions() if "audit" in v.details), start=1)]
    audit_cols = [c.split()[0] for c in ld.AUDIT_SCHEMA.split(", ")]
    return spark.createDataFrame([(n, m, *[a[c] for c in audit_cols]) for n, m, a in rows],
                                 "run_no int, marker timestamp_ntz, " + ld.AUDIT_SCHEMA)


ACCOUNTS_TRACKED_SQL = """
select account_id, email_address as email, full_name, country_code, tier, created_at, updated_at from accounts
where updated_at >= timestamp '2025-03-01 00:00:00' and updated_at < timestamp '2025-07-01 00:00:00'
  and not is_deleted
"""

ACCOUNT_DELTAS = [ColumnDelta("email_address", alias="email"), ColumnDelta("internal_notes", is_selected=False),
                  ColumnDelta("is_deleted", is_selected=False), ColumnDelta("account_id", is_key=True)]


def accounts_incremental_soft_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts tracked forward on updated_at; soft-deleted rows are not loaded and removed."""
    spec = TableSpec(name="accounts", extract_method="incremental", incremental_field="updated_at",
                     date_range=DateRange(start_date="2025-03-01"), keys=("account_id",))
    target = ld.Target(spark, join_path(new_run_dir(spark, "accounts_incremental"), "target"), "accounts")
    accounts = read_table(spark, source_dir, "accounts")
    rows, _, nxt = ex.extract_date_range(accounts, "updated_at", spec.date_range, "2025-07-01",
                                         target.latest_info("marker"))
    live = ld.apply_soft_delete(rows, "is_deleted", "drop")
    gone = rows.where(F.col("is_deleted")).select("account_id")
    batch = map_columns(live, ACCOUNT_DELTAS)
    ld.load_merge(target, batch, ["account_id"], "merge", order=[F.col("updated_at")], deletes=gone,
                  info={"marker": nxt}, audit=True)
    return target.read()


AD_KEYS = ["report_date", "campaign_id", "ad_id"]

LATEST_AD_ROWS_SQL = """
select report_date, campaign_id, ad_id, impressions, link_clicks, spend, conversions, currency, pulled_at from (
  select *, row_number() over (partition by report_date, campaign_id, ad_id
                               order by pulled_at desc, impressions desc, link_clicks desc, spend desc,
                                        conversions desc nulls last, currency desc) as rn
  from ad_stats) where rn = 1
"""


def rolling_merge(target: ld.Target, source: DataFrame, run_day: dt.date, days: int = 30) -> int:
    """One daily run: report days in the ``days`` before ``run_day``, latest pull per key, merged
    as insert-on-conflict-update so later revisions replace earlier figures."""
    lo = dt.datetime.combine(run_day - dt.timedelta(days=days), dt.time())
    hi = dt.datetime.combine(run_day, dt.time())
    batch = ex.extract_range(source, "report_date", F.lit(lo.date()), F.lit(hi.date()))
    latest = ld.dedupe_latest(batch, AD_KEYS, [F.col("pulled_at")])
    current = target.read()
    if current is not None:
        # a stored row pulled later than the batch row stays
        keep = current.join(latest.select(*AD_KEYS, F.col("pulled_at").alias("_new")), AD_KEYS, "inner") \
            .where(F.col("pulled_at") > F.col("_new")).drop("_new")
        latest = ld.dedupe_latest(latest.unionByName(keep), AD_KEYS, [F.col("pulled_at")])
    return ld.load_merge(target, latest, AD_KEYS, "insert_on_conflict")


ROLLING_DAYS = 30


def rolling_run_audit(ads: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """The load audit of every daily run of a rolling re-pull, computed in one job.

    Runs go from the day after the first report date to the day after the last. The run on day D
    merges the keys with report_date in [D - days, D): a key is inserted by the run on the day
    after its report date and updated by the following runs of its window. Only distinct keys per
    report date are counted (one small row per date), so the audit needs no per-run job.
    """
    per_date = ads.select(*AD_KEYS).distinct().groupBy("report_date").agg(F.count(F.lit(1)).alias("n"))
    last = per_date.agg(F.max("report_date")).first()[0]
    if last is None:
        return per_date.sparkSession.createDataFrame(
            [], "run_day date, rows_before bigint, rows_extracted bigint, inserted bigint, updated bigint, "
                "rows_after bigint")
    covered = per_date.select(F.explode(F.sequence(F.date_add("report_date", 1),
                                                   F.date_add("report_date", days))).alias("run_day"),
                              "report_date", "n")
    runs = (covered.where(F.col("run_day") <= F.date_add(F.lit(last), 1))
            .groupBy("run_day")
            .agg(F.sum("n").alias("rows_extracted"),
                 F.sum(F.when(F.col("report_date") == F.date_sub(F.col("run_day"), 1), F.col("n"))
                       .otherwise(0)).alias("inserted")))
    # one row per run day: the running total is over a table as small as the calendar
    upto = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (runs.withColumn("rows_after", F.sum("inserted").over(upto))
            .select("run_day", (F.col("rows_after") - F.col("inserted")).cast("bigint").alias("rows_before"),
                    F.col("rows_extracted").cast("bigint").alias("rows_extracted"),
                    F.col("inserted").cast("bigint").alias("inserted"),
                    (F.col("rows_extracted") - F.col("inserted")).cast("bigint").alias("updated"),
                    F.col("rows_after").cast("bigint").alias("rows_after")))


ROLLING_RUN_AUDIT_SQL = """
with k as (select distinct report_date, campaign_id, ad_id from ad_stats),
d as (select report_date, count(*) as n from k group by report_date),
r as (select cast(unnest(generate_series(min(report_date) + 1, max(report_date) + 1, interval 1 day)) as date) as run_day
      from d),
a as (select r.run_day,
             (select coalesce(sum(n), 0) from d where d.report_date >= r.run_day - 30 and d.report_date < r.run_day)
               as rows_extracted,
             (select coalesce(sum(n), 0) from d where d.report_date = r.run_day - 1) as inserted,
             (select coalesce(sum(n), 0) from d where d.report_date < r.run_day) as rows_after
      from r)
select run_day, cast(rows_after - inserted as bigint) as rows_before, cast(rows_extracted as bigint) as rows_extracted,
       cast(inserted as bigint) as inserted, cast(rows_extracted - inserted as bigint) as updated,
       cast(rows_after as bigint) as rows_after
from a where rows_extracted > 0
"""


def ads_rolling_run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily run of the 30-day rolling re-pull of the ad report: rows before, rows extracted
    (distinct keys in the run's window), inserted, updated and rows after."""
    return rolling_run_audit(read_table(spark, source_dir, "ad_stats"))


def ads_rolling_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """All daily 30-day re-pulls of the ad report folded into one merge.

    Merging by latest ``pulled_at`` is associative, so the sequence of daily runs over the whole
    span leaves the same target as one merge of every report row's latest pull; that merge runs
    as one job. The per-run audit (rows each daily window extracts) comes from one aggregate.
    """
    root = new_run_dir(spark, "ads_rolling_merge")
    target = ld.Target(spark, join_path(root, "target"), "ad_stats")
    ads = read_table(spark, source_dir, "ad_stats")
    latest = ld.dedupe_latest(ads, AD_KEYS, [F.col("pulled_at")])
    ld.load_merge(target, latest, AD_KEYS, "insert_on_conflict", audit=True)
    ld.stage(rolling_run_audit(ads), join_path(root, "run_audit"))
    return target.read()


# ---------------------------------------------------------------------------------------------
# a source that changes its columns
# ---------------------------------------------------------------------------------------------

DRIFTED_ORDERS_SQL = """
with latest as (select * from (
  select *, row_number() over (partition by order_id
            order by cast(regexp_extract(log_file, '[^.]*$') as integer) desc, log_pos desc) as rn
  from order_changes where op in ('c', 'u', 'r')) where rn = 1),
stored as (select order_id, account_id, status, amount, created_on, if(created_on < timestamp '2025-01-01', null, currency) as currency
           from shop_orders where created_on is not null)
select coalesce(s.order_id, l.order_id) as order_id, if(l.order_id is null, s.account_id, l.account_id) as account_id,
       if(l.order_id is null, s.status, l.status) as status,
       cast(if(l.order_id is null, s.amount, l.amount) as decimal(18, 4)) as amount, s.created_on, s.currency,
       cast(date_trunc('month', s.created_on) as date) as created_month
from stored s full join latest l on s.order_id = l.order_id
"""


def orders_schema_drift_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """One month-partitioned orders target through four loads while the source gains a column and widens a type."""
    orders = _orders(spark, source_dir).withColumn("created_month", F.trunc("created_on", "month"))
    first = ["order_id", "account_id", "status", "amount", "created_on", "created_month"]
    target = ld.Target(spark, join_path(new_run_dir(spark, "orders_schema_drift"), "target"), "shop_orders")

    def created(lo, hi) -> DataFrame:
        return ex.extract_range(orders, "created_on", lo and ex.ts_lit(lo), hi and ex.ts_lit(hi))

    ld.load_overwrite(target, created(None, "2025-01-01").select(first), partition_by=["created_month"])
    ld.load_append(target, created("2025-01-01", "2025-04-01").select(*first, "currency"))
    wider = created("2025-04-01", None).withColumn("amount", F.col("amount").cast("decimal(18,4)"))
    ld.load_append(target, wider.select(*first, "currency"))
    ld.load_merge(target, change_batch(spark, source_dir).drop("modified_on"), ["order_id"])
    return target.read().select("order_id", "account_id", "status", "amount", "created_on", "currency", "created_month")


# ---------------------------------------------------------------------------------------------
# runs with stored markers
# ---------------------------------------------------------------------------------------------

SYNC_RUNS = ["2025-05-01", "2025-06-01", "2025-07-01"]

# The source has no row without increment field in a window; a failed run leaves its window to the next one.
SYNCED_TABLES_SQL = """
with recursive runs(n, run_at) as (values (1, timestamp '2025-05-01'), (2, timestamp '2025-06-01'), (3, timestamp '2025-07-01')),
a(n, marker, ok, extracted) as (
  select 0, timestamp '2025-01-01', true, cast(0 as bigint)
  union all
  select a.n + 1,
         if((select count(*) from accounts where updated_at >= a.marker and updated_at < r.run_at and email_address is null) = 0, r.run_at, a.marker),
         (select count(*) from accounts where updated_at >= a.marker and updated_at < r.run_at and email_address is null) = 0,
         (select count(*) from accounts where updated_at >= a.marker and updated_at < r.run_at)
  from a join runs r on r.n = a.n + 1)
select run_at, 'accounts' as table_name, if(ok, 'succeeded', 'failed') as status, extracted as rows_extracted,
       (select count(distinct account_id) from accounts where updated_at >= timestamp '2025-01-01' and updated_at < a.marker) as rows_after,
       marker as next_marker from a join runs using (n)
union all
select run_at, 'shop_orders', 'succeeded',
       (select count(*) from shop_orders where modified_on >= coalesce(b.before, timestamp '2025-01-01') and modified_on < run_at),
       (select count(distinct order_id) from shop_orders where modified_on >= timestamp '2025-01-01' and modified_on < run_at), run_at
from (select run_at, lag(run_at) over (order by run_at) as before from runs) b
union all
select run_at, 'tracked_changes', 'succeeded',
       (select count(*) from tracked_changes where changed_at >= coalesce(b.before, timestamp '2025-01-01') and changed_at < run_at),
       (select count(*) from tracked_changes where changed_at >= timestamp '2025-01-01' and changed_at < run_at), run_at
from (select run_at, lag(run_at) over (order by run_at) as before from runs) b
union all
select run_at, 'account_versions', 'succeeded', (select count(*) from account_versions), (select count(*) from account_versions), null from runs
"""


def database_sync_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What three runs over four tables of a database did with each table.

    Every table has its own way to extract and load. Accounts without e-mail address fail the
    table, whose next run then starts from the old marker; the other tables are loaded all the same.
    """
    since = DateRange(start_date="2025-01-01")
    # All settings are checked here, before a table is read.
    specs = [TableSpec("accounts", "incremental", "updated_at", date_range=since, keys=("account_id",),
                       columns=[ColumnDelta("email_address", mode="REQUIRED")]),
             TableSpec("shop_orders", "incremental", "modified_on", date_range=since, keys=("order_id",)),
             TableSpec("tracked_changes", "incremental", "changed_at", date_range=since, loading_mode="append"),
             TableSpec("account_versions", loading_mode="overwrite")]
    root = new_run_dir(spark, "database_sync")
    sources = {spec.name: read_table(spark, source_dir, spec.name) for spec in specs}
    targets = {spec.name: ld.Target(spark, join_path(root, spec.name), spec.name) for spec in specs}
    done = [(ex.as_datetime(as_of), run.table_name, run.status, run.rows_extracted, run.rows_after, ex.as_datetime(run.marker))
            for as_of in SYNC_RUNS for run in sync.run_tables(sources, targets, specs, as_of)[1]]
    return spark.createDataFrame(done, "run_at timestamp_ntz, table_name string, status string, rows_extracted long, "
                                       "rows_after long, next_marker timestamp_ntz")


FORWARD_RUNS = [dt.datetime(2025, 3, 1), dt.datetime(2025, 5, 1), dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)]

FORWARD_RUNS_SQL = """
with runs(run_no, run_at) as (values (1, timestamp '2025-03-01'), (2, timestamp '2025-05-01'), (3, timestamp '2025-06-01'),
                                 (4, timestamp '2025-07-01')),
seen as (select run_no, (select max(order_id) from shop_orders where created_on < run_at) as top from runs),
marks as (select run_no, max(top) filter (run_no <> 3) over (order by run_no rows unbounded preceding) as mark from seen),
numbers as (select o.order_id, min(r.run_no) as run_no
            from shop_orders o join runs r on o.created_on < r.run_at left join marks m on m.run_no = r.run_no - 1
            where r.run_no <> 3 and (m.mark is null or o.order_id > m.mark) group by o.order_id)
select 'number' as flow, order_id, cast(run_no as integer) as run_no, order_id as field_value from numbers
union all
select 'epoch', order_id, cast(run_no as integer), modified_epoch from (
  select order_id, modified_epoch, (select min(run_no) from runs where modified_epoch < epoch(run_at)) as run_no
  from shop_orders where modified_epoch >= 1735689600) where run_no in (1, 2, 4)
"""


def forward_runs_with_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that two flows tracked forward in four runs, the third of which could not load.

    The flow on the order number keeps its marker after the failure and catches up in the last run.
    The flow on the epoch field has ``update_increment_on_failures``, so it passes that span over.
    """
    root = new_run_dir(spark, "forward_runs")
    flows = [("number", "order_id", dict(running_number=RunningNumber())),
             ("epoch", "modified_epoch", dict(epoch=Epoch(start_value=1735689600), update_increment_on_failures=True))]

    def unreachable(*_) -> int:
        raise ld.LoadError("the warehouse cannot be reached")

    results = []
    for flow, field, settings in flows:
        spec = TableSpec("shop_orders", "incremental", "field_value", loading_mode="append", **settings)
        target = ld.Target(spark, join_path(root, flow), flow)
        for run_no, at in enumerate(FORWARD_RUNS, 1):
            orders = _orders(spark, source_dir)
            # The source as it was at the time of the run.
            known = F.col("created_on") < ex.ts_lit(at) if flow == "number" else F.col(field) < int(at.replace(tzinfo=dt.timezone.utc).timestamp())
            rows = orders.where(known).select(F.lit(flow).alias("flow"), "order_id", F.lit(run_no).alias("run_no"),
                                              F.col(field).alias("field_value"))
            sync.run_table(rows, target, spec, load=unreachable if run_no == 3 else sync.load_batch)
        results.append(target.read())
    return ld.union_all(results)


# ---------------------------------------------------------------------------------------------
# merge methods on the orders table
# ---------------------------------------------------------------------------------------------

CHANGE_PAYLOAD = ["account_id", "status", "amount", "modified_on"]

LATEST_UPSERTS_SQL = """
select order_id, account_id, status, amount, modified_on from (
  select *, row_number() over (partition by order_id
            order by cast(regexp_extract(log_file, '[^.]*$') as integer) desc, log_pos desc) as rn
  from order_changes where op in ('c', 'u', 'r')) where rn = 1
"""


def change_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order the latest create/update/read event of the change log, as a merge batch."""
    changes = read_table(spark, source_dir, "order_changes").where(F.col("op").isin("c", "u", "r"))
    latest = ld.dedupe_latest(changes.select("order_id", *CHANGE_PAYLOAD, binlog_offset().alias("_off")),
                              ["order_id"], [F.col("_off")])
    return latest.select("order_id", *CHANGE_PAYLOAD)


def _merge_job(spark, source_dir, name, method, on_conflict="update"):
    root = new_run_dir(spark, name)
    target = ld.Target(spark, join_path(root, "target"), "shop_orders")
    ld.load_overwrite(target, _orders(spark, source_dir))
    ld.load_merge(target, change_batch(spark, source_dir), ["order_id"], method, on_conflict=on_conflict)
    return target


UPSERTED_ORDERS_SQL = f"""
with b as ({LATEST_UPSERTS_SQL})
select coalesce(t.order_id, b.order_id) as order_id,
       case when b.order_id is not null then b.account_id else t.account_id end as account_id,
       case when b.order_id is not null then b.status else t.status end as status,
       case when b.order_id is not null then b.amount else t.amount end as amount,
       t.currency, t.created_on,
       case when b.order_id is not null then b.modified_on else t.modified_on end as modified_on,
       t.modified_epoch
from shop_orders t full outer join b on t.order_id = b.order_id
"""


def load_merge_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge method ``merge``: matched orders take the change's columns, new ones are inserted."""
    return _merge_job(spark, source_dir, "load_merge_upsert", "merge").read()


def load_insert_on_conflict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge method ``insert_on_conflict`` (update on conflict)."""
    return _merge_job(spark, source_dir, "load_insert_on_conflict", "insert_on_conflict").read()


REPLACED_ORDERS_SQL = f"""
with b as ({LATEST_UPSERTS_SQL})
select order_id, account_id, status, amount, currency, created_on, modified_on, modified_epoch
from shop_orders where order_id not in (select order_id from b)
union all
select order_id, account_id, status, amount, null, null, modified_on, null from b
"""


def load_delete_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge method ``delete_insert``: target rows of batch keys are replaced by whole batch rows."""
    return _merge_job(spark, source_dir, "load_delete_insert", "delete_insert").read()


def load_switch_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge method ``switch_tables``: the merged table is built aside and switched in one commit."""
    target = _merge_job(spark, source_dir, "load_switch_tables", "switch_tables")
    if target.versions()[-1].kind != "link":
        raise ld.LoadError("switch_tables did not switch the target to a table built aside")
    return target.read()


IGNORED_CONFLICTS_SQL = f"""
with b as ({LATEST_UPSERTS_SQL})
select * from shop_orders
union all
select order_id, account_id, status, amount, null, null, modified_on, null from b
where order_id not in (select order_id from shop_orders)
"""


def load_insert_ignore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert on conflict do nothing: only keys absent from the target are added."""
    return _merge_job(spark, source_dir, "load_insert_ignore", "insert_on_conflict", on_conflict="nothing").read()


MERGE_AUDIT_SQL = f"""
with b as ({LATEST_UPSERTS_SQL}),
after as ({UPSERTED_ORDERS_SQL})
select 'shop_orders' as table_name,
       (select count(*) from shop_orders) as rows_before,
       (select count(*) from b) as rows_extracted,
       (select count(*) from b where order_id not in (select order_id from shop_orders)) as inserted,
       (select count(*) from b where order_id in (select order_id from shop_orders)) as updated,
       cast(0 as bigint) as deleted,
       (select count(*) from after) as rows_after,
       (select count(*) from b) = 0 as zero_rows
"""


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit row of the upsert load: rows before, extracted, inserted, updated, deleted, after."""
    target = ld.Target(spark, join_path(new_run_dir(spark, "load_audit"), "target"), "shop_orders")
    ld.load_overwrite(target, _orders(spark, source_dir))
    ld.load_merge(target, change_batch(spark, source_dir), ["order_id"], "merge", audit=True)
    return target.audit_rows().drop("version")


def load_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target replaced by its own paid orders; the old version stays intact while it is read."""
    root = new_run_dir(spark, "load_overwrite")
    target = ld.Target(spark, join_path(root, "target"), "shop_orders")
    ld.load_overwrite(target, _orders(spark, source_dir))
    batch = target.read().where(F.col("status") == "paid")
    ld.load_overwrite(target, batch)
    return target.read()


PAID_ORDERS_SQL = "select * from shop_orders where status = 'paid'"


LATEST_CHANGE_ROWS_SQL = """
select log_file, log_pos, op, order_id, account_id, status, amount, modified_on, captured_at from (
  select *, row_number() over (partition by order_id
            order by cast(regexp_extract(log_file, '[^.]*$') as integer) desc, log_pos desc,
                     log_file desc, op desc, account_id desc, status desc, amount desc, modified_on desc,
                     captured_at desc) as rn
  from order_changes) where rn = 1
"""


def dedupe_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change log de-duplicated per order: the row with the greatest offset wins."""
    changes = read_table(spark, source_dir, "order_changes")
    keyed = changes.withColumn("_off", binlog_offset())
    return ld.dedupe_latest(keyed, ["order_id"], [F.col("_off")]).drop("_off").select(*changes.columns)


LIVE_CURRENT_VERSIONS_SQL = """
select * from account_versions v where valid_to is null
  and account_id in (select account_id from accounts where not is_deleted)
"""


def reconcile_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current account versions whose account still exists (not deleted) at the source."""
    root = new_run_dir(spark, "reconcile_deletes")
    target = ld.Target(spark, join_path(root, "target"), "account_versions")
    ld.load_overwrite(target, read_table(spark, source_dir, "account_versions").where(F.col("valid_to").isNull()))
    keys = read_table(spark, source_dir, "accounts").where(~F.col("is_deleted")).select("account_id")
    kept, removed = ld.reconcile_deletes(target.read(), keys, ["account_id"])
    ld.load_overwrite(target, kept)
    ld.stage(removed.select("account_id").distinct(), join_path(root, "removed_keys"))
    return target.read()


ALL_AD_ROWS_SQL = "select * from ad_stats"


def export_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ad report exported as gzip CSV with a header and read back with its schema."""
    ads = read_table(spark, source_dir, "ad_stats")
    path = join_path(new_run_dir(spark, "export_files"), "files")
    ld.export_files(ads, path, "csv", compression="gzip", header=True)
    return ld.read_exported(spark, path, ads.schema, "csv", header=True)


CHANGES_WITH_DAY_SQL = "select *, cast(captured_at as date) as day from order_changes"


def stage_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events staged into a file zone with one folder per capture day."""
    changes = read_table(spark, source_dir, "order_changes")
    path = join_path(new_run_dir(spark, "stage_by_day"), "zone")
    ld.stage_by_day(changes, path, "captured_at")
    schema = T.StructType(changes.schema.fields + [T.StructField("day", T.DateType(), True)])
    back = spark.read.schema(schema).parquet(path)
    return back.select(*changes.columns, "day")


PARTITION_REFRESH_SQL = """
with t as (select *, cast(date_trunc('month', created_on) as date) as created_month from shop_orders),
b as (select * from t where created_on >= timestamp '2025-05-01 00:00:00'
                       and created_on < timestamp '2025-07-01 00:00:00' and status = 'paid')
select * from t where created_month not in (select created_month from b)
union all select * from b
"""


def partitioned_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-partitioned target; the batch replaces only the months it holds."""
    orders = _orders(spark, source_dir).withColumn("created_month", F.trunc("created_on", "month"))
    path = join_path(new_run_dir(spark, "partitioned_load"), "target")
    ld.load_partitioned(orders, path, "created_month")
    batch = ex.extract_range(orders, "created_on", ex.ts_lit("2025-05-01"), ex.ts_lit("2025-07-01")) \
        .where(F.col("status") == "paid")
    ld.load_partitioned(batch, path, "created_month")
    return spark.read.schema(orders.schema).parquet(path).select(*orders.columns)


PARTITION_MERGE_SQL = """
select order_id, account_id,
       case when created_on >= timestamp '2025-06-01 00:00:00' and created_on < timestamp '2025-07-01 00:00:00'
            then lower(trim(status)) else status end as status,
       amount,
       case when created_on >= timestamp '2025-06-01 00:00:00' and created_on < timestamp '2025-07-01 00:00:00'
            then upper(currency) else currency end as currency,
       created_on, modified_on, modified_epoch, cast(date_trunc('month', created_on) as date) as created_month
from shop_orders
"""


def orders_partition_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """A cleansing re-pull of the orders created in June merged into the month-partitioned orders
    table; only the partitions the batch touches are read and rewritten."""
    orders = _orders(spark, source_dir).withColumn("created_month", F.trunc("created_on", "month"))
    root = new_run_dir(spark, "orders_partition_merge")
    path = join_path(root, "target")
    ld.load_partitioned(orders, path, "created_month")
    june = ex.extract_range(orders, "created_on", ex.ts_lit("2025-06-01"), ex.ts_lit("2025-07-01"))
    batch = june.withColumn("status", F.lower(F.trim("status"))).withColumn("currency", F.upper("currency"))
    ld.merge_partitions(spark, path, batch, ["order_id"], ["created_month"], join_path(root, "staging"),
                        order=[F.col("modified_on")])
    return spark.read.schema(orders.schema).parquet(path).select(*orders.columns)


SPLIT_AD_TABLES_SQL = "select 'ad_stats_' || strftime(report_date, '%Y%m') as target_table, * from ad_stats"


def split_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ad report split into one table per month, written in one job."""
    ads = read_table(spark, source_dir, "ad_stats")
    path = join_path(new_run_dir(spark, "split_tables"), "tables")
    ld.load_split(ads, "ad_stats", path, "report_date", "month")
    schema = T.StructType(ads.schema.fields + [T.StructField("target_table", T.StringType(), True)])
    return spark.read.schema(schema).parquet(path).select("target_table", *ads.columns)


ALL_CHANGES_SQL = "select * from order_changes"

EXPORT_CHUNK_ROWS = 30000


def chunked_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change log exported in files of at most 30,000 rows, read back."""
    changes = read_table(spark, source_dir, "order_changes")
    path = join_path(new_run_dir(spark, "chunked_export"), "files")
    ld.export_files(changes, path, "parquet", rows_per_file=EXPORT_CHUNK_ROWS)
    back = spark.read.schema(changes.schema).parquet(path)
    largest = ld.max_rows_per_file(back)
    if largest > EXPORT_CHUNK_ROWS:
        raise ld.LoadError(f"an exported file holds {largest} rows, more than {EXPORT_CHUNK_ROWS}")
    return back


ALL_ACCOUNTS_SQL = "select * from accounts"


def json_lines_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts staged as gzip newline-delimited JSON and read back with the accounts schema."""
    accounts = read_table(spark, source_dir, "accounts")
    path = join_path(new_run_dir(spark, "json_lines_roundtrip"), "files")
    write_json_lines(accounts, path, "gzip")
    return read_json_lines(spark, path, accounts.schema)


ALL_ORDERS_SQL = "select * from shop_orders"


def named_dataframe_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders stored twice under one dataframe name in overwrite mode, then read by name."""
    root = new_run_dir(spark, "dataframes")
    orders = _orders(spark, source_dir)
    ld.write_dataframe(orders, root, "orders_snapshot", "overwrite")
    ld.write_dataframe(orders, root, "orders_snapshot", "overwrite")
    return ld.read_dataframe(spark, root, "orders_snapshot")


EVOLVED_APPEND_SQL = """
select *, cast(null as bigint) as log_pos from shop_orders
union all
select order_id, account_id, status, amount, null, null, modified_on, null, log_pos from order_changes where op = 'c'
"""


def schema_evolve_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Created-order events appended to the orders target, adding ``log_pos`` to its schema."""
    root = new_run_dir(spark, "schema_evolve_append")
    target = ld.Target(spark, join_path(root, "target"), "shop_orders")
    ld.load_overwrite(target, _orders(spark, source_dir))
    batch = (read_table(spark, source_dir, "order_changes").where(F.col("op") == "c")
             .select("order_id", "account_id", "status", "amount", "modified_on", "log_pos"))
    ld.evolve_append(target, batch)
    return target.read()


# ---------------------------------------------------------------------------------------------
# CSV drops
# ---------------------------------------------------------------------------------------------

ACCOUNT_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("signup_date", T.DateType()),
    T.StructField("balance", T.DecimalType(12, 2)), T.StructField("notes", T.StringType()),
])
MAX_BAD_RECORDS = 1_000_000


def parsed_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account CSV records from landed lines: header and empty lines skipped, each line parsed."""
    lines = read_table(spark, source_dir, "csv_lines")
    records = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    parsed = parse_delimited_lines(records, "line", ACCOUNT_CSV_SCHEMA, keep=["file_path", "line_no", "line"],
                                   date_formats={"signup_date": "yyyy-MM-dd"})
    return parsed


def csv_drop(spark: SparkSession, source_dir: str, max_bad_records: int = MAX_BAD_RECORDS):
    """``(target, quarantine)`` of one CSV drop load: good rows appended, bad ones quarantined."""
    root = new_run_dir(spark, "csv_accounts_drop")
    parsed = ld.stage(parsed_csv_lines(spark, source_dir), join_path(root, "parsed"))
    good, bad = ld.split_bad_records(parsed, F.col("_bad"), max_bad_records)
    quarantine = ld.Target(spark, join_path(root, "quarantine"), "bad_records")
    ld.load_append(quarantine, bad.select("file_path", "line_no", "line"))
    target = ld.Target(spark, join_path(root, "target"), "accounts_csv")
    ld.load_append(target, good.select("file_path", "line_no", *ACCOUNT_CSV_SCHEMA.fieldNames()))
    return target, quarantine


def csv_accounts_drop_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good account records of the landed CSV files, with their file and line."""
    target, _ = csv_drop(spark, source_dir)
    return target.read()


def bad_record_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed records of the landed CSV files with file, line number and raw text."""
    _, quarantine = csv_drop(spark, source_dir)
    return quarantine.read()


_F = '"(?:[^"]|"")*"|[^",]*'
_UNQ = "case when {x} like '\"%' then replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') when {x} = '' then null else {x} end"


def _csv_sql() -> str:
    full = "^(" + "),(".join([_F] * 6) + ")$"
    fields = [f"regexp_extract(line, '{full}', {i})" for i in range(1, 7)]
    vals = [_UNQ.format(x=f) for f in fields]
    return f"""
with l as (select * from csv_lines where line_no <> 1 and line <> ''),
p as (
  select file_path, line_no, line, regexp_full_match(line, '(?s)^({_F})(?:,({_F}))*$') as ok,
         length(regexp_replace(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), '[^,]', '', 'g')) + 1 as n,
         {vals[0]} as s_id, {vals[1]} as email, {vals[2]} as country, {vals[3]} as s_date, {vals[4]} as s_bal,
         {vals[5]} as notes
  from l
), t as (
  select *, try_cast(s_id as bigint) as id, try_strptime(s_date, '%Y-%m-%d')::date as signup_date,
         try_cast(s_bal as decimal(12,2)) as balance from p
), g as (
  select *, ok and n = 6 and not (s_id is not null and id is null) and not (s_date is not null and signup_date is null)
         and not (s_bal is not null and balance is null) as good from t
)
"""


GOOD_CSV_RECORDS_SQL = _csv_sql() + "select file_path, line_no, id, email, country, signup_date, balance, notes from g where good"
BAD_CSV_RECORDS_SQL = _csv_sql() + "select file_path, line_no, line from g where not good"


KEPT_VERSIONS_SQL = """
with versions as (select unnest([1, 2, 3, 4, 5, 6]) as version_no),
loaded as (select version_no, count(order_id) as row_count, coalesce(sum(amount), 0) as amount_sum
           from versions left join shop_orders on modified_on >= timestamp '2025-01-01'
                                              and modified_on < timestamp '2025-01-01' + version_no * interval 1 month group by 1)
select version_no, case version_no when 6 then 'current' when 5 then 'kept' when 2 then 'in_use' else 'removed' end as state,
       if(version_no in (2, 5, 6), row_count, null) as row_count,
       if(version_no in (2, 5, 6), cast(amount_sum as decimal(22,2)), null) as amount_sum
from loaded
"""


def old_version_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six monthly loads of orders, then a cleanup that keeps two versions and one that is being read.

    Every version is read back after the cleanup, as far as it is still there.
    """
    orders, in_use = read_table(spark, source_dir, "shop_orders"), 2
    target = ld.Target(spark, join_path(new_run_dir(spark, "old_versions"), "orders"), "orders")
    for month in range(1, 7):
        batch = ex.extract_range(orders, "modified_on", ex.ts_lit(f"2025-{month:02d}-01"), ex.ts_lit(f"2025-{month + 1:02d}-01"))
        ld.load_merge(target, batch, ["order_id"])
    removed = retention.remove_unneeded(target, keep=2, in_use=[in_use]).versions
    states = {target.current_version(): "current", in_use: "in_use"}

    def described(version: int) -> DataFrame:
        rows = target.as_of(version).read()
        return rows.agg(F.lit(version).cast("int").alias("version_no"), F.lit(states.get(version, "kept")).alias("state"),
                        F.count(F.lit(1)).alias("row_count"),
                        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount_sum"))

    gone = spark.createDataFrame([(v, "removed", None, None) for v in removed],
                                 "version_no int, state string, row_count long, amount_sum decimal(22,2)")
    return ld.union_all([gone, *[described(v.version) for v in target.versions() if v.version not in removed]])
