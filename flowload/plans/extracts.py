"""Extract jobs on the shop order, account and version tables of a source folder.

Each job is ``(spark, source_dir) -> DataFrame``; ``source_dir`` holds ``<table>.parquet``.
The ``*_SQL`` constants state the same result in plain SQL over tables of the same names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.operators import extract as ex
from flowload.operators import load as ld
from flowload.session import join_path, new_run_dir, read_table
from flowload.spec import DateRange, Epoch, RunningNumber, TableSpec, resolve_period, TIME_PERIODS

ORDER_COLUMNS = ["order_id", "account_id", "status", "amount", "currency", "created_on", "modified_on",
                 "modified_epoch"]


def _orders(spark, source_dir):
    return read_table(spark, source_dir, "shop_orders")


ALL_ORDERS_SQL = "select * from shop_orders"


def extract_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full extract of the orders table."""
    spec = TableSpec(name="shop_orders", extract_method="all", loading_mode="overwrite")
    rows, _ = ex.extract_with_spec(_orders(spark, source_dir), spec)
    return rows


MARCH_MODIFIED_SQL = """
select order_id, modified_on from shop_orders
where modified_on >= timestamp '2025-03-01 00:00:00' and modified_on < timestamp '2025-04-01 00:00:00'
"""


def date_range_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders modified in the half-open March 2025 window."""
    spec = TableSpec(name="shop_orders", extract_method="incremental", incremental_field="modified_on",
                     date_range=DateRange(start_date="2025-03-01 00:00:00", end_date="2025-04-01 00:00:00"))
    rows, _ = ex.extract_with_spec(_orders(spark, source_dir), spec, as_of="2025-07-01 00:00:00")
    return rows.select("order_id", "modified_on")


MARCH_MODIFIED_INCLUSIVE_SQL = """
select order_id, modified_on from shop_orders
where modified_on >= timestamp '2025-03-01 00:00:00' and modified_on <= timestamp '2025-04-01 00:00:00'
"""


def date_range_extract_inclusive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders modified in March 2025 with the window end included."""
    spec = TableSpec(name="shop_orders", extract_method="incremental", incremental_field="modified_on",
                     date_range=DateRange(start_date="2025-03-01 00:00:00", end_date="2025-04-01 00:00:00",
                                          include_end_value=True))
    rows, _ = ex.extract_with_spec(_orders(spark, source_dir), spec, as_of="2025-07-01 00:00:00")
    return rows.select("order_id", "modified_on")


LAST_TEN_DAYS_SQL = """
select order_id, modified_on from shop_orders
where modified_on >= timestamp '2025-06-10 00:00:00' and modified_on < timestamp '2025-06-20 15:00:00'
"""


def days_back_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the 10 days before the run (from midnight), no start date set."""
    rows, _, _ = ex.extract_date_range(_orders(spark, source_dir), "modified_on", DateRange(days_back=10),
                                       as_of="2025-06-20 15:00:00")
    return rows.select("order_id", "modified_on")


ROUNDED_END_SQL = """
select order_id, modified_on from shop_orders
where modified_on >= timestamp '2025-05-01 00:00:00' and modified_on < timestamp '2025-06-01 00:00:00'
"""


def end_offset_roundup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Custom window whose end is shifted by +2 hours and rounded up to the next day."""
    window = DateRange(start_date="2025-05-01 00:00:00", end_date="2025-05-31 10:20:00", utc_offset="+2",
                       round_up=True)
    rows, _, _ = ex.extract_date_range(_orders(spark, source_dir), "modified_on", window, as_of="2025-07-01")
    return rows.select("order_id", "modified_on")


PERIODS = [p for p in TIME_PERIODS if p != "custom"]


def period_bounds(as_of, utc_offset=0) -> list:
    return [(p, *resolve_period(p, as_of, utc_offset)) for p in PERIODS]


def relative_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every named relative period resolved at 2025-06-18 09:30 with the rows each would extract.

    One scan counts all periods at once (one conditional count per period), then the counts
    are turned into one row per period.
    """
    bounds = period_bounds(dt.datetime(2025, 6, 18, 9, 30))
    orders = _orders(spark, source_dir)
    counts = orders.agg(*[F.count_if(ex.in_range("modified_on",
                                                  None if lo is None else ex.ts_lit(lo),
                                                  None if hi is None else ex.ts_lit(hi))).alias(f"c{i}")
                          for i, (_, lo, hi) in enumerate(bounds)])
    pieces = ", ".join(f"'{p}', c{i}" for i, (p, _, _) in enumerate(bounds))
    stacked = counts.selectExpr(f"stack({len(bounds)}, {pieces}) as (period, rows)")
    frame = spark.createDataFrame([(p, lo, hi) for p, lo, hi in bounds],
                                  "period string, lo timestamp_ntz, hi timestamp_ntz")
    return frame.join(F.broadcast(stacked), "period").select("period", "lo", "hi", F.col("rows").cast("bigint"))


def relative_periods_sql() -> str:
    """The period rows as SQL literals plus their counts."""
    parts = []
    for p, lo, hi in period_bounds(dt.datetime(2025, 6, 18, 9, 30)):
        lo_s = "null" if lo is None else f"timestamp '{lo}'"
        hi_s = "null" if hi is None else f"timestamp '{hi}'"
        cond = "modified_on is not null"
        if lo is not None:
            cond += f" and modified_on >= {lo_s}"
        if hi is not None:
            cond += f" and modified_on < {hi_s}"
        parts.append(f"select '{p}' as period, cast({lo_s} as timestamp) as lo, cast({hi_s} as timestamp) as hi, "
                     f"(select count(*) from shop_orders where {cond}) as rows")
    return "\nunion all\n".join(parts)


def split_window_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """March 2025 split into 3-day chunks, rows per chunk."""
    return ex.count_by_chunk(_orders(spark, source_dir), "modified_on", "2025-03-01", "2025-04-01", "days", 3)


THREE_DAY_CHUNKS_SQL = """
with chunks as (
  select cast(i as integer) as chunk_id,
         timestamp '2025-03-01 00:00:00' + i * interval 3 day as lo,
         least(timestamp '2025-03-01 00:00:00' + (i + 1) * interval 3 day, timestamp '2025-04-01 00:00:00') as hi
  from range(0, 11) t(i)
)
select c.chunk_id, c.lo, c.hi,
       (select count(*) from shop_orders o where o.modified_on >= c.lo and o.modified_on < c.hi) as rows
from chunks c
"""


def split_window_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """[2025-01-31, 2025-07-01) split into calendar months stepped from the 31st, rows per chunk."""
    return ex.count_by_chunk(_orders(spark, source_dir), "modified_on", "2025-01-31", "2025-07-01", "months", 1)


MONTH_CHUNKS_SQL = """
with chunks as (
  select cast(i as integer) as chunk_id,
         timestamp '2025-01-31 00:00:00' + i * interval 1 month as lo,
         least(timestamp '2025-01-31 00:00:00' + (i + 1) * interval 1 month, timestamp '2025-07-01 00:00:00') as hi
  from range(0, 6) t(i)
)
select c.chunk_id, c.lo, c.hi,
       (select count(*) from shop_orders o where o.modified_on >= c.lo and o.modified_on < c.hi) as rows
from chunks c
"""


ORDER_ID_RANGE_SQL = """
select order_id, account_id, modified_on from shop_orders where order_id >= 5000100 and order_id <= 5000400
"""


def running_number_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by running number 5000100..5000400, both ends included."""
    spec = TableSpec(name="shop_orders", extract_method="incremental", incremental_field="order_id",
                     running_number=RunningNumber(5000100, 5000400, include_end_value=True))
    rows, _ = ex.extract_with_spec(_orders(spark, source_dir), spec)
    return rows.select("order_id", "account_id", "modified_on")


ORDER_ID_CHUNKS_SQL = """
select cast(floor((order_id - 5000000) / 30000) as bigint) as chunk_id,
       cast(5000000 + 30000 * floor((order_id - 5000000) / 30000) as bigint) as lo,
       cast(5000000 + 30000 * floor((order_id - 5000000) / 30000) + 30000 as bigint) as hi,
       count(*) as rows
from shop_orders where order_id >= 5000000 group by 1, 2, 3
"""


def running_number_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-ended running-number extract from 5000000 cut into value chunks of 30000."""
    rows = ex.chunk_running_number(_orders(spark, source_dir), "order_id", 5000000, 30000)
    return (rows.groupBy("chunk_id", "chunk_lo", "chunk_hi").agg(F.count(F.lit(1)).alias("rows"))
            .select("chunk_id", F.col("chunk_lo").cast("bigint").alias("lo"),
                    F.col("chunk_hi").cast("bigint").alias("hi"), "rows"))


APRIL_EPOCH_SQL = """
select order_id, modified_epoch from shop_orders
where modified_epoch > 0 and modified_epoch >= 1743465600 and modified_epoch < 1746057600
"""


def epoch_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose unix-epoch modification lies in April 2025."""
    spec = TableSpec(name="shop_orders", extract_method="incremental", incremental_field="modified_epoch",
                     epoch=Epoch(1743465600, 1746057600))
    rows, _ = ex.extract_with_spec(_orders(spark, source_dir), spec)
    return rows.select("order_id", "modified_epoch")


CUSTOM_INCREMENT_SQL = """
select order_id, coalesce(modified_on, created_on) as increment_value from shop_orders
where coalesce(modified_on, created_on) >= timestamp '2025-06-01 00:00:00'
  and coalesce(modified_on, created_on) < timestamp '2025-07-01 00:00:00'
"""


def custom_increment_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract by the expression ``coalesce(modified_on, created_on)`` over June 2025."""
    expr = "coalesce(modified_on, created_on)"
    spec = TableSpec(name="shop_orders", extract_method="incremental", incremental_field=expr,
                     is_custom_incremental=True,
                     date_range=DateRange(start_date="2025-06-01", end_date="2025-07-01"))
    rows, _ = ex.extract_with_spec(_orders(spark, source_dir), spec, as_of="2025-07-01")
    return rows.select("order_id", F.expr(expr).alias("increment_value"))


NEXT_MARKERS_SQL = """
select timestamp '2025-07-01 00:00:00' as date_marker, timestamp '2025-06-01 00:00:00' as failed_marker,
       timestamp '2025-07-01 00:00:00' as failed_marker_forced,
       (select max(order_id) from shop_orders) as number_marker,
       (select max(modified_epoch) from shop_orders) as epoch_marker
"""


def next_marker(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-water marks after a run from marker 2025-06-01 to as_of 2025-07-01 (open end)."""
    old, as_of = dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 1)
    _, (_, hi), _ = ex.extract_date_range(_orders(spark, source_dir), "modified_on", DateRange(), as_of, old)
    dates = [ex.next_date_marker(old, hi, True), ex.next_date_marker(old, hi, False, False),
             ex.next_date_marker(old, hi, False, True)]
    orders = _orders(spark, source_dir)
    return orders.agg(ex.ts_lit(dates[0]).alias("date_marker"), ex.ts_lit(dates[1]).alias("failed_marker"),
                      ex.ts_lit(dates[2]).alias("failed_marker_forced"),
                      ex.max_marker(orders, "order_id").alias("number_marker"),
                      ex.max_marker(orders, "modified_epoch").alias("epoch_marker"))


NULL_INCREMENTS_SQL = """
select 'shop_orders' as table_name, 'modified_on' as field, count(*) filter (where modified_on is null) as null_rows, count(*) as total_rows from shop_orders
union all select 'shop_orders', 'modified_epoch', count(*) filter (where modified_epoch is null), count(*) from shop_orders
union all select 'accounts', 'updated_at', count(*) filter (where updated_at is null), count(*) from accounts
union all select 'order_changes', 'modified_on', count(*) filter (where modified_on is null), count(*) from order_changes
"""


def null_increment_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each increment field can never extract because it is null."""
    orders = _orders(spark, source_dir)
    parts = [ex.null_increment_count(orders, "modified_on", "shop_orders", "modified_on"),
             ex.null_increment_count(orders, "modified_epoch", "shop_orders", "modified_epoch"),
             ex.null_increment_count(read_table(spark, source_dir, "accounts"), "updated_at", "accounts", "updated_at"),
             ex.null_increment_count(read_table(spark, source_dir, "order_changes"), "modified_on",
                                     "order_changes", "modified_on")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TRACK_FORWARD_SQL = """
select order_id, modified_on, case when modified_on < timestamp '2025-04-15 00:00:00' then 1 else 2 end as run_no
from shop_orders
where modified_on >= timestamp '2025-02-01 00:00:00' and modified_on < timestamp '2025-07-01 00:00:00'
"""


def track_forward_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill from 2025-02-01 to 2025-04-15, then track forward from the stored marker."""
    orders = _orders(spark, source_dir)
    run1, _, marker = ex.extract_since(orders, "modified_on", None, "2025-04-15", start_date="2025-02-01")
    run2, _, _ = ex.extract_since(orders, "modified_on", marker, "2025-07-01", start_date="2025-02-01")
    return (run1.select("order_id", "modified_on", F.lit(1).alias("run_no"))
            .unionByName(run2.select("order_id", "modified_on", F.lit(2).alias("run_no"))))


VERSIONS_AS_OF_SQL = """
select * from account_versions
where valid_from <= timestamp '2025-03-15 00:00:00'
  and (valid_to is null or timestamp '2025-03-15 00:00:00' < valid_to)
"""


def accounts_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions valid at 2025-03-15."""
    return ex.extract_as_of(read_table(spark, source_dir, "account_versions"), "2025-03-15 00:00:00")


VERSIONS_STARTED_SQL = """
select *, valid_to is not null as is_closed from account_versions
where valid_from >= timestamp '2025-01-01 00:00:00' and valid_from < timestamp '2025-02-01 00:00:00'
"""


def system_versions_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions that started in January 2025, closed ones marked."""
    return ex.extract_versions(read_table(spark, source_dir, "account_versions"), "2025-01-01", "2025-02-01")


CHANGE_TRACKING_LAST_VERSION = 0

CHANGED_ORDERS_SQL = """
with counted as (
  select * from tracked_changes where change_version > 0
), net as (
  select order_id, max(change_version) as change_version,
         arg_max(operation, change_version * 10 + case operation when 'D' then 3 when 'U' then 2 when 'I' then 1 else 0 end) as op
  from counted group by order_id
)
select n.order_id,
       case when n.op = 'D' or o.order_id is null then 'D' else n.op end as change_op,
       n.change_version,
       case when n.op = 'D' then null else o.account_id end as account_id,
       case when n.op = 'D' then null else o.status end as status,
       case when n.op = 'D' then null else o.amount end as amount,
       case when n.op = 'D' then null else o.modified_on end as modified_on
from net n left join shop_orders o on o.order_id = n.order_id
"""


def change_tracking_run(spark: SparkSession, source_dir: str, target: ld.Target,
                        first_version: int = CHANGE_TRACKING_LAST_VERSION) -> int:
    """One change-tracking run: changes after the stored synced version (``first_version`` before
    the first run) are extracted and written as a new target version, committed together with
    the highest change_version seen, which the next run starts after."""
    stored = target.latest_info("synced_version")
    last = int(stored) if stored is not None else first_version
    changes = read_table(spark, source_dir, "tracked_changes")
    changed = ex.extract_change_tracking(changes, _orders(spark, source_dir), ["order_id"], last,
                                         value_cols=["account_id", "status", "amount", "modified_on"])
    staged = ld.stage(changed, target.staging_path())
    synced = next_synced_version(staged)
    return ld.load_overwrite(target, staged, info={"synced_version": last if synced is None else synced})


def change_tracking_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders changed since the synced version, values fetched from the orders table; the highest
    change_version is stored as the next synced version."""
    target = ld.Target(spark, join_path(new_run_dir(spark, "change_tracking"), "changed"), "shop_orders_changes")
    change_tracking_run(spark, source_dir, target)
    return target.read()


def next_synced_version(changed: DataFrame):
    """The version a next change-tracking run starts after (None when nothing changed)."""
    row = changed.agg(F.max("change_version").alias("v")).collect()[0]
    return row.v
