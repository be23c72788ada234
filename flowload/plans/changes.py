"""Change-data-capture jobs on the orders change log (``order_changes``).

Offsets are binary-log positions: the integer after the last ``.`` of ``log_file``, then
``log_pos``. Exact repeated deliveries of an event collapse everywhere except where a job keeps
the log as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.functions.offsets import binlog_offset, file_number
from flowload.functions.ranking import global_row_number
from flowload.operators import cdc
from flowload.operators import load as ld
from flowload.operators.runs import latest_snapshot
from flowload.session import join_path, new_run_dir, read_table

PAYLOAD = ["account_id", "status", "amount", "modified_on"]
SEED_FILE, SEED_POS = "srcdb-bin.000010", 4

FILE_NO = "cast(regexp_extract(log_file, '[^.]*$') as integer)"


def _changes(spark, source_dir):
    return read_table(spark, source_dir, "order_changes")


LATEST_CHANGE_SQL = f"""
latest as (
  select * from (
    select *, row_number() over (partition by order_id order by {FILE_NO} desc, log_pos desc) as rn
    from (select distinct * from order_changes {{where}})) where rn = 1)
"""


def _latest_sql(where: str = "") -> str:
    return LATEST_CHANGE_SQL.format(where=where)


CURRENT_ORDERS_SQL = f"""
with {_latest_sql()}
select coalesce(s.order_id, l.order_id) as order_id,
       case when l.order_id is not null then l.account_id else s.account_id end as account_id,
       case when l.order_id is not null then l.status else s.status end as status,
       case when l.order_id is not null then l.amount else s.amount end as amount,
       s.currency, s.created_on,
       case when l.order_id is not null then l.modified_on else s.modified_on end as modified_on
from shop_orders s full outer join latest l on s.order_id = l.order_id
where l.op is null or l.op <> 'd'
"""


def orders_cdc_snapshot_then_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrate the orders snapshot, then apply every change event after it.

    The target is overwritten with the snapshot while the table waits for migration; the change
    log is then applied in one aggregation and one join, the last applied offset is stored and
    the table is marked tracked.
    """
    target = ld.Target(spark, join_path(new_run_dir(spark, "orders_cdc"), "target"), "shop_orders")
    snapshot = read_table(spark, source_dir, "shop_orders").drop("modified_epoch")
    ld.load_overwrite(target, snapshot, info={"status": "waiting_for_migration"})
    changes = _changes(spark, source_dir)
    after = cdc.latest_offset_after(target.latest_info("offset"))
    applied = cdc.apply_to_snapshot(target.read(), changes, ["order_id"], binlog_offset(), PAYLOAD, after=after)
    last = cdc.current_offset(changes).collect()[0]
    ld.load_overwrite(target, applied, info={"status": "tracked", "offset": [last.log_file, last.log_pos]})
    return target.read()


SOFT_DELETED_SQL = f"""
with {_latest_sql()},
prev as (
  select * from (
    select *, row_number() over (partition by order_id order by {FILE_NO} desc, log_pos desc) as rn
    from (select distinct * from order_changes where op <> 'd')) where rn = 1)
select l.order_id,
       case when l.op = 'd' then p.account_id else l.account_id end as account_id,
       case when l.op = 'd' then p.status else l.status end as status,
       case when l.op = 'd' then p.amount else l.amount end as amount,
       case when l.op = 'd' then p.modified_on else l.modified_on end as modified_on,
       l.op = 'd' as _deleted
from latest l left join prev p on p.order_id = l.order_id
"""


def cdc_apply_soft_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """All change events applied to an empty target; deleted orders stay as soft-deleted rows."""
    return cdc.apply_changes(_changes(spark, source_dir), ["order_id"], binlog_offset(), PAYLOAD, deletes="soft")


AFTER_SEED = f"({FILE_NO} > 10 or ({FILE_NO} = 10 and log_pos > 4))"

LIVE_AFTER_SEED_SQL = f"""
with {_latest_sql('where ' + AFTER_SEED)}
select order_id, account_id, status, amount, modified_on from latest where op <> 'd'
"""


def cdc_stream_only_from_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skip the snapshot: apply only the changes after the seeded offset to an empty target."""
    after = cdc.read_changes_after(_changes(spark, source_dir), cdc.binlog_position(SEED_FILE, SEED_POS),
                                   binlog_offset())
    return cdc.apply_changes(after, ["order_id"], binlog_offset(), PAYLOAD, deletes="hard")


CHANGES_AFTER_SEED_SQL = f"select * from order_changes where {AFTER_SEED}"


def change_log_after_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events strictly after the seeded offset, as they are."""
    return cdc.read_changes_after(_changes(spark, source_dir), cdc.binlog_position(SEED_FILE, SEED_POS),
                                  binlog_offset())


LATE_EVENTS_SQL = f"""
with d as (select distinct *, {FILE_NO} as f from order_changes)
select log_file, log_pos, op, order_id, account_id, status, amount, modified_on, captured_at from d a
where exists (select 1 from d b where b.order_id = a.order_id and b.captured_at < a.captured_at
              and (b.f > a.f or (b.f = a.f and b.log_pos > a.log_pos)))
"""


def late_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change events that arrived after a newer event of the same order."""
    changes = _changes(spark, source_dir)
    return cdc.late_events(changes, ["order_id"], binlog_offset(), F.col("captured_at"),
                           F.date_trunc("hour", F.col("captured_at")))


OFFSET_RANKS_SQL = f"""
select log_file, log_pos, {FILE_NO} as file_no,
       dense_rank() over (order by {FILE_NO}, log_pos) as seq_rank
from (select distinct log_file, log_pos from order_changes)
"""


def cdc_offset_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct offset with its file number and dense rank in offset order."""
    offsets = _changes(spark, source_dir).select("log_file", "log_pos").distinct() \
        .withColumn("file_no", file_number("log_file"))
    positions = offsets.select("file_no", "log_pos").distinct()
    ranked = global_row_number(positions, ["file_no", "log_pos"], "seq_rank")
    return offsets.join(ranked, ["file_no", "log_pos"]).select("log_file", "log_pos", "file_no", "seq_rank")


CURRENT_OFFSET_SQL = f"""
select log_file, log_pos, (select count(*) from (select distinct log_file, log_pos from order_changes)) as changes
from order_changes order by {FILE_NO} desc, log_pos desc limit 1
"""


def cdc_current_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last log position and the number of distinct offsets."""
    return cdc.current_offset(_changes(spark, source_dir))


TABLE_STATUS_SQL = """
with runs as (
  select * from (
    select *, row_number() over (partition by run_id order by polled_at desc) as rn from flow_runs
    where starts_with(flow_name, 'cdc_') and table_name is not null) where rn = 1)
select flow_name, table_name,
       case when count(*) filter (where status = 'succeeded') > 0 then 'tracked' else 'waiting_for_migration' end as status,
       min(started_at) filter (where status = 'succeeded') as since
from runs group by flow_name, table_name
"""


def cdc_table_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of each replicated table from its run log."""
    runs = read_table(spark, source_dir, "flow_runs")
    cdc_runs = runs.where(F.col("flow_name").startswith("cdc_") & F.col("table_name").isNotNull())
    return cdc.table_status(latest_snapshot(cdc_runs))


CHANGE_GAPS_SQL = f"""
with d as (select distinct *, {FILE_NO} as f from order_changes),
o as (select *, lag(modified_on) over (partition by order_id order by f, log_pos) as prev,
             row_number() over (partition by order_id order by f, log_pos) as i,
             row_number() over (partition by order_id order by f desc, log_pos desc) as j from d)
select order_id, count(*) as changes,
       max(case when i = 1 then modified_on end) as first_change,
       max(case when j = 1 then modified_on end) as last_change,
       max(epoch_us(modified_on) - epoch_us(prev)) / 1000000.0 as max_gap_seconds
from o group by order_id
"""


def change_rate_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: number of changes, first and last change time, and the largest gap between
    consecutive changes in offset order."""
    changes = _changes(spark, source_dir).distinct()
    return cdc.consecutive_gaps(changes, ["order_id"], binlog_offset(), "modified_on", file_number("log_file"))


CAPTURE_LAG_SQL = """
with e as (select * from (select *, row_number() over (partition by log_file, log_pos order by captured_at) as rn
                          from order_changes) where rn = 1),
l as (select cast(captured_at as date) as capture_day, epoch_us(captured_at) - epoch_us(modified_on) as lag from e)
select capture_day, count(*) as events, count(*) filter (where lag > 3600000000) as late_events,
       cast(sum(lag) as double) / count(lag) / 1000000.0 as avg_lag_seconds, max(lag) / 1000000.0 as max_lag_seconds
from l group by capture_day
"""


def cdc_capture_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replication lag of the change log per capture day: events, events captured over an hour
    after their commit, mean and largest lag in seconds."""
    return cdc.capture_lag(_changes(spark, source_dir))
