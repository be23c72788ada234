"""Run-log jobs on ``flow_runs``: runs in a window, run-group status and threshold reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowload.operators import runs as rl
from flowload.session import read_table

LATEST_RUNS = """
latest as (select * from (select *, row_number() over (partition by run_id order by polled_at desc) as rn
                          from flow_runs) where rn = 1)
"""


def _latest(spark, source_dir):
    return rl.latest_snapshot(read_table(spark, source_dir, "flow_runs"))


MARCH_RUNS_SQL = f"""
with {LATEST_RUNS}
select run_id, run_group_id, flow_name, status, started_at, ended_at from latest
where started_at >= timestamp '2025-03-01 00:00:00' and started_at < timestamp '2025-04-01 00:00:00'
"""


def runs_in_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs started in March 2025 at their latest snapshot."""
    return rl.runs_in_window(_latest(spark, source_dir), "2025-03-01", "2025-04-01").select(
        "run_id", "run_group_id", "flow_name", "status", "started_at", "ended_at")


KNOWN = "('pending', 'running', 'succeeded', 'failed', 'canceled', 'skipped')"

GROUP_STATUS_SQL = f"""
with {LATEST_RUNS},
n as (select *, lower(trim(status)) as s from latest)
select run_group_id,
  case when count(*) filter (where s in ('pending', 'running')) > 0 then 'running'
       when count(*) filter (where s = 'succeeded') = count(*) then 'succeeded'
       when count(*) filter (where s = 'failed') = count(*) then 'failed'
       when count(*) filter (where s = 'failed') > 0
            and count(*) filter (where s in ('failed', 'succeeded', 'canceled', 'skipped')) = count(*) then 'partially succeeded'
       when count(*) filter (where s not in {KNOWN}) > 0 then 'unknown'
       else 'succeeded' end as status,
  count(*) as runs, count(*) filter (where s = 'failed') as failed,
  coalesce(list_sort(list_distinct(list(status) filter (where s not in {KNOWN}))), []) as unknown_statuses
from n group by run_group_id
"""


def run_group_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child run statuses rolled up per run group."""
    return rl.group_status(_latest(spark, source_dir))


THRESHOLD_REPORTS_SQL = f"""
with {LATEST_RUNS},
n as (select *, lower(trim(status)) as s, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 as seconds from latest)
select 'over_limit' as report, run_id, flow_name, seconds, error_message from n
  where time_limit_seconds is not null and seconds is not null and seconds > time_limit_seconds
union all select 'failure', run_id, flow_name, seconds, error_message from n where s = 'failed'
union all select 'warning', run_id, flow_name, seconds, error_message from n where s = 'warning'
"""


def run_threshold_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs over their time limit, failed runs and warnings."""
    return rl.threshold_reports(_latest(spark, source_dir))


RUN_DURATIONS_SQL = f"""
with {LATEST_RUNS},
d as (select flow_name, lower(trim(status)) as s, epoch_us(ended_at) - epoch_us(started_at) as us,
             time_limit_seconds from latest)
select flow_name, count(*) as runs, count(us) as finished, count(*) filter (where s = 'failed') as failed,
       count(*) filter (where time_limit_seconds is not null and us > time_limit_seconds * 1000000) as over_limit,
       cast(sum(us) as double) / count(us) / 1000000.0 as avg_seconds, max(us) / 1000000.0 as max_seconds
from d group by flow_name
"""


def flow_run_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per flow, at each run's latest snapshot: run counts by outcome and duration statistics."""
    return rl.run_durations(_latest(spark, source_dir))
