"""Run-log analytics and load audits.

The run log holds one row per poll snapshot of a run; every report first takes each run at its
latest snapshot (one ``max(struct)`` aggregation per run id). Status text is compared after
trimming and lower-casing.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.operators.extract import ts_lit

# Run statuses the service reports.
KNOWN_STATUSES = ("pending", "running", "succeeded", "failed", "canceled", "skipped")


class RunLogError(ValueError):
    pass


def latest_snapshot(runs: DataFrame, run_id: str = "run_id", polled: str = "polled_at") -> DataFrame:
    """Each run at its latest snapshot (greatest ``polled_at``)."""
    rest = [c for c in runs.columns if c not in (run_id, polled)]
    best = runs.groupBy(run_id).agg(F.max(F.struct(polled, *rest)).alias("_l"))
    return best.select(run_id, *[F.col(f"_l.{c}").alias(c) for c in [polled, *rest]]).select(*runs.columns)


def norm_status(col: str = "status"):
    return F.lower(F.trim(F.col(col)))


def runs_in_window(runs: DataFrame, start, end, started: str = "started_at") -> DataFrame:
    """Runs started in ``[start, end)``; both ends are required."""
    if start is None or end is None:
        raise RunLogError("a run window needs both a start and an end")
    return runs.where((F.col(started) >= ts_lit(start)) & (F.col(started) < ts_lit(end)))


def group_status(runs: DataFrame, group: str = "run_group_id", status: str = "status") -> DataFrame:
    """Roll child statuses up per group: running, succeeded, failed, partially succeeded, unknown.

    Adds ``runs``, ``failed`` and ``unknown_statuses`` (sorted distinct unknown texts as given).
    """
    s = norm_status(status)
    known = s.isin(*KNOWN_STATUSES)
    agg = runs.groupBy(group).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "succeeded").alias("_ok"),
        F.count_if(s.isin("pending", "running")).alias("_open"),
        F.count_if(s.isin("succeeded", "canceled", "skipped")).alias("_benign"),
        F.count_if(~known | s.isNull()).alias("_unknown"),
        F.array_sort(F.collect_set(F.when(~known, F.col(status)))).alias("unknown_statuses"))
    state = (F.when(F.col("_open") > 0, "running")
             .when(F.col("_ok") == F.col("runs"), "succeeded")
             .when(F.col("failed") == F.col("runs"), "failed")
             .when((F.col("failed") > 0) & (F.col("failed") + F.col("_benign") == F.col("runs")), "partially succeeded")
             .when(F.col("_unknown") > 0, "unknown")
             .otherwise("succeeded"))
    return agg.select(group, state.alias("status"), "runs", "failed", "unknown_statuses")


def threshold_reports(runs: DataFrame, over_limit: bool = True, failures: bool = True,
                      warnings: bool = True) -> DataFrame:
    """Runs over their time limit, failed runs and warnings, each report only when enabled.

    One pass: every run is tagged with the reports it belongs to and exploded once.
    """
    seconds = (F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1_000_000.0))
    s = norm_status("status")
    tags = []
    if over_limit:
        tags.append(F.when(F.col("time_limit_seconds").isNotNull() & seconds.isNotNull()
                           & (seconds > F.col("time_limit_seconds")), F.lit("over_limit")))
    if failures:
        tags.append(F.when(s == "failed", F.lit("failure")))
    if warnings:
        tags.append(F.when(s == "warning", F.lit("warning")))
    if not tags:
        return runs.sparkSession.createDataFrame(
            [], "report string, run_id bigint, flow_name string, seconds double, error_message string")
    tagged = runs.select("run_id", "flow_name", seconds.alias("seconds"), "error_message",
                         F.filter(F.array(*tags), lambda x: x.isNotNull()).alias("_r"))
    return tagged.select(F.explode("_r").alias("report"), "run_id", "flow_name", "seconds", "error_message")


def run_durations(runs: DataFrame, flow: str = "flow_name") -> DataFrame:
    """Per flow: runs, finished runs, failed runs, runs over their time limit, and the mean and
    largest duration in seconds of the finished ones (durations summed as whole microseconds)."""
    us = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    over = F.col("time_limit_seconds").isNotNull() & (us > F.col("time_limit_seconds") * F.lit(1_000_000))
    return (runs.select(flow, norm_status("status").alias("_s"), us.alias("_us"), over.alias("_over"))
            .groupBy(flow)
            .agg(F.count(F.lit(1)).alias("runs"), F.count("_us").alias("finished"),
                 F.count_if(F.col("_s") == "failed").alias("failed"),
                 F.count_if(F.coalesce(F.col("_over"), F.lit(False))).alias("over_limit"),
                 (F.sum("_us") / F.count("_us") / F.lit(1_000_000.0)).alias("avg_seconds"),
                 (F.max("_us") / F.lit(1_000_000.0)).alias("max_seconds")))


def load_audit(spark: SparkSession, table_name: str, before: Optional[DataFrame], batch: DataFrame,
               after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One audit row of a keyed load: rows before, extracted, inserted, updated, deleted, after."""
    from flowload.operators.load import AUDIT_SCHEMA, merge_audit
    if before is None:
        before = spark.createDataFrame([], batch.select(*keys).schema)
    counts = merge_audit(table_name, before, batch, after, keys)
    return spark.createDataFrame([counts], AUDIT_SCHEMA).select(*[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])
