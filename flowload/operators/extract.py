"""Which rows a run extracts: full, date range, running number, epoch, change tracking and
system-versioned history.

Window bounds are resolved on the driver into literals and applied to the bare increment
column, so Spark pushes them into the Parquet scan. A custom increment is any Column
expression; it is filtered after the scan. Splitting a window into chunks never loops over
chunks on the driver: each row gets a chunk id by arithmetic in one job.
"""

from __future__ import annotations

import datetime as dt
from typing import Optional, Sequence, Union

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from flowload.spec import DateRange, Epoch, SpecError, TableSpec, parse_timestamp

Field = Union[str, Column]


def _col(field: Field) -> Column:
    return F.col(field) if isinstance(field, str) else field


def ts_lit(value) -> Column:
    """Zone-less timestamp literal, built from its text so no session or machine time zone can
    shift the wall-clock value."""
    ts = parse_timestamp(value)
    if ts is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def extract_all(df: DataFrame) -> DataFrame:
    """Full extract: every row, nothing filtered."""
    return df


def in_range(field: Field, lo=None, hi=None, include_end: bool = False, include_start: bool = True) -> Column:
    """``lo <= x < hi`` (``<= hi`` with ``include_end``); a missing bound is open. Nulls are out."""
    col = _col(field)
    cond = col.isNotNull()
    if lo is not None:
        cond = cond & ((col >= lo) if include_start else (col > lo))
    if hi is not None:
        cond = cond & ((col <= hi) if include_end else (col < hi))
    return cond


def extract_range(df: DataFrame, field: Field, lo=None, hi=None, include_end: bool = False,
                  include_start: bool = True) -> DataFrame:
    return df.where(in_range(field, lo, hi, include_end, include_start))


def extract_date_range(df: DataFrame, field: Field, window: DateRange, as_of, marker=None):
    """Date-range extract of one run; returns ``(rows, (lo, hi), next_marker)``."""
    window.validate()
    lo, hi, include_end = window.resolve(as_of, marker)
    rows = extract_range(df, field,
                         ts_lit(lo) if lo is not None else None,
                         ts_lit(hi) if hi is not None else None, include_end)
    return rows, (lo, hi), hi


def extract_since(df: DataFrame, field: Field, marker, as_of, start_date=None):
    """Track forward: ``[marker or start, as_of)``; the next marker is ``as_of``."""
    window = DateRange(start_date=start_date)
    return extract_date_range(df, field, window, as_of, marker)


def extract_running_number(df: DataFrame, field: Field, start=None, end=None,
                           include_end: bool = False, after_marker=None) -> DataFrame:
    """Numeric range ``start <= x < end`` (``<= end`` with ``include_end``); with a stored marker
    the run starts strictly after it."""
    if after_marker is not None:
        return extract_range(df, field, F.lit(after_marker), None if end is None else F.lit(end),
                             include_end, include_start=False)
    return extract_range(df, field, None if start is None else F.lit(start),
                         None if end is None else F.lit(end), include_end)


def extract_epoch(df: DataFrame, field: Field, start=None, end=None, include_end: bool = False,
                  after_marker=None) -> DataFrame:
    """Unix-epoch seconds range; bounds must be positive, zero and null values never match. With a
    stored marker the run starts strictly after it."""
    Epoch(start, end, include_end).validate()
    return extract_running_number(df.where(_col(field) > 0), field, start, end, include_end, after_marker)


def extract_with_spec(df: DataFrame, spec: TableSpec, as_of=None, marker=None):
    """Apply a table spec's extract method; returns ``(rows, next_marker)``.

    The next marker is the window's end for dates. For numbers and epochs it is the greatest value
    extracted, or the old marker without rows; rows that appear above it meanwhile are left to the next run.
    """
    if spec.extract_method == "all":
        return df, None
    if spec.extract_method != "incremental":
        raise SpecError("extract_method", f"{spec.extract_method!r} needs its own source, not a table scan")
    field = F.expr(spec.incremental_field) if spec.is_custom_incremental else F.col(spec.incremental_field)
    if spec.date_range is not None:
        rows, _, nxt = extract_date_range(df, field, spec.date_range, as_of, marker)
        return rows, nxt
    if spec.running_number is not None:
        rn = spec.running_number
        rows = extract_running_number(df, field, rn.start_value, rn.end_value, rn.include_end_value, marker)
    else:
        ep = spec.epoch
        rows = extract_epoch(df, field, ep.start_value, ep.end_value, ep.include_end_value, marker)
    top = rows.agg(max_marker(rows, field)).first()[0]
    return (rows, marker) if top is None else (rows.where(field <= F.lit(top)), top)


# ---------------------------------------------------------------------------------------------
# chunks
# ---------------------------------------------------------------------------------------------

_FIXED = {"minutes": 60, "hours": 3600, "days": 86400, "weeks": 7 * 86400}


def window_chunk_count(lo, hi, unit: str, size: int) -> int:
    lo, hi = parse_timestamp(lo), parse_timestamp(hi)
    if unit == "dont_split":
        return 1
    if unit in _FIXED:
        span = (hi - lo).total_seconds()
        step = _FIXED[unit] * size
        return max(1, int(-(-span // step)))
    from flowload.spec import _add_months
    months = 12 * size if unit == "years" else size
    n = 1
    while _add_months(lo, n * months) < hi:
        n += 1
    return n


def _chunk_start(lo: Column, i: Column, unit: str, size: int) -> Column:
    if unit in _FIXED:
        return F.timestamp_add("SECOND", i * F.lit(_FIXED[unit] * size), lo)
    months = 12 * size if unit == "years" else size
    return F.timestamp_add("MONTH", (i * F.lit(months)).cast("int"), lo)


def split_window(spark: SparkSession, lo, hi, unit: str = "days", size: int = 1) -> DataFrame:
    """Chunks ``(chunk_id, lo, hi)`` of ``[lo, hi)``: each ``size`` units from the window start,
    calendar months and years stepped from the start and clamped to the month's last day,
    the last chunk clipped at ``hi``."""
    if unit not in ("dont_split", "minutes", "hours", "days", "weeks", "months", "years"):
        raise SpecError("time_interval", f"unknown unit {unit!r}")
    start, end = ts_lit(lo), ts_lit(hi)
    if unit == "dont_split":
        return spark.range(1).select(F.lit(0).alias("chunk_id"), start.alias("lo"), end.alias("hi"))
    n = window_chunk_count(lo, hi, unit, size)
    i = F.col("id")
    chunks = spark.range(n).select(i.cast("int").alias("chunk_id"),
                                   _chunk_start(start, i, unit, size).alias("lo"),
                                   _chunk_start(start, i + 1, unit, size).alias("hi"))
    return (chunks.where(F.col("lo") < end)
            .withColumn("hi", F.least(F.col("hi"), end)))


def chunk_id(field: Field, lo, unit: str, size: int = 1) -> Column:
    """Chunk a value falls in, computed from the value alone (no join with the chunk table)."""
    x, start = _col(field), ts_lit(lo)
    if unit == "dont_split":
        return F.lit(0)
    if unit in _FIXED:
        micros = F.timestamp_diff("MICROSECOND", start, x)
        return F.floor(micros / F.lit(_FIXED[unit] * size * 1_000_000)).cast("int")
    months = 12 * size if unit == "years" else size
    approx = F.floor(((F.year(x) - F.year(start)) * 12 + F.month(x) - F.month(start)) / F.lit(months)).cast("int")
    # the clamped calendar step can put x one chunk lower or higher than the month count says
    guess = F.when(x < _chunk_start(start, approx, unit, size), approx - 1).otherwise(approx)
    return F.when(x >= _chunk_start(start, guess + 1, unit, size), guess + 1).otherwise(guess)


def count_by_chunk(df: DataFrame, field: Field, lo, hi, unit: str, size: int = 1,
                   include_end: bool = False) -> DataFrame:
    """Rows per chunk of a split window, zero for empty chunks; chunks partition the window."""
    spark = df.sparkSession
    chunks = split_window(spark, lo, hi, unit, size)
    rows = extract_range(df, field, ts_lit(lo), ts_lit(hi), include_end)
    n = window_chunk_count(lo, hi, unit, size)
    counts = (rows.select(F.least(chunk_id(field, lo, unit, size), F.lit(n - 1)).alias("chunk_id"))
              .groupBy("chunk_id").agg(F.count(F.lit(1)).alias("rows")))
    return (chunks.join(counts, "chunk_id", "left")
            .select("chunk_id", "lo", "hi", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def chunk_running_number(df: DataFrame, field: Field, start, size: int) -> DataFrame:
    """Value chunks of ``size``: ``chunk_id = floor((x - start) / size)`` with its bounds."""
    x = _col(field)
    cid = F.floor((x - F.lit(start)) / F.lit(size)).cast("bigint")
    return (df.where(x >= F.lit(start))
            .withColumn("chunk_id", cid)
            .withColumn("chunk_lo", F.lit(start) + F.lit(size) * F.col("chunk_id"))
            .withColumn("chunk_hi", F.col("chunk_lo") + F.lit(size)))


# ---------------------------------------------------------------------------------------------
# markers and audits
# ---------------------------------------------------------------------------------------------

def next_date_marker(old_marker, window_hi, succeeded: bool, update_on_failures: bool = False):
    """The stored marker after a run: the window end on success (or when failures advance it)."""
    if succeeded or update_on_failures:
        return parse_timestamp(window_hi)
    return parse_timestamp(old_marker)


def max_marker(df: DataFrame, field: Field) -> Column:
    """High-water mark of an open-ended numeric run: ``max(field)`` over non-null values."""
    return F.max(_col(field))


def null_increment_count(df: DataFrame, field: Field, table_name: str, field_name: str) -> DataFrame:
    """Rows no range extract can reach because the increment field is null."""
    return df.agg(F.lit(table_name).alias("table_name"), F.lit(field_name).alias("field"),
                  F.count_if(_col(field).isNull()).alias("null_rows"),
                  F.count(F.lit(1)).alias("total_rows"))


# ---------------------------------------------------------------------------------------------
# change tracking and system versioning
# ---------------------------------------------------------------------------------------------

_OP_RANK = {"I": 1, "U": 2, "D": 3}


def extract_change_tracking(changes: DataFrame, base: DataFrame, keys: Sequence[str], last_version,
                            version_col: str = "change_version", op_col: str = "operation",
                            value_cols: Optional[Sequence[str]] = None) -> DataFrame:
    """Changed keys since ``last_version`` with their current values.

    Per key the net operation is the one at its highest version (``D`` over ``U`` over ``I``
    at the same version). A net delete, or a key no longer in ``base``, gives ``change_op='D'``
    with null values; otherwise values come from ``base``. One aggregation per key (map-side
    combined) and one join on the key.
    """
    keys = list(keys)
    rank = F.when(F.col(op_col) == "D", 3).when(F.col(op_col) == "U", 2).when(F.col(op_col) == "I", 1).otherwise(0)
    net = (changes.where(F.col(version_col) > F.lit(last_version))
           .groupBy(*keys)
           .agg(F.max(F.struct(F.col(version_col).alias("v"), rank.alias("r"), F.col(op_col).alias("op"))).alias("_n"))
           .select(*keys, F.col("_n.v").alias(version_col), F.col("_n.op").alias("_op")))
    value_cols = list(value_cols or [c for c in base.columns if c not in keys])
    b = base.select(*keys, *value_cols, F.lit(True).alias("_in_base"))
    joined = net.join(b, keys, "left")
    gone = (F.col("_op") == "D") | F.col("_in_base").isNull()
    return joined.select(*keys, F.when(gone, F.lit("D")).otherwise(F.col("_op")).alias("change_op"),
                         F.col(version_col),
                         *[F.when(gone, F.lit(None)).otherwise(F.col(c)).cast(base.schema[c].dataType).alias(c)
                           for c in value_cols])


def extract_as_of(versions: DataFrame, ts, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Row versions valid at ``ts``: ``valid_from <= ts`` and (``valid_to`` null or ``ts < valid_to``)."""
    t = ts_lit(ts)
    return versions.where((F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (t < F.col(valid_to))))


def extract_versions(versions: DataFrame, lo, hi, valid_from: str = "valid_from",
                     valid_to: str = "valid_to") -> DataFrame:
    """Versions that started in ``[lo, hi)``, with ``is_closed`` = a later version ended them."""
    return (extract_range(versions, valid_from, ts_lit(lo), ts_lit(hi))
            .withColumn("is_closed", F.col(valid_to).isNotNull()))


def versions_from_events(events: DataFrame, keys: Sequence[str], ts: str, tie: Sequence[str] = (),
                         bucket: Optional[Column] = None) -> DataFrame:
    """Derive ``valid_from``/``valid_to`` history from a change stream of full rows: a row is
    valid from its ``ts`` until the key's next row (``tie`` orders rows with equal ``ts``).

    Rows are windowed per key and time ``bucket`` (default: the day of ``ts``), so a key with a
    long history is never in one task whole; the last row of a bucket ends where the key's next
    non-empty bucket starts, found on a small per-(key, bucket) table.
    """
    keys = list(keys)
    b = bucket if bucket is not None else F.date_trunc("day", F.col(ts))
    rows = events.withColumn("_b", b)
    order = [F.col(ts), *[F.col(c) for c in tie]]
    inside = rows.withColumn("_next", F.lead(ts).over(Window.partitionBy(*keys, "_b").orderBy(*order)))
    starts = (rows.groupBy(*keys, "_b").agg(F.min(ts).alias("_start"))
              .withColumn("_following", F.lead("_start").over(Window.partitionBy(*keys).orderBy("_b")))
              .select(*keys, "_b", "_following"))
    joined = inside.join(starts, [*keys, "_b"], "left")
    return (joined.withColumn("valid_from", F.col(ts))
            .withColumn("valid_to", F.coalesce(F.col("_next"), F.col("_following")))
            .drop("_b", "_next", "_following"))


def as_datetime(value) -> Optional[dt.datetime]:
    return parse_timestamp(value)
