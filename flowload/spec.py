"""Table specs of a data flow and the rules they must satisfy before any data is read.

A flow names, per source table, how rows are extracted (``extract_method``), which field
drives an incremental extract and which single window mode applies, how the target is loaded
(``loading_mode`` and ``merge_method``) and the column deltas of the mapping. Everything here
is plain Python that runs on the driver before a Spark job starts; window bounds are resolved
to literals so Spark can push them into the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Optional, Sequence

# Extract methods a table may use.
EXTRACT_METHODS = ("all", "incremental", "log", "change_tracking", "system_versioning")

# Named relative periods of a date-range window: the API enum and the connector extras.
TIME_PERIODS = (
    "custom", "yesterday", "today", "last_7_days", "last_365_days", "week_to_date",
    "previous_week", "previous_week_to_date", "last_week", "month_to_date",
    "previous_month", "previous_month_to_date", "year_to_date",
    "last_month", "last_30_days", "last_90_days", "last_180_days", "all_time",
)

# Units a window can be split into.
INTERVAL_UNITS = ("dont_split", "minutes", "hours", "days", "weeks", "months", "years")

LOADING_MODES = ("overwrite", "append", "merge")
MERGE_METHODS = ("merge", "delete_insert", "switch_tables", "insert_on_conflict")

# Merge methods each warehouse target accepts; targets mapped to () take no merge_method.
TARGET_MERGE_METHODS = {
    "snowflake": ("switch_tables", "delete_insert", "merge"),
    "onelake": ("switch_tables", "delete_insert", "merge"),
    "bigquery": ("switch_tables", "delete_insert", "merge", "insert_on_conflict"),
    "redshift": ("switch_tables", "delete_insert", "merge", "insert_on_conflict"),
    "databricks": ("switch_tables", "delete_insert", "merge", "insert_on_conflict"),
    "azure_sql": ("switch_tables", "delete_insert", "merge", "insert_on_conflict"),
    "postgres_rds": ("delete_insert", "insert_on_conflict"),
    "athena": (),
    "azure_synapse_analytics": (),
}


class SpecError(ValueError):
    """A flow setting is invalid; ``setting`` names the offending field."""

    def __init__(self, setting: str, message: str):
        super().__init__(f"{setting}: {message}")
        self.setting = setting


def check_merge_method(target: str, method: str) -> None:
    """Reject a merge method the target does not take."""
    key = target.lower()
    if key not in TARGET_MERGE_METHODS:
        raise SpecError("target", f"unknown target {target!r}")
    allowed = TARGET_MERGE_METHODS[key]
    if not allowed:
        raise SpecError("merge_method", f"target {target!r} takes no merge_method")
    if method not in allowed:
        raise SpecError("merge_method", f"{method!r} is not accepted by {target!r}; use one of {allowed}")


def parse_timestamp(value) -> Optional[dt.datetime]:
    """Accept datetimes, dates and RFC3339-like text; the result is zone-less (UTC wall clock)."""
    if value is None or isinstance(value, dt.datetime):
        if isinstance(value, dt.datetime) and value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("Z", "+00:00")
    if len(text) >= 5 and text[-5] in "+-" and text[-4:].isdigit():
        text = text[:-2] + ":" + text[-2:]
    parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def parse_utc_offset(value) -> int:
    """Hours as int; text such as ``"+2"`` or ``"-3"`` is accepted."""
    if value is None or value == "":
        return 0
    return int(str(value).strip())


def _midnight(ts: dt.datetime) -> dt.datetime:
    return dt.datetime(ts.year, ts.month, ts.day)


def _add_months(ts: dt.datetime, months: int) -> dt.datetime:
    """Calendar month step, clamped to the last day of the month."""
    y, m = divmod(ts.month - 1 + months, 12)
    year, month = ts.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return ts.replace(year=year, month=month, day=min(ts.day, last))


def resolve_period(period: str, as_of, utc_offset=0):
    """Half-open ``(lo, hi)`` of a named relative period; ``(None, None)`` means unbounded.

    ``d0`` is the date of ``as_of`` shifted by ``utc_offset`` hours; weeks start on Monday.
    """
    if period not in TIME_PERIODS or period == "custom":
        raise SpecError("time_period", f"{period!r} is not a relative period")
    as_of = parse_timestamp(as_of)
    d0 = _midnight(as_of + dt.timedelta(hours=parse_utc_offset(utc_offset)))
    day = dt.timedelta(days=1)
    mon = d0 - dt.timedelta(days=d0.weekday())
    first = d0.replace(day=1)
    first_prev = _add_months(first, -1)
    if period == "all_time":
        return None, None
    if period == "today":
        return d0, d0 + day
    if period == "yesterday":
        return d0 - day, d0
    if period.startswith("last_") and period.endswith("_days"):
        n = int(period[len("last_"):-len("_days")])
        return d0 - n * day, d0
    if period == "week_to_date":
        return mon, d0 + day
    if period in ("previous_week", "last_week"):
        return mon - 7 * day, mon
    if period == "previous_week_to_date":
        return mon - 7 * day, d0 + day
    if period == "month_to_date":
        return first, d0 + day
    if period in ("previous_month", "last_month"):
        return first_prev, first
    if period == "previous_month_to_date":
        return first_prev, d0 + day
    if period == "year_to_date":
        return d0.replace(month=1, day=1), d0 + day
    raise SpecError("time_period", f"unhandled period {period!r}")


def round_up(ts: dt.datetime, unit: str) -> dt.datetime:
    """Ceil ``ts`` to the next boundary of ``unit``; a value on a boundary stays."""
    if unit in ("dont_split", "days"):
        floor = _midnight(ts)
        step = dt.timedelta(days=1)
    elif unit == "hours":
        floor = ts.replace(minute=0, second=0, microsecond=0)
        step = dt.timedelta(hours=1)
    elif unit == "minutes":
        floor = ts.replace(second=0, microsecond=0)
        step = dt.timedelta(minutes=1)
    elif unit == "weeks":
        floor = _midnight(ts) - dt.timedelta(days=ts.weekday())
        step = dt.timedelta(days=7)
    elif unit == "months":
        floor = _midnight(ts).replace(day=1)
        return floor if floor == ts else _add_months(floor, 1)
    elif unit == "years":
        floor = _midnight(ts).replace(month=1, day=1)
        return floor if floor == ts else floor.replace(year=floor.year + 1)
    else:
        raise SpecError("time_interval", f"unknown unit {unit!r}")
    return floor if floor == ts else floor + step


@dataclass(frozen=True)
class DateRange:
    """Window mode for a date/time increment field."""

    start_date: Optional[object] = None
    end_date: Optional[object] = None
    time_period: str = "custom"
    days_back: int = 0
    include_end_value: bool = False
    time_interval: str = "dont_split"
    interval_size: int = 1
    utc_offset: object = 0
    round_up: bool = False
    update_increment_on_failures: bool = False

    def validate(self) -> None:
        if self.time_period not in TIME_PERIODS:
            raise SpecError("time_period", f"{self.time_period!r} is not one of {TIME_PERIODS}")
        if self.time_interval not in INTERVAL_UNITS:
            raise SpecError("time_interval", f"{self.time_interval!r} is not one of {INTERVAL_UNITS}")
        if int(self.interval_size) < 1:
            raise SpecError("interval_size", "must be at least 1")
        if int(self.days_back) < 0:
            raise SpecError("days_back", "must not be negative")
        parse_utc_offset(self.utc_offset)

    def resolve(self, as_of, marker=None):
        """``(lo, hi, include_end)`` for one run.

        A relative period ignores start and marker. Otherwise ``lo`` is the stored marker
        (minus ``days_back`` days when set), else ``start_date``, else midnight of ``as_of``
        minus ``days_back`` days. An open end is frozen to ``as_of`` and becomes the next marker;
        a given end is shifted by ``utc_offset`` hours and optionally rounded up.
        """
        as_of = parse_timestamp(as_of)
        if self.time_period != "custom":
            lo, hi = resolve_period(self.time_period, as_of, self.utc_offset)
            return lo, hi, False
        marker = parse_timestamp(marker)
        days = dt.timedelta(days=int(self.days_back))
        if marker is not None:
            lo = marker - days
        elif self.start_date is not None:
            lo = parse_timestamp(self.start_date)
        else:
            lo = _midnight(as_of) - days
        if self.end_date is None:
            return lo, as_of, False
        hi = parse_timestamp(self.end_date) + dt.timedelta(hours=parse_utc_offset(self.utc_offset))
        if self.round_up:
            hi = round_up(hi, self.time_interval)
        return lo, hi, bool(self.include_end_value)


@dataclass(frozen=True)
class RunningNumber:
    """Window mode for a numeric running field."""

    start_value: Optional[float] = None
    end_value: Optional[float] = None
    include_end_value: bool = False
    rows_in_chunk: Optional[int] = None

    def validate(self) -> None:
        if self.rows_in_chunk is not None and int(self.rows_in_chunk) < 1:
            raise SpecError("rows_in_chunk", "must be at least 1")


@dataclass(frozen=True)
class Epoch:
    """Window mode for a unix-epoch seconds field; bounds must be positive."""

    start_value: Optional[float] = None
    end_value: Optional[float] = None
    include_end_value: bool = False

    def validate(self) -> None:
        for name in ("start_value", "end_value"):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise SpecError(f"epoch.{name}", "must be greater than 0")


@dataclass(frozen=True)
class TableSpec:
    """One source table of a flow, checked when it is built."""

    name: str
    extract_method: str = "all"
    incremental_field: Optional[str] = None
    is_custom_incremental: bool = False
    date_range: Optional[DateRange] = None
    running_number: Optional[RunningNumber] = None
    epoch: Optional[Epoch] = None
    is_selected: bool = True
    target_table: Optional[str] = None
    loading_mode: str = "merge"
    merge_method: Optional[str] = "merge"
    keys: Sequence[str] = field(default_factory=tuple)
    order_expression: Optional[str] = None
    # Mapping deltas (``operators.mapping.ColumnDelta``); columns without one are taken as they are.
    columns: Sequence = field(default_factory=tuple)
    # The marker moves on after a failed run too, so what that run extracted is never loaded.
    update_increment_on_failures: bool = False

    def __post_init__(self):
        self.validate()

    @property
    def window(self):
        return self.date_range or self.running_number or self.epoch

    def validate(self) -> None:
        if self.extract_method not in EXTRACT_METHODS:
            raise SpecError("extract_method", f"{self.extract_method!r} is not one of {EXTRACT_METHODS}")
        modes = [m for m in (self.date_range, self.running_number, self.epoch) if m is not None]
        if self.extract_method == "incremental":
            if not self.incremental_field:
                raise SpecError("incremental_field", "an incremental extract needs an incremental_field")
            if len(modes) != 1:
                raise SpecError("date_range", "an incremental extract needs exactly one of "
                                              "date_range, running_number or epoch")
        else:
            if self.incremental_field:
                raise SpecError("incremental_field",
                                f"incremental_field is only valid with extract_method incremental, "
                                f"not {self.extract_method!r}")
            if modes:
                setting = ("date_range" if self.date_range is not None else
                           "running_number" if self.running_number is not None else "epoch")
                raise SpecError(setting, f"a window is only valid with extract_method incremental, "
                                         f"not {self.extract_method!r}")
        for mode in modes:
            mode.validate()
        if self.loading_mode not in LOADING_MODES:
            raise SpecError("loading_mode", f"{self.loading_mode!r} is not one of {LOADING_MODES}")
        if self.loading_mode == "merge":
            if self.merge_method not in MERGE_METHODS:
                raise SpecError("merge_method", f"{self.merge_method!r} is not one of {MERGE_METHODS}")

    @property
    def order_by(self) -> Optional[list[str]]:
        """Which of several rows of a key is the last: the order expression, else the increment field."""
        order = self.order_expression or (None if self.is_custom_incremental else self.incremental_field)
        return [order] if order else None

    @property
    def target_name(self) -> str:
        return self.target_table or self.name


def target_name(spec: TableSpec, prefix: str = "") -> str:
    """Destination table name: explicit target, else the source name, with an optional prefix."""
    return f"{prefix}{spec.target_name}"
