"""Table-spec rules, window resolution and type names: plain Python checks before any job runs."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from flowload.functions.types import is_widening, spark_type
from flowload.spec import (DateRange, Epoch, RunningNumber, SpecError, TableSpec, check_merge_method,
                           parse_timestamp, parse_utc_offset, resolve_period, round_up)

D = dt.datetime


@pytest.mark.parametrize("kwargs,setting", [
    (dict(extract_method="incremental"), "incremental_field"),
    (dict(extract_method="incremental", incremental_field="x"), "date_range"),
    (dict(extract_method="incremental", incremental_field="x", date_range=DateRange(),
          running_number=RunningNumber()), "date_range"),
    (dict(extract_method="all", date_range=DateRange()), "date_range"),
    (dict(extract_method="all", running_number=RunningNumber()), "running_number"),
    (dict(extract_method="all", incremental_field="x"), "incremental_field"),
    (dict(extract_method="log", epoch=Epoch(1, 2)), "epoch"),
    (dict(extract_method="incremental", incremental_field="x", epoch=Epoch(0, 10)), "epoch.start_value"),
    (dict(extract_method="incremental", incremental_field="x", epoch=Epoch(5, -1)), "epoch.end_value"),
    (dict(extract_method="incremental", incremental_field="x",
          running_number=RunningNumber(rows_in_chunk=0)), "rows_in_chunk"),
    (dict(extract_method="incremental", incremental_field="x",
          date_range=DateRange(time_period="last_2_days")), "time_period"),
    (dict(extract_method="incremental", incremental_field="x",
          date_range=DateRange(time_interval="fortnights")), "time_interval"),
    (dict(extract_method="incremental", incremental_field="x",
          date_range=DateRange(interval_size=0)), "interval_size"),
    (dict(extract_method="incremental", incremental_field="x",
          date_range=DateRange(days_back=-1)), "days_back"),
    (dict(extract_method="full"), "extract_method"),
    (dict(loading_mode="upsert"), "loading_mode"),
    (dict(loading_mode="merge", merge_method="replace"), "merge_method"),
])
def test_invalid_specs_name_the_setting(kwargs, setting):
    with pytest.raises(SpecError) as err:
        TableSpec(name="t", **kwargs)
    assert err.value.setting == setting


def test_valid_specs():
    TableSpec(name="t")
    TableSpec(name="t", extract_method="incremental", incremental_field="id", running_number=RunningNumber(1, 5))
    TableSpec(name="t", extract_method="incremental", incremental_field="ts",
              date_range=DateRange(start_date="2025-01-01"), loading_mode="append", merge_method=None)


def test_merge_methods_per_target():
    check_merge_method("BigQuery", "insert_on_conflict")
    check_merge_method("snowflake", "switch_tables")
    with pytest.raises(SpecError):
        check_merge_method("snowflake", "insert_on_conflict")
    with pytest.raises(SpecError):
        check_merge_method("postgres_rds", "merge")
    with pytest.raises(SpecError):
        check_merge_method("athena", "merge")
    with pytest.raises(SpecError):
        check_merge_method("nowhere", "merge")


def test_relative_periods_at_an_instant():
    as_of = D(2025, 6, 18, 9, 30)
    d0, mon = D(2025, 6, 18), D(2025, 6, 16)
    day = dt.timedelta(days=1)
    expected = {
        "today": (d0, d0 + day), "yesterday": (d0 - day, d0),
        "last_7_days": (d0 - 7 * day, d0), "last_30_days": (d0 - 30 * day, d0),
        "last_365_days": (d0 - 365 * day, d0),
        "week_to_date": (mon, d0 + day), "previous_week": (mon - 7 * day, mon), "last_week": (mon - 7 * day, mon),
        "previous_week_to_date": (mon - 7 * day, d0 + day),
        "month_to_date": (D(2025, 6, 1), d0 + day), "previous_month": (D(2025, 5, 1), D(2025, 6, 1)),
        "last_month": (D(2025, 5, 1), D(2025, 6, 1)), "previous_month_to_date": (D(2025, 5, 1), d0 + day),
        "year_to_date": (D(2025, 1, 1), d0 + day), "all_time": (None, None),
    }
    for period, bounds in expected.items():
        assert resolve_period(period, as_of) == bounds, period


def test_period_day_follows_utc_offset():
    # 23:30 UTC is already the next day at UTC+2
    assert resolve_period("today", D(2025, 6, 18, 23, 30), "+2") == (D(2025, 6, 19), D(2025, 6, 20))
    assert resolve_period("previous_month", D(2025, 1, 10)) == (D(2024, 12, 1), D(2025, 1, 1))


def test_custom_window_end_offset_and_round_up():
    w = DateRange(start_date="2025-05-01", end_date="2025-05-31 10:20:00", utc_offset="+2", round_up=True)
    assert w.resolve("2025-07-01") == (D(2025, 5, 1), D(2025, 6, 1), False)
    on_boundary = DateRange(start_date="2025-05-01", end_date="2025-05-31 22:00:00", utc_offset=2, round_up=True)
    assert on_boundary.resolve("2025-07-01")[1] == D(2025, 6, 1)
    assert round_up(D(2025, 5, 31, 0, 0, 1), "months") == D(2025, 6, 1)
    assert round_up(D(2025, 12, 2), "years") == D(2026, 1, 1)
    assert round_up(D(2025, 6, 18, 9, 0), "hours") == D(2025, 6, 18, 9, 0)
    assert round_up(D(2025, 6, 18, 9, 1), "weeks") == D(2025, 6, 23)


def test_window_start_rules():
    as_of = "2025-06-20 15:00:00"
    assert DateRange(days_back=10).resolve(as_of) == (D(2025, 6, 10), D(2025, 6, 20, 15), False)
    assert DateRange(start_date="2025-02-01").resolve(as_of)[0] == D(2025, 2, 1)
    # a stored marker wins over the start; days_back re-pulls before the marker
    assert DateRange(start_date="2025-02-01").resolve(as_of, "2025-06-01")[0] == D(2025, 6, 1)
    assert DateRange(start_date="2025-02-01", days_back=3).resolve(as_of, "2025-06-01")[0] == D(2025, 5, 29)
    # a relative period ignores start and marker
    assert DateRange(start_date="2020-01-01", time_period="yesterday").resolve(as_of, "2024-01-01")[:2] == \
        (D(2025, 6, 19), D(2025, 6, 20))


def test_timestamp_and_offset_parsing():
    assert parse_timestamp("2025-03-04T05:06:07.000+0000") == D(2025, 3, 4, 5, 6, 7)
    assert parse_timestamp("2025-03-04T07:06:07+02:00") == D(2025, 3, 4, 5, 6, 7)
    assert parse_timestamp(dt.date(2025, 3, 4)) == D(2025, 3, 4)
    assert parse_utc_offset(" -3 ") == -3
    assert parse_utc_offset(None) == 0


def test_type_names():
    assert spark_type("INTEGER") == T.LongType()
    assert spark_type("integer") == T.IntegerType()
    assert spark_type("Decimal") == T.DecimalType(38, 9)
    assert spark_type("NUMERIC(12, 2)") == T.DecimalType(12, 2)
    assert spark_type(None) == T.StringType()
    assert spark_type("TIMESTAMP") == T.TimestampNTZType()
    with pytest.raises(Exception):
        spark_type("no_such_type")


def test_widening_only():
    assert is_widening(T.IntegerType(), T.LongType())
    assert is_widening(T.LongType(), T.DecimalType(38, 9))
    assert is_widening(T.DecimalType(12, 2), T.DoubleType()) and is_widening(T.IntegerType(), T.DoubleType())
    assert not is_widening(T.LongType(), T.DoubleType()) and not is_widening(T.DecimalType(20, 2), T.DoubleType())
    assert is_widening(T.DateType(), T.StringType())
    assert not is_widening(T.LongType(), T.IntegerType())
    assert not is_widening(T.DecimalType(12, 2), T.DecimalType(10, 2))
    assert not is_widening(T.StringType(), T.LongType())
