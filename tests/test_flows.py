"""Invariants of whole flows on the generated tables: a repeated run changes nothing, and the
marker and audit of every run are committed with the version that run wrote."""

import os

from pyspark.sql import functions as F

from flowload.operators import load as ld
from flowload.plans import loads
from flowload.session import read_table
from flowload.spec import DateRange, TableSpec


def test_repeated_track_forward_run_changes_nothing(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = loads.incremental_orders_target(spark, source, "repeat_check")
    assert [v.details["marker"] for v in target.versions()] == ["2025-04-01 00:00:00", "2025-07-01 00:00:00"]
    before = sorted(target.read().collect())
    forward = TableSpec(name="shop_orders", extract_method="incremental", incremental_field="modified_on",
                        date_range=DateRange(start_date="2025-01-01"), keys=("order_id",))
    # the stored marker is 2025-07-01, so a run at the same instant extracts nothing new
    loads.incremental_run(read_table(spark, source, "shop_orders"), target, forward, "2025-07-01")
    assert sorted(target.read().collect()) == before
    audit = target.versions()[-1].details["audit"]
    assert audit["rows_extracted"] == 0 and audit["zero_rows"] and audit["rows_after"] == len(before)


def test_merge_rerun_with_same_batch_is_stable(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = ld.Target(spark, str(tmp_path / "t"), "shop_orders")
    ld.load_overwrite(target, read_table(spark, source, "shop_orders"))
    batch = loads.change_batch(spark, source)
    ld.load_merge(target, batch, ["order_id"], "merge")
    once = target.read().groupBy().agg(F.count(F.lit(1)), F.sum("order_id"), F.sum("amount")).first()
    ld.load_merge(target, batch, ["order_id"], "merge")
    twice = target.read().groupBy().agg(F.count(F.lit(1)), F.sum("order_id"), F.sum("amount")).first()
    assert once == twice
    assert target.read().select("order_id").distinct().count() == once[0]


def test_change_tracking_stores_the_next_synced_version(spark, tmp_path):
    from flowload.plans import extracts
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    target = ld.Target(spark, str(tmp_path / "ct"), "changes")
    extracts.change_tracking_run(spark, source, target)
    highest = read_table(spark, source, "tracked_changes").agg(F.max("change_version")).first()[0]
    assert target.latest_info("synced_version") == highest
    assert target.read().count() > 0
    # nothing changed since: the next run extracts nothing and keeps the synced version
    extracts.change_tracking_run(spark, source, target)
    assert target.read().count() == 0 and target.latest_info("synced_version") == highest


def test_required_columns_refuse_the_load(spark):
    import pytest
    from flowload.operators.mapping import MappingError, enforce_required
    df = spark.createDataFrame([(1, None, "x"), (2, "a", None)], "id bigint, email string, name string")
    with pytest.raises(MappingError, match="email, name"):
        enforce_required(df, ["id", "email", "name"])
    assert enforce_required(df, ["id"]).first().passed


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    from flowload.__main__ import jobs, main
    assert "orders_incremental_merge" in jobs() and "change_tracking_run" not in jobs()
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = str(tmp_path / "out")
    assert main(["date_range_extract", source, "--output", out]) == 0
    assert spark.read.parquet(out).count() == read_table(spark, source, "shop_orders").where(
        "modified_on >= timestamp_ntz'2025-03-01 00:00:00' and modified_on < timestamp_ntz'2025-04-01 00:00:00'").count()
    assert main(["--list"]) == 0
    assert "relative_periods:" in capsys.readouterr().out


def test_resumed_change_apply_starts_after_the_stored_offset(spark, tmp_path):
    from flowload.functions.offsets import binlog_offset
    from flowload.operators import cdc
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    changes = read_table(spark, source, "order_changes")
    payload = ["account_id", "status", "amount", "modified_on"]
    target = ld.Target(spark, str(tmp_path / "orders"), "orders")
    ld.load_overwrite(target, read_table(spark, source, "shop_orders").drop("modified_epoch"))
    applied = cdc.apply_to_snapshot(target.read(), changes, ["order_id"], binlog_offset(), payload)
    last = cdc.current_offset(changes).first()
    ld.load_overwrite(target, applied, info={"offset": [last.log_file, last.log_pos]})
    before = sorted(target.read().collect())
    after = cdc.latest_offset_after(target.latest_info("offset"))
    assert changes.where(binlog_offset() > after).count() == 0
    again = cdc.apply_to_snapshot(target.read(), changes, ["order_id"], binlog_offset(), payload, after=after)
    assert sorted(again.collect()) == before
