"""The physical plans keep the properties the jobs rely on at scale: filters and columns pushed
into the Parquet scan, latest-per-key reduced before the shuffle, only touched partitions read."""

import datetime as dt
import os

from pyspark.sql import functions as F

from flowload.functions.offsets import binlog_offset
from flowload.operators import cdc, load as ld
from flowload.operators.load import _partition_filter
from flowload.plans import extracts
from flowload.session import read_table


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_window_bounds_reach_the_scan(spark, capsys):
    text = plan(extracts.date_range_extract(spark, source()), capsys)
    assert "PushedFilters: [IsNotNull(modified_on), GreaterThanOrEqual(modified_on,2025-03-01T00:00)" in text
    assert "ReadSchema: struct<order_id:bigint,modified_on:timestamp_ntz>" in text


def test_latest_per_key_is_reduced_before_the_shuffle(spark, capsys):
    changes = read_table(spark, source(), "order_changes")
    text = plan(cdc.apply_changes(changes, ["order_id"], binlog_offset(), ["status"]), capsys)
    # a partial (map-side) max runs before the hash exchange on the key
    assert "partial_max" in text and "hashpartitioning(order_id" in text
    text = plan(ld.dedupe_latest(changes, ["order_id"], [binlog_offset()]), capsys)
    assert "partial_max" in text
    assert "Window" not in text


def test_only_touched_partitions_are_read(spark, capsys, tmp_path):
    path = str(tmp_path / "t")
    (read_table(spark, source(), "shop_orders").withColumn("m", F.trunc("created_on", "month"))
     .write.partitionBy("m").parquet(path))
    text = plan(spark.read.parquet(path).where(_partition_filter(["m"], [(dt.date(2025, 6, 1),)])), capsys)
    assert "PartitionFilters: [isnotnull(m" in text and "(m#" in text


def test_small_batch_is_broadcast_large_is_shuffled(spark, capsys):
    orders = read_table(spark, source(), "shop_orders")
    batch = orders.limit(10)
    assert "BroadcastHashJoin" in plan(ld.merge_frames(orders, batch, ["order_id"], broadcast_batch=True), capsys)
    text = plan(ld.merge_frames(orders, batch, ["order_id"], broadcast_batch=False), capsys)
    assert "FullOuter" in text
