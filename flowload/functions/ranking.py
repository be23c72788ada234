"""Row numbers over a global order without pulling every row into one task.

Rows are range-partitioned and sorted on the order columns, numbered inside each partition,
and shifted by the row counts of all earlier partitions. Only the per-partition counts (one
row per partition) are combined in a single place.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Append ``name`` = 1-based position of each row in ``order_cols`` order.

    The numbered rows are checkpointed so that the counts and the rows they shift come from
    the same partitioning, also when a lost executor forces a recomputation.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order_cols]
    numbered = (df.repartitionByRange(n, *cols)
                .sortWithinPartitions(*cols)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = numbered.checkpoint()
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (numbered.join(F.broadcast(starts.select("_pid", "_start", "_first")), "_pid")
            .withColumn(name, F.col("_start") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_start", "_first"))
