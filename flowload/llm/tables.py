"""Helpers shared by the text operators: stored intermediate tables and text batches."""

from __future__ import annotations

import gc
from typing import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowload.session import new_run_dir, ship_package

# Rows of an Arrow batch that are turned into Python strings at a time.
SLICE_ROWS = 256
# Rows that Spark sends to Python at a time. Texts are long: the usual 10,000 would take much memory.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and keep this session's Arrow batches small."""
    ship_package(spark)
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    The lineage ends there, so a lost executor costs a read and not a recomputation, and a table
    that several later steps read is computed once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_to_workers(df: DataFrame, name: str) -> tuple[str, ...]:
    """``df`` stored as files that Spark brings to every executor; ``received`` reads them there.

    For tables that each worker needs whole but the driver need not hold. Their size must be bounded.
    """
    files = sorted(stored(df, name).inputFiles())
    for path in files:
        df.sparkSession.sparkContext.addFile(path)
    return tuple(path.rsplit("/", 1)[-1] for path in files)


def received(files: tuple[str, ...]) -> pa.Table:
    """In a worker: the table sent by ``sent_to_workers``, in the order of its partitions."""
    return pa.concat_tables([pq.read_table(SparkFiles.get(name)) for name in files])


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It does so once a garbage collection of the driver finds that nothing refers to them, which a
    driver with much memory may not have for hours. Call it between stored steps that shuffle much.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def text_slices(texts: pa.Array) -> Iterator[list]:
    """The texts as lists of Python strings, ``SLICE_ROWS`` at a time; null stays None."""
    for start in range(0, len(texts), SLICE_ROWS):
        yield texts.slice(start, SLICE_ROWS).to_pylist()


def id_remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the identifier written as text, modulo ``parts``: a split that never changes."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
