"""User Python steps over DataFrames, run on the executors in Arrow batches.

A map step transforms batches of rows (``mapInPandas``). A group step runs user code per key
group (``applyInPandas``); when the user code is decomposable it is given as a partial step plus
a combine step, both vectorised over groups: the partial step runs on each Arrow batch, so a key
holding a large share of the rows is spread over all tasks, and the few partial rows per key are
combined after a hash shuffle on the key.
"""

from __future__ import annotations

from typing import Callable, Iterator, Optional, Sequence

import pandas as pd
from pyspark.sql import DataFrame, types as T

from flowload.session import ship_package


def python_map_step(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of rows; ``fn`` returns rows of ``schema``."""

    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


# Partial rows a task holds before it combines them (and, if still many, sends them on).
COMPACT_ROWS = 100_000


def _rows_of_key(frame: pd.DataFrame, keys: Sequence[str], value: tuple) -> pd.Series:
    """Boolean mask of the rows whose key equals ``value`` (a missing value matches missing)."""
    mask = pd.Series(True, index=frame.index)
    for k, v in zip(keys, value):
        col = frame[k]
        mask &= col.isna() if pd.isna(v) else (col == v).fillna(False).astype(bool)
    return mask


def python_group_step(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                      schema: T.StructType | str, combine: Optional[Callable[[pd.DataFrame], pd.DataFrame]] = None,
                      partial_schema: T.StructType | str | None = None,
                      compact_rows: int = COMPACT_ROWS) -> DataFrame:
    """Run user code per key group.

    Without ``combine``, ``fn`` gets each whole group (``applyInPandas``); a group must then fit
    in one task. With ``combine``, the user code is vectorised over groups and no group is ever
    held whole: ``fn`` maps a frame holding any keys to partial rows per key and runs on each
    Arrow batch where the rows are; ``combine`` merges rows of the same key into one and must
    accept its own output (same columns). Each task combines its partials whenever it holds
    ``compact_rows`` of them, so a key leaves a task with about one partial row. The partials are
    hash-partitioned by key and sorted within partitions, and the reduce side combines batch by
    batch, carrying only the last key of a batch into the next: memory stays at a batch, also for
    a key that holds a third of the rows.
    """
    ship_package(df.sparkSession)
    if combine is None:
        return df.groupBy(*keys).applyInPandas(fn, schema)
    keys = list(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, held_rows = [], 0
        for batch in batches:
            if not len(batch):
                continue
            part = fn(batch)
            held.append(part)
            held_rows += len(part)
            if held_rows >= compact_rows:
                merged = combine(pd.concat(held, ignore_index=True))
                if len(merged) > compact_rows // 2:
                    yield merged
                    held, held_rows = [], 0
                else:
                    held, held_rows = [merged], len(merged)
        if held:
            yield combine(pd.concat(held, ignore_index=True))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            if not len(batch):
                continue
            frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            last = tuple(frame[keys].iloc[-1])
            combined = combine(frame)
            at_last = _rows_of_key(combined, keys, last)
            carry = combined[at_last]
            if (~at_last).any():
                yield combined[~at_last]
        if carry is not None and len(carry):
            yield carry

    partials = df.mapInPandas(partial, partial_schema or schema)
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merge, schema)
