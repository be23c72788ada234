"""Runs of a flow over source tables: each table with its own extract, load and stored marker."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Mapping, Optional, Sequence

from pyspark.sql import DataFrame

from flowload.operators import load as ld
from flowload.operators.extract import extract_with_spec
from flowload.operators.mapping import map_columns
from flowload.session import join_path
from flowload.spec import TableSpec


@dataclass(frozen=True)
class TableRun:
    """What one run did with one table. ``marker`` is where the next run starts."""

    table_name: str
    status: str
    rows_extracted: Optional[int]
    rows_after: int
    marker: object
    error: Optional[str] = None


Loader = Callable[[ld.Target, DataFrame, TableSpec, dict], int]


def load_batch(target: ld.Target, batch: DataFrame, spec: TableSpec, info: dict) -> int:
    """Load a batch by the table's own loading mode; ``info`` is recorded with the same commit."""
    if spec.loading_mode == "overwrite":
        return ld.load_overwrite(target, batch, info=info)
    if spec.loading_mode == "append":
        return ld.load_append(target, batch, info=info)
    return ld.load_merge(target, batch, spec.keys, spec.merge_method, order=spec.order_by, info=info)


def run_table(source: DataFrame, target: ld.Target, spec: TableSpec, as_of=None, load: Loader = load_batch) -> TableRun:
    """One run of one table: extract from the stored marker on, map, load, and store the new marker.

    Marker and rows are committed together, so a run is loaded with its marker or not at all.
    After a failure the target stays as it was, and so does the marker, unless the table has
    ``update_increment_on_failures``: then the next run starts after the rows that were not
    loaded. The extracted rows are written once, so source changes during the run cannot come between
    the marker and the load.
    """
    old = target.latest_info("marker")
    if old is None and spec.date_range is not None:
        old = spec.date_range.start_date
    extracted, new, error = None, old, None
    try:
        rows, new = extract_with_spec(source, spec, as_of, target.latest_info("marker"))
        staged = ld.stage(rows, join_path(target.staging_path(), "extract"))
        extracted = staged.count()
        load(target, map_columns(staged, spec.columns), spec, {"marker": new})
    except Exception as exc:
        error = str(exc)
        # Without extracted rows there is nothing that the marker could pass over.
        if extracted is not None and spec.update_increment_on_failures:
            target.note({"marker": new})
        else:
            new = old
    current = target.read()
    return TableRun(spec.target_name, "failed" if error else "succeeded", extracted,
                    current.count() if current is not None else 0, new, error)


def run_tables(sources: Mapping[str, DataFrame], targets: Mapping[str, ld.Target], specs: Sequence[TableSpec],
               as_of=None, load: Loader = load_batch) -> tuple[str, list[TableRun]]:
    """One run over several tables; a table that fails does not keep the others from being loaded.

    Returns the status of the whole run (``succeeded``, ``partially succeeded`` or ``failed``) and
    what was done with each table.
    """
    runs = [run_table(sources[spec.name], targets[spec.name], spec, as_of, load) for spec in specs if spec.is_selected]
    failed = sum(run.status == "failed" for run in runs)
    return "succeeded" if not failed else "failed" if failed == len(runs) else "partially succeeded", runs
