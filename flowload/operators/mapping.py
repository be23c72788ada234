"""Column mapping from source to target.

A mapping is a *delta*: every source column is kept as it is unless a ``ColumnDelta`` says
otherwise (deselect, rename, retype, mode, order, key). Calculated columns are SQL
expressions evaluated either on source names before renames (``source`` mode) or on
destination names after renames and casts (``target`` mode). An explicit mapping instead lists
every destination field by position, with nested records and date formats.
All of it is one ``select`` that Catalyst folds into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from flowload.functions.timefmt import parse_date, parse_timestamp_ntz
from flowload.functions.types import spark_type


class MappingError(ValueError):
    pass


@dataclass(frozen=True)
class ColumnDelta:
    name: str
    alias: Optional[str] = None
    type: Optional[str] = None
    expression: Optional[str] = None
    expression_mode: str = "source"
    is_selected: bool = True
    order: Optional[int] = None
    mode: Optional[str] = None
    is_key: bool = False
    is_partition: bool = False
    cluster_key: Optional[int] = None

    @property
    def target(self) -> str:
        return self.alias or self.name


def _convert(col: Column, dtype: T.DataType, on_error: str) -> Column:
    if on_error == "null":
        return col.try_cast(dtype)
    if on_error == "error":
        return col.cast(dtype)
    raise MappingError(f"on_error {on_error!r} must be null or error")


def _repeated(col: Column) -> Column:
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array(col))


def _required(col: Column, name: str) -> Column:
    """``col``, failing whatever computes it at the first null."""
    return F.when(col.isNull(), F.raise_error(F.lit(f"REQUIRED column {name} holds nulls"))).otherwise(col)


def map_columns(df: DataFrame, deltas: Sequence[ColumnDelta], on_error: str = "error") -> DataFrame:
    """Apply column deltas; see the module docstring for the order of the steps.

    A null in a column with mode REQUIRED fails the load that the result goes to.
    """
    by_name = {d.name: d for d in deltas}
    source_cols = df.columns
    calculated = [d for d in deltas if d.expression is not None]
    for d in deltas:
        if d.name not in source_cols and d.expression is None:
            raise MappingError(f"delta for unknown column {d.name!r}")
        if d.expression_mode not in ("source", "target"):
            raise MappingError(f"expression_mode of {d.name!r} must be source or target")
    # step 1: calculated columns on source names
    source_calc = [d for d in calculated if d.expression_mode == "source"]
    base = df
    for i, d in enumerate(source_calc):
        base = base.withColumn(f"__calc{i}", F.expr(d.expression))
    # step 2: deselect, rename, retype, mode
    cols, names = [], []
    for c in source_cols:
        d = by_name.get(c)
        if d is not None and d.expression is not None:
            continue
        if d is not None and not d.is_selected:
            continue
        col = F.col(c)
        if d is not None and d.type:
            col = _convert(col, spark_type(d.type), on_error)
        if d is not None and (d.mode or "").upper() == "REPEATED":
            col = _repeated(col)
        if d is not None and (d.mode or "").upper() == "REQUIRED":
            col = _required(col, d.target)
        target = d.target if d is not None else c
        meta = {"is_key": True} if d is not None and d.is_key else None
        cols.append(col.alias(target, metadata=meta) if meta else col.alias(target))
        names.append(target)
    for i, d in enumerate(source_calc):
        if not d.is_selected:
            continue
        col = F.col(f"__calc{i}")
        if d.type:
            col = _convert(col, spark_type(d.type), on_error)
        cols.append(col.alias(d.target))
        names.append(d.target)
    mapped = base.select(*cols)
    # step 3: calculated columns on destination names
    for d in calculated:
        if d.expression_mode != "target" or not d.is_selected:
            continue
        col = F.expr(d.expression)
        if d.type:
            col = _convert(col, spark_type(d.type), on_error)
        mapped = mapped.withColumn(d.target, col)
        names.append(d.target)
    # step 4: order
    ordered = sorted([d for d in deltas if d.order is not None and d.is_selected], key=lambda d: d.order)
    first = [d.target for d in ordered if d.target in mapped.columns]
    rest = [c for c in mapped.columns if c not in first]
    return mapped.select(*first, *rest)


def write_layout(deltas: Sequence[ColumnDelta]) -> tuple[list[str], list[str]]:
    """``(partition_by, cluster_by)`` destination columns of a mapping: the ``is_partition``
    columns, and the ``cluster_key`` columns in cluster-key order (rows are sorted by them inside
    each written file, so readers can skip row groups)."""
    selected = [d for d in deltas if d.is_selected]
    partition_by = [d.target for d in selected if d.is_partition]
    cluster_by = [d.target for d in sorted((d for d in selected if d.cluster_key is not None),
                                           key=lambda d: d.cluster_key)]
    return partition_by, cluster_by


def required_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per REQUIRED column: ``null_rows`` and ``passed`` (no nulls), from one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return (counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, null_rows)")
            .withColumn("null_rows", F.col("null_rows").cast("bigint"))
            .withColumn("passed", F.col("null_rows") == 0))


def enforce_required(df: DataFrame, columns: Sequence[str], report: Optional[DataFrame] = None) -> DataFrame:
    """Fail, naming the columns, when a REQUIRED column holds nulls; else return the report.

    A report already computed (and staged) for ``df`` can be passed to avoid a second scan.
    """
    report = report if report is not None else required_report(df, columns)
    failed = [r.column_name for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise MappingError(f"REQUIRED columns hold nulls: {', '.join(failed)}")
    return report


# ---------------------------------------------------------------------------------------------
# explicit positional mapping with nested records
# ---------------------------------------------------------------------------------------------

def mapping_read_schema(mapping: Sequence[dict]) -> T.StructType:
    """Schema to read raw JSON for a mapping: leaves as text, records as structs."""
    fields = []
    for m in mapping:
        source = m.get("fieldName") or m["name"]
        if m.get("fields"):
            dtype: T.DataType = mapping_read_schema(m["fields"])
        else:
            dtype = T.StringType()
        if (m.get("mode") or "").upper() == "REPEATED":
            dtype = T.ArrayType(dtype)
        fields.append(T.StructField(source, dtype, True))
    return T.StructType(fields)


def _leaf(col: Column, m: dict) -> Column:
    kind = (m.get("type") or "STRING").upper()
    fmt = m.get("dateFormat") or m.get("time_format")
    if kind in ("TIMESTAMP", "DATETIME"):
        return parse_timestamp_ntz(col, fmt)
    if kind == "DATE":
        return parse_date(col, fmt)
    return col.try_cast(spark_type(m.get("type")))


def _per_element(fn, m: dict):
    """A one-argument function for ``F.transform``, which passes the element index to a function
    that takes a second argument."""
    return lambda e: fn(e, m)


def map_record(src: Column, mapping: Sequence[dict]) -> list[Column]:
    """Destination fields of one record: renamed, typed, recursively for nested records."""
    out = []
    for m in mapping:
        source = m.get("fieldName") or m["name"]
        col = src.getField(source)
        if m.get("fields"):
            repeated = (m.get("mode") or "").upper() == "REPEATED"
            if repeated:
                value = F.transform(col, _per_element(lambda e, mm: F.struct(*map_record(e, mm["fields"])), m))
            else:
                value = F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*map_record(col, m["fields"])))
        elif (m.get("mode") or "").upper() == "REPEATED":
            value = F.transform(col, _per_element(_leaf, m))
        else:
            value = _leaf(col, m)
        out.append(value.alias(m["name"]))
    return out


def apply_mapping(df: DataFrame, record_col: str, mapping: Sequence[dict], keep: Sequence[str] = ()) -> DataFrame:
    """Select the destination fields of ``record_col`` (a struct) by an explicit mapping."""
    return df.select(*keep, *map_record(F.col(record_col), mapping))
