"""Relational-style sources: table scans, custom queries, landed reports, parameters, filters."""

from __future__ import annotations

from typing import Iterable, Mapping, Optional, Sequence, Union

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.operators.extract import extract_range, extract_with_spec, ts_lit
from flowload.session import join_path
from flowload.spec import TableSpec, target_name


class SourceError(ValueError):
    pass


def read_tables(spark: SparkSession, base: str, specs: Iterable[TableSpec], fmt: str = "parquet") -> dict:
    """Every selected table of a schema as a DataFrame; unselected tables are not read."""
    out = {}
    for spec in specs:
        if spec.is_selected:
            out[spec.name] = spark.read.format(fmt).load(join_path(base, f"{spec.name}.{fmt}"))
    return out


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its full row count, all counted in one job."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    if not frames:
        raise SourceError("no selected table")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_query(spark: SparkSession, sql: str, args: Optional[dict] = None, **views: DataFrame) -> DataFrame:
    """A hand-written query as the source; values are bound as parameters, tables as ``{name}``."""
    return spark.sql(sql, args=args or None, **views)


def read_report(landed: Mapping[str, DataFrame], report: str, field: Optional[str] = None,
                lo=None, hi=None) -> DataFrame:
    """One named landed report, optionally windowed on ``field``; a missing name is an error."""
    if report not in landed:
        raise SourceError(f"report {report!r} is not landed; known reports: {sorted(landed)}")
    df = landed[report]
    if field is None:
        return df
    lo_c = None if lo is None else ts_lit(lo).cast(df.schema[field].dataType)
    hi_c = None if hi is None else ts_lit(hi).cast(df.schema[field].dataType)
    return extract_range(df, field, lo_c, hi_c)


def read_report_entities(landed: Mapping[str, DataFrame], specs: Iterable[TableSpec], as_of=None,
                         markers: Optional[Mapping[str, object]] = None, prefix: str = "") -> dict:
    """Several report entities of one source, each with its own extract method, window and
    target: ``{target table name: extracted rows}``. Unselected entities are not read; a selected
    entity that was not landed is an error naming it. Only plans are built here, no data is read."""
    out = {}
    for spec in specs:
        if not spec.is_selected:
            continue
        if spec.name not in landed:
            raise SourceError(f"report entity {spec.name!r} is not landed; known: {sorted(landed)}")
        rows, _ = extract_with_spec(landed[spec.name], spec, as_of, (markers or {}).get(spec.name))
        out[target_name(spec, prefix)] = rows
    return out


def jdbc_reader(spark: SparkSession, url: str, properties: Optional[dict] = None):
    return spark.read.format("jdbc").option("url", url).options(**(properties or {}))


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, partitions: int = 8,
                    bounds: Optional[tuple] = None, properties: Optional[dict] = None) -> DataFrame:
    """A database table read in ``partitions`` parallel ranges of a numeric ``key``.

    Without ``bounds`` the key's minimum and maximum come from one aggregate query that the
    database answers. Spark's range split leaves the first range open below and the last open
    above (and puts NULL keys in the first), so no row is lost or read twice at a range edge, also
    when the given bounds are not the exact minimum and maximum.
    """
    if partitions < 1:
        raise SourceError("partitions must be at least 1")
    if bounds is None:
        row = jdbc_reader(spark, url, properties).option(
            "query", f"select min({key}) as lo, max({key}) as hi from {table}").load().first()
        bounds = (row[0], row[1])
    lo, hi = bounds
    reader = jdbc_reader(spark, url, properties).option("dbtable", table)
    if lo is None or hi is None or partitions == 1 or lo == hi:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", str(lo)).option("upperBound", str(hi))
            .option("numPartitions", int(partitions)).load())


# Lists of parameter values up to this length filter in the scan; longer lists are joined.
INLINE_PARAMETER_VALUES = 1000


def apply_parameters(df: DataFrame, column: str, values: Union[object, Sequence, DataFrame],
                     value_col: str = "value") -> DataFrame:
    """Rows for a parameter: a scalar is a list of one, a list filters by membership, a DataFrame
    of values is a semi-join. Nulls never match."""
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(value_col).alias(column)).distinct(), column, "left_semi")
    if not isinstance(values, (list, tuple, set)):
        values = [values]
    values = [v for v in values if v is not None]
    if len(values) <= INLINE_PARAMETER_VALUES:
        return df.where(F.col(column).isin(*values))
    vals = df.sparkSession.createDataFrame([(v,) for v in values], [column])
    return df.join(F.broadcast(vals.distinct()), column, "left_semi")


def filter_rows(df: DataFrame, expression: Optional[str]) -> DataFrame:
    """A flow's row filter (SQL expression); an empty expression keeps every row."""
    if expression is None or not expression.strip():
        return df
    return df.where(F.expr(expression))
