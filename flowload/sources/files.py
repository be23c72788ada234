"""Landed files: delimited text (also as lines already in a table) and newline-delimited JSON."""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flowload.functions.csvfields import field_count, split_fields, unquote, well_formed
from flowload.functions.timefmt import parse_date, parse_timestamp_ntz
from flowload.session import work_root


def typed_value(text: Column, dtype: T.DataType, date_format: Optional[str] = None) -> Column:
    """Text converted to ``dtype``; text that does not fit gives null."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return parse_date(text, date_format or "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp_ntz(text, date_format)
    return text.try_cast(dtype)


def parse_delimited_lines(lines: DataFrame, line_col: str, schema: T.StructType,
                          keep: Sequence[str] = (), date_formats: Optional[dict] = None,
                          allow_jagged_rows: bool = False, ignore_unknown_values: bool = False,
                          delimiter: str = ",") -> DataFrame:
    """Parse one record per line into ``schema`` and flag bad records.

    Quote is ``"``, a doubled quote inside quotes is one quote, a quoted field may hold the
    delimiter or a line break, an empty unquoted field is null. A record is bad when its quoting
    is malformed, its field count differs from the schema (unless jagged rows or unknown values
    are allowed), or a non-null value does not convert. Output: ``keep`` columns, the schema's
    columns and ``_bad``.
    """
    date_formats = date_formats or {}
    n = len(schema.fields)
    fields = split_fields(F.col(line_col), delimiter)
    count = field_count(fields)
    cols, failures = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(fields, i)
        text = unquote(raw)
        value = typed_value(text, f.dataType, date_formats.get(f.name))
        cols.append(value.alias(f.name))
        failures.append(text.isNotNull() & value.isNull())
    ok_count = count == n
    if allow_jagged_rows:
        ok_count = ok_count | (count < n)
    if ignore_unknown_values:
        ok_count = ok_count | (count > n)
    bad = ~well_formed(F.col(line_col), delimiter) | ~ok_count
    for fail in failures:
        bad = bad | fail
    return lines.select(*keep, *cols, bad.alias("_bad"))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   delimiter: str = ",", quote: str = '"', escape: str = '"', multiline: bool = True,
                   corrupt_col: str = "_corrupt") -> DataFrame:
    """Delimited files with a declared schema; malformed rows keep their text in ``corrupt_col``."""
    full = T.StructType(schema.fields + [T.StructField(corrupt_col, T.StringType(), True)])
    return (spark.read.schema(full)
            .option("header", str(header).lower()).option("sep", delimiter)
            .option("quote", quote).option("escape", escape).option("multiLine", str(multiline).lower())
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_col)
            .csv(path))


def read_delimited_checked(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                           delimiter: str = ",", allow_jagged_rows: bool = False,
                           ignore_unknown_values: bool = False,
                           date_formats: Optional[dict] = None) -> DataFrame:
    """Delimited files with a declared schema and the bad-record rules of a load.

    Spark's reader parses records (quoted fields may span lines) and keeps the text of any record
    it could not fit to the schema in ``_corrupt``. Only those records are looked at again with the
    same rules as ``parse_delimited_lines``: a record with fewer fields is good under
    ``allow_jagged_rows`` (missing values null), one with more fields under
    ``ignore_unknown_values`` (extra values dropped); malformed quoting or a value that does not
    convert is bad. Output: the schema's columns and ``_bad`` (the raw text stays in ``_corrupt``).
    """
    # the reader refuses queries that need only the corrupt-record column, so the parsed records
    # are saved once (a reliable checkpoint in the shared checkpoint folder) and both parts read them
    work_root(spark)
    raw = read_delimited(spark, path, schema, header=header, delimiter=delimiter).checkpoint()
    names = schema.fieldNames()
    clean = raw.where(F.col("_corrupt").isNull()).select(*names, F.lit(False).alias("_bad"), "_corrupt")
    again = parse_delimited_lines(raw.where(F.col("_corrupt").isNotNull()), "_corrupt", schema, keep=["_corrupt"],
                                  date_formats=date_formats, allow_jagged_rows=allow_jagged_rows,
                                  ignore_unknown_values=ignore_unknown_values, delimiter=delimiter)
    return clean.unionByName(again.select(*names, "_bad", "_corrupt"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Newline-delimited JSON (plain or gzip) with a declared schema; micro-second timestamps."""
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("mode", "FAILFAST").json(path))


def write_json_lines(df: DataFrame, path: str, compression: str = "gzip") -> str:
    (df.write.mode("overwrite").option("compression", compression)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path))
    return path


def read_files(spark: SparkSession, path: str, fmt: str, schema: Optional[T.StructType] = None,
               **options) -> DataFrame:
    """A file drop re-read in full on every run."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
