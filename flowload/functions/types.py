"""Type names used in mappings and discovery documents, as Spark types.

Names match case-insensitively. A warehouse ``INTEGER`` (upper case) is 64-bit, ``decimal``
without precision is ``decimal(38,9)``, a missing type is ``STRING``; unknown names fail.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Type names and the Spark types they map to.
_NAMES = {
    "string": T.StringType(), "varchar": T.StringType(), "text": T.StringType(), "char": T.StringType(),
    "int": T.IntegerType(), "integer": T.IntegerType(), "smallint": T.ShortType(), "tinyint": T.ByteType(),
    "bigint": T.LongType(), "long": T.LongType(), "int64": T.LongType(),
    "float": T.DoubleType(), "float64": T.DoubleType(), "double": T.DoubleType(), "real": T.FloatType(),
    "numeric": T.DecimalType(38, 9), "decimal": T.DecimalType(38, 9), "bignumeric": T.DecimalType(38, 9),
    "boolean": T.BooleanType(), "bool": T.BooleanType(),
    "date": T.DateType(), "datetime": T.TimestampNTZType(), "timestamp": T.TimestampNTZType(),
    "timestamp_ntz": T.TimestampNTZType(), "time": T.StringType(),
    "bytes": T.BinaryType(), "binary": T.BinaryType(), "blob": T.BinaryType(),
    "json": T.StringType(), "variant": T.StringType(),
}

_DECIMAL = re.compile(r"^(decimal|numeric)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$", re.IGNORECASE)


def spark_type(name: str | None) -> T.DataType:
    if name is None or str(name).strip() == "":
        return T.StringType()
    text = str(name).strip()
    if text == "INTEGER":
        return T.LongType()
    m = _DECIMAL.match(text)
    if m:
        return T.DecimalType(int(m.group(2)), int(m.group(3) or 0))
    key = re.sub(r"\(.*\)$", "", text).strip().lower()
    if key in _NAMES:
        return _NAMES[key]
    return T._parse_datatype_string(text)


def is_widening(old: T.DataType, new: T.DataType) -> bool:
    """True when values of ``old`` fit ``new`` without loss (or are equal)."""
    if old == new or isinstance(new, T.StringType):
        return True
    order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
    if type(old) in order and type(new) in order:
        return order.index(type(old)) <= order.index(type(new))
    if type(old) in order and isinstance(new, T.DecimalType):
        digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}[type(old)]
        return new.precision - new.scale >= digits
    if isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
        return new.scale >= old.scale and new.precision - new.scale >= old.precision - old.scale
    if isinstance(new, T.DoubleType):
        # A double holds 15 decimal digits; larger whole numbers and decimals would change.
        return isinstance(old, (T.FloatType, *order[:3])) or isinstance(old, T.DecimalType) and old.precision <= 15
    if isinstance(old, T.DateType) and isinstance(new, (T.TimestampNTZType, T.TimestampType)):
        return True
    return False
