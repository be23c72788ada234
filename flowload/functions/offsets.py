"""Change-log offsets as sortable values.

A binary-log offset is a file name such as ``srcdb-bin.000042`` and a position inside the file.
Files order by the integer after the last ``.`` of the name (leading zeros ignored), then by
position. Other families carry an integer (postgres LSN, oracle SCN), an ``X/Y`` hex LSN or an
opaque token that only an arrival sequence can order.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def file_number(log_file) -> Column:
    """Integer after the last ``.`` of a log file name, e.g. 42 for ``srcdb-bin.000042``."""
    col = F.col(log_file) if isinstance(log_file, str) else log_file
    return F.substring_index(col, ".", -1).try_cast("int")


def binlog_offset(log_file="log_file", log_pos="log_pos") -> Column:
    """``struct(file_no, pos)``; struct comparison orders offsets."""
    pos = F.col(log_pos) if isinstance(log_pos, str) else log_pos
    return F.struct(file_number(log_file).alias("file_no"), pos.cast("bigint").alias("pos"))


def lsn_offset(lsn="lsn") -> Column:
    """Postgres ``X/Y`` hex LSN, or a plain integer LSN, as one bigint."""
    col = F.col(lsn) if isinstance(lsn, str) else lsn
    text = col.cast("string")
    hi = F.conv(F.substring_index(text, "/", 1), 16, 10).cast("bigint")
    lo = F.conv(F.substring_index(text, "/", -1), 16, 10).cast("bigint")
    return F.when(F.instr(text, "/") > 0, hi * F.lit(4294967296) + lo).otherwise(text.try_cast("bigint"))


def offset_key(family: str, **cols) -> Column:
    """Sortable offset for a source family.

    ``mysql``: ``log_file`` + ``log_pos``; ``postgres``: ``lsn``; ``mssql``: ``lsn`` as hex text;
    ``oracle``: ``scn``; ``mysql_gtid`` and ``mongodb``: opaque, so ``arrival`` (a sequence
    assigned on landing) is required.
    """
    family = family.lower()
    if family == "mysql":
        return binlog_offset(cols.get("log_file", "log_file"), cols.get("log_pos", "log_pos"))
    if family == "postgres":
        return lsn_offset(cols.get("lsn", "lsn"))
    if family == "mssql":
        lsn = F.col(cols.get("lsn", "lsn"))
        return F.lower(F.regexp_replace(lsn.cast("string"), "^0x|:", ""))
    if family == "oracle":
        return F.col(cols.get("scn", "scn")).cast("bigint")
    if family in ("mysql_gtid", "mongodb"):
        if "arrival" not in cols:
            raise ValueError(f"{family} offsets are opaque; an arrival sequence column is required")
        return F.col(cols["arrival"]).cast("bigint")
    raise ValueError(f"unknown offset family {family!r}")
