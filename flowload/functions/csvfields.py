"""Fields of one delimited-text record held in a string column.

Quote character ``"``; inside quotes a doubled quote stands for one quote and the delimiter and
line breaks are plain text. Fields are matched one after another from the start of the record,
so the work is linear in the record's length; the quoted-field pattern repeats a group only per
doubled quote (not per character), so a very long quoted value cannot exhaust the regex stack.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F


def _d(delimiter: str) -> str:
    return re.escape(delimiter)


# A quoted field: opening quote, text with doubled quotes, closing quote (loop unrolled).
QUOTED = '"[^"]*(?:""[^"]*)*"'


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Raw field texts (quotes still on) of a well-formed record; empty fields are kept.

    A delimiter is put in front of the record so every match is a delimiter followed by one field
    and never empty (an empty match would make the scan skip the next delimiter). A record that is
    not well formed may split differently and is flagged by ``well_formed``.
    """
    d = _d(delimiter)
    return F.regexp_extract_all(F.concat(F.lit(delimiter), line), F.lit(f'{d}({QUOTED}|[^"{d}]*)'), 1)


def well_formed(line: Column, delimiter: str = ",") -> Column:
    """Every field is either unquoted without quotes, or fully quoted with doubled inner quotes."""
    d = _d(delimiter)
    field = f'(?:{QUOTED}|[^"{d}]*)'
    return line.rlike(f"^(?s){field}(?:{d}{field})*\\z")


def field_count(fields: Column) -> Column:
    return F.size(fields)


def unquote(raw: Column) -> Column:
    """Field value: quotes removed and doubled quotes undone; an empty unquoted field is null."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, 2, 2147483647), '"$', "")
    return (F.when(raw.isNull(), F.lit(None))
            .when(quoted, F.regexp_replace(inner, '""', '"'))
            .when(raw == "", F.lit(None))
            .otherwise(raw))
