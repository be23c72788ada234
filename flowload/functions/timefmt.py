"""Time formats given in strptime style (``%Y-%m-%dT%H:%M:%S``) as Spark datetime patterns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# strptime directives and the Spark pattern letters they stand for.
_DIRECTIVES = {
    "Y": "yyyy", "y": "yy", "m": "MM", "d": "dd", "H": "HH", "I": "hh", "M": "mm",
    "S": "ss", "f": "SSSSSS", "p": "a", "b": "MMM", "B": "MMMM", "a": "EEE", "A": "EEEE",
    "j": "DDD", "z": "Z", "Z": "z", "%": "%",
}


def strptime_to_spark(fmt: str) -> str:
    """Translate a strptime format; every other character becomes quoted literal text."""
    out, literal, i = [], [], 0

    def flush():
        if literal:
            out.append("'" + "".join(literal).replace("'", "''") + "'")
            literal.clear()

    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            code = fmt[i + 1]
            if code not in _DIRECTIVES:
                raise ValueError(f"unsupported strptime directive %{code}")
            if code == "%":
                literal.append("%")
            else:
                flush()
                out.append(_DIRECTIVES[code])
            i += 2
            continue
        literal.append(ch)
        i += 1
    flush()
    return "".join(out)


def parse_timestamp_ntz(col: Column, fmt: str | None) -> Column:
    """Zone-less timestamp from text; text that does not fit the format gives null.

    ``try_to_timestamp`` decides whether the text parses; only then is the zone-less parse
    evaluated, so a bad value never fails the job.
    """
    if fmt is None:
        return col.try_cast("timestamp_ntz")
    pattern = fmt if "%" not in fmt else strptime_to_spark(fmt)
    ok = F.try_to_timestamp(col, F.lit(pattern)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(col, F.lit(pattern)))


def parse_date(col: Column, fmt: str | None) -> Column:
    if fmt is None:
        return col.try_cast("date")
    pattern = fmt if "%" not in fmt else strptime_to_spark(fmt)
    return F.call_function("try_to_date", col, F.lit(pattern))
