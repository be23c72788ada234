"""SQL and Python steps of a logic flow, and the variables they use.

Variables are bound as SQL parameters (``:name``), never pasted into SQL text; a multi-value
variable (a JSON array) becomes an array parameter or a one-column DataFrame of values.
Flows that run several steps are in ``flows``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from flowload.operators import load as ld

# Comparison operators a branch condition may use.
CONDITION_OPERATORS = ("equals", "not_equals", "less_than", "greater_than",
                       "less_than_or_equal", "greater_than_or_equal")


class StepError(RuntimeError):
    pass


class FlowFailed(StepError):
    """A guard chose ``fail``."""


# ---------------------------------------------------------------------------------------------
# variables
# ---------------------------------------------------------------------------------------------

def parse_multi_value(name: str, text: str) -> list[str]:
    """A multi-value variable's JSON array of strings; anything else is an error naming it."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise StepError(f"variable {name!r} is not a JSON array: {exc}") from None
    if not isinstance(value, list) or not all(isinstance(v, str) for v in value):
        raise StepError(f"variable {name!r} is not a JSON array of strings")
    return value


def sql_param(value) -> object:
    """A bound parameter: lists become array literals, everything else a scalar literal."""
    if isinstance(value, (list, tuple)):
        # an empty list binds as an empty array; a parameter may not carry a cast
        return F.array(*[F.lit(v) for v in value])
    return value


def bind(spark: SparkSession, sql: str, variables: Optional[dict] = None, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with ``:name`` parameters bound from ``variables`` and ``{name}`` DataFrames."""
    args = {k: sql_param(v) for k, v in (variables or {}).items()}
    return spark.sql(sql, args=args or None, **frames)


# A JSON array that holds nothing but strings.
STRING_ARRAY = r'^\s*\[\s*(?:"(?:[^"\\]|\\.)*+"\s*(?:,\s*"(?:[^"\\]|\\.)*+"\s*)*+)?\]\s*$'


def values_rows(variables: DataFrame, value_col: str = "var_value", keep: Sequence[str] = ()):
    """Multi-value variables as rows: ``(kept columns, pos, value)`` per array element, and the
    rows whose value is not a JSON array of strings (``errors``). Empty arrays give no row."""
    parsed = variables.withColumn("_arr", F.from_json(F.col(value_col), "array<string>"))
    is_array = F.col(value_col).rlike(STRING_ARRAY) & F.col("_arr").isNotNull()
    good = parsed.where(is_array).select(*keep, F.posexplode("_arr").alias("pos", "value"))
    bad = parsed.where(~is_array | F.col("_arr").isNull()).select(*keep)
    return good, bad


def environment_values(variables: DataFrame) -> DataFrame:
    """``(var_name, env_value)``: the latest value of every environment variable, by its exact name."""
    latest = F.max(F.struct("updated_at", "var_id", "var_value")).alias("_l")
    return (variables.where(F.col("scope") == "environment").groupBy("var_name").agg(latest)
            .select("var_name", F.col("_l.var_value").alias("env_value")))


def resolve_variables(variables: DataFrame, flows: Sequence[str] = ()):
    """Effective variables per flow: ``(resolved, rejected)``.

    Flows are those with flow-scope rows and those named in ``flows``. Each flow sees every environment name and its own
    names; its own value wins (``origin='flow'``), else the environment's. Within a scope a
    repeated name keeps the latest ``updated_at``. Names holding ``.`` or ``$`` are rejected.
    """
    bad_name = F.col("var_name").contains(".") | F.col("var_name").contains("$")
    rejected = variables.where(bad_name).select("var_id", "scope", "flow_name", "var_name")
    ok = variables.where(~bad_name)
    latest = F.max(F.struct("updated_at", "var_id", "var_value")).alias("_l")
    env = environment_values(ok).withColumn("_env", F.lit("environment"))
    flow = (ok.where(F.col("scope") == "flow").groupBy("flow_name", "var_name").agg(latest)
            .select("flow_name", "var_name", F.col("_l.var_value").alias("flow_value")))
    own = variables.where(F.col("scope") == "flow").select("flow_name")
    named = own.sparkSession.createDataFrame([(name,) for name in flows], "flow_name string")
    every = own.unionByName(named).distinct().withColumn("_env", F.lit("environment"))
    inherited = every.join(env, "_env").select("flow_name", "var_name", "env_value")
    both = inherited.join(flow, ["flow_name", "var_name"], "full_outer")
    resolved = both.select("flow_name", "var_name",
                           F.coalesce("flow_value", "env_value").alias("var_value"),
                           F.when(F.col("flow_value").isNotNull(), "flow").otherwise("environment").alias("origin"))
    return resolved, rejected


def sql_to_table(spark: SparkSession, sql: str, target, mode: str = "overwrite", keys: Sequence[str] = (),
                 variables: Optional[dict] = None, **frames: DataFrame) -> int:
    """Run a SQL step and load its result into a versioned target by ``overwrite``, ``append`` or
    ``merge`` on ``keys``; returns the committed version."""
    df = bind(spark, sql, variables, **frames)
    if mode == "overwrite":
        return ld.load_overwrite(target, df)
    if mode == "append":
        return ld.load_append(target, df)
    if mode == "merge":
        if not keys:
            raise StepError("a merge step needs keys")
        return ld.load_merge(target, df, keys, "merge")
    raise StepError(f"step mode {mode!r} must be overwrite, append or merge")


def sql_to_dataframe(spark: SparkSession, sql: str, root: str, name: str, mode: str = "overwrite",
                     variables: Optional[dict] = None, **frames: DataFrame) -> int:
    """Run a SQL step and store its result as the named dataframe ``name`` below ``root``."""
    return ld.write_dataframe(bind(spark, sql, variables, **frames), root, name, mode)


def sql_to_files(spark: SparkSession, sql: str, path: str, fmt: str = "json", variables: Optional[dict] = None,
                 compression: Optional[str] = None, **frames: DataFrame) -> str:
    """Run a SQL step and export its result as files below ``path``."""
    return ld.export_files(bind(spark, sql, variables, **frames), path, fmt, compression=compression)


def sql_to_scalar(df: DataFrame) -> object:
    """The single value of a one-row, one-column result; any other shape is an error."""
    if len(df.columns) != 1:
        raise StepError(f"a scalar variable query must return one column, not {len(df.columns)}")
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise StepError(f"a scalar variable query must return one row, not {'none' if not rows else 'several'}")
    return rows[0][0]


def sql_to_values(df: DataFrame) -> DataFrame:
    """A multi-value variable as a one-column DataFrame of distinct non-null values."""
    if len(df.columns) != 1:
        raise StepError("a multi-value variable query must return one column")
    c = df.columns[0]
    return df.where(F.col(c).isNotNull()).select(F.col(c).cast("string").alias("value")).distinct()


# ---------------------------------------------------------------------------------------------
# conditions, guards, routing
# ---------------------------------------------------------------------------------------------

def compare(left: Column, operator: str, right) -> Column:
    """Branch comparison; a null operand makes the condition false."""
    if operator not in CONDITION_OPERATORS:
        raise StepError(f"unknown condition operator {operator!r}")
    r = right if isinstance(right, Column) else F.lit(right)
    cond = {"equals": left == r, "not_equals": left != r, "less_than": left < r,
            "greater_than": left > r, "less_than_or_equal": left <= r,
            "greater_than_or_equal": left >= r}[operator]
    return F.coalesce(cond, F.lit(False))


def compare_values(left, operator: str, right) -> bool:
    """Driver-side comparison of two operands: as numbers when both are numbers, else as text."""
    if left is None or right is None:
        return False
    try:
        a, b = float(left), float(right)
    except (TypeError, ValueError):
        a, b = str(left), str(right)
    return {"equals": a == b, "not_equals": a != b, "less_than": a < b, "greater_than": a > b,
            "less_than_or_equal": a <= b, "greater_than_or_equal": a >= b}[operator]


@dataclass(frozen=True)
class Branch:
    operator: str
    value: object
    action: str
    operand: Optional[str] = None


def guard(operand, branches: Sequence[Branch], otherwise: str = "run") -> str:
    """The action of the first true branch, else ``otherwise``."""
    for b in branches:
        if compare_values(operand, b.operator, b.value):
            return b.action
    return otherwise


def route(df: DataFrame, branches: Sequence[Branch], otherwise: str, name: str = "route") -> DataFrame:
    """Per row, the action of the first matching branch, else ``otherwise``."""
    expr = None
    for b in reversed(branches):
        cond = compare(F.col(b.operand), b.operator, b.value)
        expr = F.when(cond, F.lit(b.action)).otherwise(expr if expr is not None else F.lit(otherwise))
    return df.withColumn(name, expr if expr is not None else F.lit(otherwise))


# ---------------------------------------------------------------------------------------------
# scripts and transforms per value
# ---------------------------------------------------------------------------------------------

def sql_script(spark: SparkSession, text: str, variables: Optional[dict] = None) -> DataFrame:
    """Run a multi-statement SQL script (``BEGIN ... END``); the last statement's result is returned."""
    body = text.strip()
    if not body.upper().startswith("BEGIN"):
        body = f"BEGIN\n{body}\nEND"
    args = {k: sql_param(v) for k, v in (variables or {}).items()}
    return spark.sql(body, args=args or None)


def for_each_value(values: DataFrame, data: DataFrame, value_col: str, on: str,
                   aggregates: Sequence[Column]) -> DataFrame:
    """Run one aggregate transform for every value in one pass.

    ``data`` is aggregated per ``on`` first (map-side combined), then joined to the distinct
    values, so every value gets a row; values without data get the aggregates of no rows
    (counts zero).
    """
    per_value = data.where(F.col(on).isNotNull()).groupBy(on).agg(*aggregates)
    distinct = values.select(F.col(value_col).alias("value")).distinct()
    joined = distinct.join(per_value, distinct["value"] == per_value[on], "left").drop(on)
    names = [c for c in joined.columns if c != "value"]
    return joined.select("value", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names])
