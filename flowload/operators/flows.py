"""Logic flows: steps in order, with conditions and loops between them, and a log of what ran.

The driver only walks through the steps; the work of each is a Spark job. A step's result is
written once and read back by later steps and by the row count, so nothing is computed twice, and a
step whose values cannot be computed fails where it stands and not in a later step.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, NamedTuple, Optional, Sequence, Union

from pyspark.sql import DataFrame, SparkSession

from flowload.operators import load as ld
from flowload.operators.steps import Branch, FlowFailed, StepError, bind, guard
from flowload.session import join_path, new_run_dir

StepBody = Union[str, Callable[[SparkSession, dict], DataFrame]]


@dataclass(frozen=True)
class Step:
    """SQL over earlier results (``{name}``) and variables (``:name``), or a function of the session
    and a dictionary of both.

    ``is_written`` says that the body has written its result itself and returns it read back.
    """

    name: str
    body: StepBody
    is_enabled: bool = True
    disable_errors: bool = False
    is_written: bool = False


@dataclass(frozen=True)
class Condition:
    """What to do next, by the first true branch for the operand: ``run`` goes on, ``skip`` leaves
    out the rest of this pass (or of the flow, outside a loop), ``stop`` ends the flow and ``fail`` fails it."""

    operand: Callable[[dict], object]
    branches: Sequence[Branch]
    otherwise: str = "run"


@dataclass(frozen=True)
class ForEach:
    """The steps once for every value, in order, with the value bound to ``variable``."""

    variable: str
    values: Sequence[str]
    steps: Sequence[Union[Step, Condition]]


class StepLog(NamedTuple):
    """One step of one pass; pass 0 and no value outside loops."""

    step: str
    pass_no: int
    value: Optional[str]
    status: str
    rows: Optional[int]


LOG_SCHEMA = "step string, pass int, value string, status string, row_count bigint"


def has_rows(name: str) -> Callable[[dict], object]:
    """Operand of a condition: 1 if the step's result has rows, else 0. A step without result has none."""
    return lambda known: int(name in known and not known[name].isEmpty())


def run_flow(spark: SparkSession, steps: Sequence[Union[Step, Condition, ForEach]], variables: Optional[dict] = None,
             inputs: Optional[dict] = None) -> tuple[dict[str, DataFrame], list[StepLog]]:
    """Run the steps in order; returns the results by name, and the log.

    Each step sees ``inputs`` and earlier results. What a loop's steps produce is seen only in the
    same pass. A disabled step is logged as skipped, and so are the steps that a condition leaves
    out. A failing step with ``disable_errors`` has no result and is logged as failed. Any other
    failure ends the flow with a ``StepError`` whose ``log`` has the steps up to it.
    """
    root = new_run_dir(spark, "flow")
    log: list[StepLog] = []

    def run_step(step: Step, known: dict, values: dict, pass_no: int, value: Optional[str]) -> None:
        try:
            if isinstance(step.body, str):
                used = {name: frame for name, frame in known.items() if "{" + name + "}" in step.body}
                result = bind(spark, step.body, {k: v for k, v in values.items() if f":{k}" in step.body}, **used)
            else:
                result = step.body(spark, {**values, **known})
            if not step.is_written:
                result = ld.stage(result, join_path(root, f"{len(log):05d}-{step.name}"))
            rows = result.count()
        except Exception as exc:
            log.append(StepLog(step.name, pass_no, value, "failed", None))
            if not step.disable_errors:
                raise StepError(f"step {step.name!r} failed: {exc}") from exc
        else:
            known[step.name] = result
            log.append(StepLog(step.name, pass_no, value, "succeeded", rows))

    def run_all(items: Sequence, known: dict, values: dict, pass_no: int = 0, value: Optional[str] = None) -> str:
        action = "run"
        for item in items:
            if isinstance(item, ForEach):
                for number, own in enumerate(item.values, 1):
                    left_out = action if action != "run" else run_all(item.steps, dict(known), {**values, item.variable: own}, number, own)
                    if action != "run":
                        log.extend(StepLog(s.name, number, own, "skipped", None) for s in item.steps if isinstance(s, Step))
                    elif left_out == "stop":
                        action = "stop"
            elif isinstance(item, Condition):
                if action == "run":
                    action = guard(item.operand({**values, **known}), item.branches, item.otherwise)
                    if action == "fail":
                        raise FlowFailed("a condition of the flow chose to fail it")
                    if action not in ("run", "skip", "stop"):
                        raise StepError(f"unknown action {action!r} of a condition")
            elif action != "run" or not item.is_enabled:
                log.append(StepLog(item.name, pass_no, value, "skipped", None))
            else:
                run_step(item, known, values, pass_no, value)
        return action

    known = dict(inputs or {})
    try:
        run_all(steps, known, dict(variables or {}))
    except StepError as exc:
        exc.log = log
        raise
    return known, log
