"""Variables whose values last from one run of a flow to the next."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, SparkSession

from flowload.session import file_system, join_path


@dataclass(frozen=True)
class FlowVariable:
    """A variable with its value before the first run.

    With ``clear_value_on_start`` every run starts without a value; otherwise with the one that the
    run before left.
    """

    name: str
    value: Optional[object] = None
    clear_value_on_start: bool = False


class VariableStore:
    """The values after every run, one small file each below ``root``.

    Runs are named so that their names sort in the order of the runs, as days do. A run that is
    repeated starts from the run before it and not from its own earlier end. One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, variables: Sequence[FlowVariable]):
        self.spark, self.root, self.variables = spark, root, list(variables)
        system, folder = file_system(spark, join_path(root, "runs"))
        rows = spark.read.text(join_path(root, "runs")).collect() if system.exists(folder) else []
        self._saved: dict[str, dict] = {saved["run"]: saved for saved in (json.loads(r.value) for r in rows)}

    def start(self, run: str) -> dict:
        """The values that a run starts with."""
        before = self._saved[max(r for r in self._saved if r < run)] if any(r < run for r in self._saved) else {}
        return {v.name: None if v.clear_value_on_start else before.get(v.name, v.value) for v in self.variables}

    def save(self, run: str, values: dict) -> None:
        """Store the values after a run; names that the flow does not have are refused."""
        unknown = values.keys() - {v.name for v in self.variables}
        if unknown:
            raise ValueError(f"the flow has no variables {sorted(unknown)}")
        record = {**values, "run": run}
        system, path = file_system(self.spark, join_path(self.root, "runs", f"{run}.json"))
        out = system.create(path, True)
        try:
            out.write(bytearray(json.dumps(record, default=str) + "\n", "utf-8"))
        finally:
            out.close()
        self._saved[run] = json.loads(json.dumps(record, default=str))

    def run(self, run: str, body: Callable[[dict], dict]) -> dict:
        """One run: ``body`` gets the values at its start and returns those it sets.

        If it fails, nothing is stored, and the next run starts as this one did.
        """
        values = self.start(run)
        values |= body(dict(values))
        self.save(run, values)
        return values

    def history(self, types: str) -> DataFrame:
        """One row per run with the values after it; ``types`` declares ``run`` and the variables."""
        return self.spark.read.schema(types).json(join_path(self.root, "runs"))
