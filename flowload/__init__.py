"""flowload: extract, map, load, change-apply and SQL-step jobs on Spark DataFrames.

The package is organised by what a data flow does with rows:

* ``sources``   – reading source tables, landed files, API responses, change logs, schemas
* ``operators`` – extraction windows, column mapping, loads and merges, change apply,
                  SQL/Python steps, run-log analytics
* ``functions`` – column expressions shared by the operators (offsets, time formats, CSV fields)
* ``streaming`` – Structured Streaming jobs (file drops, continuous change apply)
* ``plans``     – complete flows wired from the pieces above, each a function ``(spark, source_dir)``

Any job can also be run from the command line: ``python -m flowload --list``.
"""

from flowload.spec import SpecError, TableSpec, DateRange, RunningNumber, Epoch

__all__ = ["SpecError", "TableSpec", "DateRange", "RunningNumber", "Epoch"]
