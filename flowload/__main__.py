"""Run one job from the command line.

    python -m flowload JOB SOURCE_DIR [--output PATH] [--format parquet] [--show N]
    python -m flowload --list

``SOURCE_DIR`` holds one ``<table>.parquet`` per source table. The job's result is written to
``--output`` (overwriting it) or, without it, counted and optionally shown. The session is taken
from the environment (``spark-submit`` settings, ``spark.checkpoint.dir`` for the files the job
writes).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flowload.plans import analytics, changes, extracts, loads, logic, mappings, runlog, sources

MODULES = (extracts, mappings, loads, changes, sources, logic, runlog, analytics)


def jobs() -> dict:
    """Every job function ``(spark, source_dir)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters) == ["spark", "source_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flowload", description="Run one flowload job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here (overwritten)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {((inspect.getdoc(fn) or '').splitlines() or [''])[0]}")
        return 0
    if not args.job or not args.source_dir:
        parser.error("a job and a source folder are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.appName(f"flowload {args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
        print(f"{args.job}: written to {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
