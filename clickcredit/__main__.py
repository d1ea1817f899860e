"""Command line: run one job over a folder of input tables.

    spark-submit -m clickcredit <job> <tables_dir> [--out PATH] [--format parquet|csv] [--show N]

With ``--out`` the result is written by the executors to PATH (which must not
exist yet); otherwise the first ``--show`` rows are printed.  ``--list``
prints the available jobs.  Spark settings come from ``spark-submit`` or the
cluster defaults; jobs that keep tables write below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from clickcredit import jobs
from clickcredit.sources.csv_reports import write_report_csv
from clickcredit.streaming import incremental
from clickcredit.streaming import jobs as streaming


def available_jobs() -> dict:
    """Job name to ``(spark, tables_dir)`` function."""
    found = {}
    for module in (jobs, streaming, incremental):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "tables_dir"] and optional_rest:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="clickcredit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            summary = (fn.__doc__ or "").strip().splitlines() or [""]
            print(f"{name:36s} {summary[0]}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"clickcredit {args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        if args.format == "csv":
            write_report_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
