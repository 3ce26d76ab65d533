"""Run one named job from the command line.

    python -m sedimento <job> <tables_dir> [--out PATH] [--show N]

Writes the job's result as Parquet to ``--out`` (a path that does not exist
yet) when given, otherwise prints
the first ``--show`` rows.  ``python -m sedimento --list`` lists the jobs.
The session comes from ``SparkSession.builder`` (``spark-submit`` settings
apply); jobs that publish write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sedimento.jobs import landing, metadata, publishing, results, streams

MODULES = (results, metadata, landing, publishing, streams)
HELPERS = {"result_rows", "keyed_rows", "silver_keys", "silver_rows", "sheet_headers", "dq_history",
           "manifest", "landed", "members", "build_and_publish", "table_stream"}


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS:
                params = list(inspect.signature(fn).parameters.values())
                if [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(p.default is not p.empty for p in params[2:]):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sedimento", description="Run one named job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; jobs: {', '.join(sorted(available))}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sedimento-{args.job}").getOrCreate()
    df = available[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
