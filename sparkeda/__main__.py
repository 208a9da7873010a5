"""Run one job from the command line.

    python -m sparkeda list
    python -m sparkeda run exports.txn_cleaned_outliers /data/exports --show 20
    python -m sparkeda run uploads.upload_describe /data/exports --out /data/reports/upload_describe --format csv

A job is ``<module>.<function>`` from ``sparkeda.plans.exports``,
``sparkeda.plans.reviews``, ``sparkeda.plans.uploads`` or
``sparkeda.streaming.jobs`` (as ``streaming``); it reads its tables from the given folder.  The result is shown, or written
with Spark's writer when ``--out`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = {"exports": "sparkeda.plans.exports", "reviews": "sparkeda.plans.reviews", "uploads": "sparkeda.plans.uploads",
           "streaming": "sparkeda.streaming.jobs"}


def jobs() -> dict[str, object]:
    """Every public ``(spark, tables_dir)`` job by ``module.function`` name."""
    out = {}
    for short, mod_name in MODULES.items():
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod_name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[f"{short}.{name}"] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparkeda", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    available = jobs()
    if args.cmd == "list":
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m sparkeda list`", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession
    # One very large upload is split over tasks, also where its rows are grouped after a join.
    spark = (SparkSession.builder.appName(f"sparkeda {args.job}")
             .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true").getOrCreate())
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            from sparkeda.sources.csv_io import write_csv
            write_csv(result, args.out)
        else:
            getattr(writer, args.format)(args.out)
        print(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
