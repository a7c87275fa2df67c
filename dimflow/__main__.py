"""Command line: run one warehouse job and print or store its result.

    python -m dimflow JOB BRONZE_DIR [--show N] [--out PATH]

``JOB`` is a function name in :mod:`dimflow.plans.jobs` (``fact_orders``,
``customer_sales``, ``warehouse_refresh`` ...); ``--out`` writes the result as Parquet to a
new folder instead of printing it.  Use ``--list`` to see every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from dimflow.plans import jobs


def available_jobs() -> dict:
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "bronze_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dimflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("bronze_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.bronze_dir:
        parser.error(f"unknown job {args.job!r} or missing bronze folder; see --list")
    from pyspark.sql import SparkSession

    from dimflow.session import ensure_checkpoint_dir

    # The web UI stays off unless the submitting environment turns it on.
    spark = SparkSession.builder.appName(f"dimflow-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    ensure_checkpoint_dir(spark)
    result = registry[args.job](spark, args.bronze_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
