"""Run one job from the command line.

    python -m adherex JOB DATA_DIR [--as-of DATE] [--format csv] [--out PATH] [--show N]

JOB is a job name from ``adherex.plans.jobs``, ``modeling`` or ``validation``
without the ``_job`` suffix (``python -m adherex --list`` prints them).
The result is written as Parquet to ``--out`` or, with ``--show``, printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys

from adherex.plans import jobs, modeling, validation


def available() -> dict:
    found = {}
    for module in (jobs, modeling, validation):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adherex", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="last day of the observed period (YYYY-MM-DD)")
    parser.add_argument("--format", choices=["parquet", "csv"], help="format of the tables in DATA_DIR")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR")
    options = {name: value for name, value in (("as_of", args.as_of), ("fmt", args.format)) if value}
    if unknown := options.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adherex").setLevel(logging.INFO)
    from pyspark.sql import SparkSession

    from adherex.session import SESSION_CONF

    builder = SparkSession.builder.appName(f"adherex-{args.job}")
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
