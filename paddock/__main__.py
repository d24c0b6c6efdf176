"""Run one job from the command line.

    python -m paddock plans.analytics.driver_standings /data/landing_tables [--out /data/out/standings]

The job is given by its import path below ``paddock``; it is called with a
Spark session and the folder of landing tables.  Without ``--out`` the first
rows are shown; with it the whole result is written there as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(path: str):
    module, _, name = path.rpartition(".")
    if not module or not name:
        raise SystemExit(f"give a job as <module>.<function>, for example plans.analytics.driver_standings; got {path!r}")
    job = getattr(importlib.import_module(f"paddock.{module}"), name, None)
    if not callable(job):
        raise SystemExit(f"no job {name!r} in paddock.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paddock", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="import path below paddock, e.g. plans.quality.dq_batch_audit")
    parser.add_argument("tables_dir", help="folder holding the landing tables")
    parser.add_argument("--out", help="write the full result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"paddock {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
