"""Run one job over a folder of recorded tables and write its result as Parquet.

    python -m rivulet finished_minute_pv_uv --tables /data/recorded --out /data/results/minutes
    python -m rivulet --list

The session comes from ``spark-submit`` (or a local one when run directly).
Durable scratch data goes under ``spark.checkpoint.dir``, which a cluster must
set to a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rivulet.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.tables or not args.out:
        parser.error("give a known job, --tables and --out")
    spark = SparkSession.builder.appName(f"rivulet-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
