"""Command line: ``python -m applens list`` or ``python -m applens run JOB SOURCE_DIR``.

``run`` prints up to ``--show`` rows of the result, or writes it as Parquet
to a new version under ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from applens.jobs import catalogue, describe
from applens.sources.output import write_output


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="applens", description="Credit-applicant analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job on a delivery folder")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("--output", help="write the result as a new version under this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:40s} {describe(fn)}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"applens-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        print(write_output(result, args.output))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
