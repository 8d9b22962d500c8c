"""Command line: run a billing job with spark-submit or python -m tarmac.

Examples::

    spark-submit --py-files tarmac.zip tarmac/__main__.py run --data /data/tables --month 2 --out /billing/2025-02
    python -m tarmac report report_delta --data /data/tables --month 2 --out /billing/2025-02
    python -m tarmac backfill --data /data/tables --out /billing/backfill
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tarmac import jobs

RUNS = {
    "run": jobs.monthly_billing_run,
    "run-files": jobs.monthly_billing_run_files,
    "by-station": jobs.monthly_billing_run_by_station,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=[*RUNS, "backfill", "report"])
    parser.add_argument("name", nargs="?", help="job name for 'report' (for example report_delta)")
    parser.add_argument("--data", required=True, help="folder of the Parquet tables")
    parser.add_argument("--month", type=int, default=2)
    parser.add_argument("--out", help="output folder (default: under spark.checkpoint.dir)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tarmac {args.command}").getOrCreate()
    if args.command in RUNS:
        result = RUNS[args.command](spark, args.data, month=args.month, out_root=args.out)
    elif args.command == "backfill":
        result = jobs.monthly_backfill(spark, args.data, out_root=args.out)
    else:
        if not args.name or not hasattr(jobs, args.name):
            parser.error("report needs the name of a job in tarmac.jobs")
        job = getattr(jobs, args.name)
        takes = inspect.signature(job).parameters
        options = {"month": args.month, "out_root": args.out}
        result = job(spark, args.data, **{k: v for k, v in options.items() if k in takes})
        if args.out and "out_root" not in takes:
            result.write.mode("errorifexists").parquet(args.out)
            return 0
    result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
