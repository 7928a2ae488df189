"""Run one job from the command line.

    python -m duesbook plans.ledger_reports.monthly_totals /data/ledger --month 2024-03 --show 20
    python -m duesbook streaming.request_streams.suspicious_sources /data/ledger --out /data/alerts

The job is named by its module under ``duesbook`` and its function; it is called
with the session and the data root (plus ``--month`` where the job takes one).
``--out`` writes the result as Parquet; ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import importlib
import inspect


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m duesbook")
    parser.add_argument("job", help="module.function under duesbook, e.g. plans.ledger_reports.monthly_totals")
    parser.add_argument("data_root", help="folder holding one <table>.parquet dataset per table")
    parser.add_argument("--month", help="month parameter (YYYY-MM) for jobs that take one")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"duesbook.{module_name}"), func_name)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"duesbook {args.job}").getOrCreate()
    kwargs = {}
    if args.month and "month" in inspect.signature(job).parameters:
        kwargs["month"] = args.month
    result = job(spark, args.data_root, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
