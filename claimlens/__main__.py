"""Command line: run one report, the whole catalogue, or the table load.

    python -m claimlens list
    python -m claimlens report top_provider --tables /data/claims [--out /data/out/top_provider]
    python -m claimlens catalogue --tables /data/claims [--out /data/out/reports]
    python -m claimlens load --tables /data/raw [--out /data/claims_load] [--database claims]

Without ``--out`` a report is printed; the catalogue and the load write to a
new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimlens")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the reports")
    report = commands.add_parser("report", help="run one report")
    report.add_argument("name")
    report.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    report.add_argument("--out", help="write Parquet here instead of printing")
    report.add_argument("--rows", type=int, default=50, help="rows to print")
    catalogue = commands.add_parser("catalogue", help="run every report")
    catalogue.add_argument("--tables", required=True)
    catalogue.add_argument("--out")
    load = commands.add_parser("load", help="load and validate the raw tables")
    load.add_argument("--tables", required=True)
    load.add_argument("--out")
    load.add_argument("--database")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    from claimlens.plans.catalogue import REPORTS

    if args.command == "list":
        print("\n".join(sorted(REPORTS)))
        return 0

    from pyspark.sql import SparkSession

    from claimlens.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("claimlens")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    if args.command == "report":
        if args.name not in REPORTS:
            parser.error(f"unknown report {args.name!r}; try 'list'")
        df = REPORTS[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "catalogue":
        from claimlens.plans.jobs import run_report_catalogue

        run_report_catalogue(spark, args.tables, args.out).show(len(REPORTS), truncate=False)
    elif args.command == "load":
        from claimlens.sources.loader import load_and_validate_tables

        load_and_validate_tables(spark, args.tables, args.out, args.database).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
