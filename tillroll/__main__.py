"""Command line: run one named report over a folder of raw tables.

    python -m tillroll --list
    python -m tillroll REPORT TABLES_FOLDER [--out FOLDER] [--show N]

Without ``--out`` the first ``--show`` rows are printed; with it the report is
written there as ZSTD Parquet.  The session comes from the environment
(``spark-submit`` settings) or is a local one; times are shown in UTC.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans import REPORTS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll")
    parser.add_argument("report", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(sorted(REPORTS)))
        return 0
    if args.report not in REPORTS or not args.tables:
        parser.error("unknown report or missing tables folder")
    spark = SparkSession.builder.appName(f"tillroll-{args.report}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = REPORTS[args.report](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").option("compression", "zstd").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
