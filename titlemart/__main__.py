"""Run the daily refresh from the command line.

    spark-submit --py-files titlemart.zip titlemart/__main__.py refresh \\
        --raw-dir /shared/catalogue/2026-12-30 --out-dir /shared/marts/2026-12-30

or, where a session can be built from the environment, ``python -m titlemart
refresh ...``.

Rebuilds the seven clean tables and both marts from the dumps, publishes the
marts, and prints one line per written table with its row count.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from titlemart.plans.refresh import refresh, row_counts


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="titlemart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="rebuild the clean tables and marts and publish the marts")
    run.add_argument("--raw-dir", required=True, help="folder with the dumps")
    run.add_argument("--out-dir", required=True, help="new folder for this run's tables")
    run.add_argument("--format", choices=("parquet", "tsv"), default="parquet", help="form of the dumps")
    run.add_argument("--database", default=None, help="catalog database for the marts")
    run.add_argument("--files", type=int, default=None, help="upper bound on files per table")
    run.add_argument("--no-publish", action="store_true", help="write the tables without publishing them")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("titlemart-refresh").getOrCreate()
    paths = refresh(spark, args.raw_dir, args.out_dir, publish=not args.no_publish, files=args.files,
                    fmt=args.format, database=args.database)
    for row in row_counts(spark, paths).collect():
        print(f"{row.table_name}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
