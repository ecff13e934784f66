"""Command line: run a warehouse job with spark-submit or ``python -m tallyhouse``.

    python -m tallyhouse refresh   --staging <parquet> --out <folder> [--strict]
    python -m tallyhouse star      --staging <parquet> --out <folder>
    python -m tallyhouse snowflake --csv <glob> --out <folder>
    python -m tallyhouse reports   --star <folder> --out <folder> --sink columnar|wide_column|graph|documents|key_value

``--star`` names a folder of stored star tables (dim_* and fact_sales, as the star job
writes them). Each job prints its one-row-per-output summary.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tallyhouse.plans import marts, refresh, report_jobs, snowflake, star
from tallyhouse.sinks.target import Target
from tallyhouse.tables import read_built_star

SINKS = {
    "columnar": report_jobs.reports_to_columnar,
    "wide_column": report_jobs.reports_to_wide_column,
    "graph": report_jobs.reports_to_graph,
    "documents": report_jobs.reports_to_documents,
    "key_value": report_jobs.reports_to_key_value,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument("job", choices=["refresh", "star", "snowflake", "reports"])
    parser.add_argument("--staging")
    parser.add_argument("--csv")
    parser.add_argument("--star")
    parser.add_argument("--out", required=True)
    parser.add_argument("--sink", choices=sorted(SINKS))
    parser.add_argument("--strict", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyhouse-{args.job}").getOrCreate()
    if args.job == "refresh":
        result = refresh.refresh_warehouse(spark, spark.read.parquet(args.staging), args.out, args.strict)
    elif args.job == "star":
        result = star.build_star(spark, spark.read.parquet(args.staging), args.out)
    elif args.job == "snowflake":
        result = snowflake.build_snowflake(spark, args.csv, args.out)
    else:
        built = marts.build_marts(read_built_star(spark, args.star))
        result = SINKS[args.sink](spark, built, Target(args.out))
    result.show(truncate=False)


if __name__ == "__main__":
    main()
