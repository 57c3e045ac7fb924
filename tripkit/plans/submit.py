"""Command-line job: build the monthly location revenue report from two input globs.

    spark-submit tripkit/plans/submit.py --input_green 'data/pq/green/2020/*/' \
        --input_yellow 'data/pq/yellow/2020/*/' --output reports/revenue

Arguments are checked before anything is written: a missing argument or an
input that cannot be read stops the run.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripkit.plans.reports import green_yellow_union, monthly_location_revenue


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Monthly revenue per pickup location and service.")
    p.add_argument("--input_green", required=True)
    p.add_argument("--input_yellow", required=True)
    p.add_argument("--output", required=True)
    return p.parse_args(argv)


def main(argv=None, spark: SparkSession | None = None) -> str:
    args = parse_args(argv)
    spark = spark or SparkSession.builder.appName("monthly-location-revenue").getOrCreate()
    green = spark.read.parquet(args.input_green)
    yellow = spark.read.parquet(args.input_yellow)
    report = monthly_location_revenue(green_yellow_union(green, yellow))
    report.write.mode("overwrite").parquet(args.output)
    return args.output


if __name__ == "__main__":
    main(sys.argv[1:])
