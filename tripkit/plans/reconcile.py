"""Reconcile loaded trips with the monthly files that should have arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.columns import month_start, parse_timestamp


def reconcile_files(trips: DataFrame, service: str, pickup: str, years: Sequence[int]) -> DataFrame:
    """One row per monthly file that is expected or occurs in `source_file`, with its rows and oddities.

    Equal rows are counted together first, so the number of repeats costs one shuffle.
    """
    month = F.make_timestamp_ntz(F.col("year"), F.col("number"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    expected = (
        trips.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, years))).alias("year"))
        .select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("number"))
        .select(F.format_string(f"{service}_tripdata_%04d-%02d.csv.gz", "year", "number").alias("source_file"), month.alias("file_month"))
    )
    is_text = dict(trips.dtypes)[pickup] == "string"
    time = parse_timestamp(pickup) if is_text else F.col(pickup)
    unreadable = time.isNull() if is_text else F.lit(False)
    distinct = trips.groupBy(*trips.columns).agg(F.count("*").alias("_n"))
    found = distinct.groupBy("source_file", F.when(time.isNotNull(), month_start(time)).alias("_month")).agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated_rows"), F.coalesce(F.sum(F.when(unreadable, F.col("_n"))), F.lit(0)).alias("unreadable_pickups"),
    )
    joined = found.join(expected, "source_file", "full_outer")
    zero = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(column)
    outside = F.sum(F.when(F.col("_month") != F.col("file_month"), F.col("rows")).otherwise(0))
    known = F.max("file_month").isNotNull()
    return joined.groupBy("source_file").agg(
        F.when(~known, "unexpected").when(F.sum("rows") > 0, "loaded").otherwise("missing").alias("status"),
        zero("rows"), zero("repeated_rows"), zero("unreadable_pickups"), F.when(known, outside).cast("bigint").alias("outside_month"),
    ).select(F.lit(service).alias("service"), "*")
