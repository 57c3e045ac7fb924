"""How many for-hire bases were active in any span of months, from one small stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.functions.columns import month_start
from tripkit.sinks.tables import replace_partitions

#: Size of a month's sketch as a power of two; 14 gives a standard error of 0.8 % in 16 KB.
SKETCH_SIZE = 14


def store_base_summaries(fhv: DataFrame, name: str) -> None:
    """Summarise the bases of each pickup month in table `name`.

    Only the months of the given trips are written, so a new month needs its own trips
    and leaves the other summaries as they are. A month's trips must come together.
    """
    months = fhv.where("pickup_datetime is not null").groupBy(month_start("pickup_datetime").alias("month"))
    summaries = months.agg(F.hll_sketch_agg("dispatching_base_num", F.lit(SKETCH_SIZE)).alias("bases"))
    replace_partitions(summaries.select("bases", F.date_format("month", "yyyy-MM").alias("month")), name, ["month"])


def active_bases(spark: SparkSession, name: str, first: str, last: str) -> DataFrame:
    """Estimated number of distinct bases for every span of whole months between `first` and `last`, read from the stored summaries alone.

    Each month's summary joins all spans that hold the month; the estimate of a span
    without trips is 0.
    """
    one_month = F.expr("interval 1 month")
    begin, end = F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")
    months = spark.range(1).select(F.explode(F.sequence(begin, end, one_month)).alias("from_month"))
    spans = months.select("from_month", F.explode(F.sequence("from_month", end, one_month)).alias("to_month"))
    month = F.concat("month", F.lit("-01")).cast("timestamp_ntz")
    stored = spark.table(name).select("bases", month.alias("at")).where(F.col("at").between(begin, end))
    held = stored.select("bases", "at", F.explode(F.sequence(begin, F.col("at"), one_month)).alias("from_month"))
    held = held.select("bases", "from_month", F.explode(F.sequence("at", end, one_month)).alias("to_month"))
    found = held.groupBy("from_month", "to_month").agg(F.hll_sketch_estimate(F.hll_union_agg("bases")).alias("n"))
    return spans.join(found, ["from_month", "to_month"], "left").select("from_month", "to_month", F.coalesce(F.col("n").cast("double"), F.lit(0.0)).alias("active_bases"))
