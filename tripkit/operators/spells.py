"""Spells of continuous activity, parted by pauses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.columns import hour_start


def activity_spells(rows: DataFrame, by: Sequence[str], start: str, end: str, pause: str = "30 minutes") -> DataFrame:
    """Merge intervals of equal `by` into spells; a spell ends when nothing goes on for `pause` or longer.

    An interval that has no end, or doesn't end after its start, only counts at its
    start. Returns `by`, started_at, ended_at and rows, the number of intervals; rows
    with a null start are left out, and a null key is one like others.

    Each hour is merged by itself first. That leaves a few spells per key and hour, so
    no task has to order all intervals of a busy key.
    """
    begin, stop = F.col(start), F.col(end)
    single = rows.where(begin.isNotNull()).select(*by, begin.alias("started_at"), F.when(stop > begin, stop).otherwise(begin).alias("ended_at"), F.lit(1).cast("bigint").alias("rows"))
    by_hour = _merged(single.withColumn("_hour", hour_start("started_at")), [*by, "_hour"], pause)
    return _merged(by_hour.drop("_hour"), by, pause)


def _merged(spells: DataFrame, by: Sequence[str], pause: str) -> DataFrame:
    in_order = Window.partitionBy(*by).orderBy("started_at", "ended_at")
    active_until = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.col("started_at") < active_until + F.expr(f"interval {pause}")
    parted = spells.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_spell", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return parted.groupBy(*by, "_spell").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("rows").alias("rows")).drop("_spell")
