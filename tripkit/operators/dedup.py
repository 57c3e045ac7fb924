"""Keep one whole row per key.

``row_number() == 1`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it: each map
task forwards only its best row per key, so a key that holds a third of all
rows still ships at most one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order_by``; NULL keys form their own group."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")


def dedup_on_pickup(df: DataFrame, pickup: str, dropoff: str, vendor: str = "VendorID") -> DataFrame:
    """One row per (vendor, pickup time): the earliest dropoff wins, remaining ties
    go to the other columns in file order, ascending with NULLs last, so exact
    repeats collapse and the result does not depend on input order."""
    rest = [c for c in df.columns if c not in (vendor, pickup, dropoff)]
    order = [F.col(dropoff).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    return first_per_key(df, [vendor, pickup], order)
