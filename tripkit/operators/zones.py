"""Lookups against the zone dimension.

The zone lookup is a small Parquet table, so Spark broadcasts it to the trip
scan by itself and trips are not shuffled. No hint is given: Spark reads the
lookup's size anew for each query and would shuffle a lookup that has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones with a real borough ('Unknown' zones excluded)."""
    return zones.where(F.col("Borough") != F.lit("Unknown"))
