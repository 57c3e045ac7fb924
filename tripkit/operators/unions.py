"""Stacking trips of several services."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tripkit.functions.columns import integral


def tag(df: DataFrame, label: str, column: str = "service_type") -> DataFrame:
    """Add a constant label column."""
    return df.withColumn(column, F.lit(label))


def union_common(frames: Mapping[str, DataFrame], label_column: str = "service_type") -> DataFrame:
    """Keep the columns all inputs share, in the first input's order, tag each
    input with its label and stack them, repeats kept.

    Where a shared column's type differs, later inputs are cast to the first
    input's type; integral text such as '1' or '1.0' becomes its number.
    """
    items = list(frames.items())
    first = items[0][1]
    common = [c for c in first.columns if all(c in f.columns for _, f in items[1:])]
    types = {c: first.schema[c].dataType for c in common}
    out = None
    for label, df in items:
        cols = []
        for c in common:
            src, dst = df.schema[c].dataType, types[c]
            if src == dst:
                cols.append(F.col(c))
            elif isinstance(dst, IntegralType) and isinstance(src, StringType):
                cols.append(integral(c, dst.simpleString()).alias(c))
            else:
                cols.append(F.col(c).cast(dst).alias(c))
        part = df.select(*cols).withColumn(label_column, F.lit(label))
        out = part if out is None else out.unionByName(part)
    return out
