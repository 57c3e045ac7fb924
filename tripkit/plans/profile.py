"""Column profiles: what a table holds, before anyone queries it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KINDS = {"number": "double", "time": "timestamp_ntz", "text": "string"}


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, T.NumericType):
        return "number"
    return "time" if isinstance(data_type, T.DatetimeType) else "text"


def _in_kinds(name: str, value: Column, kind: str) -> list[Column]:
    """The value in the column of its kind, with NULL in the columns of the other kinds."""
    return [(value if k == kind else F.lit(None)).cast(t).alias(f"{name}_{k}") for k, t in _KINDS.items()]


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column, in table order: type, rows, nulls, distinct values, and the smallest, largest and most frequent value.

    Values stay exact while they are counted. Numbers are shown as double, dates and
    times as timestamps, everything else as text. If several values are equally
    frequent, the smallest is shown. NaN is one value above all numbers, and a table
    without rows still has a row for each column.

    Columns of one type are counted in one pass over the table. Equal values are added
    up before the shuffle, so a frequent value doesn't burden one task.
    """
    stats = []
    fields = list(enumerate(df.schema.fields))
    # values that can't be grouped or ordered, such as maps, are compared as text
    typed = {n: f.dataType if isinstance(f.dataType, T.AtomicType) else T.StringType() for n, f in fields}
    for data_type in dict.fromkeys(typed.values()):
        columns = [F.struct(F.lit(n).alias("position"), F.col(f"`{f.name.replace('`', '``')}`").cast(data_type).alias("value")) for n, f in fields if typed[n] == data_type]
        counts = df.select(F.explode(F.array(*columns)).alias("c")).groupBy("c.position", "c.value").agg(F.count(F.lit(1)).alias("n"))
        filled = F.col("value").isNotNull()
        common = F.min(F.when(filled, F.struct(-F.col("n"), "value")))
        found = counts.groupBy("position").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(~filled, F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
            F.min("value").alias("lowest"), F.max("value").alias("highest"), common["value"].alias("common"), (-common["col1"]).alias("common_count"))
        kind = _kind(data_type)
        shown = [c for name in ("lowest", "highest", "common") for c in _in_kinds(name, F.col(name), kind)]
        stats.append(found.select("position", "row_count", "null_count", "distinct_count", *shown, "common_count"))
    names = df.sparkSession.createDataFrame([(n, f.name, f.dataType.simpleString()) for n, f in fields], "position int, column_name string, data_type string")
    counted = ("row_count", "null_count", "distinct_count", "common_count")
    profile = names.join(reduce(DataFrame.unionByName, stats), "position", "left").fillna(0, subset=list(counted))
    return profile.select("column_name", "position", "data_type", *[c for c in profile.columns if c not in names.columns])


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The profiles of several tables, each row with its table's name."""
    return reduce(DataFrame.unionByName, [profile_table(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()])
