"""Data tests on models: unique, not-null, relationships and accepted values.

Each test is available two ways: as the DataFrame of its violations, and as a
failure count inside a suite report. The suite computes all counts of one
model in a single aggregate over that model (the uniqueness test needs its
own grouping), and assembles one report row per test.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIQUE, NOT_NULL, RELATIONSHIPS, ACCEPTED = "unique", "not_null", "relationships", "accepted_values"
WARN, ERROR = "warn", "error"


@dataclass(frozen=True)
class Check:
    """One declared data test of a model column."""

    model: str
    column: str
    check: str
    severity: str = WARN
    values: tuple = field(default=())
    parent: str | None = None
    parent_field: str | None = None


def unique_violations(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their number of rows."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(col).isNull())


def relationship_violations(df: DataFrame, col: str, parent: DataFrame, parent_field: str) -> DataFrame:
    """Non-NULL values of ``col`` missing from ``parent.parent_field``, with the rows carrying each."""
    keys = parent.select(F.col(parent_field).alias("__parent_key")).distinct()
    return (
        df.where(F.col(col).isNotNull())
        .join(keys, F.col(col) == F.col("__parent_key"), "left_anti")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def accepted_values_violations(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values``, with the rows carrying each."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _row(chk: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(chk.model).alias("model"),
        F.lit(chk.column).alias("column"),
        F.lit(chk.check).alias("check"),
        F.lit(chk.severity).alias("severity"),
        failures.cast("bigint").alias("failures"),
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check], parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run ``checks`` and report ``model, column, check, severity, failures, status``.

    Failures: unique counts non-NULL values occurring more than once; not_null
    counts NULL rows; relationships counts non-NULL rows whose key is missing
    from the parent; accepted_values counts distinct non-NULL values outside
    the list. Status is 'pass' for no failures, else the severity.
    """
    parents = parents or {}
    parts: list[DataFrame] = []
    order = {c: i for i, c in enumerate(checks)}
    for model in dict.fromkeys(c.model for c in checks):
        frame = models[model]
        row_checks = [c for c in checks if c.model == model and c.check != UNIQUE]
        aggs = []
        for i, chk in enumerate(row_checks):
            col = F.col(chk.column)
            if chk.check == NOT_NULL:
                aggs.append(_row(chk, F.count_if(col.isNull())))
            elif chk.check == ACCEPTED:
                aggs.append(_row(chk, F.count_distinct(F.when(col.isNotNull() & ~col.isin(list(chk.values)), col))))
            elif chk.check == RELATIONSHIPS:
                key = f"__parent_{i}"
                ids = parents[chk.parent].select(F.col(chk.parent_field).alias(key)).distinct()
                frame = frame.join(ids, col == F.col(key), "left")
                aggs.append(_row(chk, F.count_if(col.isNotNull() & F.col(key).isNull())))
            else:
                raise ValueError(f"unknown check {chk.check!r}")
        if aggs:
            parts.append(frame.agg(F.array(*aggs).alias("r")).select(F.inline("r")))
        for chk in (c for c in checks if c.model == model and c.check == UNIQUE):
            dup = unique_violations(models[model], chk.column)
            parts.append(dup.agg(F.array(_row(chk, F.count(F.lit(1)))).alias("r")).select(F.inline("r")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    rank = F.create_map(*[x for c, i in order.items() for x in (F.lit(f"{c.model}|{c.column}|{c.check}"), F.lit(i))])
    return (
        report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))
        .withColumn("__order", rank[F.concat_ws("|", "model", "column", "check")])
        .orderBy("__order")
        .drop("__order")
    )


def errors(report: DataFrame) -> list[dict]:
    """The error-severity tests that failed (the report has one row per test)."""
    return [r.asDict() for r in report.where(F.col("status") == F.lit(ERROR)).collect()]


class DataTestError(RuntimeError):
    """Raised when an error-severity data test fails."""


def assert_no_errors(report: DataFrame) -> None:
    """Fail the run when any error-severity test has failures."""
    failed = errors(report)
    if failed:
        names = ", ".join(f"{r['model']}.{r['column']} {r['check']} ({r['failures']})" for r in failed)
        raise DataTestError(f"data tests failed: {names}")
