"""The project's data tests on staged trips and the revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.operators.quality import (
    ACCEPTED,
    ERROR,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    WARN,
    Check,
    accepted_values_violations,
    errors,
    relationship_violations,
    run_checks,
    unique_violations,
)
from tripkit.sinks.tables import replace_table

PAYMENT_CODES = (1, 2, 3, 4, 5, 6)


def _staged_checks(model: str, dropoff_severity: str) -> list[Check]:
    return [
        Check(model, "tripid", UNIQUE, WARN),
        Check(model, "tripid", NOT_NULL, WARN),
        Check(model, "pickup_locationid", RELATIONSHIPS, WARN, parent="zone_lookup", parent_field="LocationID"),
        Check(model, "dropoff_locationid", RELATIONSHIPS, dropoff_severity, parent="zone_lookup", parent_field="LocationID"),
        Check(model, "payment_type", ACCEPTED, WARN, values=PAYMENT_CODES),
    ]


# The eleven declared tests, in report order.
PROJECT_CHECKS = [
    *_staged_checks("stage_green", ERROR),
    *_staged_checks("stage_yellow", WARN),
    Check("monthly_zone_revenue", "revenue_monthly_total_amount", NOT_NULL, ERROR),
]


def project_suite(stage_green: DataFrame, stage_yellow: DataFrame, mart: DataFrame, zones: DataFrame) -> DataFrame:
    """Run the eleven tests; the report is returned even when a test errors."""
    models = {"stage_green": stage_green, "stage_yellow": stage_yellow, "monthly_zone_revenue": mart}
    return run_checks(models, PROJECT_CHECKS, {"zone_lookup": zones})


def stored_suite(stage_green: DataFrame, stage_yellow: DataFrame, mart: DataFrame, zones: DataFrame) -> tuple[DataFrame, str]:
    """Run the tests and keep the report as table ``data_test_results`` and the overall
    result, 'failed' when an error-severity test has failures, as ``data_test_status``."""
    report = replace_table(project_suite(stage_green, stage_yellow, mart, zones), "data_test_results")
    failed = len(errors(report))
    status = "failed" if failed else "success"
    replace_table(report.sparkSession.createDataFrame([(status, failed)], "status string, failed_tests int"), "data_test_status")
    return report, status


def duplicate_trip_keys(staged: DataFrame) -> DataFrame:
    """Trip keys occurring more than once."""
    return unique_violations(staged, "tripid")


def missing_zone_ids(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff ids absent from the zone lookup, with the rows carrying each."""
    parts = []
    for col in ("pickup_locationid", "dropoff_locationid"):
        v = relationship_violations(staged, col, zones, "LocationID")
        parts.append(v.select(F.lit(col).alias("column"), F.col(col).alias("locationid"), "rows"))
    return parts[0].unionByName(parts[1])


def unknown_payment_types(models: dict[str, DataFrame]) -> DataFrame:
    """Payment codes outside 1 to 6 per model, with the rows carrying each."""
    out = None
    for name, df in models.items():
        v = accepted_values_violations(df, "payment_type", PAYMENT_CODES).select(
            F.lit(name).alias("model"), "payment_type", "rows")
        out = v if out is None else out.unionByName(v)
    return out


def null_mart_totals(mart: DataFrame) -> DataFrame:
    """Mart groups whose total amount is NULL."""
    return mart.where(F.col("revenue_monthly_total_amount").isNull()).select("revenue_zone", "revenue_month", "service_type")
