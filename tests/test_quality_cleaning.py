"""Data tests with planted defects, and the passenger-count cleaning steps."""

import pytest
from tripkit.operators.quality import (
    DataTestError,
    assert_no_errors,
    accepted_values_violations,
    relationship_violations,
    unique_violations,
)
from tripkit.plans.checks import PROJECT_CHECKS, project_suite

STAGED = "tripid string, pickup_locationid bigint, dropoff_locationid bigint, payment_type bigint"
MART = "revenue_zone string, revenue_month timestamp_ntz, service_type string, revenue_monthly_total_amount decimal(38,9)"
ZONES = "LocationID bigint, Borough string, Zone string, service_zone string"


def test_accepted_values_reports_only_outside_codes(spark):
    df = spark.createDataFrame([(1,), (6,), (9,), (None,), (9,)], "payment_type bigint")
    assert [tuple(r) for r in accepted_values_violations(df, "payment_type", range(1, 7)).collect()] == [(9, 2)]


def test_relationships_report_only_missing_ids(spark):
    staged = spark.createDataFrame([(264,), (266,), (None,), (1,)], "id bigint")
    zones = spark.createDataFrame([(1, "Queens", "A", "x"), (264, "Unknown", "NV", "N/A")], ZONES)
    assert [tuple(r) for r in relationship_violations(staged, "id", zones, "LocationID").collect()] == [(266, 1)]


def test_unique_lists_repeated_non_null_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "tripid string")
    assert [tuple(r) for r in unique_violations(df, "tripid").collect()] == [("a", 2)]


def test_suite_statuses_and_error(spark):
    zones = spark.createDataFrame([(1, "Queens", "A", "x")], ZONES)
    green = spark.createDataFrame([("k", 1, 26, 9), ("k", 1, 1, 1)], STAGED)
    yellow = spark.createDataFrame([("y", 1, 1, 1)], STAGED)
    mart = spark.createDataFrame([("A", None, "Green", None)], MART)
    report = project_suite(green, yellow, mart, zones)
    rows = {(r["model"], r["column"], r["check"]): (r["failures"], r["status"]) for r in report.collect()}
    assert len(rows) == len(PROJECT_CHECKS) == 11
    assert rows[("stage_green", "tripid", "unique")] == (1, "warn")
    assert rows[("stage_green", "dropoff_locationid", "relationships")] == (1, "error")
    assert rows[("stage_green", "payment_type", "accepted_values")] == (1, "warn")
    assert rows[("stage_yellow", "tripid", "unique")] == (0, "pass")
    assert rows[("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null")] == (1, "error")
    with pytest.raises(DataTestError):
        assert_no_errors(report)
