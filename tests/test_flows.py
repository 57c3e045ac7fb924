"""Nested zone days, subtotals, zone importance, stored base summaries and the two-way layout."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tripkit import jobs
from tripkit.plans import bases, core, flows


@pytest.fixture(scope="module")
def con(sf0001):
    con = duck(sf0001)
    con.execute(f"CREATE TABLE fact AS {core.FACT_TRIPS_SQL}")
    con.execute(f"CREATE VIEW zone_days AS {flows.ZONE_DAYS_SQL}")
    return con


def test_nested_days_and_subtotals_match_reference_sql(spark, sf0001, con):
    days = jobs.zone_days_table(spark, sf0001)
    assert dict(spark.table("zone_days").dtypes)["hours"] == "array<struct<hour:int,trips:bigint,amount:decimal(38,9)>>"
    assert_same(days.drop("hours"), con, "SELECT * EXCLUDE (hours) FROM zone_days")
    assert_same(days.selectExpr("pickup_locationid", "day", "inline(hours)"), con, "SELECT pickup_locationid, day, UNNEST(hours, recursive := true) FROM zone_days")
    assert_same(jobs.revenue_subtotals(spark, sf0001), con, flows.REVENUE_SUBTOTALS_SQL)


def test_importance_solves_its_equations(spark):
    trips = [(1, 2)] * 3 + [(1, 1), (2, 3), (3, 1), (3, 2)]
    fact = spark.createDataFrame(trips, "pickup_locationid bigint, dropoff_locationid bigint")
    zones = spark.createDataFrame([(k, f"zone {k}", "Unknown" if k == 9 else "Queens") for k in (1, 2, 3, 4, 9)], "LocationID bigint, Zone string, Borough string")
    shares = np.array([[0.25, 0.75, 0, 0], [0, 0, 1, 0], [0.5, 0.5, 0, 0], [0.25] * 4])
    want = np.linalg.solve(np.eye(4) - 0.85 * shares.T, np.full(4, 0.15 / 4))
    got = {r.LocationID: r.importance for r in flows.zone_importance(fact, zones).collect()}
    assert [got[k] for k in (1, 2, 3, 4)] == pytest.approx(want, rel=1e-6) and len(got) == 4
    assert flows.zone_importance(fact, zones.limit(0)).count() == 0


def test_spans_are_answered_from_monthly_summaries(spark):
    trips = [(f"B{k % (40 * month)}", dt.datetime(2021, month, 1 + k % 28)) for month in (1, 2, 4) for k in range(1000)]
    fhv = spark.createDataFrame(trips, "dispatching_base_num string, pickup_datetime timestamp_ntz")
    bases.store_base_summaries(fhv.where("month(pickup_datetime) < 3"), "summaries_test")
    before = {r.month: r.file for r in spark.table("summaries_test").select("month", F.col("_metadata.file_path").alias("file")).collect()}
    bases.store_base_summaries(fhv.where("month(pickup_datetime) = 4"), "summaries_test")
    after = {r.month: r.file for r in spark.table("summaries_test").select("month", F.col("_metadata.file_path").alias("file")).collect()}
    assert before.keys() == {"2021-01", "2021-02"} and before.items() < after.items()
    got = {(r.from_month.month, r.to_month.month): r.active_bases for r in bases.active_bases(spark, "summaries_test", "2021-01-01", "2021-04-01").collect()}
    want = {(a, b): max([0, *(40 * m for m in (1, 2, 4) if a <= m <= b)]) for a in range(1, 5) for b in range(a, 5)}
    assert got == pytest.approx(want, rel=0.05)


def test_either_column_alone_skips_most_files(spark, sf001):
    laid_out = jobs.fhv_clustered_both_ways(spark, sf001)
    assert laid_out.drop("file").exceptAll(jobs.TripTables(spark, sf001).fhv()).count() == 0
    ends = laid_out.groupBy("file").agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("dropoff_datetime", "PULocationID") for f in (F.min, F.max))).collect()
    assert len(ends) >= 64
    day = dt.datetime(2020, 2, 11)
    read_for_day = [e for e in ends if e[1] and e[1] < day + dt.timedelta(days=1) and e[2] >= day]
    assert 0 < len(read_for_day) < len(ends) / 4
    for zone in (1, 50, 132, 200, 265):
        assert sum(e[3] is not None and e[3] <= zone <= e[4] for e in ends) < len(ends) / 4
