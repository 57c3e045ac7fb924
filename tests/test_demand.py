"""Demand reports, file reconciliation and the incremental mart, against reference SQL and hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tripkit import jobs
from tripkit.plans import core, demand, reports, staging
from tripkit.plans.reconcile import reconcile_files
from tripkit.plans.revenue_refresh import RevenueMart
from tripkit.sources.tables import TripTables


@pytest.fixture(scope="module")
def con(sf001):
    con = duck(sf001)
    con.execute(f"CREATE VIEW trips AS SELECT 'Green' AS service_type, * EXCLUDE (ratecodeid) FROM ({staging.STAGE_GREEN_SQL}) "
                f"UNION ALL SELECT 'Yellow', * EXCLUDE (ratecodeid) FROM ({staging.STAGE_YELLOW_SQL})")
    con.execute(f"CREATE VIEW fact AS {core.FACT_TRIPS_SQL}")
    return con


def test_reports_match_reference_sql(spark, sf001, con):
    assert_same(jobs.hourly_revenue_by_zone_name_report(spark, sf001), con, reports.HOURLY_REVENUE_BY_ZONE_NAME_SQL)
    assert_same(jobs.monthly_service_share(spark, sf001), con, demand.MONTHLY_SERVICE_SHARE_SQL)
    assert_same(jobs.zone_pair_travel(spark, sf001), con, demand.ZONE_PAIR_TRAVEL_SQL)


def test_peaks_match_reference_sql(spark, sf0001):
    con = duck(sf0001)
    con.execute(f"CREATE VIEW trips AS SELECT 'Green' AS service_type, pickup_datetime, dropoff_datetime FROM ({staging.STAGE_GREEN_SQL}) "
                f"UNION ALL SELECT 'Yellow', pickup_datetime, dropoff_datetime FROM ({staging.STAGE_YELLOW_SQL})")
    assert_same(jobs.peak_trips_in_progress(spark, sf0001), con, demand.PEAK_TRIPS_SQL)


def test_peaks_on_days_without_events(spark):
    at = lambda day, hour=0: dt.datetime(2021, 1, day, hour)
    trips = [(at(1, 5), at(4, 3)), (at(1, 6), at(1, 7)), (at(1, 7), at(1, 8)), (at(6, 1), at(6, 1)), (at(7, 2), at(8))]
    staged = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {(r.service_type, r.day.day): (r.peak_trips, r.peak_at) for r in demand.peak_trips_in_progress(staged, staged.limit(0)).collect()}
    assert found == {("Green", 1): (2, at(1, 6)), ("Green", 2): (1, at(2)), ("Green", 3): (1, at(3)), ("Green", 4): (1, at(4)), ("Green", 7): (1, at(7, 2))}


def test_forecast_beats_the_week_before_and_ignores_later_trips(spark, sf001):
    forecast = jobs.december_zone_demand(spark, sf001)
    errors = spark.table("zone_demand_errors").first()
    assert forecast.count() == 265 * 744 and forecast.where("forecast_pickups is null or forecast_pickups < 0").count() == 0
    assert errors.rmse <= 0.75 * errors.naive_rmse and 0.5 <= errors.forecast_total / errors.actual_total <= 2
    t = TripTables(spark, sf001)
    pickups = t.yellow().select(F.col("PULocationID").alias("LocationID"), F.col("tpep_pickup_datetime").alias("at"))
    models = [demand.train_zone_demand(p, t.zones(), "2021-12-01") for p in (pickups, pickups.where("at < '2021-12-01'"))]
    assert models[0].exceptAll(models[1]).count() == 0


def test_missing_and_unexpected_files(spark):
    rows = [("a", "2021-01-05 10:00:00", "fhvhv_tripdata_2021-01.csv.gz")] * 2 + [
        ("b", "2021-02-30 10:00:00", "fhvhv_tripdata_2021-01.csv.gz"), ("c", " 2021-03-01 00:00:00", "fhvhv_tripdata_2021-01.csv.gz"), ("d", None, "extra.csv")]
    trips = spark.createDataFrame(rows, "base string, pickup string, source_file string")
    found = {r.source_file: tuple(r)[2:] for r in reconcile_files(trips, "fhvhv", "pickup", (2021,)).collect()}
    assert len(found) == 13
    assert found["fhvhv_tripdata_2021-01.csv.gz"] == ("loaded", 4, 1, 1, 1)
    assert found["extra.csv"] == ("unexpected", 1, 0, 1, None) and found["fhvhv_tripdata_2021-02.csv.gz"] == ("missing", 0, 0, 0, 0)


def test_monthly_files_report_keeps_its_status(spark, sf0001):
    report = jobs.monthly_files_report(spark, sf0001)
    missing = report.where("status = 'missing'").count()
    status = spark.table("monthly_files_status").first()
    assert (status.status, status.missing_files) == ("failed" if missing else "success", missing)
    assert report.agg(F.sum("rows")).first()[0] == sum(TripTables(spark, sf0001).trips(s).count() for s in ("green", "yellow", "fhv", "fhvhv"))


def test_arrivals_change_only_what_they_touch(spark, sf0001):
    t = TripTables(spark, sf0001)
    late = F.col("source_file").contains("2021-12")
    mart = RevenueMart(spark, "arrivals_test", t.zones())
    mart.arrive(t.green().where(~late), t.yellow().where(~late), "initial")
    after = mart.arrive(t.green().where(late), t.yellow().where(late), "december").collect()
    again = mart.arrive(t.green().where(late), t.yellow().where(late), "once more")
    assert sorted(map(str, again.collect())) == sorted(map(str, after))
    whole = jobs.monthly_zone_revenue_frame(spark, sf0001)
    assert again.select(whole.columns).exceptAll(whole).count() == 0 == whole.exceptAll(again.select(whole.columns)).count()
    assert {r.last_changed for r in after} == {"initial", "december"}


def test_a_first_load_writes_few_files_for_each_month(spark, sf0001):
    t = TripTables(spark, sf0001)
    mart = RevenueMart(spark, "few_files_test", t.zones())
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # as with more rows, each shuffle partition is a task
    try:
        mart.arrive(t.green(), t.yellow(), "initial")
    finally:
        spark.conf.unset(key)
    files = {table: spark.table(table).select("pickup_month", F.input_file_name()).distinct().groupBy("pickup_month").count().agg(F.max("count")).first()[0]
             for table in (*mart.kept.values(), mart.facts)}
    assert files == {mart.kept["green"]: 1, mart.kept["yellow"]: 1, mart.facts: 2}


def test_a_late_row_without_pickup_time_does_not_replace_a_better_one(spark, sf0001):
    t = TripTables(spark, sf0001)
    green = t.green().where("VendorID is not null").limit(1)
    odd = lambda minutes, total: green.withColumns({
        "lpep_pickup_datetime": F.lit(None).cast("timestamp_ntz"), "lpep_dropoff_datetime": F.lit(f"2021-05-01 10:{minutes}:00").cast("timestamp_ntz"),
        "PULocationID": F.lit(7).cast("bigint"), "DOLocationID": F.lit(7).cast("bigint"), "total_amount": F.lit(total)})
    mart = RevenueMart(spark, "no_pickup_test", t.zones())
    mart.arrive(odd(10, 10.0), t.yellow().limit(0), "first")
    found = mart.arrive(odd(30, 99.0), t.yellow().limit(0), "second").collect()
    assert [(float(r.revenue_monthly_total_amount), r.last_changed) for r in found] == [(10.0, "first")]
