"""Report and question edge cases on hand-built rows."""

import datetime as dt

from tripkit.plans import questions, reports
from tripkit.sinks.tables import partitioned_table

HOURLY = "hour timestamp_ntz, zone bigint, amount decimal(38,9), number_records bigint"


def test_comparison_keeps_unpaired_and_null_zones(spark):
    h = dt.datetime(2020, 1, 1, 5)
    from decimal import Decimal

    g = spark.createDataFrame([(h, 1, Decimal(5), 1), (h, None, Decimal(1), 1)], HOURLY)
    y = spark.createDataFrame([(h, None, Decimal(2), 1)], HOURLY)
    rows = reports.hourly_service_comparison(g, y).collect()
    assert len(rows) == 3
    only_green = [r for r in rows if r["zone"] == 1][0]
    assert only_green["yellow_amount"] is None and only_green["yellow_number_records"] is None
    filled = [r for r in reports.hourly_service_comparison(g, y, fill_zero=True).collect() if r["zone"] == 1][0]
    assert filled["yellow_number_records"] == 0


def test_comparison_join_reuses_aggregate_partitioning(spark, sf001):
    from tripkit import jobs

    plan = jobs.hourly_comparison_frame(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_within_day_and_started_on_day_bounds(spark):
    rows = [(dt.datetime(2019, 1, 15, 23, 50), dt.datetime(2019, 1, 16, 0, 10)),
            (dt.datetime(2019, 1, 15, 8, 0), dt.datetime(2019, 1, 15, 8, 30))]
    df = spark.createDataFrame(rows, "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz")
    assert questions.trips_within_day(df, "2019-01-15").first()[0] == 1
    text = spark.createDataFrame([("2021-06-15 23:50:00",), ("2021-06-16 00:00:00",), ("2021-02-30 08:15:00",)], "pickup_datetime string")
    assert questions.trips_started_on_day(text, "2021-06-15").first()[0] == 1


def test_bases_in_period_bounds_and_partition_pruning(spark):
    rows = [("B1", dt.datetime(2019, 3, 31, 0, 0, 0)), ("B2", dt.datetime(2019, 3, 31, 0, 0, 1)),
            ("B1", dt.datetime(2019, 1, 1)), (None, dt.datetime(2019, 2, 1)), ("b1 ", None)]
    df = spark.createDataFrame(rows, "Affiliated_base_number string, dropoff_datetime timestamp_ntz")
    assert sorted([r[0] for r in questions.bases_in_period(df).collect()], key=str) == ["B1", None]
    from pyspark.sql import functions as F

    stored = partitioned_table(df.withColumn("dropoff_date", F.to_date("dropoff_datetime")), "bases_test", "dropoff_date")
    pruned = questions.bases_in_period(stored, day_column="dropoff_date")
    assert sorted([r[0] for r in pruned.collect()], key=str) == ["B1", None]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan


def test_distinct_bases_count_and_rows(spark):
    df = spark.createDataFrame([("B1",), ("B1",), (None,)], "Affiliated_base_number string")
    assert questions.count_distinct_bases(df).first()[0] == 1
    assert questions.select_distinct_bases(df).count() == 2


def test_top_tip_ties_go_to_smallest_name(spark):
    zones = spark.createDataFrame([(1, "Q", "Birch Gardens", "x"), (2, "Q", "Zeta", "x"), (3, "Q", "Alpha", "x")],
                                  "LocationID bigint, Borough string, Zone string, service_zone string")
    trips = spark.createDataFrame([(1, 2, 5.0), (1, 3, 5.0), (2, 3, 9.0), (1, 99, 50.0)],
                                  "PULocationID bigint, DOLocationID bigint, tip_amount double")
    r = questions.top_tip_dropoff_zone(trips, zones).first()
    assert (r["max_tip"], r["do_zone"]) == (5.0, "Alpha")


def test_hourly_filter_reaches_scan(spark, sf001):
    from tripkit import jobs

    plan = jobs.green_hourly_key_value(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_approx_counts_within_five_percent(spark, sf001):
    from tripkit import jobs
    from tripkit.sources.tables import TripTables
    from pyspark.sql import functions as F

    fhv = TripTables(spark, sf001).fhv()
    exact = questions.count_distinct_bases(fhv).first()[0]
    approx = jobs.fhv_approx_distinct_bases(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    from tripkit.functions.columns import month_start

    exact_m = {r[0]: r[1] for r in fhv.groupBy(month_start("pickup_datetime")).agg(F.count_distinct("dispatching_base_num")).collect()}
    for r in jobs.fhv_approx_active_bases_by_month(spark, sf001).collect():
        assert abs(r["active_bases"] - exact_m[r["pickup_month"]]) <= 0.05 * exact_m[r["pickup_month"]]
