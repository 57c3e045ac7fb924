"""Models, reports and questions compared with reference SQL run by DuckDB."""

import pytest

from tests.oracle import assert_same, duck
from tripkit import jobs
from tripkit.plans import core, questions, reports, staging

CASES = [
    ("stage_green", jobs.stage_green_view, staging.STAGE_GREEN_SQL),
    ("stage_yellow", jobs.stage_yellow_view, staging.STAGE_YELLOW_SQL),
    ("stage_fhv", jobs.stage_fhv_view, staging.STAGE_FHV_SQL),
    ("dim_zones", jobs.dim_zones_table, core.DIM_ZONES_SQL),
    ("fact_trips", jobs.fact_trips_table, core.FACT_TRIPS_SQL),
    ("fact_fhv_trips", jobs.fact_fhv_trips_table, core.FACT_FHV_TRIPS_SQL),
    ("monthly_zone_revenue", jobs.monthly_zone_revenue_table, core.MONTHLY_ZONE_REVENUE_SQL),
    ("monthly_location_revenue", jobs.monthly_location_revenue_report, reports.MONTHLY_LOCATION_REVENUE_SQL),
    ("hourly_zone_revenue", jobs.green_hourly_zone_revenue_report, reports.HOURLY_ZONE_REVENUE_SQL),
    ("yellow_hourly_zone_revenue", jobs.yellow_hourly_zone_revenue_report, reports.YELLOW_HOURLY_ZONE_REVENUE_SQL),
    ("hourly_service_comparison", jobs.hourly_service_comparison_report, reports.HOURLY_SERVICE_COMPARISON_SQL),
    ("hourly_revenue_with_zones", jobs.hourly_revenue_with_zones_report, reports.HOURLY_REVENUE_WITH_ZONES_SQL),
    ("zone_traffic", jobs.zone_traffic_report, reports.ZONE_TRAFFIC_SQL),
    ("reduce_by_key", jobs.green_hourly_key_value, reports.REDUCE_BY_KEY_SQL),
    ("union_common_columns", jobs.green_yellow, reports.UNION_COMMON_COLUMNS_SQL),
    ("trips_per_service", jobs.trips_per_service, reports.TRIPS_PER_SERVICE_SQL),
    ("left_join_zones", jobs.green_with_pickup_zone, reports.LEFT_JOIN_ZONES_SQL),
    ("payment_description", jobs.yellow_payment_types, reports.PAYMENT_DESCRIPTION_SQL),
    ("sql_over_view", jobs.green_trips_per_location_sql, reports.SQL_OVER_VIEW_SQL),
    ("trips_within_day", jobs.green_trips_within_day, questions.TRIPS_WITHIN_DAY_SQL),
    ("longest_distance_day", jobs.green_longest_distance_day, questions.LONGEST_DISTANCE_DAY_SQL),
    ("trips_by_passenger_count", jobs.green_trips_by_passenger_count, questions.TRIPS_BY_PASSENGER_COUNT_SQL),
    ("top_tip_dropoff_zone", jobs.green_top_tip_dropoff_zone, questions.TOP_TIP_DROPOFF_ZONE_SQL),
    ("trips_missing_locations", jobs.fhv_trips_missing_locations, questions.TRIPS_MISSING_LOCATIONS_SQL),
    ("bases_in_period", jobs.fhv_bases_in_period, questions.BASES_IN_PERIOD_SQL),
    ("trips_started_on_day", jobs.fhvhv_trips_started_on_day, questions.TRIPS_STARTED_ON_DAY_SQL),
    ("longest_trip_hours", jobs.fhvhv_longest_trip_hours, questions.LONGEST_TRIP_HOURS_SQL),
    ("count_distinct_bases", jobs.fhv_count_distinct_bases, questions.COUNT_DISTINCT_BASES_SQL),
    ("select_distinct_bases", jobs.fhv_select_distinct_bases, questions.SELECT_DISTINCT_BASES_SQL),
    ("duration_hours", jobs.fhv_trip_durations, questions.DURATION_HOURS_SQL),
    ("dedup_vendor_pickup", jobs.dedup_yellow, jobs.DEDUP_YELLOW_SQL),
    ("surrogate_key", jobs.yellow_trip_keys, jobs.YELLOW_TRIP_KEYS_SQL),
    ("drop_zero_passengers", jobs.green_without_zero_passengers, jobs.WITHOUT_ZERO_PASSENGERS_SQL),
    ("fill_missing_passengers", jobs.green_with_filled_passengers, jobs.FILLED_PASSENGERS_SQL),
    ("cleaning_audit", jobs.green_cleaning_audit, jobs.CLEANING_AUDIT_SQL),
    ("check_unique", jobs.green_duplicate_trip_keys, jobs.DUPLICATE_TRIP_KEYS_SQL),
    ("check_relationships", jobs.green_missing_zone_ids, jobs.MISSING_ZONE_IDS_SQL),
    ("check_accepted_values", jobs.staged_unknown_payment_types, jobs.UNKNOWN_PAYMENT_TYPES_SQL),
    ("check_not_null", jobs.mart_null_totals, jobs.MART_NULL_TOTALS_SQL),
    ("base_id", jobs.fhv_base_ids, jobs.BASE_IDS_SQL),
    ("scalar_udf", jobs.fhvhv_base_ids_by_udf, jobs.BASE_IDS_BY_UDF_SQL),
    ("batch_predict_duration", jobs.green_predicted_durations, jobs.PREDICTED_DURATIONS_SQL),
    ("table_partition_schemes", jobs.green_by_pickup_month, jobs.GREEN_BY_PICKUP_MONTH_SQL),
    ("table_clustered", jobs.fhv_clustered_table, jobs.FHV_SQL),
    ("jdbc_load", lambda spark, tables: jobs.zones_to_database(spark, tables, "jdbc:derby:memory:zones_test;create=true"), jobs.ZONES_SQL),
    ("lake_write_gzip", jobs.green_month_to_lake, jobs.GREEN_MONTH_SQL),
    ("coalesce_write", jobs.location_revenue_few_files, reports.MONTHLY_LOCATION_REVENUE_SQL),
    ("export_parquet_to_csv", jobs.fhvhv_to_csv, jobs.FHVHV_CSV_SQL),
    ("conform_schema", jobs.fhvhv_conformed, jobs.FHVHV_CONFORMED_SQL),
    ("fhvhv_rejected_rows", jobs.fhvhv_rejected, jobs.FHVHV_REJECTED_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, con, name, job, sql):
    assert_same(job(spark, sf001), con, sql)


def test_busiest_zones_order(spark, sf001, con):
    assert_same(jobs.busiest_zones(spark, sf001), con, reports.BUSIEST_ZONES_SQL, ordered=True)


def test_hourly_report_is_ordered(spark, sf001, con):
    assert_same(jobs.green_hourly_zone_revenue_report(spark, sf001), con, reports.HOURLY_ZONE_REVENUE_SQL, ordered=True)
