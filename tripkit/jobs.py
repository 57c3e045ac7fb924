"""Runnable jobs over a folder of trip tables.

Each job takes a session and the folder holding the tables
(``green_trips.parquet``, ``yellow_trips.parquet``, ``fhv_trips.parquet``,
``fhvhv_trips.parquet``, ``zone_lookup.parquet``) and returns a DataFrame.
Jobs whose result is meant to be kept write it first (as a catalog table, a
view or a Parquet report under the session's shared root) and return what
was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators import cleaning, layout
from tripkit.operators.conform import split_flagged, split_rejects, with_reject_reason
from tripkit.operators.dedup import dedup_on_pickup
from tripkit.operators.unions import tag
from tripkit.plans import bases, checks, core, demand, dispatch, flows, profile, questions, reconcile, reports, staging
from tripkit.schemas import FHVHV
from tripkit.session import run_folder
from tripkit.sinks import files as file_sinks
from tripkit.sinks import tables as table_sinks
from tripkit.sources import catalog
from tripkit.sources.tables import TRIP_TABLES, TripTables
from tripkit.functions.columns import base_id, trip_key

# Columns of the typed high-volume for-hire trips, checked in this order.
FHVHV_CHECK_ORDER = ["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "SR_Flag"]


def _report(df: DataFrame, name: str, order_by: list | None = None) -> DataFrame:
    """Write a report as Parquet under the shared root and return it read back."""
    spark = df.sparkSession
    path = run_folder(spark, f"reports/{name}")
    file_sinks.write_parquet(df, path)
    out = spark.read.parquet(path)
    return out.orderBy(*order_by) if order_by else out


# ---- staging and core models -------------------------------------------------

def stage_green_view(spark: SparkSession, root: str) -> DataFrame:
    """Staged green trips, kept as the view ``stg_green_tripdata``."""
    t = TripTables(spark, root)
    return catalog.replace_view(spark, "stg_green_tripdata", staging.stage_green(t.green()))


def stage_yellow_view(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips, kept as the view ``stg_yellow_tripdata``."""
    t = TripTables(spark, root)
    return catalog.replace_view(spark, "stg_yellow_tripdata", staging.stage_yellow(t.yellow()))


def stage_fhv_view(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips unchanged, kept as the stored view ``stg_fhv_tripdata``."""
    return fhv_staging_view(spark, root)


def trial_staged_green(spark: SparkSession, root: str, enabled: bool = True) -> DataFrame:
    """Trial build of staged green trips: at most 100 rows."""
    t = TripTables(spark, root)
    return staging.trial_limit(staging.stage_green(t.green()), enabled)


def dim_zones_table(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension, written as table ``dim_zones``."""
    t = TripTables(spark, root)
    return table_sinks.replace_table(core.dim_zones(t.zones()), "dim_zones")


def fact_trips_frame(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return core.fact_trips(staging.stage_green(t.green()), staging.stage_yellow(t.yellow()), t.zones())


def fact_trips_table(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow trip facts with zone names, written as table ``fact_trips``."""
    return table_sinks.replace_table(fact_trips_frame(spark, root), "fact_trips")


def fact_fhv_trips_table(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips from known pickup zones, written as table ``fact_fhv_trips``."""
    t = TripTables(spark, root)
    return table_sinks.replace_table(core.fact_fhv_trips(t.fhv(), t.zones()), "fact_fhv_trips")


def monthly_zone_revenue_table(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue mart, written as table ``dm_monthly_zone_revenue``.

    The mart's not-null test on total amount runs on the written table and
    fails the job at error severity.
    """
    from pyspark.sql.observation import Observation

    from tripkit.operators.quality import DataTestError

    obs = Observation("mart_null_totals")
    mart = core.monthly_zone_revenue(fact_trips_frame(spark, root)).observe(
        obs, F.count_if(F.col("revenue_monthly_total_amount").isNull()).alias("nulls"))
    stored = table_sinks.replace_table(mart, "dm_monthly_zone_revenue")
    if obs.get["nulls"]:
        raise DataTestError("monthly_zone_revenue.revenue_monthly_total_amount has NULL values")
    return stored


def monthly_zone_revenue_frame(spark: SparkSession, root: str) -> DataFrame:
    """The monthly revenue mart as a lazy plan (no table written)."""
    return core.monthly_zone_revenue(fact_trips_frame(spark, root))


def dedup_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Raw yellow trips, one whole row per (vendor, pickup time)."""
    t = TripTables(spark, root)
    return dedup_on_pickup(t.yellow(), "tpep_pickup_datetime", "tpep_dropoff_datetime")


def yellow_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """The trip key of every raw yellow trip."""
    t = TripTables(spark, root)
    return t.yellow().select("VendorID", "tpep_dropoff_datetime", trip_key("VendorID", "tpep_dropoff_datetime").alias("tripid"))


def yellow_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw yellow trips per payment code, with its description."""
    return reports.payment_type_counts(TripTables(spark, root).yellow())


# ---- reports -----------------------------------------------------------------

def green_yellow(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return reports.green_yellow_union(t.green(), t.yellow())


def monthly_location_revenue_frame(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_location_revenue(green_yellow(spark, root))


def monthly_location_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup location id over raw green and yellow trips, written as Parquet."""
    return _report(monthly_location_revenue_frame(spark, root), "monthly_location_revenue")


def _hourly(spark: SparkSession, root: str, service: str) -> DataFrame:
    t = TripTables(spark, root)
    pickup = "lpep_pickup_datetime" if service == "green" else "tpep_pickup_datetime"
    return reports.hourly_zone_revenue(t.trips(service), pickup)


def green_hourly_zone_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly green revenue per pickup location since 2020, written as Parquet, ordered."""
    return _report(_hourly(spark, root, "green"), "hourly_zone_revenue_green", ["hour", "zone"])


def yellow_hourly_zone_revenue_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly yellow revenue per pickup location since 2020, written as Parquet, ordered."""
    return _report(_hourly(spark, root, "yellow"), "hourly_zone_revenue_yellow", ["hour", "zone"])


def hourly_comparison_frame(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_service_comparison(_hourly(spark, root, "green"), _hourly(spark, root, "yellow"))


def hourly_service_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Green and yellow hourly revenue side by side, written as Parquet."""
    return _report(hourly_comparison_frame(spark, root), "hourly_service_comparison")


def hourly_revenue_with_zones_report(spark: SparkSession, root: str) -> DataFrame:
    """The hourly comparison with zone attributes, written as Parquet."""
    t = TripTables(spark, root)
    return _report(reports.hourly_revenue_with_zones(hourly_comparison_frame(spark, root), t.zones()), "hourly_revenue_with_zones")


def hourly_revenue_by_zone_name_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly green and yellow revenue side by side per zone name, written as Parquet."""
    zones = TripTables(spark, root).zones()
    return _report(reports.hourly_revenue_by_zone_name(_hourly(spark, root, "green"), _hourly(spark, root, "yellow"), zones), "hourly_revenue_by_zone_name")


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """The largest number of taxi trips under way at once, per service and day."""
    t = TripTables(spark, root)
    return demand.peak_trips_in_progress(staging.stage_green(t.green()), staging.stage_yellow(t.yellow()))


def monthly_service_share(spark: SparkSession, root: str) -> DataFrame:
    """How each zone's pickups split between taxis and for-hire services, month by month."""
    t = TripTables(spark, root)
    services = {name: t.trips(name) for name in ("yellow", "green", "fhv", "fhvhv")}
    for name in ("yellow", "green"):
        services[name] = reports.with_common_times(services[name], name)
    return demand.monthly_service_share(services, t.zones())


def zone_pair_travel(spark: SparkSession, root: str) -> DataFrame:
    """Typical duration and price of a taxi trip between each pair of zones."""
    return demand.zone_pair_travel(fact_trips_frame(spark, root))


def _stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The trip facts, computed once for plans that read them several times."""
    return file_sinks.snapshot(fact_trips_frame(spark, root), "fact_trips")


def next_pickup_after_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """How soon the next trip starts where each taxi trip ended."""
    return dispatch.next_pickup_after_dropoff(_stored_fact(spark, root))


def poolable_trips(spark: SparkSession, root: str) -> DataFrame:
    """Taxi trips that could have shared a vehicle, each with its best partner."""
    return dispatch.poolable_trips(_stored_fact(spark, root))


def base_activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """When each for-hire dispatching base operated without a longer pause."""
    return dispatch.base_activity_sessions(TripTables(spark, root).fhv())


def zone_days_table(spark: SparkSession, root: str) -> DataFrame:
    """Taxi trips per zone and day with the day's hours nested inside, written as table ``zone_days``."""
    return flows.with_day_totals(table_sinks.replace_table(flows.zone_days(fact_trips_frame(spark, root)), "zone_days"))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Taxi revenue by borough, zone, month and payment type with every subtotal."""
    return flows.revenue_subtotals(fact_trips_frame(spark, root))


def zone_importance(spark: SparkSession, root: str) -> DataFrame:
    """How often a taxi that drifts from fare to fare is found in each zone."""
    return flows.zone_importance(fact_trips_frame(spark, root), TripTables(spark, root).zones())


def active_bases_any_period(spark: SparkSession, root: str, first: str = "2019-01-01", last: str = "2021-12-01") -> DataFrame:
    """Estimated number of active for-hire bases in every span of months; table ``base_summaries`` keeps one summary per month."""
    spark.sql("DROP TABLE IF EXISTS base_summaries")
    bases.store_base_summaries(TripTables(spark, root).fhv(), "base_summaries")
    return bases.active_bases(spark, "base_summaries", first, last)


def fhv_clustered_both_ways(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips laid out by dropoff time and pickup zone at once, with the file that holds each row."""
    fhv = TripTables(spark, root).fhv()
    stored = table_sinks.curve_clustered_table(fhv, "fhv_trips_both_ways", ["dropoff_datetime", "PULocationID"])
    return stored.select(*fhv.columns, F.regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)$", 1).alias("file"))


def december_zone_demand(spark: SparkSession, root: str, start: str = "2021-12-01", end: str = "2022-01-01") -> DataFrame:
    """Hourly taxi pickups forecast for every zone from trips before `start`.

    Tables ``zone_demand_model`` and ``zone_demand_errors`` keep the model and its errors.
    """
    t = TripTables(spark, root)
    pickups = t.green().select(F.col("PULocationID").alias("LocationID"), F.col("lpep_pickup_datetime").alias("at")).union(
        t.yellow().select("PULocationID", "tpep_pickup_datetime"))
    model = table_sinks.replace_table(demand.train_zone_demand(pickups, t.zones(), start), "zone_demand_model")
    forecast = file_sinks.snapshot(demand.forecast_zone_demand(model, pickups, t.zones(), start, end), "zone_demand")
    table_sinks.replace_table(demand.forecast_errors(forecast), "zone_demand_errors")
    return forecast.drop("naive_pickups")


def monthly_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows of all services against the monthly files of 2019 to 2021.

    The report is returned even when files are missing; table
    ``monthly_files_status`` then says 'failed'.
    """
    t = TripTables(spark, root)
    pickups = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime", "fhvhv": "pickup_datetime"}
    report = None
    for service, pickup in pickups.items():
        files = reconcile.reconcile_files(t.trips(service), service, pickup, (2019, 2020, 2021))
        report = files if report is None else report.unionByName(files)
    report = file_sinks.snapshot(report, "monthly_files")
    missing = F.count_if(F.col("status") == "missing")
    table_sinks.replace_table(report.agg(F.when(missing > 0, "failed").otherwise("success").alias("status"), missing.alias("missing_files")), "monthly_files_status")
    return report


def zone_traffic_frame(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return reports.zone_traffic(t.fhvhv(), t.zones())


def zone_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """High-volume for-hire pickups per zone name, written as Parquet."""
    return _report(zone_traffic_frame(spark, root), "zone_traffic")


def busiest_zones(spark: SparkSession, root: str) -> DataFrame:
    """The 20 zone names with most high-volume for-hire pickups."""
    return reports.busiest_zones(zone_traffic_frame(spark, root))


def green_hourly_key_value(spark: SparkSession, root: str) -> DataFrame:
    """Hourly green revenue and count per pickup location, as key-value reduction output."""
    t = TripTables(spark, root)
    return reports.hourly_zone_revenue(t.green(), "lpep_pickup_datetime", amount="revenue", count="count")


def green_with_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Green trips with pickup borough and zone names; trips with unknown ids are kept."""
    t = TripTables(spark, root)
    return reports.with_pickup_zone(t.green(), t.zones())


def trips_per_service(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips per service over the green and yellow union."""
    return reports.trips_per_service(green_yellow(spark, root))


def green_trips_per_location_sql(spark: SparkSession, root: str) -> DataFrame:
    """Green trips registered as view ``green`` and counted per pickup location in SQL."""
    TripTables(spark, root).green().createOrReplaceTempView("green")
    return reports.trips_per_location_sql(spark, "green")


# ---- questions ---------------------------------------------------------------

def green_trips_within_day(spark: SparkSession, root: str) -> DataFrame:
    return questions.trips_within_day(TripTables(spark, root).green(), "2019-01-15")


def green_longest_distance_day(spark: SparkSession, root: str) -> DataFrame:
    return questions.longest_distance_day(TripTables(spark, root).green())


def green_trips_by_passenger_count(spark: SparkSession, root: str) -> DataFrame:
    return questions.trips_by_passenger_count(TripTables(spark, root).green(), "2019-01-01", (2, 3))


def green_top_tip_dropoff_zone(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return questions.top_tip_dropoff_zone(t.green(), t.zones(), "Birch Gardens")


def fhv_trips_missing_locations(spark: SparkSession, root: str) -> DataFrame:
    return questions.trips_missing_locations(TripTables(spark, root).fhv())


def fhv_bases_in_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct affiliated bases by dropoff period, from the plain table and from a
    copy partitioned by dropoff date; the two answers must agree.

    The copy is laid out once and used again until the source files change.
    """
    fhv = TripTables(spark, root).fhv()
    plain = questions.bases_in_period(fhv)
    files = fhv.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    version = files.agg(F.bit_xor(F.xxhash64(*files.columns)).alias("v")).first()["v"] or 0
    name = f"fhv_trips_by_dropoff_{version & 0xFFFFFFFFFFFF:012x}"
    if not spark.catalog.tableExists(name):
        keyed = fhv.withColumn("dropoff_date", F.to_date("dropoff_datetime"))
        table_sinks.clustered_table(keyed, name, "dropoff_date", ["Affiliated_base_number"], tie_break=["pickup_datetime"])
    pruned = questions.bases_in_period(spark.table(name), day_column="dropoff_date")
    if plain.exceptAll(pruned).limit(1).count() or pruned.exceptAll(plain).limit(1).count():
        raise AssertionError("plain and partitioned layouts disagree")
    return plain


def fhvhv_trips_started_on_day(spark: SparkSession, root: str) -> DataFrame:
    return questions.trips_started_on_day(TripTables(spark, root).fhvhv(), "2021-06-15")


def fhvhv_longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    return questions.longest_trip_hours(TripTables(spark, root).fhvhv())


def fhv_count_distinct_bases(spark: SparkSession, root: str) -> DataFrame:
    """Distinct affiliated bases counted on an external table over the source files
    and on a managed copy; the two counts must agree."""
    t = TripTables(spark, root)
    external = catalog.external_table(spark, "fhv_trips_external", t.path("fhv_trips"), fmt="parquet")
    managed = table_sinks.managed_table(external, "fhv_trips")
    a = questions.count_distinct_bases(external)
    b = questions.count_distinct_bases(managed)
    if a.collect() != b.collect():
        raise AssertionError("external and managed tables disagree")
    return b


def fhv_select_distinct_bases(spark: SparkSession, root: str) -> DataFrame:
    return questions.select_distinct_bases(TripTables(spark, root).fhv())


def fhv_approx_distinct_bases(spark: SparkSession, root: str) -> DataFrame:
    return questions.approx_distinct_bases(TripTables(spark, root).fhv())


def fhv_approx_active_bases_by_month(spark: SparkSession, root: str) -> DataFrame:
    return questions.approx_active_bases_by_month(TripTables(spark, root).fhv())


def fhv_trip_durations(spark: SparkSession, root: str) -> DataFrame:
    return questions.trip_durations(TripTables(spark, root).fhv())


def fhv_base_ids(spark: SparkSession, root: str) -> DataFrame:
    """The short identifier of each distinct dispatching base."""
    bases = TripTables(spark, root).fhv().select("dispatching_base_num").distinct()
    return bases.select("dispatching_base_num", base_id("dispatching_base_num").alias("base_id"))


# ---- data tests and cleaning -------------------------------------------------

def green_duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_trip_keys(staging.stage_green(TripTables(spark, root).green()))


def mart_null_totals(spark: SparkSession, root: str) -> DataFrame:
    return checks.null_mart_totals(monthly_zone_revenue_frame(spark, root))


def green_missing_zone_ids(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return checks.missing_zone_ids(staging.stage_green(t.green()), t.zones())


def staged_unknown_payment_types(spark: SparkSession, root: str) -> DataFrame:
    t = TripTables(spark, root)
    return checks.unknown_payment_types({
        "stage_green": staging.stage_green(t.green()),
        "stage_yellow": staging.stage_yellow(t.yellow()),
    })


def project_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """The eleven data tests over models built from the raw tables.

    The report is returned even when tests fail; table ``data_test_status`` has the
    overall result.
    """
    t = TripTables(spark, root)
    # both services are staged in one job, which stores only what the tests look at
    tested = ["service_type", "tripid", "pickup_locationid", "dropoff_locationid", "pickup_datetime", "payment_type", "total_amount"]
    both = tag(staging.stage_green(t.green()), "Green").unionByName(tag(staging.stage_yellow(t.yellow()), "Yellow"))
    staged = file_sinks.snapshot(both.select(*tested), "tested_trips")
    mart = core.with_known_zones(staged, t.zones()).groupBy(*core.mart_keys()).agg(F.sum("total_amount").alias("revenue_monthly_total_amount"))
    return checks.stored_suite(staged.where("service_type = 'Green'"), staged.where("service_type = 'Yellow'"), mart, t.zones())[0]


def green_cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_audit(TripTables(spark, root).green())


def green_without_zero_passengers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_value(TripTables(spark, root).green(), "passenger_count", 0)


def green_with_filled_passengers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.fill_missing(TripTables(spark, root).green(), "passenger_count", 0)


def fhvhv_conformed(spark: SparkSession, root: str) -> DataFrame:
    """Typed high-volume for-hire trips; rows that do not parse go to table
    ``fhvhv_quarantine`` with the first failing column. Rows are parsed once."""
    raw = TripTables(spark, root).fhvhv()
    path = run_folder(spark, "fhvhv_parsed")
    flagged = with_reject_reason(raw, FHVHV, FHVHV_CHECK_ORDER).withColumn("rejected", F.col("reason").isNotNull())
    file_sinks.write_parquet(flagged, path, partition_by=["rejected"])
    parsed = spark.read.schema(flagged.schema).parquet(path)
    accepted, rejected = split_flagged(parsed, raw.columns, FHVHV, keep=("source_file",))
    table_sinks.replace_table(rejected, "fhvhv_quarantine")
    return accepted


def fhvhv_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Raw high-volume for-hire rows that do not parse, with the first failing column."""
    return split_rejects(TripTables(spark, root).fhvhv(), FHVHV, FHVHV_CHECK_ORDER, keep=("source_file",))[1]


# ---- layout, sinks and sources -----------------------------------------------

def green_partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return layout.partition_row_counts(TripTables(spark, root).green())


def green_by_pickup_month(spark: SparkSession, root: str) -> DataFrame:
    """Green trips stored partitioned by pickup month (at most 4,000 partitions);
    returns rows per partition of the stored table."""
    green = TripTables(spark, root).green()
    keyed = green.withColumn("pickup_month", table_sinks.partition_value("lpep_pickup_datetime", "month"))
    table_sinks.check_partition_count(keyed, ["pickup_month"])
    stored = table_sinks.partitioned_table(keyed, "green_trips_by_month", "pickup_month", tie_break=["lpep_pickup_datetime"])
    return stored.groupBy(F.col("pickup_month").cast("timestamp_ntz").alias("pickup_month")).agg(F.count(F.lit(1)).alias("rows"))


def publish_location_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Publish the monthly location revenue report to table ``monthly_location_revenue``."""
    return table_sinks.publish(monthly_location_revenue_frame(spark, root), "monthly_location_revenue")


def zone_traffic_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write the zone traffic report to a new Parquet folder (refusing an existing one)."""
    path = run_folder(spark, "zone_traffic")
    file_sinks.write_parquet(zone_traffic_frame(spark, root), path, mode="errorifexists")
    return spark.read.parquet(path)


def green_month_to_lake(spark: SparkSession, root: str, year: int = 2020, month: int = 1) -> DataFrame:
    """Place one month of green trips in the lake as gzip-compressed Parquet."""
    name = f"green_tripdata_{year:04d}-{month:02d}"
    rows = TripTables(spark, root).green().where(F.col("source_file") == F.lit(f"{name}.csv.gz")).drop("source_file")
    path = f"{run_folder(spark, 'lake')}/data/green/{name}.parquet"
    file_sinks.write_parquet(rows, path, compression="gzip")
    return spark.read.parquet(path)


def fhvhv_even_files(spark: SparkSession, root: str, files: int = 24) -> DataFrame:
    """High-volume for-hire trips written as exactly ``files`` Parquet files."""
    path = run_folder(spark, "fhvhv_even_files")
    file_sinks.write_even_files(TripTables(spark, root).fhvhv(), path, files)
    return spark.read.parquet(path)


def location_revenue_few_files(spark: SparkSession, root: str, max_files: int = 10) -> DataFrame:
    """The monthly location revenue report written as at most ``max_files`` files.

    The report is written once at full parallelism, then the small result is
    coalesced without a shuffle into the final folder.
    """
    staged = monthly_location_revenue_report(spark, root)
    path = run_folder(spark, "monthly_location_revenue_few_files")
    file_sinks.write_at_most(staged, path, max_files)
    return spark.read.parquet(path)


def zones_to_database(spark: SparkSession, root: str, url: str) -> DataFrame:
    """Replace table ``zones`` of the database at a JDBC URL with the zone lookup, in batches of 100,000 rows."""
    from tripkit.sources.jdbc import read_jdbc, write_jdbc

    write_jdbc(TripTables(spark, root).zones(), url, "zones", batch_size=100_000)
    return read_jdbc(spark, url, "zones")


def fhv_nonpartitioned_table(spark: SparkSession, root: str) -> DataFrame:
    """Create or replace table ``fhv_trips_nonpartitioned`` from all for-hire trips."""
    return table_sinks.replace_table(TripTables(spark, root).fhv(), "fhv_trips_nonpartitioned")


def fhv_staging_view(spark: SparkSession, root: str) -> DataFrame:
    """Register ``fhv_trips`` in the catalog and keep ``stg_fhv_tripdata`` as a view over it."""
    catalog.register_source(spark, "fhv_trips", TripTables(spark, root).path("fhv_trips"))
    return catalog.replace_view(spark, "stg_fhv_tripdata", "SELECT * FROM fhv_trips")


def fhv_partitioned_table(spark: SparkSession, root: str, clustered: bool = False, keep_day: bool = False) -> DataFrame:
    """For-hire trips partitioned by dropoff date (optionally sorted by affiliated
    base within each day), as table ``fhv_trips_partitioned`` or ``fhv_trips_clustered``."""
    fhv = TripTables(spark, root).fhv()
    keyed = fhv.withColumn("dropoff_date", F.to_date("dropoff_datetime"))
    if clustered:
        stored = table_sinks.clustered_table(keyed, "fhv_trips_clustered", "dropoff_date", ["Affiliated_base_number"], tie_break=["pickup_datetime"])
    else:
        stored = table_sinks.partitioned_table(keyed, "fhv_trips_partitioned", "dropoff_date", tie_break=["pickup_datetime"])
    return stored if keep_day else stored.select(*fhv.columns)


def fhv_clustered_table(spark: SparkSession, root: str) -> DataFrame:
    return fhv_partitioned_table(spark, root, clustered=True)


def deliver_clustered_fhv(trips: DataFrame, name: str, delivery: str) -> DataFrame:
    """Bring delivered for-hire trips into table `name`, partitioned by dropoff date and sorted by affiliated base.

    The table is created by the first delivery. Later ones lay out again only the days
    they touch; `last_written` names the last delivery that touched a row's day.
    """
    keyed = trips.withColumns({"last_written": F.lit(delivery), "dropoff_date": F.to_date("dropoff_datetime")})
    layout = {"partition_col": "dropoff_date", "cluster_by": ["Affiliated_base_number"], "tie_break": ["pickup_datetime"]}
    if trips.sparkSession.catalog.tableExists(name):
        table_sinks.extend_clustered_table(keyed, name, source_col="source_file", stamp={"last_written": delivery}, **layout)
    else:
        table_sinks.clustered_table(keyed, name, **layout)
    return trips.sparkSession.table(name).drop("dropoff_date")


def table_profiles(spark: SparkSession, root: str) -> DataFrame:
    """What every column of the trip tables and the zone lookup holds."""
    t = TripTables(spark, root)
    return profile.profile_tables({name: t.read(name) for name in TRIP_TABLES})


def yellow_parquet(spark: SparkSession, root: str) -> DataFrame:
    return TripTables(spark, root).yellow()


def green_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """Green trips declared as catalog table ``green_tripdata`` and read by name."""
    catalog.register_source(spark, "green_tripdata", TripTables(spark, root).path("green_trips"))
    return catalog.catalog_scan(spark, "green_tripdata")


def fhvhv_to_csv(spark: SparkSession, root: str, positions=(0, 1, 2, 3, 4, 5)) -> DataFrame:
    """Export high-volume for-hire Parquet to CSV with a header, keeping columns by position."""
    from tripkit.sources.csv import read_csv_text

    path = run_folder(spark, "fhvhv_csv")
    picked = file_sinks.select_positions(TripTables(spark, root).fhvhv(), list(positions))
    file_sinks.write_csv(picked, path, mode="overwrite")
    return read_csv_text(spark, path)


# ---- scoring -----------------------------------------------------------------

def fhvhv_base_ids_by_udf(spark: SparkSession, root: str) -> DataFrame:
    """Every high-volume for-hire trip with its base id from a user-written Python function."""
    from tripkit.plans.scoring import apply_udf, base_id_rule

    trips = TripTables(spark, root).fhvhv().select("dispatching_base_num", "pickup_datetime")
    return apply_udf(trips, base_id_rule, ["dispatching_base_num"], "base_id")


def green_predicted_durations(spark: SparkSession, root: str) -> DataFrame:
    """Every green trip scored by the sample duration model in pandas batches."""
    from tripkit.plans.scoring import batch_predict, duration_model

    cols = ["VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"]
    return batch_predict(TripTables(spark, root).green(), cols, duration_model, "predicted_duration")


def yellow_tip_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Train the tip model on 2019 yellow trips, save it, and score 2020 and 2021 trips.

    Table ``tip_model_errors`` keeps the held-out errors of the model and of the mean tip.
    """
    from tripkit.plans import scoring

    usable = scoring.usable_tip_rows(TripTables(spark, root).yellow()).withColumn("__year", scoring.file_year())
    train = usable.where(F.col("__year") == 2019)
    test = usable.where(F.col("__year").isin(2020, 2021))
    model = scoring.train_tip_model(train)
    model.write().save(run_folder(spark, "models/tip_model"))
    scored = file_sinks.snapshot(scoring.score_tips(model, test), "tips")
    train_mean = train.agg(F.avg(F.col("tip_amount").cast("double"))).first()[0]
    table_sinks.replace_table(scoring.tip_model_errors(scored, train_mean), "tip_model_errors")
    return scored


# ---- warehouse -----------------------------------------------------------------

def warehouse_models(spark: SparkSession, root: str) -> DataFrame:
    """Build the whole warehouse and return rows per model (tests run after the build)."""
    from tripkit.plans.warehouse import build_warehouse

    return build_warehouse(spark, TripTables(spark, root)).models


# ---- reference SQL (DuckDB) for jobs defined here ------------------------------

_YELLOW_REST = (
    "passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, "
    "congestion_surcharge, source_file"
)
DEDUP_YELLOW_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY VendorID, tpep_pickup_datetime
    ORDER BY tpep_dropoff_datetime ASC NULLS LAST, {', '.join(c.strip() + ' ASC NULLS LAST' for c in _YELLOW_REST.split(','))}) AS rn
  FROM yellow_trips) WHERE rn = 1
"""
YELLOW_TRIP_KEYS_SQL = """
SELECT VendorID, tpep_dropoff_datetime,
       md5(COALESCE(VendorID, '') || '-' || COALESCE(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')) AS tripid
FROM yellow_trips
"""
WITHOUT_ZERO_PASSENGERS_SQL = "SELECT * FROM green_trips WHERE passenger_count IS DISTINCT FROM 0"
FILLED_PASSENGERS_SQL = "SELECT * REPLACE (COALESCE(passenger_count, 0) AS passenger_count) FROM green_trips"
CLEANING_AUDIT_SQL = """
SELECT 'raw' AS stage, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS zero_passengers,
       CAST(COUNT(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS missing_passengers FROM green_trips
UNION ALL
SELECT 'zero_dropped', CAST(COUNT(*) AS BIGINT), 0, CAST(COUNT(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT)
FROM green_trips WHERE passenger_count IS DISTINCT FROM 0
UNION ALL
SELECT 'missing_filled', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE COALESCE(passenger_count, 0) = 0) AS BIGINT), 0 FROM green_trips
"""
DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT tripid, CAST(COUNT(*) AS BIGINT) AS occurrences FROM ({staging.STAGE_GREEN_SQL}) s
WHERE tripid IS NOT NULL GROUP BY tripid HAVING COUNT(*) > 1
"""
MISSING_ZONE_IDS_SQL = f"""
WITH s AS ({staging.STAGE_GREEN_SQL})
SELECT 'pickup_locationid' AS "column", pickup_locationid AS locationid, CAST(COUNT(*) AS BIGINT) AS rows FROM s
WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 2
UNION ALL
SELECT 'dropoff_locationid', dropoff_locationid, CAST(COUNT(*) AS BIGINT) FROM s
WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM zone_lookup) GROUP BY 2
"""
UNKNOWN_PAYMENT_TYPES_SQL = f"""
SELECT 'stage_green' AS model, payment_type, CAST(COUNT(*) AS BIGINT) AS rows FROM ({staging.STAGE_GREEN_SQL}) g
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type
UNION ALL
SELECT 'stage_yellow', payment_type, CAST(COUNT(*) AS BIGINT) FROM ({staging.STAGE_YELLOW_SQL}) y
WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type
"""
MART_NULL_TOTALS_SQL = f"""
SELECT revenue_zone, revenue_month, service_type FROM ({core.MONTHLY_ZONE_REVENUE_SQL}) m
WHERE revenue_monthly_total_amount IS NULL
"""


def _base_id_sql(col: str) -> str:
    n = f"TRY_CAST(trim(substr({col}, 2)) AS BIGINT)"
    h = f"lower(hex({n}))"
    return (
        f"CASE WHEN regexp_full_match(trim(substr({col}, 2)), '[0-9]+') AND {n} IS NOT NULL THEN "
        f"(CASE WHEN {n} % 7 = 0 THEN 's/' WHEN {n} % 3 = 0 THEN 'a/' ELSE 'e' END) || "
        f"(CASE WHEN length({h}) < 3 THEN lpad({h}, 3, '0') ELSE {h} END) END"
    )


BASE_IDS_SQL = f"SELECT dispatching_base_num, {_base_id_sql('dispatching_base_num')} AS base_id FROM (SELECT DISTINCT dispatching_base_num FROM fhv_trips)"
BASE_IDS_BY_UDF_SQL = f"SELECT dispatching_base_num, pickup_datetime, {_base_id_sql('dispatching_base_num')} AS base_id FROM fhvhv_trips"
PREDICTED_DURATIONS_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, trip_distance * 5 AS predicted_duration
FROM green_trips
"""
YELLOW_SQL = "SELECT * FROM yellow_trips"
GREEN_SQL = "SELECT * FROM green_trips"
FHV_SQL = "SELECT * FROM fhv_trips"
FHVHV_SQL = "SELECT * FROM fhvhv_trips"
ZONES_SQL = "SELECT * FROM zone_lookup"
GREEN_MONTH_SQL = "SELECT * EXCLUDE (source_file) FROM green_trips WHERE source_file = 'green_tripdata_2020-01.csv.gz'"
GREEN_BY_PICKUP_MONTH_SQL = """
SELECT CAST(date_trunc('month', lpep_pickup_datetime) AS TIMESTAMP) AS pickup_month, CAST(COUNT(*) AS BIGINT) AS rows
FROM green_trips GROUP BY 1
"""
FHVHV_CSV_SQL = """
SELECT NULLIF(hvfhs_license_num, '') AS hvfhs_license_num, NULLIF(dispatching_base_num, '') AS dispatching_base_num,
       NULLIF(pickup_datetime, '') AS pickup_datetime, NULLIF(dropoff_datetime, '') AS dropoff_datetime,
       NULLIF(PULocationID, '') AS PULocationID, NULLIF(DOLocationID, '') AS DOLocationID
FROM fhvhv_trips
"""

_FHVHV_PARSED = r"""
WITH t AS (
  SELECT *, NULLIF(trim(pickup_datetime), '') AS pu_t, NULLIF(trim(dropoff_datetime), '') AS do_t,
         NULLIF(trim(PULocationID), '') AS pul_t, NULLIF(trim(DOLocationID), '') AS dol_t, NULLIF(trim(SR_Flag), '') AS sr_t
  FROM fhvhv_trips),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(pu_t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(pu_t AS TIMESTAMP) END AS pu,
    CASE WHEN regexp_full_match(do_t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(do_t AS TIMESTAMP) END AS dof,
    CASE WHEN TRY_CAST(pul_t AS DECIMAL(38,9)) = floor(TRY_CAST(pul_t AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(pul_t AS DECIMAL(38,9)) AS INTEGER) END AS pul,
    CASE WHEN TRY_CAST(dol_t AS DECIMAL(38,9)) = floor(TRY_CAST(dol_t AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(dol_t AS DECIMAL(38,9)) AS INTEGER) END AS dol,
    CASE WHEN TRY_CAST(sr_t AS DECIMAL(38,9)) = floor(TRY_CAST(sr_t AS DECIMAL(38,9))) THEN TRY_CAST(TRY_CAST(sr_t AS DECIMAL(38,9)) AS INTEGER) END AS sr
  FROM t),
r AS (
  SELECT *, CASE WHEN pu_t IS NOT NULL AND pu IS NULL THEN 'pickup_datetime'
                 WHEN do_t IS NOT NULL AND dof IS NULL THEN 'dropoff_datetime'
                 WHEN pul_t IS NOT NULL AND pul IS NULL THEN 'PULocationID'
                 WHEN dol_t IS NOT NULL AND dol IS NULL THEN 'DOLocationID'
                 WHEN sr_t IS NOT NULL AND sr IS NULL THEN 'SR_Flag' END AS reason
  FROM p)
"""
FHVHV_CONFORMED_SQL = _FHVHV_PARSED + """
SELECT NULLIF(trim(hvfhs_license_num), '') AS hvfhs_license_num, NULLIF(trim(dispatching_base_num), '') AS dispatching_base_num,
       pu AS pickup_datetime, dof AS dropoff_datetime, pul AS PULocationID, dol AS DOLocationID, sr AS SR_Flag,
       NULLIF(trim(source_file), '') AS source_file
FROM r WHERE reason IS NULL
"""
FHVHV_REJECTED_SQL = _FHVHV_PARSED + """
SELECT hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
       SR_Flag, source_file, reason
FROM r WHERE reason IS NOT NULL
"""
