"""Revenue and traffic reports over raw or cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.columns import hour_start, integral, money, month_start, payment_description
from tripkit.operators.unions import union_common
from tripkit.plans.core import revenue_measures, revenue_sql
from tripkit.schemas import AMOUNTS, TIME_COLUMNS

# Hourly reports count trips picked up at or after this instant.
HOURLY_SINCE = "2020-01-01 00:00:00"


def with_common_times(df: DataFrame, service: str) -> DataFrame:
    """Rename a service's pickup and dropoff columns to pickup_datetime and dropoff_datetime."""
    pickup, dropoff = TIME_COLUMNS[service]
    return df.withColumnsRenamed({pickup: "pickup_datetime", dropoff: "dropoff_datetime"})


def green_yellow_union(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Raw green and yellow trips on their shared columns, tagged 'green' and 'yellow'."""
    return union_common({"green": with_common_times(green, "green"), "yellow": with_common_times(yellow, "yellow")})


def monthly_location_revenue(trips: DataFrame) -> DataFrame:
    """Revenue per pickup location id, calendar month of pickup and service over
    raw trips (the union of green and yellow). Amounts are summed as exact decimals."""
    money_cols = {a: money(a) for a in [*AMOUNTS, "trip_distance"]}
    return (
        trips.select("PULocationID", "pickup_datetime", "service_type", "passenger_count", "trip_distance", *AMOUNTS)
        .withColumns(money_cols)
        .groupBy(
            F.col("PULocationID").alias("revenue_zone"),
            month_start("pickup_datetime").alias("revenue_month"),
            F.col("service_type"),
        )
        .agg(*revenue_measures(trip_count=False))
    )


def hourly_zone_revenue(trips: DataFrame, pickup: str, since: str = HOURLY_SINCE,
                        amount: str = "amount", count: str = "number_records") -> DataFrame:
    """Revenue (exact sum of total_amount) and trips per pickup hour and pickup
    location, for pickups at or after ``since``. The time filter reaches the
    Parquet scan as a pushed predicate."""
    return (
        trips.where(F.col(pickup) >= F.lit(since).cast("timestamp_ntz"))
        .groupBy(hour_start(pickup).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(F.sum(money("total_amount")).alias(amount), F.count(F.lit(1)).alias(count))
    )


def hourly_service_comparison(green_hourly: DataFrame, yellow_hourly: DataFrame, fill_zero: bool = False) -> DataFrame:
    """Both services' hourly measures side by side on (hour, zone).

    A full outer join of two reports that are both already hash-partitioned on
    (hour, zone) by their aggregation, so the join adds no shuffle of its own.
    NULL zones never pair. A service with no trips there gives NULLs, or zeros
    with ``fill_zero``.
    """
    g = green_hourly.select(F.col("hour").alias("__gh"), F.col("zone").alias("__gz"),
                            F.col("amount").alias("green_amount"), F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select(F.col("hour").alias("__yh"), F.col("zone").alias("__yz"),
                             F.col("amount").alias("yellow_amount"), F.col("number_records").alias("yellow_number_records"))
    joined = g.join(y, (F.col("__gh") == F.col("__yh")) & (F.col("__gz") == F.col("__yz")), "full_outer")
    out = joined.select(
        F.coalesce("__gh", "__yh").alias("hour"),
        F.when(F.col("__gh").isNotNull(), F.col("__gz")).otherwise(F.col("__yz")).alias("zone"),
        "green_amount", "green_number_records", "yellow_amount", "yellow_number_records",
    )
    if fill_zero:
        zero_money = F.lit(0).cast("decimal(38,9)")
        out = out.withColumns({
            "green_amount": F.coalesce("green_amount", zero_money),
            "yellow_amount": F.coalesce("yellow_amount", zero_money),
            "green_number_records": F.coalesce("green_number_records", F.lit(0).cast("bigint")),
            "yellow_number_records": F.coalesce("yellow_number_records", F.lit(0).cast("bigint")),
        })
    return out


def hourly_revenue_by_zone_name(green_hourly: DataFrame, yellow_hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Both services' hourly measures side by side, summed per zone name. A service
    without trips in an hour has NULLs there; trips from unlisted ids drop."""
    sides = None
    for service, hourly in (("green", green_hourly), ("yellow", yellow_hourly)):
        side = hourly.withColumnsRenamed({"amount": f"{service}_amount", "number_records": f"{service}_number_records"})
        sides = side if sides is None else sides.unionByName(side, allowMissingColumns=True)
    measures = ["green_amount", "green_number_records", "yellow_amount", "yellow_number_records"]
    named = sides.withColumnRenamed("zone", "__id").join(zones.select("LocationID", "Zone"), F.col("__id") == F.col("LocationID"))
    return named.groupBy("hour", "Zone").agg(*(F.sum(m).alias(m) for m in measures))


# Reference SQL (DuckDB) for hourly revenue per zone name.
HOURLY_REVENUE_BY_ZONE_NAME_SQL = """
WITH t AS (
  SELECT lpep_pickup_datetime AS t, PULocationID AS id, CAST(ROUND(total_amount, 9) AS DECIMAL(38,9)) AS a, 'g' AS s FROM green_trips
  UNION ALL SELECT tpep_pickup_datetime, PULocationID, CAST(ROUND(total_amount, 9) AS DECIMAL(38,9)), 'y' FROM yellow_trips)
SELECT CAST(date_trunc('hour', t) AS TIMESTAMP) AS hour, Zone,
  SUM(a) FILTER (WHERE s = 'g') AS green_amount, NULLIF(COUNT(*) FILTER (WHERE s = 'g'), 0) AS green_number_records,
  SUM(a) FILTER (WHERE s = 'y') AS yellow_amount, NULLIF(COUNT(*) FILTER (WHERE s = 'y'), 0) AS yellow_number_records
FROM t JOIN zone_lookup ON id = LocationID WHERE t >= TIMESTAMP '2020-01-01' GROUP BY 1, 2
"""


def hourly_revenue_with_zones(comparison: DataFrame, zones: DataFrame) -> DataFrame:
    """Attach zone attributes to the comparison and drop both ids; the name column stays.
    Zones missing from the lookup drop; Unknown zones stay."""
    z = zones.select(F.col("LocationID").alias("__id"), "Borough", "Zone", "service_zone")
    keyed = comparison.withColumnRenamed("zone", "__zone")
    return keyed.join(z, F.col("__zone") == F.col("__id"), "inner").select(
        "hour", "green_amount", "green_number_records", "yellow_amount", "yellow_number_records",
        "Borough", "Zone", "service_zone",
    )


def zone_traffic(trips: DataFrame, zones: DataFrame, location: str = "PULocationID") -> DataFrame:
    """Pickups per zone name as ``distinct_zone, zone_count``.

    Pickup ids arrive as text: they are trimmed and read as integers ('48.0'
    counts). Trips are first counted per id (partial aggregation on the map
    side), so only one row per id and task reaches the join and final count.
    """
    per_id = trips.groupBy(integral(location, "bigint").alias("__id")).agg(F.count(F.lit(1)).alias("__n"))
    z = zones.select(F.col("LocationID").alias("__zid"), F.col("Zone"))
    return (
        per_id.join(z, F.col("__id") == F.col("__zid"), "inner")
        .groupBy(F.col("Zone").alias("distinct_zone"))
        .agg(F.sum("__n").cast("bigint").alias("zone_count"))
    )


def busiest_zones(traffic: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` zone names with most pickups; ties go to the name in binary order."""
    return traffic.orderBy(F.col("zone_count").desc(), F.col("distinct_zone").asc()).limit(k)


def trips_per_service(trips: DataFrame) -> DataFrame:
    """Rows per service_type."""
    return trips.groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))


def payment_type_counts(trips: DataFrame) -> DataFrame:
    """Rows per payment type code (NULL is one row), with the code's description."""
    return trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips")).select(
        "payment_type", payment_description("payment_type").alias("payment_type_description"), "trips"
    )


def trips_per_location_sql(spark, view: str) -> DataFrame:
    """SQL over a registered view: trips per pickup location."""
    return spark.sql(f"SELECT PULocationID, COUNT(*) AS trips FROM {view} GROUP BY PULocationID")


# Reference SQL (DuckDB) for the reports.
GREEN_YELLOW_UNION_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       payment_type, congestion_surcharge, source_file, 'green' AS service_type
FROM green_trips
UNION ALL
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag,
       CASE WHEN TRY_CAST(trim(RatecodeID) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(RatecodeID) AS DECIMAL(38,9)))
            THEN TRY_CAST(TRY_CAST(trim(RatecodeID) AS DECIMAL(38,9)) AS BIGINT) END,
       PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
       congestion_surcharge, source_file, 'yellow'
FROM yellow_trips
"""

_MONEY_UNION = "SELECT PULocationID, pickup_datetime, service_type, passenger_count, trip_distance, " + ", ".join(
    f"CAST(ROUND({a}, 9) AS DECIMAL(38,9)) AS {a}" for a in AMOUNTS
) + f" FROM ({GREEN_YELLOW_UNION_SQL}) u"

MONTHLY_LOCATION_REVENUE_SQL = f"WITH m AS ({_MONEY_UNION})\n" + revenue_sql("m", "PULocationID", trip_count=False).replace(
    "CAST(SUM(trip_distance) AS DOUBLE)", "CAST(SUM(CAST(ROUND(trip_distance, 9) AS DECIMAL(38,9))) AS DOUBLE)"
)


def hourly_sql(table: str, pickup: str, amount: str = "amount", count: str = "number_records") -> str:
    """Reference SQL (DuckDB) of the hourly revenue report of one service."""
    return f"""
SELECT CAST(date_trunc('hour', {pickup}) AS TIMESTAMP) AS hour, PULocationID AS zone,
       SUM(CAST(ROUND(total_amount, 9) AS DECIMAL(38,9))) AS {amount}, CAST(COUNT(*) AS BIGINT) AS {count}
FROM {table}
WHERE {pickup} >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
ORDER BY 1, 2
"""


HOURLY_ZONE_REVENUE_SQL = hourly_sql("green_trips", "lpep_pickup_datetime")
YELLOW_HOURLY_ZONE_REVENUE_SQL = hourly_sql("yellow_trips", "tpep_pickup_datetime")
REDUCE_BY_KEY_SQL = hourly_sql("green_trips", "lpep_pickup_datetime", "revenue", "count")

HOURLY_SERVICE_COMPARISON_SQL = f"""
WITH g AS ({hourly_sql('green_trips', 'lpep_pickup_datetime')}),
     y AS ({hourly_sql('yellow_trips', 'tpep_pickup_datetime')})
SELECT COALESCE(g.hour, y.hour) AS hour, CASE WHEN g.hour IS NOT NULL THEN g.zone ELSE y.zone END AS zone,
       g.amount AS green_amount, g.number_records AS green_number_records,
       y.amount AS yellow_amount, y.number_records AS yellow_number_records
FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
"""

HOURLY_REVENUE_WITH_ZONES_SQL = f"""
WITH c AS ({HOURLY_SERVICE_COMPARISON_SQL})
SELECT c.hour, c.green_amount, c.green_number_records, c.yellow_amount, c.yellow_number_records,
       z.Borough, z.Zone, z.service_zone
FROM c JOIN zone_lookup z ON c.zone = z.LocationID
"""

ZONE_TRAFFIC_SQL = """
WITH t AS (
  SELECT TRY_CAST(trim(PULocationID) AS DECIMAL(38,9)) AS d FROM fhvhv_trips)
SELECT z.Zone AS distinct_zone, CAST(COUNT(*) AS BIGINT) AS zone_count
FROM t JOIN zone_lookup z ON t.d = floor(t.d) AND CAST(t.d AS BIGINT) = z.LocationID
GROUP BY z.Zone
"""

BUSIEST_ZONES_SQL = f"""
SELECT * FROM ({ZONE_TRAFFIC_SQL}) ORDER BY zone_count DESC, distinct_zone ASC LIMIT 20
"""

UNION_COMMON_COLUMNS_SQL = GREEN_YELLOW_UNION_SQL

TRIPS_PER_SERVICE_SQL = """
SELECT 'green' AS service_type, CAST(COUNT(*) AS BIGINT) AS trips FROM green_trips
UNION ALL SELECT 'yellow', CAST(COUNT(*) AS BIGINT) FROM yellow_trips
"""

PAYMENT_DESCRIPTION_SQL = """
SELECT payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description,
       CAST(COUNT(*) AS BIGINT) AS trips
FROM yellow_trips GROUP BY payment_type
"""

SQL_OVER_VIEW_SQL = "SELECT PULocationID, CAST(COUNT(*) AS BIGINT) AS trips FROM green_trips GROUP BY PULocationID"


def with_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with their pickup borough and zone name attached by a left join:
    trips whose pickup id is missing from the lookup (or NULL) stay, with NULL names."""
    z = zones.select(F.col("LocationID").alias("__pu"),
                                       F.col("Borough").alias("pickup_borough"), F.col("Zone").alias("pickup_zone"))
    return trips.join(z, F.col("PULocationID") == F.col("__pu"), "left").drop("__pu")


# Reference SQL (DuckDB) for the left join of green trips to pickup zone names.
LEFT_JOIN_ZONES_SQL = """
SELECT g.*, z.Borough AS pickup_borough, z.Zone AS pickup_zone
FROM green_trips g LEFT JOIN zone_lookup z ON g.PULocationID = z.LocationID
"""
