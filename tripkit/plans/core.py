"""Core models: the zone dimension, the trip facts and the monthly revenue mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripkit.functions.columns import month_start
from tripkit.operators.unions import tag
from tripkit.operators.zones import known_zones
from tripkit.plans.staging import STAGE_GREEN_SQL, STAGE_YELLOW_SQL, STAGED_COLUMNS
from tripkit.schemas import AMOUNTS

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    *STAGED_COLUMNS[STAGED_COLUMNS.index("pickup_datetime"):],
]


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: lower-case names, and service zone label 'Boro' written as 'Green'."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips stacked, keeping trips whose pickup and
    dropoff zones both exist with a known borough, with their names attached."""
    return with_known_zones(tag(green_staged, "Green").unionByName(tag(yellow_staged, "Yellow")), zones).select(*FACT_COLUMNS)


def with_known_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between known zones with the names of both.

    The zone lookup is joined twice, for pickup and dropoff; it is small enough
    for Spark to broadcast, so trips are not shuffled for it.
    """
    known = known_zones(zones).select("LocationID", "Borough", "Zone")
    pu = known.select(F.col("LocationID").alias("__pu"), F.col("Borough").alias("pickup_borough"), F.col("Zone").alias("pickup_zone"))
    do = known.select(F.col("LocationID").alias("__do"), F.col("Borough").alias("dropoff_borough"), F.col("Zone").alias("dropoff_zone"))
    joined = trips.join(pu, F.col("pickup_locationid") == F.col("__pu"), "inner").join(do, F.col("dropoff_locationid") == F.col("__do"), "inner")
    return joined.drop("__pu", "__do")


def fact_fhv_trips(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """For-hire trips whose pickup zone is a known zone; the dropoff is not checked."""
    known = known_zones(zones).select(F.col("LocationID").alias("__pu"))
    return fhv.join(known, F.col("PULocationID") == F.col("__pu"), "left_semi").select(
        "dispatching_base_num", "pickup_datetime", "dropoff_datetime", "PULocationID",
        "DOLocationID", "SR_Flag", "Affiliated_base_number",
    )


def mean(col: str):
    """Mean of the non-NULL values as a double, NULL when there are none.

    The sum is exact (integers or decimals) before the single division, so the
    result does not depend on how rows are split over tasks.
    """
    c = F.col(col)
    n = F.count(c)
    return F.when(n > 0, F.sum(c).cast("double") / n)


def revenue_measures(trip_count: bool = True):
    """The mart's measures: eight sums, optionally a trip count, two means."""
    sums = [F.sum("fare_amount").alias("revenue_monthly_fare")] + [
        F.sum(a).alias(f"revenue_monthly_{a}") for a in AMOUNTS[1:]
    ]
    count = [F.count(F.lit(1)).alias("total_monthly_trips")] if trip_count else []
    means = [
        mean("passenger_count").alias("avg_montly_passenger_count"),
        mean("trip_distance").alias("avg_montly_trip_distance"),
    ]
    return [*sums, *count, *means]


def mart_keys() -> list[Column]:
    """What the mart sums trips by."""
    return [F.col("pickup_zone").alias("revenue_zone"), month_start("pickup_datetime").alias("revenue_month"), F.col("service_type")]


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, calendar month of pickup and service.

    Zone ids that share a name merge into one row. Aggregation is partial
    before the shuffle, so skewed zones cost no more than one row per task.
    """
    return fact.groupBy(*mart_keys()).agg(*revenue_measures(trip_count=True))


# Reference SQL (DuckDB) for the zone dimension, the facts and the mart.
DIM_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM zone_lookup
"""

FACT_TRIPS_SQL = f"""
WITH g AS ({STAGE_GREEN_SQL}), y AS ({STAGE_YELLOW_SQL}),
trips AS (SELECT *, 'Green' AS service_type FROM g UNION ALL SELECT *, 'Yellow' AS service_type FROM y),
known AS (SELECT * FROM zone_lookup WHERE Borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
       t.dropoff_locationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
       t.trip_distance, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description,
       t.congestion_surcharge
FROM trips t
JOIN known pz ON t.pickup_locationid = pz.LocationID
JOIN known dz ON t.dropoff_locationid = dz.LocationID
"""

FACT_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
       SR_Flag, Affiliated_base_number
FROM fhv_trips
WHERE PULocationID IN (SELECT LocationID FROM zone_lookup WHERE Borough <> 'Unknown')
"""


def revenue_sql(source: str, zone: str, trip_count: bool) -> str:
    """Reference SQL (DuckDB) of a monthly revenue report over ``source``."""
    sums = ",\n  ".join(
        ["SUM(fare_amount) AS revenue_monthly_fare"]
        + [f"SUM({a}) AS revenue_monthly_{a}" for a in AMOUNTS[1:]]
    )
    count = "  CAST(COUNT(*) AS BIGINT) AS total_monthly_trips,\n" if trip_count else ""
    return f"""
SELECT {zone} AS revenue_zone,
  CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
  service_type,
  {sums},
{count}  CAST(SUM(passenger_count) AS DOUBLE) / NULLIF(COUNT(passenger_count), 0) AS avg_montly_passenger_count,
  CAST(SUM(trip_distance) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) AS avg_montly_trip_distance
FROM {source}
GROUP BY 1, 2, 3
"""


MONTHLY_ZONE_REVENUE_SQL = (
    f"WITH fact AS ({FACT_TRIPS_SQL}), fz AS (SELECT * FROM fact)\n"
    + revenue_sql("fz", "pickup_zone", trip_count=True)
)
