"""Staging models: raw trips cleaned into one typed row per trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripkit.functions.columns import integral, money, payment_description, trip_key
from tripkit.operators.dedup import dedup_on_pickup
from tripkit.schemas import AMOUNTS, TIME_COLUMNS

STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", *AMOUNTS[:7], "payment_type", "payment_type_description",
    "congestion_surcharge",
]


def _long(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, IntegralType):
        return F.col(name).cast("bigint")
    return integral(name, "bigint")


def stage_trips(raw: DataFrame, service: str) -> DataFrame:
    """Clean green or yellow trips: drop NULL vendors, keep one row per (vendor,
    pickup time), add the trip key, cast ids to long and money to decimal(38,9),
    and decode the payment type."""
    pickup, dropoff = TIME_COLUMNS[service]
    trips = raw.where(F.col("VendorID").isNotNull())
    return typed_trips(dedup_on_pickup(trips, pickup, dropoff), service)


def typed_trips(kept: DataFrame, service: str) -> DataFrame:
    """The staged columns of green or yellow trips that hold each (vendor, pickup time) once."""
    pickup, dropoff = TIME_COLUMNS[service]
    return kept.select(
        trip_key("VendorID", dropoff).alias("tripid"),
        _long(kept, "VendorID").alias("vendorid"),
        _long(kept, "RatecodeID").alias("ratecodeid"),
        _long(kept, "PULocationID").alias("pickup_locationid"),
        _long(kept, "DOLocationID").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        _long(kept, "passenger_count").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        *[money(a).alias(a) for a in AMOUNTS[:7]],
        _long(kept, "payment_type").alias("payment_type"),
        payment_description(_long(kept, "payment_type")).alias("payment_type_description"),
        money("congestion_surcharge").alias("congestion_surcharge"),
    )


def stage_green(raw: DataFrame) -> DataFrame:
    return stage_trips(raw, "green")


def stage_yellow(raw: DataFrame) -> DataFrame:
    return stage_trips(raw, "yellow")


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips exposed unchanged: every row and column."""
    return raw.select("*")


def trial_limit(staged: DataFrame, enabled: bool, rows: int = 100) -> DataFrame:
    """Cap a staging model for a trial build. The cap is a top-k on the model's
    key, so the rows returned are the same on every run; for-hire trips have no key
    and are ordered by all their columns."""
    if not enabled:
        return staged
    key = ["vendorid", "pickup_datetime"] if "vendorid" in staged.columns else staged.columns
    return staged.orderBy(*[F.col(c).asc_nulls_last() for c in key]).limit(rows)


def _staging_sql(table: str, prefix: str, ratecode: str) -> str:
    amounts = ",\n       ".join(f"CAST(ROUND({a}, 9) AS DECIMAL(38,9)) AS {a}" for a in AMOUNTS[:7])
    return f"""
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY VendorID, {prefix}_pickup_datetime
    ORDER BY {prefix}_dropoff_datetime ASC NULLS LAST, {{rest}}) AS rn
  FROM {table} WHERE VendorID IS NOT NULL)
SELECT md5(VendorID || '-' || COALESCE(strftime({prefix}_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '')) AS tripid,
       CAST(VendorID AS BIGINT) AS vendorid,
       {ratecode} AS ratecodeid,
       CAST(PULocationID AS BIGINT) AS pickup_locationid,
       CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       {prefix}_pickup_datetime AS pickup_datetime,
       {prefix}_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(ROUND(trip_distance, 9) AS DECIMAL(38,9)) AS trip_distance,
       {amounts},
       CAST(payment_type AS BIGINT) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description,
       CAST(ROUND(congestion_surcharge, 9) AS DECIMAL(38,9)) AS congestion_surcharge
FROM ranked WHERE rn = 1
"""


_GREEN_REST = (
    "store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, "
    "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, "
    "total_amount, payment_type, trip_type, congestion_surcharge, source_file"
)
_YELLOW_REST = (
    "passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, "
    "payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
    "total_amount, congestion_surcharge, source_file"
)


def _nulls_last(cols: str) -> str:
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in cols.split(","))


# Reference SQL (DuckDB) for the staged green and yellow trips.
STAGE_GREEN_SQL = _staging_sql("green_trips", "lpep", "CAST(RatecodeID AS BIGINT)").replace(
    "{rest}", _nulls_last(_GREEN_REST))
STAGE_YELLOW_SQL = _staging_sql(
    "yellow_trips", "tpep",
    "CASE WHEN TRY_CAST(trim(RatecodeID) AS DECIMAL(38,9)) = floor(TRY_CAST(trim(RatecodeID) AS DECIMAL(38,9))) "
    "THEN TRY_CAST(TRY_CAST(trim(RatecodeID) AS DECIMAL(38,9)) AS BIGINT) END",
).replace("{rest}", _nulls_last(_YELLOW_REST))
STAGE_FHV_SQL = "SELECT * FROM fhv_trips"
