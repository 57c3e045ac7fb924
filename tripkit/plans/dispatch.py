"""Reports for dispatching: the next fare after a trip, trips that could share a vehicle, and when bases operate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.columns import seconds
from tripkit.operators.matching import join_next, longest_overlapping
from tripkit.operators.spells import activity_spells

TRIP = ["service_type", "vendorid", "pickup_datetime"]


def next_pickup_after_dropoff(fact: DataFrame) -> DataFrame:
    """For each trip, the next trip of the same service to start in the zone where it ended, and the wait.

    `fact` is read several times and should be stored. Trips that don't end after they
    start are left out.
    """
    trips = fact.where("dropoff_datetime > pickup_datetime")
    ended = trips.select(*TRIP, "dropoff_locationid", "dropoff_datetime", F.col("dropoff_locationid").alias("zone"), F.col("dropoff_datetime").alias("at"))
    started = trips.select("service_type", "vendorid", "dropoff_locationid", F.col("pickup_locationid").alias("zone"), F.col("pickup_datetime").alias("at"))
    found = join_next(ended, started, ["service_type", "zone"], "at", ["vendorid"])
    return found.select(
        *TRIP, "dropoff_locationid", "dropoff_datetime", F.col("next.at").alias("next_pickup"), F.col("next.vendorid").alias("next_vendorid"),
        F.col("next.dropoff_locationid").alias("next_dropoff_locationid"), ((seconds("next.at") - seconds("dropoff_datetime")) / 60).alias("wait_minutes"),
    )


# Reference SQL (DuckDB) over the trip facts `fact`.
NEXT_PICKUP_SQL = """
WITH t AS (SELECT * FROM fact WHERE dropoff_datetime > pickup_datetime),
found AS (SELECT t.*, (SELECT MIN(ROW(n.pickup_datetime, n.vendorid, n.dropoff_locationid)) FROM t n WHERE n.service_type = t.service_type
            AND n.pickup_locationid = t.dropoff_locationid AND n.pickup_datetime >= t.dropoff_datetime) AS n FROM t)
SELECT service_type, vendorid, pickup_datetime, dropoff_locationid, dropoff_datetime, n[1] AS next_pickup, n[2] AS next_vendorid,
  n[3] AS next_dropoff_locationid, date_diff('second', dropoff_datetime, n[1]) / 60.0 AS wait_minutes
FROM found
"""


def poolable_trips(fact: DataFrame) -> DataFrame:
    """Trips under way at the same time from the same zone to the same borough, each with the partner it shares most time with."""
    found = longest_overlapping(fact, ["pickup_locationid", "dropoff_borough"], "pickup_datetime", "dropoff_datetime", ["pickup_datetime", "service_type", "vendorid"])
    return found.select(*TRIP, *(f"partner_{name}" for name in TRIP), (F.col("shared_seconds") / 60).alias("shared_minutes"))


# Reference SQL (DuckDB) over the trip facts `fact`.
POOLABLE_TRIPS_SQL = """
WITH pairs AS (
  SELECT a.service_type, a.vendorid, a.pickup_datetime, b.service_type AS partner_service_type, b.vendorid AS partner_vendorid,
    b.pickup_datetime AS partner_pickup_datetime,
    date_diff('second', greatest(a.pickup_datetime, b.pickup_datetime), least(a.dropoff_datetime, b.dropoff_datetime)) / 60.0 AS shared_minutes
  FROM fact a JOIN fact b ON a.pickup_locationid = b.pickup_locationid AND a.dropoff_borough = b.dropoff_borough
    AND a.pickup_datetime < b.dropoff_datetime AND b.pickup_datetime < a.dropoff_datetime
    AND (a.service_type, a.vendorid, a.pickup_datetime) <> (b.service_type, b.vendorid, b.pickup_datetime)
  WHERE a.dropoff_datetime > a.pickup_datetime AND b.dropoff_datetime > b.pickup_datetime)
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY service_type, vendorid, pickup_datetime
  ORDER BY shared_minutes DESC, partner_pickup_datetime, partner_service_type, partner_vendorid) = 1
"""


def base_activity_sessions(fhv: DataFrame) -> DataFrame:
    """Spells in which a dispatching base has trips under way with pauses of less than 30 minutes."""
    trips = fhv.withColumn("base", F.upper(F.trim("dispatching_base_num")))
    return activity_spells(trips, ["base"], "pickup_datetime", "dropoff_datetime").withColumnRenamed("rows", "trips")


# Reference SQL (DuckDB) for the spells of activity.
BASE_ACTIVITY_SESSIONS_SQL = """
WITH t AS (SELECT upper(trim(dispatching_base_num)) AS base, pickup_datetime AS a, COUNT(*) AS n,
             greatest(pickup_datetime, MAX(coalesce(dropoff_datetime, pickup_datetime))) AS b FROM fhv_trips GROUP BY 1, 2),
o AS (SELECT *, MAX(b) OVER (PARTITION BY base ORDER BY a ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until FROM t),
s AS (SELECT *, SUM(CASE WHEN a < until + INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (PARTITION BY base ORDER BY a ROWS UNBOUNDED PRECEDING) AS spell FROM o)
SELECT base, MIN(a) AS started_at, MAX(b) AS ended_at, CAST(SUM(n) AS BIGINT) AS trips FROM s GROUP BY base, spell
"""
