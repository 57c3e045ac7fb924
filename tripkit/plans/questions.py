"""Ad-hoc questions over trips, with the literals of the original questions as defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripkit.functions.columns import duration_hours, parse_timestamp


def _ts(text: str):
    return F.lit(text).cast("timestamp_ntz")


def _next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def count_rows(df: DataFrame, name: str = "trips") -> DataFrame:
    """One row with the number of rows (0 on empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def trips_within_day(trips: DataFrame, day: str = "2019-01-15", pickup: str = "lpep_pickup_datetime",
                     dropoff: str = "lpep_dropoff_datetime") -> DataFrame:
    """Trips picked up after 23:59:59 of the day before and dropped off before the next midnight."""
    before = (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat() + " 23:59:59"
    after = _next_day(day) + " 00:00:00"
    return count_rows(trips.where((F.col(pickup) > _ts(before)) & (F.col(dropoff) < _ts(after))))


def longest_distance_day(trips: DataFrame, pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """The pickup date whose longest trip is longest, with that distance.

    A top-1 over per-day maxima (NULL maxima last, earliest date on ties).
    """
    per_day = trips.groupBy(F.to_date(pickup).alias("day")).agg(F.max("trip_distance").alias("max_distance"))
    return per_day.orderBy(F.col("max_distance").desc_nulls_last(), F.col("day").asc_nulls_last()).limit(1)


def trips_by_passenger_count(trips: DataFrame, day: str = "2019-01-01", counts=(2, 3),
                             pickup: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips picked up on ``day`` per passenger count, for the listed counts.

    The day is a half-open range on the timestamp, so the Parquet scan gets
    the predicate pushed down.
    """
    lo, hi = _ts(day + " 00:00:00"), _ts(_next_day(day) + " 00:00:00")
    kept = trips.where((F.col(pickup) >= lo) & (F.col(pickup) < hi) & F.col("passenger_count").isin(list(counts)))
    return kept.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))


def top_tip_dropoff_zone(trips: DataFrame, zones: DataFrame, pickup_zone: str = "Birch Gardens") -> DataFrame:
    """For trips from an exactly named pickup zone, the dropoff zone name with the largest single tip."""
    pu = zones.where(F.col("Zone") == F.lit(pickup_zone)).select(F.col("LocationID").alias("__pu"))
    do = zones.select(F.col("LocationID").alias("__do"), F.col("Zone").alias("do_zone"))
    best = (
        trips.join(pu, F.col("PULocationID") == F.col("__pu"), "left_semi")
        .join(do, F.col("DOLocationID") == F.col("__do"), "inner")
        .groupBy("do_zone")
        .agg(F.max("tip_amount").alias("max_tip"))
    )
    return best.orderBy(F.col("max_tip").desc_nulls_last(), F.col("do_zone").asc()).limit(1).select("max_tip", "do_zone")


def trips_missing_locations(trips: DataFrame) -> DataFrame:
    """Trips with neither a pickup nor a dropoff location."""
    return count_rows(trips.where(F.col("PULocationID").isNull() & F.col("DOLocationID").isNull()))


def bases_in_period(trips: DataFrame, lo: str = "2019-01-01 00:00:00", hi: str = "2019-03-31 00:00:00",
                    day_column: str | None = None) -> DataFrame:
    """Distinct affiliated bases of trips dropped off between ``lo`` and ``hi``, both included.

    On a table partitioned by dropoff date, pass ``day_column``: the matching
    date range is added so Spark reads only those day partitions.
    """
    cond = F.col("dropoff_datetime").between(_ts(lo), _ts(hi))
    if day_column:
        cond = cond & F.col(day_column).between(F.lit(lo[:10]).cast("date"), F.lit(hi[:10]).cast("date"))
    return trips.where(cond).select("Affiliated_base_number").distinct()


def trips_started_on_day(trips: DataFrame, day: str = "2021-06-15", pickup: str = "pickup_datetime") -> DataFrame:
    """Trips picked up within the half-open day; pickup text is parsed first."""
    ts = parse_timestamp(pickup)
    lo, hi = _ts(day + " 00:00:00"), _ts(_next_day(day) + " 00:00:00")
    return count_rows(trips.where((ts >= lo) & (ts < hi)))


def longest_trip_hours(trips: DataFrame) -> DataFrame:
    """The longest duration in hours over trips with both times (text parsed first)."""
    hours = duration_hours(parse_timestamp("pickup_datetime"), parse_timestamp("dropoff_datetime"))
    return trips.agg(F.max(hours).alias("max_duration_hours"))


def count_distinct_bases(trips: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL affiliated bases."""
    return trips.agg(F.count_distinct("Affiliated_base_number").alias("distinct_bases"))


def approx_distinct_bases(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct affiliated bases."""
    return trips.agg(F.approx_count_distinct("Affiliated_base_number", rsd).alias("approx_distinct_bases"))


def approx_active_bases_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct dispatching bases per pickup month."""
    from tripkit.functions.columns import month_start

    return trips.groupBy(month_start("pickup_datetime").alias("pickup_month")).agg(
        F.approx_count_distinct("dispatching_base_num", rsd).alias("active_bases")
    )


def select_distinct_bases(trips: DataFrame) -> DataFrame:
    """Distinct affiliated base codes; NULL is one row."""
    return trips.select("Affiliated_base_number").distinct()


def trip_durations(trips: DataFrame) -> DataFrame:
    """Every trip with its duration in fractional hours."""
    return trips.select(
        "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
        duration_hours("pickup_datetime", "dropoff_datetime").alias("duration_hours"),
    )


# Reference SQL (DuckDB) for the questions.
TRIPS_WITHIN_DAY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS trips FROM green_trips
WHERE lpep_pickup_datetime > TIMESTAMP '2019-01-14 23:59:59' AND lpep_dropoff_datetime < TIMESTAMP '2019-01-16 00:00:00'
"""
LONGEST_DISTANCE_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS day, MAX(trip_distance) AS max_distance
FROM green_trips GROUP BY 1 ORDER BY max_distance DESC NULLS LAST, day ASC LIMIT 1
"""
TRIPS_BY_PASSENGER_COUNT_SQL = """
SELECT passenger_count, CAST(COUNT(*) AS BIGINT) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00' AND lpep_pickup_datetime < TIMESTAMP '2019-01-02 00:00:00'
  AND passenger_count IN (2, 3)
GROUP BY passenger_count
"""
TOP_TIP_DROPOFF_ZONE_SQL = """
SELECT MAX(g.tip_amount) AS max_tip, dz.Zone AS do_zone
FROM green_trips g JOIN zone_lookup dz ON g.DOLocationID = dz.LocationID
WHERE g.PULocationID IN (SELECT LocationID FROM zone_lookup WHERE Zone = 'Birch Gardens')
GROUP BY dz.Zone ORDER BY max_tip DESC NULLS LAST, do_zone ASC LIMIT 1
"""
TRIPS_MISSING_LOCATIONS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS trips FROM fhv_trips WHERE PULocationID IS NULL AND DOLocationID IS NULL
"""
BASES_IN_PERIOD_SQL = """
SELECT DISTINCT Affiliated_base_number FROM fhv_trips
WHERE dropoff_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-03-31 00:00:00'
"""
_FHVHV_TIMES = """
WITH t AS (SELECT *,
  CASE WHEN regexp_full_match(trim(pickup_datetime), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN TRY_CAST(trim(pickup_datetime) AS TIMESTAMP) END AS pu,
  CASE WHEN regexp_full_match(trim(dropoff_datetime), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN TRY_CAST(trim(dropoff_datetime) AS TIMESTAMP) END AS dof
  FROM fhvhv_trips)
"""
TRIPS_STARTED_ON_DAY_SQL = _FHVHV_TIMES + """
SELECT CAST(COUNT(*) AS BIGINT) AS trips FROM t
WHERE pu >= TIMESTAMP '2021-06-15 00:00:00' AND pu < TIMESTAMP '2021-06-16 00:00:00'
"""
LONGEST_TRIP_HOURS_SQL = _FHVHV_TIMES + """
SELECT MAX(CAST(epoch(dof) - epoch(pu) AS DOUBLE) / 3600.0) AS max_duration_hours FROM t
"""
COUNT_DISTINCT_BASES_SQL = "SELECT CAST(COUNT(DISTINCT Affiliated_base_number) AS BIGINT) AS distinct_bases FROM fhv_trips"
SELECT_DISTINCT_BASES_SQL = "SELECT DISTINCT Affiliated_base_number FROM fhv_trips"
DURATION_HOURS_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropoff_datetime,
       CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE) / 3600.0 AS duration_hours
FROM fhv_trips
"""
