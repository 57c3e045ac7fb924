"""Reports for placing vehicles and quoting trips: peaks, shares, travel times and forecasts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.columns import duration_hours, hour_start, integral, month_start, parse_timestamp
from tripkit.operators.unions import tag

# How many weeks of its own counts an hour of the week needs to outweigh the zone's general pattern.
PATTERN_TRIPS = 4.0


def peak_trips_in_progress(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """The most trips under way at once per service and day, and when that was first reached.

    Pickups add one and dropoffs take one away. The changes are summed per second, then
    per day; a running total over the days says how many trips each day begins with, so
    that no more than one day's seconds are ever ordered together.
    """
    trips = tag(green_staged, "Green").unionByName(tag(yellow_staged, "Yellow")).where("dropoff_datetime > pickup_datetime")
    changes = trips.select("service_type", F.inline(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
    )))
    seconds = changes.groupBy("service_type", "at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    by_day = Window.partitionBy("service_type").orderBy("day")
    days = seconds.groupBy("service_type", "day").agg(F.sum("change").alias("change"))
    days = days.select(
        "service_type", "day", F.lead("day").over(by_day).alias("next_day"), F.sum("change").over(by_day).alias("left"),
        (F.sum("change").over(by_day) - F.col("change")).alias("carried"),
    )
    midnight = F.col("day").cast("timestamp_ntz")
    starts = days.select("service_type", midnight.alias("at"), F.col("carried").alias("change"), "day")
    within = Window.partitionBy("service_type", "day").orderBy("at")
    running = seconds.unionByName(starts).groupBy("service_type", "day", "at").agg(F.sum("change").alias("change"))
    running = running.withColumn("under_way", F.sum("change").over(within))
    peaks = running.groupBy("service_type", "day").agg(F.max("under_way").alias("peak_trips"), F.min_by("at", F.struct(-F.col("under_way"), F.col("at"))).alias("peak_at"))
    # days without a pickup or dropoff on which trips go on
    quiet = days.where((F.col("left") > 0) & (F.datediff("next_day", "day") > 1)).select(
        "service_type", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"), F.col("left").alias("peak_trips"),
    )
    return peaks.where("peak_trips > 0").unionByName(quiet.withColumn("peak_at", midnight))


# Reference SQL (DuckDB) over staged trips `trips` (service_type, pickup_datetime, dropoff_datetime).
PEAK_TRIPS_SQL = """
WITH t AS (SELECT * FROM trips WHERE dropoff_datetime > pickup_datetime),
days AS (SELECT DISTINCT service_type, CAST(UNNEST(generate_series(date_trunc('day', pickup_datetime),
           date_trunc('day', dropoff_datetime - INTERVAL 1 SECOND), INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM t),
points AS (SELECT service_type, day, day AS moment FROM days
           UNION SELECT service_type, date_trunc('day', pickup_datetime), pickup_datetime FROM t),
counted AS (SELECT p.service_type, p.day, p.moment, COUNT(*) AS n FROM points p JOIN t
            ON t.service_type = p.service_type AND t.pickup_datetime <= p.moment AND t.dropoff_datetime > p.moment GROUP BY ALL)
SELECT service_type, CAST(day AS DATE) AS day, CAST(MAX(n) AS BIGINT) AS peak_trips, arg_min(moment, ROW(-n, moment)) AS peak_at
FROM counted GROUP BY service_type, day
"""


def monthly_service_share(services: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Pickups per zone and month of each service, the taxis' share, and its change within twelve months.

    `services` maps yellow, green, fhv and fhvhv to trips with `PULocationID` and
    `pickup_datetime`, either of which may be text.
    """
    counts = None
    for name, trips in services.items():
        pickup = F.col("pickup_datetime")
        if dict(trips.dtypes)["pickup_datetime"] == "string":
            pickup = parse_timestamp(pickup)
        per_month = trips.groupBy(integral("PULocationID").alias("LocationID"), month_start(pickup).alias("month")).agg(F.count("*").alias("n"))
        per_month = per_month.where("month is not null").withColumn("service", F.lit(name))
        counts = per_month if counts is None else counts.unionByName(per_month)
    columns = [F.coalesce(F.sum(F.when(F.col("service") == name, F.col("n"))), F.lit(0)).cast("bigint").alias(f"{name}_trips") for name in services]
    per_zone = counts.groupBy("LocationID", "month").agg(*columns).join(zones.select("LocationID", "Zone"), "LocationID")
    taxis, everyone = F.col("yellow_trips") + F.col("green_trips"), sum(F.col(f"{name}_trips") for name in services)
    year_before = Window.partitionBy("LocationID").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    shares = per_zone.withColumn("taxi_share", taxis / everyone)
    return shares.select(
        "LocationID", "month", "Zone", *(f"{name}_trips" for name in services), "taxi_share",
        (F.col("taxi_share") - F.max("taxi_share").over(year_before)).alias("share_change"),
    )


# Reference SQL (DuckDB) for the shares of taxis and for-hire services.
MONTHLY_SERVICE_SHARE_SQL = r"""
WITH all_trips AS (
  SELECT 'y' AS s, PULocationID AS id, tpep_pickup_datetime AS t FROM yellow_trips
  UNION ALL SELECT 'g', PULocationID, lpep_pickup_datetime FROM green_trips
  UNION ALL SELECT 'f', PULocationID, pickup_datetime FROM fhv_trips
  UNION ALL SELECT 'h', CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?\d+(\.0*)?') THEN CAST(split_part(trim(PULocationID), '.', 1) AS BIGINT) END,
    CASE WHEN regexp_full_match(trim(pickup_datetime), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN TRY_CAST(trim(pickup_datetime) AS TIMESTAMP) END FROM fhvhv_trips),
m AS (SELECT z.LocationID, CAST(date_trunc('month', t) AS TIMESTAMP) AS month, z.Zone,
  COUNT(*) FILTER (WHERE s = 'y') AS yellow_trips, COUNT(*) FILTER (WHERE s = 'g') AS green_trips,
  COUNT(*) FILTER (WHERE s = 'f') AS fhv_trips, COUNT(*) FILTER (WHERE s = 'h') AS fhvhv_trips,
  COUNT(*) FILTER (WHERE s IN ('y', 'g')) / COUNT(*) AS taxi_share
  FROM all_trips JOIN zone_lookup z ON id = z.LocationID WHERE t IS NOT NULL GROUP BY ALL)
SELECT a.*, a.taxi_share - b.taxi_share AS share_change
FROM m a LEFT JOIN m b ON a.LocationID = b.LocationID AND b.month = a.month - INTERVAL 12 MONTH
"""


def zone_pair_travel(fact: DataFrame) -> DataFrame:
    """Typical minutes and price between each pair of zones, as exact percentiles.

    Each task first counts equal values, so a busy pair sends its distinct values only.
    """
    minutes = duration_hours("pickup_datetime", "dropoff_datetime") * 60
    return (
        fact.where("dropoff_datetime > pickup_datetime")
        .select("pickup_locationid", "dropoff_locationid", minutes.alias("minutes"), F.col("total_amount").cast("double").alias("total"))
        .groupBy("pickup_locationid", "dropoff_locationid")
        .agg(
            F.count("*").alias("trips"), F.percentile("minutes", 0.5).alias("median_minutes"),
            F.percentile("minutes", 0.9).alias("p90_minutes"), F.percentile("total", 0.5).alias("median_total"),
        )
    )


# Reference SQL (DuckDB) over the trip facts `fact`.
ZONE_PAIR_TRAVEL_SQL = """
SELECT pickup_locationid, dropoff_locationid, COUNT(*) AS trips,
  quantile_cont(date_diff('second', pickup_datetime, dropoff_datetime) / 60.0, 0.5) AS median_minutes,
  quantile_cont(date_diff('second', pickup_datetime, dropoff_datetime) / 60.0, 0.9) AS p90_minutes,
  quantile_cont(CAST(total_amount AS DOUBLE), 0.5) AS median_total
FROM fact WHERE dropoff_datetime > pickup_datetime GROUP BY 1, 2
"""


def _hour_of_week(hour):
    return F.weekday(hour) * 24 + F.hour(hour)


def train_zone_demand(pickups: DataFrame, zones: DataFrame, until: str, weeks: int = 52, recent_weeks: int = 8) -> DataFrame:
    """Expected pickups per zone and hour of the week, from pickups (LocationID, at) before `until`.

    An hour of the week counts by its own trips over the last `weeks`, drawn towards
    the zone's share of the city's weekly pattern where they are few. The level is
    that of the last `recent_weeks`.
    """
    end = F.lit(until).cast("timestamp_ntz")
    since = lambda n: end - F.expr(f"interval {7 * n} days")
    past = pickups.where((F.col("at") < end) & (F.col("at") >= since(weeks)))
    counts = past.groupBy("LocationID", _hour_of_week(F.col("at")).alias("hour_of_week")).agg(
        F.count("*").alias("n"), F.count_if(F.col("at") >= since(recent_weeks)).alias("recent"),
    )
    grid = zones.select("LocationID").withColumn("hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(167))))
    known = grid.join(counts, ["LocationID", "hour_of_week"], "left").fillna(0, ["n", "recent"])
    zone, hour, city = Window.partitionBy("LocationID"), Window.partitionBy("hour_of_week"), Window.partitionBy()
    general = F.try_divide(F.sum("n").over(zone) * F.sum("n").over(hour), F.sum("n").over(city))
    level = F.try_divide(F.sum("recent").over(city) / recent_weeks, F.sum("n").over(city) / weeks)
    expected = (F.col("n") + PATTERN_TRIPS) / (1 + F.try_divide(F.lit(PATTERN_TRIPS), general)) / weeks
    return known.select("LocationID", "hour_of_week", F.coalesce(expected * level, F.lit(0.0)).alias("rate"))


def forecast_zone_demand(model: DataFrame, pickups: DataFrame, zones: DataFrame, start: str, end: str) -> DataFrame:
    """Forecast and actual pickups for every zone and hour from `start` up to `end`, and those a week before `start`."""
    first, last = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    one_hour, week = F.expr("interval 1 hour"), F.expr("interval 7 days")
    hours = zones.select("LocationID", F.explode(F.sequence(first, last - one_hour, one_hour)).alias("hour"))
    actual = pickups.where((F.col("at") >= first - week) & (F.col("at") < last)).groupBy("LocationID", hour_start("at").alias("hour")).agg(F.count("*").alias("n"))
    before = actual.where(F.col("hour") < first).select("LocationID", _hour_of_week(F.col("hour")).alias("hour_of_week"), F.col("n").alias("week_before"))
    keyed = hours.withColumn("hour_of_week", _hour_of_week(F.col("hour")))
    joined = keyed.join(model, ["LocationID", "hour_of_week"], "left").join(actual, ["LocationID", "hour"], "left").join(before, ["LocationID", "hour_of_week"], "left")
    return joined.select(
        "LocationID", "hour", F.coalesce("n", F.lit(0)).alias("actual_pickups"), F.coalesce("rate", F.lit(0.0)).alias("forecast_pickups"),
        F.coalesce("week_before", F.lit(0)).alias("naive_pickups"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Root mean squared errors of the forecast and of repeating the week before, and both totals, in one row."""
    error = lambda column: F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual_pickups"), 2)))
    return forecast.agg(
        error("forecast_pickups").alias("rmse"), error("naive_pickups").alias("naive_rmse"),
        F.sum("forecast_pickups").alias("forecast_total"), F.sum("actual_pickups").alias("actual_total"),
    )
