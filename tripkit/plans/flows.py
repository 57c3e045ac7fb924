"""Where taxis go: a day's profile per zone, the importance of zones, and revenue with all its subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripkit.functions.columns import month_start
from tripkit.operators.zones import known_zones
from tripkit.sinks.files import snapshot


def zone_days(fact: DataFrame) -> DataFrame:
    """One row per pickup zone and day, with an array of its hours that had trips.

    Trips are summed per hour first, so a row gathers 24 entries at most.
    """
    day, hour = F.to_date("pickup_datetime"), F.hour("pickup_datetime")
    zone = [F.col("pickup_locationid"), day.alias("day"), F.col("pickup_borough").alias("borough"), F.col("pickup_zone").alias("zone")]
    hours = fact.groupBy(*zone, hour.alias("hour")).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("amount"))
    return hours.groupBy("pickup_locationid", "day", "borough", "zone").agg(F.array_sort(F.collect_list(F.struct("hour", "trips", "amount"))).alias("hours"))


def with_day_totals(days: DataFrame) -> DataFrame:
    """Add each day's trips and busiest hour, the earliest if several tie, read from its nested hours."""
    trips = F.aggregate("hours", F.lit(0).cast("bigint"), lambda total, hour: total + hour["trips"])
    busiest = F.array_max(F.transform("hours", lambda hour: F.struct(hour["trips"], -hour["hour"], hour["hour"].alias("hour"))))["hour"]
    return days.withColumns({"trips": trips, "busiest_hour": busiest})


# Reference SQL (DuckDB) over the trip facts `fact`; the hours' structs come as a list of rows.
ZONE_DAYS_SQL = """
WITH h AS (SELECT pickup_locationid, CAST(pickup_datetime AS DATE) AS day, pickup_borough AS borough, pickup_zone AS zone,
             CAST(hour(pickup_datetime) AS INT) AS hour, COUNT(*) AS trips, CAST(SUM(total_amount) AS DECIMAL(38, 9)) AS amount FROM fact GROUP BY ALL)
SELECT pickup_locationid, day, borough, zone, list({'hour': hour, 'trips': trips, 'amount': amount} ORDER BY hour) AS hours,
  CAST(SUM(trips) AS BIGINT) AS trips, arg_min(hour, ROW(-trips, hour)) AS busiest_hour
FROM h GROUP BY ALL
"""

SUBTOTAL_KEYS = ["pickup_borough", "pickup_zone", "month", "payment"]


def revenue_subtotals(fact: DataFrame) -> DataFrame:
    """Trips and revenue by borough, zone, month and payment type, with every subtotal up to the grand total.

    `level` names the keys that a row is summed by, so a missing payment type can be
    told from a subtotal over all of them. Zones only occur within their borough.
    Subtotals are added up from the finest groups, not from trips.
    """
    month, payment = month_start("pickup_datetime").alias("month"), F.col("payment_type_description").alias("payment")
    finest = fact.groupBy("pickup_borough", "pickup_zone", month, payment).agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
    places = ([], ["pickup_borough"], ["pickup_borough", "pickup_zone"])
    levels = [[F.col(key) for key in (*place, *months, *payments)] for place in places for months in ([], ["month"]) for payments in ([], ["payment"])]
    named = F.concat_ws("+", *(F.when(F.grouping(key) == 0, F.lit(key)) for key in SUBTOTAL_KEYS))
    sums = finest.groupingSets(levels, *SUBTOTAL_KEYS).agg(named.alias("level"), F.sum("n").alias("trips"), F.sum("amount").alias("total"))
    return sums.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *SUBTOTAL_KEYS, "trips", F.col("total").alias("amount"))


# Reference SQL (DuckDB) over the trip facts `fact`.
REVENUE_SUBTOTALS_SQL = """
WITH t AS (SELECT pickup_borough, pickup_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month, payment_type_description AS payment, total_amount FROM fact)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(pickup_borough) = 0 THEN 'pickup_borough' END, CASE WHEN grouping(pickup_zone) = 0 THEN 'pickup_zone' END,
         CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(payment) = 0 THEN 'payment' END), ''), 'all') AS level,
  pickup_borough, pickup_zone, month, payment, COUNT(*) AS trips, CAST(SUM(total_amount) AS DECIMAL(38, 9)) AS amount
FROM t GROUP BY ROLLUP (pickup_borough, pickup_zone), CUBE (month, payment)
"""


def zone_importance(fact: DataFrame, zones: DataFrame, follow: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """How often a taxi is found in each known zone if it always takes a trip that starts where it is.

    With probability 1 - `follow`, and where no trip starts, it goes to any zone at
    random instead. The trips are summed to shares between zones once; the shares are
    then applied again and again until no zone's importance changes by more than
    `precision` of itself.
    """
    by_start = Window.partitionBy("pickup_locationid")
    flows = fact.groupBy("pickup_locationid", "dropoff_locationid").agg(F.count("*").alias("n"))
    shares = snapshot(flows.select("pickup_locationid", "dropoff_locationid", (F.col("n") / F.sum("n").over(by_start)).alias("share")), "zone_flows")
    starts = shares.select(F.col("pickup_locationid").alias("LocationID")).distinct().withColumn("starts", F.lit(True))
    places = snapshot(known_zones(zones).select("LocationID", "Zone").join(starts, "LocationID", "left"), "zone_places")
    n = places.count()
    stranded = F.coalesce(F.sum(F.when(F.col("starts").isNull(), F.col("importance"))), F.lit(0.0)).alias("stranded")
    ranks = places.withColumn("importance", F.lit(1.0 / max(n, 1)))
    change, lost = 1.0, ranks.agg(stranded).first()[0]
    while n and change > precision:
        arriving = ranks.join(shares, ranks["LocationID"] == shares["pickup_locationid"]).groupBy("dropoff_locationid").agg(F.sum(F.col("importance") * F.col("share")).alias("arriving"))
        moved = ranks.join(arriving, ranks["LocationID"] == arriving["dropoff_locationid"], "left")
        importance = (1 - follow + follow * lost) / n + follow * F.coalesce("arriving", F.lit(0.0))
        ranks = snapshot(moved.select("LocationID", "Zone", "starts", F.col("importance").alias("before"), importance.alias("importance")), "zone_ranks")
        change, lost = ranks.agg(F.max(F.abs(F.col("importance") / F.col("before") - 1)), stranded).first()
    return ranks.select("LocationID", "Zone", "importance")
