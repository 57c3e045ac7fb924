"""Keep trip facts and the revenue mart up to date as monthly files arrive.

Trips are kept by month of pickup. An arrival touches the months that its trips
were picked up in: their kept trips, facts and mart rows are computed again and
replaced, and all other months stay as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.dedup import dedup_on_pickup
from tripkit.plans import core, staging
from tripkit.schemas import TIME_COLUMNS
from tripkit.sinks.files import snapshot
from tripkit.sinks.tables import replace_partitions

MART_KEY = ["revenue_zone", "revenue_month", "service_type"]


def _month(column: str):
    """The month as text; trips without a pickup time have a month of their own, which can be asked for like others."""
    return F.coalesce(F.substring(F.col(column).cast("string"), 1, 7), F.lit("none")).alias("pickup_month")


class RevenueMart:
    """The tables of one mart; their names begin with `prefix`."""

    def __init__(self, spark: SparkSession, prefix: str, zones: DataFrame):
        self.spark, self.zones = spark, zones
        self.kept = {service: f"{prefix}_{service}_trips" for service in ("green", "yellow")}
        self.facts, self.mart = f"{prefix}_facts", f"{prefix}_mart"

    def _replace(self, rows: DataFrame, table: str, months: list[str]) -> DataFrame:
        """Store the rows of these months and return them as stored."""
        emptied = []
        if self.spark.catalog.tableExists(table):
            rows = snapshot(rows, table)  # the table can't be read while it is written
            emptied = [(month,) for month in months]
        replace_partitions(rows, table, ["pickup_month"], emptied)
        return self.spark.table(table).where(F.col("pickup_month").isin(months))

    def arrive(self, green: DataFrame, yellow: DataFrame, label: str) -> DataFrame:
        """Take in raw trips of both services and return the mart.

        Mart rows that are new or have another value than before get `label` as their
        `last_changed`. Taking in the same trips again changes nothing.
        """
        arrived = {"green": green, "yellow": yellow}
        times = {service: TIME_COLUMNS[service] for service in arrived}
        months = sorted({row[0] for service, trips in arrived.items() for row in trips.select(_month(times[service][0])).distinct().collect()})
        staged = {}
        for service, trips in arrived.items():
            pickup, dropoff = times[service]
            trips = trips.where("VendorID is not null").withColumn("pickup_month", _month(pickup))
            if self.spark.catalog.tableExists(self.kept[service]):
                trips = trips.unionByName(self.spark.table(self.kept[service]).where(F.col("pickup_month").isin(months)))
            # each month's rows are gathered, so that it has few files here and among the facts
            trips = dedup_on_pickup(trips, pickup, dropoff).hint("rebalance", F.col("pickup_month"))
            kept = self._replace(trips, self.kept[service], months)
            staged[service] = staging.typed_trips(kept, service)
        facts = core.fact_trips(staged["green"], staged["yellow"], self.zones).withColumn("pickup_month", _month("pickup_datetime"))
        facts = self._replace(facts, self.facts, months)
        mart = core.monthly_zone_revenue(facts).withColumn("pickup_month", _month("revenue_month"))
        values = F.struct(*(name for name in mart.columns if name not in (*MART_KEY, "pickup_month")))
        mart = mart.withColumn("_values", values)
        if self.spark.catalog.tableExists(self.mart):
            before = self.spark.table(self.mart).where(F.col("pickup_month").isin(months)).select(*MART_KEY, values.alias("_before"), F.col("last_changed").alias("_changed"))
            same = [F.col(f"m.{key}").eqNullSafe(F.col(f"b.{key}")) for key in MART_KEY]
            mart = mart.alias("m").join(before.alias("b"), same, "left").select("m.*", "_before", "_changed")
            changed = F.when(F.col("_changed").isNotNull() & F.col("_values").eqNullSafe(F.col("_before")), F.col("_changed")).otherwise(label)
            mart = mart.withColumn("last_changed", changed).drop("_before", "_changed", "_values")
        else:
            mart = mart.withColumn("last_changed", F.lit(label)).drop("_values")
        self._replace(mart, self.mart, months)
        return self.spark.table(self.mart).drop("pickup_month")
