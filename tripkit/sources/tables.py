"""The trip tables as a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLES = ("green_trips", "yellow_trips", "fhv_trips", "fhvhv_trips", "zone_lookup")


class TripTables:
    """Reads the named trip tables under one root folder (``{root}/{name}.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def green(self) -> DataFrame:
        return self.read("green_trips")

    def yellow(self) -> DataFrame:
        return self.read("yellow_trips")

    def fhv(self) -> DataFrame:
        return self.read("fhv_trips")

    def fhvhv(self) -> DataFrame:
        return self.read("fhvhv_trips")

    def zones(self) -> DataFrame:
        return self.read("zone_lookup")

    def trips(self, service: str) -> DataFrame:
        return self.read(f"{service}_trips")
