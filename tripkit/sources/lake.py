"""Parquet lake readers: single tables, globs and month-pruned scans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A self-describing Parquet scan; ``df.schema`` exposes its types."""
    return spark.read.parquet(path)


def read_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Every file matching a Hadoop glob such as ``root/green/*/*``, in one scan."""
    return spark.read.parquet(pattern)


def period_folder(root: str, service: str, year: int, month: int) -> str:
    """The folder of one period in a ``{root}/{service}/{YYYY}/{MM}/`` lake."""
    return f"{root.rstrip('/')}/{service}/{year:04d}/{month:02d}"


def read_period_folders(spark: SparkSession, root: str, service: str, year: int, months: Iterable[int]) -> DataFrame:
    """Read only the requested period folders of a ``{service}/{YYYY}/{MM}/`` lake;
    other folders are never listed or opened."""
    paths = [period_folder(root, service, year, m) for m in months]
    return spark.read.parquet(*paths)


def read_lake_months(spark: SparkSession, lake: str, year: int, months: Iterable[int]) -> DataFrame:
    """Read requested months of a Hive-style lake partitioned by ``year`` and ``month``.

    The filter is on partition columns only, so Spark prunes whole folders.
    """
    months = [int(m) for m in months]
    return spark.read.parquet(lake).where((F.col("year") == int(year)) & F.col("month").isin(months))
