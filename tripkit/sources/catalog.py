"""Catalog tables and views: external tables over files, seeds, registered sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.session import table_path


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def external_table(spark: SparkSession, name: str, location: str, fmt: str = "csv", options: Mapping[str, str] | None = None) -> DataFrame:
    """Create or replace a table over existing files without copying them.

    CSV tables read every column as text unless a schema is given elsewhere.
    """
    opts = {}
    if fmt == "csv":
        opts.update({"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    opts.update(options or {})
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=location, source=fmt, **opts)
    return spark.table(name)


def register_source(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Declare existing data as a named catalog table (replacing an older declaration)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a declared source or an earlier model by its catalog name."""
    return spark.table(name)


def replace_view(spark: SparkSession, name: str, query: str | DataFrame) -> DataFrame:
    """Keep a model as a view: SQL text over catalog tables becomes a stored view that
    other sessions see, a DataFrame becomes a temporary view. No data is copied."""
    if isinstance(query, str):
        spark.catalog.dropTempView(name)
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    else:
        query.createOrReplaceTempView(name)
    return spark.table(name)


def load_seed(spark: SparkSession, csv_path: str, name: str, column_types: Mapping[str, str]) -> DataFrame:
    """Load a small lookup CSV as a typed table.

    Fields are read as text so literal words such as 'NA' or 'N/A' survive;
    only an empty field is NULL. Listed columns are then cast to their types.
    """
    raw = (
        spark.read.option("header", "true")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(csv_path)
    )
    typed = raw.select(*[
        F.col(c).cast(column_types[c]).alias(c) if c in column_types else F.col(c) for c in raw.columns
    ])
    typed.write.mode("overwrite").option("path", table_path(spark, name)).saveAsTable(name)
    return spark.table(name)
