"""tripkit: batch and streaming analytics for taxi and for-hire trip records on Spark.

The package ingests monthly trip files into a typed Parquet lake, publishes
plain, partitioned and clustered tables, stages and deduplicates trips,
joins them to the zone dimension and produces revenue and traffic reports,
data-quality checks and model scores. Everything runs on the DataFrame and
Spark SQL APIs; Python code runs inside tasks only for user-supplied models
and functions.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
