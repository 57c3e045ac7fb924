"""Intermediate results kept in the session's shared folder, and the size of what tasks hand to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripkit.session import run_folder


#: Bytes of rows that a Python worker gets at once.
BATCH_BYTES = 16_000_000


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by size, since texts differ too much for a number of rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(frame: DataFrame, kind: str) -> DataFrame:
    """Write a frame as Parquet under the shared folder and read it back.

    The copy ends the lineage, so a lost executor costs a reread and not a
    recomputation, and its size on disk lets Spark choose joins from facts.
    """
    spark = frame.sparkSession
    path = run_folder(spark, kind)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
