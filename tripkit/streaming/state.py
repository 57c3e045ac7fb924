"""Start-up of streams that keep their own state and timers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripkit.functions.columns import file_month, seconds

#: How long before the first instant of its month a file's rows may be picked up.
LATENESS = "2 days"
LATENESS_SECONDS = 2 * 86_400

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def own_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in the store that timers need; other streams keep theirs."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def arriving_files(spark: SparkSession, source: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """Rows of monthly Parquet files as they arrive in a folder."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def month_end(source_file: str) -> Column:
    """End of a file's month in seconds from 1970."""
    return seconds(file_month(source_file) + F.expr("interval 1 month"))


def with_clock(rows: DataFrame, at: Column) -> DataFrame:
    """Let event time, in seconds from 1970, follow the files that have arrived.

    Pickup times can't do that: some lie decades ahead and would make all later trips
    late. Rows of another file with the same clock still count.
    """
    return rows.withColumn("_clock", F.timestamp_seconds(at + 1)).withWatermark("_clock", "1 second")


def started(rows: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder, each exactly once."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)
