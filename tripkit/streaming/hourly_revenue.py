"""Hourly revenue and trip counts per pickup zone, maintained while trips stream in.

The running totals live in the streaming state store, keyed by (hour, zone);
no watermark is set, because late trips must still count. Each micro-batch
emits only the keys it changed (update mode) and writes them to a change log
partitioned by batch id, overwriting that batch's partition, so a replayed
batch after a restart replaces itself instead of counting twice. The current
result is the latest logged version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripkit.functions.columns import hour_start, money
from tripkit.plans.reports import HOURLY_SINCE


def start_hourly_revenue(spark: SparkSession, source: str, schema: StructType, log: str, checkpoint: str,
                         pickup: str = "tpep_pickup_datetime", since: str = HOURLY_SINCE,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files arriving in ``source``."""
    trips = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    totals = (
        trips.where(F.col(pickup) >= F.lit(since).cast("timestamp_ntz"))
        .groupBy(hour_start(pickup).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(F.sum(money("total_amount")).alias("amount"), F.count(F.lit(1)).alias("number_records"))
    )

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(log)
        )

    writer = totals.writeStream.outputMode("update").foreachBatch(log_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact_log(spark: SparkSession, log: str, target: str) -> None:
    """Write the latest change of each key to a new folder, which a restarted stream can go on with.

    Run it while the stream is stopped; batch ids are kept, so later changes still win.
    """
    changes = spark.read.parquet(log)
    latest = changes.groupBy("hour", "zone").agg(F.max("batch_id").alias("batch_id"), F.max_by(F.struct("amount", "number_records"), "batch_id").alias("v"))
    latest.select("hour", "zone", "v.*", "batch_id").repartition("batch_id").write.partitionBy("batch_id").parquet(target)


def current_hourly_revenue(spark: SparkSession, log: str) -> DataFrame:
    """The latest totals per (hour, zone) from the change log."""
    changes = spark.read.parquet(log)
    latest = changes.groupBy("hour", "zone").agg(
        F.max_by(F.struct("amount", "number_records"), "batch_id").alias("v")
    )
    return latest.select("hour", "zone", F.col("v.amount").alias("amount"), F.col("v.number_records").alias("number_records"))
