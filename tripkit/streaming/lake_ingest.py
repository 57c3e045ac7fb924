"""Continuously ingest monthly CSV files into the typed Parquet lake.

A file stream picks up new files in the landing folder; each micro-batch is
cast to the service schema, tagged with the file's year and month and
appended to the lake partitioned by year and month. The Parquet file sink
commits each batch in its metadata log together with the checkpoint, so a
restarted query neither loses nor doubles a file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tripkit.operators.conform import conform
from tripkit.schemas import schema_for
from tripkit.sources.csv import TEXT_OPTIONS, with_file_period


def start_lake_ingest(spark: SparkSession, landing: str, lake: str, checkpoint: str, service: str = "green",
                      files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops after the files present."""
    schema = schema_for(service)
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    stream = (
        spark.readStream.schema(text_schema)
        .options(**TEXT_OPTIONS)
        .option("pathGlobFilter", "*.csv.gz")
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(landing)
    )
    typed = with_file_period(conform(stream, schema, on_error="fail"))
    writer = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("year", "month")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(lake)


def read_lake(spark: SparkSession, lake: str):
    """The lake as committed by the stream (only files in the sink's log are read)."""
    return spark.read.parquet(lake)
