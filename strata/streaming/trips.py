"""Monthly trip files as a file stream: exactly-once landing into bronze, and hourly pickup counts per zone.

Both jobs read the landing folder with a declared schema (no inference pass), take one file per micro-batch (or as
many as a month comes in) and keep their progress in a checkpoint folder, so a stopped job restarted on the same checkpoint resumes where it
left off. ``trigger(availableNow=True)`` processes what has landed and stops, which suits scheduled runs; drop it
to run continuously.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from strata.functions.time import period_of_file

# Declared schema of a monthly trip file.
TRIP_FILE_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
        StructField("cbd_congestion_fee", DoubleType()),
        StructField("source_file", StringType()),
    ]
)

def read_trip_stream(
    spark: SparkSession, landing: str, schema: StructType = TRIP_FILE_SCHEMA, files_per_batch: int = 1
) -> DataFrame:
    """The landing folder's Parquet trip files as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def with_stream_lineage(trips: DataFrame) -> DataFrame:
    """Add ``ingestion_timestamp``, the landed file's path and its source period (``year``, ``month``)."""
    year, month = period_of_file("source_file")
    return trips.select(
        "*",
        F.current_timestamp().alias("ingestion_timestamp"),
        F.col("_metadata.file_path").alias("landed_path"),
        year.alias("year"),
        month.alias("month"),
    )


def land_bronze_stream(
    spark: SparkSession, landing: str, bronze: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Land every row unchanged, repeats kept, into Parquet under ``bronze`` partitioned by source year and
    month. The file sink commits each micro-batch in its metadata log together with the checkpoint, so readers of
    ``bronze`` see every landed row exactly once across stops and restarts."""
    writer = (
        with_stream_lineage(read_trip_stream(spark, landing, files_per_batch=files_per_batch))
        .writeStream.format("parquet")
        .partitionBy("year", "month")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(bronze)


def in_file_month(trips: DataFrame) -> DataFrame:
    """Rows whose pickup lies within the month named by their ``source_file``; all others are late."""
    year, month = period_of_file("source_file")
    pickup = F.col("tpep_pickup_datetime")
    return trips.filter((F.year(pickup) == year) & (F.month(pickup) == month))


def hourly_zone_counts(trips: DataFrame) -> DataFrame:
    """Counts per pickup zone and pickup hour (``window_start``) of the rows inside their file's month.

    Whether a row is late depends on the row alone, so files may land in any order and no watermark is needed.
    """
    pickup = F.col("tpep_pickup_datetime")
    hour_start = F.make_timestamp_ntz(
        F.year(pickup), F.month(pickup), F.dayofmonth(pickup), F.hour(pickup), F.lit(0), F.lit(0)
    )
    return (
        in_file_month(trips)
        .groupBy("PULocationID", hour_start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def count_hourly_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Stream hourly zone counts into ``output``. Each micro-batch counts its own rows and writes them to its own
    ``batch_id=<n>`` folder, replacing that folder if the batch is replayed after a failure, so no row counts twice;
    ``read_hourly_counts`` adds the batches up."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_zone_counts(batch).write.mode("overwrite").parquet(os.path.join(output, f"batch_id={batch_id}"))

    writer = (
        read_trip_stream(spark, landing, files_per_batch=files_per_batch)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final counts: for each (PULocationID, window_start) the sum over all batches."""
    return spark.read.parquet(output).groupBy("PULocationID", "window_start").agg(F.sum("trip_count").alias("trip_count"))


def bronze_file_counts(spark: SparkSession, bronze: str) -> DataFrame:
    """Rows landed per source file, read through the sink's commit log."""
    return spark.read.parquet(bronze).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
