"""Small summaries of each monthly trip file, kept so that questions over many months need no old trips.

A summary is written once per source period, and replaced alone when the period is loaded again. Sketches of distinct keys
answer how many trips or routes any span of months holds; sketches of values tell when a month's amounts or distances no
longer look like those of the month before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.operators.compare import content_difference, distribution_distance, value_sketch
from strata.plans.trips.silver import with_source_period
from strata.sinks.files import write_periods

#: What makes a trip and a route.
DISTINCT_KEYS = {
    "approx_trip_keys": ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"],
    "approx_routes": ["PULocationID", "DOLocationID"],
}
#: Base-2 logarithm of the slots of a distinct-count sketch: a standard error of 0.8%.
SLOTS = 14
DRIFT = 0.15


def _placed(trips: DataFrame) -> DataFrame:
    """Trips with their source period; files whose name holds no month have none and are left out."""
    return with_source_period(trips).where("year is not null and month is not null")


def _summarised(trips: DataFrame, path: str, summaries: Sequence[Column]) -> None:
    write_periods(_placed(trips).groupBy("year", "month").agg(F.count("*").alias("row_count"), *summaries), path)


def store_key_sketches(trips: DataFrame, path: str) -> None:
    """Keep row counts and sketches of distinct trips and routes for each source period in ``trips``."""
    _summarised(trips, path, [F.hll_sketch_agg(F.xxhash64(*key), F.lit(SLOTS)).alias(name) for name, key in DISTINCT_KEYS.items()])


def span_cardinality(spark: SparkSession, path: str) -> DataFrame:
    """Rows, distinct trips and distinct routes of every span of stored periods, from the summaries alone.

    One row per pair of periods, from_period not after to_period (text yyyy-MM). A key found in several months counts once.
    """
    period = F.format_string("%04d-%02d", "year", "month")
    months = spark.read.parquet(path).withColumn("to_period", period)
    starts = months.select(F.col("to_period").alias("from_period"))
    spans = months.join(F.broadcast(starts), F.col("from_period") <= F.col("to_period"))  # one small row per month
    so_far = Window.partitionBy("from_period").orderBy("to_period")
    return spans.select(
        "from_period", "to_period",
        F.sum("row_count").over(so_far).alias("row_count"),
        *[F.hll_sketch_estimate(F.hll_union_agg(name).over(so_far)).alias(name) for name in DISTINCT_KEYS],
    )


def store_value_sketches(trips: DataFrame, path: str) -> None:
    """Keep counts and a sketch of every double column for each source period in ``trips``."""
    columns = [f.name for f in trips.schema if isinstance(f.dataType, DoubleType)]
    summary = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("value_count"), F.count_if(F.col(c).isNull()).alias("null_count"),
                 F.when(F.count(c) > 0, value_sketch(c)).alias("sketch"))
        for c in columns
    ])
    _summarised(trips, path, [summary.alias("columns")])


def value_drift(spark: SparkSession, path: str, threshold: float = DRIFT) -> DataFrame:
    """Compare every stored period's values with those of the period before: (year, month, column_name, value_count,
    null_count, distance, drifted).

    ``distance`` is the largest difference between the two shares of values at or below any number, within 0.01, and NULL if
    one of the periods has no values. A lasting change shows only in its first month. The first period has no rows.
    """
    stored = spark.read.parquet(path).select("year", "month", F.inline("columns"))
    in_time = Window.partitionBy("column_name").orderBy("year", "month")
    paired = stored.withColumns({"before": F.lag("sketch").over(in_time), "place": F.row_number().over(in_time)}).where("place > 1")
    key = ["year", "month", "column_name"]
    return paired.join(distribution_distance(paired, key, "sketch", "before"), key, "left").select(
        *key, "value_count", "null_count", "distance", (F.col("distance") > threshold).alias("drifted")
    )


def served_content_check(spark: SparkSession, built: str, served: str) -> DataFrame:
    """Compare the stored trip fact with its served copy, row by row where a source period's checksums differ."""
    return content_difference(spark.read.parquet(built), spark.read.parquet(served), ["year", "month"])
