"""Analytic queries over the trip star.

Fact and per-trip dimension share one key and one row per trip, so a fact-preserving join on the id attaches the
trip's own attribute. The queries below therefore aggregate trip rows directly; no trip ids are needed for
counts and means, and the plans skip the numbering step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.star import top_k_by_count


def trips_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Trips per passenger count (NULL is its own group), most frequent first."""
    counts = trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trip_count"))
    return counts.orderBy(F.col("trip_count").desc(), F.col("passenger_count").asc_nulls_last())


def avg_fare_by_hour(trips: DataFrame) -> DataFrame:
    """Mean fare (non-NULL fares, negatives included) per pickup hour; an unparsed pickup is its own group."""
    per_hour = trips.groupBy(F.hour("tpep_pickup_datetime").alias("pickup_hour")).agg(
        F.avg("fare_amount").alias("avg_fare")
    )
    return per_hour.orderBy(F.col("pickup_hour").asc_nulls_last())


def top_pickup_locations(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent exact pickup coordinate pairs; ties go to lower latitude, then longitude."""
    return top_k_by_count(flat, ["pickup_latitude", "pickup_longitude"], k, "pickup_location_count")
