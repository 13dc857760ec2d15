"""Check both star schemas for fact rows whose key finds no dimension row, or several."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import reference_counts
from strata.plans.racing import queries as racing
from strata.plans.trips.gold import gold_tables
from strata.plans.trips.silver import published_trips


def star_reference_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fact and key: fact rows with a null key, and those that match no, one or several dimension rows."""
    raw, zones = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("cab_trips", "cab_zones"))
    trips = gold_tables(published_trips(raw, zones), zones)
    zone = ("dim_zone", trips["dim_zone"], F.col("location_id"))
    same = {"PULocationID": F.col("PULocationID"), "DOLocationID": F.col("DOLocationID"),
            "payment_type": F.col("payment_type"), "RatecodeID": F.col("RatecodeID")}
    trip_counts = reference_counts(
        trips["fact_taxi_trips"],
        same | {"pickup_date": F.to_date("tpep_pickup_datetime")},
        {
            "PULocationID": zone,
            "DOLocationID": zone,
            "payment_type": ("dim_payment", trips["dim_payment"], F.col("payment_type")),
            "RatecodeID": ("dim_rate_code", trips["dim_rate_code"], F.col("RatecodeID")),
            "pickup_date": ("dim_date", trips["dim_date"], F.col("date")),
        },
    )
    frames = racing.frames(spark, tables_dir)
    race = F.concat(F.col("season").cast("string"), F.lit("/"), F.col("round").cast("string"))
    session_counts = reference_counts(
        frames.gold("fact_session_results"),
        {"race": race, "driver_id": F.col("driver_id"), "constructor_id": F.col("constructor_id")},
        {
            "race": ("dim_races", frames.gold("dim_races"), race),
            "driver_id": ("dim_drivers", frames.gold("dim_drivers"), F.col("driver_id")),
            "constructor_id": ("dim_constructors", frames.gold("dim_constructors"), F.col("constructor_id")),
        },
    )
    tagged = lambda counts, fact: counts.select(F.lit(fact).alias("fact"), "*")
    return tagged(trip_counts, "fact_taxi_trips").union(tagged(session_counts, "fact_session_results"))
