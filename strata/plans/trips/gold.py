"""Gold trip star: one fact keyed by a hash id and four dimensions (date, zone, payment, rate code)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    PAYMENT_METHODS,
    RATE_CODE_DESCRIPTIONS,
    calendar_names,
    day_of_week,
    decode_with_default,
    hash_key,
    is_weekend,
)
from strata.operators.clean import distinct_values
from strata.plans.trips.silver import AMOUNTS, FEES, zone_lookup

# Columns hashed into trip_id, in order.
HASHED_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "total_amount",
]

FACT_COLUMNS = [
    "trip_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "RatecodeID",
    "VendorID",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    *AMOUNTS,
    *FEES,
    "total_special_fees",
    "tip_percentage",
    "year",
    "month",
]

GOLD_TABLES = ["fact_taxi_trips", "dim_date", "dim_zone", "dim_payment", "dim_rate_code"]


def fact_taxi_trips(published: DataFrame) -> DataFrame:
    """One row per published silver trip with its SHA-256 ``trip_id`` and source period.

    ``trip_id`` may repeat: trips that differ only outside the hashed columns share one, so never join on it.
    There is no date key; join ``dim_date`` on the pickup's date.
    """
    schema = published.schema
    key = hash_key([(c, schema[c].dataType) for c in HASHED_COLUMNS])
    return published.withColumn("trip_id", key).select(*FACT_COLUMNS)


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per pickup date observed in silver (gaps are not filled), with calendar attributes."""
    dates = distinct_values(silver, "pickup_date", "date")
    d = F.col("date")
    day_name, month_name = calendar_names(d)
    return dates.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name.alias("day_name"),
        month_name.alias("month_name"),
        is_weekend(d).alias("is_weekend"),
    )


def dim_zone(zones: DataFrame) -> DataFrame:
    """The zone lookup renamed, one row per location id (a repeated id keeps its first row by name)."""
    return zone_lookup(zones).select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def dim_payment(silver: DataFrame) -> DataFrame:
    """Observed payment codes with their method label (unknown codes are ``Other``)."""
    codes = distinct_values(silver, "payment_type")
    return codes.select("payment_type", decode_with_default("payment_type", PAYMENT_METHODS).alias("payment_method"))


def dim_rate_code(silver: DataFrame) -> DataFrame:
    """Observed rate codes with their description (unknown codes are ``Other``)."""
    codes = distinct_values(silver, "RatecodeID")
    return codes.select(
        "RatecodeID", decode_with_default("RatecodeID", RATE_CODE_DESCRIPTIONS).alias("rate_code_description")
    )


def gold_tables(published: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The five gold tables, built from the published silver trips (all periods) and the zone lookup."""
    return {
        "fact_taxi_trips": fact_taxi_trips(published),
        "dim_date": dim_date(published),
        "dim_zone": dim_zone(zones),
        "dim_payment": dim_payment(published),
        "dim_rate_code": dim_rate_code(published),
    }
