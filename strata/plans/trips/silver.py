"""Silver trips: exact repeats removed, validity-filtered, with calendar parts, duration, zones and fees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    day_of_week,
    duration_minutes,
    guarded_percent,
    is_weekend,
    period_of_file,
    sum_or_zero,
)
from strata.operators.clean import dedupe_in_ranges, filter_ranges, first_by
from strata.operators.star import join_roles

AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]
FEES = ["congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]
TRIP_KEY = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]

# Rows are compared, and written, in ranges of these columns.
TRIP_ORDER = ["source_file", *TRIP_KEY]

# Inclusive validity bounds of the silver filter; a NULL in any bounded column drops the row.
VALIDITY_BOUNDS = {
    "trip_distance": (0.0, None),
    "total_amount": (0.0, None),
    "trip_duration_minutes": (0.0, 1440.0),
}

SILVER_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pickup_date",
    "pickup_year",
    "pickup_month",
    "pickup_day",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "DOLocationID",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
    "payment_type",
    *AMOUNTS,
    *FEES,
    "total_special_fees",
    "tip_percentage",
]

# The published copy drops the pickup year/month/day and carries the source period instead.
PUBLISHED_COLUMNS = [c for c in SILVER_COLUMNS if c not in ("pickup_year", "pickup_month", "pickup_day")] + [
    "year",
    "month",
]


def zone_lookup(zones: DataFrame) -> DataFrame:
    """One row per LocationID: the row first by Borough, Zone, service_zone ascending, NULLs last."""
    return first_by(
        zones.where(F.col("LocationID").isNotNull()).select("LocationID", "Borough", "Zone", "service_zone"),
        ["LocationID"],
        ["Borough", "Zone", "service_zone"],
    )


def with_duration(df: DataFrame) -> DataFrame:
    """Add ``trip_duration_minutes`` from whole epoch seconds (wall clock read as UTC)."""
    dtype = df.schema["tpep_pickup_datetime"].dataType
    return df.withColumn(
        "trip_duration_minutes", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime", dtype)
    )


def with_source_period(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``year`` and ``month``: the source period named in the monthly file name."""
    year, month = period_of_file(file_col)
    return df.withColumns({"year": year, "month": month})


def clean_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver trips with their source period: every silver column plus ``source_file``, ``year`` and ``month``.

    Plan: one shuffle by ranges of source file and trip key, in which exact repeats are removed, a filter, then two
    broadcast lookups of the (size-checked) zone table, so the skewed pickup zones never shuffle. The rows of a source
    period come out in few tasks, ready to be written by period.
    """
    deduped = with_duration(dedupe_in_ranges(raw, TRIP_ORDER))
    valid = filter_ranges(deduped, VALIDITY_BOUNDS)
    pickup = F.col("tpep_pickup_datetime")
    dated = valid.withColumns(
        {
            "pickup_date": F.to_date(pickup),
            "pickup_year": F.year(pickup),
            "pickup_month": F.month(pickup),
            "pickup_day": F.dayofmonth(pickup),
            "pickup_hour": F.hour(pickup),
            "pickup_day_of_week": day_of_week(pickup),
            "is_weekend": is_weekend(pickup),
            "total_special_fees": sum_or_zero(*FEES),
            "tip_percentage": guarded_percent("tip_amount", "fare_amount"),
        }
    )
    zoned = join_roles(
        dated,
        zone_lookup(zones),
        "LocationID",
        {"pickup": "PULocationID", "dropoff": "DOLocationID"},
        {"Borough": "borough", "Zone": "zone", "service_zone": "service_zone"},
    )
    return with_source_period(zoned).select(*SILVER_COLUMNS, "source_file", "year", "month")


def silver_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """The 36 silver trip columns."""
    return clean_trips(raw, zones).select(*SILVER_COLUMNS)


def published_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """The published silver copy: without pickup year/month/day, stamped with the source period."""
    return clean_trips(raw, zones).select(*PUBLISHED_COLUMNS)


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Deduplicated raw trips the validity filter drops, each with the first check it fails.

    Reasons, in order: null_value (distance, total or duration NULL), negative_distance, negative_total,
    duration_out_of_range (below 0 or above 1440 minutes).
    """
    d = with_duration(dedupe_in_ranges(raw, TRIP_ORDER))
    dist, total, dur = F.col("trip_distance"), F.col("total_amount"), F.col("trip_duration_minutes")
    reason = (
        F.when(dist.isNull() | total.isNull() | dur.isNull(), F.lit("null_value"))
        .when(dist < 0, F.lit("negative_distance"))
        .when(total < 0, F.lit("negative_total"))
        .when((dur < 0) | (dur > 1440), F.lit("duration_out_of_range"))
    )
    return d.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("trip_duration_minutes")
