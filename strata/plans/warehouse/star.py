"""The positional trip star.

Every dimension holds one row per trip and every id equals the trip's ``trip_id``: trips are numbered
0..n-1 without gaps in export order after repeated records are removed. All eight tables are projections of
one numbered DataFrame, so building them costs one deduplication and one numbering, and joining them back on
their ids is a 1:1 match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import PAYMENT_TYPE_NAMES, RATE_CODE_NAMES, decode_or_null, parse_exact_timestamp, weekday
from strata.operators.star import flatten_star, with_dense_id

AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]
ORDER_COLUMN = "export_seq"

#: The eight tables and the column that numbers their rows.
IDS = {
    "datetime_dim": "datetime_id",
    "passenger_count_dim": "passenger_count_id",
    "trip_distance_dim": "trip_distance_id",
    "rate_code_dim": "rate_code_id",
    "pickup_location_dim": "pickup_location_id",
    "dropoff_location_dim": "dropoff_location_id",
    "payment_type_dim": "payment_type_id",
    "fact_table": "trip_id",
}


def parsed_export(export: DataFrame) -> DataFrame:
    """Export records with both times parsed (exact ``yyyy-MM-dd HH:mm:ss`` text, else NULL)."""
    return export.withColumns(
        {
            "tpep_pickup_datetime": parse_exact_timestamp("tpep_pickup_datetime"),
            "tpep_dropoff_datetime": parse_exact_timestamp("tpep_dropoff_datetime"),
        }
    )


def distinct_trips(export: DataFrame) -> DataFrame:
    """Records equal in every column but the export position (NULLs equal) count once, at their first position.

    An aggregate keyed by all other columns with ``min(export_seq)``; map-side partial aggregation folds a
    heavily repeated record before the shuffle.
    """
    parsed = parsed_export(export)
    others = [c for c in parsed.columns if c != ORDER_COLUMN]
    firsts = parsed.groupBy(*others).agg(F.min(ORDER_COLUMN).alias(ORDER_COLUMN))
    return firsts.select(ORDER_COLUMN, *others)


def numbered_trips(export: DataFrame, *columns: str) -> DataFrame:
    """Distinct trips numbered 0..n-1 in ascending export order as ``trip_id``, with ``columns`` or else all of them."""
    trips = distinct_trips(export)
    return with_dense_id(trips.select(ORDER_COLUMN, *columns) if columns else trips, "trip_id", ORDER_COLUMN)


def datetime_dim(trips: DataFrame) -> DataFrame:
    """Both timestamps with hour, day, month, year and weekday (Monday = 0)."""

    def parts(prefix: str, col: str) -> list:
        c = F.col(col)
        return [
            F.hour(c).alias(f"{prefix}_hour"),
            F.dayofmonth(c).alias(f"{prefix}_day"),
            F.month(c).alias(f"{prefix}_month"),
            F.year(c).alias(f"{prefix}_year"),
            weekday(c).alias(f"{prefix}_weekday"),
        ]

    return trips.select(
        F.col("trip_id").alias("datetime_id"),
        "tpep_pickup_datetime",
        *parts("pickup", "tpep_pickup_datetime"),
        "tpep_dropoff_datetime",
        *parts("dropoff", "tpep_dropoff_datetime"),
    )


def passenger_count_dim(trips: DataFrame) -> DataFrame:
    return trips.select(F.col("trip_id").alias("passenger_count_id"), "passenger_count")


def trip_distance_dim(trips: DataFrame) -> DataFrame:
    return trips.select(F.col("trip_id").alias("trip_distance_id"), "trip_distance")


def rate_code_dim(trips: DataFrame) -> DataFrame:
    """Rate code with its name; unknown codes and NULL give a NULL name."""
    return trips.select(
        F.col("trip_id").alias("rate_code_id"),
        "RatecodeID",
        decode_or_null("RatecodeID", RATE_CODE_NAMES).alias("rate_code_name"),
    )


def pickup_location_dim(trips: DataFrame) -> DataFrame:
    return trips.select(F.col("trip_id").alias("pickup_location_id"), "pickup_latitude", "pickup_longitude")


def dropoff_location_dim(trips: DataFrame) -> DataFrame:
    return trips.select(F.col("trip_id").alias("dropoff_location_id"), "dropoff_latitude", "dropoff_longitude")


def payment_type_dim(trips: DataFrame) -> DataFrame:
    """Payment type with its name; unknown codes (0, 7, ...) and NULL give a NULL name."""
    return trips.select(
        F.col("trip_id").alias("payment_type_id"),
        "payment_type",
        decode_or_null("payment_type", PAYMENT_TYPE_NAMES).alias("payment_type_name"),
    )


def fact_table(trips: DataFrame) -> DataFrame:
    """Trip id, vendor, the seven dimension ids (all equal to the trip id), flag and the seven amounts.

    The ids are aliases of ``trip_id``: the per-trip dimensions share the fact's key, so no join is needed.
    """
    t = F.col("trip_id")
    return trips.select(
        "trip_id",
        "VendorID",
        t.alias("datetime_id"),
        t.alias("passenger_count_id"),
        t.alias("trip_distance_id"),
        t.alias("rate_code_id"),
        "store_and_fwd_flag",
        t.alias("pickup_location_id"),
        t.alias("dropoff_location_id"),
        t.alias("payment_type_id"),
        *AMOUNTS,
    )


BUILDERS = {
    "datetime_dim": datetime_dim,
    "passenger_count_dim": passenger_count_dim,
    "trip_distance_dim": trip_distance_dim,
    "rate_code_dim": rate_code_dim,
    "pickup_location_dim": pickup_location_dim,
    "dropoff_location_dim": dropoff_location_dim,
    "payment_type_dim": payment_type_dim,
    "fact_table": fact_table,
}


def star_tables(trips: DataFrame) -> dict[str, DataFrame]:
    """All eight star tables from numbered trips."""
    return {name: build(trips) for name, build in BUILDERS.items()}


ANALYTICS_COLUMNS = [
    "trip_id",
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_name",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "payment_type_name",
    *AMOUNTS,
]


def analytics_table(tables: dict[str, DataFrame]) -> DataFrame:
    """The stored star flattened back into one wide table: each fact row with its row of all seven dimensions."""
    dims = {key: tables[name] for name, key in IDS.items() if name != "fact_table"}
    return flatten_star(tables["fact_table"], "trip_id", dims, ANALYTICS_COLUMNS)


def analytics_rows(trips: DataFrame) -> DataFrame:
    """The flattened table read straight from numbered trips: every dimension row is the trip's own row, so
    the seven id joins reduce to this projection."""
    return trips.select(
        "trip_id",
        "VendorID",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        decode_or_null("RatecodeID", RATE_CODE_NAMES).alias("rate_code_name"),
        "pickup_latitude",
        "pickup_longitude",
        "dropoff_latitude",
        "dropoff_longitude",
        decode_or_null("payment_type", PAYMENT_TYPE_NAMES).alias("payment_type_name"),
        *AMOUNTS,
    )
