"""Trip warehouse jobs as callables of (spark, tables_dir); ``cab_export`` is the landed trip export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.operators.profile import table_counts
from strata.plans.warehouse import reports, star
from strata.session import run_dir
from strata.sinks.tables import export_tables


def _export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "cab_export.parquet"))


def _numbered(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return star.numbered_trips(_export(spark, tables_dir), *columns)


def datetime_dim_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.datetime_dim(_numbered(spark, tables_dir, "tpep_pickup_datetime", "tpep_dropoff_datetime"))


def passenger_count_dim_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.passenger_count_dim(_numbered(spark, tables_dir, "passenger_count"))


def trip_distance_dim_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.trip_distance_dim(_numbered(spark, tables_dir, "trip_distance"))


def rate_code_dim_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.rate_code_dim(_numbered(spark, tables_dir, "RatecodeID"))


def pickup_location_dim_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.pickup_location_dim(_numbered(spark, tables_dir, "pickup_latitude", "pickup_longitude"))


def dropoff_location_dim_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dropoff_location_dim(_numbered(spark, tables_dir, "dropoff_latitude", "dropoff_longitude"))


def payment_type_dim_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.payment_type_dim(_numbered(spark, tables_dir, "payment_type"))


def fact_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_table(_numbered(spark, tables_dir))


def analytics_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flattened star, one row per trip."""
    return star.analytics_rows(_numbered(spark, tables_dir))


def trip_warehouse_build_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number trips once, export all eight star tables under ``warehouse.<name>``; rows per table read back."""
    root = run_dir(spark, "trip-warehouse")
    trips = _numbered(spark, tables_dir)
    locations = export_tables(star.star_tables(trips), "warehouse", root)
    return table_counts({name: spark.read.parquet(path) for name, path in locations.items()}, "row_count")


def top_pickup_locations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent pickup coordinate pairs over all trips."""
    return reports.top_pickup_locations(star.distinct_trips(_export(spark, tables_dir)))


def trips_by_passenger_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per passenger count, most frequent first."""
    return reports.trips_by_passenger_count(star.distinct_trips(_export(spark, tables_dir)))


def avg_fare_by_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare per pickup hour."""
    return reports.avg_fare_by_hour(star.distinct_trips(_export(spark, tables_dir)))
