"""Trip lakehouse jobs as callables of (spark, tables_dir).

``tables_dir`` holds the landed tables as Parquet: ``cab_trips`` (monthly trip rows with their ``source_file``),
``cab_zones`` (zone lookup) and ``load_ledger`` (earlier period loads). Jobs that write layers do so in a new
folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.plans.trips import reports
from strata.plans.trips.gold import dim_date, dim_payment, dim_rate_code, dim_zone, fact_taxi_trips
from strata.plans.trips.control import load_requested, months_between
from strata.plans.trips.jobs import (
    TripLakehouse,
    backfill_periods,
    build_gold,
    build_silver,
    ingest_new_periods,
    init_ledger,
    publish_and_reconcile,
    read_silver,
    rebuild_period,
    restore_done_periods,
)
from strata.plans.trips.silver import published_trips, rejected_trips, silver_trips
from strata.plans.trips.summaries import span_cardinality, store_key_sketches
from strata.session import run_dir
from strata.sinks.files import write_partitioned


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "cab_trips")


def _zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table(spark, tables_dir, "cab_zones")


def _published(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_trips(_raw(spark, tables_dir), _zones(spark, tables_dir))


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_trips(_raw(spark, tables_dir), _zones(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_taxi_trips(_published(spark, tables_dir))


# ------------------------------------------------------------ star tables


def fact_taxi_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact: one row per published silver trip, hash trip id, source period."""
    return _fact(spark, tables_dir)


def dim_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension of observed pickup dates."""
    return dim_date(_silver(spark, tables_dir))


def dim_zone_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone dimension, one row per location id."""
    return dim_zone(_zones(spark, tables_dir))


def dim_payment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment dimension of observed payment codes."""
    return dim_payment(_silver(spark, tables_dir))


def dim_rate_code_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate code dimension of observed rate codes."""
    return dim_rate_code(_silver(spark, tables_dir))


# ------------------------------------------------------------ reports


def trip_kpis_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline trip metrics over the whole fact."""
    return reports.trip_kpis(_fact(spark, tables_dir))


def kpis_by_payment_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip metrics per payment code with its method label."""
    return reports.kpis_by_payment(_fact(spark, tables_dir))


def kpis_by_zone_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip metrics per pickup zone and per drop-off zone."""
    return reports.kpis_by_zone(_fact(spark, tables_dir), dim_zone(_zones(spark, tables_dir)))


def kpis_by_date_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip metrics per pickup date with day attributes."""
    return reports.kpis_by_date(_fact(spark, tables_dir))


def zone_daily_revenue_trend_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone and date, with trailing seven-day sums."""
    return reports.zone_daily_revenue_trend(_fact(spark, tables_dir), dim_zone(_zones(spark, tables_dir)))


def trip_duration_percentiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile trip duration per pickup borough and hour, from silver trips."""
    return reports.trip_duration_percentiles(_silver(spark, tables_dir))


def tip_percentage_by_payment_hour_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tip percentage and trips per payment method and pickup hour."""
    return reports.tip_percentage_by_payment_hour(_fact(spark, tables_dir))


def vendor_monthly_revenue_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per vendor and source period."""
    return reports.vendor_monthly_revenue(_fact(spark, tables_dir))


def zone_pair_flows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, revenue and mean duration per pickup/drop-off zone pair."""
    return reports.zone_pair_flows(_fact(spark, tables_dir))


def trip_id_repeats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash trip ids that occur more than once in the fact."""
    return reports.trip_id_repeats(_fact(spark, tables_dir))


def partition_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows per pickup year and month."""
    return reports.partition_counts(_silver(spark, tables_dir))


def hourly_demand_by_borough_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips per pickup date, hour and pickup borough."""
    return reports.hourly_demand_by_borough(_silver(spark, tables_dir))


def airport_trip_share_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source period, the share of silver trips touching an airport zone."""
    return reports.airport_trip_share(_published(spark, tables_dir))


def out_of_period_trips_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source period, silver trips picked up outside the file's month."""
    return reports.out_of_period_trips(_published(spark, tables_dir))


def trip_bronze_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the raw trips before cleaning."""
    return reports.trip_bronze_profile(_raw(spark, tables_dir))


def null_profile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every raw trip column."""
    return reports.raw_null_profile(_raw(spark, tables_dir))


def approx_trip_key_cardinality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trip keys beside the exact row count."""
    return reports.approx_trip_key_cardinality(_raw(spark, tables_dir))


def trip_span_cardinality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips and routes of every span of months, from one stored summary per month."""
    path = os.path.join(run_dir(spark, "trip-summaries"), "keys")
    store_key_sketches(_raw(spark, tables_dir), path)
    return span_cardinality(spark, path)


def invalid_trip_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows the validity filter rejects, with their reason, to a quarantine table; count per reason."""
    path = os.path.join(run_dir(spark, "trip-quarantine"), "quarantine")
    write_partitioned(rejected_trips(_raw(spark, tables_dir)), path, ["reason"])
    return reports.rejected_trip_counts(spark.read.parquet(path))


# ------------------------------------------------------------ layer-writing jobs


def trip_silver_build_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write silver (by pickup year/month) and the published copy (by source period); return silver read back."""
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    build_silver(_raw(spark, tables_dir), _zones(spark, tables_dir), lake)
    return read_silver(spark, lake)


def trip_gold_build_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver, then write the five gold tables; rows per table read back."""
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    zones = _zones(spark, tables_dir)
    build_silver(_raw(spark, tables_dir), zones, lake)
    return build_gold(spark, zones, lake)


def trip_publish_reconcile_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the gold tables, then reconcile built and served row counts."""
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    zones = _zones(spark, tables_dir)
    build_silver(_raw(spark, tables_dir), zones, lake)
    build_gold(spark, zones, lake)
    return publish_and_reconcile(spark, lake)


def trip_period_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the source periods the ledger does not record as loaded into bronze."""
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    init_ledger(spark, lake, _table(spark, tables_dir, "load_ledger"))
    return ingest_new_periods(_raw(spark, tables_dir), lake)


def trip_monthly_backfill_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process every pending source period in turn: bronze, published silver, fact, ledger. Periods that the ledger
    records as loaded are put in place first, so the dimensions cover all of them."""
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    raw, zones = _raw(spark, tables_dir), _zones(spark, tables_dir)
    init_ledger(spark, lake, _table(spark, tables_dir, "load_ledger"))
    restore_done_periods(raw, zones, lake)
    return backfill_periods(raw, zones, lake)


REQUESTED = ((2024, 12), (2026, 1))


def trip_load_control_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the months from 2024-12 to 2026-01 that are not loaded yet; outcome and ledger rows of each month."""
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    init_ledger(spark, lake, _table(spark, tables_dir, "load_ledger"))
    return load_requested(_raw(spark, tables_dir), lake, months_between(*REQUESTED))


REBUILD_PERIOD = (2025, 1)


def trip_period_rebuild_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every period, then rebuild the 2025-01 period from bronze; fact rows per period afterwards."""
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    raw = _raw(spark, tables_dir)
    zones = _zones(spark, tables_dir)
    init_ledger(spark, lake)
    ingest_new_periods(raw, lake)
    build_silver(spark.read.parquet(lake.bronze).drop("year", "month"), zones, lake)
    build_gold(spark, zones, lake)
    year, month = REBUILD_PERIOD
    return rebuild_period(spark, zones, lake, year, month)

