"""Trip lakehouse tables and reports against independent DuckDB statements of the same rules, on the regular
tables and on the small copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from table_checks import assert_matches_sql, data_dir, duckdb_result
from strata.plans.trips import queries
from strata.plans.trips.reference_sql import REFERENCE_SQL
from strata.plans.trips.silver import rejected_trips

TABLES = ["cab_trips", "cab_zones"]

QUERIES = {
    "fact_taxi_trips": queries.fact_taxi_trips_query,
    "dim_date": queries.dim_date_query,
    "dim_zone": queries.dim_zone_query,
    "dim_payment": queries.dim_payment_query,
    "dim_rate_code": queries.dim_rate_code_query,
    "trip_kpis": queries.trip_kpis_query,
    "kpis_by_payment": queries.kpis_by_payment_query,
    "kpis_by_zone": queries.kpis_by_zone_query,
    "kpis_by_date": queries.kpis_by_date_query,
    "tip_percentage_by_payment_hour": queries.tip_percentage_by_payment_hour_query,
    "zone_daily_revenue_trend": queries.zone_daily_revenue_trend_query,
    "vendor_monthly_revenue": queries.vendor_monthly_revenue_query,
    "zone_pair_flows": queries.zone_pair_flows_query,
    "trip_id_repeats": queries.trip_id_repeats_query,
    "partition_counts": queries.partition_counts_query,
    "hourly_demand_by_borough": queries.hourly_demand_by_borough_query,
    "airport_trip_share": queries.airport_trip_share_query,
    "out_of_period_trips": queries.out_of_period_trips_query,
    "trip_silver_build": queries.trip_silver_build_query,
    "trip_bronze_profile": queries.trip_bronze_profile_query,
    "null_profile": queries.null_profile_query,
    "invalid_trip_quarantine": queries.invalid_trip_quarantine_query,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, folder, name):
    tables_dir = os.path.join(data_dir(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    assert_matches_sql(QUERIES[name](spark, tables_dir), tables_dir, REFERENCE_SQL[name], TABLES)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_key_count_within_five_percent(spark, folder):
    tables_dir = os.path.join(data_dir(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    (row,) = queries.approx_trip_key_cardinality_query(spark, tables_dir).collect()
    _, ((rows, exact),) = duckdb_result(
        tables_dir,
        "SELECT (SELECT count(*) FROM cab_trips), count(*) FROM (SELECT DISTINCT tpep_pickup_datetime, "
        "tpep_dropoff_datetime, PULocationID, DOLocationID FROM cab_trips WHERE tpep_pickup_datetime IS NOT NULL "
        "AND tpep_dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)",
        TABLES,
    )
    assert row["row_count"] == rows
    assert abs(row["approx_distinct_trip_keys"] - exact) <= 0.05 * exact


def test_quarantine_keeps_rejected_rows_unchanged(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "cab_trips.parquet"))
    kept = rejected_trips(raw)
    assert kept.columns == [*raw.columns, "reason"]
    assert kept.drop("reason").subtract(raw).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_percentiles_within_rank_bound(spark, folder):
    """Every sketch quantile is an observed duration whose rank in its group's exact sorted durations is within
    the sketch's rank bound of the requested rank."""
    from strata.plans.trips.reports import DURATION_PERCENTILES, PERCENTILE_ACCURACY

    tables_dir = os.path.join(data_dir(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    got = queries.trip_duration_percentiles_query(spark, tables_dir).collect()
    sql = ("SELECT pickup_borough, CAST(pickup_hour AS INTEGER) AS h, list(trip_duration_minutes ORDER BY "
           f"trip_duration_minutes) FROM ({REFERENCE_SQL['trip_silver_build']}) GROUP BY 1, 2")
    _, rows = duckdb_result(tables_dir, sql, TABLES)
    exact = {(b, h): v for b, h, v in rows}
    assert len(got) == len(exact)
    for row in got:
        values = exact[(row["pickup_borough"], row["pickup_hour"])]
        n = len(values)
        assert row["trip_count"] == n
        for p in DURATION_PERCENTILES:
            x = row[f"p{round(p * 100):d}_duration_minutes"]
            assert x in values
            below = sum(v < x for v in values)
            at_most = sum(v <= x for v in values)
            target = p * n
            slack = n / PERCENTILE_ACCURACY + 1
            assert below - slack <= target <= at_most + slack, (row, p)
