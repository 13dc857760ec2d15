"""Period loads against counts DuckDB computes from the raw tables: only periods without a SUCCESS ledger row are
processed, each processed period holds exactly what a full build gives it, and a rerun processes nothing."""

from __future__ import annotations

import os

import pytest

from table_checks import assert_same_rows, data_dir, duckdb_rows
from strata.plans.trips import queries
from strata.plans.trips.jobs import (
    TripLakehouse,
    backfill_periods,
    ingest_new_periods,
    init_ledger,
    pending_files,
    read_ledger,
)
from strata.plans.trips.reference_sql import FACT_TAXI_TRIPS
from strata.session import run_dir

FOLDERS = ["sf0.01", "odd"]
TABLES = ["cab_trips", "cab_zones", "load_ledger"]

_PERIOD = "CAST(nullif(regexp_extract(source_file, '([0-9]{{4}})-([0-9]{{2}})', {i}), '') AS INTEGER)"
RAW_BY_PERIOD = f"""
SELECT {_PERIOD.format(i=1)} AS year, {_PERIOD.format(i=2)} AS month, count(*) AS n
FROM cab_trips GROUP BY ALL
"""
DONE = "SELECT DISTINCT year, month FROM load_ledger WHERE status = 'SUCCESS'"
PENDING_RAW = f"""
SELECT r.year, r.month, r.n FROM ({RAW_BY_PERIOD}) r
WHERE r.year IS NOT NULL AND r.month IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({DONE}) d WHERE d.year = r.year AND d.month = r.month)
"""
FULL_BUILD_BY_PERIOD = f"SELECT year, month, count(*) AS n FROM ({FACT_TAXI_TRIPS}) GROUP BY ALL"


def _dir(folder: str) -> str:
    tables_dir = os.path.join(data_dir(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    return tables_dir


@pytest.mark.parametrize("folder", FOLDERS)
def test_period_ingest_loads_pending_periods_once(spark, folder):
    tables_dir = _dir(folder)
    want = duckdb_rows(tables_dir, PENDING_RAW, TABLES)
    assert want, "the ledger should leave some periods pending"
    got = queries.trip_period_ingest_query(spark, tables_dir)
    assert got.columns == ["year", "month", "rows_loaded"]
    assert_same_rows(got, want)


def test_period_ingest_rerun_and_done_periods(spark, small_dir):
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse-test"))
    raw = spark.read.parquet(os.path.join(small_dir, "cab_trips.parquet"))
    init_ledger(spark, lake, spark.read.parquet(os.path.join(small_dir, "load_ledger.parquet")))
    first = {(r["year"], r["month"]) for r in ingest_new_periods(raw, lake).collect()}
    done = set(duckdb_rows(small_dir, DONE, TABLES))
    assert first and not first & done
    # Only pending periods were written to bronze.
    written = {(r["year"], r["month"]) for r in spark.read.parquet(lake.bronze).select("year", "month").distinct().collect()}
    assert written == first
    assert ingest_new_periods(raw, lake).count() == 0
    assert pending_files(raw, read_ledger(spark, lake)) == {}


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_matches_full_build(spark, folder):
    tables_dir = _dir(folder)
    raw_counts = {(y, m): n for y, m, n in duckdb_rows(tables_dir, PENDING_RAW, TABLES)}
    built = {(y, m): n for y, m, n in duckdb_rows(tables_dir, FULL_BUILD_BY_PERIOD, TABLES)}
    want = [(y, m, n, built.get((y, m), 0), built.get((y, m), 0)) for (y, m), n in raw_counts.items()]
    got = queries.trip_monthly_backfill_query(spark, tables_dir)
    assert got.columns == ["year", "month", "bronze_rows", "silver_rows", "fact_rows"]
    assert_same_rows(got, want)


def test_backfill_rerun_processes_nothing(spark, small_dir):
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse-test"))
    raw = spark.read.parquet(os.path.join(small_dir, "cab_trips.parquet"))
    zones = spark.read.parquet(os.path.join(small_dir, "cab_zones.parquet"))
    init_ledger(spark, lake)
    first = backfill_periods(raw, zones, lake).collect()
    assert len(first) == len(duckdb_rows(small_dir, RAW_BY_PERIOD, TABLES))
    assert backfill_periods(raw, zones, lake).count() == 0
    # The fact written period by period equals the fact of one full build.
    full = queries.fact_taxi_trips_query(spark, small_dir)
    written = spark.read.parquet(lake.gold("fact_taxi_trips")).select(*full.columns)
    assert written.exceptAll(full).count() == 0 and full.exceptAll(written).count() == 0


def test_files_without_a_period_are_never_pending(spark):
    # Made-up rows: one file name carries no period.
    raw = spark.createDataFrame(
        [("trips_2030-02.parquet", 1), ("trips_2030-02.parquet", 2), ("notes.parquet", 3), (None, 4)],
        "source_file string, v int",
    )
    ledger = spark.createDataFrame([], "year int, month int, status string")
    assert pending_files(raw, ledger) == {(2030, 2): ["trips_2030-02.parquet"]}
    done = spark.createDataFrame([(2030, 2, "SUCCESS")], "year int, month int, status string")
    assert pending_files(raw, done) == {}


@pytest.mark.parametrize("folder", FOLDERS)
def test_period_rebuild_keeps_every_period_whole(spark, folder):
    tables_dir = _dir(folder)
    got = queries.trip_period_rebuild_query(spark, tables_dir)
    assert got.columns == ["year", "month", "fact_rows"]
    assert_same_rows(got, duckdb_rows(tables_dir, FULL_BUILD_BY_PERIOD, TABLES))
