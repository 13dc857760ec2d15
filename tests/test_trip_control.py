"""Requested monthly loads: outcomes, the status trail, reruns and files without a month."""

from __future__ import annotations

import os
from collections import Counter

from strata.plans.trips import queries
from strata.plans.trips.control import load_requested, months_between
from strata.plans.trips.jobs import TripLakehouse, ingest_new_periods, init_ledger
from strata.session import run_dir


def test_months_cross_years():
    assert months_between((2024, 11), (2025, 2)) == [(2024, 11), (2024, 12), (2025, 1), (2025, 2)]


def test_outcomes_match_the_tables(spark, small_dir):
    files = Counter(r.source_file for r in spark.read.parquet(os.path.join(small_dir, "cab_trips.parquet")).select("source_file").collect())
    ledger = [tuple(r) for r in spark.read.parquet(os.path.join(small_dir, "load_ledger.parquet")).select("year", "month", "status").collect()]
    want = []
    for year, month in months_between((2024, 12), (2026, 1)):
        rows = files.get(f"trips_{year}-{month:02d}.parquet")
        earlier = [s for y, m, s in ledger if (y, m) == (year, month)]
        outcome = "SKIPPED" if "SUCCESS" in earlier else "SUCCESS" if rows else "FAILED"
        want.append((year, month, outcome, rows if outcome == "SUCCESS" else None, len(earlier) + (outcome != "SKIPPED")))
    found = queries.trip_load_control_query(spark, small_dir)
    assert sorted(map(tuple, found.collect())) == want


def test_second_run_attempts_only_failed_periods(spark):
    raw = spark.createDataFrame(
        [(1, "trips_2025-01.parquet"), (2, "trips_2025-01.parquet"), (3, "notes.parquet")], "VendorID int, source_file string"
    )
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    init_ledger(spark, lake)
    periods = [(2025, 1), (2025, 2)]
    assert sorted(map(tuple, load_requested(raw, lake, periods).collect())) == [
        (2025, 1, "SUCCESS", 2, 1), (2025, 2, "FAILED", None, 1)
    ]
    assert sorted(map(tuple, load_requested(raw, lake, periods).collect())) == [
        (2025, 1, "SKIPPED", None, 1), (2025, 2, "FAILED", None, 2)
    ]
    assert [tuple(r) for r in spark.read.parquet(lake.files_without_month).collect()] == [("notes.parquet", 1)]
    assert ingest_new_periods(raw, lake).isEmpty()  # all jobs share one ledger


def test_files_without_a_month_are_listed_by_every_load(spark):
    raw = spark.createDataFrame([(1, "trips_2025-01.parquet"), (3, "notes.parquet"), (4, None)], "VendorID int, source_file string")
    lake = TripLakehouse(run_dir(spark, "trip-lakehouse"))
    init_ledger(spark, lake)
    assert [tuple(r) for r in ingest_new_periods(raw, lake).collect()] == [(2025, 1, 1)]
    assert {tuple(r) for r in spark.read.parquet(lake.files_without_month).collect()} == {("notes.parquet", 1), (None, 1)}
