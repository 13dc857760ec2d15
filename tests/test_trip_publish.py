"""The written trip star and its serving copy, against row counts DuckDB computes from the raw tables."""

from __future__ import annotations

import glob
import os

import pytest

from table_checks import data_dir, duckdb_rows
from strata.plans.trips import queries
from strata.plans.trips.jobs import TripLakehouse, build_gold, build_silver, publish_and_reconcile
from strata.plans.trips.reference_sql import REFERENCE_SQL
from strata.plans.trips.silver import rejected_trips
from strata.session import run_dir

FOLDERS = ["sf0.01", "odd"]
TABLES = ["cab_trips", "cab_zones"]
GOLD = ["fact_taxi_trips", "dim_date", "dim_zone", "dim_payment", "dim_rate_code"]


def _dir(folder: str) -> str:
    tables_dir = os.path.join(data_dir(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    return tables_dir


def _expected_counts(tables_dir: str) -> dict[str, int]:
    return {t: duckdb_rows(tables_dir, f"SELECT count(*) FROM ({REFERENCE_SQL[t]})", TABLES)[0][0] for t in GOLD}


@pytest.mark.parametrize("folder", FOLDERS)
def test_gold_build_counts(spark, folder):
    tables_dir = _dir(folder)
    got = queries.trip_gold_build_query(spark, tables_dir)
    assert got.columns == ["table_name", "row_count"]
    assert {r["table_name"]: r["row_count"] for r in got.collect()} == _expected_counts(tables_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_publish_reconciles_every_table(spark, folder):
    tables_dir = _dir(folder)
    got = queries.trip_publish_reconcile_query(spark, tables_dir)
    assert got.columns == ["table_name", "built_rows", "served_rows", "counts_match"]
    want = _expected_counts(tables_dir)
    assert {tuple(r) for r in got.collect()} == {(t, n, n, True) for t, n in want.items()}


def test_republish_replaces_the_served_copy(spark, small_dir):
    lake = TripLakehouse(run_dir(spark, "trip-publish-test"))
    raw = spark.read.parquet(os.path.join(small_dir, "cab_trips.parquet"))
    zones = spark.read.parquet(os.path.join(small_dir, "cab_zones.parquet"))
    build_silver(raw, zones, lake)
    build_gold(spark, zones, lake)
    first = {tuple(r) for r in publish_and_reconcile(spark, lake).collect()}
    files_before = _data_files(lake.served("fact_taxi_trips"))
    second = {tuple(r) for r in publish_and_reconcile(spark, lake).collect()}
    assert first == second
    # No file of the first copy is left beside the second, and the period layout is kept.
    files_after = _data_files(lake.served("fact_taxi_trips"))
    assert files_after and not files_before & files_after
    assert all("year=" in f and "month=" in f for f in files_after)
    served = spark.table("gold.v_fact_taxi_trips").count()
    assert served == dict((r[0], r[2]) for r in second)["fact_taxi_trips"]


def _data_files(root: str) -> set[str]:
    return {
        os.path.join(d, f)
        for d, _, names in os.walk(root)
        for f in names
        if f.endswith(".parquet")
    }


def test_tasks_that_read_trips_do_not_gather_them(spark, small_dir, capsys):
    rejected_trips(spark.read.parquet(os.path.join(small_dir, "cab_trips.parquet"))).explain()
    _, below = capsys.readouterr().out.split("Exchange", 1)
    assert "Aggregate" not in below


def test_gold_and_serving_keep_the_files_of_silver(spark, small_dir):
    """Rows that lie in their period's folder already are not dealt out again."""
    lake = TripLakehouse(run_dir(spark, "trip-files-test"))
    raw, zones = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in TABLES)
    build_silver(raw, zones, lake)
    month = spark.read.parquet(lake.published).where("year = 2025 and month = 3").localCheckpoint()
    month.repartition(3).write.mode("overwrite").partitionBy("year", "month").parquet(lake.published)
    build_gold(spark, zones, lake)
    publish_and_reconcile(spark, lake)
    for folder in (lake.gold("fact_taxi_trips"), lake.served("fact_taxi_trips")):
        assert len(glob.glob(f"{folder}/year=2025/month=3/*.parquet")) == 3
        assert spark.read.parquet(folder).count() == month.count()
