"""The positional trip star against independent DuckDB statements, on the regular tables and on the small copy
with NULLs, repeated rows and repeated keys; and a check that the ids do not depend on partitioning."""

from __future__ import annotations

import os

import pytest

from table_checks import assert_matches_sql, assert_same_rows, data_dir
from strata.operators.star import with_dense_id
from strata.plans.warehouse import queries, star
from strata.plans.warehouse.reference_sql import REFERENCE_SQL

QUERIES = {
    "datetime_dim": queries.datetime_dim_query,
    "passenger_count_dim": queries.passenger_count_dim_query,
    "trip_distance_dim": queries.trip_distance_dim_query,
    "rate_code_dim": queries.rate_code_dim_query,
    "pickup_location_dim": queries.pickup_location_dim_query,
    "dropoff_location_dim": queries.dropoff_location_dim_query,
    "payment_type_dim": queries.payment_type_dim_query,
    "fact_table": queries.fact_table_query,
    "analytics_table": queries.analytics_table_query,
    "top_pickup_locations": queries.top_pickup_locations_query,
    "trips_by_passenger_count": queries.trips_by_passenger_count_query,
    "avg_fare_by_hour": queries.avg_fare_by_hour_query,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, folder, name):
    tables_dir = os.path.join(data_dir(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    assert_matches_sql(QUERIES[name](spark, tables_dir), tables_dir, REFERENCE_SQL[name], ["cab_export"])


def test_ids_do_not_depend_on_partitioning(spark, medium_dir):
    trips = star.distinct_trips(spark.read.parquet(os.path.join(medium_dir, "cab_export.parquet")))
    few = with_dense_id(trips, "trip_id", "export_seq", num_partitions=1)
    many = with_dense_id(trips.repartition(13), "trip_id", "export_seq", num_partitions=7)
    assert_same_rows(many.select("trip_id", "export_seq"), [tuple(r) for r in few.select("trip_id", "export_seq").collect()])


def test_build_exports_every_table_with_one_row_per_trip(spark, small_dir):
    counts = {r["table_name"]: r["row_count"] for r in queries.trip_warehouse_build_query(spark, small_dir).collect()}
    assert sorted(counts) == sorted(star.IDS)
    assert len(set(counts.values())) == 1
    assert counts["fact_table"] == queries.fact_table_query(spark, small_dir).count()
