"""Config rows added and changed one entity at a time."""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.operators.specs import ColumnSpec
from strata.plans.lakehouse import EntitySpec, Lakehouse
from strata.plans.warehouse.onboarding import COLUMNS, onboard_trips, trip_entity

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,fare_amount,store_and_fwd_flag,payment_type,RatecodeID,extra\n"
# Made-up export rows: a repeated key, a time in another form, missing codes, and a flag with a line break.
ROWS = (
    "1,2025-01-01 10:00:00,2025-01-01 10:10:00,2,1.5,9.0,n,1,1,0\n"
    "1,2025-01-01 10:00:00,2025-01-01 10:10:00,1,1.5,9.0,n,1,1,0\n"
    "2,2025/01/01 10:00,2025-01-01 10:10:00,1,1.5,9.0,n,1,1,0\n"
    '2,2025-01-02 10:00:00,2025-01-02 10:10:00,,2.5,7.0,"y\nz",,5,0\n'
    "2,2025-01-03 10:00:00,2025-01-03 10:10:00,,2.5,7.0,,,,0\n"
)


@pytest.fixture
def lake(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"))
    old = EntitySpec("old", "nowhere", "csv", primary_key="a", bronze_table="bronze.old")
    lake.save_config([old], [ColumnSpec("old", "b", "b", "int"), ColumnSpec("old", "a", "a", "int")], [])
    return lake


def config_rows(lake, entity):
    tables = [lake.spark.table(f"meta.{t}").where(f"entity = '{entity}'") for t in ("entities", "columns")]
    return [sorted(t.collect(), key=str) for t in tables]


def test_a_source_is_added_by_config_rows_alone(lake):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "trips.csv")
    with open(path, "w") as file:
        file.write(HEADER + ROWS)
    before = config_rows(lake, "old")
    silver = onboard_trips(lake, path)
    assert config_rows(lake, "old") == before
    assert [len(rows) for rows in config_rows(lake, "trips")] == [1, 8]
    assert [c.target_col for c in lake.column_specs("trips")] == silver.columns == [c.target_col for c in COLUMNS]
    assert sorted((r.vendor_id, r.picked_up_at.day, r.passengers, r.forward_flag, r.codes) for r in silver.collect()) == [
        (1, 1, 1, "N", "1-1"), (2, 2, None, "Y\nZ", "5"), (2, 3, None, None, ""),
    ]
    assert sorted((r.layer, r.status, r.rows_written) for r in lake.run_log.read().collect()) == [("bronze", "SUCCESS", 5), ("silver", "SUCCESS", 3)]
    with pytest.raises(ValueError, match="configured already"):
        lake.add_entity(trip_entity(path), COLUMNS)


def test_one_entity_is_changed(lake):
    lake.add_entity(trip_entity("first"), COLUMNS)
    before = config_rows(lake, "old")
    assert lake.change_entity("trips", source_path="second").source_path == "second"
    assert lake.entity("trips") == trip_entity("second")
    assert config_rows(lake, "old") == before
    assert [c.target_col for c in lake.column_specs("old")] == ["b", "a"]
    lake.change_entity("trips", is_active=0)
    assert lake.active_entities() == ["old"]


def test_several_active_rows_of_an_entity_are_refused(lake):
    lake.save_config([trip_entity("first"), trip_entity("second")], COLUMNS, [])
    with pytest.raises(ValueError, match="2 active config rows"):
        lake.entity("trips")
