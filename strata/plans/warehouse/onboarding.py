"""The trip export as one more source of a config-driven lakehouse, described by config rows alone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.operators.specs import ColumnSpec
from strata.plans.lakehouse import EntitySpec, Lakehouse
from strata.sources.catalog import scan_table

ENTITY = "trips"
_EXACT_TIME = "if({c} RLIKE r'^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\z', {c}, NULL)"

COLUMNS = [
    ColumnSpec(ENTITY, "VendorID", "vendor_id", "bigint"),
    ColumnSpec(ENTITY, _EXACT_TIME.format(c="tpep_pickup_datetime"), "picked_up_at", "timestamp_ntz"),
    ColumnSpec(ENTITY, _EXACT_TIME.format(c="tpep_dropoff_datetime"), "dropped_off_at", "timestamp_ntz"),
    ColumnSpec(ENTITY, "passenger_count", "passengers", "bigint"),
    ColumnSpec(ENTITY, "trip_distance", "distance_miles", "double"),
    ColumnSpec(ENTITY, "fare_amount", "fare", "double"),
    ColumnSpec(ENTITY, "store_and_fwd_flag", "forward_flag", "string", "upper"),
    ColumnSpec(ENTITY, "concat_ws('-', payment_type, RatecodeID)", "codes", "string"),
]


def trip_entity(delivery: str) -> EntitySpec:
    """Headed CSV files in ``delivery``, landed all as text."""
    return EntitySpec(
        entity=ENTITY, source_path=delivery, file_format="csv", delimiter=",", header=True, multiline=True,
        primary_key="vendor_id,picked_up_at,dropped_off_at", bronze_table=f"bronze.{ENTITY}",
    )


def onboard_trips(lake: Lakehouse, delivery: str, batch_id: str | None = None) -> DataFrame:
    """Add the trip export to a configured lakehouse, land and conform it; returns its silver table."""
    lake.add_entity(trip_entity(delivery), COLUMNS)
    lake.load_entity(ENTITY, batch_id or "onboard-trips")
    return scan_table(lake.spark, lake.entity(ENTITY).silver_table)
