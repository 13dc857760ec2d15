"""Monthly files in several formats: names, types and missing columns. All rows are made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from strata.plans.trips.formats import merge_formats, period_sums

SCHEMA = (
    StructType().add("VendorID", "integer").add("passenger_count", "long").add("Airport_fee", "double")
    .add("cbd_congestion_fee", "double").add("source_file", "string")
)
OLD = "VendorID long, passenger_count double, airport_fee double"


def load(spark, files: dict[str, tuple[str, list[tuple]]]):
    root = tempfile.mkdtemp(prefix="formats-")
    for name, (schema, rows) in files.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, "landing", name))
    bronze = os.path.join(root, "bronze")
    merge_formats(spark, os.path.join(root, "landing"), SCHEMA, bronze)
    return spark.read.parquet(bronze)


def test_formats_meet_in_one_table(spark):
    new = "VendorID int, passenger_count long, Airport_fee double, cbd_congestion_fee double"
    bronze = load(spark, {
        "trips_2024-12.parquet": (OLD, [(1, 2.0, 0.5), (1, 2.0, 0.5), (2, None, None), (2, float("nan"), 1.0)]),
        "trips_2025-01.parquet": (new, [(1, 3, 0.25, 0.75), (2, None, None, None)]),
        "more/trips_2023-01.parquet": (OLD, [(1, None, None)]),
    })
    assert [(f.name, f.dataType) for f in bronze.schema][:5] == [(f.name, f.dataType) for f in SCHEMA]
    assert sorted(tuple(r) for r in period_sums(bronze).collect()) == [
        (2023, 1, 1, None, None, None), (2024, 12, 4, 4, 2.0, None), (2025, 1, 2, 3, 0.25, 0.75)
    ]
    assert {r.source_file for r in bronze.collect()} == {"trips_2024-12.parquet", "trips_2025-01.parquet", "trips_2023-01.parquet"}


@pytest.mark.parametrize("row", [(1, 1.5, 0.0), (1 << 40, 1.0, 0.0)])
def test_values_that_would_change_stop_the_load(spark, row):
    with pytest.raises(Exception, match="not a "):
        load(spark, {"trips_2024-12.parquet": (OLD, [row])})


def test_unknown_columns_stop_the_load(spark):
    with pytest.raises(ValueError, match="surcharge"):
        load(spark, {"trips_2024-12.parquet": (OLD + ", surcharge double", [(1, 1.0, 0.0, 2.0)])})
