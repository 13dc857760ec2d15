"""Content comparison, distinct counts over spans of months and drift of values, against brute force."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.compare import content_difference
from strata.plans.trips.summaries import DISTINCT_KEYS, span_cardinality, store_key_sketches, store_value_sketches, value_drift


@pytest.fixture(scope="module")
def trips(spark, medium_dir):
    return spark.read.parquet(os.path.join(medium_dir, "cab_trips.parquet")).cache()


def month_of(row) -> str:
    return row.source_file[6:13]


def test_copies_are_compared_by_content(spark):
    # Made-up rows: one lost, one doubled, a value that moved to the next column, a NULL served as 0, and an equal month.
    built = [(1, 1, None), (1, 2, 2), (1, 2, 2), (2, 5, None), (2, None, 7), (3, 1, None), (3, 1, 1), (None, 1, 1)]
    served = [(1, 1, None), (1, 2, 2), (2, None, 5), (2, None, 7), (2, None, 7), (3, 1, 1), (3, 1, None), (None, 1, 0), (4, 1, 1)]
    frames = [spark.createDataFrame(rows, "month int, a int, b int") for rows in (built, served)]
    found = {r.month: tuple(r)[1:] for r in content_difference(*frames, ["month"]).collect()}
    want = {}
    for month in (1, 2, 3, 4, None):
        b, s = (Counter(r for r in rows if r[0] == month) for rows in (built, served))
        missing, extra = sum((b - s).values()), sum((s - b).values())
        want[month] = (sum(b.values()), sum(s.values()), missing, extra, missing + extra == 0)
    assert found == want and found[2] == (2, 3, 1, 2, False)


def test_spans_are_answered_from_monthly_summaries(spark, trips):
    path = os.path.join(tempfile.mkdtemp(prefix="summaries-"), "keys")
    store_key_sketches(trips.where("source_file < 'trips_2025-04'"), path)
    store_key_sketches(trips.where("source_file >= 'trips_2025-03'"), path)  # March is loaded again
    rows = trips.select("source_file", *DISTINCT_KEYS["approx_trip_keys"]).collect()
    months = sorted({month_of(r) for r in rows})
    found = {(r.from_period, r.to_period): r for r in span_cardinality(spark, path).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), got in found.items():
        inside = [r for r in rows if first <= month_of(r) <= last]
        assert got.row_count == len(inside)
        for name, key in DISTINCT_KEYS.items():
            assert getattr(got, name) == pytest.approx(len({tuple(r[c] for c in key) for r in inside}), rel=0.05)


def test_changed_values_are_reported_once(spark, trips):
    changed = trips.withColumns({
        "fare_amount": F.when(F.col("source_file") >= "trips_2025-07", F.col("fare_amount") * 1.5).otherwise(F.col("fare_amount")),
        "tolls_amount": F.when(F.col("source_file") != "trips_2025-05.parquet", F.col("tolls_amount")),
    })
    path = os.path.join(tempfile.mkdtemp(prefix="summaries-"), "values")
    store_value_sketches(changed, path)
    rows = changed.select("source_file", "fare_amount", "tolls_amount", "tip_amount").collect()
    months = sorted({month_of(r) for r in rows})
    found = {(f"{r.year}-{r.month:02d}", r.column_name): r for r in value_drift(spark, path).collect()}
    assert {m for m, _ in found} == set(months[1:])
    for column in ("fare_amount", "tolls_amount", "tip_amount"):
        values = {m: np.sort([r[column] for r in rows if month_of(r) == m and r[column] is not None]) for m in months}
        for before, month in zip(months, months[1:]):
            got, (old, new) = found[month, column], (values[before], values[month])
            assert got.value_count == len(new)
            assert got.null_count == sum(month_of(r) == month for r in rows) - len(new)
            if not len(old) or not len(new):
                assert (got.distance, got.drifted) == (None, None)
                continue
            points = np.concatenate([old, new])
            exact = np.abs(np.searchsorted(old, points, "right") / len(old) - np.searchsorted(new, points, "right") / len(new)).max()
            assert got.distance == pytest.approx(exact, abs=0.01)
    assert [m for m in months[1:] if found[m, "fare_amount"].drifted] == ["2025-07"]
