"""Fact keys against their dimensions, on small rows and on both star schemas."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.profile import reference_counts
from strata.plans.references import star_reference_check_query


def test_each_fact_row_counts_once(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), ("A",), ("c ",), (None,)], "k string")
    dim = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), (None,)], "id string")
    found = reference_counts(fact, {"k": F.col("k")}, {"k": ("dim", dim, F.col("id"))})
    assert [tuple(r) for r in found.collect()] == [("k", "dim", 1, 2, 2, 1)]
    assert [tuple(r) for r in reference_counts(fact.limit(0), {"k": F.col("k")}, {"k": ("dim", dim, F.col("id"))}).collect()] == [
        ("k", "dim", 0, 0, 0, 0)
    ]
