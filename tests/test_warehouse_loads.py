"""The trip warehouse built from CSV files, and exports added to it one after another."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans.warehouse import star
from strata.plans.warehouse.loads import TripDeliveries, refresh_warehouse, scan_export, stored_analytics


@pytest.fixture(scope="module")
def export(spark, small_dir):
    """The export with made-up flags that hold separators, quotes and line breaks."""
    rows = spark.read.parquet(os.path.join(small_dir, "cab_export.parquet"))
    odd = F.element_at(F.array(*map(F.lit, ["a,b", 'say "no"', "two\nlines", "back\\slash", " 007 ", "N"])), 1 + F.col("export_seq").cast("int") % 6)
    return rows.withColumn("store_and_fwd_flag", F.when(F.col("store_and_fwd_flag").isNotNull(), odd))


def delivered(rows) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    rows.write.options(header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def same_rows(one, other) -> bool:
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_delivered_text_survives(spark, export):
    read = scan_export(spark, delivered(export.repartition(3)))
    empty_is_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in export.dtypes]
    assert read.dtypes == export.dtypes
    assert same_rows(read, export.select(*empty_is_null))


def test_refresh_gives_the_analytics_table_without_moving_rows(spark, export):
    expected = star.analytics_rows(star.numbered_trips(export))
    root = tempfile.mkdtemp(prefix="warehouse-")
    for _ in range(2):  # the second run replaces every table
        flat = refresh_warehouse(spark, delivered(export.repartition(2)), root, buckets=4)
        assert flat.columns == star.ANALYTICS_COLUMNS
        assert same_rows(flat, expected)
    plan = stored_analytics(spark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 7 and "Exchange" not in plan
    assert {r["store_and_fwd_flag"] for r in spark.table("warehouse.fact_table").collect()} >= {"a,b", 'say "no"', "two\nlines"}


def test_a_fact_with_other_ids_is_refused(spark, small_dir):
    tables = star.star_tables(star.numbered_trips(spark.read.parquet(os.path.join(small_dir, "cab_export.parquet"))))
    tables["fact_table"] = tables["fact_table"].withColumn("rate_code_id", F.col("rate_code_id") + 1)
    with pytest.raises(Exception, match="ids that differ from trip_id"):
        star.analytics_table(tables).collect()


def stored_files(root: str) -> dict[str, float]:
    paths = [os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    return {p: os.path.getmtime(p) for p in paths}


def test_known_trips_keep_their_ids(spark, export):
    first = export.where("export_seq % 2 = 0")
    again = first.limit(50).withColumn("export_seq", F.col("export_seq") + 10_000_000)  # known trips, delivered once more
    second = export.where("export_seq % 2 = 1").unionByName(again)
    warehouse = TripDeliveries(spark, tempfile.mkdtemp(prefix="deliveries-"))
    assert warehouse.table("fact_table") is None
    n_first = warehouse.add(first, 1)
    before = stored_files(warehouse.root)
    n_second = warehouse.add(second, 2)
    assert n_first + n_second == star.distinct_trips(export).count()
    assert warehouse.add(second, 2) == warehouse.add(first, 3) == 0
    assert before.items() <= stored_files(warehouse.root).items()

    rows = sorted(warehouse.table("trips").select("trip_id", "delivery", "export_seq").collect())
    assert [r.trip_id for r in rows] == list(range(n_first + n_second))
    assert [(r.delivery, r.export_seq) for r in rows] == sorted((r.delivery, r.export_seq) for r in rows)
    for name, key in star.IDS.items():
        assert sorted(r[0] for r in warehouse.table(name).select(key).collect()) == [r.trip_id for r in rows]


def test_a_stopped_delivery_is_completed(spark, export):
    warehouse = TripDeliveries(spark, tempfile.mkdtemp(prefix="deliveries-"))
    warehouse.add(export.where("export_seq % 2 = 0"), 1)
    rest = export.where("export_seq % 2 = 1")
    other = TripDeliveries(spark, tempfile.mkdtemp(prefix="deliveries-"))
    other.add(rest, 2)
    half = os.path.join(warehouse.path("fact_table"), "delivery=2")  # one table was written before the load stopped
    spark.read.parquet(os.path.join(other.path("fact_table"), "delivery=2")).write.parquet(half)
    added = warehouse.add(rest, 2)
    assert warehouse.table("fact_table").select("trip_id").distinct().count() == warehouse.table("fact_table").count()
    assert warehouse.table("fact_table").where("delivery = 2").count() == added
