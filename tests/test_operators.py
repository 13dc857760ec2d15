"""Small building blocks of pipelines on made-up rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from strata.functions import join_fields, text_of
from strata.operators import clean, profile, star
from strata.sinks.files import write_partitioned
from strata.sinks.tables import create_table_as
from strata.sources import scan_csv_inferred, scan_partitioned, scan_source, scan_table


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([(1, "a", 2.0), (2, None, None), (2, "c", 4.0), (None, "a", 9.0)], "id int, name string, size double")


def test_rows_are_filtered_and_extended(people):
    assert rows(clean.drop_null_keys(people, ["id", "name"])) == [(1, "a", 2.0), (2, "c", 4.0)]
    assert rows(clean.drop_null_keys(people, [])) == rows(people)
    assert rows(clean.filter_equals(people, id=2, name="c")) == [(2, "c", 4.0)]
    added = clean.with_constants(people.limit(1), year=2025, source=None)
    assert added.columns == ["id", "name", "size", "year", "source"] and added.first()["year"] == 2025
    flags = clean.with_flags(people, {"large": F.col("size") > 3}).select("size", "large")
    assert set(rows(flags)) == {(2.0, False), (None, None), (4.0, True), (9.0, True)}


def test_tables_are_profiled(people):
    assert rows(profile.table_shape(people)) == [(4, 3)]
    assert rows(profile.key_cardinality(people, ["id", "name"])) == [(4, 2)]
    assert rows(profile.numeric_summary(people, "size", "size")) == [(2.0, 9.0, 5.0)]


def test_frames_are_stacked_with_their_names(people):
    stacked = star.union_tagged({"x": people.select("id", "name"), "y": people.select("name", "id")}, "kind")
    assert stacked.groupBy("kind").count().orderBy("kind").collect() == [("x", 4), ("y", 4)]
    with pytest.raises(ValueError):
        star.union_tagged({}, "kind")


def test_fields_are_joined_without_missing_parts(spark):
    named = spark.createDataFrame([(("Ann", "Lee"),), ((None, "Roe"),), (None,)], "name struct<first: string, last: string>")
    assert [r[0] for r in named.select(join_fields(" ", "name.first", "name.last")).collect()] == ["Ann Lee", "Roe", ""]


def test_numbers_have_plain_text_at_any_size(spark):
    values = [0.0, 23.05, -12.5, 1e7, 9.99e-4, 1e30, -1e-12, 1.7976931348623157e308, 5e-324]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", text_of("v", DoubleType()).alias("t")).collect()
    assert all(float(r.t) == r.v and "E" not in r.t for r in found)
    assert {r.v: r.t for r in found}[-1e-12] == "-0.000000000001"


def test_tables_are_made_from_queries_and_folders(spark, people):
    root = tempfile.mkdtemp(prefix="tables-")
    people.createOrReplaceTempView("people")
    for wanted in (1, 2):  # the second run replaces the table
        create_table_as(spark, "made.grown", f"WITH p AS (SELECT * FROM people) SELECT id + {wanted} AS id FROM p WHERE id = 1", root)
        assert rows(scan_table(spark, "made.grown")) == [(1 + wanted,)]
    path = os.path.join(root, "parts")
    people.where("id is not null").write.partitionBy("id").parquet(path)
    assert scan_partitioned(spark, path).where("id = 2").count() == 2


def test_quoted_line_breaks_stay_in_their_row(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "notes.csv")
    with open(path, "w") as file:
        file.write('code,note,amount\n007,"two\nlines",1.5\n008,,2\n')
    assert rows(scan_source(spark, path, "csv", header=True, multiline=True)) == [("007", "two\nlines", "1.5"), ("008", None, "2")]
    inferred = scan_csv_inferred(spark, path, text=["code"])
    assert inferred.dtypes == [("code", "string"), ("note", "string"), ("amount", "double")]
    assert rows(inferred) == [("007", "two\nlines", 1.5), ("008", None, 2.0)]


def test_large_tables_are_compared_in_more_ranges_not_larger_ones(spark):
    few = spark.range(4000).selectExpr("id % 2000 AS a", "id % 2 AS b")
    many = spark.range(40000).selectExpr("id % 20000 AS a", "id % 2 AS b")
    for table, kept in ((few, 2000), (many, 20000)):
        ranges = clean.dedupe_in_ranges(table, ["a"], rows_per_range=100)
        sizes = ranges.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert sizes.sum() == kept and sizes.max() <= 200


def test_large_partitions_are_written_without_sorting_them(spark):
    def with_open_files(batches):  # a task that may open no files side by side sorts its rows by partition first
        for batch in batches:
            yield batch.assign(files=int(TaskContext.get().getLocalProperty("spark.sql.maxConcurrentOutputFileWriters") or 0))

    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "parts")
    table = spark.range(900).selectExpr("id", "id % 3 AS part").mapInPandas(with_open_files, "id long, part long, files long")
    write_partitioned(table, path, ["part"])
    written = spark.read.parquet(path)
    assert rows(written.groupBy("part").count()) == [(0, 300), (1, 300), (2, 300)]
    assert written.agg(F.min("files")).first()[0] >= 3
