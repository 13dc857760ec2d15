"""Corrected results: late deliveries in any order, seasons that stay untouched, versions, and lookups from groups."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime

import pytest

from strata.operators.history import version_history
from strata.operators.profile import value_usage
from strata.plans.racing import corrections, corrections_sql
from strata.sources.catalog import lookup_from_groups
from table_checks import assert_matches_sql, data_dir

TABLES = ["result_docs", "late_result_docs"]
QUERIES = {
    "replay": (corrections.results_late_file_replay, corrections_sql.RESULTS_LATE_FILE_REPLAY),
    "seasons": (corrections.results_season_rewrite, corrections_sql.RESULTS_SEASON_REWRITE),
    "history": (corrections.results_version_history, corrections_sql.RESULTS_VERSION_HISTORY),
    "standings": (corrections.standings_after_corrections, corrections_sql.STANDINGS_AFTER_CORRECTIONS),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, name, folder):
    query, sql = QUERIES[name]
    tables_dir = os.path.join(data_dir(), folder)
    assert_matches_sql(query(spark, tables_dir), tables_dir, sql, TABLES)


SCHEMA = "season int, driver_id string, points double, landed_at timestamp_ntz"


def day(n: int) -> datetime:
    return datetime(2020, 1, n)


# Made-up deliveries: corrections, an older file that arrives last, rows of equal time, a repeated file, a NULL key.
DELIVERIES = [
    [(2018, "a", 1.0, day(3)), (2019, "b", 5.0, day(4)), (2017, "z", 0.0, day(4))],
    [(2018, "a", 2.0, day(6)), (2018, "c", None, day(6)), (2018, None, 9.0, day(20))],
    [(2018, "a", 7.0, day(5)), (2019, "b", 4.0, day(4)), (2019, "b", None, day(4))],
    [(2018, "a", 1.0, day(3)), (2016, "d", 3.0, day(1))],
]
FINAL = [(2016, "d", 3.0, day(1)), (2017, "z", 0.0, day(4)), (2018, "a", 2.0, day(6)), (2018, "c", None, day(6)), (2019, "b", 4.0, day(4))]


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def stored_files(path: str) -> dict[str, float]:
    found = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    return {p: os.path.getmtime(p) for p in found}


def test_a_return_to_earlier_values_is_a_new_version(spark):
    told = [(1, "x", None, day(1)), (1, "x", None, day(2)), (1, "y", 5, day(4)), (1, "x", None, day(5)), (1, "x", None, day(5)), (1, "z", 1, day(5))]
    told += [(2, None, None, day(3)), (None, "x", 1, day(1))]
    history = version_history(spark.createDataFrame(told, "id int, name string, size int, at timestamp_ntz"), ["id"], "at")
    assert sorted(map(tuple, history.collect()), key=lambda r: (r[0], r[3])) == [
        (1, "x", None, 1, day(1), day(4), False),
        (1, "y", 5, 2, day(4), day(5), False),
        (1, "x", None, 3, day(5), None, True),
        (2, None, None, 1, day(3), None, True),
    ]


def test_lookup_coverage_counts_from_both_sides(spark):
    groups = spark.createDataFrame([("North", ["red", "blue", "red"]), ("South", ["red"])], "area string, names array<string>")
    lookup = lookup_from_groups(groups, "name", "area")
    assert rows(lookup) == [("blue", "North"), ("red", "North"), ("red", "South")]
    people = spark.createDataFrame([("red",), ("Red",), (None,), (None,)], "name string")
    assert {tuple(r) for r in value_usage({"areas": lookup, "people": people}, "name").collect()} == {
        ("red", 2, 1), ("blue", 1, 0), ("Red", 0, 1), (None, 0, 2)
    }
