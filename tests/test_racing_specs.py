"""Spec inference and drift checks of the racing lakehouse against brute-force Python over the landed tables."""

from __future__ import annotations

import os
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from table_checks import data_dir
from strata.operators.specs import ColumnSpec, check_contract
from strata.plans.lakehouse import Lakehouse
from strata.plans.racing import queries as racing
from strata.session import run_dir

FOLDERS = ["sf0.01", "odd"]
LINEAGE_COLUMNS = ["ingestion_timestamp", "source_file", "batch_id"]


def _dir(folder: str) -> str:
    tables_dir = os.path.join(data_dir(), folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    return tables_dir


def _fits(v: str, kind: str) -> bool:
    if kind == "int":
        return re.fullmatch(r"-?[0-9]+", v) is not None and -(2**31) <= int(v) < 2**31
    if kind == "double":
        return re.fullmatch(r"-?[0-9]*\.?[0-9]*", v) is not None and any(ch.isdigit() for ch in v)
    fmt, shape = {
        "date": ("%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        "timestamp": ("%Y-%m-%d %H:%M:%S", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
    }[kind]
    if re.fullmatch(shape, v) is None:
        return False
    try:
        datetime.strptime(v, fmt)
    except ValueError:
        return False
    return True


def _guess(values: list) -> str:
    present = [v.strip(" ") for v in values if v is not None and v.strip(" ") != ""]
    if not present:
        return "string"
    return next((k for k in ("int", "double", "date", "timestamp") if all(_fits(v, k) for v in present)), "string")


def _snake(name: str) -> str:
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0 and (name[i - 1].islower() or name[i - 1].isdigit()):
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


def test_snake_case_rule():
    assert [_snake(n) for n in ["circuitId", "raceName", "URL", "lap2Time", "already_snake"]] == [
        "circuit_id", "race_name", "url", "lap2_time", "already_snake"
    ]


def test_spec_rows_are_added_only_for_new_entities(spark):
    lake = Lakehouse(spark, run_dir(spark, "racing-specs-test"))
    kept = [ColumnSpec("circuits", "circuitId", "circuit_id", "string", ordinal=1)]
    lake.save_config([], kept, [])
    proposed = [
        ColumnSpec("circuits", "circuitId", "circuit_id", "int", ordinal=1),
        ColumnSpec("races", "season", "season", "int", ordinal=1),
    ]
    assert lake.add_column_specs(proposed) == ["races"]
    assert lake.add_column_specs(proposed) == []
    rows = {tuple(r) for r in spark.table("meta.columns").select("entity", "source_expr", "data_type").collect()}
    assert rows == {("circuits", "circuitId", "string"), ("races", "season", "int")}


def test_drift_reports_missing_columns_and_bad_keys():
    specs = [
        ColumnSpec("e", "circuitId", "circuit_id", "string", ordinal=1),
        ColumnSpec("e", "Location", "location", "string", ordinal=2),
        ColumnSpec("e", "concat_ws(' ', name.givenName)", "full_name", "string", ordinal=3),
    ]
    # Case matters, extra columns pass, and expressions are not checked.
    assert check_contract(["circuitId", "location", "extra"], specs, ["circuit_id", "circuitId"]) == [
        ("missing_source_column", "Location"),
        ("key_not_target", "circuitId"),
    ]
    assert check_contract(["circuitId", "Location"], specs, ["circuit_id"]) == []
