"""Landing scans: inferred and declared schemas read the same rows, and the entity config keeps the schema."""

from __future__ import annotations

import json
import os
import tempfile

from strata.plans.lakehouse import EntitySpec, Lakehouse
from strata.sources.files import scan_source

# Made-up result documents for the test, with a NULL key, a repeated row and a missing field.
DOCS = [
    {"season": 2020, "round": 1, "driverId": "a", "points": 25.0, "name": {"givenName": "Ann", "familyName": "Lee"}},
    {"season": 2020, "round": 1, "driverId": "a", "points": 25.0, "name": {"givenName": "Ann", "familyName": "Lee"}},
    {"season": 2020, "round": 2, "driverId": None, "points": 0.0, "name": {"givenName": None, "familyName": "Roe"}},
    {"season": 2021, "round": 1, "driverId": "b"},
]
DDL = "season bigint, round bigint, driverId string, points double, name struct<givenName: string, familyName: string>"


def _landing() -> str:
    folder = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(os.path.join(folder, "results"))
    with open(os.path.join(folder, "results", "part-1.json"), "w") as out:
        for doc in DOCS[:2]:
            out.write(json.dumps(doc) + "\n")
    with open(os.path.join(folder, "results", "part-2.json"), "w") as out:
        for doc in DOCS[2:]:
            out.write(json.dumps(doc) + "\n")
    with open(os.path.join(folder, "sprints.json"), "w") as out:
        json.dump(DOCS, out, indent=2)
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.select("season", "round", "driverId", "points", "name.familyName").collect()),
                  key=repr)


def test_declared_schema_reads_what_inference_reads(spark):
    landing = _landing()
    for path, multiline in ((os.path.join(landing, "results"), False), (os.path.join(landing, "sprints.json"), True)):
        inferred = scan_source(spark, path, "JSON", multiline=multiline)
        declared = scan_source(spark, path, "json", multiline=multiline, schema=DDL)
        assert len(inferred.collect()) == len(DOCS)
        assert _rows(inferred) == _rows(declared)
        assert declared.columns == ["season", "round", "driverId", "points", "name"]
        assert declared.schema["points"].dataType.simpleString() == "double"


def test_entity_config_keeps_declared_schema(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    landing = _landing()
    lake = Lakehouse(spark, root)
    spec = EntitySpec(
        entity="results",
        source_path=os.path.join(landing, "results"),
        file_format="json",
        primary_key="season,round,driver_id",
        bronze_table="bronze.results",
        source_schema=DDL,
    )
    lake.save_config([spec], [], [])
    assert lake.entity("results").source_schema == DDL
    assert lake.ingest_entity("results", "b1") == len(DOCS)
    bronze = spark.table("bronze.results")
    assert bronze.schema["points"].dataType.simpleString() == "double"
    assert {"ingestion_timestamp", "source_file", "batch_id"} <= set(bronze.columns)
