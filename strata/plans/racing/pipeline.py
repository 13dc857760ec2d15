"""The racing lakehouse: opening it with its config, and the same pipeline as lazy DataFrames.

``open_racing_lakehouse`` stores the config and the nationality lookup, after which ``Lakehouse.refresh`` lands,
conforms and models everything. ``RacingFrames`` gives any bronze, silver or gold table of that pipeline as one
lazy plan straight from the landing folder, with nothing written, for reports and checks.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from strata.operators.clean import with_lineage
from strata.operators.specs import ColumnSpec, conform_frame, null_key_rows
from strata.plans.lakehouse import EntitySpec, Lakehouse, render_model
from strata.plans.racing import config
from strata.plans.refresh import IncrementalLakehouse
from strata.sources.files import scan_source


def open_racing_lakehouse(
    spark: SparkSession, root: str, landing: str, regions: DataFrame, write_mode: str = "overwrite"
) -> Lakehouse:
    """A lakehouse under ``root`` configured for the six racing sources in ``landing``; ``regions`` is the
    (nationality, region) lookup the driver and constructor dimensions use."""
    lake = Lakehouse(spark, root)
    lake.save_config(config.entity_specs(landing, write_mode), config.column_specs(), config.MODELS)
    lake.save_table(regions.select("nationality", "region"), config.REGIONS_TABLE)
    return lake


def open_incremental_racing_lakehouse(
    spark: SparkSession, root: str, entities: list[EntitySpec], regions: DataFrame
) -> IncrementalLakehouse:
    """A lakehouse whose refreshes add new files of results and sprints, and read the other sources again when they change."""
    lake = IncrementalLakehouse(spark, root, event_col="landed_at")
    growing = {"load_type": "incremental", "write_mode": "append"}
    entities = [replace(e, **growing) if e.entity in ("results", "sprints") else e for e in entities]
    lake.save_config(entities, config.column_specs(), config.MODELS)
    lake.save_table(regions.select("nationality", "region"), config.REGIONS_TABLE)
    return lake


class RacingFrames:
    """Bronze, silver and gold racing tables as lazy DataFrames read straight from the configured sources
    (landing files, or landed Parquet tables)."""

    def __init__(self, spark: SparkSession, entities: list[EntitySpec], regions: DataFrame, batch_id: str = "lazy"):
        self.spark = spark
        self.entities = {e.entity: e for e in entities}
        self.specs = config.column_specs()
        self.regions = regions
        self.batch_id = batch_id

    def spec(self, entity: str) -> EntitySpec:
        return self.entities[entity]

    def columns(self, entity: str) -> list[ColumnSpec]:
        return [s for s in self.specs if s.entity == entity]

    def landed(self, entity: str) -> DataFrame:
        e = self.spec(entity)
        return scan_source(self.spark, e.source_path, e.file_format, header=e.header, delimiter=e.delimiter,
                           multiline=e.multiline, null_value=e.null_value, schema=e.source_schema)

    def bronze(self, entity: str) -> DataFrame:
        return with_lineage(self.landed(entity), self.batch_id)

    def silver(self, entity: str) -> DataFrame:
        return conform_frame(self.bronze(entity), self.columns(entity), self.spec(entity).keys)

    def rejected(self, entity: str) -> DataFrame:
        return null_key_rows(self.bronze(entity), self.columns(entity), self.spec(entity).keys)

    def gold(self, model: str) -> DataFrame:
        m = next(x for x in config.MODELS if x.model == model)
        frames = {}
        for name, table in m.input_tables.items():
            layer, entity = table.split(".", 1)
            frames[name] = self.regions if table == config.REGIONS_TABLE else self.silver(entity)
        return render_model(self.spark, m, frames)
