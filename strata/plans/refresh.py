"""Refreshes that take in only new files and rebuild only what these change.

An entity's configured load type says how. ``full`` sources are read again whole once one of their files is new or has
changed. Of ``incremental`` sources only such files are read and added to bronze; silver then holds one row per key, from the
file with the latest event time, whenever the files arrived. Gold models are rebuilt if a table they read has changed.

Files are recorded as loaded after everything that depends on them is built. A refresh that was stopped is simply repeated:
bronze may then hold some files twice, which changes no silver row.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.clean import LINEAGE_COLUMNS, new_batch_id, newest_by, not_null
from strata.operators.compare import row_differences
from strata.operators.specs import compile_column
from strata.plans.lakehouse import MAX_PARALLEL_ENTITIES, EntitySpec, Lakehouse
from strata.session import shared_dir
from strata.sinks.tables import replace_table, table_location
from strata.sources.catalog import quote

FILE_SCHEMA = "path string, length bigint, modified timestamp, entity string"


def _content(df: DataFrame) -> DataFrame:
    return df.drop(*LINEAGE_COLUMNS)


class IncrementalLakehouse(Lakehouse):
    """A lakehouse that knows which files it has loaded. ``event_col`` is the landed column that dates a row of an
    incremental source."""

    def __init__(self, spark, root: str, event_col: str):
        super().__init__(spark, root)
        self.event_col = event_col
        self.files_path = os.path.join(root, "meta", "loaded_files")

    def loaded_files(self) -> DataFrame:
        """Every file loaded so far, as it was then."""
        try:
            return self.spark.read.schema(FILE_SCHEMA).parquet(self.files_path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], FILE_SCHEMA)

    def new_files(self, spec: EntitySpec) -> DataFrame:
        """Files of a source that are not loaded yet, or have changed since. Their time stamps don't matter otherwise."""
        found = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(spec.source_path)
        found = found.select(
            F.col("_metadata.file_path").alias("path"), "length", F.col("modificationTime").alias("modified"), F.lit(spec.entity).alias("entity")
        )
        return found.join(self.loaded_files(), found.columns, "left_anti")

    def _merge_newest(self, spec: EntitySpec, batch_id: str, first: bool) -> bool:
        """Rebuild silver with each key's newest row; returns whether that changes the table. If not, its files stay."""
        changed = True

        def step() -> int:
            nonlocal changed
            drift = self.contract_violations(spec.entity)
            if drift:
                raise ValueError(f"schema drift in {spec.entity}: {drift}")
            typed = self.spark.table(quote(spec.bronze_table)).select(
                *map(compile_column, self.column_specs(spec.entity)), F.col(self.event_col).cast("timestamp_ntz").alias("event_time")
            )
            newest = newest_by(typed.where(not_null(spec.keys)), spec.keys, "event_time").drop("event_time").checkpoint(eager=True)
            if not first:
                differences = row_differences(_content(self.silver_frame(spec.entity)), _content(newest))
                changed = not differences.where("rows_before != rows_after").isEmpty()
            if changed:
                replace_table(newest, spec.silver_table, self.root)
            return newest.count() if changed else 0

        self._logged(batch_id, spec.entity, "silver", step)
        return changed

    def _take_in(self, entity: str, batch_id: str) -> tuple[str | None, list[tuple]]:
        """Load an entity's new files; returns its silver table if that changed, and the files."""
        spec = self.entity(entity)
        files = [tuple(r) for r in self.new_files(spec).collect()]
        if not files:
            return None, []
        if spec.load_type == "full":
            self.load_entity(entity, batch_id)
            return spec.silver_table, files
        if spec.load_type != "incremental":
            raise ValueError(f"unknown load type {spec.load_type!r} for {entity}")
        first = self.loaded_files().where(F.col("entity") == entity).isEmpty()
        self.ingest_entity(entity, batch_id, files=[path for path, *_ in files])
        return (spec.silver_table if self._merge_newest(spec, batch_id, first) else None), files

    def refresh_new_files(self, batch_id: str | None = None) -> set[str]:
        """Load what has landed since the last refresh, under one batch id; returns the silver and gold tables it changed."""
        shared_dir(self.spark)
        batch_id = new_batch_id(batch_id)
        with ThreadPoolExecutor(max_workers=MAX_PARALLEL_ENTITIES) as pool:
            taken = list(pool.map(lambda entity: self._take_in(entity, batch_id), self.active_entities()))
        changed = {table for table, _ in taken if table}
        for model in self.models() if changed else []:
            if changed & set(model.input_tables.values()):
                self.build_models(batch_id, model.model)
                changed.add(model.target_table)
        files = [file for _, found in taken for file in found]
        if files:
            self.spark.createDataFrame(files, FILE_SCHEMA).write.mode("append").parquet(self.files_path)
        return changed

    def stored_tables(self) -> dict[str, DataFrame]:
        """All silver and gold tables as stored now; later refreshes don't change these frames."""
        names = [self.entity(e).silver_table for e in self.active_entities()] + [m.target_table for m in self.models()]
        return {name: self.spark.read.parquet(table_location(self.spark, name)) for name in names}


def table_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table its layer and name, its rows in two states, and how many rows of the second equal none of the first.
    NULLs are equal; lineage columns don't count."""

    def summary(name: str) -> DataFrame:
        layer, table = name.split(".", 1)
        total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
        return row_differences(_content(before[name]), _content(after[name])).agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
            total(F.when(F.col("rows_before") == 0, F.col("rows_after"))).alias("rows_changed"),
        ).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "rows_before", "rows_after", "rows_changed")

    return reduce(DataFrame.unionAll, map(summary, after))
