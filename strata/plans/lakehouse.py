"""A config-driven medallion lakehouse: sources land in bronze, specs conform them into silver, SQL models build
gold, and every step writes a run-log row.

Pipelines are data, not code. Three config tables drive everything:

* ``meta.entities``: one row per source (path, format and reader options, business key, bronze table, write mode).
* ``meta.columns``: the silver column specs of each entity (see ``strata.operators.specs``).
* ``meta.gold_models``: SQL models with an ordinal, built in that order.

Adding a source means adding config rows, not code. Tables live in the session catalog under the layer schemas
``bronze``, ``silver``, ``gold``, ``meta`` and ``quarantine``, stored as Parquet under the lakehouse root. A
replaced table is written to a new folder first, so a failed write keeps the old table. One session catalog
holds one lakehouse at a time: opening a lakehouse at another root re-points the layer tables there.

Gold model SQL names its inputs as ``{placeholders}``; each maps to a layer table (``races=silver.races``).
The build passes those tables as DataFrames to ``spark.sql``, and the same SQL runs over any DataFrames
supplied directly (see ``render_model``). Config SQL runs with the job's rights.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators.clean import new_batch_id, with_lineage
from strata.operators.specs import (
    ColumnSpec,
    ConformCounts,
    active_specs,
    check_contract,
    conform_observed,
    null_key_rows,
    parse_keys,
    unknown_transforms,
)
from strata.sinks.runlog import LogEntry, RunLog, utc_now
from strata.sinks.tables import append_table, ensure_schema, replace_table
from strata.sources.catalog import quote
from strata.sources.files import scan_source

LAYERS = ("bronze", "silver", "gold", "meta", "quarantine")
MAX_PARALLEL_ENTITIES = 6

ENTITY_SCHEMA = (
    "entity string not null, source_path string not null, file_format string not null, delimiter string, "
    "header boolean, multiline boolean, null_value string, primary_key string, bronze_table string not null, "
    "write_mode string not null, load_type string not null, is_active int not null, source_schema string"
)
COLUMN_SCHEMA = (
    "entity string, ordinal int, source_expr string, target_col string, data_type string, transform string, "
    "is_active int"
)
MODEL_SCHEMA = "model string, target_table string, sql_text string, inputs string, ordinal int, is_active int"


@dataclass(frozen=True)
class EntitySpec:
    """One landed source. ``primary_key`` holds comma-separated silver column names. ``source_schema`` is an
    optional DDL schema for the reader: without it CSV is read as text and JSON schemas are inferred, which costs
    one extra pass over the landing folder, so large JSON sources should declare it."""

    entity: str
    source_path: str
    file_format: str
    delimiter: str | None = None
    header: bool | None = None
    multiline: bool | None = None
    null_value: str | None = None
    primary_key: str | None = None
    bronze_table: str = ""
    write_mode: str = "overwrite"
    load_type: str = "full"
    is_active: int = 1
    source_schema: str | None = None

    @property
    def keys(self) -> list[str]:
        return parse_keys(self.primary_key)

    @property
    def silver_table(self) -> str:
        return f"silver.{self.entity}"


@dataclass(frozen=True)
class ModelSpec:
    """A gold SQL model. ``inputs`` maps the SQL's placeholders to layer tables, as ``name=schema.table`` pairs
    separated by commas."""

    model: str
    target_table: str
    sql_text: str
    inputs: str
    ordinal: int
    is_active: int = 1

    @property
    def input_tables(self) -> dict[str, str]:
        pairs = [p.split("=", 1) for p in self.inputs.split(",") if p.strip()]
        return {k.strip(): v.strip() for k, v in pairs}


def render_model(spark: SparkSession, model: ModelSpec, frames: Mapping[str, DataFrame]) -> DataFrame:
    """The model's SQL over the given DataFrames, one per placeholder (the planner sees one plan)."""
    missing = sorted(set(model.input_tables) - set(frames))
    if missing:
        raise ValueError(f"model {model.model} needs inputs {missing}")
    return spark.sql(model.sql_text, **{k: frames[k] for k in model.input_tables})


class StepFailed(RuntimeError):
    """Raised after one or more logged steps failed; ``steps`` names them."""

    def __init__(self, what: str, steps: Sequence[str]):
        super().__init__(f"{what} failed: {', '.join(steps)}")
        self.steps = list(steps)


class Lakehouse:
    """A config-driven lakehouse rooted at ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        for layer in LAYERS:
            ensure_schema(spark, layer, root)
        self.run_log = RunLog(spark, os.path.join(root, "meta", "run_log"))

    # ------------------------------------------------------------------ config

    def save_config(
        self,
        entities: Sequence[EntitySpec],
        columns: Sequence[ColumnSpec],
        models: Sequence[ModelSpec],
    ) -> None:
        """Store the pipeline definition as the three config tables, replacing earlier versions. Columns without an
        ordinal are numbered in the order given."""
        spark = self.spark
        replace_table(spark.createDataFrame([tuple(e.__dict__.values()) for e in entities], ENTITY_SCHEMA),
                      "meta.entities", self.root)
        replace_table(self._column_rows(columns), "meta.columns", self.root)
        replace_table(spark.createDataFrame([tuple(m.__dict__.values()) for m in models], MODEL_SCHEMA),
                      "meta.gold_models", self.root)

    def add_column_specs(self, specs: Sequence[ColumnSpec]) -> list[str]:
        """Add spec rows only for entities that have none yet; existing rows are never changed. Returns the
        entities added."""
        configured = {r["entity"] for r in self.spark.table("meta.columns").select("entity").distinct().collect()}
        new = [s for s in specs if s.entity not in configured]
        if new:
            append_table(self._column_rows(new), "meta.columns", self.root)
        return sorted({s.entity for s in new})

    def add_entity(self, spec: EntitySpec, columns: Sequence[ColumnSpec]) -> None:
        """Add a source by config rows alone: one for the entity and one for each silver column. The rows of other
        entities are not touched; an entity that has rows already raises ``ValueError``."""
        astray = sorted({c.entity for c in columns} - {spec.entity})
        if astray:
            raise ValueError(f"columns of other entities: {astray}")
        for table in ("meta.entities", "meta.columns"):
            if not self.spark.table(table).filter(F.col("entity") == spec.entity).isEmpty():
                raise ValueError(f"entity {spec.entity!r} is configured already in {table}")
        # The columns go first: an entity becomes visible to a refresh only once it can be conformed.
        append_table(self._column_rows(columns), "meta.columns", self.root)
        append_table(self.spark.createDataFrame([tuple(spec.__dict__.values())], ENTITY_SCHEMA), "meta.entities", self.root)

    def change_entity(self, name: str, **changes) -> EntitySpec:
        """Change fields of one active entity, e.g. its source path or ``is_active``; all other rows stay."""
        changed = replace(self.entity(name), **changes)
        entities = self.spark.table("meta.entities")
        row = self.spark.createDataFrame([tuple(changed.__dict__.values())], ENTITY_SCHEMA)
        others = entities.filter((F.col("entity") != name) | (F.col("is_active") != 1))
        replace_table(others.unionByName(row), "meta.entities", self.root)
        return changed

    def _column_rows(self, specs: Iterable[ColumnSpec]) -> DataFrame:
        """Config rows of column specs; one without an ordinal gets its place among the given ones of its entity."""
        places: Counter[str] = Counter()
        rows = []
        for c in specs:
            places[c.entity] += 1
            ordinal = places[c.entity] if c.ordinal is None else c.ordinal
            rows.append((c.entity, ordinal, c.source_expr, c.target_col, c.data_type, c.transform, c.is_active))
        return self.spark.createDataFrame(rows, COLUMN_SCHEMA)

    def save_table(self, df: DataFrame, name: str) -> str:
        """Replace any layer table, e.g. a reference lookup read by gold models."""
        return replace_table(df, name, self.root)

    def entity(self, name: str) -> EntitySpec:
        """The active config row of an entity; ``ValueError`` unless there is exactly one."""
        rows = (
            self.spark.table("meta.entities")
            .filter((F.col("entity") == name) & (F.col("is_active") == 1))
            .collect()
        )
        if len(rows) != 1:
            raise ValueError(f"entity {name!r} has {len(rows)} active config rows, not one")
        return EntitySpec(**rows[0].asDict())

    def active_entities(self) -> list[str]:
        rows = self.spark.table("meta.entities").filter(F.col("is_active") == 1).select("entity").collect()
        return sorted(r["entity"] for r in rows)

    def column_specs(self, entity: str) -> list[ColumnSpec]:
        rows = self.spark.table("meta.columns").filter(F.col("entity") == entity).collect()
        return active_specs(ColumnSpec(**r.asDict()) for r in rows)

    def models(self, model: str | None = None) -> list[ModelSpec]:
        """Active models in ordinal order, or only the named one; no match raises ``ValueError``."""
        q = self.spark.table("meta.gold_models").filter(F.col("is_active") == 1)
        if model:
            q = q.filter(F.col("model") == model)
        found = sorted((ModelSpec(**r.asDict()) for r in q.collect()), key=lambda m: (m.ordinal, m.model))
        if not found:
            raise ValueError(f"no active gold model matches {model or 'ALL'!r}")
        return found

    # ------------------------------------------------------------------ logging

    def _logged(self, batch_id: str, entity: str, layer: str, step):
        """Run ``step()`` (returning rows written) and append one SUCCESS or FAILED log row; failures re-raise."""
        start = utc_now()
        try:
            rows = step()
        except Exception as err:
            self.run_log.append(LogEntry(batch_id, entity, layer, "FAILED", None, start, utc_now(), str(err)))
            raise
        self.run_log.append(LogEntry(batch_id, entity, layer, "SUCCESS", rows, start, utc_now()))
        return rows

    # ------------------------------------------------------------------ bronze

    def land(self, spec: EntitySpec) -> DataFrame:
        """The entity's source as Spark reads it by its configured format and options."""
        return scan_source(
            self.spark,
            spec.source_path,
            spec.file_format,
            header=spec.header,
            delimiter=spec.delimiter,
            multiline=spec.multiline,
            null_value=spec.null_value,
            schema=spec.source_schema,
        )

    def ingest_entity(self, entity: str, batch_id: str | None = None, files: Sequence[str] | None = None) -> int:
        """Land a source unchanged plus lineage into its bronze table by overwrite or append; returns the rows
        this batch added (counted while writing) and logs the step. With ``files``, paths as in the file metadata of a
        scan, no other file of the source is read."""
        batch_id = new_batch_id(batch_id)

        def step() -> int:
            spec = self.entity(entity)
            obs = Observation()
            source = self.land(spec)
            if files is not None:
                source = source.where(F.col("_metadata.file_path").isin(list(files)))
            landed = with_lineage(source, batch_id).observe(obs, F.count(F.lit(1)).alias("n"))
            mode = spec.write_mode.strip().lower()
            if mode == "overwrite":
                replace_table(landed, spec.bronze_table, self.root)
            elif mode == "append":
                append_table(landed, spec.bronze_table, self.root)
            else:
                raise ValueError(f"unknown write mode {spec.write_mode!r} for {entity}")
            return obs.get["n"]

        return self._logged(batch_id, entity, "bronze", step)

    # ------------------------------------------------------------------ silver

    def contract_violations(self, entity: str, columns: Sequence[str] | None = None) -> list[tuple[str, str]]:
        """Drift of the bronze table (or of ``columns``) against the entity's silver spec and key."""
        spec = self.entity(entity)
        cols = columns if columns is not None else self.spark.table(quote(spec.bronze_table)).columns
        return check_contract(cols, self.column_specs(entity), spec.keys)

    def conform_entity(self, entity: str, batch_id: str | None = None) -> ConformCounts:
        """Rebuild ``silver.<entity>`` from all of bronze by its column specs; returns the row accounting."""
        batch_id = new_batch_id(batch_id)
        counts: list[ConformCounts] = []

        def step() -> int:
            spec = self.entity(entity)
            specs = self.column_specs(entity)
            if not specs:
                raise ValueError(f"entity {entity!r} has no active column specs")
            bad = unknown_transforms(specs)
            if bad:
                raise ValueError(f"entity {entity!r} names unknown transforms {bad}")
            bronze = self.spark.table(quote(spec.bronze_table))
            drift = check_contract(bronze.columns, specs, spec.keys)
            if drift:
                raise ValueError(f"schema drift in {entity}: {drift}")
            conformed = conform_observed(bronze, specs, spec.keys)
            replace_table(conformed.df, spec.silver_table, self.root)
            counts.append(conformed.counts())
            return counts[0].rows_out

        self._logged(batch_id, entity, "silver", step)
        return counts[0]

    def quarantine_entity(self, entity: str, batch_id: str | None = None, reason: str = "null_key") -> int:
        """Write the bronze rows that conforming rejects for a NULL key, unchanged, with ``entity``, ``reason``
        and ``rejected_batch_id`` to ``quarantine.<entity>``; returns how many there are."""
        batch_id = new_batch_id(batch_id)
        spec = self.entity(entity)
        bronze = self.spark.table(quote(spec.bronze_table))
        obs = Observation()
        rejects = null_key_rows(bronze, self.column_specs(entity), spec.keys).select(
            "*",
            F.lit(entity).alias("entity"),
            F.lit(reason).alias("reason"),
            F.lit(batch_id).alias("rejected_batch_id"),
        )
        replace_table(rejects.observe(obs, F.count(F.lit(1)).alias("n")), f"quarantine.{entity}", self.root)
        return obs.get["n"]

    def silver_frame(self, entity: str) -> DataFrame:
        return self.spark.table(quote(self.entity(entity).silver_table))

    # ------------------------------------------------------------------ gold

    def build_models(self, batch_id: str | None = None, model: str | None = None) -> list[tuple[str, str, str, int | None]]:
        """Materialise the active models in ordinal order (or only ``model``), continuing past failures; each is
        logged. Returns ``(model, target_table, status, rows_written)`` per model, and raises ``StepFailed``
        naming the failed models after all have run."""
        batch_id = new_batch_id(batch_id)
        try:
            models = self.models(model)
        except ValueError as err:
            now = utc_now()
            self.run_log.append(LogEntry(batch_id, model or "ALL", "gold", "FAILED", None, now, now, str(err)))
            raise
        results, failed = [], []
        for m in models:

            def step(m: ModelSpec = m) -> int:
                frames = {k: self.spark.table(quote(t)) for k, t in m.input_tables.items()}
                obs = Observation()
                df = render_model(self.spark, m, frames).observe(obs, F.count(F.lit(1)).alias("n"))
                replace_table(df, m.target_table, self.root)
                return obs.get["n"]

            try:
                rows = self._logged(batch_id, m.model, "gold", step)
                results.append((m.model, m.target_table, "SUCCESS", rows))
            except Exception:
                results.append((m.model, m.target_table, "FAILED", None))
                failed.append(m.model)
        if failed:
            raise StepFailed("gold models", failed)
        return results

    # ------------------------------------------------------------------ refresh

    def load_entity(self, entity: str, batch_id: str) -> ConformCounts:
        """Bronze landing, then silver conform, of one entity."""
        self.ingest_entity(entity, batch_id)
        return self.conform_entity(entity, batch_id)

    def refresh(
        self,
        batch_id: str | None = None,
        entities: Sequence[str] | None = None,
        max_parallel: int = MAX_PARALLEL_ENTITIES,
    ) -> str:
        """Land and conform every active entity (up to ``max_parallel`` at once, each as its own Spark jobs),
        then build gold once, all under one batch id. Gold starts only after every entity's silver step and is
        skipped when any entity failed. Returns the batch id; the run log holds the outcome."""
        batch_id = new_batch_id(batch_id)
        names = list(entities) if entities is not None else self.active_entities()
        failed: list[str] = []
        if names:
            with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(names)))) as pool:
                futures = {name: pool.submit(self.load_entity, name, batch_id) for name in names}
            for name, fut in futures.items():
                if fut.exception() is not None:
                    failed.append(name)
        if failed:
            raise StepFailed("entities", failed)
        self.build_models(batch_id)
        return batch_id
