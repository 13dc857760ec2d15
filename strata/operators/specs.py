"""Column specs: declarative silver projections, their contract check, conforming with row accounting, and
spec inference by profiling.

A column spec row says how one silver column is made from a bronze table: ``source_expr`` (a bronze column name,
or any Spark SQL expression such as ``concat_ws(' ', name.givenName, name.familyName)``), the ``data_type`` it is
cast to, an optional text ``transform`` applied after the cast, and the ``target_col`` name. Bronze columns not
named by any active spec are dropped.

Spec expressions are SQL run with the job's rights: whoever can edit the config tables can run any SQL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.text import TRANSFORMS, cast_column
from strata.operators.clean import dedupe_keys, not_null

# A source expression made only of word characters is a column name; anything else is a SQL expression.
PLAIN_NAME = re.compile(r"\w+")


@dataclass(frozen=True)
class ColumnSpec:
    """One silver column of an entity. Without an ``ordinal`` it keeps its place in the given order."""

    entity: str
    source_expr: str
    target_col: str
    data_type: str
    transform: str | None = None
    is_active: int = 1
    ordinal: int | None = None

    @property
    def is_plain_name(self) -> bool:
        return PLAIN_NAME.fullmatch(self.source_expr) is not None


def parse_keys(primary_key: str | None) -> list[str]:
    """A comma-separated business key (target column names) as a list; empty parts are ignored."""
    return [k.strip() for k in (primary_key or "").split(",") if k.strip()]


def active_specs(specs: Iterable[ColumnSpec]) -> list[ColumnSpec]:
    """Active specs in ordinal order."""
    return sorted((s for s in specs if s.is_active == 1), key=lambda s: s.ordinal or 0)


def check_contract(columns: Sequence[str], specs: Sequence[ColumnSpec], keys: Sequence[str]) -> list[tuple[str, str]]:
    """Violations of an entity's spec by a landed table, as ``(kind, name)`` pairs; empty means no drift.

    ``missing_source_column``: a plain-name source column is absent (compared case-sensitively; expressions are
    not checked). ``key_not_target``: a key column is not a target column. Extra columns and type changes pass.
    Only the schema is read, so the check costs no Spark job.
    """
    present = set(columns)
    out = [("missing_source_column", s.source_expr) for s in specs if s.is_plain_name and s.source_expr not in present]
    targets = {s.target_col for s in specs}
    out += [("key_not_target", k) for k in keys if k not in targets]
    return out


def unknown_transforms(specs: Sequence[ColumnSpec]) -> list[str]:
    """Transform names that no text transform implements."""
    return sorted({s.transform for s in specs if s.transform and s.transform not in TRANSFORMS})


def compile_column(spec: ColumnSpec, on_error: str = "null") -> Column:
    """Source column or expression -> cast -> optional transform -> alias."""
    src = F.col(f"`{spec.source_expr}`") if spec.is_plain_name else F.expr(spec.source_expr)
    c = cast_column(src, spec.data_type, on_error=on_error)
    if spec.transform:
        c = TRANSFORMS[spec.transform](c)
    return c.alias(spec.target_col)


def project_specs(df: DataFrame, specs: Sequence[ColumnSpec], on_error: str = "null") -> DataFrame:
    """One ``select`` of every active spec, in ordinal order."""
    return df.select(*[compile_column(s, on_error) for s in active_specs(specs)])


@dataclass
class ConformCounts:
    """Row accounting of one conform: ``rows_in = null_key_rejects + duplicates_removed + rows_out``."""

    rows_in: int
    null_key_rejects: int
    duplicates_removed: int
    rows_out: int


class Conformed:
    """A conformed (not yet executed) silver DataFrame whose row counts are observed while it is written.

    The three ``Observation`` points ride on the write job itself, so accounting costs no extra pass over bronze.
    """

    def __init__(self, df: DataFrame, observed_in: Observation, observed_valid: Observation, observed_out: Observation):
        self.df = df
        self._in, self._valid, self._out = observed_in, observed_valid, observed_out

    def counts(self) -> ConformCounts:
        """Counts after the DataFrame has been executed (e.g. written)."""
        rows_in = self._in.get["n"]
        valid = self._valid.get["n"]
        out = self._out.get["n"]
        return ConformCounts(rows_in, rows_in - valid, valid - out, out)


def conform_frame(
    bronze: DataFrame, specs: Sequence[ColumnSpec], keys: Sequence[str], on_error: str = "null"
) -> DataFrame:
    """Project by spec, drop rows with a NULL key, keep one row per key (see ``dedupe_keys``)."""
    selected = project_specs(bronze, specs, on_error)
    valid = selected.filter(not_null(keys)) if keys else selected
    return dedupe_keys(valid, keys)


def conform_observed(
    bronze: DataFrame, specs: Sequence[ColumnSpec], keys: Sequence[str], on_error: str = "null"
) -> Conformed:
    """``conform_frame`` with row counts observed at its input, after the key filter and at its output."""
    obs_in, obs_valid, obs_out = Observation(), Observation(), Observation()
    n = F.count(F.lit(1)).alias("n")
    selected = project_specs(bronze.observe(obs_in, n), specs, on_error)
    valid = (selected.filter(not_null(keys)) if keys else selected).observe(obs_valid, n)
    out = dedupe_keys(valid, keys).observe(obs_out, n)
    return Conformed(out, obs_in, obs_valid, obs_out)


def null_key_rows(bronze: DataFrame, specs: Sequence[ColumnSpec], keys: Sequence[str], on_error: str = "null") -> DataFrame:
    """The bronze rows, unchanged, that conforming rejects because a key is NULL after casting."""
    if not keys:
        return bronze.limit(0)
    by_target = {s.target_col: s for s in active_specs(specs)}
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | compile_column(by_target[k], on_error).isNull()
    return bronze.filter(any_null)


# ----------------------------------------------------------------- inference

INT_PATTERN = r"^-?[0-9]+$"
DOUBLE_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Candidate types, most specific first.
TYPE_ORDER = ("int", "double", "date", "timestamp")


def snake_case(name: str) -> str:
    """``circuitId`` -> ``circuit_id``: an underscore before each capital that follows a lower-case letter or
    digit, then all lower case."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def _fits(v: Column, kind: str) -> Column:
    if kind == "int":
        return v.rlike(INT_PATTERN) & v.try_cast("int").isNotNull()
    if kind == "double":
        return v.rlike(DOUBLE_PATTERN)
    if kind == "date":
        return v.rlike(DATE_PATTERN) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    return v.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def infer_column_spec(df: DataFrame, entity: str) -> list[ColumnSpec]:
    """Propose a spec for every text column of a landed table: snake_case target, guessed type, no transform.

    One aggregate over the table counts, per column and candidate type, the non-NULL values (trimmed; empty
    counts as NULL) that do not fit; the first type with none wins, else ``string``. Only the count row reaches
    the driver. Ordinals are 1-based positions in the landed table; non-text columns are left out.
    """
    text_cols = [(i, f.name) for i, f in enumerate(df.schema.fields, start=1) if isinstance(f.dataType, StringType)]
    if not text_cols:
        return []
    aggs = []
    for j, (_, name) in enumerate(text_cols):
        v = F.nullif(F.trim(F.col(f"`{name}`")), F.lit(""))
        aggs.append(F.count(v).alias(f"c{j}_n"))
        for kind in TYPE_ORDER:
            aggs.append(F.count_if(v.isNotNull() & ~F.coalesce(_fits(v, kind), F.lit(False))).alias(f"c{j}_{kind}"))
    row = df.agg(*aggs).first()
    specs = []
    for j, (ordinal, name) in enumerate(text_cols):
        kind = "string"
        if row[f"c{j}_n"] > 0:
            kind = next((k for k in TYPE_ORDER if row[f"c{j}_{k}"] == 0), "string")
        specs.append(ColumnSpec(entity, name, snake_case(name), kind, ordinal=ordinal))
    return specs
