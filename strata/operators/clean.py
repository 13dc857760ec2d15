"""Projections, filters and deduplication."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_constants(df: DataFrame, **values) -> DataFrame:
    """Add literal columns, e.g. the source period of a monthly file."""
    return df.withColumns({name: F.lit(v) for name, v in values.items()})


def new_batch_id(batch_id: str | None = None) -> str:
    """The given batch id, or one generated id for the whole run when it is empty."""
    return batch_id if batch_id else str(uuid.uuid4())


#: What ``with_lineage`` adds.
LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file", "batch_id")


def with_lineage(df: DataFrame, batch_id: str, source_file: Column | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``, ``source_file`` (the file each row was read from) and ``batch_id``."""
    src = source_file if source_file is not None else F.col("_metadata.file_path")
    return df.select(
        "*",
        F.current_timestamp().alias("ingestion_timestamp"),
        src.alias("source_file"),
        F.lit(batch_id).alias("batch_id"),
    )


def filter_ranges(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Keep rows whose columns lie within inclusive ``(low, high)`` bounds (None = open). NULL drops the row."""
    cond: Column | None = None
    for name, (low, high) in bounds.items():
        c = F.col(name)
        part = c.isNotNull()
        if low is not None:
            part = part & (c >= low)
        if high is not None:
            part = part & (c <= high)
        cond = part if cond is None else cond & part
    return df if cond is None else df.filter(cond)


def not_null(keys: Sequence[str]) -> Column:
    """True when every key column is non-NULL (a NaN counts as a value)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is NULL; without keys nothing is dropped."""
    return df.filter(not_null(keys)) if keys else df


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Keep rows whose columns equal the given values (e.g. one batch, or active config rows)."""
    for name, v in values.items():
        df = df.filter(F.col(name) == F.lit(v))
    return df


def with_flags(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """Store predicates as boolean columns; a NULL input gives NULL, not false."""
    return df.withColumns(dict(predicates))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (NULLs compare equal). Planned as a partial + final aggregate, so copies
    collapse on the map side before the shuffle and a hot group of copies never reaches one task whole."""
    return df.dropDuplicates()


#: Rows that one task compares at most, about, in ``dedupe_in_ranges``.
ROWS_PER_RANGE = 500_000


def dedupe_in_ranges(df: DataFrame, order: Sequence[str], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``dedupe_rows`` for large tables with few copies: rows are dealt out by ranges of ``order`` and compared there.

    Tasks that read the table hold none of its rows, and the result stays in ranges, so it can be written by a column
    that follows ``order`` without another shuffle. All copies of a row go to one task, which keeps one of them.

    Rows are counted first (Parquet footers tell), as a task's memory follows its rows: large tables get more ranges, not
    larger ones. Where one range a core is enough, Spark chooses their number.
    """
    ranges = -(-df.count() // rows_per_range)
    few = ranges <= df.sparkSession.sparkContext.defaultParallelism
    dealt = df.repartitionByRange(*order) if few else df.repartitionByRange(ranges, *order)
    return dealt.dropDuplicates()


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """One row per key: the row first by ``order_by`` (default: every other column, in order), NULLs last.

    Ties on ``order_by`` go to the row first by the remaining columns, so the survivor does not depend on input
    order or partitioning. It is an aggregate of ``min`` (``max`` when ``descending``) over a struct, so Spark
    combines each key map-side before the shuffle; a key holding a third of all rows costs one row per task.
    """
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else others
    payload = [c for c in others if c not in order]
    fields: list[Column] = []
    for i, c in enumerate(order):
        present = F.col(c).isNotNull() if descending else F.col(c).isNull()
        fields.append(present.alias(f"_o{i}n"))
        fields.append(F.col(c).alias(f"_o{i}"))
    for i, c in enumerate(payload):
        fields.append(F.col(c).alias(f"_p{i}"))
    if not fields:
        return df.select(*keys).distinct()
    pick = F.max if descending else F.min
    best = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_best"))
    names = {c: f"_best._o{i}" for i, c in enumerate(order)}
    names.update({c: f"_best._p{i}" for i, c in enumerate(payload)})
    return best.select(*[F.col(c) if c in keys else F.col(names[c]).alias(c) for c in df.columns])


def recency(columns: Sequence[str], event_col: str) -> Column:
    """A struct of ``columns`` that sorts the latest ``event_col`` (a timestamp_ntz) first. Rows of the same time are told
    apart by the other columns, in order, ascending, NULLs last."""
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col(event_col)
    fields = [F.col(event_col).isNull().alias("_undated"), age.alias("_age")]
    for c in columns:
        fields += [F.col(c).isNull().alias(f"_no_{c}"), F.col(c)]
    return F.struct(*fields)


def newest_by(df: DataFrame, keys: Sequence[str], event_col: str) -> DataFrame:
    """One row per key: the first by ``recency``, whatever the order of the rows. Combined map-side, like ``first_by``."""
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(recency(others, event_col)).alias("_best"))
    return best.select(*[c if c in keys else F.col(f"_best.{c}") for c in df.columns])


def dedupe_keys(df: DataFrame, keys: Sequence[str] | None, order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per business key (see ``first_by``); without keys it is ``dedupe_rows``."""
    if not keys:
        return dedupe_rows(df)
    return first_by(df, keys, order_by)


def distinct_values(df: DataFrame, expr: Column | str, name: str | None = None) -> DataFrame:
    """Observed non-NULL values of an expression, the seed of a dimension."""
    c = F.col(expr) if isinstance(expr, str) else expr
    if name:
        c = c.alias(name)
    out = df.select(c)
    return out.where(F.col(out.columns[0]).isNotNull()).distinct()
