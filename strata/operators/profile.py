"""Profiling aggregates: shape, key cardinality, NULL counts, numeric ranges, partition counts and row-count
reconciliation between two copies of a set of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """Rows and columns of a table, in one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).alias("column_count"))


def key_cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count beside the exact number of distinct key tuples; tuples containing a NULL are not counted."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(*[F.col(c) for c in cols]).alias("distinct_keys"),
    )


def approx_key_cardinality(df: DataFrame, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Exact row count beside a HyperLogLog++ estimate of distinct key tuples (tuples with a NULL skipped).

    The estimate keeps a fixed-size sketch per task and merges sketches, so it needs no shuffle of the keys.
    """
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    key = F.when(complete, F.struct(*[F.col(c) for c in cols]))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_distinct_keys"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row: for every column the number of rows where it is NULL (a NaN is a value, not NULL)."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def numeric_summary(df: DataFrame, col: Column | str, prefix: str) -> DataFrame:
    """Minimum, maximum and mean of one numeric expression."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.min(c).alias(f"min_{prefix}"), F.max(c).alias(f"max_{prefix}"), F.avg(c).alias(f"avg_{prefix}"))


def partition_counts(df: DataFrame, cols: Sequence[str], name: str = "row_count") -> DataFrame:
    """Rows per value of the partition columns."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def value_usage(tables: Mapping[str, DataFrame], column: str) -> DataFrame:
    """How many rows of each table hold each value of ``column``: one row per value found in any of them, NULL included, and
    one count per table, under the table's name. Only counts are shuffled, so a frequent value is no hot key."""
    used: DataFrame | None = None
    for name, df in tables.items():
        rows = df.select(column, *[F.lit(int(other == name)).alias(other) for other in tables])
        used = rows if used is None else used.unionByName(rows)
    if used is None:
        raise ValueError("value_usage needs at least one table")
    return used.groupBy(column).agg(*[F.sum(name).alias(name) for name in tables])


def table_counts(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """One row per named table: ``table_name`` and its row count as column ``name``. Each count is a partial and
    final aggregate, so only one number per task is shuffled."""
    out: DataFrame | None = None
    for table, df in tables.items():
        count = df.agg(F.count(F.lit(1)).alias(name)).select(F.lit(table).alias("table_name"), name)
        out = count if out is None else out.unionByName(count)
    if out is None:
        raise ValueError("table_counts needs at least one table")
    return out


def reconcile_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two ``(table_name, <count>)`` frames by table name: both counts and ``counts_match``. A table on
    one side only is kept, with a NULL count on the other side, and does not match."""
    (left,) = [c for c in expected.columns if c != "table_name"]
    (right,) = [c for c in actual.columns if c != "table_name"]
    return expected.join(actual, "table_name", "full").withColumn(
        "counts_match", F.coalesce(F.col(left) == F.col(right), F.lit(False))
    )


def reference_counts(fact: DataFrame, keys: Mapping[str, Column], dimensions: Mapping[str, tuple[str, DataFrame, Column]]) -> DataFrame:
    """How many fact rows find no, one or several rows of a dimension, for every key in one pass over the fact.

    ``keys`` maps a key's name to its value in the fact, ``dimensions`` to the dimension's name, rows and value there.
    Returns (fact_key, dimension, null_key, unmatched, matched_once, matched_many); a fact without rows gives zeros.
    Fact rows are counted by key value before they meet the dimensions, so a frequent key makes no large join group.
    """
    values = F.array(*[F.struct(F.lit(n).alias("fact_key"), c.cast("string").alias("value")) for n, c in keys.items()])
    used = fact.select(F.inline(values)).groupBy("fact_key", "value").agg(F.count("*").alias("rows"))
    held: DataFrame | None = None
    for name, (_, rows, value) in dimensions.items():
        found = rows.select(F.lit(name).alias("fact_key"), value.cast("string").alias("value"))
        held = found if held is None else held.union(found)
    held = held.groupBy("fact_key", "value").agg(F.count("*").alias("times"))
    met = used.join(held, ["fact_key", "value"], "left")
    times = F.coalesce("times", F.lit(0))
    null = F.col("value").isNull()
    total = lambda condition, name: F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)
    counts = met.groupBy("fact_key").agg(
        total(null, "null_key"),
        total(~null & (times == 0), "unmatched"),
        total(~null & (times == 1), "matched_once"),
        total(~null & (times > 1), "matched_many"),
    )
    names = fact.sparkSession.createDataFrame([(k, d[0]) for k, d in dimensions.items()], "fact_key string, dimension string")
    return names.join(counts, "fact_key", "left").na.fill(0)
