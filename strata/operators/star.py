"""Star-schema joins, tagged unions, dense ids and top-k counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import shared_dir

# Lookups up to this many rows are broadcast; larger ones fall back to a shuffled join.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after proving it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the table turns out to be large;
    a larger table is returned unmarked and the planner (with adaptive execution) picks a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_roles(
    fact: DataFrame,
    lookup: DataFrame,
    lookup_key: str,
    roles: Mapping[str, str],
    attrs: Mapping[str, str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join one lookup once per role, adding ``<role>_<attr>`` columns.

    ``roles`` maps a role prefix to the fact column holding its key (e.g. pickup -> PULocationID); ``attrs`` maps
    lookup columns to attribute names. The lookup must hold one row per key (deduplicate it first), so fact rows
    never multiply; unmatched keys give NULLs.
    """
    lookup = bounded_broadcast(lookup.select(lookup_key, *attrs), max_broadcast_rows)
    out = fact
    for role, fact_key in roles.items():
        key_name = f"_{role}_{lookup_key}"
        renamed = lookup.select(
            F.col(lookup_key).alias(key_name),
            *[F.col(src).alias(f"{role}_{dst}") for src, dst in attrs.items()],
        )
        out = out.join(renamed, out[fact_key] == renamed[key_name], "left").drop(key_name)
    return out


def join_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Exact-match join to a lookup table, broadcast when its size is proven small."""
    return df.join(bounded_broadcast(lookup, max_broadcast_rows), on, how)


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Stack frames by column name, tagging each row with its frame's tag; duplicates are kept."""
    out: DataFrame | None = None
    for tag, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("union_tagged needs at least one frame")
    return out


def top_k_by_count(df: DataFrame, keys: Sequence[str], k: int, count_name: str) -> DataFrame:
    """The ``k`` most frequent key tuples with their counts; ties go to the lower keys, NULLs last.

    Counting is a partial + final aggregate; the top-k is a bounded ``TakeOrderedAndProject``.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    return counted.orderBy(*order).limit(k)


def with_dense_id(df: DataFrame, name: str, order_col: str, num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 without gaps in ascending ``order_col`` (which must be unique and non-NULL).

    No step runs on a single partition: rows are range-partitioned on the order key and sorted within each range,
    the sorted result is checkpointed to the shared folder (so partition contents are fixed and survive lost
    executors), each range's row count is collected (one number per partition), and every row gets its range's
    running offset plus its position within the range.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(parts, F.col(order_col)).sortWithinPartitions(order_col)
    local = ordered.select(
        "*",
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # _mono holds the partition index in its upper 31 bits and the row's position in the lower 33.
    position = F.col("_mono") - F.shiftleft(F.col("_range").cast("long"), 33)
    numbered = local.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_offset") + position)
    return numbered.drop("_range", "_mono", "_offset")


def flatten_star(fact: DataFrame, row_id: str, dims: Mapping[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Match every fact row to one row of each per-row dimension, and keep the rows found in all of them.

    ``dims`` maps the id that fact and dimension share to the dimension. In a per-row star these ids equal the fact's
    ``row_id``, so every join can use that one column: with all tables bucketed on their ids, no join moves a row. A fact
    with other ids is no such star and stops the job. The dimensions are as large as the fact, so they are never broadcast.
    """
    per_row = F.lit(True)
    for key in dims:
        per_row = per_row & F.col(key).eqNullSafe(F.col(row_id))
    out = fact.where(F.when(per_row, True).otherwise(F.raise_error(F.lit(f"ids that differ from {row_id}"))))
    for key, dim in dims.items():
        dim = dim.withColumnRenamed(key, "_id").hint("merge")
        out = out.join(dim, F.col(row_id) == F.col("_id")).drop("_id")
    return out.select(*columns)
