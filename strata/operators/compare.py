"""Comparisons of two tables by content and of two sets of values by distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.star import bounded_broadcast
from strata.session import shared_dir

#: Size parameter of the quantile sketches. Ranks read from them are off by less than 0.002.
SKETCH_SIZE = 4000


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row in which a NULL counts as a value of its column."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def content_difference(built: DataFrame, served: DataFrame, by: Sequence[str]) -> DataFrame:
    """How many rows of two copies of a table find no equal row in the other, per value of ``by``.

    Returns ``by``, built_rows, served_rows, missing_rows (built rows left over), extra_rows (served rows left over) and
    content_match. Each row pairs with at most one equal row, NULLs being equal, so a row served twice is one extra row. The
    order of rows and their split into files don't matter.

    Both copies are first summed up to a row count and a sum of row hashes per group, which moves no rows. Rows are compared
    one by one only in groups where these differ. Equal sums of different rows are possible, with a chance of about 2^-64.
    """
    shared_dir(built.sparkSession)
    columns = built.columns

    def marked(rows: DataFrame, is_built: int) -> DataFrame:
        return rows.select(*columns, F.lit(is_built).alias("_built"), F.lit(1 - is_built).alias("_served"))

    both = marked(built, 1).unionByName(marked(served, 0))
    signed = F.when(F.col("_built") == 1, 1).otherwise(-1) * row_hash(columns).cast("decimal(20,0)")
    sums = both.groupBy(*by).agg(
        F.sum("_built").alias("built_rows"), F.sum("_served").alias("served_rows"), F.sum(signed).alias("_balance")
    ).checkpoint(eager=True)

    differs = (F.col("built_rows") != F.col("served_rows")) | (F.col("_balance") != 0)
    open_groups = bounded_broadcast(sums.where(differs).select(*[F.col(c).alias(f"_{c}") for c in by]))
    same_group = F.lit(True)
    for c in by:
        same_group = same_group & F.col(c).eqNullSafe(F.col(f"_{c}"))
    left_over = (
        both.join(open_groups, same_group, "left_semi")
        .groupBy(*columns)
        .agg((F.sum("_built") - F.sum("_served")).alias("_more"))
        .groupBy(*[F.col(c).alias(f"_{c}") for c in by])
        .agg(F.sum(F.greatest("_more", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("_more"), F.lit(0))).alias("extra"))
    )
    missing, extra = F.coalesce("missing", F.lit(0)), F.coalesce("extra", F.lit(0))
    return sums.join(left_over, same_group, "left").select(
        *by, "built_rows", "served_rows", missing.alias("missing_rows"), extra.alias("extra_rows"),
        (missing + extra == 0).alias("content_match"),
    )


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row of two states of a table with its numbers of occurrences, ``rows_before`` and ``rows_after``. NULLs
    are equal."""
    marked = [df.select(*before.columns, F.lit(i).alias("_after")) for i, df in enumerate((before, after))]
    return marked[0].unionByName(marked[1]).groupBy(*before.columns).agg(
        F.sum(1 - F.col("_after")).alias("rows_before"), F.sum("_after").alias("rows_after")
    )


def value_sketch(column: Column | str) -> Column:
    """Aggregates the distribution of a double column into a sketch of bounded size. NULLs are left out."""
    return F.kll_sketch_agg_double(column, F.lit(SKETCH_SIZE))


def distribution_distance(pairs: DataFrame, by: Sequence[str], one: str, other: str, steps: int = 1000) -> DataFrame:
    """The largest difference, over all numbers, between the shares of values at or below that number in two sketches.

    ``pairs`` holds one pair of sketches per value of ``by``. Returns ``by`` and distance; pairs with a missing sketch are left
    out. Each sketch is read as ``steps`` quantiles, which adds an error of at most 1 / ``steps``.
    """
    ranks = F.array(*[F.lit((i + 0.5) / steps) for i in range(steps)])

    def quantiles(sketch: str, sign: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks), lambda v: F.struct(v.alias("value"), F.lit(sign).alias("side")))

    points = pairs.select(*by, F.inline(F.concat(quantiles(one, 1), quantiles(other, -1))))
    ahead = F.sum("side").over(Window.partitionBy(*by).orderBy("value"))  # equal values count together
    return points.withColumn("ahead", F.abs(ahead)).groupBy(*by).agg((F.max("ahead") / steps).alias("distance"))
