"""Dataset writers: whole datasets, event-month partitions, source periods and published copies."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned dataset."""
    df.write.mode("overwrite").parquet(path)


def clustered_for_write(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows grouped by the partition columns before a partitioned write, through a rebalance.

    Each task then writes few files per partition value instead of one per value it happens to hold. Unlike a
    hash repartition on the same columns, adaptive execution splits a value too large for one task (a month
    holding a third of all rows) into pieces of the advisory partition size and merges small values, so no
    single task writes a whole month.
    """
    return df.hint("rebalance", *cols)


#: Files that a task keeps open at once when its rows are not sorted by partition.
OPEN_FILES = 24


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Tasks keep a file open per partition value, up to ``OPEN_FILES``, instead of sorting all their rows by it first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_grouped(df: DataFrame, path: str, cols: Sequence[str], replace_all: bool = True) -> None:
    """Replace a dataset partitioned by ``cols`` (or only the partitions in ``df``) whose rows already come grouped: each
    task holds few values of ``cols``, as after a read of a dataset with this layout. Nothing is shuffled or sorted.

    Files are compressed with zstd, which takes half the space of the default for hexadecimal keys.
    """
    mode = "static" if replace_all else "dynamic"
    with _unsorted_writes(df.sparkSession):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode).option("compression", "zstd")
        writer.partitionBy(*cols).parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Replace a dataset partitioned by ``cols``, clustered by ``clustered_for_write``. Tasks write rows as they come, so
    their memory does not follow the size of a partition."""
    write_grouped(clustered_for_write(df, cols), path, cols)


def write_periods(df: DataFrame, path: str, cols: Sequence[str] = ("year", "month")) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite); others stay untouched."""
    (
        clustered_for_write(df, cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def write_period(df: DataFrame, path: str, year: int, month: int) -> None:
    """Replace one source period's partition with ``df`` (which holds that period's rows, without the period
    columns). An empty ``df`` leaves the period empty rather than keeping the old rows."""
    target = os.path.join(path, f"year={int(year)}", f"month={int(month)}")
    df.drop("year", "month").write.mode("overwrite").option("compression", "zstd").parquet(target)


def publish_dataset(df: DataFrame, dst: str, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Copy a dataset, read from files of the same layout, to its serving location, replacing the earlier copy.

    Returns the served copy's file manifest (file path and rows), computed by a distributed scan of the new files.
    """
    if partition_cols:
        write_grouped(df, dst, partition_cols)
    else:
        write_parquet(df, dst)
    served = df.sparkSession.read.parquet(dst)
    return served.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))
