"""Monthly trip files whose columns changed over the years, brought into one bronze table.

Files may lack columns, name them in other case, or store them in other types. Each distinct format is one scan, however many
months share it. Values are converted only where nothing is lost; a value or a column that has no place in the bronze table
stops the load instead of vanishing.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from strata.plans.trips.silver import with_source_period
from strata.sinks.files import write_periods

#: A monthly delivery: one file, or one folder of part files, that is named after its month.
DELIVERY_PATTERN = r"^(.*?(?<![0-9a-f])\d{4}-\d{2}(?![0-9a-f])[^/]*\.parquet)(?:/[^/]*)?$"


def exact_cast(column: Column, source: DataType, target: DataType) -> Column:
    """``column`` as ``target``; a value that would change stops the job. NaN is a missing value where ``target`` has none."""
    if source == target:
        return column
    floating = (DoubleType, FloatType)
    if isinstance(source, floating) and not isinstance(target, floating):
        column = F.when(~F.isnan(column), column)
    cast = column.try_cast(target)
    kept = column.isNull() | F.coalesce(cast.try_cast(source) == column, F.lit(False))
    problem = F.concat(F.lit(f"not a {target.simpleString()}: "), column.cast("string"))
    return F.when(kept, cast).otherwise(F.raise_error(problem))


def in_format(df: DataFrame, schema: StructType) -> DataFrame:
    """``df`` with the columns of ``schema``, matched without regard to case. Missing ones are NULL; others raise ``ValueError``."""
    given = {f.name.lower(): f for f in df.schema}
    unknown = sorted(set(given) - {f.name.lower() for f in schema})
    if unknown:
        raise ValueError(f"columns without a place in the table: {unknown}")

    def column(name: str, target: DataType) -> Column:
        field = given.get(name.lower())
        return exact_cast(F.col(f"`{field.name}`"), field.dataType, target) if field else F.lit(None).cast(target)

    return df.select(*[column(f.name, f.dataType).alias(f.name) for f in schema])


def deliveries(spark: SparkSession, landing: str) -> list[str]:
    """Paths of the monthly deliveries anywhere under ``landing``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing).select("path")
    found = files.select(F.regexp_extract("path", DELIVERY_PATTERN, 1).alias("path")).distinct()
    return sorted(r.path for r in found.collect() if r.path)


def merge_formats(spark: SparkSession, landing: str, schema: StructType, bronze: str) -> None:
    """Write all monthly deliveries to ``bronze`` by source year and month, with the columns of ``schema`` and ``source_file``,
    the delivery's name. Repeated rows are kept; a month that is loaded again is replaced."""
    paths = deliveries(spark, landing)
    with ThreadPoolExecutor(max_workers=8) as pool:  # one footer each
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    formats: dict[str, list[str]] = defaultdict(list)
    for path, found in zip(paths, schemas):
        formats[found.simpleString()].append(path)

    def scan(group: list[str]) -> DataFrame:
        name = F.regexp_extract(F.regexp_extract("_metadata.file_path", DELIVERY_PATTERN, 1), "([^/=]*)$", 1)
        return in_format(spark.read.parquet(*group).withColumn("source_file", name), schema)

    write_periods(with_source_period(reduce(DataFrame.unionByName, map(scan, formats.values()))), bronze)


def period_sums(bronze: DataFrame) -> DataFrame:
    """Rows, passengers and both fees per source month. A column that a month's file lacks has no sum."""
    return bronze.groupBy("year", "month").agg(
        F.count("*").alias("row_count"),
        F.sum("passenger_count").alias("passenger_sum"),
        F.sum("Airport_fee").alias("airport_fee_sum"),
        F.sum("cbd_congestion_fee").alias("cbd_fee_sum"),
    )
