"""Trip lakehouse jobs that write layers: silver and gold builds, period loads with a ledger, period rebuilds
and publishing to a serving location.

A lakehouse lives under one root folder::

    <root>/bronze/trips/year=/month=        raw rows by source period
    <root>/silver/trips/pickup_year=/pickup_month=   silver by event month
    <root>/silver/trips_published/year=/month=       silver by source period
    <root>/gold/<table>                      star tables; the fact by source period
    <root>/meta/ingestion_log                period ledger of all jobs (append-only)
    <root>/meta/files_without_month          files that no period can take
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from strata.sinks.files import clustered_for_write, publish_dataset, write_grouped, write_parquet, write_period
from strata.operators.profile import reconcile_counts, table_counts
from strata.sources.catalog import register_views
from strata.sources.files import query_files
from strata.plans.trips.gold import GOLD_TABLES, fact_taxi_trips, gold_tables
from strata.plans.trips.silver import PUBLISHED_COLUMNS, SILVER_COLUMNS, clean_trips, with_source_period

LEDGER_SCHEMA = StructType(
    [
        StructField("year", IntegerType(), False),
        StructField("month", IntegerType(), False),
        StructField("status", StringType(), False),
    ]
)


@dataclass(frozen=True)
class TripLakehouse:
    """Folder layout of one trip lakehouse."""

    root: str

    @property
    def bronze(self) -> str:
        return os.path.join(self.root, "bronze", "trips")

    @property
    def silver(self) -> str:
        return os.path.join(self.root, "silver", "trips")

    @property
    def published(self) -> str:
        return os.path.join(self.root, "silver", "trips_published")

    def gold(self, table: str) -> str:
        return os.path.join(self.root, "gold", table)

    def served(self, table: str) -> str:
        return os.path.join(self.root, "serving", table)

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "meta", "ingestion_log")

    @property
    def files_without_month(self) -> str:
        return os.path.join(self.root, "meta", "files_without_month")


# ---------------------------------------------------------------- silver and gold


def silver_from_published(published: DataFrame) -> DataFrame:
    """Silver trips recovered from the published copy: pickup year, month and day derive from the pickup."""
    pickup = F.col("tpep_pickup_datetime")
    return published.withColumns(
        {"pickup_year": F.year(pickup), "pickup_month": F.month(pickup), "pickup_day": F.dayofmonth(pickup)}
    ).select(*SILVER_COLUMNS)


def build_silver(raw: DataFrame, zones: DataFrame, lake: TripLakehouse) -> None:
    """Clean raw trips once; write the published copy by source period, then silver by pickup year and month.

    The second write reads the first back instead of cleaning again, so raw rows are deduplicated only once. Cleaned trips
    come grouped by source file, and most trips start in their file's month, so neither write shuffles.
    """
    write_grouped(clean_trips(raw, zones).select(*PUBLISHED_COLUMNS), lake.published, ["year", "month"])
    published = raw.sparkSession.read.parquet(lake.published)
    write_grouped(silver_from_published(published), lake.silver, ["pickup_year", "pickup_month"])


def read_silver(spark: SparkSession, lake: TripLakehouse) -> DataFrame:
    return spark.read.parquet(lake.silver).select(*SILVER_COLUMNS)


def read_published(spark: SparkSession, lake: TripLakehouse) -> DataFrame:
    return spark.read.parquet(lake.published).select(*PUBLISHED_COLUMNS)


def build_gold(spark: SparkSession, zones: DataFrame, lake: TripLakehouse, periods: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Write the five gold tables from the published silver trips; returns (table_name, row_count) read back.

    The fact is partitioned by source period. With ``periods`` only those fact partitions are replaced; the
    dimensions are always rebuilt from all periods.
    """
    published = read_published(spark, lake)
    tables = gold_tables(published, zones)
    fact = tables.pop("fact_taxi_trips")
    if periods is None:
        write_grouped(fact, lake.gold("fact_taxi_trips"), ["year", "month"])
    else:
        for year, month in periods:
            period_rows = fact.where((F.col("year") == year) & (F.col("month") == month))
            write_period(period_rows, lake.gold("fact_taxi_trips"), year, month)
    for name, df in tables.items():
        write_parquet(df, lake.gold(name))
    return gold_counts(spark, lake)


def gold_counts(spark: SparkSession, lake: TripLakehouse) -> DataFrame:
    """Row count of each written gold table, read back from storage."""
    return table_counts({name: spark.read.parquet(lake.gold(name)) for name in GOLD_TABLES}, "row_count")


# ---------------------------------------------------------------- period ledger and loads


def done_periods(ledger: DataFrame) -> DataFrame:
    """Periods with at least one SUCCESS row; FAILED and RUNNING rows and repeats change nothing."""
    return ledger.where(F.col("status") == "SUCCESS").select("year", "month").distinct()


def pending_files(raw: DataFrame, ledger: DataFrame, loaded: bool = False) -> dict[tuple[int, int], list[str]]:
    """The source files of each period present in the raw rows and not yet loaded (or, with ``loaded``, those of the others),
    by ascending period.

    Only the distinct file names reach the driver (one small row per monthly file). Files whose name carries no
    period cannot be placed in a period partition and are never pending.
    """
    files = with_source_period(raw.select("source_file").distinct()).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    kind = "left_semi" if loaded else "left_anti"
    pending = files.join(done_periods(ledger), ["year", "month"], kind).orderBy("year", "month", "source_file")
    out: dict[tuple[int, int], list[str]] = {}
    for r in pending.collect():
        out.setdefault((r["year"], r["month"]), []).append(r["source_file"])
    return out


def rows_of_files(raw: DataFrame, files: Sequence[str]) -> DataFrame:
    """Raw rows of the given source files with their source period. The file test is a plain ``IN`` on the
    column, so the Parquet scan can skip row groups (and whole files) of other periods instead of reading
    everything and testing a period parsed from each row."""
    return with_source_period(raw.where(F.col("source_file").isin(list(files))))


def write_bronze(rows: DataFrame, lake: TripLakehouse) -> None:
    """Replace the bronze partitions of the periods in ``rows``; large months are split between tasks and never sorted."""
    periods = ["year", "month"]
    write_grouped(clustered_for_write(rows, periods), lake.bronze, periods, replace_all=False)


def init_ledger(spark: SparkSession, lake: TripLakehouse, initial: DataFrame | None = None) -> None:
    """Create the ledger, seeded with earlier load attempts when given."""
    rows = initial.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("status").cast("string")
    ) if initial is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    rows.write.mode("append").parquet(lake.ledger)


def read_ledger(spark: SparkSession, lake: TripLakehouse) -> DataFrame:
    """All ledger rows, those of single attempts in folders of their own included."""
    return spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", True).parquet(lake.ledger)


def list_files_without_month(raw: DataFrame, lake: TripLakehouse) -> None:
    """Store (source_file, rows) of the files whose name holds no month, so that an operator sees what is not loaded."""
    placed = with_source_period(raw.groupBy("source_file").agg(F.count("*").alias("rows")))
    write_parquet(placed.where("year is null or month is null").select("source_file", "rows"), lake.files_without_month)


def mark_loaded(spark: SparkSession, lake: TripLakehouse, periods: Sequence[tuple[int, int]]) -> None:
    """Append one SUCCESS row per period (only ever called after the period's data is written)."""
    rows = [(int(y), int(m), "SUCCESS") for y, m in periods]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(lake.ledger)


def _in_periods(periods: Sequence[tuple[int, int]]):
    cond = F.lit(False)
    for y, m in periods:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def ingest_new_periods(raw: DataFrame, lake: TripLakehouse) -> DataFrame:
    """Load every source period without a SUCCESS ledger row into ``bronze/year=/month=``, unchanged and with
    repeats kept, then record each in the ledger. Returns (year, month, rows_loaded) for this run's periods.

    All pending periods are written by one job with dynamic partition overwrite, so each replaces only its own
    partition (including a partial one left by a stopped run) and done periods stay as they were. Files whose name holds
    no month are listed apart.
    """
    spark = raw.sparkSession
    list_files_without_month(raw, lake)
    files = pending_files(raw, read_ledger(spark, lake))
    pending = list(files)
    schema = StructType([StructField("year", IntegerType()), StructField("month", IntegerType()),
                         StructField("rows_loaded", StringType())])
    if not pending:
        return spark.createDataFrame([], schema).select("year", "month", F.col("rows_loaded").cast("bigint"))
    rows = rows_of_files(raw, [f for group in files.values() for f in group])
    write_bronze(rows, lake)
    mark_loaded(spark, lake, pending)
    loaded = spark.read.parquet(lake.bronze).where(_in_periods(pending))
    return loaded.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows_loaded"))


def restore_done_periods(raw: DataFrame, zones: DataFrame, lake: TripLakehouse) -> None:
    """Fill a new lakehouse with the periods that its ledger records as loaded: bronze, published silver and fact."""
    done = pending_files(raw, read_ledger(raw.sparkSession, lake), loaded=True)
    rows = rows_of_files(raw, [f for group in done.values() for f in group])
    write_bronze(rows, lake)
    cleaned = clean_trips(rows.drop("year", "month"), zones).select(*PUBLISHED_COLUMNS)
    write_grouped(cleaned, lake.published, ["year", "month"], replace_all=False)
    fact = fact_taxi_trips(read_published(raw.sparkSession, lake))
    write_grouped(fact, lake.gold("fact_taxi_trips"), ["year", "month"], replace_all=False)


def backfill_periods(raw: DataFrame, zones: DataFrame, lake: TripLakehouse) -> DataFrame:
    """Process pending source periods one at a time, ascending: bronze load, published silver partition, fact
    partition, then the ledger row. Dimensions are rebuilt from all periods after the last one.

    Returns (year, month, bronze_rows, silver_rows, fact_rows) for the processed periods. Files whose name holds no month
    are listed apart.
    """
    spark = raw.sparkSession
    list_files_without_month(raw, lake)
    pending = pending_files(raw, read_ledger(spark, lake))
    results = []
    for (year, month), files in pending.items():
        period_raw = rows_of_files(raw, files).drop("year", "month")
        write_period(period_raw, lake.bronze, year, month)
        bronze = spark.read.parquet(os.path.join(lake.bronze, f"year={year}", f"month={month}"))
        cleaned = clean_trips(bronze, zones).select(*PUBLISHED_COLUMNS)
        write_period(cleaned, lake.published, year, month)
        published = spark.read.parquet(os.path.join(lake.published, f"year={year}", f"month={month}"))
        fact = fact_taxi_trips(published.withColumns({"year": F.lit(year), "month": F.lit(month)}))
        write_period(fact, lake.gold("fact_taxi_trips"), year, month)
        mark_loaded(spark, lake, [(year, month)])
        results.append((year, month))
    if results:
        build_dimensions(spark, zones, lake)
    return period_counts(spark, lake, results)


def build_dimensions(spark: SparkSession, zones: DataFrame, lake: TripLakehouse) -> None:
    """Rebuild the four dimensions from every period of the published silver trips."""
    tables = gold_tables(read_published(spark, lake), zones)
    tables.pop("fact_taxi_trips")
    for name, df in tables.items():
        write_parquet(df, lake.gold(name))


def period_counts(spark: SparkSession, lake: TripLakehouse, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """Bronze, silver and fact rows of each listed period, read back from storage."""
    schema = "year int, month int, bronze_rows bigint, silver_rows bigint, fact_rows bigint"
    if not periods:
        return spark.createDataFrame([], schema)

    def per_period(path: str, name: str) -> DataFrame:
        return (
            spark.read.parquet(path)
            .where(_in_periods(periods))
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias(name))
        )

    keys = spark.createDataFrame([(int(y), int(m)) for y, m in periods], "year int, month int")
    out = keys
    for path, name in (
        (lake.bronze, "bronze_rows"),
        (lake.published, "silver_rows"),
        (lake.gold("fact_taxi_trips"), "fact_rows"),
    ):
        out = out.join(per_period(path, name), ["year", "month"], "left")
    return out.select(
        "year", "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("bronze_rows", "silver_rows", "fact_rows")]
    )


def rebuild_period(spark: SparkSession, zones: DataFrame, lake: TripLakehouse, year: int, month: int) -> DataFrame:
    """Rebuild one source period's published silver and fact partitions from its bronze rows, replacing only
    that period (a period with no bronze rows ends empty). Returns (year, month, fact_rows) for every period."""
    bronze_all = spark.read.parquet(lake.bronze)
    period_raw = bronze_all.where((F.col("year") == year) & (F.col("month") == month)).drop("year", "month")
    cleaned = clean_trips(period_raw, zones).select(*PUBLISHED_COLUMNS)
    write_period(cleaned, lake.published, year, month)
    published = spark.read.parquet(os.path.join(lake.published, f"year={year}", f"month={month}"))
    fact = fact_taxi_trips(published.withColumns({"year": F.lit(year), "month": F.lit(month)}))
    write_period(fact, lake.gold("fact_taxi_trips"), year, month)
    facts = spark.read.parquet(lake.gold("fact_taxi_trips"))
    return facts.groupBy("year", "month").agg(F.count(F.lit(1)).alias("fact_rows"))


# ---------------------------------------------------------------- publishing


def publish_and_reconcile(spark: SparkSession, lake: TripLakehouse, view_schema: str = "gold") -> DataFrame:
    """Copy each gold table to the serving location (replacing the old copy, keeping the fact's period layout),
    list its files, expose ``<view_schema>.v_<table>`` views, and compare built and served row counts."""
    served_paths = {}
    manifests = []
    for name in GOLD_TABLES:
        built = spark.read.parquet(lake.gold(name))
        parts = ["year", "month"] if name == "fact_taxi_trips" else []
        manifest = publish_dataset(built, lake.served(name), parts)
        manifests.append(manifest.select(F.lit(name).alias("table_name"), "file_path", "rows"))
        served_paths[name] = lake.served(name)
    manifest = manifests[0]
    for m in manifests[1:]:
        manifest = manifest.unionByName(m)
    write_parquet(manifest, os.path.join(lake.root, "serving_manifest"))
    register_views(spark, served_paths, view_schema)
    built = table_counts({name: spark.read.parquet(lake.gold(name)) for name in GOLD_TABLES}, "built_rows")
    served = table_counts({name: query_files(spark, lake.served(name)) for name in GOLD_TABLES}, "served_rows")
    return reconcile_counts(built, served)
