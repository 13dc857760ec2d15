"""Racing lakehouse jobs and reports.

Functions of ``(spark, tables_dir)`` read the landed racing tables as Parquet (``circuit_rows``, ``race_rows``,
``constructor_docs``, ``driver_docs``, ``result_docs``, ``sprint_docs``) plus ``nationality_regions``, and build
their result as one lazy plan. Functions of ``(spark, landing, regions)`` run the file-landing pipeline over a
landing folder laid out as ``strata.plans.racing.config`` describes, writing a new lakehouse under the session's
shared folder.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.profile import value_usage
from strata.operators.specs import check_contract, compile_column, infer_column_spec
from strata.plans.lakehouse import Lakehouse, MAX_PARALLEL_ENTITIES
from strata.plans.racing import reports
from strata.plans.racing.pipeline import RacingFrames, open_racing_lakehouse
from strata.session import run_dir
from strata.sources.catalog import lookup_from_groups, scan_table


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, "nationality_regions.parquet"))


# ------------------------------------------------------------ silver tables


# ------------------------------------------------------------ gold models


# ------------------------------------------------------------ reports


# ------------------------------------------------------------ contract checks and spec inference


# ------------------------------------------------------------ file-landing jobs


def _lakehouse(spark: SparkSession, landing: str, regions: DataFrame) -> Lakehouse:
    return open_racing_lakehouse(spark, run_dir(spark, "racing-lakehouse"), landing, regions)


def racing_refresh(spark: SparkSession, landing: str, regions: DataFrame) -> DataFrame:
    """One full refresh under one batch id; its run-log rows."""
    lake = _lakehouse(spark, landing, regions)
    batch = lake.refresh()
    return lake.run_log.for_batch(batch).select("entity", "layer", "status", "rows_written")


def run_log_report(spark: SparkSession, landing: str, regions: DataFrame) -> DataFrame:
    """Two refreshes of one lakehouse, then the latest status, rows and duration per entity and layer."""
    lake = _lakehouse(spark, landing, regions)
    lake.refresh()
    lake.refresh()
    return reports.run_log_report(lake.run_log.read())


# Results are applied one landing decade at a time.
RESULT_BATCH_YEARS = 10

