"""Requested monthly loads with a status trail, so that an operator sees which months loaded, failed or were skipped.

Every attempt has a folder of its own in the period ledger, ``attempt=<id>``. It holds one row, RUNNING while the period
loads and SUCCESS or FAILED afterwards, so a stopped run leaves its RUNNING row behind. All other jobs read the same ledger.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.trips.jobs import LEDGER_SCHEMA, TripLakehouse, done_periods, list_files_without_month, read_ledger, rows_of_files
from strata.sinks.files import write_period

log = logging.getLogger(__name__)


def months_between(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Every (year, month) from ``first`` to ``last``, both included."""
    numbers = range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1])
    return [(n // 12, n % 12 + 1) for n in numbers]


def _record(spark: SparkSession, lake: TripLakehouse, attempt: str, period: tuple[int, int], status: str) -> None:
    row = spark.createDataFrame([(*period, status)], LEDGER_SCHEMA)
    row.write.mode("overwrite").parquet(os.path.join(lake.ledger, f"attempt={attempt}"))


def load_requested(raw: DataFrame, lake: TripLakehouse, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """Load each requested period that has no SUCCESS row yet into its bronze partition, replacing only that one.

    Returns (year, month, outcome, rows_loaded, ledger_rows). A period without a file, or whose load stops with an
    error, is FAILED and does not keep the others from loading; a second run attempts it again. Files whose name holds
    no month are listed apart.
    """
    spark = raw.sparkSession
    list_files_without_month(raw, lake)
    present = {r.source_file for r in raw.select("source_file").distinct().collect()}
    done = {(r.year, r.month) for r in done_periods(read_ledger(spark, lake)).collect()}
    outcomes = []
    for year, month in periods:
        if (year, month) in done:
            outcomes.append((year, month, "SKIPPED"))
            continue
        attempt, name = uuid.uuid4().hex, f"trips_{year}-{month:02d}.parquet"
        _record(spark, lake, attempt, (year, month), "RUNNING")
        outcome = "FAILED"
        if name in present:
            try:
                write_period(rows_of_files(raw, [name]), lake.bronze, year, month)
                outcome = "SUCCESS"
            except (PySparkException, Py4JJavaError) as error:
                log.warning("load of %d-%02d failed: %s", year, month, error)
        _record(spark, lake, attempt, (year, month), outcome)
        outcomes.append((year, month, outcome))

    found = spark.createDataFrame(outcomes, "year int, month int, outcome string")
    trail = read_ledger(spark, lake).groupBy("year", "month").agg(F.count("*").alias("ledger_rows"))
    found = found.join(trail, ["year", "month"], "left")
    if any(outcome == "SUCCESS" for *_, outcome in outcomes):
        loaded = spark.read.parquet(lake.bronze).groupBy("year", "month").agg(F.count("*").alias("rows"))
    else:
        loaded = spark.createDataFrame([], "year int, month int, rows long")
    rows = F.when(F.col("outcome") == "SUCCESS", F.coalesce("rows", F.lit(0))).alias("rows_loaded")
    return found.join(loaded, ["year", "month"], "left").select("year", "month", "outcome", rows, "ledger_rows")
