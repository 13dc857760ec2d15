"""Race results that are corrected after the fact: late files, rewritten seasons, history and changed championships.

``result_docs`` holds the files of the regular load and ``late_result_docs`` those that arrive after it, in order of
``arrival_no``. A file's ``landed_at`` says which of two rows of one result is newer, whenever they arrive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.clean import newest_by, not_null
from strata.operators.history import version_history
from strata.plans.incremental import IncrementalTable
from strata.plans.racing import config, reports
from strata.plans.racing.queries import typed_results
from strata.session import run_dir

KEYS = config.keys_of("results")


def regular_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_results(spark.read.parquet(os.path.join(tables_dir, "result_docs.parquet")))


def late_results(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return typed_results(spark.read.parquet(os.path.join(tables_dir, "late_result_docs.parquet")), *extra)


def all_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regular_results(spark, tables_dir).unionByName(late_results(spark, tables_dir))


def results_table(spark: SparkSession, name: str) -> IncrementalTable:
    """A new table of results, stored by season."""
    return IncrementalTable(spark, run_dir(spark, name), KEYS, "landed_at", partition_cols=["season"])


def results_late_file_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored results after the regular load and all late files, each result as its newest file states it."""
    table = results_table(spark, "results-replay")
    table.apply(regular_results(spark, tables_dir), arrival=0)
    table.replay(late_results(spark, tables_dir, "arrival_no"), "arrival_no")
    return table.read()


def results_season_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season what a batch of late files did to the stored results; seasons that it doesn't change keep their files."""
    table = results_table(spark, "results-seasons")
    table.apply(regular_results(spark, tables_dir))
    changes = table.changes(table.apply(late_results(spark, tables_dir)).batch_no)
    after = table.read().groupBy("season").agg(
        F.count("*").alias("rows_after"), F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points_after")
    )
    inserted, changed = (F.coalesce(c, F.lit(0)) for c in ("rows_inserted", "rows_changed"))
    return after.join(changes, "season", "left").select(
        "season",
        (F.col("rows_after") - inserted).alias("rows_before"),
        inserted.alias("rows_inserted"),
        changed.alias("rows_changed"),
        "rows_after",
        (inserted + changed > 0).alias("rewritten"),
        "points_after",
    )


def results_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every result, with the time from and until which it was valid."""
    return version_history(all_results(spark, tables_dir), KEYS, "landed_at")


def standings_after_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers' standings as known at the end of each season's year, beside those known now."""
    results = all_results(spark, tables_dir).where(not_null(KEYS))
    by_new_year = F.col("landed_at") < F.make_timestamp_ntz(F.col("season") + 1, *map(F.lit, (1, 1, 0, 0, 0)))
    states = F.when(by_new_year, F.array(F.lit("then"), F.lit("now"))).otherwise(F.array(F.lit("now")))
    known = newest_by(results.withColumn("state", F.explode(states)), [*KEYS, "state"], "landed_at")
    return reports.compared_standings(known)
