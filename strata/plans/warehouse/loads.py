"""Loads of the trip warehouse from delivered exports: a full refresh, and deliveries added one after another.

A refresh replaces everything. It numbers the trips of one CSV delivery, stores the star in tables bucketed by their ids, and
flattens the stored tables into the analytics table, which needs no shuffle.

``TripDeliveries`` keeps a warehouse to which later exports are added. A trip that an earlier delivery held keeps its id; new
trips continue the numbering. Every delivery's rows lie in their own folder of each table, so stored rows are never touched.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.star import with_dense_id
from strata.plans.warehouse import star
from strata.sinks.tables import replace_bucketed_table, replace_table
from strata.sources.catalog import scan_table
from strata.sources.files import scan_csv_inferred

TEXT = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"]
WHOLE_NUMBERS = ["export_seq", "VendorID", "passenger_count", "RatecodeID", "payment_type"]


def scan_export(spark: SparkSession, path: str) -> DataFrame:
    """A trip export delivered as headed CSV. Inferred types are brought to those of the warehouse, so that a delivery in
    which, say, every distance is a whole number gives the same tables."""
    export = scan_csv_inferred(spark, path, text=TEXT)
    return export.select(*[
        c if c in TEXT else F.col(c).try_cast("bigint" if c in WHOLE_NUMBERS else "double").alias(c) for c in export.columns
    ])


def refresh_warehouse(spark: SparkSession, delivery: str, root: str, buckets: int | None = None) -> DataFrame:
    """Build the whole warehouse under ``root`` from the CSV files in ``delivery``; returns the stored analytics table.

    All tables are replaced, so a rerun gives the same rows. ``buckets`` is the number of files per table and of tasks that
    join them (default: the session's shuffle partitions); choose it so that one bucket of the fact fits into a task.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    trips = star.numbered_trips(scan_export(spark, delivery))
    replace_bucketed_table(trips.repartition(buckets, "trip_id"), "warehouse.trips", root, "trip_id", buckets)
    for name, rows in star.star_tables(scan_table(spark, "warehouse.trips")).items():
        replace_bucketed_table(rows, f"warehouse.{name}", root, star.IDS[name], buckets)
    replace_table(stored_analytics(spark), "warehouse.analytics_table", root)
    return scan_table(spark, "warehouse.analytics_table")


def stored_analytics(spark: SparkSession) -> DataFrame:
    """The analytics table as the eight stored tables give it."""
    return star.analytics_table({name: scan_table(spark, f"warehouse.{name}") for name in star.IDS})


class TripDeliveries:
    """A trip warehouse under ``root`` that grows by deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def table(self, name: str) -> DataFrame | None:
        """A stored table with the number of the delivery that brought each row; None before the first delivery."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as err:
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None

    def add(self, export: DataFrame, delivery: int) -> int:
        """Add one delivery's new trips to all eight tables; returns how many there are.

        New trips take the next free ids in export order. Which trips are known is read from ``trips``, the table of all
        export columns, which is written last: a load that was stopped repeats its own folders and leaves no gaps.
        """
        trips = star.distinct_trips(export)
        known = self.table("trips")
        first = 0
        if known is not None:
            first = known.agg(F.coalesce(F.max("trip_id") + 1, F.lit(0)).alias("n")).first()["n"]
            columns = [c for c in trips.columns if c != star.ORDER_COLUMN]
            held = known.select(*[F.col(c).alias(f"_{c}") for c in columns])
            same = F.xxhash64(*columns) == F.xxhash64(*held.columns)  # one narrow key to shuffle by
            for c in columns:
                same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
            trips = trips.join(held, same, "left_anti")
        numbered = with_dense_id(trips, "trip_id", star.ORDER_COLUMN).withColumn("trip_id", F.col("trip_id") + first)
        added = numbered.count()
        if added:
            for name, rows in {**star.star_tables(numbered), "trips": numbered}.items():
                rows.write.mode("overwrite").parquet(os.path.join(self.path(name), f"delivery={delivery}"))
        return added
