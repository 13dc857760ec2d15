"""The run log: one audit row per pipeline step (entity and layer) with its status, rows and times.

Steps of one refresh may run in parallel threads. Plain Parquet writers that append to one folder share a staging
folder and can clobber each other, so every append goes to its own ``entry=<id>`` subfolder and the log is the
union of all of them. A log row is written as soon as its step ends, so a stopped run keeps the rows of the steps
it finished.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

RUN_LOG_SCHEMA = (
    "batch_id string, entity string, layer string, status string, rows_written bigint, "
    "start_ts timestamp, end_ts timestamp, error_msg string"
)
RUN_LOG_COLUMNS = ["batch_id", "entity", "layer", "status", "rows_written", "start_ts", "end_ts", "error_msg"]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass(frozen=True)
class LogEntry:
    batch_id: str
    entity: str
    layer: str
    status: str
    rows_written: int | None
    start_ts: datetime
    end_ts: datetime
    error_msg: str | None = None


class RunLog:
    """Append-only run log stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, *entries: LogEntry) -> None:
        rows = [
            (e.batch_id, e.entity, e.layer, e.status, e.rows_written, e.start_ts, e.end_ts, e.error_msg)
            for e in entries
        ]
        target = os.path.join(self.path, f"entry={uuid.uuid4().hex}")
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(target)

    def read(self) -> DataFrame:
        """Every log row written so far (an empty log reads as no rows)."""
        try:
            return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path).select(*RUN_LOG_COLUMNS)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)

    def for_batch(self, batch_id: str) -> DataFrame:
        return self.read().filter(F.col("batch_id") == batch_id)
