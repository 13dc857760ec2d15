"""Versions of rows across corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.clean import first_by, not_null


def version_history(df: DataFrame, keys: Sequence[str], event_col: str) -> DataFrame:
    """One row per key and version: the columns of ``df`` without ``event_col``, then version_no (from 1), valid_from,
    valid_to (NULL for the last version) and is_current.

    In order of ``event_col`` a row starts a new version unless it equals the row before it (NULLs equal), so a key that goes
    back to earlier values gets one more version. Of rows that share key and time only the first by the other columns, in
    order, ascending, NULLs last, counts. Rows with a NULL key are dropped. Repeated rows are combined before the shuffle; what
    is left of a key, its distinct times, is sorted in one task, which spills if need be.
    """
    values = [c for c in df.columns if c not in keys and c != event_col]
    rows = first_by(df.where(not_null(keys)), [*keys, event_col])
    in_time = Window.partitionBy(*keys).orderBy(event_col)
    state = F.struct(*values)
    starts = rows.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).where(~F.col("_same"))
    until = F.lead(event_col).over(in_time)
    return starts.select(
        *[c for c in df.columns if c != event_col],
        F.row_number().over(in_time).alias("version_no"),
        F.col(event_col).alias("valid_from"),
        until.alias("valid_to"),
        until.isNull().alias("is_current"),
    )
