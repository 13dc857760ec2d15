"""Money arithmetic used by the trip models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(*cols: Column | str) -> Column:
    """Sum of the columns with NULL read as 0 (all NULL gives 0)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0.0))
    return total


def guarded_percent(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` when ``den > 0``; otherwise 0, also for a NULL ``den``. A NULL ``num`` on a positive
    ``den`` gives NULL. Not rounded or capped."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, n / d * F.lit(100.0)).otherwise(F.lit(0.0))
