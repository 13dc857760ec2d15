"""Code tables and code-to-label decoding.

Two trip models label codes differently at the edges: the lakehouse dimensions map unknown codes to
``Other`` (and payment code 0 to ``Unknown``), the per-trip warehouse dimensions map them to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment method labels of the lakehouse payment dimension; other codes are "Other".
PAYMENT_METHODS = {
    0: "Unknown",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Payment type names of the per-trip warehouse dimension; other codes and NULL are NULL.
PAYMENT_TYPE_NAMES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate code descriptions, shared by both trip models; the lakehouse labels other codes "Other".
RATE_CODE_DESCRIPTIONS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
RATE_CODE_NAMES = RATE_CODE_DESCRIPTIONS


def decode_or_null(col: Column | str, labels: dict[int, str]) -> Column:
    """Label of a code; codes missing from ``labels`` and NULL give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for code, label in labels.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def decode_with_default(col: Column | str, labels: dict[int, str], default: str = "Other") -> Column:
    """Label of a code; codes missing from ``labels`` give ``default`` (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(decode_or_null(c, labels), F.lit(default))
    )
