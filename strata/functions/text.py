"""Text transforms and configured casts used by column specs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT_TYPES = {"string", "varchar", "char"}
DATE_TEXT = r"^[0-9]{4}(-[0-9]{2}-[0-9]{2})?\z"


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of each space-separated word and lower-case the rest; hyphens do not split."""
    return F.initcap(F.col(col) if isinstance(col, str) else col)


def normalize_text(col: Column | str, how: str) -> Column:
    """``upper``, ``lower`` or ``trim`` (spaces only)."""
    c = F.col(col) if isinstance(col, str) else col
    if how == "upper":
        return F.upper(c)
    if how == "lower":
        return F.lower(c)
    if how == "trim":
        return F.trim(c)
    raise ValueError(f"unknown text transform: {how}")


# Transforms a column spec may name.
TRANSFORMS = {
    "initcap": title_case,
    "upper": lambda c: normalize_text(c, "upper"),
    "lower": lambda c: normalize_text(c, "lower"),
    "trim": lambda c: normalize_text(c, "trim"),
}


def cast_column(col: Column | str, data_type: str, on_error: str = "null", trim: bool = True) -> Column:
    """Cast to a configured type (string, int, float, double, date, timestamp, or any Spark type string).

    Only text is trimmed first (``trim``); numbers and timestamps are cast as they are. Dates in text are ``yyyy-MM-dd``, or
    ``yyyy`` for 1 January. With ``on_error="null"`` text that does not parse
    becomes NULL; with ``"fail"`` it raises at run time (ANSI cast).
    """
    c = F.col(col) if isinstance(col, str) else col
    kind = data_type.strip().lower()
    if kind in _TEXT_TYPES:
        return c.cast("string")
    is_text = F.typeof(c).isin("string")
    text = F.trim(c) if trim else c.cast("string")
    if on_error == "null":
        known = text.rlike(DATE_TEXT) if kind == "date" else F.lit(True)
        return F.when(is_text, F.when(known, text.try_cast(kind))).otherwise(c.try_cast(kind))
    if on_error == "fail":
        return F.when(is_text, text.cast(kind)).otherwise(c.cast(kind))
    raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")


def join_fields(sep: str, *paths: str) -> Column:
    """Join the (possibly nested) fields with ``sep``, skipping NULL parts; all NULL gives ''."""
    return F.concat_ws(sep, *[F.col(p) for p in paths])
