"""Hash keys built from the text of several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _plain_digits(scientific: Column) -> Column:
    """``1.5E-4`` as ``0.00015`` and ``-1.25E9`` as ``-1250000000.0``: the same digits without an exponent."""
    mantissa, exponent = F.substring_index(scientific, "E", 1), F.substring_index(scientific, "E", -1).cast("int")
    digits = F.regexp_replace(F.translate(mantissa, "-.", ""), "0+$", "")
    whole = exponent + 1
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    fraction = F.substring(digits, whole + 1, F.length(digits))
    large = F.concat(F.rpad(digits, whole, F.lit("0")), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.concat(F.when(mantissa.startswith("-"), "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))


def text_of(col: Column | str, dtype: DataType) -> Column:
    """Text form used inside hash keys.

    Timestamps print as ``yyyy-MM-dd HH:mm:ss`` with a fraction only when it is nonzero, integers plainly and
    doubles in shortest round-trip form with at least one decimal (``23.05``, ``12.0``).
    """
    c = F.col(col) if isinstance(col, str) else col
    if not isinstance(dtype, (DoubleType, FloatType)):
        return c.cast("string")
    text = c.cast("string")
    return F.when(text.contains("E"), _plain_digits(text)).otherwise(text)


def hash_key(cols: list[tuple[str, DataType]], sep: str = "||") -> Column:
    """Lower-case hex SHA-256 of the columns' text joined by ``sep``, NULL read as empty text."""
    parts = [F.coalesce(text_of(name, dtype), F.lit("")) for name, dtype in cols]
    return F.sha2(F.concat_ws(sep, *parts), 256)
