"""Column expressions used by the pipelines. Every function returns a ``Column`` and stays inside the JVM."""

from strata.functions.codes import (
    PAYMENT_METHODS,
    PAYMENT_TYPE_NAMES,
    RATE_CODE_DESCRIPTIONS,
    RATE_CODE_NAMES,
    decode_or_null,
    decode_with_default,
)
from strata.functions.keys import hash_key, text_of
from strata.functions.money import guarded_percent, sum_or_zero
from strata.functions.text import cast_column, join_fields, normalize_text, title_case, TRANSFORMS
from strata.functions.time import (
    calendar_names,
    day_of_week,
    duration_minutes,
    epoch_seconds,
    is_weekend,
    parse_exact_timestamp,
    period_of_file,
    weekday,
)

__all__ = [
    "PAYMENT_METHODS",
    "PAYMENT_TYPE_NAMES",
    "RATE_CODE_DESCRIPTIONS",
    "RATE_CODE_NAMES",
    "TRANSFORMS",
    "calendar_names",
    "cast_column",
    "day_of_week",
    "decode_or_null",
    "decode_with_default",
    "duration_minutes",
    "epoch_seconds",
    "guarded_percent",
    "hash_key",
    "is_weekend",
    "join_fields",
    "normalize_text",
    "parse_exact_timestamp",
    "period_of_file",
    "sum_or_zero",
    "text_of",
    "title_case",
    "weekday",
]
