"""Column functions for cleaning raw ledger text.

All of them are compositions of Spark's built-in expressions, so they run
inside whole-stage code generation and never leave the JVM.
"""

from kontor.functions.cleaning import (
    null_tokens_to_null,
    parse_locale_amount,
    parse_mixed_timestamp,
    parse_text_boolean,
    timestamp_shape_ok,
)
from kontor.functions.calendar import month_name, weekday_name

__all__ = [
    "null_tokens_to_null",
    "parse_locale_amount",
    "parse_mixed_timestamp",
    "parse_text_boolean",
    "timestamp_shape_ok",
    "month_name",
    "weekday_name",
]
