"""Parsers for the dirty text of a ledger export.

Each parser returns null for text it cannot read, so the same expression
serves a lenient load (nulls kept) and a strict one (a non-null input with a
null result is a violation, see :func:`kontor.operators.clean.unparsed_flags`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.schemas import AMOUNT_TYPE, NULL_TOKENS

_TIME = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
# Accepted timestamp shapes: yyyy-MM-dd (time after a space or 'T'),
# yyyy/MM/dd or NN/NN/yyyy (time after a space).  All date fields are two
# digits, the year four; the time is HH:mm, HH:mm:ss or HH:mm:ss.fraction.
TIMESTAMP_SHAPE = (
    rf"^(?:\d{{4}}-\d{{2}}-\d{{2}}(?:[ T]{_TIME})?"
    rf"|(?:\d{{4}}/\d{{2}}/\d{{2}}|\d{{2}}/\d{{2}}/\d{{4}})(?: {_TIME})?)\z"
)

# An optionally signed decimal number, after the locale separators are swapped.
DECIMAL_SHAPE = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"


def _bound(s: Column, read: Callable[[Column], Column]) -> Column:
    """``read(s)`` with ``s`` evaluated once.

    A parser names its text many times.  Written out for every column of the
    ledger, the generated code of a row would exceed the size up to which the
    Java compiler takes a method, and would be interpreted.
    """
    return F.get(F.transform(F.array(s), lambda text: read(text)), 0)


def null_tokens_to_null(c: Column, tokens: list[str] | None = None) -> Column:
    """Null for a value that equals one of the missing-value tokens."""
    tokens = NULL_TOKENS if tokens is None else tokens
    known = F.array(*[F.lit(t) for t in tokens]).cast("array<string>")
    # Most text is longer than any token, which its length tells at once.
    longest = max((len(t.encode()) for t in tokens), default=0)
    return F.when((F.octet_length(c) > longest) | ~F.array_contains(known, c), c)


def timestamp_shape_ok(s: Column) -> Column:
    return s.rlike(TIMESTAMP_SHAPE)


def parse_mixed_timestamp(s: Column) -> Column:
    """Read one of the accepted timestamp shapes as timestamp_ntz.

    NN/NN/yyyy is month/day unless that is no valid date, then day/month.
    A bare date is midnight, a fraction is kept to the microsecond, and an
    impossible date or time gives null.  Every date field sits at a fixed offset
    once the shape is checked, so the text is put in year-month-day order and cast.
    """
    return _bound(s, _mixed_timestamp)


def _mixed_timestamp(s: Column) -> Column:
    first, second, year, time = F.substring(s, 1, 2), F.substring(s, 4, 2), F.substring(s, 7, 4), F.substring(s, 11, 100)

    def read(month: Column, day: Column) -> Column:
        # A month above 12 is common in day-first text, and a failing cast is slow.
        return F.when(month <= "12", F.concat(year, F.lit("-"), month, F.lit("-"), day, time).try_cast("timestamp_ntz"))

    year_first = F.substring(s, 5, 1).isin("-", "/")
    parsed = F.when(year_first, F.translate(s, "/", "-").try_cast("timestamp_ntz")).otherwise(
        F.coalesce(read(first, second), read(second, first))
    )
    return F.when(timestamp_shape_ok(s), parsed)


def parse_locale_amount(s: Column, thousands: str = ".", decimal: str = ",") -> Column:
    """Read locale text such as '-1.234,56' as decimal(18,2).

    Every thousands separator is deleted and the decimal separator becomes
    '.', then the text must be a signed decimal.  It is rounded half away
    from zero to two places; a value beyond decimal(18,2) gives null.
    """
    swapped = F.translate(s, decimal + thousands, ".")
    return _bound(swapped, lambda text: F.when(text.rlike(DECIMAL_SHAPE), text.try_cast(AMOUNT_TYPE)))


def parse_text_boolean(s: Column) -> Column:
    """'true' / 'false' in any case; anything else is null."""
    low = F.lower(s)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
