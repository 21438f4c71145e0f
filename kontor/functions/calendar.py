"""Calendar names that do not depend on the session time zone or locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Full English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def month_name(ts: Column) -> Column:
    """'January' .. 'December' of a timestamp or date; null stays null."""
    return F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(ts)))


def weekday_name(ts: Column) -> Column:
    """'Sunday' .. 'Saturday' of a timestamp or date; null stays null."""
    return F.when(
        ts.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.dayofweek(F.to_date(ts)))
    )
