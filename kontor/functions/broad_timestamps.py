"""A broader timestamp reader, for texts outside the fixed format list.

It accepts what a general per-value date parser reads: one-digit fields,
'.', '-' or '/' between date fields, a 'T' before the time in any form,
a 12-hour clock with AM/PM, a trailing 'Z' or offset, English month names
('5 Jan 2025', 'January 5th, 2025', 'Mar 2025'), a weekday in front, eight
digits without separators and years of two digits (69 to 99 are 19xx).  Numeric
dates with the year last read month first, day first when that is no valid date.
A month alone is its first day.  The time is kept as written: an offset does not
move it, as the ledger's times have no zone.  Words such as
'yesterday' and impossible dates stay null.  Built from regular expressions
and Spark's date constructors, so it stays inside the JVM.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.functions.cleaning import parse_mixed_timestamp

_TIME = r"(?:[ T]+(\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?\s*([AaPp][Mm])?)?\s*Z?"
YEAR_FIRST = rf"^(\d{{4}})[-/.](\d{{1,2}})[-/.](\d{{1,2}}){_TIME}\z"
YEAR_LAST = rf"^(\d{{1,2}})[-/.](\d{{1,2}})[-/.](\d{{4}}){_TIME}\z"
DAY_MONTH_NAME = rf"^(\d{{1,2}})[ -]([A-Za-z]{{3,9}})\.?[ -,]*(\d{{4}}){_TIME}\z"
MONTH_NAME_DAY = rf"^([A-Za-z]{{3,9}})\.? (\d{{1,2}}),? (\d{{4}}){_TIME}\z"


# Spellings that are rewritten before the forms above are tried: (pattern, replacement).
SPELLINGS = [
    (r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)[a-z]*,? +", ""),
    (r"(\d:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?) ?[+-]\d{2}:?\d{2}\z", "$1"),
    (r"^(\d{4})(\d{2})(\d{2})(?=[ T]|\z)", "$1-$2-$3"),
    (r"^(?<days>\d{1,2}[-/.]\d{1,2}[-/.])(?<year>[0-5]\d|6[0-8])(?=[ T]|\z)", "${days}20${year}"),
    (r"^(?<days>\d{1,2}[-/.]\d{1,2}[-/.])(?<year>69|[7-9]\d)(?=[ T]|\z)", "${days}19${year}"),
    (r"^([A-Za-z]{3,9})\.? (\d{4})\z", "$1 1 $2"),
    (r"\b(\d{1,2})(?:st|nd|rd|th)\b", "$1"),
]


def _respelled(s: Column) -> Column:
    for pattern, replacement in SPELLINGS:
        s = F.regexp_replace(s, pattern, replacement)
    return s


def _g(s: Column, pattern: str, i: int) -> Column:
    v = F.regexp_extract(s, pattern, i)
    return F.when(v != "", v)


def _time_parts(s: Column, pattern: str, first: int):
    hour = F.coalesce(_g(s, pattern, first).try_cast("int"), F.lit(0))
    minute = F.coalesce(_g(s, pattern, first + 1).try_cast("int"), F.lit(0))
    sec = F.coalesce(_g(s, pattern, first + 2), F.lit("0"))
    frac = F.coalesce(F.rpad(F.substring(_g(s, pattern, first + 3), 1, 6), 6, "0"), F.lit("000000"))
    ampm = F.lower(_g(s, pattern, first + 4))
    hour = (
        F.when(ampm.isNull(), hour)
        .when((ampm == "am") & (hour == 12), F.lit(0))
        .when((ampm == "pm") & (hour < 12), hour + 12)
        .when(hour.between(1, 12), hour)
    )
    secs = F.concat(sec, F.lit("."), frac).try_cast("decimal(8,6)")
    ok = sec.try_cast("int") < 60
    return hour, minute, secs, ok


def _month_number(name: Column) -> Column:
    """1 to 12 for an English month name or its first three letters (also Sept); else null."""
    full = [calendar.month_name[m].lower() for m in range(1, 13)]
    low = F.lower(name)
    month = F.when(low == "sept", F.lit(9))
    for number, whole in enumerate(full, 1):
        month = month.when(low.isin(whole, whole[:3]), F.lit(number))
    return month


def parse_any_timestamp(s: Column) -> Column:
    """The strict reading when it applies, else the broad one; null if neither fits."""
    strict, s = parse_mixed_timestamp(s), _respelled(s)
    yf_h, yf_m, yf_s, yf_ok = _time_parts(s, YEAR_FIRST, 4)
    year_first = F.when(
        s.rlike(YEAR_FIRST) & yf_ok,
        F.try_make_timestamp_ntz(
            _g(s, YEAR_FIRST, 1).try_cast("int"),
            _g(s, YEAR_FIRST, 2).try_cast("int"),
            _g(s, YEAR_FIRST, 3).try_cast("int"),
            yf_h,
            yf_m,
            yf_s,
        ),
    )
    yl_h, yl_m, yl_s, yl_ok = _time_parts(s, YEAR_LAST, 4)
    a = _g(s, YEAR_LAST, 1).try_cast("int")
    b = _g(s, YEAR_LAST, 2).try_cast("int")
    y = _g(s, YEAR_LAST, 3).try_cast("int")
    year_last = F.when(
        s.rlike(YEAR_LAST) & yl_ok,
        F.coalesce(
            F.try_make_timestamp_ntz(y, a, b, yl_h, yl_m, yl_s),
            F.try_make_timestamp_ntz(y, b, a, yl_h, yl_m, yl_s),
        ),
    )
    dn_h, dn_m, dn_s, dn_ok = _time_parts(s, DAY_MONTH_NAME, 4)
    day_name = F.when(
        s.rlike(DAY_MONTH_NAME) & dn_ok,
        F.try_make_timestamp_ntz(
            _g(s, DAY_MONTH_NAME, 3).try_cast("int"),
            _month_number(_g(s, DAY_MONTH_NAME, 2)),
            _g(s, DAY_MONTH_NAME, 1).try_cast("int"),
            dn_h,
            dn_m,
            dn_s,
        ),
    )
    nd_h, nd_m, nd_s, nd_ok = _time_parts(s, MONTH_NAME_DAY, 4)
    name_day = F.when(
        s.rlike(MONTH_NAME_DAY) & nd_ok,
        F.try_make_timestamp_ntz(
            _g(s, MONTH_NAME_DAY, 3).try_cast("int"),
            _month_number(_g(s, MONTH_NAME_DAY, 1)),
            _g(s, MONTH_NAME_DAY, 2).try_cast("int"),
            nd_h,
            nd_m,
            nd_s,
        ),
    )
    return F.coalesce(strict, year_first, year_last, day_name, name_day)


def timestamp_form(s: Column) -> Column:
    """Which reading applies: 'fixed', 'year_first', 'year_last', 'month_name' or 'unreadable'.

    Text that has a form but names no real moment, such as 31 April, is unreadable.
    """
    return (
        F.when(parse_mixed_timestamp(s).isNotNull(), F.lit("fixed"))
        .when(parse_any_timestamp(s).isNull(), F.lit("unreadable"))
        .when(_respelled(s).rlike(YEAR_FIRST), F.lit("year_first"))
        .when(_respelled(s).rlike(YEAR_LAST), F.lit("year_last"))
        .otherwise(F.lit("month_name"))
    )
