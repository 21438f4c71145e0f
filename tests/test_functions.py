import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from kontor.functions import (
    month_name,
    null_tokens_to_null,
    parse_locale_amount,
    parse_mixed_timestamp,
    parse_text_boolean,
    weekday_name,
)
from kontor.functions.broad_timestamps import parse_any_timestamp
from kontor.operators.clean import type_ledger
from kontor.schemas import RAW_COLUMNS
from kontor.sources import raw_ledger


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_timestamp_forms(spark):
    # Made-up timestamp texts in every accepted shape.
    values = [
        "2025-03-04",
        "2025-03-04 10:00",
        "2025-03-04T10:00:05",
        "2025-03-04 10:00:05.5",
        "2025-03-04 10:00:05.1234567",
        "2025/03/04 10:00",
        "03/04/2025 10:00",
        "13/04/2025 10:00",
        "03/04/2025",
    ]
    got = _one(spark, values, parse_mixed_timestamp)
    assert got == [
        dt.datetime(2025, 3, 4),
        dt.datetime(2025, 3, 4, 10, 0),
        dt.datetime(2025, 3, 4, 10, 0, 5),
        dt.datetime(2025, 3, 4, 10, 0, 5, 500000),
        dt.datetime(2025, 3, 4, 10, 0, 5, 123456),
        dt.datetime(2025, 3, 4, 10, 0),
        dt.datetime(2025, 3, 4, 10, 0),
        dt.datetime(2025, 4, 13, 10, 0),
        dt.datetime(2025, 3, 4),
    ]


def test_timestamp_rejects(spark):
    # Made-up malformed texts: impossible dates, wrong shapes, words.
    values = [
        "2025-02-30 10:00:00",
        "31.04.2025",
        "yesterday",
        "0000-00-00 00:00:00",
        "2025-1-5 7:3",
        "2025/03/04T10:00",
        "02/30/2025",
        "2025-03-04 24:00",
        "2025-03-04 10:00:60",
        " 2025-03-04",
        None,
    ]
    assert _one(spark, values, parse_mixed_timestamp) == [None] * len(values)


def test_locale_amounts(spark):
    # Made-up amount texts, some deliberately malformed.
    values = ["-1.234,56", "12.50", "1.000", "0,005", "-0,005", "1,2,3", "12,5o", "--3,00", "EUR 10,00", "+7", None]
    got = _one(spark, values, parse_locale_amount)
    assert got == [
        Decimal("-1234.56"),
        Decimal("1250.00"),
        Decimal("1000.00"),
        Decimal("0.01"),
        Decimal("-0.01"),
        None,
        None,
        None,
        None,
        Decimal("7.00"),
        None,
    ]


def test_amount_overflow_is_null(spark):
    assert _one(spark, ["1234567890123456,78", "123456789012345678,00"], parse_locale_amount) == [
        Decimal("1234567890123456.78"),
        None,
    ]


def test_booleans_and_tokens(spark):
    assert _one(spark, ["True", "FALSE", "true", "yes", None], parse_text_boolean) == [True, False, True, None, None]
    tokens = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", " NA", "na", "0"]
    assert _one(spark, tokens, null_tokens_to_null) == [None] * 10 + [" NA", "na", "0"]


def test_calendar_names(spark):
    days = [dt.datetime(2025, 9, 3, 12), dt.datetime(2024, 2, 29), None]
    assert _one(spark, days, month_name, "timestamp_ntz") == ["September", "February", None]
    assert _one(spark, days, weekday_name, "timestamp_ntz") == ["Wednesday", "Thursday", None]


def test_broad_reader_extends_the_strict_one(spark):
    values = ["2025-1-5 7:3", "5 Jan 2025", "January 5, 2025", "04.03.2024", "31.04.2025", "2025-03-04 10:00", "yesterday"]
    got = _one(spark, values, parse_any_timestamp)
    assert got == [
        dt.datetime(2025, 1, 5, 7, 3),
        dt.datetime(2025, 1, 5),
        dt.datetime(2025, 1, 5),
        dt.datetime(2024, 4, 3),
        None,
        dt.datetime(2025, 3, 4, 10, 0),
        None,
    ]


def test_broad_reader_knows_common_spellings(spark):
    values = {
        "20250304": dt.datetime(2025, 3, 4), "20250304 10:15": dt.datetime(2025, 3, 4, 10, 15), "3/4/25": dt.datetime(2025, 3, 4), "3/4/69": dt.datetime(1969, 3, 4),
        "2025-03-04T10:00:00+02:00": dt.datetime(2025, 3, 4, 10), "Tue, 4 Mar 2025": dt.datetime(2025, 3, 4), "Mar 2025": dt.datetime(2025, 3, 1),
        "March 4th 2025": dt.datetime(2025, 3, 4), "4th March 2025 5:30 pm": dt.datetime(2025, 3, 4, 17, 30), "20251304": None, "Mart 2025": None, "2025": None,
    }
    assert dict(zip(values, _one(spark, list(values), parse_any_timestamp))) == values


def test_typing_a_ledger_row_stays_small_enough_to_be_compiled(spark, capsys):
    """HotSpot interprets methods of more than 8,000 bytes for good."""
    raw = raw_ledger(spark.range(1).select(F.col("id").alias("src_row"), *[F.col("id").cast("string").alias(c) for c in RAW_COLUMNS]))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        type_ledger(raw).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_missing_value_tokens_may_be_long_or_of_wide_characters(spark):
    df = spark.createDataFrame([("日本",), ("日本語",), ("unknown",), ("",), (None,)], "v string")
    kept = [r[0] for r in df.select(null_tokens_to_null(F.col("v"), ["日本語", "unknown"])).collect()]
    assert kept == ["日本", None, None, "", None]
    assert [r[0] for r in df.select(null_tokens_to_null(F.col("v"), [])).collect()] == ["日本", "日本語", "unknown", "", None]
