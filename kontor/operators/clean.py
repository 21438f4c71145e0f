"""Typing the raw ledger, and finding the values that do not type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions import parse_locale_amount, parse_mixed_timestamp, parse_text_boolean
from kontor.operators.keys import client_keys
from kontor.schemas import (
    AMOUNT_COLUMNS,
    BOOLEAN_COLUMNS,
    LEDGER_COLUMNS,
    RAW_COLUMNS,
    RENAMES,
    TIMESTAMP_COLUMNS,
    TYPED_COLUMNS,
)


def parse_column(name: str, c: Column) -> Column:
    """The typed value of raw column ``name`` (null when it does not parse)."""
    if name in TIMESTAMP_COLUMNS:
        return parse_mixed_timestamp(c)
    if name in AMOUNT_COLUMNS:
        return parse_locale_amount(c)
    if name in BOOLEAN_COLUMNS:
        return parse_text_boolean(c)
    return c


def type_ledger(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed ledger without client_id, from a raw ledger whose tokens are nulls.

    ``keep`` lists extra input columns carried in front (default src_row).
    """
    keep = ["src_row"] if keep is None else keep
    typed = [parse_column(c, F.col(c)).alias(RENAMES.get(c, c)) for c in RAW_COLUMNS]
    out = raw.select(*[F.col(k) for k in keep], *typed)
    order = keep + [c for c, _ in LEDGER_COLUMNS if c not in ("src_row", "client_id")]
    return out.select(*order)


def clean_ledger(raw: DataFrame) -> DataFrame:
    """The cleaned ledger: typed columns, renamed keys and a name-based client_id."""
    return with_client_ids(type_ledger(raw))


def with_client_ids(typed: DataFrame) -> DataFrame:
    """A typed ledger with client_id, which numbers the holder names by first appearance.

    The lookup is an equi-join (null-safe, so the null name gets its id too) that
    Spark broadcasts or, for a large key table, sort-merges with adaptive
    skew splitting of a heavy holder.
    """
    return join_client_ids(typed, client_keys(typed)).select(*[c for c, _ in LEDGER_COLUMNS])


def join_client_ids(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with the client_id that ``keys`` gives their account_holder."""
    keys = keys.select(F.col("account_holder").alias("_holder"), "client_id")
    return rows.join(keys, rows["account_holder"].eqNullSafe(keys["_holder"]), "left").drop("_holder")


def unparsed_values(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per src_row and column whose non-null text does not parse.

    Returns src_row, column_name, raw_value.  One scan: the failures of a row
    are gathered into an array and exploded, instead of one pass per column.
    """
    columns = TYPED_COLUMNS if columns is None else columns
    failures = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & parse_column(c, F.col(c)).isNull(),
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")),
            )
            for c in columns
        ]
    )
    return (
        raw.select("src_row", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
        .select("src_row", "f.column_name", "f.raw_value")
    )


def unparsed_counts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per column whose non-null text does not parse, zeros included.

    Returns column_name, violation_count from a single aggregate.
    """
    columns = TYPED_COLUMNS if columns is None else columns
    counts = raw.agg(
        *[
            F.count(F.when(F.col(c).isNotNull() & parse_column(c, F.col(c)).isNull(), 1)).alias(c)
            for c in columns
        ]
    )
    return counts.unpivot([], columns, "column_name", "violation_count")
