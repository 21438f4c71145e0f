"""Surrogate keys that follow first appearance or sort order.

A key must not depend on how the input happens to be split, so every
numbering here follows a total order built from the data: the source-order
column ``src_row``, or the value itself.  A range of source rows is a bucket of
bounded size, so numbering by first appearance is lazy; distinct values are
range-sorted.  Neither needs a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.operators.ordering import with_bucketed_position, with_position

# Source rows per numbering bucket: a bucket holds at most this many tuples.
SOURCE_BUCKET_ROWS = 1 << 16


def first_seen_keys(
    df: DataFrame,
    cols: list[str],
    key: str,
    order_col: str = "src_row",
    extra_aggs: list | None = None,
    bucket_rows: int = SOURCE_BUCKET_ROWS,
) -> DataFrame:
    """Distinct ``cols`` tuples numbered 1..N by their smallest ``order_col``.

    Nulls equal nulls.  Returns ``key``, the tuple columns and
    ``first_<order_col>``; ``extra_aggs`` adds more per-tuple aggregates.
    Grouping combines map-side, so a tuple held by a third of the rows costs
    no more than any other.
    """
    first = f"first_{order_col}"
    aggs = [F.min(order_col).alias(first), *(extra_aggs or [])]
    tuples = df.groupBy(*cols).agg(*aggs)
    # Each source row carries one tuple, so the first positions are distinct
    # and a bucket of ``bucket_rows`` source rows holds at most that many tuples.
    bucket = F.floor(F.col(first) / F.lit(bucket_rows))
    return with_bucketed_position(tuples, bucket, [F.col(first).asc()], key)


def sorted_keys(df: DataFrame, col: str, key: str) -> DataFrame:
    """Distinct values of ``col`` numbered 1..N ascending, null last.

    The distinct values are range-sorted, so however close together they lie,
    each task gets an equal share.
    """
    return with_position(df.select(col).distinct(), [F.col(col).asc_nulls_last()], key)


def client_keys(ledger: DataFrame, name_col: str = "account_holder") -> DataFrame:
    """client_id per holder name: names numbered by first appearance.

    A client is its name, so namesakes share one id; null is one name.
    Returns account_holder, client_id, first_src_row, row_count.
    """
    keyed = first_seen_keys(
        ledger, [name_col], "client_id", extra_aggs=[F.count(F.lit(1)).alias("row_count")]
    )
    return keyed.select(
        F.col(name_col).alias("account_holder"), "client_id", "first_src_row", "row_count"
    )
