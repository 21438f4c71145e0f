"""Profiles of any table: shape, columns, distinct values and grain checks.

Each profile is one aggregate over the table (or over its unpivoted
(column, value) pairs), so it costs a scan and one shuffle of partial
results, whatever the number of columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count, column_count for each table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_columns(df: DataFrame) -> DataFrame:
    """position, column_name, data_type, non_null_count of every column, in order."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"_{i}") for i, f in enumerate(fields)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_{i}").alias("non_null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return counts.select(stacked.alias("p")).select("p.*")


def column_values(df: DataFrame, cols: list[str], order_col: str = "src_row") -> DataFrame:
    """column_name, value (as text), first_<order_col> for each distinct value of each column.

    Null is one value.  Unpivoting and grouping on (column, value) combines
    map-side, so a value repeated on most rows is one partial row per task.
    """
    pairs = df.select(
        F.col(order_col),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("p"),
    )
    return pairs.groupBy("p.column_name", "p.value").agg(F.min(order_col).alias(f"first_{order_col}"))


def profile_distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """column_name, distinct_count = distinct non-null values, text compared exactly."""
    cols = df.columns if cols is None else cols
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("p")
    ).where(F.col("p.value").isNotNull())
    distinct = pairs.select("p.column_name", "p.value").distinct()
    counted = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")
    )


def profile_distinct_counts_approx(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """column_name, approx_distinct: one HyperLogLog++ sketch per column.

    Values are unpivoted to (column, value) pairs and sketched per column, so
    each task keeps one small sketch per column and only sketches are
    shuffled; the exact count's shuffle of distinct values is avoided.
    """
    cols = df.columns if cols is None else cols
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("p")
    )
    est = pairs.groupBy(F.col("p.column_name").alias("column_name")).agg(
        F.approx_count_distinct("p.value", rsd).cast("double").alias("approx_distinct")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct")
    )


def group_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """keys..., row_count per combination of non-null keys (a grain check)."""
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_rows(df: DataFrame, cols: list[str], order_col: str = "src_row") -> DataFrame:
    """first_<order_col>, copies for each content of ``cols`` held by several rows.

    Nearly every content is a group of its own, which a task has to keep.  So all
    texts of a row are grouped by one digest, each with its length in front.
    """
    kinds = dict(df.dtypes)
    texts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in cols if kinds[c] == "string"]
    return (
        df.groupBy(F.sha2(F.concat(F.lit(""), *texts), 256), *[c for c in cols if kinds[c] != "string"])
        .agg(F.min(order_col).alias(f"first_{order_col}"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(f"first_{order_col}", "copies")
    )
