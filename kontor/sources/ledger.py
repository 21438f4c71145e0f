"""Raw ledger as delivered: every business column as text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions import null_tokens_to_null
from kontor.schemas import RAW_COLUMNS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder holding ``<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that scans as fewer partitions than the cluster has cores.

    A large input already arrives in many splits and is left alone; a
    single-row-group file would otherwise put all the parsing into one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_ledger_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger_events export, business columns forced to text by name."""
    df = spread(read_table(spark, tables_dir, "ledger_events"))
    return df.select(
        F.col("src_row").cast("bigint").alias("src_row"),
        F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"),
        *[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS],
    )


def raw_ledger(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Turn missing-value tokens into nulls in every business text column.

    Other columns (the order key, delivery time) pass through unchanged.
    """
    return df.select(
        *[
            null_tokens_to_null(F.col(c), tokens).alias(c) if c in RAW_COLUMNS else F.col(c)
            for c in df.columns
        ]
    )
