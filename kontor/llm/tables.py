"""What the operators share: reading the tables, and steps that are written before they are used twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once below the session's checkpoint folder and read from there.

    Later steps see one fixed result, and a lost executor costs a file read
    and not the steps before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
