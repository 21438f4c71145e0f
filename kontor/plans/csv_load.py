"""The whole job as exports arrive: CSV files to the loaded star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.ordering import with_position
from kontor.plans import warehouse as wh
from kontor.schemas import RAW_COLUMNS
from kontor.sources.csv_files import read_ledger_csv


def csv_source_order(rows: DataFrame) -> DataFrame:
    """Add src_row = 1..N in (file_name, line_no) order, the export's source order.

    The same rows split into other files at other points, in the same order,
    give the same numbers.
    """
    numbered = with_position(rows, [F.col("file_name").asc(), F.col("line_no").asc()], "src_row")
    return numbered.select("src_row", *RAW_COLUMNS)


def csv_to_star(spark: SparkSession, csv_path: str, database: str) -> DataFrame:
    """Read the CSV exports under ``csv_path`` and load the six tables leniently.

    Returns table_name, row_count, column_count of the written tables.
    """
    raw = csv_source_order(read_ledger_csv(spark, csv_path))
    return wh.warehouse_build_lenient(raw, database)
