"""Warehouse versions: deliveries take effect once, and tables change together."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import raw_frame
from kontor.plans import jobs
from kontor.plans import warehouse as wh
from kontor.plans.incremental import load_deliveries
from kontor.schemas import ALL_TABLES
from kontor.sources import raw_ledger


def delivered(spark):
    """The golden rows in made-up deliveries: rows 1 to 3, 4 to 6, 7 and 8."""
    day = F.floor((F.col("src_row") - 1) / 3).cast("int")
    return raw_ledger(raw_frame(spark)).withColumn("delivered_at", F.date_add(F.lit(dt.date(2024, 3, 5)), day).cast("timestamp_ntz"))


def test_three_loads_of_a_whole_ledger(spark, small):
    rows = {(r.version, r.table_name): r.row_count for r in jobs.load_deliveries_once(spark, small).collect()}
    assert set(rows) == {(v, t) for v in (1, 2, 3) for t in ALL_TABLES}
    assert all(rows[2, t] == rows[3, t] >= rows[1, t] for t in ALL_TABLES)
    assert rows[2, "fact_transactions"] == jobs.incremental_load(spark, small).count()
