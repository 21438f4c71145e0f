import uuid

import pytest

from pyspark.sql import functions as F

from golden import raw_frame
from kontor.operators.clean import clean_ledger
from kontor.operators import timeseries
from kontor.operators.star import build_star
from kontor.plans import warehouse as wh
from kontor.plans.incremental import load_delivery
from kontor.sources import raw_ledger


def _db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def _counts(spark, db):
    return {r.table_name: r.row_count for r in wh.table_counts(spark, db).collect()}


def test_strict_build_writes_clean_data_and_refuses_dirty(spark):
    raw = raw_ledger(raw_frame(spark))
    db = _db(spark)
    report = wh.warehouse_build(raw, db)
    assert report.where(F.col("violation_count") > 0).count() == 0
    assert _counts(spark, db) == {
        "dim_clients": 3, "dim_addresses": 4, "dim_accounts": 4, "dim_dates": 5,
        "fact_transactions": 8, "mv_daily_balances": 11,
    }
    dirty = raw.withColumn("available_balance", F.when(F.col("src_row") == 1, F.lit("x")).otherwise(F.col("available_balance")))
    db2 = _db(spark)
    report = wh.warehouse_build(dirty, db2)
    bad = [(r.check_name, r.column_name, r.violation_count) for r in report.where(F.col("violation_count") > 0).collect()]
    assert bad == [("unparsed", "available_balance", 1)]
    assert spark.sql(f"SHOW TABLES IN {db2}").count() == 0


def test_rerun_replaces_and_keeps_keys(spark):
    raw = raw_ledger(raw_frame(spark))
    db = _db(spark)
    wh.warehouse_build_lenient(raw, db)
    first = sorted(tuple(r) for r in spark.table(f"{db}.fact_transactions").collect())
    wh.warehouse_build_lenient(raw, db)
    assert sorted(tuple(r) for r in spark.table(f"{db}.fact_transactions").collect()) == first
    assert _counts(spark, db)["mv_daily_balances"] == 11


def test_incremental_load_keeps_ids_and_numbers_after_the_maxima(spark):
    raw = raw_ledger(raw_frame(spark))
    db = _db(spark)
    wh.warehouse_build_lenient(raw.where(F.col("src_row") <= 4), db)
    before = {tuple(r) for r in spark.table(f"{db}.fact_transactions").collect()}
    accounts_before = {tuple(r) for r in spark.table(f"{db}.dim_accounts").collect()}
    load_delivery(spark, raw.where(F.col("src_row") > 4), db)
    after = {tuple(r) for r in spark.table(f"{db}.fact_transactions").collect()}
    assert before <= after and len(after) == 8
    assert sorted(r[0] for r in after) == list(range(1, 9))
    accounts = {tuple(r) for r in spark.table(f"{db}.dim_accounts").collect()}
    assert accounts_before <= accounts
    assert {r[1]: r[0] for r in accounts}["A-2"] == 4
    clients = {r.name: r.client_id for r in spark.table(f"{db}.dim_clients").collect()}
    assert clients == {"Mira Holt": 1, "Jon Vale": 2, "Ada Quill": 3}
    from kontor.operators.timeseries import daily_balances

    full = daily_balances(spark.table(f"{db}.fact_transactions"), spark.table(f"{db}.dim_dates"))
    assert sorted(map(tuple, spark.table(f"{db}.mv_daily_balances").collect())) == sorted(map(tuple, full.collect()))
    assert spark.table(f"{db}.mv_daily_balances").count() == 11


def test_reports_over_stored_tables_match_the_built_ones(spark):
    from kontor.operators import kpis

    raw = raw_ledger(raw_frame(spark))
    db = _db(spark)
    wh.warehouse_build_lenient(raw, db)
    reports = wh.warehouse_reports(spark, db, "2024-03-10 00:00:00")
    s = build_star(clean_ledger(raw))
    built = kpis.kpi_latest_inactivity(s.fact_transactions, s.dim_dates, s.dim_accounts, "2024-03-10 00:00:00")
    assert sorted(map(tuple, reports["kpi_latest_inactivity"].collect())) == sorted(map(tuple, built.collect()))
    assert reports["daily_balances"].count() == 11
    flows = reports["kpi_fund_movement"].first()
    assert str(flows.positive_flows) == "1454.56"


def test_late_events_move_the_first_event(spark):
    """Keys of a late delivery are high although its events are early."""
    dates = spark.sql("SELECT * FROM VALUES (1, TIMESTAMP_NTZ '2024-03-02 09:00:00'), (2, TIMESTAMP_NTZ '2024-02-01 10:00:00'), (3, NULL) AS d(dim_date_id, event_date)")
    facts = spark.sql("SELECT * FROM VALUES (1, 7, 1), (2, 7, 2), (3, 7, 3), (4, 8, 3) AS f(transaction_id, dim_account_id, dim_date_id)")
    rows = {r.dim_account_id: (str(r.first_event), str(r.latest_event), r.fact_count) for r in timeseries.event_extremes(facts, dates).collect()}
    assert rows == {7: ("2024-02-01 10:00:00", "2024-03-02 09:00:00", 3), 8: ("None", "None", 1)}


def test_new_members_are_reduced_before_they_meet_the_known_ones(spark):
    from kontor.plans.incremental import _first_rows

    rows = spark.createDataFrame([(3, "A"), (1, "A"), (2, None), (4, None)], "src_row long, name string")
    assert {tuple(r) for r in _first_rows(rows, ["name"]).collect()} == {("A", 1), (None, 2)}
