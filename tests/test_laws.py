"""Laws the jobs must keep on real-shaped tables, checked row by row."""

import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kontor.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_flows_add_up_to_all_changes(spark, tables):
    star = jobs.star_schema(spark, tables)
    flows = jobs.kpis.kpi_fund_movement(star.fact_transactions).first()
    total = star.fact_transactions.agg(F.sum("available_balance_delta")).first()[0]
    assert flows.positive_flows + flows.negative_flows == total
    by_month = jobs.kpis.fund_movement_by_month(star.fact_transactions, star.dim_dates).collect()
    assert sum(r.positive_flows for r in by_month) == flows.positive_flows
    assert sum(r.negative_flows for r in by_month) == flows.negative_flows


def test_each_day_starts_at_the_previous_close(spark, tables):
    rows = jobs.daily_balances(spark, tables).collect()
    series = defaultdict(list)
    for r in rows:
        series[r.dim_account_id].append(r)
    for days in series.values():
        days.sort(key=lambda r: r.balance_date)
        assert days[0].starting_balance == 0
        for prev, cur in zip(days, days[1:]):
            assert cur.balance_date - prev.balance_date == timedelta(days=1)
            assert cur.starting_balance == prev.closing_balance
            assert cur.closing_balance == cur.starting_balance + cur.balance_delta


def test_fact_rows_follow_account_fan_out(spark, tables):
    ledger = jobs.cleaned(spark, tables)
    star = jobs.star_schema(spark, tables)
    tuples = star.dim_accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("k"))
    expected = ledger.join(tuples, "account_id").agg(F.sum("k")).first()[0]
    facts = star.fact_transactions
    assert facts.count() == expected
    ids = [r[0] for r in facts.select("transaction_id").orderBy("transaction_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_balances_as_of_agree_with_the_series(spark, tables):
    cut = jobs.balances_as_of(spark, tables).collect()
    series = {(r.dim_account_id, r.balance_date): r.closing_balance for r in jobs.daily_balances(spark, tables).collect()}
    for r in cut:
        assert series[(r.dim_account_id, r.balance_date)] == r.closing_balance


def test_longest_gap_is_never_negative(spark, tables):
    gaps = [r.max_inactivity_time for r in jobs.kpi_longest_inactivity(spark, tables).collect()]
    assert all(g is None or g >= timedelta(0) for g in gaps)
