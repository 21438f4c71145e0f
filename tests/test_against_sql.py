"""Every batch job against its DuckDB restatement, on the smallest tables and the odd ones."""

import os

import pytest

from kontor.plans import jobs
from kontor.plans.job_sql import JOB_SQL
from oracle import diff, duck
SQL = JOB_SQL
ODD = ["clean_ledger", "dim_accounts", "dim_dates", "fact_transactions", "event_gaps", "check_primary_key",
       "profile_distinct_values"]


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_tables(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd).collect()]
    _, want = duck(odd, SQL[name])
    assert not diff(got, want), diff(got, want)


def test_sorted_jobs_keep_their_order(spark, small):
    rows = jobs.kpi_first_event_interval(spark, small).collect()
    values = [r.first_event_interval for r in rows]
    present = [v for v in values if v is not None]
    assert present == sorted(present)
    assert all(v is None for v in values[len(present):])
    ranks = [r.inactivity_rank for r in jobs.kpi_latest_inactivity(spark, small).collect()]
    assert ranks == sorted(ranks) and ranks[0] == 1


def test_balance_drift_on_odd_tables(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    got = [tuple(r) for r in jobs.balance_drift(spark, odd).collect()]
    _, want = duck(odd, SQL["balance_drift"])
    assert not diff(got, want), diff(got, want)
