"""The physical plans stay inside the JVM and read only the columns they need."""

import pytest

from kontor.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_ledger", "fact_transactions", "daily_balances", "kpi_latest_inactivity", "kpi_longest_inactivity",
     "event_gaps", "check_foreign_key", "profile_distinct_values", "parse_mixed_timestamps"],
)
def test_no_python_in_plans(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_client_lookup_reads_two_columns(spark, small):
    df = jobs.client_keys(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<src_row:bigint,client_name:string>" in plan or "struct<src_row:bigint,client_name:string>" in plan


def test_approximate_counts_within_five_percent(spark, small):
    exact = {r.column_name: r.distinct_count for r in jobs.profile_distinct_counts(spark, small).collect()}
    approx = {r.column_name: r.approx_distinct for r in jobs.profile_distinct_counts_approx(spark, small).collect()}
    assert exact.keys() == approx.keys() and len(exact) == 21
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, (c, n, approx[c])


@pytest.mark.parametrize("name", ["fact_transactions", "kpi_latest_inactivity", "event_gaps", "balance_drift", "dim_accounts"])
def test_single_partition_exchanges_only_carry_counts(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    df.write.format("noop").mode("overwrite").save()
    lines = _plan(df).split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = " ".join(lines[i + 1 : i + 4])
            assert "count(" in below or "_n" in below, "\n".join(lines[i : i + 4])
