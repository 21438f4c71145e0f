"""Account KPIs over the star schema.

Each per-account figure is aggregated on the fact table first and only then
joined to the (much smaller) account dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.operators.ordering import with_rank
from kontor.operators.timeseries import event_extremes, event_gaps
from kontor.schemas import AMOUNT_TYPE


def first_events(facts: DataFrame, dates: DataFrame | None, accounts: DataFrame) -> DataFrame:
    """Per account with facts: dim_account_id, account_id, client_id,
    registration_date, first_event, first_event_interval."""
    first = event_extremes(facts, dates).select("dim_account_id", "first_event")
    return accounts.join(first, "dim_account_id", "inner").select(
        "dim_account_id",
        "account_id",
        "client_id",
        "registration_date",
        "first_event",
        (F.col("first_event") - F.col("registration_date")).alias("first_event_interval"),
    )


def kpi_first_event_interval(facts: DataFrame, dates: DataFrame | None, accounts: DataFrame) -> DataFrame:
    """Time from registration to the first event per account, shortest first.

    A first event before registration gives a negative interval and is kept.
    """
    return (
        first_events(facts, dates, accounts)
        .orderBy(F.col("first_event_interval").asc_nulls_last(), F.col("dim_account_id"))
        .select("account_id", "client_id", "registration_date", "first_event", "first_event_interval")
    )


def first_event_before_registration(facts: DataFrame, dates: DataFrame | None, accounts: DataFrame) -> DataFrame:
    """Accounts whose first event is strictly earlier than their registration."""
    return (
        first_events(facts, dates, accounts)
        .where(F.col("first_event") < F.col("registration_date"))
        .select("account_id", "client_id", "registration_date", "first_event", "first_event_interval")
    )


def _flows(delta: Column) -> list[Column]:
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return [
        F.sum(F.when(delta > 0, delta).otherwise(zero)).alias("positive_flows"),
        F.sum(F.when(delta < 0, delta).otherwise(zero)).alias("negative_flows"),
    ]


def kpi_fund_movement(facts: DataFrame) -> DataFrame:
    """Total inflow and outflow over all facts, one row; outflow stays negative."""
    return facts.agg(*_flows(F.col("available_balance_delta")))


def _partial_flows(facts: DataFrame, key: str) -> DataFrame:
    """Flows pre-aggregated per ``key`` before a dimension join."""
    return facts.groupBy(key).agg(*_flows(F.col("available_balance_delta")))


def _roll_up(partial: DataFrame, keys: list[str]) -> DataFrame:
    return partial.groupBy(*keys).agg(
        F.sum("positive_flows").cast("decimal(28,2)").alias("positive_flows"),
        F.sum("negative_flows").cast("decimal(28,2)").alias("negative_flows"),
    )


def fund_movement_by_currency(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inflow and outflow per account currency code, compared exactly."""
    partial = _partial_flows(facts, "dim_account_id").join(
        accounts.select("dim_account_id", "acc_currency_code"), "dim_account_id", "inner"
    )
    return _roll_up(partial, ["acc_currency_code"])


def fund_movement_by_month(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Inflow and outflow per year and month of the event; undated facts form one group."""
    if "event_date" in facts.columns:
        months = facts.select(F.year("event_date").alias("year"), F.month("event_date").alias("month"), "available_balance_delta")
        flows = months.groupBy("year", "month").agg(*_flows(F.col("available_balance_delta")))
        return _roll_up(flows, ["year", "month"]).select("year", "month", "positive_flows", "negative_flows")
    partial = _partial_flows(facts, "dim_date_id").join(
        dates.select("dim_date_id", "year", "month"), "dim_date_id", "inner"
    )
    return _roll_up(partial, ["year", "month"]).select("year", "month", "positive_flows", "negative_flows")


def longest_inactivity(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """dim_account_id, max_inactivity_time for accounts with two or more facts,
    at least one of them dated; the gap is null when only one is dated."""
    eligible = (
        event_extremes(facts, dates)
        .where((F.col("fact_count") >= 2) & F.col("first_event").isNotNull())
        .select("dim_account_id")
    )
    widest = event_gaps(facts, dates).groupBy("dim_account_id").agg(F.max("gap").alias("max_inactivity_time"))
    return eligible.join(widest, "dim_account_id", "left")


def kpi_longest_inactivity(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Largest gap between consecutive events per account, smallest first."""
    return longest_inactivity(facts, dates).orderBy(
        F.col("max_inactivity_time").asc_nulls_last(), F.col("dim_account_id")
    )


def latest_inactivity(facts: DataFrame, dates: DataFrame | None, accounts: DataFrame, as_of: str | None = None) -> DataFrame:
    """Idle time at ``as_of`` (default: today's midnight) per account with facts, ranked.

    days_since_latest_activity is an interval, not whole days, so accounts
    idle for the same number of days do not tie.  Rank 1 is the longest
    idle; an account without any dated fact counts as longer than all.
    Returns dim_account_id, account_id, client_id, days_since_latest_activity,
    inactivity_rank.
    """
    ref = F.lit(as_of).cast("timestamp_ntz") if as_of else F.current_date().cast("timestamp_ntz")
    latest = event_extremes(facts, dates).select("dim_account_id", F.col("latest_event").alias("_latest"))
    idle = accounts.join(latest, "dim_account_id", "inner").select(
        "dim_account_id",
        "account_id",
        "client_id",
        (ref - F.col("_latest")).alias("days_since_latest_activity"),
    )
    return with_rank(
        idle,
        F.col("days_since_latest_activity"),
        [F.col("dim_account_id").asc()],
        "inactivity_rank",
        descending=True,
    )


def kpi_latest_inactivity(facts: DataFrame, dates: DataFrame | None, accounts: DataFrame, as_of: str | None = None) -> DataFrame:
    """Time since each account's latest event, ranked with the longest idle first."""
    return (
        latest_inactivity(facts, dates, accounts, as_of)
        .orderBy("inactivity_rank", "dim_account_id")
        .select("account_id", "client_id", "days_since_latest_activity", "inactivity_rank")
    )


def account_engagement(facts: DataFrame, dates: DataFrame | None, accounts: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row per account with facts combining the four engagement figures."""
    first = first_events(facts, dates, accounts).select("dim_account_id", "first_event_interval")
    gaps = longest_inactivity(facts, dates)
    idle = latest_inactivity(facts, dates, accounts, as_of)
    return (
        idle.join(first, "dim_account_id", "inner")
        .join(gaps, "dim_account_id", "left")
        .select(
            "dim_account_id",
            "account_id",
            "client_id",
            "first_event_interval",
            "max_inactivity_time",
            "days_since_latest_activity",
            "inactivity_rank",
        )
    )
