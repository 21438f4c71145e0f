"""Per-account time series over the fact table: gaps, day spines, balances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kontor.operators.ordering import with_running_sum

BALANCE_TYPE = "decimal(38,2)"


def timed_facts(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """``facts`` with their event time; facts that already carry ``event_date`` need no ``dates``."""
    if "event_date" in facts.columns:
        return facts
    return facts.join(dates.select("dim_date_id", "event_date"), "dim_date_id", "left")


def dated_facts(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Facts with their event time, undated ones left out.

    Returns transaction_id, dim_account_id, event_date, available_balance_delta.
    """
    return timed_facts(facts, dates).where(F.col("event_date").isNotNull()).select(
        "transaction_id", "dim_account_id", "event_date", "available_balance_delta"
    )


def daily_net_change(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Net change per account and day with events.

    balance_delta is the sum of the non-null deltas (null when all are null);
    fact_count counts every fact of the day.
    """
    return (
        dated_facts(facts, dates)
        .groupBy("dim_account_id", F.to_date("event_date").alias("event_day"))
        .agg(
            F.sum("available_balance_delta").alias("balance_delta"),
            F.count(F.lit(1)).alias("fact_count"),
        )
    )


def event_extremes(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Per account with facts: first_event, latest_event (dated facts only), fact_count.

    The times themselves are compared, never their keys: a late delivery gives
    early events high keys.  Stored facts are counted per account and date key
    before they meet the dates.
    """
    if "event_date" in facts.columns:
        counted = facts.withColumn("_n", F.lit(1))
    else:
        keys = facts.groupBy("dim_account_id", "dim_date_id").agg(F.count(F.lit(1)).alias("_n"))
        counted = timed_facts(keys, dates)
    return counted.groupBy("dim_account_id").agg(
        F.min("event_date").alias("first_event"), F.max("event_date").alias("latest_event"), F.sum("_n").alias("fact_count")
    )


def active_span(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """First and latest event time and day per account with facts, and its fact count.

    Undated facts count in fact_count but not in the times.
    """
    return event_extremes(facts, dates).select(
        "dim_account_id",
        "first_event",
        "latest_event",
        F.to_date("first_event").alias("first_day"),
        F.to_date("latest_event").alias("last_day"),
        "fact_count",
    )


def day_spine(facts: DataFrame, dates: DataFrame | None = None, key: str = "dim_account_id") -> DataFrame:
    """One row per account and calendar day from its first to its last event day."""
    span = event_extremes(facts, dates).where(F.col("first_event").isNotNull())
    return span.select(
        F.col("dim_account_id").alias(key),
        F.explode(F.sequence(F.to_date("first_event"), F.to_date("latest_event"))).alias("balance_date"),
    )


def balances_from_daily(daily: DataFrame, key: str, opening: DataFrame | None = None) -> DataFrame:
    """Gap-filled balance series from per-(key, day) net changes.

    ``daily`` has ``key``, day, delta (null already turned into 0).  One
    window per key over its active days only gives the running sum and the
    next active day; each active day then expands into itself plus the idle
    days before the next one, which carry a zero change and the same closing
    balance.  No spine join, and a window partition holds one row per
    active day, so a heavy account costs its day count, not its event count.
    ``opening`` (key, opening) shifts every closing; a missing opening is 0.
    """
    w = Window.partitionBy(key).orderBy("day")
    run = daily.select(
        key,
        "day",
        "delta",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.lead("day").over(w).alias("_next"),
    )
    if opening is not None:
        run = run.join(opening, key, "left").withColumn(
            "_cum", F.col("_cum") + F.coalesce(F.col("opening"), F.lit(0).cast(BALANCE_TYPE))
        )
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("day"))
    expanded = run.select(
        key, "day", "delta", "_cum", F.explode(F.sequence(F.col("day"), last)).alias("balance_date")
    )
    delta = F.when(F.col("balance_date") == F.col("day"), F.col("delta")).otherwise(F.lit(0))
    closing = F.col("_cum").cast(BALANCE_TYPE)
    bd = delta.cast(BALANCE_TYPE)
    return expanded.select(
        key,
        "balance_date",
        (closing - bd).cast(BALANCE_TYPE).alias("starting_balance"),
        bd.alias("balance_delta"),
        closing.alias("closing_balance"),
    )


def daily_balances(facts: DataFrame, dates: DataFrame | None = None, opening: DataFrame | None = None) -> DataFrame:
    """Starting, net change and closing balance for every day of each account's span.

    Only dated facts count; a null delta adds 0 and an idle day changes
    nothing.  ``opening`` (dim_account_id, opening) sets the start, else 0.
    """
    daily = (
        dated_facts(facts, dates)
        .groupBy("dim_account_id", F.to_date("event_date").alias("day"))
        .agg(F.sum(F.coalesce("available_balance_delta", F.lit(0))).alias("delta"))
    )
    return balances_from_daily(daily, "dim_account_id", opening)


def ledger_balances(ledger: DataFrame, key: str) -> DataFrame:
    """The daily balance series of a ledger column, such as the currency or the client.

    Every dated ledger row counts once, however many account tuples share its
    account number; a null ``key`` is a group of its own.
    """
    daily = (
        ledger.where(F.col("balance_event_date").isNotNull())
        .groupBy(key, F.to_date("balance_event_date").alias("day"))
        .agg(F.sum(F.coalesce("available_balance_delta", F.lit(0))).alias("delta"))
    )
    return balances_from_daily(daily, key)


def opening_by_dim_account(accounts: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """dim_account_id, opening: the declared opening of each account tuple's number.

    All tuples of one account number share its opening; unknown numbers are
    ignored and a missing or null value becomes 0 later.
    """
    ob = opening_balances.select(F.col("account_id").alias("_acc"), F.col("opening_balance").alias("opening"))
    return accounts.join(ob, accounts["account_id"] == ob["_acc"], "inner").select("dim_account_id", "opening")


def balances_as_of(facts: DataFrame, dates: DataFrame | None, cutoff: str) -> DataFrame:
    """Closing balance at the end of ``cutoff`` (or of the last event day, if earlier).

    One aggregate per account: no series is expanded.  Accounts whose first
    event day is after the cutoff are absent.
    """
    d = F.lit(cutoff).cast("date")
    df = dated_facts(facts, dates).withColumn("_day", F.to_date("event_date"))
    agg = df.groupBy("dim_account_id").agg(
        F.min("_day").alias("_first"),
        F.max("_day").alias("_last"),
        F.sum(F.when(F.col("_day") <= d, F.coalesce("available_balance_delta", F.lit(0)))).alias("_sum"),
    )
    return agg.where(F.col("_first") <= d).select(
        "dim_account_id",
        F.least(d, F.col("_last")).alias("balance_date"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast(BALANCE_TYPE).alias("closing_balance"),
    )


def event_gaps(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Each dated fact with the account's previous event time and the gap.

    The previous event is looked up inside the account's day; a day's first
    event follows the last one of the account's previous active day.  A heavy
    account is thereby split by day.
    """
    df = dated_facts(facts, dates).withColumn("_day", F.to_date("event_date"))
    inside = Window.partitionBy("dim_account_id", "_day").orderBy("event_date", "transaction_id")
    days = df.groupBy("dim_account_id", "_day").agg(F.max("event_date").alias("_last"))
    earlier = days.select(
        "dim_account_id", "_day", F.lag("_last").over(Window.partitionBy("dim_account_id").orderBy("_day")).alias("_before")
    )
    paired = df.withColumn("_prev", F.lag("event_date").over(inside)).join(earlier, ["dim_account_id", "_day"], "inner")
    prev = F.coalesce("_prev", "_before")
    return paired.select("dim_account_id", "event_date", prev.alias("prev_event_date"), (F.col("event_date") - prev).alias("gap"))


def balance_drift(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """How far the reported balances stray from the account's own changes.

    For each dated fact in event order (ties by transaction_id) the implied
    opening is the reported available_balance minus the running sum of the
    deltas through that fact (null deltas add 0).  An export whose balances
    follow its changes has one implied opening per account.  Per account with
    dated facts: dated_facts, implied_opening (of the first fact with a
    reported balance), drift_facts (facts whose implied opening differs from
    it) and max_abs_drift (the largest such difference, 0 when none).
    The running sum is a segmented scan, so a heavy account is split across
    tasks.
    """
    rows = timed_facts(facts, dates).where(F.col("event_date").isNotNull()).select(
        "dim_account_id", "event_date", "transaction_id", "available_balance_delta", "available_balance"
    )
    run = with_running_sum(
        rows,
        "dim_account_id",
        [F.col("dim_account_id"), F.col("event_date"), F.col("transaction_id")],
        "available_balance_delta",
        "_cum",
        position="_p",
    )
    implied = run.withColumn("_implied", (F.col("available_balance") - F.col("_cum")).cast(BALANCE_TYPE))
    # Facts are counted per implied opening, so that none has to meet its account's first one.
    openings = implied.where("dim_account_id is not null").groupBy("dim_account_id", "_implied").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_p").alias("_first")
    )
    first = F.when(F.col("_implied").isNotNull(), F.col("_first"))
    accounts = openings.groupBy("dim_account_id").agg(
        F.sum("_n").alias("dated_facts"),
        F.min_by("_implied", first).alias("implied_opening"),
        F.min_by("_n", first).alias("_same"),
        F.sum(F.when(F.col("_implied").isNotNull(), F.col("_n"))).alias("_reported"),
        F.min("_implied").alias("_low"),
        F.max("_implied").alias("_high"),
    )
    widest = F.greatest(F.col("_high") - F.col("implied_opening"), F.col("implied_opening") - F.col("_low"))
    return accounts.select(
        "dim_account_id",
        "dated_facts",
        "implied_opening",
        F.coalesce(F.col("_reported") - F.col("_same"), F.lit(0)).alias("drift_facts"),
        widest.cast(BALANCE_TYPE).alias("max_abs_drift"),
    )
