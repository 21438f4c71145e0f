"""What was true when: addresses, overdrafts, month ends as they were booked, and activity by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kontor.operators.ordering import with_running_sum
from kontor.operators.star import ADDRESS_ATTRIBUTES
from kontor.operators.timeseries import BALANCE_TYPE


def state_changes(states: DataFrame, key: str, time: str, state: str) -> DataFrame:
    """Rows of ``states`` at which the ``state`` of their ``key`` differs from the one before.

    A key's first row counts as a change; nulls equal nulls.  ``time`` is unique
    per key.  A row is compared inside its month, and a month's first row with
    the last state of the key's earlier month, so a key with very many rows is
    split by month.
    """
    known = F.struct(F.col(state).alias("state"))  # a struct tells a null state from no row
    rows = states.withColumn("_month", F.trunc(time, "month")).withColumn("_known", known)
    inside = F.lag("_known").over(Window.partitionBy(key, "_month").orderBy(time))
    months = rows.groupBy(F.col(key).alias("_key"), F.col("_month").alias("_of")).agg(F.max_by("_known", time).alias("_last"))
    earlier = months.withColumn("_earlier", F.lag("_last").over(Window.partitionBy("_key").orderBy("_of"))).drop("_last")
    met = F.col(key).eqNullSafe(F.col("_key")) & F.col("_month").eqNullSafe(F.col("_of"))
    before = F.coalesce("_inside", "_earlier")
    changed = rows.withColumn("_inside", inside).join(earlier, met).where(before.isNull() | ~F.col("_known").eqNullSafe(before))
    return changed.select(*states.columns)


def client_address_history(ledger: DataFrame, addresses: DataFrame) -> DataFrame:
    """Periods in which a client lived at one address: client_id, dim_address_id, valid_from, valid_to.

    At each event time the row with the largest src_row tells the address.  A
    period ends where the next one begins, the last one is open.  A return to an
    earlier address is a new period; rows without an event time tell nothing.
    """
    # The rows take the number of their address first: sorting them by time then moves no text.
    known = addresses.select("dim_address_id", *[F.col(c).alias(f"_{c}") for c in ADDRESS_ATTRIBUTES])
    lived = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ADDRESS_ATTRIBUTES]
    rows = ledger.where("balance_event_date is not null").join(known, lived, "left")
    told = rows.groupBy("client_id", F.col("balance_event_date").alias("valid_from")).agg(F.max_by("dim_address_id", "src_row").alias("dim_address_id"))
    moves = state_changes(told, "client_id", "valid_from", "dim_address_id")
    periods = moves.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("client_id").orderBy("valid_from")))
    return periods.where("dim_address_id is not null").select("client_id", "dim_address_id", "valid_from", "valid_to")


def month_end_restatements(ledger: DataFrame) -> DataFrame:
    """Month ends whose balance later deliveries have changed: account_id, month_end, booked_balance, final_balance.

    ``ledger`` has account_id, balance_event_date, delivered_at and
    available_balance_delta.  The final balance counts every event up to the
    month's end, the booked one only those delivered by then.  Idle months
    between an account's first and last event month count, too.

    An event enters the final balance in its own month and the booked one in
    the month of its delivery, if that is later.  So both are running sums over
    one row per account and month, however many events an account has.
    """
    month = F.trunc("balance_event_date", "month")
    delta = F.coalesce("available_balance_delta", F.lit(0))
    dated = ledger.where("balance_event_date is not null").select(
        "account_id", delta.alias("delta"), month.alias("happened"), F.greatest(month, F.trunc("delivered_at", "month")).alias("booked")
    )
    sums = dated.groupBy("account_id", "happened", "booked").agg(F.sum("delta").alias("delta"))
    both = F.array(
        F.struct(F.col("happened").alias("month"), F.col("delta").alias("final"), F.lit(0).cast(BALANCE_TYPE).alias("known"), F.col("happened").alias("event")),
        F.struct(F.col("booked").alias("month"), F.lit(0).cast(BALANCE_TYPE).alias("final"), F.col("delta").alias("known"), F.lit(None).cast("date").alias("event")),
    )
    months = sums.select("account_id", F.explode(both).alias("m")).select("account_id", "m.*")
    months = months.groupBy("account_id", "month").agg(F.sum("final").alias("final"), F.sum("known").alias("known"), F.max("event").alias("event"))
    account = Window.partitionBy("account_id")
    so_far = account.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = months.select(
        "account_id", "month", F.sum("final").over(so_far).cast(BALANCE_TYPE).alias("final_balance"), F.sum("known").over(so_far).cast(BALANCE_TYPE).alias("booked_balance"),
        F.lead("month").over(account.orderBy("month")).alias("next"), F.max("event").over(account).alias("last"),
    )
    differing = run.where("final_balance != booked_balance and month <= last")
    until = F.least(F.coalesce(F.add_months("next", -1), F.col("last")), F.col("last"))
    return differing.select("account_id", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), "booked_balance", "final_balance").select(
        "account_id", F.last_day("month").alias("month_end"), "booked_balance", "final_balance"
    )


def overdraft_periods(ledger: DataFrame, opening: DataFrame) -> DataFrame:
    """When each account was below zero: account_id, overdrawn_from, overdrawn_until, lowest_balance.

    The balance is the declared opening (account_id, opening_balance; 0 if
    missing) and all deltas up to an event time; events of one time count
    together.  A period ends at the next event time with a balance of zero or
    more, which is null while there is none.

    Both running sums, of the balance and of the times without an overdraft, are
    split within an account.  Times of one unbroken overdraft have the same
    second sum, and the time that ends it has one more.
    """
    delta = F.sum(F.coalesce("available_balance_delta", F.lit(0))).alias("delta")
    deltas = ledger.where("balance_event_date is not null").groupBy("account_id", F.col("balance_event_date").alias("time")).agg(delta)
    order = [F.col("account_id"), F.col("time")]
    known = opening.select(F.col("account_id").alias("_known"), "opening_balance")
    run = with_running_sum(deltas, "account_id", order, "delta").join(known, F.col("account_id") == F.col("_known"), "left")
    balance = (F.coalesce("opening_balance", F.lit(0)) + F.col("running_sum")).cast(BALANCE_TYPE)
    balances = run.select("account_id", "time", balance.alias("balance"), F.when(balance < 0, 0).otherwise(1).alias("fine"))
    periods = with_running_sum(balances, "account_id", order, "fine").groupBy("account_id", (F.col("running_sum") - F.col("fine")).alias("period"))
    return periods.agg(
        F.min(F.when(F.col("fine") == 0, F.col("time"))).alias("overdrawn_from"),
        F.max(F.when(F.col("fine") == 1, F.col("time"))).alias("overdrawn_until"),
        F.min("balance").alias("lowest_balance"),
    ).where("overdrawn_from is not null").drop("period")


def registration_cohorts(ledger: DataFrame) -> DataFrame:
    """Active accounts per registration month and later month: cohort_month, activity_month, cohort_accounts, active_accounts.

    An account belongs to the month of its first registration date and is active
    in every month with an event.  Months run to the latest event of the ledger,
    quiet ones included; accounts without a registration date are left out.
    """
    registered = ledger.groupBy("account_id").agg(F.trunc(F.min("registration_date"), "month").alias("cohort_month")).where("cohort_month is not null")
    active = ledger.where("balance_event_date is not null").select(F.col("account_id").alias("_account"), F.trunc("balance_event_date", "month").alias("activity_month")).distinct()
    counts = registered.join(active, F.col("account_id").eqNullSafe(F.col("_account"))).groupBy("cohort_month", "activity_month").agg(F.count("*").alias("_active"))
    last = ledger.agg(F.trunc(F.max("balance_event_date"), "month").alias("last"))
    cohorts = registered.groupBy("cohort_month").agg(F.count("*").alias("cohort_accounts")).join(F.broadcast(last)).where("cohort_month <= last")  # one row
    months = cohorts.withColumn("activity_month", F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))))
    return months.join(counts, ["cohort_month", "activity_month"], "left").select(
        "cohort_month", "activity_month", "cohort_accounts", F.coalesce("_active", F.lit(0)).cast("long").alias("active_accounts")
    )
