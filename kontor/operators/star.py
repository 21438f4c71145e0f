"""Star schema from the cleaned ledger: four dimensions and one fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions import month_name, weekday_name
from kontor.operators.keys import first_seen_keys, sorted_keys
from kontor.operators.ordering import with_position
from kontor.schemas import columns

CLIENT_ATTRIBUTES = [
    "client_id",
    "account_holder",
    "birth_date",
    "email",
    "phone_number",
    "is_active",
    "preferred_contact_method",
    "customer_segment",
    "marketing_opt_in",
]
ACCOUNT_ATTRIBUTES = ["account_id", "client_id", "registration_date", "acc_currency_code"]
ADDRESS_ATTRIBUTES = ["client_id", "address", "city", "state_province", "zip_code", "country"]


def dim_clients(ledger: DataFrame) -> DataFrame:
    """Distinct client attribute tuples, keyed by the name-based client_id.

    A name with several tuples keeps all of them under one id; the primary
    key check reports that instead of a silent pick.
    """
    return (
        ledger.select(*CLIENT_ATTRIBUTES)
        .distinct()
        .withColumnRenamed("account_holder", "name")
        .select(*columns("dim_clients"))
    )


def dim_accounts(ledger: DataFrame) -> DataFrame:
    """Distinct account tuples numbered by first appearance (dim_account_id)."""
    return first_seen_keys(ledger, ACCOUNT_ATTRIBUTES, "dim_account_id").select(*columns("dim_accounts"))


def dim_addresses(ledger: DataFrame) -> DataFrame:
    """Distinct client address tuples numbered by first appearance."""
    return first_seen_keys(ledger, ADDRESS_ATTRIBUTES, "dim_address_id").select(*columns("dim_addresses"))


def dim_dates(ledger: DataFrame, time_col: str = "balance_event_date") -> DataFrame:
    """Distinct event timestamps numbered ascending, null last, with calendar parts."""
    keyed = sorted_keys(ledger, time_col, "dim_date_id").withColumnRenamed(time_col, "event_date")
    ts = F.col("event_date")
    return keyed.select(
        "dim_date_id",
        "event_date",
        F.dayofmonth(ts).alias("day"),
        F.month(ts).alias("month"),
        month_name(ts).alias("month_name"),
        F.quarter(ts).alias("quarter"),
        F.year(ts).alias("year"),
        weekday_name(ts).alias("weekday_name"),
    )


#: Into how many shares the rows of one account number are dealt to meet its accounts.
ACCOUNT_SHARES = 16


def _with_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """``rows`` with the dim_account_id of every account that has their account_id.

    One account number may hold a large part of the ledger and stand for many
    accounts.  Its rows are dealt into shares that different tasks multiply.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(ACCOUNT_SHARES - 1)))
    acc = accounts.select(F.col("account_id").alias("_acc"), "dim_account_id", shares.alias("_share"))
    dealt = F.pmod(F.hash("src_row"), F.lit(ACCOUNT_SHARES)) == acc["_share"]
    return rows.join(acc.hint("shuffle_hash"), rows["account_id"].eqNullSafe(acc["_acc"]) & dealt, "inner")


def event_facts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Facts with their event time instead of a date key, without numbering them.

    For sums and time series, which need no fact numbers: no sort, no join
    with the dates.  ``transaction_id`` holds the source row, which puts an
    account's events of one moment in the same order as the numbers would.
    """
    return _with_accounts(ledger, accounts).select(
        F.col("src_row").alias("transaction_id"),
        F.col("balance_event_date").alias("event_date"),
        "dim_account_id",
        "client_id",
        "available_balance_delta",
        "available_balance",
    )


def keyed_facts(ledger: DataFrame, dates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Facts with surrogate keys in place of natural keys, not numbered yet.

    Each ledger row pairs with every dim_accounts row of its account_id, so
    an account number held by k tuples repeats its rows k times.  The date
    key is matched on the exact timestamp, null to the null row.
    """
    amounts = ["available_balance_delta", "available_balance"]
    rows = ledger.select("src_row", "account_id", "balance_event_date", "client_id", *amounts)
    dts = dates.select(F.col("event_date").alias("_ts"), "dim_date_id")
    # The dates come first: afterwards an account number with many accounts has multiplied its rows.
    dated = rows.join(dts, rows["balance_event_date"].eqNullSafe(dts["_ts"]), "left")
    joined = _with_accounts(dated, accounts)
    return joined.select("src_row", "balance_event_date", "dim_date_id", "dim_account_id", "client_id", *amounts)


FACT_ORDERS = ("chronological", "reverse_source")


def fact_transactions(
    ledger: DataFrame,
    dates: DataFrame,
    accounts: DataFrame,
    order: str = "chronological",
    first_id: int = 1,
) -> DataFrame:
    """The numbered facts: :func:`keyed_facts` with transaction_id from ``first_id``.

    ``order='chronological'`` numbers by (event time, null last; src_row;
    dim_account_id), ``'reverse_source'`` by (src_row descending;
    dim_account_id).
    """
    if order not in FACT_ORDERS:
        raise ValueError(f"order must be one of {FACT_ORDERS}")
    if order == "chronological":
        ordering = [F.col("balance_event_date").asc_nulls_last(), F.col("src_row").asc(), F.col("dim_account_id").asc()]
    else:
        ordering = [F.col("src_row").desc(), F.col("dim_account_id").asc()]
    numbered = with_position(keyed_facts(ledger, dates, accounts), ordering, "_n")
    return numbered.select(
        (F.col("_n") + F.lit(first_id - 1)).alias("transaction_id"), *columns("fact_transactions")[1:]
    )


@dataclass
class Star:
    """The five tables of the star schema."""

    dim_clients: DataFrame
    dim_addresses: DataFrame
    dim_accounts: DataFrame
    dim_dates: DataFrame
    fact_transactions: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_clients": self.dim_clients,
            "dim_addresses": self.dim_addresses,
            "dim_accounts": self.dim_accounts,
            "dim_dates": self.dim_dates,
            "fact_transactions": self.fact_transactions,
        }


def build_star(ledger: DataFrame, fact_order: str = "chronological") -> Star:
    """All five tables from one cleaned ledger (which should be materialized)."""
    accounts = dim_accounts(ledger)
    dates = dim_dates(ledger)
    return Star(
        dim_clients=dim_clients(ledger),
        dim_addresses=dim_addresses(ledger),
        dim_accounts=accounts,
        dim_dates=dates,
        fact_transactions=fact_transactions(ledger, dates, accounts, fact_order),
    )
