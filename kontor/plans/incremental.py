"""Adding a later delivery to an existing warehouse without a rebuild.

Existing rows and ids stay.  New names, account tuples and address tuples
are numbered after the current maximum in order of their first source row;
new event timestamps after the current maximum date id, ascending, null
last.  New facts pair with every account tuple of their account number, old
or new, and are numbered after the current maximum transaction id.  The daily
balances are computed again for the accounts the delivery touched.  All of it
becomes visible as one new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions import month_name, weekday_name
from kontor.operators.clean import join_client_ids, type_ledger
from kontor.operators.keys import first_seen_keys, sorted_keys
from kontor.operators.star import ACCOUNT_ATTRIBUTES, ADDRESS_ATTRIBUTES, CLIENT_ATTRIBUTES, fact_transactions
from kontor.operators.timeseries import daily_balances
from kontor.plans.versions import publish, read_version
from kontor.plans.warehouse import FACT_COLUMNS, build_warehouse, typed_select
from kontor.schemas import STAR_TABLES, columns
from kontor.session import materialize


def _max(df: DataFrame, col: str) -> int:
    """The current maximum of a key column (0 for an empty table), a single value."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).alias("m")).first()["m"]


def _null_safe_anti(new: DataFrame, old: DataFrame, cols: list[str]) -> DataFrame:
    cond = [new[c].eqNullSafe(old[c]) for c in cols]
    return new.join(old, cond, "left_anti")


def _first_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``cols`` with their smallest src_row: few rows to compare with those of a table."""
    return df.groupBy(*cols).agg(F.min("src_row").alias("src_row"))


def _shift(df: DataFrame, key: str, base: int) -> DataFrame:
    """Number after the current maximum ``base``."""
    return df.withColumn(key, F.col(key) + F.lit(base))


def load_delivery(spark: SparkSession, raw: DataFrame, database: str) -> None:
    """Add the rows of ``raw`` (tokens as nulls) to the warehouse in ``database``."""
    publish(additions(read_version(spark, database), raw), database, added=STAR_TABLES)


def additions(t: dict[str, DataFrame], raw: DataFrame) -> dict[str, DataFrame]:
    """What ``raw`` adds to each table of the warehouse ``t``, and its new daily balances.

    As in a first build, only distinct client and address rows meet the client ids.
    """
    typed = type_ledger(raw)

    # Client ids: known names keep theirs, new names follow the maximum.
    known = t["dim_clients"].select(F.col("name").alias("account_holder"), "client_id").distinct()
    names = _first_rows(typed, ["account_holder"])
    new_names = first_seen_keys(
        _null_safe_anti(names, known, ["account_holder"]), ["account_holder"], "client_id"
    ).select("account_holder", "client_id")
    new_names = _shift(new_names, "client_id", _max(t["dim_clients"], "client_id"))
    ids = materialize(known.unionByName(new_names), "client_ids")
    rows = join_client_ids(typed.select("src_row", "account_id", "account_holder", *FACT_COLUMNS), ids)
    ledger = materialize(rows.drop("account_holder"), "delivery_ledger")

    # New client tuples (their id is the name's).
    clients = join_client_ids(typed.select(*CLIENT_ATTRIBUTES[1:]).distinct(), ids)
    clients = clients.select(*CLIENT_ATTRIBUTES).withColumnRenamed("account_holder", "name")
    new_clients = materialize(_null_safe_anti(clients, t["dim_clients"], columns("dim_clients")), "new_clients")

    def new_members(rows: DataFrame, table: str, attrs: list[str], key: str) -> DataFrame:
        old = t[table].select(*attrs)
        keyed = first_seen_keys(_null_safe_anti(_first_rows(rows, attrs), old, attrs), attrs, key).select(key, *attrs)
        return _shift(keyed, key, _max(t[table], key)).select(*columns(table))

    addresses = join_client_ids(_first_rows(typed, ["account_holder", *ADDRESS_ATTRIBUTES[1:]]), ids)
    new_accounts = materialize(new_members(ledger, "dim_accounts", ACCOUNT_ATTRIBUTES, "dim_account_id"), "new_accounts")
    new_addresses = materialize(new_members(addresses, "dim_addresses", ADDRESS_ATTRIBUTES, "dim_address_id"), "new_addresses")

    old_ts = t["dim_dates"].select(F.col("event_date").alias("balance_event_date"))
    fresh_ts = _null_safe_anti(ledger.select("balance_event_date").distinct(), old_ts, ["balance_event_date"])
    keyed_ts = _shift(sorted_keys(fresh_ts, "balance_event_date", "dim_date_id"), "dim_date_id", _max(t["dim_dates"], "dim_date_id"))
    ts = F.col("event_date")
    new_dates = materialize(
        keyed_ts.withColumnRenamed("balance_event_date", "event_date").select(
            "dim_date_id",
            "event_date",
            F.dayofmonth(ts).alias("day"),
            F.month(ts).alias("month"),
            month_name(ts).alias("month_name"),
            F.quarter(ts).alias("quarter"),
            F.year(ts).alias("year"),
            weekday_name(ts).alias("weekday_name"),
        ),
        "new_dates",
    )

    all_accounts = t["dim_accounts"].unionByName(new_accounts)
    all_dates = t["dim_dates"].unionByName(new_dates)
    first_id = _max(t["fact_transactions"], "transaction_id") + 1
    new_facts = fact_transactions(ledger, all_dates, all_accounts, first_id=first_id)

    new = {
        "dim_clients": new_clients, "dim_addresses": new_addresses, "dim_accounts": new_accounts, "dim_dates": new_dates, "fact_transactions": new_facts,
    }
    facts = t["fact_transactions"].unionByName(new_facts)
    daily = refreshed_balances(t["mv_daily_balances"], facts, all_dates, new_facts.select("dim_account_id").distinct())
    return {name: typed_select(rows, name) for name, rows in {**new, "mv_daily_balances": daily}.items()}


def refreshed_balances(daily: DataFrame, facts: DataFrame, dates: DataFrame, touched: DataFrame) -> DataFrame:
    """``daily`` with the series of the accounts in ``touched`` (dim_account_id) computed again.

    An account's series depends only on its own facts, so the rows of all other
    accounts are carried over.
    """
    kept = daily.join(touched, "dim_account_id", "left_anti")
    fresh = daily_balances(facts.join(touched, "dim_account_id", "left_semi"), dates)
    return kept.unionByName(typed_select(fresh, "mv_daily_balances"))


def load_deliveries(raw: DataFrame, database: str) -> int:
    """Load the deliveries in ``raw`` that ``database`` does not have yet; returns the new version.

    ``raw`` has delivered_at beside src_row and the business columns, tokens as
    nulls.  All rows of one delivered_at are one delivery.  The record of loaded
    deliveries is published together with the tables, so a delivery takes effect
    once, however often it is sent or a load is stopped and repeated.  A load
    that brings nothing new publishes the tables as they are.
    """
    current = read_version(raw.sparkSession, database)
    deliveries = raw.select("delivered_at").distinct()
    if "deliveries" in current:
        deliveries = _null_safe_anti(deliveries, current["deliveries"], ["delivered_at"])
    # Written first: what is recorded is what is loaded, even if more arrives meanwhile.
    deliveries = materialize(deliveries, "deliveries")
    if current and deliveries.isEmpty():
        return publish({"deliveries": deliveries}, database, added=["deliveries"])
    rows = raw.join(deliveries, raw["delivered_at"].eqNullSafe(deliveries["delivered_at"]), "left_semi").drop("delivered_at")
    if not current:
        tables = {name: typed_select(df, name) for name, df in build_warehouse(rows).tables().items()}
    else:
        tables = additions(current, rows)
    return publish({**tables, "deliveries": deliveries}, database, added=[*STAR_TABLES, "deliveries"])
