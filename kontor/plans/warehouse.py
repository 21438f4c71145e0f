"""The warehouse job: raw ledger to a checked star schema and daily balances.

The columns that every ledger row needs, its account, event time and amounts,
are written once to the checkpoint folder and feed accounts, dates and facts;
the wide client and address columns are reduced to their distinct rows where
they are read.  All checks run before the
first write; a strict build writes nothing unless every count is zero.
New contents are published as one version (see :mod:`kontor.plans.versions`):
a stopped run leaves all tables as they were, and a rerun ends in the same
tables (every key is a function of the data, never of earlier runs).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators.clean import join_client_ids, type_ledger, unparsed_counts
from kontor.operators.keys import client_keys
from kontor.operators.quality import (
    account_fanout_violations,
    foreign_key_violations,
    length_violations,
    primary_key_violations,
)
from kontor.operators.star import (
    ACCOUNT_ATTRIBUTES,
    ADDRESS_ATTRIBUTES,
    CLIENT_ATTRIBUTES,
    Star,
    dim_accounts,
    dim_addresses,
    dim_clients,
    dim_dates,
    fact_transactions,
)
from kontor.operators.timeseries import daily_balances
from kontor.plans.versions import publish
from kontor.schemas import ALL_TABLES, STAR_TABLES, TYPED_COLUMNS, WAREHOUSE, columns
from kontor.session import materialize


#: What accounts, dates and facts take from a ledger row.
FACT_COLUMNS = [*ACCOUNT_ATTRIBUTES[2:], "balance_event_date", "available_balance_delta", "available_balance"]


@dataclass
class Warehouse:
    """The six tables, and the account and event columns of the ledger rows they come from."""

    ledger: DataFrame
    star: Star
    daily: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        out = dict(self.star.tables())
        out["mv_daily_balances"] = self.daily
        return out


def build_warehouse(raw: DataFrame, fact_order: str = "chronological") -> Warehouse:
    """Star schema and daily balances from a raw ledger.

    ``raw`` has src_row and the 19 business columns with tokens as nulls.
    Nothing is written except the intermediate checkpoints.
    """
    return warehouse_of(type_ledger(raw), fact_order)


@dataclass
class Members:
    """The dimensions of a ledger, and its rows with what accounts, dates and facts take from them."""

    ledger: DataFrame
    clients: DataFrame
    addresses: DataFrame
    accounts: DataFrame
    dates: DataFrame


def members_of(typed: DataFrame) -> Members:
    """The four dimensions of a typed ledger without client ids.

    Client and address columns are wide and repeat on most rows, so only their
    distinct rows meet the client ids; a ledger row takes its few other columns
    into that join.
    """
    ids = materialize(client_keys(typed), "client_ids")
    rows = join_client_ids(typed.select("src_row", "account_id", "account_holder", *FACT_COLUMNS), ids)
    ledger = materialize(rows.drop("account_holder"), "ledger")
    clients = typed.select(*CLIENT_ATTRIBUTES[1:]).distinct()
    addresses = typed.groupBy("account_holder", *ADDRESS_ATTRIBUTES[1:]).agg(F.min("src_row").alias("src_row"))
    return Members(
        ledger,
        clients=materialize(dim_clients(join_client_ids(clients, ids)), "clients"),
        addresses=materialize(dim_addresses(join_client_ids(addresses, ids)), "addresses"),
        accounts=materialize(dim_accounts(ledger), "accounts"),
        dates=dim_dates(ledger),
    )


def warehouse_of(typed: DataFrame, fact_order: str = "chronological") -> Warehouse:
    """The six tables of a typed ledger without client ids."""
    m = members_of(typed)
    facts = fact_transactions(m.ledger, m.dates, m.accounts, fact_order)
    star = Star(m.clients, m.addresses, m.accounts, m.dates, facts)
    return Warehouse(m.ledger, star, daily_balances(facts, m.dates))


def _unparsed(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """:func:`unparsed_counts` of ``raw``, whose rows ``typed`` holds with some columns typed already.

    Those are not parsed again: text that does not parse is what their typed values lack.
    """
    done = [c for c in TYPED_COLUMNS if c in typed.columns]
    filled = [df.agg(*[F.count(c).alias(c) for c in done]).unpivot([], done, "column_name", "n") for df in (raw, typed.select(*done))]
    missing = filled[0].unionAll(filled[1].withColumn("n", -F.col("n"))).groupBy("column_name").agg(F.sum("n").alias("violation_count"))
    return missing.unionByName(unparsed_counts(raw, [c for c in TYPED_COLUMNS if c not in done]))


def violation_report(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """check_name, table_name, column_name, violation_count for every check, zeros included."""
    star, tables = wh.star, wh.star.tables()
    parts = [
        _unparsed(raw, wh.ledger).select(
            F.lit("unparsed").alias("check_name"),
            F.lit("ledger_events").alias("table_name"),
            "column_name",
            F.col("violation_count").cast("bigint"),
        ),
        primary_key_violations(tables).select(F.lit("primary_key").alias("check_name"), "*"),
        account_fanout_violations(star.dim_accounts).select(F.lit("account_fanout").alias("check_name"), "*"),
        foreign_key_violations(tables).select(F.lit("foreign_key").alias("check_name"), "*"),
        length_violations({t: tables[t] for t in STAR_TABLES}).select(F.lit("length").alias("check_name"), "*"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def typed_select(df: DataFrame, table: str) -> DataFrame:
    """The columns of ``table`` in schema order, cast to their warehouse types."""
    return df.select(*[F.col(c).cast(kind).alias(c) for c, kind, _ in WAREHOUSE[table]])


def _column_list(table: str, enforce_lengths: bool) -> str:
    return ", ".join(
        f"{name} {'varchar(%d)' % limit if (limit and enforce_lengths) else kind}" for name, kind, limit in WAREHOUSE[table]
    )


def create_star_tables(spark: SparkSession, database: str, enforce_lengths: bool = True) -> None:
    """Create the six empty warehouse tables in ``database``, parents first.

    With ``enforce_lengths`` text columns are VARCHAR(n), so Spark refuses a
    longer value on write.
    """
    for table in ALL_TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({_column_list(table, enforce_lengths)}) USING parquet")


def write_tables(tables: dict[str, DataFrame], database: str) -> None:
    """Replace the contents of the warehouse tables in ``database``, all at once.

    Columns are matched by name and cast to the warehouse types.
    """
    publish({t: typed_select(tables[t], t) for t in ALL_TABLES if t in tables}, database)


def table_counts(spark: SparkSession, database: str, tables: list[str] | None = None) -> DataFrame:
    """table_name, row_count, column_count of stored tables, read back."""
    tables = ALL_TABLES if tables is None else tables
    frames = []
    for t in tables:
        df = spark.table(f"{database}.{t}")
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def warehouse_build_lenient(raw: DataFrame, database: str) -> DataFrame:
    """Build and write all six tables; unparsable values are null and no check blocks.

    Returns table_name, row_count, column_count read back.
    """
    wh = build_warehouse(raw)
    write_tables(wh.tables(), database)
    return materialize(table_counts(raw.sparkSession, database), "counts")


def warehouse_build(raw: DataFrame, database: str) -> DataFrame:
    """Strict build: run every check first and write the six tables only if all pass.

    Returns the check report.  When any count is non-zero nothing is written
    and existing tables stay as they were.
    """
    wh = build_warehouse(raw)
    report = materialize(violation_report(raw, wh), "checks")
    failing = report.where(F.col("violation_count") > 0).limit(1).count()
    if failing == 0:
        write_tables(wh.tables(), database)
    return report


def read_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {t: spark.table(f"{database}.{t}") for t in ALL_TABLES}


def star_from_tables(tables: dict[str, DataFrame]) -> Star:
    return Star(*[tables[t].select(*columns(t)) for t in STAR_TABLES])


def warehouse_reports(spark: SparkSession, database: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """The KPI and balance reports over a stored warehouse, without rebuilding it.

    Reads the tables written by a warehouse load (``database``) and returns
    lazily planned reports keyed by name; each reads only the columns it
    needs from the stored Parquet tables.
    """
    from kontor.operators import kpis, timeseries

    t = star_from_tables(read_tables(spark, database))
    f, d, a = t.fact_transactions, t.dim_dates, t.dim_accounts
    return {
        "kpi_first_event_interval": kpis.kpi_first_event_interval(f, d, a),
        "kpi_fund_movement": kpis.kpi_fund_movement(f),
        "kpi_longest_inactivity": kpis.kpi_longest_inactivity(f, d),
        "kpi_latest_inactivity": kpis.kpi_latest_inactivity(f, d, a, as_of),
        "fund_movement_by_currency": kpis.fund_movement_by_currency(f, a),
        "fund_movement_by_month": kpis.fund_movement_by_month(f, d),
        "daily_net_change": timeseries.daily_net_change(f, d),
        "account_activity_span": timeseries.active_span(f, d),
        "daily_balances": spark.table(f"{database}.mv_daily_balances"),
    }
