"""Named jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the raw
inputs as ``ledger_events.parquet``, ``ledger_lines.parquet`` and
``opening_balances.parquet``, and returns a DataFrame.  Jobs that write
tables put them in a fresh database below the session's checkpoint folder
and return what they read back.  Fixed parameters (reference moment, cutoff
day, spot-check subjects) are keyword arguments with the values the jobs
are run with.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kontor.operators import history, kpis, people, profile, quality, repair, timeseries
from kontor.operators.clean import clean_ledger as _clean
from kontor.operators.clean import type_ledger, unparsed_values, with_client_ids
from kontor.operators.keys import client_keys as _client_keys
from kontor.operators.star import Star
from kontor.operators import star as star_ops
from kontor.plans import conformed, incremental, sinks
from kontor.plans import warehouse as wh
from kontor.plans.versions import publish, read_version
from kontor.schemas import ALL_TABLES, AMOUNT_COLUMNS, RAW_COLUMNS, TIMESTAMP_COLUMNS, columns
from kontor.session import scratch_path
from kontor.sources import raw_ledger, read_ledger_events, read_table

AS_OF = "2026-01-01 00:00:00"
CUTOFF_DAY = "2025-06-30"
INCREMENTAL_CUTOFF = "2025-07-01 00:00:00"
EVENT_COLUMNS = ["balance_event_date", "available_balance_delta", "available_balance"]


# ----------------------------------------------------------------- inputs

def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ledger_events with tokens as nulls (src_row, delivered_at, 19 text columns)."""
    return raw_ledger(read_ledger_events(spark, tables_dir))


def cleaned(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The cleaned ledger, or some of its columns, written once to the checkpoint folder.

    Spark cannot leave out columns behind a write, so a report names what it reads.
    """
    ledger = _clean(raw_events(spark, tables_dir).drop("delivered_at"))
    return wh.materialize(ledger.select("src_row", *columns) if columns else ledger, "ledger")


def star_schema(spark: SparkSession, tables_dir: str, fact_order: str = "chronological") -> Star:
    """The five tables; the fact table is backed by the file its numbering wrote."""
    return wh.build_warehouse(raw_events(spark, tables_dir).drop("delivered_at"), fact_order).star


def ledger_events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Facts with their event time, and the accounts, for reports that need no fact numbers."""
    ledger = cleaned(spark, tables_dir, *star_ops.ACCOUNT_ATTRIBUTES, *EVENT_COLUMNS)
    accounts = star_ops.dim_accounts(ledger)
    return star_ops.event_facts(ledger, accounts), accounts


def _facts(spark: SparkSession, tables_dir: str, order: str = "chronological") -> DataFrame:
    """The numbered facts alone, without the client and address dimensions."""
    ledger = cleaned(spark, tables_dir, *star_ops.ACCOUNT_ATTRIBUTES, *EVENT_COLUMNS)
    return star_ops.fact_transactions(ledger, star_ops.dim_dates(ledger), star_ops.dim_accounts(ledger), order)


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without client ids, for reports that read it once: nothing is written."""
    return type_ledger(raw_events(spark, tables_dir).drop("delivered_at"))


def fresh_database(spark: SparkSession, name: str) -> str:
    """A new, empty database located below the checkpoint folder."""
    db = f"kontor_{name}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_path(spark, db)}'")
    return db


# ----------------------------------------------------------- cleaning

def clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned(spark, tables_dir)


def client_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_events(spark, tables_dir)
    return _client_keys(raw.select("src_row", F.col("client_name").alias("account_holder")))


def parse_mixed_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw timestamp text reads under the mixed-format rule."""
    from kontor.functions import parse_mixed_timestamp

    raw = raw_events(spark, tables_dir)
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in TIMESTAMP_COLUMNS])).alias("raw_text"))
    distinct = texts.where(F.col("raw_text").isNotNull()).distinct()
    return distinct.select("raw_text", parse_mixed_timestamp(F.col("raw_text")).alias("parsed"))


def parse_locale_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw amount text reads under the locale rule."""
    from kontor.functions import parse_locale_amount

    raw = raw_events(spark, tables_dir)
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in AMOUNT_COLUMNS])).alias("raw_text"))
    distinct = texts.where(F.col("raw_text").isNotNull()).distinct()
    return distinct.select("raw_text", parse_locale_amount(F.col("raw_text")).alias("amount"))


def parse_timestamps_any_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw timestamp text read by the strict rule and by the broad one."""
    from kontor.functions import parse_mixed_timestamp
    from kontor.functions.broad_timestamps import parse_any_timestamp, timestamp_form

    raw = raw_events(spark, tables_dir)
    texts = raw.select(F.explode(F.array(*[F.col(c) for c in TIMESTAMP_COLUMNS])).alias("raw_text"))
    distinct = texts.where(F.col("raw_text").isNotNull()).distinct()
    t = F.col("raw_text")
    return distinct.select(
        "raw_text",
        timestamp_form(t).alias("form"),
        parse_mixed_timestamp(t).alias("strict_parsed"),
        parse_any_timestamp(t).alias("parsed"),
    )


def validate_raw_ledger(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine every raw value that does not clean; returns the quarantine table."""
    path = quarantine or scratch_path(spark, "quarantine")
    unparsed_values(raw_events(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_rows(read_ledger_events(spark, tables_dir), RAW_COLUMNS)


def ledger_head(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` cleaned rows in source order (a preview, not a sample).

    Names are numbered by first appearance, so the first rows alone settle their own client ids.
    """
    return _clean(raw_events(spark, tables_dir).drop("delivered_at").orderBy("src_row").limit(n)).orderBy("src_row")


def head_then_sort(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` source rows, only then ordered by event time; not a top-k."""
    head = type_ledger(raw_events(spark, tables_dir).drop("delivered_at").orderBy("src_row").limit(n))
    # At most n rows: a window without partitioning is fine here.
    w = Window.orderBy(F.col("balance_event_date").asc_nulls_last(), F.col("src_row"))
    return head.select(
        F.row_number().over(w).alias("position"),
        "src_row",
        "account_id",
        "account_holder",
        "balance_event_date",
        "available_balance_delta",
    )


def client_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the holder of the first source row, matched by exact name."""
    ledger = type_ledger(raw_events(spark, tables_dir).drop("delivered_at"))
    # One row, so broadcasting it is safe.
    first = ledger.orderBy("src_row").limit(1).select(F.col("account_holder").alias("_h"))
    return ledger.join(F.broadcast(first), ledger["account_holder"] == first["_h"], "inner").select(
        "src_row", "registration_date", "balance_event_date", "available_balance", "available_balance_delta"
    )


# ---------------------------------------------------------- profiling

def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_shape(
        {t: read_table(spark, tables_dir, t) for t in ("ledger_events", "ledger_lines", "opening_balances")}
    )


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(raw_events(spark, tables_dir))


def profile_clean_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(cleaned(spark, tables_dir))


def profile_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_distinct_counts(raw_events(spark, tables_dir))


def profile_distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_distinct_counts_approx(raw_events(spark, tables_dir))


def profile_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_values(raw_events(spark, tables_dir), RAW_COLUMNS)


def group_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.group_counts(
        raw_events(spark, tables_dir), ["substring", "client_name", "birth_date", "registration_date"]
    )


# --------------------------------------------------------------- star

def dim_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_ops.dim_clients(cleaned(spark, tables_dir, *star_ops.CLIENT_ATTRIBUTES))


def dim_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_ops.dim_accounts(cleaned(spark, tables_dir, *star_ops.ACCOUNT_ATTRIBUTES))


def dim_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star_ops.dim_addresses(cleaned(spark, tables_dir, *star_ops.ADDRESS_ATTRIBUTES))


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event times alone need no cleaned ledger."""
    return star_ops.dim_dates(_typed(spark, tables_dir))


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir)


def fact_reverse_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir, "reverse_source")


def client_facts(spark: SparkSession, tables_dir: str, client_id: int = 1) -> DataFrame:
    return _facts(spark, tables_dir).where(F.col("client_id") == client_id)


# ------------------------------------------------------------- checks

def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_primary_key(star_schema(spark, tables_dir).tables())


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No link needs the facts' numbers, so they are not sorted for it; their keys are looked up once for all links."""
    m = wh.members_of(_typed(spark, tables_dir))
    facts = star_ops.keyed_facts(m.ledger, m.dates, m.accounts).select("dim_date_id", "dim_account_id", "client_id")
    return quality.check_foreign_key({
        "dim_clients": m.clients, "dim_addresses": m.addresses, "dim_accounts": m.accounts, "dim_dates": m.dates,
        "fact_transactions": wh.materialize(facts, "fact_keys"),
    })


def check_column_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = cleaned(spark, tables_dir)
    return quality.check_column_limits({
        "dim_clients": star_ops.dim_clients(ledger),
        "dim_accounts": star_ops.dim_accounts(ledger),
        "dim_addresses": star_ops.dim_addresses(ledger),
        "dim_dates": star_ops.dim_dates(ledger),
    })


def check_client_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_client_identity(dim_clients(spark, tables_dir))


def check_account_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = cleaned(spark, tables_dir, *star_ops.ACCOUNT_ATTRIBUTES)
    return quality.check_account_fanout(star_ops.dim_accounts(ledger), ledger)


def check_opening_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_opening_balances(
        read_table(spark, tables_dir, "opening_balances"), dim_accounts(spark, tables_dir)
    )


# --------------------------------------------------------------- KPIs

def kpi_first_event_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return kpis.kpi_first_event_interval(facts, None, accounts)


def first_event_before_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return kpis.first_event_before_registration(facts, None, accounts)


def kpi_fund_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_fund_movement(ledger_events(spark, tables_dir)[0])


def fund_movement_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return kpis.fund_movement_by_currency(facts, accounts)


def fund_movement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return kpis.fund_movement_by_month(facts)


def kpi_longest_inactivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return kpis.kpi_longest_inactivity(facts)


def kpi_latest_inactivity(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return kpis.kpi_latest_inactivity(facts, None, accounts, as_of)


def account_engagement(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return kpis.account_engagement(facts, None, accounts, as_of)


# ------------------------------------------------- clients over time

def resolve_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ledger rows belong to one person, though clients are known by name only."""
    return people.resolve_clients(cleaned(spark, tables_dir, "client_id", "account_holder", *people.IDENTIFYING))


def client_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each client lived at which address."""
    ledger = cleaned(spark, tables_dir, *star_ops.ADDRESS_ATTRIBUTES, "balance_event_date")
    return history.client_address_history(ledger, star_ops.dim_addresses(ledger))


def month_end_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end balances that events delivered after the month's end have changed."""
    return history.month_end_restatements(type_ledger(raw_events(spark, tables_dir), keep=["delivered_at"]))


def overdraft_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each account was overdrawn, for how long and how deeply."""
    ledger = wh.materialize(_typed(spark, tables_dir).select("account_id", "balance_event_date", "available_balance_delta"), "events")
    return history.overdraft_periods(ledger, read_table(spark, tables_dir, "opening_balances"))


def registration_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the accounts registered in a month, how many are active in each later month."""
    return history.registration_cohorts(wh.materialize(_typed(spark, tables_dir).select("account_id", "registration_date", "balance_event_date"), "events"))


# -------------------------------------------------------- time series

def daily_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return timeseries.daily_balances(facts)


def daily_balances_with_opening(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    opening = timeseries.opening_by_dim_account(accounts, read_table(spark, tables_dir, "opening_balances"))
    return timeseries.daily_balances(facts, None, opening)


def daily_balances_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balances per currency code and day, summed over all accounts, idle days included."""
    return timeseries.ledger_balances(_typed(spark, tables_dir), "acc_currency_code").select(
        "acc_currency_code", "balance_date", "closing_balance"
    )


def client_balances_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily balance series per client over all its accounts, idle days included."""
    return timeseries.ledger_balances(_clean(raw_events(spark, tables_dir).drop("delivered_at")), "client_id")


def daily_net_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return timeseries.daily_net_change(facts)


def account_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return timeseries.active_span(facts)


def account_day_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return timeseries.day_spine(facts)


def event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return timeseries.event_gaps(facts)


def balance_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported balances against each account's own running changes."""
    facts, accounts = ledger_events(spark, tables_dir)
    return timeseries.balance_drift(facts)


def balances_as_of(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF_DAY) -> DataFrame:
    facts, accounts = ledger_events(spark, tables_dir)
    return timeseries.balances_as_of(facts, None, cutoff)


# ------------------------------------------------------- loads, sinks

def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_events(spark, tables_dir).drop("delivered_at")
    return wh.warehouse_build(raw, fresh_database(spark, "strict"))


def warehouse_build_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_events(spark, tables_dir).drop("delivered_at")
    return wh.warehouse_build_lenient(raw, fresh_database(spark, "lenient"))


def materialize_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily balances as table mv_daily_balances (refreshed twice) and read it back."""
    db = fresh_database(spark, "view")
    series = timeseries.daily_balances(ledger_events(spark, tables_dir)[0])
    sinks.materialize_view(series, db, "mv_daily_balances")
    sinks.materialize_view(series, db, "mv_daily_balances")
    return spark.table(f"{db}.mv_daily_balances")


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the built star tables into empty typed tables; over-long tables are refused."""
    db = fresh_database(spark, "append")
    wh.create_star_tables(spark, db, enforce_lengths=True)
    s = star_schema(spark, tables_dir)
    return sinks.table_append(s.tables(), db)


def incremental_load(spark: SparkSession, tables_dir: str, cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Warehouse of the deliveries before ``cutoff``, then the later ones added in place."""
    raw = raw_events(spark, tables_dir)
    c = F.lit(cutoff).cast("timestamp_ntz")
    db = fresh_database(spark, "incremental")
    first = raw.where(F.col("delivered_at") < c).drop("delivered_at")
    later = raw.where(F.col("delivered_at") >= c).drop("delivered_at")
    wh.warehouse_build_lenient(first, db)
    incremental.load_delivery(spark, later, db)
    return spark.table(f"{db}.fact_transactions")


def load_deliveries_once(spark: SparkSession, tables_dir: str, cutoff: str = INCREMENTAL_CUTOFF) -> DataFrame:
    """Load the deliveries before ``cutoff``, then all, then all again; rows per version and table.

    The third load finds every delivery in the record and adds nothing.
    """
    raw = raw_events(spark, tables_dir)
    db = fresh_database(spark, "deliveries")
    early = raw.where(F.col("delivered_at") < F.lit(cutoff).cast("timestamp_ntz"))
    counts = []
    for sent in (early, raw, raw):
        version = incremental.load_deliveries(sent, db)
        for name, df in read_version(spark, db, version).items():
            if name in ALL_TABLES:
                counts.append(df.agg(F.lit(version).alias("version"), F.lit(name).alias("table_name"), F.count("*").alias("row_count")))
    return reduce(DataFrame.unionAll, counts)


def conformed_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a ledger that breaks keys and lengths; its facts with attributes of their account and client."""
    db = fresh_database(spark, "conformed")
    t = read_version(spark, db, conformed.conformed_warehouse(read_ledger_events(spark, tables_dir), db))
    accounts = t["dim_accounts"].select("dim_account_id", "registration_date", "acc_currency_code")
    named = t["fact_transactions"].join(accounts, "dim_account_id").join(t["dim_clients"].select("client_id", "email"), "client_id")
    return named.select(*columns("fact_transactions"), "registration_date", "acc_currency_code", "email")


def repair_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct misread event times and amounts, and store the ledger and its warehouse; returns the changed rows."""
    db = fresh_database(spark, "repaired")
    repaired = wh.materialize(repair.repaired_ledger(raw_events(spark, tables_dir)), "repaired")
    publish({**wh.warehouse_of(repaired).tables(), "ledger": with_client_ids(repaired)}, db)
    return repaired.where("changed").select("src_row", *repair.REPAIRED)
