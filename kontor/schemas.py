"""Column lists and table schemas of the raw ledger and the warehouse."""

from __future__ import annotations

# The 19 business columns of a raw ledger export, in export order.
RAW_COLUMNS = [
    "substring",
    "client_name",
    "birth_date",
    "email",
    "phone_number",
    "is_active",
    "preferred_contact_method",
    "customer_segment",
    "marketing_opt_in",
    "address",
    "city",
    "state_province",
    "zip_code",
    "country",
    "registration_date",
    "acc_currency_code",
    "balance_event_date",
    "available_balance_delta",
    "available_balance",
]

# Text values that stand for a missing value in an export.  Matched exactly:
# nothing is trimmed or case-folded.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>"]

TIMESTAMP_COLUMNS = ["birth_date", "registration_date", "balance_event_date"]
AMOUNT_COLUMNS = ["available_balance_delta", "available_balance"]
BOOLEAN_COLUMNS = ["is_active", "marketing_opt_in"]
# Raw columns whose text must parse into a typed value.
TYPED_COLUMNS = TIMESTAMP_COLUMNS + AMOUNT_COLUMNS + BOOLEAN_COLUMNS

RENAMES = {"substring": "account_id", "client_name": "account_holder"}

AMOUNT_TYPE = "decimal(18,2)"

# Cleaned ledger, in column order.
LEDGER_COLUMNS = [
    ("src_row", "bigint"),
    ("account_id", "string"),
    ("account_holder", "string"),
    ("birth_date", "timestamp_ntz"),
    ("email", "string"),
    ("phone_number", "string"),
    ("is_active", "boolean"),
    ("preferred_contact_method", "string"),
    ("customer_segment", "string"),
    ("marketing_opt_in", "boolean"),
    ("address", "string"),
    ("city", "string"),
    ("state_province", "string"),
    ("zip_code", "string"),
    ("country", "string"),
    ("registration_date", "timestamp_ntz"),
    ("acc_currency_code", "string"),
    ("balance_event_date", "timestamp_ntz"),
    ("available_balance_delta", AMOUNT_TYPE),
    ("available_balance", AMOUNT_TYPE),
    ("client_id", "bigint"),
]

# Warehouse tables: (column, Spark SQL type, character limit or None).
# The first column of each table is its primary key.
WAREHOUSE = {
    "dim_clients": [
        ("client_id", "bigint", None),
        ("name", "string", 255),
        ("birth_date", "timestamp_ntz", None),
        ("email", "string", 255),
        ("phone_number", "string", 50),
        ("is_active", "boolean", None),
        ("preferred_contact_method", "string", 50),
        ("customer_segment", "string", 50),
        ("marketing_opt_in", "boolean", None),
    ],
    "dim_addresses": [
        ("dim_address_id", "bigint", None),
        ("client_id", "bigint", None),
        ("address", "string", 100),
        ("city", "string", 100),
        ("state_province", "string", 20),
        ("zip_code", "string", 20),
        ("country", "string", 100),
    ],
    "dim_accounts": [
        ("dim_account_id", "bigint", None),
        ("account_id", "string", 50),
        ("client_id", "bigint", None),
        ("registration_date", "timestamp_ntz", None),
        ("acc_currency_code", "string", 10),
    ],
    "dim_dates": [
        ("dim_date_id", "bigint", None),
        ("event_date", "timestamp_ntz", None),
        ("day", "int", None),
        ("month", "int", None),
        ("month_name", "string", 20),
        ("quarter", "int", None),
        ("year", "int", None),
        ("weekday_name", "string", 20),
    ],
    "fact_transactions": [
        ("transaction_id", "bigint", None),
        ("dim_date_id", "bigint", None),
        ("dim_account_id", "bigint", None),
        ("client_id", "bigint", None),
        ("available_balance_delta", AMOUNT_TYPE, None),
        ("available_balance", AMOUNT_TYPE, None),
    ],
    "mv_daily_balances": [
        ("dim_account_id", "bigint", None),
        ("balance_date", "date", None),
        ("starting_balance", "decimal(38,2)", None),
        ("balance_delta", "decimal(38,2)", None),
        ("closing_balance", "decimal(38,2)", None),
    ],
}

# Parents first, so a loader can follow foreign keys.
STAR_TABLES = ["dim_clients", "dim_addresses", "dim_accounts", "dim_dates", "fact_transactions"]
ALL_TABLES = STAR_TABLES + ["mv_daily_balances"]

PRIMARY_KEYS = {t: WAREHOUSE[t][0][0] for t in STAR_TABLES}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("dim_addresses", "client_id", "dim_clients", "client_id"),
    ("dim_accounts", "client_id", "dim_clients", "client_id"),
    ("fact_transactions", "client_id", "dim_clients", "client_id"),
    ("fact_transactions", "dim_date_id", "dim_dates", "dim_date_id"),
    ("fact_transactions", "dim_account_id", "dim_accounts", "dim_account_id"),
]


def columns(table: str) -> list[str]:
    return [c for c, _, _ in WAREHOUSE[table]]


def length_limits(table: str) -> list[tuple[str, int]]:
    return [(c, n) for c, _, n in WAREHOUSE[table] if n is not None]


def ddl_columns(table: str) -> str:
    """Column list for CREATE TABLE, with VARCHAR(n) where a limit applies."""
    parts = []
    for name, kind, limit in WAREHOUSE[table]:
        parts.append(f"{name} {'varchar(%d)' % limit if limit else kind}")
    return ", ".join(parts)
