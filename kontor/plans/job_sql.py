"""The jobs restated as SQL for DuckDB over the same input tables.

These statements are an independent second implementation: they spell out
each rule with a different engine (day series by ``generate_series``,
numbering by ``row_number``), and the tests compare every job with them.
The input tables are registered as views under their own names
(ledger_events, ledger_lines, opening_balances).
"""

from __future__ import annotations

from kontor.schemas import NULL_TOKENS, RAW_COLUMNS, TYPED_COLUMNS


_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

TIMESTAMP_SHAPE = (
    r"^(\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"
    r"|(\d{4}/\d{2}/\d{2}|\d{2}/\d{2}/\d{4})( \d{2}:\d{2}(:\d{2}(\.\d+)?)?)?)$"
)
DECIMAL_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def token_null(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def timestamp_sql(s: str) -> str:
    """Mixed-format timestamp text to TIMESTAMP, NULL when it does not fit."""
    time = (
        f"CASE WHEN length({s}) >= 16 THEN substr({s}, 12, 2) ELSE '00' END || ':' || "
        f"CASE WHEN length({s}) >= 16 THEN substr({s}, 15, 2) ELSE '00' END || ':' || "
        f"CASE WHEN length({s}) >= 19 THEN substr({s}, 18, 2) ELSE '00' END || '.' || "
        f"CASE WHEN length({s}) > 20 THEN rpad(substr({s}, 21, 6), 6, '0') ELSE '000000' END"
    )
    fmt = "'%Y-%m-%d %H:%M:%S.%f'"
    iso = f"try_strptime(substr({s}, 1, 4) || '-' || substr({s}, 6, 2) || '-' || substr({s}, 9, 2) || ' ' || {time}, {fmt})"
    md = f"try_strptime(substr({s}, 7, 4) || '-' || substr({s}, 1, 2) || '-' || substr({s}, 4, 2) || ' ' || {time}, {fmt})"
    dm = f"try_strptime(substr({s}, 7, 4) || '-' || substr({s}, 4, 2) || '-' || substr({s}, 1, 2) || ' ' || {time}, {fmt})"
    return (
        f"CASE WHEN regexp_matches({s}, '{TIMESTAMP_SHAPE}') THEN "
        f"CASE WHEN substr({s}, 5, 1) IN ('-', '/') THEN {iso} ELSE coalesce({md}, {dm}) END END"
    )


def amount_sql(s: str) -> str:
    t = f"translate({s}, ',.', '.')"
    return f"CASE WHEN regexp_matches({t}, '{DECIMAL_SHAPE}') THEN try_cast({t} AS DECIMAL(18,2)) END"


def boolean_sql(s: str) -> str:
    return f"CASE lower({s}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_sql(col: str) -> str:
    if col in ("birth_date", "registration_date", "balance_event_date"):
        return timestamp_sql(col)
    if col in ("available_balance_delta", "available_balance"):
        return amount_sql(col)
    if col in ("is_active", "marketing_opt_in"):
        return boolean_sql(col)
    return col


_RAW = "raw AS (SELECT src_row, delivered_at, " + ", ".join(f"{token_null(c)} AS {c}" for c in RAW_COLUMNS) + " FROM ledger_events)"

_TYPED = (
    "typed AS (SELECT src_row, delivered_at, substring AS account_id, client_name AS account_holder, "
    + ", ".join(f"{parse_sql(c)} AS {c}" for c in RAW_COLUMNS[2:])
    + " FROM raw)"
)

_KEYS = (
    "client_keys AS (SELECT account_holder, row_number() OVER (ORDER BY min(src_row)) AS client_id, "
    "min(src_row) AS first_src_row, count(*) AS row_count FROM typed GROUP BY account_holder)"
)

LEDGER_COLUMNS_SQL = (
    "t.src_row, t.account_id, t.account_holder, t.birth_date, t.email, t.phone_number, t.is_active, "
    "t.preferred_contact_method, t.customer_segment, t.marketing_opt_in, t.address, t.city, "
    "t.state_province, t.zip_code, t.country, t.registration_date, t.acc_currency_code, "
    "t.balance_event_date, t.available_balance_delta, t.available_balance, k.client_id"
)

_LEDGER = (
    f"ledger AS (SELECT {LEDGER_COLUMNS_SQL} FROM typed t LEFT JOIN client_keys k "
    "ON t.account_holder IS NOT DISTINCT FROM k.account_holder)"
)

_DIMS = """
dim_clients AS (
  SELECT DISTINCT client_id, account_holder AS name, birth_date, email, phone_number, is_active,
         preferred_contact_method, customer_segment, marketing_opt_in
  FROM ledger),
dim_accounts AS (
  SELECT row_number() OVER (ORDER BY min(src_row)) AS dim_account_id,
         account_id, client_id, registration_date, acc_currency_code
  FROM ledger GROUP BY account_id, client_id, registration_date, acc_currency_code),
dim_addresses AS (
  SELECT row_number() OVER (ORDER BY min(src_row)) AS dim_address_id,
         client_id, address, city, state_province, zip_code, country
  FROM ledger GROUP BY client_id, address, city, state_province, zip_code, country),
dim_dates AS (
  SELECT row_number() OVER (ORDER BY event_date NULLS LAST) AS dim_date_id, event_date,
         CAST(day(event_date) AS INTEGER) AS day, CAST(month(event_date) AS INTEGER) AS month,
         monthname(event_date) AS month_name, CAST(quarter(event_date) AS INTEGER) AS quarter,
         CAST(year(event_date) AS INTEGER) AS year, dayname(event_date) AS weekday_name
  FROM (SELECT DISTINCT balance_event_date AS event_date FROM ledger)),
fact_rows AS (
  SELECT l.src_row, l.balance_event_date, d.dim_date_id, a.dim_account_id, l.client_id,
         l.available_balance_delta, l.available_balance
  FROM ledger l
  JOIN dim_accounts a ON l.account_id IS NOT DISTINCT FROM a.account_id
  LEFT JOIN dim_dates d ON l.balance_event_date IS NOT DISTINCT FROM d.event_date),
fact_transactions AS (
  SELECT row_number() OVER (ORDER BY balance_event_date NULLS LAST, src_row, dim_account_id) AS transaction_id,
         dim_date_id, dim_account_id, client_id, available_balance_delta, available_balance
  FROM fact_rows),
fact_reverse AS (
  SELECT row_number() OVER (ORDER BY src_row DESC, dim_account_id) AS transaction_id,
         dim_date_id, dim_account_id, client_id, available_balance_delta, available_balance
  FROM fact_rows),
dated AS (
  SELECT f.transaction_id, f.dim_account_id, d.event_date, f.available_balance_delta
  FROM fact_transactions f JOIN dim_dates d ON f.dim_date_id = d.dim_date_id
  WHERE d.event_date IS NOT NULL)
"""

PREFIX = "WITH " + ",\n".join([_RAW, _TYPED, _KEYS, _LEDGER]) + ",\n" + _DIMS


def _q(body: str) -> str:
    return PREFIX + "\n" + body


def _flows(expr: str) -> str:
    return (
        f"CAST(sum(CASE WHEN {expr} > 0 THEN {expr} ELSE 0 END) AS DECIMAL(28,2)) AS positive_flows, "
        f"CAST(sum(CASE WHEN {expr} < 0 THEN {expr} ELSE 0 END) AS DECIMAL(28,2)) AS negative_flows"
    )


def _limit_rows() -> str:
    from kontor.schemas import WAREHOUSE

    parts = []
    for table in ("dim_clients", "dim_addresses", "dim_accounts", "dim_dates"):
        key = WAREHOUSE[table][0][0]
        for col, _, n in WAREHOUSE[table]:
            if n:
                parts.append(
                    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({key} AS BIGINT) AS row_key, "
                    f"CAST(length(rtrim({col})) AS INTEGER) AS value_length FROM {table} "
                    f"WHERE length(rtrim({col})) > {n}"
                )
    return "\nUNION ALL\n".join(parts)


def _pk_rows() -> str:
    keys = {
        "dim_clients": "client_id",
        "dim_addresses": "dim_address_id",
        "dim_accounts": "dim_account_id",
        "dim_dates": "dim_date_id",
        "fact_transactions": "transaction_id",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value, count(*) AS row_count FROM {t} "
        f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
        for t, k in keys.items()
    )


def _fk_rows() -> str:
    links = [
        ("dim_addresses", "client_id", "dim_clients", "client_id"),
        ("dim_accounts", "client_id", "dim_clients", "client_id"),
        ("fact_transactions", "client_id", "dim_clients", "client_id"),
        ("fact_transactions", "dim_date_id", "dim_dates", "dim_date_id"),
        ("fact_transactions", "dim_account_id", "dim_accounts", "dim_account_id"),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({col} AS BIGINT) AS key_value, count(*) AS row_count "
        f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {col}"
        for c, col, p, pc in links
    )


def _check_report() -> str:
    from kontor.schemas import WAREHOUSE

    parts = [
        f"SELECT 'unparsed' AS check_name, 'ledger_events' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({parse_sql(c)}) IS NULL) AS violation_count FROM raw"
        for c in TYPED_COLUMNS
    ]
    keys = [("dim_clients", "client_id"), ("dim_addresses", "dim_address_id"), ("dim_accounts", "dim_account_id"),
            ("dim_dates", "dim_date_id"), ("fact_transactions", "transaction_id")]
    for t, k in keys:
        parts.append(
            f"SELECT 'primary_key', '{t}', '{k}', coalesce(sum(n), 0) FROM "
            f"(SELECT count(*) AS n FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1)"
        )
    parts.append(
        "SELECT 'account_fanout', 'dim_accounts', 'account_id', coalesce(sum(n), 0) FROM "
        "(SELECT count(*) AS n FROM dim_accounts GROUP BY account_id HAVING count(*) > 1)"
    )
    for c, col, p, pc in [
        ("dim_addresses", "client_id", "dim_clients", "client_id"),
        ("dim_accounts", "client_id", "dim_clients", "client_id"),
        ("fact_transactions", "client_id", "dim_clients", "client_id"),
        ("fact_transactions", "dim_date_id", "dim_dates", "dim_date_id"),
        ("fact_transactions", "dim_account_id", "dim_accounts", "dim_account_id"),
    ]:
        parts.append(
            f"SELECT 'foreign_key', '{c}', '{col}', count(*) FROM {c} WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"
        )
    for t in ("dim_clients", "dim_addresses", "dim_accounts", "dim_dates"):
        for col, _, n in WAREHOUSE[t]:
            if n:
                parts.append(f"SELECT 'length', '{t}', '{col}', count(*) FROM {t} WHERE length(rtrim({col})) > {n}")
    return (
        "SELECT check_name, table_name, column_name, CAST(violation_count AS BIGINT) AS violation_count FROM ("
        + "\nUNION ALL\n".join(parts)
        + ")"
    )


_SIX = [
    ("dim_clients", "dim_clients", 9),
    ("dim_addresses", "dim_addresses", 7),
    ("dim_accounts", "dim_accounts", 5),
    ("dim_dates", "dim_dates", 8),
    ("fact_transactions", "fact_transactions", 6),
    ("mv_daily_balances", "daily_balances", 5),
]


def _append_status() -> str:
    over = "(SELECT DISTINCT table_name FROM (" + _limit_rows() + "))"
    rows = []
    for t, cte, _ in _SIX[:5]:
        rows.append(
            f"SELECT '{t}' AS table_name, CASE WHEN '{t}' IN (SELECT table_name FROM {over}) THEN 'rejected' ELSE 'appended' END AS status, "
            f"CASE WHEN '{t}' IN (SELECT table_name FROM {over}) THEN 0 ELSE (SELECT count(*) FROM {cte}) END AS row_count"
        )
    return "\nUNION ALL\n".join(rows)


def _profile_columns(cte: str, cols: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count({c}) AS non_null_count FROM {cte}"
        for i, (c, t) in enumerate(cols)
    )


def _distinct_values() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {c} AS value, min(src_row) AS first_src_row FROM raw GROUP BY {c}"
        for c in RAW_COLUMNS
    )


def _distinct_counts() -> str:
    cols = ["src_row", "delivered_at"] + RAW_COLUMNS
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM raw" for c in cols
    )


def _unparsed() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT src_row, '{c}' AS column_name, {c} AS raw_value FROM raw WHERE {c} IS NOT NULL AND ({parse_sql(c)}) IS NULL"
        for c in TYPED_COLUMNS
    )


def _ledger_cols() -> str:
    return ", ".join(c for c in LEDGER_COLUMNS_SQL.replace("t.", "").replace("k.", "").split(", "))


def _drift_sql() -> str:
    return PREFIX + """, steps AS (
  SELECT f.dim_account_id, f.transaction_id, d.event_date,
         CAST(f.available_balance - sum(coalesce(f.available_balance_delta, 0)) OVER (
             PARTITION BY f.dim_account_id ORDER BY d.event_date, f.transaction_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS implied,
         row_number() OVER (PARTITION BY f.dim_account_id ORDER BY d.event_date, f.transaction_id) AS k
  FROM fact_transactions f JOIN dim_dates d ON f.dim_date_id = d.dim_date_id
  WHERE d.event_date IS NOT NULL),
firsts AS (
  SELECT dim_account_id, count(*) AS dated_facts,
         (SELECT s2.implied FROM steps s2 WHERE s2.dim_account_id = s.dim_account_id AND s2.implied IS NOT NULL
          ORDER BY s2.k LIMIT 1) AS implied_opening
  FROM steps s GROUP BY dim_account_id)
SELECT f.dim_account_id, f.dated_facts, f.implied_opening,
       count(*) FILTER (WHERE abs(s.implied - f.implied_opening) > 0) AS drift_facts,
       CAST(CASE WHEN f.implied_opening IS NULL THEN NULL
                 ELSE coalesce(max(abs(s.implied - f.implied_opening)), 0) END AS DECIMAL(38,2)) AS max_abs_drift
FROM firsts f JOIN steps s ON f.dim_account_id = s.dim_account_id
GROUP BY f.dim_account_id, f.dated_facts, f.implied_opening"""


_CTE_NAMES = [
    "raw", "typed", "client_keys", "ledger", "dim_clients", "dim_accounts", "dim_addresses", "dim_dates",
    "fact_rows", "fact_transactions", "fact_reverse", "dated", "daily", "spine", "filled", "running",
    "daily_balances", "first_events", "gaps", "longest", "idle", "ranked",
]


def _incremental_sql(cutoff: str = "2025-07-01 00:00:00") -> str:
    """Star schema of the rows delivered before ``cutoff``, then the later rows added."""
    import re

    old = PREFIX.replace("FROM ledger_events)", f"FROM ledger_events WHERE delivered_at < TIMESTAMP '{cutoff}')")
    old = re.sub(r"\b(" + "|".join(_CTE_NAMES) + r")\b(?= AS \(|\s|\)|,|\.|$)", r"o_\1", old)
    old = old.replace("WITH o_raw AS", "WITH o_raw AS", 1)
    acc_match = " AND ".join(f"a.{c} IS NOT DISTINCT FROM l.{c}" for c in ("account_id", "client_id", "registration_date", "acc_currency_code"))
    return old + f""",
n_raw AS (SELECT src_row, delivered_at, {", ".join(f"{token_null(c)} AS {c}" for c in RAW_COLUMNS)}
          FROM ledger_events WHERE delivered_at >= TIMESTAMP '{cutoff}'),
n_typed AS (SELECT src_row, substring AS account_id, client_name AS account_holder,
            {", ".join(f"{parse_sql(c)} AS {c}" for c in RAW_COLUMNS[2:])} FROM n_raw),
known AS (SELECT DISTINCT name AS account_holder, client_id FROM o_dim_clients),
new_names AS (
  SELECT account_holder,
         (SELECT coalesce(max(client_id), 0) FROM o_dim_clients) + row_number() OVER (ORDER BY min(src_row)) AS client_id
  FROM n_typed n
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.account_holder IS NOT DISTINCT FROM n.account_holder)
  GROUP BY account_holder),
ids AS (SELECT account_holder, client_id FROM known UNION ALL SELECT account_holder, client_id FROM new_names),
n_ledger AS (
  SELECT t.*, i.client_id FROM n_typed t LEFT JOIN ids i ON t.account_holder IS NOT DISTINCT FROM i.account_holder),
new_accounts AS (
  SELECT (SELECT coalesce(max(dim_account_id), 0) FROM o_dim_accounts) + row_number() OVER (ORDER BY min(src_row)) AS dim_account_id,
         account_id, client_id, registration_date, acc_currency_code
  FROM n_ledger l
  WHERE NOT EXISTS (SELECT 1 FROM o_dim_accounts a WHERE {acc_match})
  GROUP BY account_id, client_id, registration_date, acc_currency_code),
all_accounts AS (
  SELECT dim_account_id, account_id FROM o_dim_accounts UNION ALL SELECT dim_account_id, account_id FROM new_accounts),
new_dates AS (
  SELECT (SELECT coalesce(max(dim_date_id), 0) FROM o_dim_dates) + row_number() OVER (ORDER BY event_date NULLS LAST) AS dim_date_id,
         event_date
  FROM (SELECT DISTINCT balance_event_date AS event_date FROM n_ledger) x
  WHERE NOT EXISTS (SELECT 1 FROM o_dim_dates d WHERE d.event_date IS NOT DISTINCT FROM x.event_date)),
all_dates AS (SELECT dim_date_id, event_date FROM o_dim_dates UNION ALL SELECT dim_date_id, event_date FROM new_dates),
new_facts AS (
  SELECT (SELECT coalesce(max(transaction_id), 0) FROM o_fact_transactions)
           + row_number() OVER (ORDER BY l.balance_event_date NULLS LAST, l.src_row, a.dim_account_id) AS transaction_id,
         d.dim_date_id, a.dim_account_id, l.client_id, l.available_balance_delta, l.available_balance
  FROM n_ledger l
  JOIN all_accounts a ON l.account_id IS NOT DISTINCT FROM a.account_id
  LEFT JOIN all_dates d ON l.balance_event_date IS NOT DISTINCT FROM d.event_date)
SELECT transaction_id, dim_date_id, dim_account_id, client_id, available_balance_delta, available_balance
FROM o_fact_transactions
UNION ALL
SELECT transaction_id, dim_date_id, dim_account_id, client_id, available_balance_delta, available_balance
FROM new_facts"""


FUND_MOVEMENT_BY_CURRENCY_SQL = (
    _q(
        f"SELECT a.acc_currency_code, {_flows('f.available_balance_delta')} FROM fact_transactions f "
        "JOIN dim_accounts a ON f.dim_account_id = a.dim_account_id GROUP BY a.acc_currency_code"
    )
)

FUND_MOVEMENT_BY_MONTH_SQL = (
    _q(
        f"SELECT d.year, d.month, {_flows('f.available_balance_delta')} FROM fact_transactions f "
        "JOIN dim_dates d ON f.dim_date_id = d.dim_date_id GROUP BY d.year, d.month"
    )
)

DAILY_NET_CHANGE_SQL = (
    _q(
        "SELECT dim_account_id, CAST(event_date AS DATE) AS event_day, "
        "CAST(sum(available_balance_delta) AS DECIMAL(28,2)) AS balance_delta, count(*) AS fact_count "
        "FROM dated GROUP BY 1, 2"
    )
)

ACCOUNT_ACTIVITY_SPAN_SQL = (
    _q(
        "SELECT f.dim_account_id, min(d.event_date) AS first_event, max(d.event_date) AS latest_event, "
        "CAST(min(d.event_date) AS DATE) AS first_day, CAST(max(d.event_date) AS DATE) AS last_day, "
        "count(*) AS fact_count FROM fact_transactions f JOIN dim_dates d ON f.dim_date_id = d.dim_date_id "
        "GROUP BY f.dim_account_id"
    )
)


EVENT_GAPS_SQL = (
    _q(
        "SELECT dim_account_id, event_date, lag(event_date) OVER w AS prev_event_date, "
        "event_date - lag(event_date) OVER w AS gap FROM dated "
        "WINDOW w AS (PARTITION BY dim_account_id ORDER BY event_date, transaction_id)"
    )
)


BALANCE_DRIFT_SQL = _drift_sql()

INCREMENTAL_LOAD_SQL = _incremental_sql()

CLEAN_LEDGER_SQL = _q(f"SELECT {_ledger_cols()} FROM ledger")

PARSE_MIXED_TIMESTAMPS_SQL = (
    _q(
        f"SELECT raw_text, {timestamp_sql('raw_text')} AS parsed FROM (SELECT DISTINCT unnest([birth_date, registration_date, balance_event_date]) AS raw_text FROM raw) WHERE raw_text IS NOT NULL"
    )
)

PARSE_LOCALE_AMOUNTS_SQL = (
    _q(
        f"SELECT raw_text, {amount_sql('raw_text')} AS amount FROM (SELECT DISTINCT unnest([available_balance_delta, available_balance]) AS raw_text FROM raw) WHERE raw_text IS NOT NULL"
    )
)

CLIENT_KEYS_SQL = (
    _q(
        "SELECT account_holder, client_id, first_src_row, row_count FROM "
        "(SELECT client_name AS account_holder, row_number() OVER (ORDER BY min(src_row)) AS client_id, "
        "min(src_row) AS first_src_row, count(*) AS row_count FROM raw GROUP BY client_name)"
    )
)

DIM_CLIENTS_SQL = _q("SELECT * FROM dim_clients")

DIM_ACCOUNTS_SQL = _q("SELECT * FROM dim_accounts")

DIM_ADDRESSES_SQL = _q("SELECT * FROM dim_addresses")

DIM_DATES_SQL = _q("SELECT * FROM dim_dates")

FACT_TRANSACTIONS_SQL = _q("SELECT * FROM fact_transactions")

FACT_REVERSE_SOURCE_SQL = _q("SELECT * FROM fact_reverse")

PROFILE_DISTINCT_VALUES_SQL = _q(_distinct_values())

GROUP_EVENT_COUNTS_SQL = (
    _q(
        "SELECT substring, client_name, birth_date, registration_date, count(*) AS row_count FROM raw "
        "WHERE substring IS NOT NULL AND client_name IS NOT NULL AND birth_date IS NOT NULL "
        "AND registration_date IS NOT NULL GROUP BY 1, 2, 3, 4"
    )
)


CLIENT_HISTORY_SQL = (
    _q(
        "SELECT src_row, registration_date, balance_event_date, available_balance, available_balance_delta "
        "FROM ledger WHERE account_holder = (SELECT account_holder FROM ledger ORDER BY src_row LIMIT 1)"
    )
)

CLIENT_FACTS_SQL = _q("SELECT * FROM fact_transactions WHERE client_id = 1")

LEDGER_HEAD_SQL = _q(f"SELECT {_ledger_cols()} FROM ledger ORDER BY src_row LIMIT 20")

HEAD_THEN_SORT_SQL = (
    _q(
        "SELECT CAST(row_number() OVER (ORDER BY balance_event_date NULLS LAST, src_row) AS INTEGER) AS position, "
        "src_row, account_id, account_holder, balance_event_date, available_balance_delta "
        "FROM (SELECT * FROM ledger ORDER BY src_row LIMIT 20)"
    )
)

CHECK_OPENING_BALANCES_SQL = (
    _q(
        "SELECT 'unknown_account' AS kind, account_id FROM opening_balances "
        "WHERE account_id NOT IN (SELECT account_id FROM dim_accounts WHERE account_id IS NOT NULL) "
        "UNION ALL SELECT 'missing_opening', account_id FROM (SELECT DISTINCT account_id FROM dim_accounts) "
        "WHERE account_id NOT IN (SELECT account_id FROM opening_balances) "
        "UNION ALL SELECT 'null_opening', account_id FROM opening_balances WHERE opening_balance IS NULL "
        "AND account_id IN (SELECT account_id FROM dim_accounts)"
    )
)

CHECK_PRIMARY_KEY_SQL = _q(_pk_rows())

CHECK_FOREIGN_KEY_SQL = _q(_fk_rows())

CHECK_COLUMN_LIMITS_SQL = _q(_limit_rows())

CHECK_CLIENT_IDENTITY_SQL = (
    _q(
        "SELECT client_id, min(name) AS name, count(*) AS tuple_count FROM dim_clients "
        "GROUP BY client_id HAVING count(*) > 1"
    )
)

CHECK_ACCOUNT_FANOUT_SQL = (
    _q(
        "SELECT a.account_id, a.tuple_count, (SELECT count(*) FROM ledger l WHERE l.account_id = a.account_id) AS ledger_rows "
        "FROM (SELECT account_id, count(*) AS tuple_count FROM dim_accounts GROUP BY account_id HAVING count(*) > 1) a"
    )
)


KPI_FUND_MOVEMENT_SQL = _q(f"SELECT {_flows('available_balance_delta')} FROM fact_transactions")


VALIDATE_RAW_LEDGER_SQL = _q(_unparsed())

DUPLICATE_RAW_ROWS_SQL = (
    "SELECT min(src_row) AS first_src_row, count(*) AS copies FROM ledger_events GROUP BY "
        + ", ".join(RAW_COLUMNS)
        + " HAVING count(*) > 1"
)

PROFILE_SHAPE_SQL = (
    "SELECT 'ledger_events' AS table_name, count(*) AS row_count, 21 AS column_count FROM ledger_events "
        "UNION ALL SELECT 'ledger_lines', count(*), 4 FROM ledger_lines "
        "UNION ALL SELECT 'opening_balances', count(*), 2 FROM opening_balances"
)

PROFILE_COLUMNS_SQL = (
    _q(
        _profile_columns(
            "raw", [("src_row", "bigint"), ("delivered_at", "timestamp_ntz")] + [(c, "string") for c in RAW_COLUMNS]
        )
    )
)

PROFILE_CLEAN_COLUMNS_SQL = (
    _q(
        _profile_columns(
            "ledger",
            [
                ("src_row", "bigint"), ("account_id", "string"), ("account_holder", "string"),
                ("birth_date", "timestamp_ntz"), ("email", "string"), ("phone_number", "string"),
                ("is_active", "boolean"), ("preferred_contact_method", "string"), ("customer_segment", "string"),
                ("marketing_opt_in", "boolean"), ("address", "string"), ("city", "string"),
                ("state_province", "string"), ("zip_code", "string"), ("country", "string"),
                ("registration_date", "timestamp_ntz"), ("acc_currency_code", "string"),
                ("balance_event_date", "timestamp_ntz"), ("available_balance_delta", "decimal(18,2)"),
                ("available_balance", "decimal(18,2)"), ("client_id", "bigint"),
            ],
        )
    )
)

PROFILE_DISTINCT_COUNTS_SQL = _q(_distinct_counts())

WAREHOUSE_BUILD_SQL = _q(_check_report())


TABLE_APPEND_SQL = _q(_append_status())

JDBC_APPEND_SQL = _q(_append_status())

STREAM_CLEAN_LEDGER_SQL = (
    _q(
        "SELECT src_row, delivered_at, account_id, account_holder, birth_date, email, phone_number, is_active, "
        "preferred_contact_method, customer_segment, marketing_opt_in, address, city, state_province, zip_code, "
        "country, registration_date, acc_currency_code, balance_event_date, available_balance_delta, "
        "available_balance FROM typed"
    )
)


STREAM_FUND_MOVEMENT_SQL = (
    _q(
        f"SELECT CAST(balance_event_date AS DATE) AS event_day, {_flows('available_balance_delta')} "
        "FROM typed GROUP BY 1"
    )
)

# Job name -> the SQL that states what the job returns.
JOB_SQL = {
    "fund_movement_by_currency": FUND_MOVEMENT_BY_CURRENCY_SQL,
    "fund_movement_by_month": FUND_MOVEMENT_BY_MONTH_SQL,
    "daily_net_change": DAILY_NET_CHANGE_SQL,
    "account_activity_span": ACCOUNT_ACTIVITY_SPAN_SQL,
    "event_gaps": EVENT_GAPS_SQL,
    "balance_drift": BALANCE_DRIFT_SQL,
    "incremental_load": INCREMENTAL_LOAD_SQL,
    "clean_ledger": CLEAN_LEDGER_SQL,
    "parse_mixed_timestamps": PARSE_MIXED_TIMESTAMPS_SQL,
    "parse_locale_amounts": PARSE_LOCALE_AMOUNTS_SQL,
    "client_keys": CLIENT_KEYS_SQL,
    "dim_clients": DIM_CLIENTS_SQL,
    "dim_accounts": DIM_ACCOUNTS_SQL,
    "dim_addresses": DIM_ADDRESSES_SQL,
    "dim_dates": DIM_DATES_SQL,
    "fact_transactions": FACT_TRANSACTIONS_SQL,
    "fact_reverse_source": FACT_REVERSE_SOURCE_SQL,
    "profile_distinct_values": PROFILE_DISTINCT_VALUES_SQL,
    "group_event_counts": GROUP_EVENT_COUNTS_SQL,
    "client_history": CLIENT_HISTORY_SQL,
    "client_facts": CLIENT_FACTS_SQL,
    "ledger_head": LEDGER_HEAD_SQL,
    "head_then_sort": HEAD_THEN_SORT_SQL,
    "check_opening_balances": CHECK_OPENING_BALANCES_SQL,
    "check_primary_key": CHECK_PRIMARY_KEY_SQL,
    "check_foreign_key": CHECK_FOREIGN_KEY_SQL,
    "check_column_limits": CHECK_COLUMN_LIMITS_SQL,
    "check_client_identity": CHECK_CLIENT_IDENTITY_SQL,
    "check_account_fanout": CHECK_ACCOUNT_FANOUT_SQL,
    "kpi_fund_movement": KPI_FUND_MOVEMENT_SQL,
    "validate_raw_ledger": VALIDATE_RAW_LEDGER_SQL,
    "duplicate_raw_rows": DUPLICATE_RAW_ROWS_SQL,
    "profile_shape": PROFILE_SHAPE_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "profile_clean_columns": PROFILE_CLEAN_COLUMNS_SQL,
    "profile_distinct_counts": PROFILE_DISTINCT_COUNTS_SQL,
    "warehouse_build": WAREHOUSE_BUILD_SQL,
    "table_append": TABLE_APPEND_SQL,
    "stream_clean_ledger": STREAM_CLEAN_LEDGER_SQL,
    "stream_fund_movement": STREAM_FUND_MOVEMENT_SQL,
}
