import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from golden import raw_frame
from kontor.operators import kpis, timeseries
from kontor.operators.clean import clean_ledger
from kontor.operators.star import build_star
from kontor.sources import raw_ledger

D = dt.datetime
H = dt.timedelta(hours=1)


def _star(spark, order="chronological"):
    ledger = clean_ledger(raw_ledger(raw_frame(spark)))
    return ledger, build_star(ledger, order)


def test_keys(spark):
    ledger, star = _star(spark)
    ids = {r.account_holder: r.client_id for r in ledger.select("account_holder", "client_id").distinct().collect()}
    assert ids == {"Mira Holt": 1, "Jon Vale": 2, "Ada Quill": 3}
    addresses = sorted((r.dim_address_id, r.client_id) for r in star.dim_addresses.collect())
    assert addresses == [(1, 1), (2, 2), (3, 3), (4, 2)]
    dates = sorted((r.dim_date_id, r.event_date) for r in star.dim_dates.collect())
    assert [d for _, d in dates] == [D(2024, 2, 27, 10), D(2024, 2, 27, 16), D(2024, 2, 29, 12), D(2024, 3, 1, 18, 30), D(2024, 3, 2, 9)]
    accounts = {r.account_id: r.dim_account_id for r in star.dim_accounts.collect()}
    assert accounts == {"B-7": 1, "A-1": 2, "C-3": 3, "A-2": 4}
    assert star.dim_clients.count() == 3


def test_fact_numbering(spark):
    ledger, star = _star(spark)
    # Match each fact to its source row through (date, account, delta); rows 3 and 4
    # are identical, so both map to row 3.
    src = {}
    for r in sorted(ledger.collect(), key=lambda r: -r.src_row):
        src[(r.balance_event_date, r.account_id, r.available_balance_delta)] = r.src_row
    dates = {r.dim_date_id: r.event_date for r in star.dim_dates.collect()}
    accounts = {r.dim_account_id: r.account_id for r in star.dim_accounts.collect()}
    rows = sorted(star.fact_transactions.collect(), key=lambda r: r.transaction_id)
    order = [src[(dates[r.dim_date_id], accounts[r.dim_account_id], r.available_balance_delta)] for r in rows]
    assert order == [7, 8, 6, 3, 3, 5, 2, 1]
    _, reverse = _star(spark, "reverse_source")
    assert sorted(r.transaction_id for r in reverse.fact_transactions.collect()) == list(range(1, 9))


def test_kpis(spark):
    _, s = _star(spark)
    f, d, a = s.fact_transactions, s.dim_dates, s.dim_accounts
    flows = kpis.kpi_fund_movement(f).first()
    assert (flows.positive_flows, flows.negative_flows) == (Decimal("1454.56"), Decimal("-1084.81"))
    first = {r.account_id: r.first_event_interval for r in kpis.kpi_first_event_interval(f, d, a).collect()}
    assert first == {"B-7": 26 * 24 * H + 10 * H, "A-1": 7 * 24 * H + 2 * H, "C-3": 36 * H, "A-2": -60 * H}
    accounts = {r.dim_account_id: r.account_id for r in a.collect()}
    gaps = {accounts[r.dim_account_id]: r.max_inactivity_time for r in kpis.kpi_longest_inactivity(f, d).collect()}
    assert gaps == {"B-7": 3 * 24 * H + 23 * H, "A-1": 3 * 24 * H + 2.5 * H, "C-3": dt.timedelta(0)}
    idle = {r.account_id: (r.days_since_latest_activity, r.inactivity_rank)
            for r in kpis.kpi_latest_inactivity(f, d, a, "2024-03-10 00:00:00").collect()}
    assert idle == {
        "B-7": (7 * 24 * H + 15 * H, 4),
        "A-1": (8 * 24 * H + 5.5 * H, 3),
        "C-3": (9 * 24 * H + 12 * H, 1),
        "A-2": (9 * 24 * H + 12 * H, 1),
    }


def test_daily_balances(spark):
    _, s = _star(spark)
    got = sorted(
        (r.dim_account_id, r.balance_date.isoformat(), str(r.starting_balance), str(r.balance_delta), str(r.closing_balance))
        for r in timeseries.daily_balances(s.fact_transactions, s.dim_dates).collect()
    )
    assert got == [
        (1, "2024-02-27", "0.00", "200.00", "200.00"),
        (1, "2024-02-28", "200.00", "0.00", "200.00"),
        (1, "2024-02-29", "200.00", "0.00", "200.00"),
        (1, "2024-03-01", "200.00", "0.00", "200.00"),
        (1, "2024-03-02", "200.00", "-50.25", "149.75"),
        (2, "2024-02-27", "0.00", "1200.00", "1200.00"),
        (2, "2024-02-28", "1200.00", "0.00", "1200.00"),
        (2, "2024-02-29", "1200.00", "0.00", "1200.00"),
        (2, "2024-03-01", "1200.00", "-1000.00", "200.00"),
        (3, "2024-02-29", "0.00", "10.00", "10.00"),
        (4, "2024-02-29", "0.00", "10.00", "10.00"),
    ]


def test_opening_balance_shifts_only_its_account(spark):
    _, s = _star(spark)
    opening = spark.createDataFrame([("B-7", Decimal("500.00")), ("Z-9", Decimal("1.00"))], "account_id string, opening_balance decimal(18,2)")
    ob = timeseries.opening_by_dim_account(s.dim_accounts, opening)
    rows = timeseries.daily_balances(s.fact_transactions, s.dim_dates, ob).collect()
    last_b7 = max((r for r in rows if r.dim_account_id == 1), key=lambda r: r.balance_date)
    assert last_b7.closing_balance == Decimal("649.75")
    first_a1 = min((r for r in rows if r.dim_account_id == 2), key=lambda r: r.balance_date)
    assert first_a1.starting_balance == Decimal("0.00")


def test_undated_event_keeps_a_date_key_but_no_balance_day(spark):
    raw = raw_ledger(raw_frame(spark)).withColumn(
        "balance_event_date", F.when(F.col("src_row") == 3, F.lit("not a date")).otherwise(F.col("balance_event_date"))
    )
    ledger = clean_ledger(raw)
    s = build_star(ledger)
    dates = sorted(s.dim_dates.collect(), key=lambda r: r.dim_date_id)
    assert dates[-1].event_date is None and dates[-1].month_name is None
    assert s.fact_transactions.where(F.col("dim_date_id") == dates[-1].dim_date_id).count() == 1
    flows = kpis.kpi_fund_movement(s.fact_transactions).first()
    assert flows.positive_flows == Decimal("1454.56")
    c3 = timeseries.daily_balances(s.fact_transactions, s.dim_dates).where(F.col("dim_account_id") == 3).collect()
    assert [str(r.balance_delta) for r in c3] == ["5.00"]


def test_empty_fact_gives_one_row_of_nulls(spark):
    _, s = _star(spark)
    flows = kpis.kpi_fund_movement(s.fact_transactions.limit(0)).collect()
    assert len(flows) == 1 and flows[0].positive_flows is None and flows[0].negative_flows is None


def test_balances_per_currency_and_client(spark):
    ledger = clean_ledger(raw_ledger(raw_frame(spark)))
    euro = {str(r.balance_date): r.closing_balance for r in timeseries.ledger_balances(ledger, "acc_currency_code").where("acc_currency_code = 'EUR'").collect()}
    assert euro == {
        "2024-02-27": Decimal("1400.00"), "2024-02-28": Decimal("1400.00"), "2024-02-29": Decimal("1410.00"),
        "2024-03-01": Decimal("410.00"), "2024-03-02": Decimal("359.75"),
    }
    jon = timeseries.ledger_balances(ledger, "client_id").join(ledger.where("account_holder = 'Jon Vale'").select("client_id").distinct(), "client_id")
    assert [(str(r.balance_date), r.starting_balance, r.closing_balance) for r in jon.orderBy("balance_date").collect()] == [
        ("2024-02-27", Decimal("0.00"), Decimal("1200.00")), ("2024-02-28", Decimal("1200.00"), Decimal("1200.00")),
        ("2024-02-29", Decimal("1200.00"), Decimal("1210.00")), ("2024-03-01", Decimal("1210.00"), Decimal("210.00")),
    ]
