"""Clients, addresses and month ends over time: hand-worked rows and plain Python over whole ledgers."""

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kontor.operators import history
from kontor.operators.clean import type_ledger
from kontor.operators.components import connected_components
from kontor.operators.history import client_address_history, month_end_restatements
from kontor.operators.people import IDENTIFYING, resolve_clients
from kontor.plans import jobs
from kontor.sources import read_table

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def ledgers(spark, data_dir):
    """Per folder its name and its cleaned rows in source order."""
    out = {}
    for name in FOLDERS:
        folder = os.path.join(data_dir, name)
        out[name] = folder, sorted(jobs.clean_ledger(spark, folder).collect(), key=lambda r: r.src_row)
    return out


class Groups(dict):
    def find(self, x):
        while self.setdefault(x, x) != x:
            x = self[x]
        return x

    def join(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self[b] = a


def test_components_of_chains_stars_and_rings(spark):
    draw, groups = random.Random(7), Groups()
    names = draw.sample(range(10**6), 900)
    edges = list(zip(names[:400], names[1:400])) + [(names[500], n) for n in names[501:700]] + [(names[700], names[700])]
    edges += [(draw.choice(names[710:]), draw.choice(names[710:])) for _ in range(120)]
    for a, b in edges:
        groups.join(a, b)
    found = connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == {n: groups.find(n) for a, b in edges if a != b for n in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_namesakes_and_moved_holders(spark):
    """The holders are made up."""
    day = dt.datetime(1980, 1, 1)
    rows = [
        (1, 1, "Ann Lee", "A1", None, None, "55"), (2, 1, "Ann Lee", "A2", None, "ann@x.test", "55"), (3, 2, " Ann Lee", None, day, "ann@x.test", None),
        (4, 1, "Ann Lee", "A9", None, None, None), (5, 3, "ann lee", "A1", None, None, "55"), (6, 4, None, "A1", None, None, None),
        (7, 4, None, "A1", None, None, None), (8, 1, "Ann Lee", None, None, None, None), (9, 1, "Ann Lee", None, None, None, None), (10, 5, "55", "55", None, None, None),
    ]
    ledger = spark.createDataFrame(rows, "src_row long, client_id long, account_holder string, account_id string, birth_date timestamp_ntz, email string, phone_number string")
    found = {r.src_row: r.person_id for r in resolve_clients(ledger).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10}


@pytest.mark.parametrize("name", FOLDERS)
def test_people_match_plain_python(spark, ledgers, name):
    folder, rows = ledgers[name]
    groups, holders = Groups(), {}
    for r in rows:
        groups.find(r.src_row)
        for column in IDENTIFYING:
            if r[column] is not None:
                person = r.account_holder.strip(" ") if r.account_holder is not None else None
                groups.join(holders.setdefault((person, column, r[column]), r.src_row), r.src_row)
    found = {(r.src_row, r.client_id, r.person_id) for r in jobs.resolve_clients(spark, folder).collect()}
    assert found == {(r.src_row, r.client_id, groups.find(r.src_row)) for r in rows}


def test_return_to_an_earlier_address(spark):
    at = lambda d: dt.datetime(2025, d // 40 + 1, d % 40 or 1, 8)
    homes = [(1, 1, 2, "Elm 1"), (2, 1, 1, "Elm 1"), (3, 1, 5, "Oak 2"), (4, 1, 5, None), (5, 1, 45, None), (6, 1, 46, "Elm 1"), (7, 2, 3, "Elm 1"), (8, 2, None, "Ash 3")]
    rows = [(n, c, at(d) if d else None, a, "T", "S", "Z", "C") for n, c, d, a in homes]
    ledger = spark.createDataFrame(rows, "src_row long, client_id long, balance_event_date timestamp_ntz, address string, city string, state_province string, zip_code string, country string")
    ids = {(1, "Elm 1"): 1, (1, "Oak 2"): 2, (1, None): 3, (2, "Elm 1"): 4, (2, "Ash 3"): 5}
    addresses = spark.createDataFrame([(i, c, a, "T", "S", "Z", "C") for (c, a), i in ids.items()], "dim_address_id long, client_id long, address string, city string, state_province string, zip_code string, country string")
    found = {tuple(r) for r in client_address_history(ledger, addresses).collect()}
    assert found == {(1, 1, at(1), at(5)), (1, 3, at(5), at(46)), (1, 1, at(46), None), (2, 4, at(3), None)}


@pytest.mark.parametrize("name", FOLDERS)
def test_address_periods_match_plain_python(spark, ledgers, name):
    folder, rows = ledgers[name]
    home = lambda r: (r.client_id, r.address, r.city, r.state_province, r.zip_code, r.country)
    ids, told = {}, defaultdict(dict)
    for r in rows:
        ids.setdefault(home(r), len(ids) + 1)
        if r.balance_event_date:
            told[r.client_id][r.balance_event_date] = ids[home(r)]
    want = set()
    for client, states in told.items():
        times = sorted(states)
        moves = [t for before, t in zip([None, *times], times) if before is None or states[before] != states[t]]
        want |= {(client, states[t], t, following) for t, following in zip(moves, [*moves[1:], None])}
    assert {tuple(r) for r in jobs.client_address_history(spark, folder).collect()} == want


def _month_ends(rows):
    """(account_id, event time, delivery time, delta) to the restated month ends."""
    accounts, out = defaultdict(list), set()
    for r in rows:
        if r[1]:
            accounts[r[0]].append(r[1:])
    for account, events in accounts.items():
        year, month = min(e[0] for e in events).timetuple()[:2]
        last = max(e[0] for e in events)
        while (year, month) <= (last.year, last.month):
            year, month, then = year + month // 12, month % 12 + 1, (year, month)
            closed = dt.datetime(year, month, 1)
            final = sum((e[2] or Decimal(0) for e in events if e[0] < closed), Decimal(0))
            booked = sum((e[2] or Decimal(0) for e in events if e[0] < closed and e[1] < closed), Decimal(0))
            if final != booked:
                out.add((account, (closed - dt.timedelta(days=1)).date(), booked, final))
    return out


def test_late_event_shows_in_every_month_closed_before_it_came(spark):
    """Account A is idle from February to April; its January event arrives in April."""
    day = lambda m, d=1: dt.datetime(2025, m, d)
    rows = [
        ("A", day(1, 5), day(1, 6), Decimal("10.00")), ("A", day(1, 31), day(4, 1), Decimal("5.00")), ("A", day(5, 2), day(5, 2), Decimal("1.00")),
        ("B", day(1, 5), day(2, 1), Decimal("7.00")), (None, day(3, 1), day(6, 1), Decimal("2.00")), ("C", None, day(6, 1), Decimal("2.00")), ("D", day(1), day(3), None),
    ]
    ledger = spark.createDataFrame(rows, "account_id string, balance_event_date timestamp_ntz, delivered_at timestamp_ntz, available_balance_delta decimal(18,2)")
    found = {tuple(r) for r in month_end_restatements(ledger).collect()}
    late = {("A", dt.date(2025, m, d), Decimal(10), Decimal(15)) for m, d in ((1, 31), (2, 28), (3, 31))}
    assert found == late | {("B", dt.date(2025, 1, 31), Decimal(0), Decimal(7)), (None, dt.date(2025, 3, 31), Decimal(0), Decimal(2))} == _month_ends(rows)


@pytest.mark.parametrize("name", FOLDERS)
def test_restatements_match_plain_python(spark, ledgers, name):
    folder, _ = ledgers[name]
    typed = type_ledger(jobs.raw_events(spark, folder), keep=["delivered_at"])
    rows = [tuple(r) for r in typed.select("account_id", "balance_event_date", "delivered_at", "available_balance_delta").collect()]
    want = _month_ends(rows)
    assert want and {tuple(r) for r in jobs.month_end_restatements(spark, folder).collect()} == want


def test_reports_store_only_the_columns_they_read(spark, small, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs.wh, "materialize", lambda df, name, keep=jobs.wh.materialize: stored.append(df.columns) or keep(df, name))
    jobs.kpi_fund_movement(spark, small)
    assert stored and not {"address", "email", "phone_number"} & {c for columns in stored for c in columns}


def test_first_rows_keep_the_client_ids_of_the_whole_ledger(spark, small, ledgers):
    assert [tuple(r) for r in jobs.ledger_head(spark, small).collect()] == [tuple(r) for r in ledgers["sf0.001"][1][:20]]


def _overdrafts(rows, opening):
    """(account_id, event time, delta) to the periods below zero."""
    accounts, out = defaultdict(lambda: defaultdict(Decimal)), set()
    for account, time, delta in rows:
        if time:
            accounts[account][time] += delta or 0
    for account, deltas in accounts.items():
        balance, since, lowest = opening.get(account) or Decimal(0), None, None
        for time in sorted(deltas):
            balance += deltas[time]
            if balance < 0:
                since, lowest = since or time, min(balance, lowest or 0)
            elif since:
                out.add((account, since, time, lowest))
                since = lowest = None
        if since:
            out.add((account, since, None, lowest))
    return out


def test_overdrafts_end_at_zero(spark):
    at = lambda h: dt.datetime(2025, 1, 1, h)
    moves = [("A", 1, "-5"), ("A", 2, "-3"), ("A", 3, "8"), ("A", 4, "-1"), ("B", 1, "-9"), ("B", 2, "-2"), (None, 1, "-1"), (None, 1, "3"), (None, 2, "-4"), ("C", 5, None)]
    rows = [(a, at(h), Decimal(d) if d else None) for a, h, d in moves] + [("B", None, Decimal(-50))]
    ledger = spark.createDataFrame(rows, "account_id string, balance_event_date timestamp_ntz, available_balance_delta decimal(18,2)")
    opening = {"B": Decimal(10), "C": None, "Z": Decimal(-4)}
    found = {tuple(r) for r in history.overdraft_periods(ledger, spark.createDataFrame(list(opening.items()), "account_id string, opening_balance decimal(18,2)")).collect()}
    assert found == _overdrafts(rows, opening) == {
        ("A", at(1), at(3), Decimal(-8)), ("A", at(4), None, Decimal(-1)), ("B", at(2), None, Decimal(-1)), (None, at(2), None, Decimal(-2))
    }


@pytest.mark.parametrize("name", FOLDERS)
def test_overdrafts_match_plain_python(spark, ledgers, name):
    folder, rows = ledgers[name]
    opening = {r.account_id: r.opening_balance for r in read_table(spark, folder, "opening_balances").collect()}
    found = [tuple(r) for r in jobs.overdraft_periods(spark, folder).collect()]
    want = _overdrafts([(r.account_id, r.balance_event_date, r.available_balance_delta) for r in rows], opening)
    assert want and len(found) == len(want) and set(found) == want


@pytest.mark.parametrize("name", FOLDERS)
def test_cohorts_match_plain_python(spark, ledgers, name):
    folder, rows = ledgers[name]
    month = lambda t: dt.date(t.year, t.month, 1)
    registered, active = {}, defaultdict(set)
    for r in rows:
        if r.registration_date:
            registered[r.account_id] = min(registered.get(r.account_id, r.registration_date), r.registration_date)
        if r.balance_event_date:
            active[r.account_id].add(month(r.balance_event_date))
    last, want = max(m for months in active.values() for m in months), set()
    for cohort in {month(t) for t in registered.values()}:
        members = [a for a, t in registered.items() if month(t) == cohort]
        at = cohort
        while at <= last:
            want.add((cohort, at, len(members), sum(at in active[a] for a in members)))
            at = dt.date(at.year + at.month // 12, at.month % 12 + 1, 1)
    assert want and {tuple(r) for r in jobs.registration_cohorts(spark, folder).collect()} == want


def test_addresses_are_sorted_by_number_not_by_text(spark):
    ledger = spark.createDataFrame([], "src_row long, client_id long, balance_event_date timestamp_ntz, address string, city string, state_province string, zip_code string, country string")
    addresses = ledger.select(F.col("src_row").alias("dim_address_id"), "client_id", "address", "city", "state_province", "zip_code", "country")
    plan = client_address_history(ledger, addresses)._jdf.queryExecution().analyzed().toString()
    assert "max_by(dim_address_id" in plan and "max_by(struct" not in plan


def test_drift_counts_facts_without_joining_them_to_their_account(spark):
    from kontor.operators.timeseries import balance_drift

    # Made-up facts: the third reported balance is 5 too high, the fourth is missing.
    rows = [(1, 7, 1, 10, 110), (2, 7, 2, 10, 120), (3, 7, 3, None, 125), (4, 7, 4, 1, None), (5, 8, 1, 1, None)]
    facts = spark.createDataFrame(rows, "transaction_id long, dim_account_id long, day int, available_balance_delta int, available_balance int")
    facts = facts.withColumn("event_date", F.make_date(F.lit(2025), F.lit(1), "day").cast("timestamp_ntz"))
    drift = balance_drift(facts.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("available_balance_delta", "available_balance")}))
    assert {tuple(r) for r in drift.collect()} == {(7, 4, 100, 1, 5), (8, 1, None, 0, None)}
    assert drift._jdf.queryExecution().analyzed().toString().count("Join") == 2
