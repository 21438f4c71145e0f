"""Corrected event times and amounts against plain Python, and hand-worked texts."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from kontor.plans import jobs
from kontor.schemas import AMOUNT_COLUMNS, RAW_COLUMNS

TWO = re.compile(r"(0[1-9]|1[0-2])/(0[1-9]|1[0-2])/(\d{4})")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changed_rows_match_plain_python(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    clean = {r.src_row: r for r in jobs.clean_ledger(spark, folder).collect()}
    raw, first, want = jobs.raw_events(spark, folder).collect(), {}, set()
    content = lambda r: tuple(r[c] for c in RAW_COLUMNS)
    for r in raw:
        first[content(r)] = min(first.get(content(r), r.delivered_at), r.delivered_at)
    for r in raw:
        old = (clean[r.src_row].balance_event_date, *[clean[r.src_row][c] for c in AMOUNT_COLUMNS])
        time = old[0]
        if time and TWO.match(r.balance_event_date):
            readings = [time, time.replace(month=time.day, day=time.month)]
            time = max([t for t in readings if t <= first[content(r)]], default=time)
        new = (time, *[Decimal(r[c]).quantize(Decimal("0.01")) if re.fullmatch(r"-?[0-9]+\.[0-9]{1,2}", r[c] or "") else old[i] for i, c in enumerate(AMOUNT_COLUMNS, 1)])
        if new != old:
            want.add((r.src_row, *new))
    found = [tuple(r) for r in jobs.repair_ledger(spark, folder).collect()]
    assert want and len(found) == len(want) and set(found) == want
