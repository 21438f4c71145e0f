import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from golden import raw_frame
from kontor.operators.clean import type_ledger
from kontor.operators.timeseries import balances_from_daily
from kontor.sources import raw_ledger
from kontor.streaming import ledger_stream as ls


def _land(spark, folder):
    """Three made-up deliveries; the last one carries a late event for an early day."""
    raw = raw_frame(spark).withColumn("delivered_at", F.lit(dt.datetime(2024, 3, 5)).cast("timestamp_ntz"))
    cols = ["src_row", "delivered_at"] + [c for c in raw.columns if c not in ("src_row", "delivered_at")]
    raw = raw.select(*cols)
    for i, (lo, hi) in enumerate([(1, 3), (4, 6), (7, 8)]):
        raw.where(F.col("src_row").between(lo, hi)).coalesce(1).write.parquet(os.path.join(folder, f"d{i}"))
    return os.path.join(folder, "*"), raw


def _restarting(start):
    q = start()
    while q.isActive and (q.lastProgress is None or q.lastProgress.get("batchId", -1) < 1):
        q.awaitTermination(0.2)
    q.stop()
    q = start()
    q.awaitTermination()
    assert q.exception() is None


def test_streamed_rows_land_once_and_balances_follow_late_rows(spark):
    root = tempfile.mkdtemp(prefix="kontor-stream-")
    landing, raw = _land(spark, os.path.join(root, "landing"))
    sink, log, flows = (os.path.join(root, n) for n in ("sink", "log", "flows"))
    _restarting(lambda: ls.start_clean_sink(ls.delivery_stream(spark, landing, 1), sink, os.path.join(root, "c1")))
    _restarting(lambda: ls.start_partial_sums(ls.delivery_stream(spark, landing, 1), ls.daily_change, log, os.path.join(root, "c2")))
    _restarting(lambda: ls.start_partial_sums(ls.delivery_stream(spark, landing, 1), ls.day_flows, flows, os.path.join(root, "c3")))

    batch = type_ledger(raw_ledger(raw), keep=["src_row", "delivered_at"])
    assert sorted(tuple(r) for r in spark.read.parquet(sink).collect()) == sorted(tuple(r) for r in batch.collect())

    daily = batch.where(F.col("balance_event_date").isNotNull()).groupBy(
        "account_id", F.to_date("balance_event_date").alias("day")
    ).agg(F.sum(F.coalesce("available_balance_delta", F.lit(0))).alias("delta"))
    want = sorted(tuple(r) for r in balances_from_daily(daily, "account_id").collect())
    assert sorted(tuple(r) for r in ls.daily_balances_from_log(spark, log).collect()) == want

    got = {r.event_day.isoformat(): (str(r.positive_flows), str(r.negative_flows)) for r in ls.fund_movement_from_log(spark, flows).collect()}
    assert got["2024-02-27"] == ("1434.56", "-34.56")
    assert got["2024-03-02"] == ("0.00", "-50.25")

    # Compacting the logs in two steps leaves every answer unchanged.
    for through in (1, 2):
        ls.compact_partial_sums(spark, log, ls.DAILY_KEYS, ls.DAILY_SUMS, through)
        ls.compact_partial_sums(spark, flows, ls.FLOW_KEYS, ls.FLOW_SUMS, through)
        assert sorted(tuple(r) for r in ls.daily_balances_from_log(spark, log).collect()) == want
        again = {r.event_day.isoformat(): (str(r.positive_flows), str(r.negative_flows)) for r in ls.fund_movement_from_log(spark, flows).collect()}
        assert again == got


def test_a_batch_holds_only_the_columns_that_its_sums_read(spark, tmp_path):
    landing, _ = _land(spark, f"{tmp_path}/landing")
    seen = []

    def sums(batch):
        seen.append(batch.columns)
        return ls.daily_change(batch)

    ls.start_partial_sums(ls.delivery_stream(spark, landing), sums, f"{tmp_path}/log", f"{tmp_path}/state", reads=ls.SUMMED).awaitTermination()
    assert seen == [ls.SUMMED]
