import random

from pyspark.sql import functions as F

from kontor.operators.keys import first_seen_keys, sorted_keys
from kontor.operators.ordering import with_bucketed_position, with_position, with_rank
from kontor.operators.star import event_facts


def test_position_matches_python_sort_and_ignores_partitioning(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1, 2, 3, 3, 3]), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, a int, b int")
    order = [F.col("a").asc_nulls_last(), F.col("b").desc(), F.col("id")]
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, -r[2], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(expected)}
    for parts in (1, 3, 17):
        got = {r.id: r.position for r in with_position(df.repartition(parts), order).collect()}
        assert got == want


def test_bucketed_position_matches_sorted_order(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, k long")
    got = with_bucketed_position(df.repartition(5), F.floor(F.col("k") / 64), [F.col("k")], "p")
    assert {r.k: r.p for r in got.collect()} == {k: k + 1 for k in range(1000)}


def test_first_seen_keys_follow_first_appearance(spark):
    # Made-up names; one repeats and one is missing.
    rows = [(5, "b"), (1, "c"), (3, "a"), (2, "b"), (9, None), (4, "c")]
    df = spark.createDataFrame(rows, "src_row long, name string")
    got = {r.name: (r.k, r.first_src_row) for r in first_seen_keys(df.repartition(3), ["name"], "k", bucket_rows=2).collect()}
    assert got == {"c": (1, 1), "b": (2, 2), "a": (3, 3), None: (4, 9)}


def test_sorted_keys_put_null_last(spark):
    import datetime as dt

    rows = [(dt.datetime(2025, 1, 2, 5),), (None,), (dt.datetime(2025, 1, 1, 23, 59),), (dt.datetime(2025, 1, 2, 5),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = sorted((r.k, r.t) for r in sorted_keys(df, "t", "k").collect())
    assert [k for k, _ in got] == [1, 2, 3]
    assert got[0][1] == dt.datetime(2025, 1, 1, 23, 59) and got[2][1] is None


def test_rank_shares_ties_and_skips(spark):
    rows = [(1, 5), (2, None), (3, 7), (4, 7), (5, 1)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = {r.id: r.rank for r in with_rank(df, F.col("v"), [F.col("id")]).collect()}
    assert got == {2: 1, 3: 2, 4: 2, 1: 4, 5: 5}


def test_running_sum_per_segment_matches_python(spark):
    from kontor.operators.ordering import with_running_sum

    rng = random.Random(11)
    # Made-up rows: segment 0 is hot, values include nulls.
    rows = [(i, 0 if rng.random() < 0.4 else rng.randint(1, 6), rng.choice([None, 1, 2, -3, 5])) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, seg int, v int").repartition(7)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {r.id: (r.cum, r.pos) for r in with_running_sum(df, "seg", [F.col("seg"), F.col("id")], "v", "cum", "pos").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    want, acc = {}, {}
    for pos, (i, seg, v) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1):
        acc[seg] = acc.get(seg, 0) + (v or 0)
        want[i] = (acc[seg], pos)
    assert got == want


def test_rows_of_one_account_number_are_multiplied_by_several_tasks(spark):
    ledger = spark.range(4000).select(
        F.col("id").alias("src_row"), F.lit("A").alias("account_id"), F.lit(1).alias("client_id"),
        F.lit("2025-01-01").cast("timestamp_ntz").alias("balance_event_date"), F.lit(1).alias("available_balance_delta"), F.lit(1).alias("available_balance"),
    )
    accounts = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "account_id string, dim_account_id long")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        facts = event_facts(ledger, accounts)
        tasks = facts.groupBy(F.spark_partition_id()).count().collect()
        pairs = facts.select("transaction_id", "dim_account_id").distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in tasks) == pairs == 8000
    assert len(tasks) > 1
