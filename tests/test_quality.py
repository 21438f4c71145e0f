from pyspark.sql import functions as F

from golden import raw_frame
from kontor.operators import profile
from kontor.operators.clean import clean_ledger, unparsed_values
from kontor.operators.star import build_star
from kontor.sources import raw_ledger


def _star(spark):
    return build_star(clean_ledger(raw_ledger(raw_frame(spark))))


def test_unparsed_values_name_each_failure(spark):
    raw = raw_ledger(raw_frame(spark)).withColumn(
        "available_balance", F.when(F.col("src_row") == 2, F.lit("1,2,3")).otherwise(F.col("available_balance"))
    ).withColumn("birth_date", F.when(F.col("src_row") == 2, F.lit("31.04.1975")).otherwise(F.col("birth_date")))
    got = sorted(tuple(r) for r in unparsed_values(raw).collect())
    assert got == [(2, "available_balance", "1,2,3"), (2, "birth_date", "31.04.1975")]


def test_repeated_rows_are_grouped_by_one_digest(spark):
    contents = [("1:a", ""), ("1", ":a"), (None, "-"), ("-", None), ("x", None), ("x", None), ("x", ""), ("x", None)]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(contents)], "src_row long, a string, b string")
    found = profile.duplicate_rows(rows, ["a", "b"])
    assert [tuple(r) for r in found.collect()] == [(4, 3)]
    keys = found._jdf.queryExecution().executedPlan().toString().split("hashpartitioning(")[1].split("ENSURE")[0]
    assert "a#" not in keys.replace("sha", "") and "b#" not in keys, keys


def test_stored_ledger_rows_are_narrow_and_tell_unreadable_values(spark):
    from kontor.operators.clean import unparsed_counts
    from kontor.plans import warehouse as wh

    # Made-up unreadable texts in a column that is stored typed and in one that is not.
    unreadable = F.when(F.col("src_row") < 3, "soon")
    raw = raw_ledger(raw_frame(spark)).withColumns({c: F.coalesce(unreadable, F.col(c)) for c in ("balance_event_date", "birth_date")})
    ledger = wh.build_warehouse(raw).ledger
    assert not {"address", "email", "account_holder"} & set(ledger.columns)
    found = dict(map(tuple, wh._unparsed(raw, ledger).collect()))
    assert found == dict(map(tuple, unparsed_counts(raw).collect())) and found["balance_event_date"] == found["birth_date"] == 2
