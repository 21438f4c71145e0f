"""Exact global numbering and ranking without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Two scalable replacements live here.

:func:`with_position` works for any total order.  Spark range-sorts the
rows; each row records its sorted partition and its index inside it, and the
result is written once as a table in the session's checkpoint folder, so a
lost executor or a recomputation sees the very same numbering.  A row's
position is the row count of the earlier partitions (a table with one row
per partition, safe to broadcast) plus its index.  The order must break all
ties, so the range partitioner can split any run of equal leading values:
a key held by a third of the rows still spreads over many tasks.

:func:`with_bucketed_position` is lazy and needs no write, for orders that
have a cheap monotone bucket whose size is bounded by construction (for
example ``first_src_row // width``: a bucket holds at most ``width`` rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kontor.session import scratch_path

_PID = "_kontor_pid"
_MID = "_kontor_mid"


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order.

    The result does not depend on how the input was split or partitioned.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "positions")
    (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID))
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: this window and broadcast stay tiny.
    offsets = counts.select(
        _PID, (F.sum("_n").over(Window.orderBy(_PID)) - F.col("_n")).alias("_offset")
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), _PID).select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + local + F.lit(1)).cast("bigint").alias(name),
    )


def with_bucketed_position(
    df: DataFrame, bucket: Column, order: list[Column], name: str = "position"
) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, lazily.

    ``bucket`` must be non-decreasing along ``order`` and never null, and
    each bucket must be small enough to sort in one task; the number of
    buckets must be small enough for one task too (it is one row each).
    Rows are numbered inside their bucket and shifted by the row count of
    all earlier buckets.
    """
    b = df.withColumn("_kontor_bucket", bucket)
    counts = b.groupBy("_kontor_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_kontor_bucket",
        (F.sum("_n").over(Window.orderBy("_kontor_bucket")) - F.col("_n")).alias("_offset"),
    )
    w = Window.partitionBy("_kontor_bucket").orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(w))
    return numbered.join(offsets, "_kontor_bucket").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_rn")).cast("bigint").alias(name),
    )


def with_rank(
    df: DataFrame, value: Column, tie_breaker: list[Column], name: str = "rank", descending: bool = True
) -> DataFrame:
    """SQL RANK(): 1 + the number of rows ordered strictly before a row.

    Rows with equal ``value`` share a rank and the next rank skips.  For a
    descending rank a null counts as larger than any value, for an ascending
    one as smaller, the way a database orders nulls by default.
    """
    key = "_kontor_rank_value"
    keyed = df.withColumn(key, value)
    v = F.col(key)
    primary = v.desc_nulls_first() if descending else v.asc_nulls_first()
    positioned = with_position(keyed, [primary, *tie_breaker], "_kontor_pos")
    # The first position of each value is its rank; an aggregate, not a
    # window, so a value held by many rows is combined map-side.
    firsts = positioned.groupBy(key).agg(F.min("_kontor_pos").alias(name))
    return positioned.join(firsts, positioned[key].eqNullSafe(firsts[key]), "inner").select(
        *[positioned[c] for c in df.columns], firsts[name].cast("int").alias(name)
    )


def with_running_sum(
    df: DataFrame, segment: str, order: list[Column], value: str, name: str = "running_sum", position: str | None = None
) -> DataFrame:
    """Add ``name`` = the sum of ``value`` over the rows of the same ``segment``
    up to and including this row, in ``order`` (a total order that starts
    with the segment column).  Null is a segment, too.

    A segment holding a third of all rows is still split across tasks: the
    rows are range-sorted and written once (as for :func:`with_position`),
    each sorted partition sums its part of every segment, and the part sums
    of earlier partitions are carried in from a table with one row per
    (partition, segment) pair.  ``position``, when given, also keeps the
    global 1-based row number.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "running")
    (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID))
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    v = F.coalesce(F.col(value), F.lit(0))
    parts = tagged.groupBy(_PID, segment).agg(F.sum(v).alias("_part"))
    carry = parts.select(
        _PID,
        segment,
        F.coalesce(
            F.sum("_part").over(
                Window.partitionBy(segment).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_carry"),
    )
    inside = Window.partitionBy(_PID, segment).orderBy(_MID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum(v).over(inside))
    carry = carry.select(F.col(_PID).alias("_part_pid"), F.col(segment).alias("_part_segment"), "_carry")
    same = (F.col(_PID) == F.col("_part_pid")) & F.col(segment).eqNullSafe(F.col("_part_segment"))
    out = local.join(carry, same, "inner").withColumn(name, F.col("_carry") + F.col("_local"))
    cols = [F.col(c) for c in df.columns] + [F.col(name)]
    if position:
        counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
        offsets = counts.select(_PID, (F.sum("_n").over(Window.orderBy(_PID)) - F.col("_n")).alias("_offset"))
        out = out.join(F.broadcast(offsets), _PID)
        cols.append((F.col("_offset") + F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33) + 1).alias(position))
    return out.select(*cols)
