"""Streaming loads of ledger deliveries.

Deliveries land as Parquet files in a folder; Structured Streaming picks up
new files, cleans every row as the batch load does (without client_id,
which needs the whole input) and keeps three outputs current:

* the cleaned rows, appended to a file sink whose commit log makes each row
  land exactly once across stops and restarts;
* per-batch partial sums of the daily change per account number, and
* per-batch partial inflow and outflow per event day.

The partial sums are written by ``foreachBatch`` into a folder named after
the batch id, replaced whole when a batch is replayed after a restart, so
they too count every row exactly once.  No watermark is set: a row that
arrives weeks late still adds to its own day, and readers fold the partial
sums when they read (a tiny aggregate per account and day), so a late row
changes its day and, through the running sum, every later closing balance.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, LongType

from kontor.operators.clean import type_ledger
from kontor.operators.kpis import _flows
from kontor.operators.timeseries import balances_from_daily
from kontor.schemas import RAW_COLUMNS
from kontor.sources.ledger import raw_ledger

DELIVERY_SCHEMA = StructType(
    [StructField("src_row", LongType()), StructField("delivered_at", TimestampNTZType())]
    + [StructField(c, StringType()) for c in RAW_COLUMNS]
)


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Cleaned rows of the delivery files under ``landing`` as a stream.

    Columns: src_row, delivered_at and the cleaned ledger columns without
    client_id.  ``files_per_batch`` bounds the files of one micro-batch.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = raw_ledger(reader.parquet(landing))
    return type_ledger(raw, keep=["src_row", "delivered_at"])


def start_clean_sink(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned rows to the Parquet file sink at ``sink``, exactly once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def _batch_writer(aggregate, log: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(os.path.join(log, f"batch_id={batch_id}"))

    return write


def daily_change(batch: DataFrame) -> DataFrame:
    """account_id, day, delta, rows: one batch's net change per account and event day."""
    return (
        batch.where(F.col("balance_event_date").isNotNull())
        .groupBy("account_id", F.to_date("balance_event_date").alias("day"))
        .agg(
            F.sum(F.coalesce("available_balance_delta", F.lit(0))).cast("decimal(38,2)").alias("delta"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def day_flows(batch: DataFrame) -> DataFrame:
    """event_day, positive_flows, negative_flows of one batch; undated rows form one group."""
    return batch.groupBy(F.to_date("balance_event_date").alias("event_day")).agg(
        *_flows(F.col("available_balance_delta"))
    )


def start_partial_sums(
    stream: DataFrame, aggregate, log: str, checkpoint: str, available_now: bool = True, reads: list[str] | None = None
) -> StreamingQuery:
    """Write ``aggregate`` of each micro-batch into ``log/batch_id=N``, idempotently.

    ``reads`` names the columns that ``aggregate`` uses.  A batch reaches it as
    finished rows, so all other columns would be read and typed for nothing.
    """
    stream = stream.select(*reads) if reads else stream
    writer = stream.writeStream.foreachBatch(_batch_writer(aggregate, log)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


#: What :func:`daily_change` and :func:`day_flows` read.
SUMMED = ["account_id", "balance_event_date", "available_balance_delta"]
SNAPSHOTS = "_compacted"


def _latest_snapshot(spark: SparkSession, log: str) -> int | None:
    """Highest batch id folded into a snapshot under ``log``, from a listing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(log.rstrip("/") + "/" + SNAPSHOTS)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("through=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def fold_partial_sums(spark: SparkSession, log: str, keys: list[str], sums: list[str]) -> DataFrame:
    """Partial sums folded per key over all batches of a log.

    Reads the latest snapshot (if any) plus only the batches after it; older
    batch folders are skipped by partition pruning on batch_id, so a long
    running stream does not re-read its whole history.  Spark ignores the
    snapshot folder (its name starts with an underscore) when it lists the
    batch folders.
    """
    through = _latest_snapshot(spark, log)
    parts = spark.read.parquet(log)
    if through is not None:
        parts = parts.where(F.col("batch_id") > through).drop("batch_id").unionByName(
            spark.read.parquet(f"{log.rstrip('/')}/{SNAPSHOTS}/through={through}")
        )
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def compact_partial_sums(spark: SparkSession, log: str, keys: list[str], sums: list[str], through: int) -> None:
    """Fold the batches up to ``through`` into one snapshot for later readers.

    The snapshot goes to a new folder, committed by Spark (its _SUCCESS
    marker tells readers it is whole); batch folders stay untouched.
    """
    batches = spark.read.parquet(log)
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None or through > last:
        raise ValueError(f"batch {through} is not finished; the last one in the log is {last}")
    base = batches.where(F.col("batch_id") <= through)
    previous = _latest_snapshot(spark, log)
    if previous is not None:
        base = base.where(F.col("batch_id") > previous).drop("batch_id").unionByName(
            spark.read.parquet(f"{log.rstrip('/')}/{SNAPSHOTS}/through={previous}")
        )
    else:
        base = base.drop("batch_id")
    base.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).write.parquet(
        f"{log.rstrip('/')}/{SNAPSHOTS}/through={through}"
    )


DAILY_KEYS, DAILY_SUMS = ["account_id", "day"], ["delta", "rows"]
FLOW_KEYS, FLOW_SUMS = ["event_day"], ["positive_flows", "negative_flows"]


def daily_balances_from_log(spark: SparkSession, log: str) -> DataFrame:
    """Gap-filled daily balances per account number from the partial-sum log."""
    daily = fold_partial_sums(spark, log, DAILY_KEYS, DAILY_SUMS).select("account_id", "day", "delta")
    return balances_from_daily(daily, "account_id")


def fund_movement_from_log(spark: SparkSession, log: str) -> DataFrame:
    """event_day, positive_flows, negative_flows folded over all batches."""
    return fold_partial_sums(spark, log, FLOW_KEYS, FLOW_SUMS).select(
        "event_day",
        F.col("positive_flows").cast("decimal(28,2)").alias("positive_flows"),
        F.col("negative_flows").cast("decimal(28,2)").alias("negative_flows"),
    )
