"""Mixes the sources of a corpus to target weights, exact to the word.

Every document gets a hash-random key.  Keys are cut into equal ranges, which
hash keys fill evenly, and documents are sorted by key inside each range of
their source; a prefix sum inside the range plus the total of the source's
earlier ranges gives each document its place in the source's random order.
A source whose budget is larger than itself is repeated in whole passes; the
rest of the budget is taken from the front of that order and ends inside one
document, so the words taken are the budget.

One source may hold any share of the rows: its ranges go to different tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kontor.llm.tables import read_table

WEIGHTS = (5, 2, 1)
SPACES = " \t\n\x0b\x0c\r"
#: Key ranges per source: with a billion documents in a source, each sorts about 250,000 skinny rows.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.size(F.array_remove(F.split(spaced, " +"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: float = 3.0) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in the order of their code points, null last, weigh ``weights``
    over and over, and share the sum of all sizes by weight.  No target passes
    ``most_passes`` times its source's size; what is cut off is shared by the
    others in the same way.  In the order of size per weight, the sources that
    reach their limit come first, so two running sums find the final level.
    """
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("_w", weight).withColumn("_limit", F.col("source_size") * most_passes)
    order = W.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    level = left / F.sum("_w").over(order.rowsBetween(W.currentRow, W.unboundedFollowing))
    levelled = weighed.withColumn("_level", level).withColumn("_open", F.col("_limit") > F.col("_level") * F.col("_w"))
    final = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    return levelled.withColumn("_final", final).select(
        "source", "source_size", F.when(F.col("_open"), F.col("_final") * F.col("_w")).otherwise(F.col("_limit")).alias("target")
    )


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: float = 3.0, columns: Sequence[str] | None = None
) -> DataFrame:
    """``columns`` of ``documents`` (all by default) with a struct ``mix``: size, source_size, target and taken, in words.

    ``taken`` counts the words that the mix takes from the document with
    repeats: whole passes of its size, plus its share of the last pass.  A
    null text has size 0 and gives nothing; rows with a null source are one
    source.  The order depends only on doc_id and text, so reruns agree;
    repeated rows stand next to each other.  A column named ``mix`` is
    replaced.
    """
    carried = [c for c in columns or documents.columns if c != "mix"]
    group = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # joins on a plain key, null included
    keyed = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
        group.alias("group"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id").bitwiseAND((1 << 32) - 1).alias("key"),
        F.struct("doc_id", F.xxhash64("text").alias("text")).alias("tie"),
    ).withColumn("range", F.floor(F.col("key") / ((1 << 32) // RANGES)))
    ranges = keyed.groupBy("group", "range").agg(F.sum("size").alias("in_range"))
    sizes = ranges.groupBy("group").agg(F.sum("in_range").alias("source_size"))
    named = sizes.withColumn("source", F.when(F.col("group") != "", F.substring("group", 2, 1 << 30)))
    targets = source_targets(named, weights, most_passes).select(
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("group"), "source_size", "target"
    )
    earlier = W.partitionBy("group").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    places = ranges.select("group", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before")).join(targets, "group")
    inside = W.partitionBy("group", "range").orderBy("key", "tie").rowsBetween(W.unboundedPreceding, -1)
    placed = keyed.join(places, ["group", "range"]).withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - F.col("before") - F.col("inside")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("row.*", F.struct("size", "source_size", "target", taken.cast("long").alias("taken")).alias("mix"))


def mixed_corpus(documents: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: float = 3.0) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with the columns of ``documents``.

    At the end of each source's budget one document is taken in part; its last
    copy holds its first words up to the budget.  Documents without words
    take no budget and are left out.
    """
    mixed = mix_sources(documents, weights, most_passes).where("mix.taken > 0")
    size, taken = F.col("mix.size"), F.col("mix.taken")
    copies = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))))
    words = F.least(size, taken - (F.col("_copy") - 1) * size)
    text = F.col("text")
    leading = F.when(F.length(F.ltrim(F.translate(text, SPACES, " " * len(SPACES)))) < F.length(text), 1).otherwise(0)
    after = F.element_at(F.split(text, r"[\x20\x09-\x0D]+", (words + 1 + leading).cast("int")), -1)
    text = F.when(words == size, text).otherwise(F.left(text, F.length(text) - F.length(after)))
    return copies.withColumn("text", text).select(*documents.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a 5 : 2 : 1 mix of the sources takes from every document."""
    return mix_sources(read_table(spark, folder, "documents"), columns=["doc_id"]).select(F.col("doc_id").cast("long").alias("doc_id"), "mix.*")
