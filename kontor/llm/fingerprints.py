"""Document fingerprints by consistent weighted sampling, in plain DataFrame expressions.

A text is a set of words weighted by how often they occur.  For every sample
number, each word draws two gamma variates and a uniform one from its hash
and gets a value that depends on its weight; the smallest value is the
sample.  Two texts share a sample with a chance equal to their generalised
Jaccard similarity (sum of smaller weights over sum of larger ones), so the
share of equal samples estimates it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.tables import read_table

#: Samples are worked out in GROUPS rows of TOGETHER columns for each word.
GROUPS, TOGETHER = 8, 8
SAMPLES = GROUPS * TOGETHER
#: Neighbouring documents are kept together in runs of about so many rows.
RUN, MOST_RUNS = 500, 10_000


def _sample(term: Column, number: Column, log_weights: tuple[Column, ...]) -> list[Column]:
    """The value of one sample for a hashed term, per weight; null where the weight is 0."""
    a = F.xxhash64(term, number)
    b = F.xxhash64(a, number)

    def uniform(bits: Column, shift: int) -> Column:
        return (F.shiftrightunsigned(bits, shift).bitwiseAND((1 << 21) - 1) + F.lit(0.5)) / F.lit(float(1 << 21))

    r = -F.ln(uniform(a, 0) * uniform(a, 21))
    log_c = F.ln(-F.ln(uniform(a, 42) * uniform(b, 0)))
    beta = uniform(b, 21)
    return [log_c - r * (F.floor(w / r + beta) - beta + F.lit(1.0)) for w in log_weights]


def weighted_samples(terms: DataFrame, keys: list[str], weights: list[str]) -> DataFrame:
    """Per ``keys`` one array of SAMPLES values for each weight column.

    ``terms`` holds a row per key and term with the term's hash in ``term``.
    If it is partitioned by some of the keys, no rows move.
    """
    rows = terms.select(*keys, "term", *[F.ln(F.col(w).cast("double")).alias(w) for w in weights], F.explode(F.array(*map(F.lit, range(GROUPS)))).alias("group"))
    values = rows.select(*keys, "group", *[
        value.alias(f"{w}_{i}")
        for i in range(TOGETHER)
        for w, value in zip(weights, _sample(F.col("term"), F.col("group") * TOGETHER + i, tuple(map(F.col, weights))))
    ])
    least = values.groupBy(*keys, "group").agg(*[F.min(f"{w}_{i}").alias(f"{w}_{i}") for w in weights for i in range(TOGETHER)])
    packed = F.struct("group", *[F.array(*[f"{w}_{i}" for i in range(TOGETHER)]).alias(w) for w in weights])
    joined = least.groupBy(*keys).agg(F.sort_array(F.collect_list(packed)).alias("groups"))
    return joined.select(*keys, *[F.flatten(F.col(f"groups.{w}")).alias(w) for w in weights])


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples, from 0 to 1."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.lit(float(SAMPLES))


def as_text(samples: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda v: F.lpad(F.lower(F.hex(F.xxhash64(v).bitwiseAND((1 << 32) - 1))), 8, "0")), "")


def _words(text: Column) -> Column:
    """Words of a text; an empty text has the empty word, so that it has a fingerprint too."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return F.when(F.size(words) > 0, words).otherwise(F.array(F.lit("")))


def with_next_text(documents: DataFrame) -> DataFrame:
    """doc_id and text in runs of neighbouring ids: run, place, guest and next_text.

    The next text is that of the next larger doc_id, after the last that of
    the first.  The ids that cut the runs are read from the table, and the
    first row of each run is also a guest at the end of the run before, so a
    run needs no other one.  A null id comes first; repeated ids are ordered
    by text.  A null text is empty.
    """
    smallest = -(1 << 63)
    docs = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest)).alias("id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    runs = max(1, min(MOST_RUNS, docs.count() // RUN))
    found = docs.agg(F.min("id").alias("first"), F.percentile_approx("id", [k / runs for k in range(runs)], 20 * runs).alias("cuts")).first()
    cuts = sorted({found["first"], *(found["cuts"] or [])} - {None}) or [smallest]

    width = math.isqrt(len(cuts)) + 1  # two short searches instead of one long one
    parts = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    upto = lambda values: F.size(F.filter(values, lambda cut: cut <= F.col("id")))
    part = upto(F.array(*[F.lit(p[0]) for p in parts]))
    own = (part - 1) * width + upto(F.element_at(F.array(*[F.array(*map(F.lit, p)) for p in parts]), part))
    is_cut = F.array_contains(F.element_at(F.array(*[F.array(*map(F.lit, p)) for p in parts]), part), F.col("id"))
    before = F.when(own == 1, len(cuts)).otherwise(own - 1)
    here = F.struct(own.alias("run"), F.lit(False).alias("guest"))
    there = F.struct(before.alias("run"), F.lit(True).alias("guest"))
    placed = docs.withColumn("at", F.explode(F.when(is_cut, F.array(here, there)).otherwise(F.array(here)))).select("id", "text", "at.*")
    order = Window.partitionBy("run").orderBy("guest", "id", "text")
    return placed.select(
        "run", F.row_number().over(order).alias("place"), "guest", F.when(F.col("id") != smallest, F.col("id")).alias("doc_id"), "text",
        F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and its neighbour are.

    The copy has the last quarter of the text replaced by the beginning of the next document.
    """
    texts = with_next_text(read_table(spark, folder, "documents"))
    n_chars = F.length("text")
    patch = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.left("text", n_chars - patch), F.left("next_text", patch))
    both = texts.select("run", "place", "guest", "doc_id", "text", n_chars.cast("long").alias("n_chars"), edited.alias("edited"))
    keys = ["run", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    words = both.select(*keys[:-1], F.unhex(F.sha2("edited", 256)).alias("edited_sha256"), F.explode(F.array(
        F.struct(_words(F.col("text")).alias("words"), F.lit(1).alias("own"), F.lit(0).alias("other")),
        F.struct(_words(F.col("edited")).alias("words"), F.lit(0).alias("own"), F.lit(1).alias("other")),
    )).alias("side")).select(*keys, "side.*").select(*keys, "own", "other", F.explode("words").alias("word"))
    terms = words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.sum("own").alias("own"), F.sum("other").alias("other"))
    prints = weighted_samples(terms, keys, ["own", "other"])
    following = F.lead("own").over(Window.partitionBy("run").orderBy("place"))
    return prints.withColumn("following", F.coalesce(following, F.col("own"))).where(~F.col("guest")).select(
        "doc_id", "n_chars", F.lower(F.hex("edited_sha256")).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"),
    )
