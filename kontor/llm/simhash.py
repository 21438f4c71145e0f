"""Near duplicates by SimHash fingerprints and an inverted index over their bytes.

A fingerprint has 64 bits: the majority of each bit over the hashes of all
shingles.  Two fingerprints with at most four differing bits have at least
four of their eight bytes in common, each in its own position.  The index
therefore has one posting list per three positional bytes, for twenty choices
of positions of which every four positions contain one, so any such pair meets
in a list.  There the common bytes of a pair are counted, pairs below four are
dropped, and the others are verified on all bits.

Equal fingerprints are one entry.  A crowded list is replaced by lists with a
fourth common byte, and inside a list a member that has found its group is not
compared again, so large groups of copies do not make all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.near_duplicates import components
from kontor.llm.tables import read_table, written

BITS, BYTES, SEED = 64, 8, 42
#: Most bits in which linked fingerprints differ, and the bytes they then share at least.
MOST_APART = 4
LEAST_SHARED = BYTES - MOST_APART
#: A posting list with more entries is split by a further byte.
CROWDED = 4096
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16


def _covering_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that any four positions contain one.

    The positions are dealt into three parts in a circle; a triple lies in one
    part, or has two positions in a part and one in the next.
    """
    part = {p: p % 3 for p in range(BYTES)}
    kept = []
    for triple in combinations(range(BYTES), 3):
        a, b, c = sorted(part[p] for p in triple)
        if a == b == c or (a == b and c == (a + 1) % 3) or (b == c and a == (b + 1) % 3):
            kept.append(triple)
    return kept


TRIPLES = _covering_triples()


def fingerprint(text: str | None, width: int = 4) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  Shingles count as often as they occur; a text with fewer
    words has its whole sequence as the only one, a text without words has the
    fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(width))) if len(words) >= width else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
    counts = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), COUNTED):
        some = hashes[first : first + COUNTED].view(np.uint8).reshape(-1, BYTES)
        counts += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and fingerprint (a signed 64-bit number) of every row of ``documents``."""

    def worked(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            marks = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(marks.view(np.int64))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(worked, "doc_id long, fingerprint long")


def _byte(position: int) -> Column:
    return F.shiftright("fingerprint", 8 * position).bitwiseAND(255)


def postings(marks: DataFrame) -> DataFrame:
    """key and fingerprint: the lists that each distinct fingerprint of ``marks`` is in.

    Lists with more than CROWDED entries give way to lists with one more byte.
    """
    lists = [F.struct(F.xxhash64(F.lit(n), *map(_byte, t)).alias("key"), F.lit(n).alias("triple")) for n, t in enumerate(TRIPLES)]
    entries = marks.select("fingerprint", F.explode(F.array(*lists)).alias("list")).select("fingerprint", "list.*")
    sizes = written(entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "lists")
    shared = entries.join(sizes, "key")
    further = [
        F.when(~F.col("triple").isin(*[n for n, t in enumerate(TRIPLES) if p in t]), F.xxhash64("key", F.lit(p), _byte(p))) for p in range(BYTES)
    ]
    split = shared.where(F.col("n") > CROWDED).select(F.explode(F.array_compact(F.array(*further))).alias("key"), "fingerprint")
    return shared.where(F.col("n") <= CROWDED).select("key", "fingerprint").union(split)


def linked(one: np.uint64, others: np.ndarray) -> np.ndarray:
    """Which of ``others`` share enough positional bytes with ``one`` and differ in few enough bits."""
    differing = others ^ one
    shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    return (shared >= LEAST_SHARED) & (np.bitwise_count(differing) <= MOST_APART)


def _links_within(members: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join the members of one list as all links among them would."""
    left = np.unique(members)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = linked(one, left)
            for other in left[near]:
                reached.append(other)
                yield one, other
            left = left[~near]


def _links(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of linked fingerprints, from lists that arrive key by key."""

    def worked(batches: Iterator[pa.RecordBatch]):
        held_key, held = None, []

        def pairs(members: list[np.ndarray]) -> pa.RecordBatch:
            found = np.array([p for m in members for p in _links_within(m)], np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_pydict({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_numpy()
            marks = batch.column("fingerprint").to_numpy().view(np.uint64)
            runs = np.split(marks, np.flatnonzero(np.diff(keys)) + 1)
            if held_key == keys[0]:
                held.append(runs.pop(0))
            if runs:
                yield pairs([np.concatenate(held or [marks[:0]]), *(r for r in runs[:-1] if len(r) > 1)])
                held_key, held = keys[-1], [runs[-1]]
        if held:
            yield pairs([np.concatenate(held)])

    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(worked, "a long, b long").distinct()


def simhash_components(documents: DataFrame, width: int = 4) -> DataFrame:
    """Per row of ``documents`` its doc_id, fingerprint and component_id.

    The component is the smallest doc_id reachable over fingerprints that
    differ in at most four bits.  Null and empty texts have the fingerprint
    zero and are linked like any other.  Repeated rows are linked; a row
    without a doc_id has a fingerprint but links nothing and has no component.
    """
    rows = written(fingerprints(documents, width), "fingerprints")
    classes = written(rows.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "classes")
    links = written(_links(postings(classes.select("fingerprint"))), "links")
    named = links.join(classes.select(F.col("fingerprint").alias("a"), F.col("id").alias("one")), "a").join(
        classes.select(F.col("fingerprint").alias("b"), F.col("id").alias("other")), "b"
    )
    groups = components(named.select(F.col("one").alias("a"), F.col("other").alias("b")))
    placed = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("fingerprint", F.coalesce("group", "id").alias("component_id"))
    return rows.join(placed, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and component of every document."""
    found = simhash_components(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
