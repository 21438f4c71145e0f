"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

Every permutation of the shingle hashes gives two signature values, its
minimum and its maximum, so half as many permutations are evaluated.  Bands of
two permutations (four values) put documents into buckets.

Documents with equal shingle sets are one class from the start; only class
representatives go on.  In every bucket one member is compared with the
others instead of all pairs, and what it links is joined.  Buckets whose members
such rounds leave apart go to one task each with the members' full sets.  There
a matrix product gives all similarities, and only the few links that join groups
come back.  A crowded bucket is first split by a second band that its members share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.pieces import text_slices
from kontor.llm.tables import read_table, written

#: Two documents at the similarity of 0.8 miss all bands once in over a million times.
BANDS, PERMUTATIONS = 28, 2
ROUNDS = 2
#: A bucket with more members that are still apart is split by a further band.
CROWDED = 20_000
#: Rows and columns of the matrices that a task multiplies at once.
ROWS, COLUMNS = 512, 4096
#: A random number for every byte, and an odd factor for every permutation.
_random = np.random.default_rng(20)
BYTES = _random.integers(1 << 62, dtype=np.uint64) ^ _random.integers(1 << 63, size=256, dtype=np.uint64)
FACTORS = _random.integers(1 << 63, size=BANDS * PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(STEP), -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(0, n - 1), base, np.uint64)]), dtype=np.uint64)[:n]


def shingle_sets(texts: list[str], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles of ``width`` words.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  A text with fewer words has its whole sequence as the only
    shingle, a text without words has none.
    """
    data = np.frombuffer("\n".join([*texts, ""]).encode().lower(), np.uint8)
    space = (data == 0x20) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * _powers(STEP, len(data)), dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(t.encode()) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    n = len(words)
    shingles = np.zeros(n, np.uint64)
    for k in range(width):
        shingles[: n - k] = (shingles[: n - k] + words[k:]) * STEP if n > k else shingles[: n - k]
    shingles = _mixed(shingles)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            sets.append(np.unique(shingles[a : b - width + 1]))
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for word in words[a:b]:
                short = (short + word) * STEP
            sets.append(_mixed(short))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Band hashes of each non-empty set: one row per set, one column per band."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    flat = np.concatenate(sets)
    bands = np.zeros((len(sets), BANDS), np.uint64)
    for k, factor in enumerate(FACTORS):
        permuted = flat * factor
        permuted ^= permuted >> np.uint64(32)
        for extreme in (np.minimum, np.maximum):
            bands[:, k // PERMUTATIONS] = _mixed(bands[:, k // PERMUTATIONS] * STEP + extreme.reduceat(permuted, starts))
    return bands


def _shingled(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """doc_ids and shingle sets of Arrow batches, a slice of texts at a time."""
    for batch in batches:
        for first, texts in text_slices(batch.column("text").to_pylist()):
            yield batch.column("doc_id").slice(first, len(texts)), shingle_sets(texts, width)


def _signed(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, and its bands."""

    def worked(batches: Iterator[pa.RecordBatch]):
        for ids, sets in _shingled(batches, width):
            full = [i for i, s in enumerate(sets) if len(s)]
            keys, rows = [""] * len(sets), [[]] * len(sets)
            for i, row in zip(full, signatures([sets[i] for i in full]).view(np.int64) if full else ()):
                own = sets[i]
                keys[i] = f"{int(own.sum(dtype=np.uint64)):016x}{int(np.bitwise_xor.reduce(own * STEP)):016x}{len(own):x}"
                rows[i] = row
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "key": pa.array(keys, pa.string()), "bands": pa.array(rows, pa.list_(pa.int64())),
            })

    return documents.mapInArrow(worked, "doc_id long, n_shingles long, key string, bands array<long>")


def _sets(documents: DataFrame, width: int) -> DataFrame:
    """id and shingles of the documents that have any."""

    def worked(batches: Iterator[pa.RecordBatch]):
        for ids, sets in _shingled(batches, width):
            yield pa.RecordBatch.from_pydict({"id": ids, "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})

    return documents.mapInArrow(worked, "id long, shingles array<long>").where(F.size("shingles") > 0)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full sets are at least ``percent`` % alike.

    Many pairs may share their b, so a's set is joined first and the second
    join has the large side that adaptive execution can split.
    """
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("id").alias("b"), F.col("shingles").alias("other"))
    shared = F.size(F.array_intersect("one", "other"))
    total = F.size("one") + F.size("other")
    sizes = F.least(F.size("one"), F.size("other")) * 100 >= F.greatest(F.size("one"), F.size("other")) * percent
    return pairs.join(one, "a").join(other, "b").where(sizes & (100 * shared >= percent * (total - shared))).select("a", "b")


def joining_links(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the ``groups`` of a bucket's members as far as all links among them would."""
    sizes = np.array([len(s) for s in sets])
    shingles, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1  # a shingle that one member alone has adds nothing
    member = np.repeat(np.arange(len(sets)), sizes)[counts[column] > 1]
    column = shared[column[counts[column] > 1]]
    labels, links = np.unique(groups, return_inverse=True)[1], []
    for first in range(0, len(sets), ROWS):
        common = np.zeros((min(ROWS, len(sets) - first), len(sets)), np.float32)
        for left in range(0, column.max(initial=-1) + 1, COLUMNS):
            inside = (column >= left) & (column < left + COLUMNS)
            matrix = np.zeros((len(sets), min(COLUMNS, column.max() + 1 - left)), np.float32)
            matrix[member[inside], column[inside] - left] = 1
            common += matrix[first : first + ROWS] @ matrix.T
        common = common.astype(np.int64)
        alike = 100 * common >= percent * (sizes[first : first + ROWS, None] + sizes - common)
        for row, near in enumerate(alike, first):
            while (apart := near & (labels != labels[row])).any():
                other = int(np.argmax(apart))
                links.append((row, other))
                labels[labels == labels[other]] = labels[row]
    return links


def _links_in_buckets(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the groups within each bucket; ``members`` has bucket, id, group and shingles."""

    def linked(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        groups = rows.column("group").to_numpy()
        if (groups != groups[0]).any():
            ids = rows.column("id").to_numpy()
            sets = [s.values.to_numpy() for s in rows.column("shingles")]
            found = np.array(joining_links(groups, sets, percent), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_pydict({"a": pa.array(ids[found[:, 0]]), "b": pa.array(ids[found[:, 1]])})

    def worked(batches: Iterator[pa.RecordBatch]):
        bucket, held = None, []
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(buckets)) + 1), len(buckets)]
            for first, end in zip(edges[:-1], edges[1:]):
                if end > first and held and buckets[first] != bucket:
                    yield from linked(held)
                    held = []
                if end > first:
                    bucket = buckets[first]
                    held.append(batch.slice(first, end - first))
        if held:
            yield from linked(held)

    ordered = members.select("bucket", "id", "group", "shingles").repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInArrow(worked, "a long, b long")


def _meeting(grouped: DataFrame) -> DataFrame:
    """Rows of buckets whose members are in several groups, with the bucket's number of members."""
    counts = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("members"))
    return grouped.join(counts.where("low < high").select("bucket", "members"), "bucket")


def _left_apart(grouped: DataFrame) -> DataFrame:
    """bucket, id and group where groups still meet; crowded buckets are split by what else their members share.

    Documents at the similarity of 0.8 share over ten bands on average, so a
    second common band is as good as certain.
    """
    mixed = written(_meeting(grouped), "apart")
    crowded = mixed.where(F.col("members") > CROWDED)
    if crowded.isEmpty():
        return mixed
    other = grouped.select("id", F.col("bucket").alias("other"))
    split = crowded.join(other, "id").where("bucket != other").select(F.xxhash64("bucket", "other").alias("bucket"), "id", "group")
    return mixed.where(F.col("members") <= CROWDED).unionByName(_meeting(split))


def components(links: DataFrame) -> DataFrame:
    """Node and group, the smallest node that its links (a, b) lead to, for all linked nodes."""
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = written(both, "links")
    groups = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("group")), "groups")
    while True:
        near = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        nearer = groups.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        jump = groups.select(F.col("node").alias("group"), F.col("group").alias("further"))
        following = written(nearer.join(jump, "group", "left").select("node", "old", F.least("group", F.coalesce("further", "group")).alias("group")), "groups")
        if not following.where("old != group").limit(1).count():
            return following.select("node", "group")
        groups = following.select("node", "group")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``documents`` its doc_id, n_shingles and component_id.

    The component is the smallest doc_id reachable over links between
    documents whose sets of ``width``-word shingles are at least ``percent`` %
    alike.  Null and empty texts have no shingles and no links.  Repeated
    rows are linked; a null doc_id keeps a null component.  Texts with the same
    doc_id count as one document.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    all_rows = written(_signed(docs, width), "signatures")
    classes = all_rows.where("n_shingles > 0 and doc_id is not null").groupBy("key").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    placed = classes.select("id", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("band", "value").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("bucket")
    buckets = written(placed.join(shared, "bucket"), "buckets")
    # Sets are several times larger than signatures, so only those that will be compared are kept.
    compared = buckets.select(F.col("id").alias("doc_id")).distinct()
    sets = written(_sets(docs.join(compared, "doc_id", "left_semi"), width), "candidates")

    groups, links = buckets.select(F.col("id").alias("node"), F.col("id").alias("group")).distinct(), None
    for number in range(ROUNDS + 1):
        grouped = buckets.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group", F.coalesce("group", "id"))
        if number < ROUNDS:
            chosen = F.min_by(F.struct("id", "group"), F.xxhash64("id", F.lit(number)))
            leaders = grouped.groupBy("bucket").agg(chosen.alias("leader"), F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
            pairs = grouped.join(leaders, "bucket").where("group != leader.group").select(F.col("id").alias("a"), F.col("leader.id").alias("b"))
            found = _linked(pairs.distinct(), sets, percent)
        else:
            found = _links_in_buckets(_left_apart(grouped).join(sets, "id"), percent)
        found = written(found, "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            groups = components(links)
    named = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("key", F.coalesce("group", "id").alias("component"))
    return all_rows.select("doc_id", "n_shingles", "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Of each component of ``documents`` the row with the smallest doc_id.

    Rows without a doc_id are compared, too; one of them stays only where no
    row with a doc_id is alike.  Of rows with the same doc_id and text one
    stays.  Different texts of one doc_id are one document and stay or go together.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))  # after all usual ids
    rows = documents.withColumn("_number", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    found = near_duplicates(rows.select(F.col("_number").alias("doc_id"), "text"), width, percent)
    counted = found.groupBy(F.col("doc_id").alias("_number")).agg(F.max(F.col("doc_id") != F.col("component_id")).alias("gone"), F.count("*").alias("n"))
    several = written(counted.where("gone or n > 1"), "several")
    kept, again = rows.join(several.where("gone"), "_number", "left_anti"), several.where("not gone")
    if not again.isEmpty():  # only these rows are shuffled with their texts
        once = kept.join(again, "_number", "left_semi").dropDuplicates(["_number", "text"])
        kept = kept.join(again, "_number", "left_anti").unionByName(once)
    return kept.select(*documents.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 80 % of their four-word shingles."""
    found = near_duplicates(read_table(spark, folder, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
