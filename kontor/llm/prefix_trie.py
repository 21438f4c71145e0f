"""Conversations as a trie of shared openings, with totals of every subtree.

A node stands for one sequence of first turns; the conversations that start
with it are its members.  Totals over subtrees come from a centroid
decomposition: every round splits each tree at the node below which over half
of it hangs, adds up what that node carries and hands the sum to the nodes on
the way from it to the top of the tree.  A tree at least halves per round, so a
conversation of a hundred thousand turns takes no more rounds than a bushy
tree of that size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.tables import written
from kontor.operators.ordering import with_running_sum

#: Conversation ids are joined to text in blocks of so many consecutive numbers.
ID_BLOCK = 1024
NODE = "decimal(38,0)"


def _mark(*columns: str) -> Column:
    """A number of 96 random bits for the given values; sums of them tell sequences apart."""
    high, low = (F.xxhash64(F.lit(n), *columns).cast(NODE) for n in range(2))
    return (high * F.lit(1 << 32).cast("decimal(10,0)") + F.pmod(low, F.lit(1 << 32))).cast(NODE)


def opening_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every opening of every conversation: conv_id, depth, node, parent, size, turns.

    ``node`` is the same number for equal openings, ``size`` the bytes of its
    last text, ``turns`` the length of the conversation.  Both running sums are
    split within a conversation, so one that holds most turns is no hot spot.
    """
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    said = said.select("conv_id", "turn", _mark("role", "text").alias("said"), F.octet_length("text").cast("long").alias("size"), F.lit(1).alias("one"))
    placed = with_running_sum(said, "conv_id", [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("said")], "one", "depth")
    marked = placed.select("conv_id", F.col("depth").cast("long").alias("depth"), "size", _mark("depth", "said").alias("mark"))
    paths = written(with_running_sum(marked, "conv_id", [F.col("conv_id"), F.col("depth")], "mark", "node"), "openings")
    paths = paths.select("conv_id", "depth", F.col("node").cast(NODE).alias("node"), (F.col("node") - F.col("mark")).cast(NODE).alias("parent"), "size")
    lengths = paths.select("conv_id", "depth")
    if conversations is not None:
        lengths = lengths.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long")))
    lengths = written(lengths.groupBy("conv_id").agg(F.max("depth").alias("turns")), "conversations")
    no_long, no_node = F.lit(0).cast("long"), F.lit(None).cast(NODE)
    roots = lengths.select("conv_id", no_long.alias("depth"), F.lit(0).cast(NODE).alias("node"), no_node.alias("parent"), no_long.alias("size"))
    return written(paths.union(roots).join(lengths, "conv_id"), "paths")


def subtree_totals(forest: DataFrame, trails: DataFrame, values: list[str]) -> DataFrame:
    """node and the sum of each of ``values`` over the node and all below it.

    ``forest`` has node, conv_id (one whose opening the node is), depth, weight
    (falling from parent to child) and ``values``; a node's parent is in it,
    too.  ``trails`` holds the openings (conv_id, depth, node, parent) of those
    conversations.  Every tree starts at depth 0.
    """
    tops = trails.where("depth = 0").select("conv_id", F.col("node").alias("top"))
    own = [F.col(v).alias(f"own_{v}") for v in values]
    none_yet = [F.lit(0).cast("long").alias(v) for v in values]
    state = written(forest.join(tops, "conv_id").select("node", "conv_id", "depth", "weight", "top", *own, *none_yet), "trees")
    finished = []
    while not state.isEmpty():
        whole = state.groupBy("top").agg(F.max("weight").alias("whole"))
        heavy = state.join(whole, "top").where("2 * weight > whole")
        centre = F.min_by(F.struct("node", "conv_id", "depth", "weight"), "weight").alias("centre")
        centres = written(heavy.groupBy("top").agg(centre), "centres")

        # A conversation that goes on below the centre goes through one of its children.
        onward = trails.join(centres, F.col("parent") == F.col("centre.node")).select("top", "conv_id", F.col("node").alias("child"))
        below = F.col("child").isNotNull() & (F.col("depth") > F.col("centre.depth"))
        is_centre = F.col("node") == F.col("centre.node")
        split = written(
            state.join(centres, "top").join(onward, ["top", "conv_id"], "left")
            .withColumn("piece", F.when(below, F.col("child")).when(~is_centre, F.col("top"))).withColumn("carried", below | is_centre).drop("child"),
            "split",
        )

        carried = split.where("carried").groupBy("top").agg(*[F.sum(f"own_{v}").alias(f"more_{v}") for v in values])
        upward = centres.select("top", F.col("centre.conv_id").alias("conv_id"), F.col("centre.depth").alias("lowest")).join(trails, "conv_id")
        upward = upward.where("depth <= lowest").join(carried, "top").select("top", "node", *[f"more_{v}" for v in values])
        added = split.join(upward, ["top", "node"], "left")
        on_the_way = F.col(f"more_{values[0]}").isNotNull()
        state = written(
            added.select(
                "node", "conv_id", "depth", (F.col("weight") - F.when(on_the_way, F.col("centre.weight")).otherwise(0)).alias("weight"),
                F.col("piece").alias("top"), *[f"own_{v}" for v in values], *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values],
            ),
            "trees",
        )
        finished.append(state.where("top is null").select("node", *values))
        state = state.where("top is not null")
    totals = forest.select("node", *values).limit(0)
    for part in finished:
        totals = totals.union(part)
    return totals


def _id_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its conv_ids, ascending and joined by commas.

    The digest of a list has to be taken in order; the ids arrive as blocks of
    text, so memory stays small however many there are.
    """
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(F.array_sort(F.collect_set("conv_id")).alias("ids"))
    texts = blocks.select(F.col("node").cast("string").alias("node"), "block", F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"))

    def worked(batches: Iterator[pa.RecordBatch]):
        current, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == current:
                    digest.update(b"," + ids.encode())
                    continue
                if current is not None:
                    nodes.append(current)
                    digests.append(digest.hexdigest())
                current, digest = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes, pa.string()), "ends_sha256": pa.array(digests, pa.string())})
        if current is not None:
            yield pa.RecordBatch.from_pydict({"node": [current], "ends_sha256": [digest.hexdigest()]})

    found = texts.repartition("node").sortWithinPartitions("node", "block").mapInArrow(worked, "node string, ends_sha256 string")
    return found.select(F.col("node").cast(NODE).alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie that the conversations in ``turns`` form.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``,
    null first, equal ones by a hash of role and text.  A null role or text is
    empty, rows without a conv_id are left out, repeated rows are turns of their
    own.  ``conversations`` may name further conv_ids without turns.  The root
    is the empty opening of all conversations; no conversations give no rows.

    Per node: conv_id, its smallest member; depth; parent_conv_id; n_convs,
    members; n_children; n_leaves, childless nodes of its subtree; saved_tokens,
    the bytes of text that storing each node of the subtree once saves;
    ends_sha256, a digest of the members that end here.
    """
    paths = opening_paths(turns, conversations)
    nodes = written(
        paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.count("*").alias("n_convs"),
            F.max("size").alias("size"), F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"),
        ),
        "nodes",
    )
    # From an opening that one conversation alone has, a single line leads to a single leaf and nothing is saved.
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.count(F.when(F.col("n_convs") == 1, 1)).alias("lone")
    )
    shared = written(nodes.where("n_convs > 1").join(children, "node", "left"), "shared")
    leaves = F.when(F.col("n_children").isNull(), 1).otherwise(F.col("lone")).cast("long").alias("n_leaves")
    forest = shared.select("node", "conv_id", "depth", "weight", leaves, ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    trails = paths.select("conv_id", "depth", "node", "parent").join(forest.select("conv_id").distinct(), "conv_id", "left_semi")
    trails = written(trails.join(forest.select("node"), "node", "left_semi").select("conv_id", "depth", "node", "parent"), "trails")
    totals = subtree_totals(forest, trails, ["n_leaves", "saved_tokens"])

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _id_digests(paths.where("depth = turns").select("node", "conv_id"))
    zero = F.lit(0).cast("long")
    return (
        nodes.join(parents, "parent", "left").join(children, "node", "left").join(totals, "node", "left").join(ends, "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
            F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"), F.coalesce("saved_tokens", zero).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
