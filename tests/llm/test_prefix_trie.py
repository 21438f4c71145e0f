"""The trie of conversation openings against plain Python, on made-up turns."""

import hashlib
import random
from collections import defaultdict

from kontor.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def plain_trie(talks):
    """``talks``: conv_id to its list of (role, text)."""
    members = defaultdict(list)
    for i in sorted(talks):
        for d in range(len(talks[i]) + 1):
            members[tuple(talks[i][:d])].append(i)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[path]]
        own = (len(members[path]) - 1) * (len(path[-1][1].encode()) if path else 0)
        totals[path] = (sum(n for n, _ in below) or 1, own + sum(s for _, s in below))
    rows = set()
    for path, ids in members.items():
        ends = ",".join(str(i) for i in ids if len(talks[i]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows.add((ids[0], len(path), parent, len(ids), len(children[path]), *totals[path], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def frame(spark, talks):
    rows = [(i, n or None, role, text, "x", "y") for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_trie_of_branching_and_repeated_talks(spark):
    draw = random.Random(3)
    talks = {7 * i: [(draw.choice("ua"), draw.choice(["yes", "nö", ""])) for _ in range(draw.randrange(1, 7))] for i in range(150)}
    talks |= {5000 + i: talks[7] for i in range(40)}  # copies whose ids fall into several blocks
    talks |= {5100: [("u", f"line {i}") for i in range(60)], 5101: [("u", f"line {i}") for i in range(45)] + [("a", "no")]}
    talks[3] = []
    everyone = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = [tuple(r) for r in prefix_trie(frame(spark, talks), everyone).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(talks)


def test_nulls_ties_and_nothing(spark):
    rows = [(1, None, "u", "first", "", ""), (1, 1, "u", None, "", ""), (1, 1, "u", None, "", ""), (2, 5, "u", "first", "", ""), (2, 7, "u", "", "", ""), (None, 1, "u", "lost", "", "")]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == plain_trie({1: [("u", "first"), ("u", ""), ("u", "")], 2: [("u", "first"), ("u", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    single = prefix_trie(spark.createDataFrame(rows[:1], SCHEMA)).collect()
    assert {tuple(r) for r in single} == plain_trie({1: [("u", "first")]})
