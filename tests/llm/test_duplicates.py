"""Fingerprints, near duplicates and repeated passages against brute force."""

import random
import re
from collections import Counter

import numpy as np

from kontor.llm import near_duplicates as near_duplicates_module
from kontor.llm.fingerprints import with_next_text
from kontor.llm.near_duplicates import keep_one_of_each, near_duplicates
from kontor.llm.repeats import remove_repeats, without_repeats
from kontor.llm.run_index import RunIndex

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def components(texts, width=5):
    sets, root = {i: shingles(t, width) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]))[::-1]
                root = {i: new if r == old else r for i, r in root.items()}
    return root


def test_near_duplicates(documents, odd_texts, nothing):
    found = {r.doc_id: r.component_id for r in near_duplicates(documents).collect()}
    assert found == components(odd_texts)
    assert {r.doc_id for r in keep_one_of_each(documents).collect()} == set(found.values())
    assert near_duplicates(nothing).collect() == []


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (None, two + " end"), (4, three), (4, "another text"), (5, ""), (6, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    named = [(r.doc_id, r.text) for r in kept if r.doc_id]
    assert sorted(named) == [(1, one), (4, "another text"), (4, three), (5, ""), (6, "")]
    assert [r.text in (two, two + " end") for r in kept if r.doc_id is None] == [True]


def test_chain_of_changed_copies_is_one_component(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(10**6)}" for _ in range(200)]
    texts = {0: " ".join(words)}
    for i in range(1, 40):
        words[5 * i % 200] = f"new{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == components(texts)


def test_groups_of_near_copies_match_all_pairs(spark, monkeypatch):
    """Copies of a few texts with up to a quarter of the words changed, so many pairs lie near the limit."""
    draw, texts = random.Random(9), {}
    for base in range(3):
        words = [f"w{base}x{draw.randrange(300)}" for _ in range(120)]
        for _ in range(70):
            first, n = draw.randrange(90), draw.randrange(30)
            texts[len(texts)] = " ".join([*words[:first], *(f"n{draw.randrange(10**6)}" for _ in range(n)), *words[first + n :]])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    want = components(texts)
    assert len(set(want.values())) > 3
    for crowded in (near_duplicates_module.CROWDED, 5):  # with the second, most buckets are split
        monkeypatch.setattr(near_duplicates_module, "CROWDED", crowded)
        assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == want


def without(texts, length=50):
    seen, left = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        strings = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(length)}
        seen.update(strings)
        left[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return left


def test_repeated_passages(documents, odd_texts, nothing):
    rows = remove_repeats(documents, as_bytes=True).collect()
    assert {r.doc_id: bytes(r.kept.text) for r in rows} == without({i: t for i, t in odd_texts.items()})
    assert {4, 5, 9} <= {r.doc_id for r in without_repeats(documents).collect()} and 10 not in {r.doc_id for r in without_repeats(documents).collect()}
    assert remove_repeats(nothing).collect() == []


def test_passages_with_many_surroundings_and_repeated_ids(spark):
    """One long phrase between texts that differ, partly repeat each other, or belong to one document's two rows."""
    draw, phrase = random.Random(3), "a phrase of more than twenty bytes "
    ends = ["".join(draw.choices("abcdef ", k=draw.randint(5, 45))) for _ in range(12)]
    texts = {i: draw.choice(ends) + phrase + draw.choice(ends) + draw.choice(("", phrase * 3)) for i in range(150)}
    rows = [(i, t, "one", "two") for i, t in texts.items()] + [(0, texts[0], "one", "two"), (None, texts[1], "one", "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, marks string").repartition(5)
    found = remove_repeats(docs, as_bytes=True).collect()
    want = without(texts)
    assert sorted((r.doc_id, bytes(r.kept.text)) for r in found if r.doc_id is not None) == sorted([*want.items(), (0, want[0])])
    assert [bytes(r.kept.text).decode() for r in found if r.doc_id is None] == [texts[1]]
    left = without_repeats(docs)
    assert left.columns == docs.columns and {(r.kept, r.marks) for r in left.collect()} == {("one", "two")}


def test_no_task_takes_all_documents_of_a_passage(documents):
    """A window would bring all rows of one anchor into one task."""
    assert "Window" not in remove_repeats(documents)._jdf.queryExecution().toString()


def test_run_index_finds_the_longest_matches():
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab", k=draw.randint(1, 30))).encode() for _ in range(12)]
    index = RunIndex(texts, 8)
    lengths, _ = index.matching_statistics([b"abbabababaabbbaz"])
    query = b"abbabababaabbbaz"
    for i, found in enumerate(lengths[0]):
        assert found == max((k for k in range(1, 9) if i + k <= len(query) and any(query[i : i + k] in t for t in texts)), default=0)


def test_run_index_keeps_kinds_apart():
    index = RunIndex([b"abcabd", b"xyzxyz"], 4, np.array([0, 1]))
    lengths, _ = index.matching_statistics([b"cabd", b"cabd", b"xyzx"], np.array([0, 1, 1]))
    assert lengths.tolist() == [[4, 3, 2, 1], [0, 0, 0, 0], [4, 3, 2, 1]]


def test_fingerprint_agreement_estimates_weighted_jaccard(spark):
    from pyspark.sql import functions as F

    from kontor.llm.fingerprints import likeness, weighted_samples

    draw = random.Random(2)
    errors = []
    rows, exact = [], {}
    for pair in range(60):
        one, other = (Counter(draw.choices(range(40), k=80)) for _ in range(2))
        exact[pair] = sum((one & other).values()) / sum((one | other).values())
        rows += [(pair, t + 1000 * pair, one[t], other[t]) for t in one | other]
    terms = spark.createDataFrame(rows, "pair int, term long, one int, other int").withColumn("term", F.xxhash64("term"))
    for r in weighted_samples(terms, ["pair"], ["one", "other"]).select("pair", likeness(F.col("one"), F.col("other")).alias("near")).collect():
        errors.append(r.near - exact[r.pair])
    assert abs(sum(errors) / len(errors)) < 0.03


def test_next_text_follows_the_ids(documents, odd_texts, nothing):
    order = sorted(odd_texts)
    following = dict(zip(order, order[1:] + order[:1]))
    rows = with_next_text(documents).where("not guest").collect()
    assert {r.doc_id: r.next_text for r in rows} == {i: odd_texts[n] or "" for i, n in following.items()}
    assert with_next_text(nothing).collect() == []
