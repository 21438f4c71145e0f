"""SimHash fingerprints and components against plain Python."""

import random
from itertools import combinations

import xxhash

from kontor.llm import simhash
from kontor.llm.simhash import TRIPLES, document_simhash, fingerprint, simhash_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    root = {i: i for i in marks}
    for a, b in combinations(sorted(marks), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 4 and root[a] != root[b]:
            old, new = sorted((root[a], root[b]))[::-1]
            root = {i: new if r == old else r for i, r in root.items()}
    return root


def test_any_four_positions_contain_a_triple():
    assert len(TRIPLES) == 20
    assert all(any(set(t) <= set(four) for t in TRIPLES) for four in combinations(range(8), 4))


def test_fingerprints_and_components_of_odd_texts(spark, documents, odd_texts, nothing):
    marks = {i: plain_fingerprint(t) for i, t in odd_texts.items()}
    found = {r.doc_id: r for r in simhash_components(documents.union(documents)).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == marks
    assert {i: r.component_id for i, r in found.items()} == plain_components(marks)
    assert simhash_components(nothing).collect() == []
    unnamed = simhash_components(spark.createDataFrame([(None, "a b"), (7, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in unnamed) == [(0, 0), (7, 7)]


def _crowd(draw, n):
    """Invented fingerprints: random ones, and walks of small steps around a few of them."""
    marks = [draw.getrandbits(64) for _ in range(n)]
    for _ in range(n):
        mark = draw.choice(marks)
        for bit in draw.sample(range(64), draw.randrange(1, 6)):
            mark ^= 1 << bit
        marks.append(mark)
    return dict(enumerate(marks))


def test_components_of_fingerprints_match_all_pairs(spark, monkeypatch):
    marks = _crowd(random.Random(5), 250)
    frame = spark.createDataFrame([(i, m - (m >> 63 << 64)) for i, m in marks.items()], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda documents, width: documents)
    want = plain_components(marks)
    assert {r.doc_id: r.component_id for r in simhash_components(frame).collect()} == want
    monkeypatch.setattr(simhash, "CROWDED", 2)  # now most lists are split by a further byte
    assert {r.doc_id: r.component_id for r in simhash_components(frame).collect()} == want


def test_query_over_a_folder(spark, documents, odd_texts, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in document_simhash(spark, str(tmp_path)).collect()}
    marks = {i: plain_fingerprint(t) for i, t in odd_texts.items()}
    root = plain_components(marks)
    assert found == {i: (f"{m:016x}", root[i]) for i, m in marks.items()}


def test_a_long_text_is_counted_in_parts(monkeypatch):
    text = " ".join(f"w{i % 701}" for i in range(3000))
    whole = fingerprint(text)
    monkeypatch.setattr(simhash, "COUNTED", 100)
    assert fingerprint(text) == whole == plain_fingerprint(text)
