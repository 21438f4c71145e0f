"""Quality rules, source mix, licence scan and toxicity on small built rows."""

import re
from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from kontor.llm.licenses import PHRASES, scan_licenses
from kontor.llm.mixing import mix_sources, mixed_corpus, source_targets, word_count
from kontor.llm.quality import keep_good_documents, quality_measures
from kontor.llm.toxicity import fit_toxicity, forward_backward, labelled_texts, score_toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(words):
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i : i + 8])].append(i)
    return len({j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)})


def test_quality_counts_by_hand(documents, odd_texts):
    for row in quality_measures(documents).collect():
        text = odd_texts[row.doc_id] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), repeated(words))
        assert (q.n_symbols, q.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_clean_prose_stays(spark, nothing):
    prose = "The committee met in the old library and agreed that a new report on the state of the river was needed for the town by the spring."
    docs = spark.createDataFrame([(1, prose), (2, "BUY NOW!! " * 50), (3, None)], "doc_id long, text string")
    assert [r.doc_id for r in keep_good_documents(docs).collect()] == [1]
    assert keep_good_documents(nothing).collect() == []


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1), ("d", 1000), (None, 5)], "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sizes).collect()}
    assert found["a"] == 300 and found["b"] == 30 and found["c"] == 3 and found[None] == 15
    assert abs(sum(found.values()) - 1116) < 1e-6


def test_mix_takes_the_budget_to_the_word(documents, odd_texts, nothing):
    rows = mix_sources(documents).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.mix.size == len(WORDS.findall(odd_texts[r.doc_id] or "")) and r.mix.taken <= 3 * r.mix.size and r.group == "g"
        taken[r.source] += r.mix.taken
        target[r.source] = r.mix.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in taken)
    copies = mixed_corpus(documents).groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()
    assert {r.source: r.n for r in copies} == {s: n for s, n in taken.items() if n}
    assert mix_sources(nothing).collect() == []


def test_license_places(spark, nothing):
    notice = "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated documentation files"
    docs = spark.createDataFrame([(1, "Under the MIT License; under the mit-license"), (2, "under the mit license"), (3, notice), (4, None)], "doc_id long, text string")
    found = {r.doc_id: [(m.label, m.start) for m in r.licenses] for r in scan_licenses(docs).collect()}
    assert found == {1: [("mit", 0), ("mit", 4)], 2: [], 3: [("mit", 0)], 4: []}
    assert scan_licenses(nothing, PHRASES).collect() == []


def test_licenses_that_are_only_named(spark):
    """The statements are made up for the test."""
    texts = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
        "You may redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": ["gpl"],
        "Licensed under the GNU Lesser General Public License": ["lgpl"],
        "Under the Mozilla Public License, version 2.0": ["mpl-2"],
        "Under the Mozilla Public License 1.1": ["mpl"],
        "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
        "Licensed under CC BY 4.0, not CC BY-NC 4.0": ["cc-by", "cc-by-nc"],
        "the general public of the town": [],
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: [m.label for m in r.licenses] for r in scan_licenses(docs).collect()} == texts


def test_notice_whose_rarest_words_are_changed(spark):
    """The changed notice is made up for the test; no file has the words that it replaces."""
    notice = "Permission is hereby granted, free of charge, to any person getting a copy of this software and related manual files"
    docs = spark.createDataFrame([(notice,), ("a quiet day by the lake",)], "text string")
    assert [[(m.label, m.start) for m in r.licenses] for r in scan_licenses(docs).orderBy("text").collect()] == [[("mit", 0)], []]


def test_toxic_words_are_found_in_unseen_texts(spark, nothing):
    """The insults are invented words."""
    plain = [f"the river number {i} runs past the town and the hills near field {i * 7}" for i in range(60)]
    rows = [(f"{t} you today and again indeed", 0) for t in plain] + [(f"{t} you grobnik and zurfel indeed", 1) for t in plain]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    text = "a quiet day by the lake, you grobnik"
    docs = spark.createDataFrame([(1, text), (2, "a quiet day by the lake"), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
    assert found[1].score > 0.5 > max(found[2].score, found[3].score)
    assert text[found[1].spans[0].start : found[1].spans[0].end] == "grobnik"
    assert score_toxicity(nothing, model).collect() == []


def test_chances_match_full_enumeration():
    draw = np.random.default_rng(3)
    links = np.exp(draw.standard_normal((2, 2)))
    scores = [draw.standard_normal(n) * 2 for n in (3, 0, 5, 1, 5)]
    chances, neighbours = forward_backward(scores, links)
    expected = np.zeros((2, 2))
    for own, found in zip(scores, chances):
        total, toxic, pairs = 0.0, np.zeros(len(own)), np.zeros((2, 2))
        for states in product((0, 1), repeat=len(own)):
            weight = np.exp(sum(s * x for s, x in zip(states, own))) * np.prod([links[a, b] for a, b in zip(states, states[1:])])
            total, toxic = total + weight, toxic + weight * np.array(states)
            for a, b in zip(states, states[1:]):
                pairs[a, b] += weight
        assert np.allclose(found, toxic / total)
        expected += pairs / total
    assert np.allclose(neighbours, expected)


def test_labelled_texts_are_drawn_by_id(spark):
    documents = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(3, "again"), (None, "none")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(90, 1), (41, None)], "doc_id long, toxic int")
    few = labelled_texts(documents, labels, rows=5).collect()
    assert {r.toxic for r in few} == {0, 1} and len(few) <= 11 and all(int(r.text.split()[1]) % 2 == r.toxic for r in few if r.text != "again")
    assert labelled_texts(documents, labels).count() == 41
