"""Finds licence notices in files with a positional index of rare licence words.

The index maps each word of the notice templates to the templates and offsets
where it stands.  How rare a word is, is counted over all files.  Of each
template the rarest words are looked up, one more than may differ, so every
match has one of them in place.  A posting says where its template would begin.
A place counts when enough of the template's words stand where they should
and every key phrase of the template stands there word for word.

Many files only name their licence, so the names are templates, too.  A name
inside a longer match says nothing new, or names another licence, and is left out.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.tables import read_table

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MATCHES = "array<struct<label:string,name:string,start:long,share:double>>"


class Template(NamedTuple):
    """A notice in lower-case words: ``keys`` must stand word for word, of all words at least ``share`` in place."""

    name: str
    label: str
    text: str
    keys: tuple[str, ...]
    share: float = 0.8
    is_name: bool = False


def phrase(name: str, label: str, text: str) -> Template:
    """A template that counts only where all of its words stand."""
    return Template(name, label, text, (text,), 1.0)


def names(label: str, *texts: str) -> tuple[Template, ...]:
    """Names of one licence; each counts where all of its words stand outside longer matches."""
    return tuple(Template("name-" + text.replace(" ", "-"), label, text, (text,), 1.0, True) for text in texts)


PHRASES = (
    phrase("phrase-mit", "mit", "under the mit license"),
    phrase("phrase-apache-2", "apache-2", "apache license version 2"),
    phrase("phrase-cc-by-nc", "cc-by-nc", "cc by nc"),
)
#: Opening words of widespread notices, with the words that tell them apart.
NOTICES = (
    Template("notice-mit", "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge",)),
    Template("notice-isc", "isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Template("notice-bsd", "bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms",)),
    Template("notice-gpl", "gpl", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("gnu general public license",)),
    Template("notice-lgpl", "lgpl", "redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", ("gnu lesser general public license",)),
    Template("notice-mpl-2", "mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2",)),
    Template("notice-cc-by", "cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4",)),
    Template("notice-unlicense", "unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)
#: cc-by-nc stands for all non-commercial ones, as its phrase does.
NAMES = (
    *names("gpl", "gnu general public license", "gnu gpl", "under the gpl"),
    *names("lgpl", "gnu lesser general public license", "gnu library general public license", "gnu lgpl", "under the lgpl"),
    *names("mpl", "mozilla public license"),
    *names("mpl-2", *(f"mozilla public license {v}" for v in ("2", "v2", "v 2", "version 2")), "mpl 2 0"),
    *names("cc-by", "creative commons attribution", *(f"cc by {v}" for v in ("1 0", "2 0", "2 5", "3 0", "4 0", "license"))),
    *names("cc-by-sa", "cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike"),
    *names("cc-by-nd", "cc by nd", *(f"creative commons attribution {w}" for w in ("noderivs", "noderivatives", "no derivs", "no derivatives"))),
    *names("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution non commercial"),
    *names("cc0", "cc0"),
)


def file_words(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").encode().lower())  # bytes.lower() changes A-Z only


class LicenseIndex:
    """Postings of the rarest words of each template."""

    def __init__(self, templates: Sequence[Template], rarity: dict[str, float]):
        self.templates = [(t, t.text.encode().split()) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (template, words) in enumerate(self.templates):
            may_differ = len(words) - math.ceil(template.share * len(words))
            rare = sorted(set(words), key=lambda w: (-rarity.get(w.decode(), 0.0), w))[: may_differ + 1]
            for offset, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((number, offset))

    def places(self, words: list[bytes]) -> list[tuple[str, str, int, float]]:
        """Label, template, first word and share of words in place, for each place where a template stands."""
        found = {(n, i - offset) for i, word in enumerate(words) if word in self.postings for n, offset in self.postings[word]}
        matches, reached = [], 0
        for number, start in sorted(found, key=lambda x: (x[1], -len(self.templates[x[0]][1]), x[0])):
            template, expected = self.templates[number]
            if template.is_name and start + len(expected) <= reached:
                continue
            here = words[max(0, start) : max(0, start + len(expected))]
            in_place = sum(a == b for a, b in zip(here, expected[max(0, -start) :]))
            if in_place < template.share * len(expected):
                continue
            line = b" " + b" ".join(here) + b" "
            if all(b" " + key.encode() + b" " in line for key in template.keys):
                matches.append((template.label, template.name, max(0, start), in_place / len(expected)))
                reached = max(reached, start + len(expected))
        return matches


def word_rarity(files: DataFrame, words: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency of each of ``words`` over all files; one number a word comes to the driver."""
    wanted = {w.encode() for w in words}

    def seen(batches: Iterator[pa.RecordBatch]):
        counts: dict[bytes, int] = defaultdict(int)
        total = 0
        for batch in batches:
            total += batch.num_rows
            for text in batch.column("text").to_pylist():
                for word in wanted.intersection(file_words(text)):
                    counts[word] += 1
        names = ["", *(w.decode() for w in counts)]
        yield pa.RecordBatch.from_pydict({"word": pa.array(names), "n": pa.array([total, *counts.values()], pa.int64())})

    rows = files.select("text").mapInArrow(seen, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r["word"]: r["n"] for r in rows}
    total = found.pop("", 0)
    return {w: math.log((1 + total) / (1 + found.get(w, 0))) for w in words}


def scan_licenses(files: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES + NAMES) -> DataFrame:
    """``files`` with n_words and licenses, the places where a template stands, in order.

    Words are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased; start counts them from 0.  A null text has no words and no
    places.  Columns of these two names are replaced, all others stay.
    """
    kept = files.drop("n_words", "licenses")
    rarity = word_rarity(kept, sorted({w for t in templates for w in t.text.split()}))
    schema = kept.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(MATCHES).alias("licenses")).schema
    kind = pa.list_(pa.struct([("label", pa.string()), ("name", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))

    def scanned(batches: Iterator[pa.RecordBatch]):
        index = LicenseIndex(templates, rarity)
        for batch in batches:
            n_words, places = [], []
            for text in batch.column("text").to_pylist():
                words = file_words(text)
                n_words.append(len(words))
                places.append([dict(zip(("label", "name", "start", "share"), m)) for m in index.places(words)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n_words, pa.int64()), pa.array(places, kind)], names=[*batch.schema.names, "n_words", "licenses"]
            )

    return kept.mapInArrow(scanned, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    base = F.filter("licenses", lambda m: m["name"].isin([t.name for t in PHRASES]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["start"])
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
