"""Byte-pair encoding and decoding with an automaton over tokens.

The merges of a vocabulary are compiled into a deterministic automaton that
accepts exactly the token sequences which the merges produce.  Its states are
the last token read; it starts with one arc per byte everywhere, and every
merge (left, right) adds one gadget:

* the state of ``left`` loses its arc labelled ``right`` from now on;
* the state of the merged token starts as a copy of the state of ``right``;
* an arc labelled with the merged token goes wherever ``left`` has one now.

Copies are kept as references with the time at which they were made, so the
automaton takes a few numbers per merge and its arcs are worked out, and
remembered, when text first asks for them.

Each prefix of a word has one correct token sequence, so encoding carries one
state per byte position, and decoding writes the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.pieces import PieceTable, encode_texts, text_slices
from kontor.llm.tables import read_table

NEVER = 1 << 60
#: Arcs that a task remembers before it starts anew.
REMEMBERED_ARCS = 4_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """Encodes pre-split words and decodes ids for a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if set(token) <= set(letters)}
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        for content in self.specials:
            vocabulary.pop(content.encode(), None)
        size = 1 + max([*vocabulary.values(), *self.specials.values()])
        self.labels = [b""] * size
        for token, i in vocabulary.items():
            self.labels[i] = token
        for content, i in self.specials.items():
            self.labels[i] = content.encode()

        self.size = size
        self.cut: dict[int, int] = {}
        self.copied_state: list[int] = [-1] * size
        self.copied_arc: list[int] = [-1] * size
        self.made = [-1] * size
        for time, pair in enumerate(spec["model"]["merges"]):
            left, right = (bytes(letters[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self._add_gadget(time, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.arcs: dict[int, bool] = {}

        #: Every beginning of a token, with the token's id or -1.
        self.starts: dict[bytes, int] = {}
        for token in vocabulary:
            for k in range(1, len(token)):
                self.starts.setdefault(token[:k], -1)
            self.starts[token] = vocabulary[token]

    def _add_gadget(self, time: int, left: int, right: int, merged: int) -> None:
        if self.made[merged] >= 0:
            raise ValueError("two merges make the same token; such a vocabulary has no automaton of this kind")
        self.cut[left * self.size + right] = time
        self.copied_state[merged] = right
        self.copied_arc[merged] = left
        self.made[merged] = time

    def _arc(self, state: int, label: int) -> bool:
        """Whether the arc was there when the last gadget had been added."""
        label_until = NEVER
        while label >= 0:
            token, until = state, NEVER
            while token >= 0:
                time = self.cut.get(token * self.size + label, NEVER)
                # A state is copied before the merge's own cut, an arc after it.
                if time < until and time <= label_until and time < NEVER:
                    return False
                until, token = self.made[token], self.copied_state[token]
            label_until, label = self.made[label], self.copied_arc[label]
        return True

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        if word in self.specials:
            return [self.specials[word]]
        data = word.encode()
        if (whole := self.starts.get(data, -1)) >= 0 and len(data) == 1:
            return [whole]
        n, starts, arcs, size = len(data), self.starts, self.arcs, self.size
        state, back = [-1] * (n + 1), [0] * (n + 1)
        for i in range(n):
            here = state[i]
            if i and here < 0:
                continue
            for j in range(i + 1, n + 1):
                label = starts.get(data[i:j])
                if label is None:
                    break
                if label < 0 or state[j] >= 0:
                    continue
                if i:
                    key = here * size + label
                    found = arcs.get(key)
                    if found is None:
                        found = arcs[key] = self._arc(here, label)
                    if not found:
                        continue
                state[j], back[j] = label, i
        ids, at = [], n
        while at:
            ids.append(state[at])
            at = back[at]
        return ids[::-1]

    def encode_many(self, words: list[str]) -> list[list[int]]:
        if len(self.arcs) > REMEMBERED_ARCS:
            self.arcs.clear()
        return [self.encode(w) for w in words]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@cache
def automaton(path: str) -> tuple[MergeAutomaton, PieceTable]:
    compiled = MergeAutomaton(path)
    return compiled, PieceTable(compiled.encode_many)


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``documents`` with their token ids in a column ``ids`` (an existing one is replaced).

    A null or empty text has no ids.  Special strings inside a text become
    their own token, as in the library.  Tasks read the vocabulary file at
    ``tokenizer_path``.
    """
    kept = documents.drop("ids")
    schema = kept.select("*", F.array().cast("array<int>").alias("ids")).schema

    def encoded(batches):
        compiled, table = automaton(tokenizer_path)
        for batch in batches:
            for first, texts in text_slices(batch.column("text").to_pylist()):
                ids, bounds = encode_texts(texts, table, tuple(compiled.specials))
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, "ids"])

    return kept.mapInArrow(encoded, schema)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows with ``decoded``, the text that their ``ids`` stand for; null ids give an empty text."""
    kept = encoded.drop("decoded")
    schema = kept.select("*", F.lit("").alias("decoded")).schema

    def decoded(batches):
        compiled, _ = automaton(tokenizer_path)
        for batch in batches:
            texts = [compiled.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(decoded, schema)


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document its number of ids and digests of the ids and of the text decoded from them.

    The digests are taken where the ids are made, so no ids leave the task.
    """

    def digests(batches):
        compiled, table = automaton(tokenizer_path)
        names = [str(i) for i in range(compiled.size)]
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, texts in text_slices(batch.column("text").to_pylist()):
                ids, bounds = encode_texts(texts, table, tuple(compiled.specials))
                rows = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.slice(first, len(texts)),
                    "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(",".join(map(names.__getitem__, r)).encode()).hexdigest() for r in rows], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(compiled.decode(r).encode()).hexdigest() for r in rows], pa.string()),
                })

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document with the byte-level BPE vocabulary in TOKENIZER_DIR."""
    return round_trip(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
