"""Token counts per document, without making the token ids of any document.

A byte-level BPE never merges across pre-tokens, so a document has as many
tokens as its pre-tokens have together.  Documents are worked on in slices of
a few million characters:

* one pass gives each slice's vocabulary, its distinct pre-tokens, dealt into
  bins by their hash.  Equal pre-tokens of the whole corpus meet in one bin,
  where each is tokenized once;
* a second pass gives each slice's profile, the frequencies of its
  pre-tokens per document as packed numbers;
* the counts go back to their slice, and the products are summed.

A slice sends one row per bin, so a word that stands in every document is no
heavier than one entry per slice, and no text moves.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.packing import packed, unpacked
from kontor.llm.pieces import library_table, split_pieces, text_slices
from kontor.llm.tables import read_table

VOCABULARY = "slice binary, bin int, sizes binary, pieces binary"
PROFILE = "slice binary, doc_ids array<long>, n_bytes array<long>, ends array<int>, which binary, times binary"


def _parts(data: pa.Buffer, ends: np.ndarray) -> pa.Array:
    """``data`` cut into one binary value per end."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), data])


def _sliced(batches: Iterator[pa.RecordBatch], specials: tuple[str, ...], bins: int):
    """Each slice's key, document ids, texts, pre-tokens, and the bins of its distinct pre-tokens.

    The key is a digest of the distinct pre-tokens, so both passes give it the
    same one wherever they run, and slices with one vocabulary may share it.
    """
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for first, texts in text_slices(batch.column("text").to_pylist()):
            pieces, bounds = split_pieces(texts, specials)
            names = pieces.dictionary.cast(pa.large_binary()).to_pylist()
            key = hashlib.blake2b(b"".join(names), digest_size=16)
            key.update(np.fromiter(map(len, names), np.int64, len(names)).tobytes())
            into = np.fromiter(map(zlib.crc32, names), np.int64, len(names)) % bins
            yield key.digest(), ids[first : first + len(texts)], texts, pieces, bounds, into


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of each row of ``documents``.

    ``documents`` needs an integer doc_id and a text, and must give the same
    rows in the same order when read twice, as stored tables do; a slice that
    differs stops the job.  Null and empty texts have no tokens.  Repeated
    rows and null ids are counted row by row; other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Several bins for each task of the shuffle, so that tasks get about equally many.
    bins = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def vocabulary(batches):
        _, specials = library_table(tokenizer_path)
        for key, _, _, pieces, _, into in _sliced(batches, specials, bins):
            if not len(into):
                continue
            order = np.argsort(into, kind="stable")
            names = pieces.dictionary.take(pa.array(order))
            ends = np.frombuffer(names.buffers()[1], np.int64)[: len(names) + 1]
            used, edges = np.unique(into[order], return_index=True)
            edges = np.append(edges, len(order))
            yield pa.RecordBatch.from_arrays([
                pa.array([key] * len(used), pa.binary()), pa.array(used, pa.int32()),
                _parts(pa.py_buffer(np.diff(ends).astype(np.int32)), 4 * edges), _parts(names.buffers()[2], ends[edges]),
            ], names=["slice", "bin", "sizes", "pieces"])

    def counted(batches):
        table, _ = library_table(tokenizer_path)
        for batch in batches:
            sizes = [np.frombuffer(x, np.int32) for x in batch.column("sizes").to_pylist()]
            if not sizes:
                continue
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
            data = pa.py_buffer(b"".join(batch.column("pieces").to_pylist()))
            pieces = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), data]).dictionary_encode()
            _, n = table.lookup(pieces.dictionary)
            edges = np.concatenate([[0], np.cumsum([len(x) for x in sizes])])
            counts = _parts(pa.py_buffer(n[pieces.indices.to_numpy()].astype(np.int32)), 4 * edges)
            yield pa.RecordBatch.from_arrays([batch.column("slice"), batch.column("bin"), counts], names=["slice", "bin", "n"])

    def profile(batches):
        _, specials = library_table(tokenizer_path)
        for key, own, texts, pieces, bounds, into in _sliced(batches, specials, bins):
            place = np.empty(len(into), np.int64)  # of each distinct pre-token among the counts that come back
            place[np.argsort(into, kind="stable")] = np.arange(len(into))
            every, which, times, ends = place[pieces.indices.to_numpy()], [], [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                distinct, n = np.unique(every[a:b], return_counts=True)
                which.append(np.diff(distinct, prepend=0))
                times.append(n)
                ends.append(len(distinct))
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array([key], pa.binary()),
                "doc_ids": pa.array([own], pa.list_(pa.int64())),
                "n_bytes": pa.array([[len(t.encode()) for t in texts]], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum(ends)], pa.list_(pa.int32())),
                "which": pa.array([packed(np.concatenate(which), 4)], pa.binary()),
                "times": pa.array([packed(np.concatenate(times), 4)], pa.binary()),
            })

    def summed(batches):
        for batch in batches:
            for row in batch.to_pylist():
                steps, times = unpacked(row["which"], 4), unpacked(row["times"], 4)
                ends = np.concatenate([[0], row["ends"]]).astype(np.int64)
                reached = np.concatenate([[0], np.cumsum(steps)])
                which = reached[1:] - np.repeat(reached[ends[:-1]], np.diff(ends))  # steps begin anew in each document
                n = np.frombuffer(b"".join(c["n"] for c in row["counts"] or []), np.int32).astype(np.int64)
                if which.size and len(n) != which.max() + 1:
                    raise RuntimeError("the documents changed between the two passes; write them to a table first")
                sums = np.concatenate([[0], np.cumsum(n[which] * times)]) if which.size else np.zeros(1, np.int64)
                tokens = sums[ends[1:]] - sums[ends[:-1]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_bytes": pa.array(row["n_bytes"], pa.int64()),
                    "n_tokens": pa.array(tokens, pa.int64()), "over_limit": pa.array(tokens > limit),
                })

    counts = (
        docs.mapInArrow(vocabulary, VOCABULARY)
        .repartition("bin")
        .mapInArrow(counted, "slice binary, bin int, n binary")
        .groupBy("slice")
        .agg(F.sort_array(F.collect_set(F.struct("bin", "n"))).alias("counts"))  # slices with one vocabulary have equal counts
    )
    return (
        docs.mapInArrow(profile, PROFILE)
        .join(counts, "slice", "left")
        .mapInArrow(summed, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE vocabulary in TOKENIZER_DIR."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
