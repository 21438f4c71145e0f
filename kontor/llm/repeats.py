"""Removes text that an earlier document already has, byte for byte.

A byte goes when it lies in a string of 50 bytes that also starts in a
document with a smaller doc_id.  The corpus is cut so that equal strings
always meet in one task:

* every string of 50 bytes holds anchors, its 20-byte pieces with the smallest
  hash; equal strings hold equal anchors at equal places;
* anchors that occur in one document only cannot lie in a repeat, and go.  A
  slice of documents sends each of its anchors once or twice, packed;
* around each other anchor, the stretch that covers its strings is cut out.
  Of equal stretches in one slice of documents only the earliest one moves;
* the stretches of earlier documents go into a run-length compressed text
  index, those of later ones are streamed through it, and where a match is 50
  bytes long the string is a repeat.

Whole copies of a document are found first, by digest, and need no index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.near_duplicates import BYTES, INVERSE, STEP, _mixed, _powers
from kontor.llm.packing import packed, unpacked
from kontor.llm.pieces import text_slices
from kontor.llm.run_index import RunIndex
from kontor.llm.tables import read_table, written

LENGTH, ANCHOR = 50, 20
#: Bytes of stretches that one index holds at least, unless the task has no more.
INDEX_BYTES = 1_000_000


def _reach(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out, reach = pick(out[: len(out) - step], out[step:]), reach + step
    return out


class Anchors:
    """In each string of ``length`` bytes of ``texts``, the pieces of ``size`` bytes with the least hash.

    ``hashes``, ``keys`` and ``number`` hold each anchor's hash, the upper 48
    bits of it, and its text's number, in the order of the texts.  Two anchors
    may share a key by chance; their strings are then compared in vain.
    """

    def __init__(self, texts: list[bytes], length: int = LENGTH, size: int = ANCHOR):
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes)
        self.starts, self.width = ends - sizes, length - size + 1
        data = np.frombuffer(b"".join(texts), np.uint8)
        if len(data) < length:
            self.least, self.hashes, self.at, self.number = np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2
            self.keys = self.number
            return
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * _powers(STEP, len(data)), dtype=np.uint64)])
        hashes = _mixed((sums[size:] - sums[:-size]) * _powers(INVERSE, len(data) - size + 1))
        self.least = _reach(hashes, self.width, np.minimum)  # one for each string of ``length`` bytes
        for end in ends[:-1]:
            self.least[max(0, end - length + 1) : end] = 0  # strings that pass the end of a text do not count
        edge = np.zeros(self.width - 1, np.uint64)
        highest = _reach(np.concatenate([edge, self.least, edge]), self.width, np.maximum)
        self.at = np.flatnonzero((highest == hashes) & (hashes > 0))
        self.hashes, self.number = hashes[self.at], np.searchsorted(ends, self.at, "right")
        self.keys = (self.hashes >> np.uint64(16)).astype(np.int64)

    def strings(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in their text the first and the last string begin in which the ``chosen`` anchors are the least."""
        at, hashes = self.at[chosen], self.hashes[chosen]
        first, last = np.full(len(at), np.iinfo(np.int64).max), np.zeros(len(at), np.int64)
        for back in range(self.width):
            begin = at - back
            own = (begin >= 0) & (begin < len(self.least)) & (self.least[np.clip(begin, 0, len(self.least) - 1)] == hashes)
            first[own] = begin[own]
            last = np.where(own, np.maximum(last, begin), last)
        offset = self.starts[self.number[chosen]]
        return first - offset, last - offset


def _slices(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for first, texts in text_slices(batch.column("text").to_pylist()):
            yield batch.slice(first, len(texts)), [t.encode() for t in texts]


def _extremes(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each of the sorted ``keys`` begins, and the smallest and largest of its ``ids``."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return first, np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)


def _shared_anchors(documents: DataFrame) -> DataFrame:
    """doc_id and anchor for each anchor of a document that another document has too; some rows repeat.

    Within a slice of documents that is known at once.  Each slice then asks
    about its anchors with the smallest and largest doc_id that has them, so
    an anchor that stands everywhere is asked for twice a slice at most.
    """
    # Several bins for each task of the shuffle, so that tasks get about equally many.
    bins = 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def asked(batches):
        for part, texts in _slices(batches):
            found = Anchors(texts)
            if not len(found.keys):
                continue
            order = np.argsort(found.keys, kind="stable")
            keys, ids = found.keys[order], part.column("doc_id").to_numpy(zero_copy_only=False)[found.number[order]]
            first, low, high = _extremes(keys, ids)
            several = low < high
            known = np.repeat(several, np.diff(np.append(first, len(keys))))
            rows = [(~int(ids[0] % bins), ids[known], keys[known])] if known.any() else []
            keys, ids = np.concatenate([keys[first], keys[first][several]]), np.concatenate([low, high[several]])
            order = np.lexsort((ids, keys % bins))
            keys, ids = keys[order], ids[order]
            used, edges = np.unique(keys % bins, return_index=True)
            rows += zip(used.tolist(), np.split(ids, edges[1:]), np.split(keys, edges[1:]))
            yield pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int32()), pa.array([packed(np.diff(r[1], prepend=0), 8) for r in rows], pa.binary()),
                pa.array([packed(r[2], 6) for r in rows], pa.binary()),
            ], names=["bin", "ids", "anchors"])

    def answered(batches):
        now, held = None, []

        def flush():
            ids, keys = (np.concatenate(x) for x in zip(*held))
            if now >= 0:  # below 0 are the anchors that a slice itself knows to be shared
                order = np.argsort(keys, kind="stable")
                ids, keys = ids[order], keys[order]
                first, low, high = _extremes(keys, ids)
                shared = np.repeat(low < high, np.diff(np.append(first, len(keys))))
                ids, keys = ids[shared], keys[shared]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.int64())], names=["doc_id", "anchor"])

        for batch in batches:
            for bin_, ids, keys in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (bin_ != now or now < 0):
                    yield flush()
                    held = []
                now = bin_
                held.append((np.cumsum(unpacked(ids, 8)), unpacked(keys, 6)))
        if held:
            yield flush()

    rows = documents.select("doc_id", "text").mapInArrow(asked, "bin int, ids binary, anchors binary")
    return rows.repartition("bin").sortWithinPartitions("bin").mapInArrow(answered, "doc_id long, anchor long")


MARKS = "doc_id long, first long, last long"
STRETCH = "anchor long, " + MARKS + ", stretch binary"


def _stretches(documents: DataFrame) -> DataFrame:
    """The stretch around each of a document's ``shared`` anchors, with the first and last string in it.

    If an earlier document of the slice has the same stretch, all its strings
    are known to be repeats: the bytes are left out and the row goes its own way.
    """

    def cut(batches):
        for part, texts in _slices(batches):
            found = Anchors(texts)
            shared, keys, number = part.column("shared"), found.keys, found.number
            bounds = np.searchsorted(number, np.arange(len(texts) + 1))
            keep = np.concatenate([np.isin(keys[a:b], shared[i].values.to_numpy()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))])
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            keys, number, (first, last) = keys[keep], number[keep], found.strings(keep)
            owner: dict[bytes, int] = {}
            order = np.argsort(ids[number], kind="stable")
            bytes_of: list[bytes | None] = [None] * len(order)
            for k in order.tolist():
                stretch = texts[number[k]][first[k] : last[k] + LENGTH]
                if owner.setdefault(stretch, ids[number[k]]) == ids[number[k]]:
                    bytes_of[k] = stretch
            known = np.array([b is None for b in bytes_of], bool)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(known, ids[number], keys), pa.int64()), pa.array(ids[number], pa.int64()),
                pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(bytes_of, pa.binary()),
            ], names=["anchor", "doc_id", "first", "last", "stretch"])

    return documents.mapInArrow(cut, STRETCH)


def _repeated_strings(rows: list[tuple[int, int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """doc_id and first and last start of each run of strings that a smaller doc_id has too.

    Each distinct stretch belongs to the first document that has it; in later
    ones all of it is a repeat.  The owners of an anchor's stretches are
    halved by doc_id again and again: the earlier half is indexed and the
    later one streamed, so every two owners meet in one index.  A stretch of
    repeats only takes no further part: its strings stand in earlier ones.
    """
    owner: dict[bytes, tuple[int, int]] = {}
    for anchor, doc_id, _, _, text in rows:
        owner[text] = min(owner.get(text, (anchor, doc_id)), (anchor, doc_id))
    texts = sorted(owner, key=owner.get)
    anchors, owners = np.array([owner[t] for t in texts], np.int64).T
    new = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    group, number = np.cumsum(new) - 1, np.cumsum(new | np.concatenate([[True], owners[1:] != owners[:-1]]))
    rank = number - number[new][group]  # of the owner among those of the anchor
    strings = np.array([len(t) for t in texts]) - LENGTH + 1
    repeated = np.zeros((len(texts), strings.max()), bool)
    for level in reversed(range(int(rank.max()).bit_length())):
        half, pair = rank >> level & 1, rank >> level + 1
        both = group * (int(pair.max()) + 1) + pair
        open_ = repeated.sum(axis=1) < strings
        later = np.flatnonzero(open_ & (half == 1))
        earlier = np.flatnonzero(open_ & (half == 0) & np.isin(both, both[later]))
        if not len(earlier):
            continue
        index = RunIndex([texts[i] for i in earlier], LENGTH, pair[earlier])
        lengths, _ = index.matching_statistics([texts[i] for i in later], pair[later], full=True)
        width = lengths.shape[1] - LENGTH + 1
        repeated[later, :width] |= lengths[:, :width] == LENGTH

    place, found = {t: i for i, t in enumerate(texts)}, []
    some = repeated.any(axis=1)
    for _, doc_id, first, last, text in rows:
        i = place[text]
        if owners[i] < doc_id:
            found.append((doc_id, first, last))
        elif some[i]:
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated[i], [False]]).astype(np.int8)))
            found += [(doc_id, first + a, first + b - 1) for a, b in edges.reshape(-1, 2).tolist()]
    return found


def _marks(stretches: DataFrame) -> DataFrame:
    def grouped(batches):
        held, size = [], 0

        def flush():
            found = _repeated_strings(held) if held else []
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in found], pa.int64()) for k in range(3)], names=["doc_id", "first", "last"])

        for batch in batches:
            known = batch.column("stretch").is_null()
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(known) for c in ("doc_id", "first", "last")], names=["doc_id", "first", "last"])
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[4] is None:
                    continue
                if size >= INDEX_BYTES and row[0] != held[-1][0]:  # an anchor's stretches stay together
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        yield flush()

    return stretches.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(grouped, MARKS)


def _cleaned(documents: DataFrame, as_bytes: bool) -> DataFrame:
    """``row``, the columns of ``documents`` without the text, and ``kept``, what remove_repeats says of it."""
    others = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    rows = documents.select(others.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = rows.where("doc_id is not null")
    texts = named.select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    digests = texts.select("doc_id", F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"), size.alias("size")).where(F.col("size") >= LENGTH)
    firsts = digests.groupBy("one", "two", "size").agg(F.min("doc_id").alias("first_copy"))
    copies = written(digests.join(firsts, ["one", "two", "size"]).where("first_copy < doc_id").select("doc_id").distinct(), "copies")

    shared = _shared_anchors(texts.join(copies, "doc_id", "left_anti")).groupBy("doc_id").agg(F.collect_list("anchor").alias("shared"))
    # Both joins take the same columns of the documents, so that Spark shuffles them once.
    marks = _marks(_stretches(named.join(shared, "doc_id"))).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("marks"), F.lit(False).alias("whole"))
    marks = marks.union(copies.select("doc_id", F.lit(None), F.lit(True)))

    marked = named.join(marks, "doc_id", "left").select("row", "text", "marks", "whole")
    joined = marked.unionByName(rows.where("doc_id is null").select("row", "text"), allowMissingColumns=True)
    kept = F.lit(None).cast(f"struct<text:{'binary' if as_bytes else 'string'},n_bytes:long,n_removed:long,n_spans:long>")

    def cleaned(batches):
        kind = pa.struct([("text", pa.binary() if as_bytes else pa.string()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        for batch in batches:
            found = [_without(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", "marks", "whole")))]
            if not as_bytes:
                found = [row | {"text": row["text"].decode("utf-8", "ignore")} for row in found]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], names=["row", "kept"])

    return joined.mapInArrow(cleaned, rows.select("row", kept.alias("kept")).schema)


def remove_repeats(documents: DataFrame, as_bytes: bool = False) -> DataFrame:
    """``documents`` with ``text`` replaced by a struct ``kept``: the remaining text, n_bytes, n_removed and n_spans.

    The text is a string without the characters that were cut in two, or with
    ``as_bytes`` exactly the remaining bytes.

    Strings are judged on the input, so overlapping repeats all count.  A null
    text is empty.  Of rows with the same doc_id none is earlier than the
    others.  A row with a null doc_id is kept whole and is earlier than none.
    A column of ``documents`` that is itself named ``kept`` is left out.
    """
    others = [F.col(f"row.`{c}`") for c in documents.columns if c not in ("text", "kept")]
    return _cleaned(documents, as_bytes).select(*others, "kept")


def _without(text: str | None, marks: list[dict] | None, whole: bool | None) -> dict:
    """What is left of a text without the strings that begin from ``first`` to ``last`` of each mark."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    gone = np.full(len(data), bool(whole))
    for mark in marks or ():
        gone[mark["first"] : mark["last"] + LENGTH] = True
    spans = int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]]))) if len(gone) else 0
    return {"text": data[~gone].tobytes(), "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans}


def without_repeats(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` with their text less what earlier documents have; rows of which nothing is left go.

    All other columns stay as they are, whatever their names.
    """
    cleaned = _cleaned(documents, False).where("kept.n_removed = 0 or length(kept.text) > 0")
    return cleaned.select(*[F.col("kept.text" if c == "text" else f"row.`{c}`").alias(c) for c in documents.columns])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents have."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), as_bytes=True)
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.text", 256).alias("kept_sha256"))
