"""Token ids of a corpus as compressed binary files in document order.

Documents are range-sorted by doc_id and written as Parquet files of chunks.
A chunk holds a few thousand whole documents: their ids and token numbers,
the share of each token id, and range-coded blocks of 1,024 ids (see
``range_coder``).  Every block starts afresh and carries a CRC-32 of its ids,
so damage is found and stays within a block.  Spark's writer commits the
files, so a repeated task leaves no second copy.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.llm.pieces import encode_texts, library_table, text_slices
from kontor.llm.range_coder import BLOCK, IdShares, decode_blocks, encode_blocks
from kontor.llm.tables import read_table
from kontor.session import scratch_path

#: part and chunk number a chunk in document order; blocks and checksums go together.
CHUNK = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
    ("ids", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64())),
])
CHUNK_DDL = "part int, chunk int, doc_ids array<long>, n_tokens array<long>, ids array<int>, counts array<int>, blocks array<binary>, checksums array<long>"


def checksums(ids: np.ndarray) -> list[int]:
    data = ids.astype("<u4")
    return [zlib.crc32(data[i : i + BLOCK].tobytes()) for i in range(0, len(data), BLOCK)]


def pack_chunk(part: int, chunk: int, doc_ids: list[int], ids: np.ndarray, n_tokens: np.ndarray) -> pa.RecordBatch:
    known, counts = np.unique(ids, return_counts=True)
    blocks = encode_blocks(ids, IdShares(known, counts)) if len(ids) else []
    row = [part, chunk, doc_ids, n_tokens, known.astype(np.int32), counts.astype(np.int32), blocks, checksums(ids)]
    return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, CHUNK)], schema=CHUNK)


def unpack_chunk(row: dict) -> np.ndarray:
    """The ids of all documents of a chunk; raises if a block's checksum is wrong."""
    length = sum(row["n_tokens"])
    if not length:
        return np.zeros(0, np.int32)
    ids = decode_blocks(row["blocks"], length, IdShares(np.array(row["ids"]), np.array(row["counts"])))
    wrong = [i for i, (a, b) in enumerate(zip(checksums(ids), row["checksums"])) if a != b]
    if wrong:
        raise ValueError(f"part {row['part']}, chunk {row['chunk']}: checksum of blocks {wrong} is wrong")
    return ids


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Writes the token ids of every text, each followed by ``end_id``, as new files at ``path``.

    Documents stand in ascending doc_id, null first, repeated ids by text.
    Null and empty texts have the end id only.  An empty table gives no
    chunks.  Other columns than doc_id and text are not stored.
    """

    def chunks(batches: Iterator[pa.RecordBatch]):
        table, specials = library_table(tokenizer_path)
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for first, texts in text_slices(batch.column("text").to_pylist()):
                ids, bounds = encode_texts(texts, table, specials)
                ids = np.insert(ids, bounds[1:], end_id)
                yield pack_chunk(part, number, doc_ids[first : first + len(texts)], ids, np.diff(bounds) + 1)
                number += 1

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.orderBy("doc_id", "text").mapInArrow(chunks, CHUNK_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """Per document of the files: part, chunk, doc_id, n_tokens, offset in the chunk, ids_crc32 and, if asked, ids."""

    def documents(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                flat, n = unpack_chunk(row), len(row["doc_ids"])
                ends = np.concatenate([[0], np.cumsum(row["n_tokens"])]).astype(np.int64)
                data = memoryview(flat.astype("<u4").tobytes())
                columns = {
                    "part": pa.array([row["part"]] * n, pa.int32()), "chunk": pa.array([row["chunk"]] * n, pa.int32()), 
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": pa.array(row["n_tokens"], pa.int64()), "offset": pa.array(ends[:-1], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64()),
                }
                if ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "part int, chunk int, doc_id long, n_tokens long, offset long, ids_crc32 long" + ", ids array<int>" * ids
    return spark.read.parquet(path).mapInArrow(documents, schema)


def chunk_starts(spark: SparkSession, path: str) -> DataFrame:
    """part, chunk and start, the number of ids that stand before each chunk in the files."""
    chunks = spark.read.parquet(path).select("part", "chunk", "n_tokens")
    sized = chunks.withColumn("size", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = sized.groupBy("part").agg(F.sum("size").alias("size"))  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("size").over(before(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("size").over(before(Window.partitionBy("part").orderBy("chunk"))), F.lit(0))
    placed = sized.withColumn("chunk_start", inside).join(parts, "part")
    return placed.select("part", "chunk", (F.col("chunk_start") + F.col("part_start")).alias("start"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reports per document what the files hold."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    documents = read_token_files(spark, path, ids=False).join(chunk_starts(spark, path), ["part", "chunk"])
    return documents.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
