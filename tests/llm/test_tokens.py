"""Encoding, counting and storing tokens against the tokenizers library."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kontor.llm.bpe import decode_documents, encode_documents, round_trip
from kontor.llm.pieces import encode_texts, library_table
from kontor.llm.range_coder import IdShares, decode_blocks, encode_blocks
from kontor.llm.token_counts import count_tokens
from kontor.llm.token_files import read_token_files, unpack_chunk, write_token_files


@pytest.fixture(scope="module")
def expected(odd_texts, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in odd_texts.items()}


def test_split_agrees_with_library_on_random_signs(tokenizer_path):
    table, specials = library_table(tokenizer_path)
    signs = ["'", "s", "re", "ll", " ", "\n", "a", "é", "1", "½", "漢", "!", "<|endoftext|>", "　", "́", "\x1c", "\x85"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 12))) for _ in range(3000)]
    ids, bounds = encode_texts(texts, table, specials)
    library = Tokenizer.from_file(tokenizer_path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [e.ids for e in library]


def test_automaton_encodes_and_decodes_like_the_library(documents, tokenizer_path, odd_texts, expected):
    rows = decode_documents(encode_documents(documents, tokenizer_path), tokenizer_path).collect()
    assert {r.doc_id: r.ids for r in rows} == expected
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in odd_texts.items()}


def test_counts_equal_the_number_of_ids(documents, tokenizer_path, expected):
    rows = count_tokens(documents, tokenizer_path, limit=100).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(ids) for i, ids in expected.items()}
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)


def test_repeated_slices_are_counted_row_by_row(spark, tokenizer_path, odd_texts, expected):
    """The same rows stand in each of three partitions, also under other ids and none."""
    rows = [(i, t) for i, t in odd_texts.items()]
    parts = [spark.createDataFrame(part, "doc_id long, text string").coalesce(1) for part in (rows, rows, [(None, t) for _, t in rows])]
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(parts[0].union(parts[1]).union(parts[2]), tokenizer_path).collect())
    sizes = [(i, len((t or "").encode()), len(expected[i])) for i, t in odd_texts.items()]
    assert found == sorted(sizes * 2 + [(0, *size[1:]) for size in sizes])


def test_token_files_hold_all_ids_in_order(spark, documents, tokenizer_path, expected, tmp_path):
    write_token_files(documents, str(tmp_path / "files"), tokenizer_path)
    rows = read_token_files(spark, str(tmp_path / "files")).orderBy("part", "chunk", "offset").collect()
    assert [(r.doc_id, r.ids) for r in rows] == [(i, expected[i] + [0]) for i in sorted(expected)]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_damaged_block_is_found(spark, documents, tokenizer_path, tmp_path):
    write_token_files(documents, str(tmp_path / "files"), tokenizer_path)
    chunk = max(spark.read.parquet(str(tmp_path / "files")).collect(), key=lambda r: sum(r.n_tokens)).asDict()
    chunk["blocks"] = [bytes([chunk["blocks"][0][0] ^ 255]) + chunk["blocks"][0][1:], *chunk["blocks"][1:]]
    with pytest.raises(ValueError, match="checksum"):
        unpack_chunk(chunk)


@pytest.mark.parametrize("largest", [1, 2, 50_257, 300_000])
@pytest.mark.parametrize("length", [1, 1023, 1024, 1025, 5000])
def test_range_coder_round_trip(largest, length):
    ids = np.random.default_rng(length).integers(0, largest, length)
    ids[length // 2 :] = ids[: length - length // 2]  # repeats, which the contexts predict
    shares = IdShares(*np.unique(ids, return_counts=True))
    assert (decode_blocks(encode_blocks(ids, shares), length, shares) == ids).all()


def test_empty_table(nothing, tokenizer_path):
    assert round_trip(nothing, tokenizer_path).collect() == []
    assert count_tokens(nothing, tokenizer_path).collect() == []
