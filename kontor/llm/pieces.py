"""Splits texts into the pre-tokens of a byte-level BPE tokenizer, many texts at once.

The split is the one the ``tokenizers`` library makes for such a vocabulary:
contractions, then runs of letters, numbers or other signs with at most one
leading space, then white space.  It depends only on the classes of
neighbouring characters, so it is computed with array operations over the
joined texts.  Equal pre-tokens are then numbered by Arrow, and whatever is
done per pre-token is done once for each distinct one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Texts are worked on in slices of about so many characters, to bound memory.
SLICE_CHARS = 3_000_000
#: Distinct pre-tokens whose result a task remembers before it starts anew.
REMEMBERED = 1_500_000


def text_slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts of about SLICE_CHARS characters with their first index; null is empty."""
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= SLICE_CHARS:
            yield first, run
            first, run, size = i + 1, [], 0
    if run:
        yield first, run


@cache
def character_classes() -> np.ndarray:
    """Class of every code point, as the regular expressions of the library see it."""
    from tokenizers import Regex, normalizers

    text = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    classes = np.zeros(0x110000, np.uint8)
    for kind, all_others in ((LETTER, r"\P{L}+"), (NUMBER, r"\P{N}+"), (SPACE, r"\S+")):
        members = normalizers.Replace(Regex(all_others), "").normalize_str(text)
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes


def split_pieces(texts: list[str], specials: tuple[str, ...] = ()) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pre-tokens of all texts in order, and the index of each text's first one (one more at the end).

    An occurrence of one of ``specials`` is a pre-token of its own, and the
    text on either side of it is split as if it stood alone.
    """
    joined = "".join(texts)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    n = len(codes)
    if not n:
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(len(texts) + 1, np.int64)
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    whole = _special_spans(texts, bounds, specials)
    for start, end in whole:
        first[[start, end]] = True

    kinds = character_classes()[codes]
    starts = first[:n].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    starts[:-1] |= (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:n]
    starts[1:] &= first[1:n] | (kinds[1:] == SPACE) | (codes[:-1] != 0x20)
    _split_contractions(codes, first, starts)
    for start, end in whole:
        starts[start + 1 : end] = False

    at = np.flatnonzero(starts)
    width = (1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)).astype(np.int32)
    offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(width, at))]).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(joined.encode())])
    return pieces.dictionary_encode(), np.searchsorted(at, bounds)


def _special_spans(texts: list[str], bounds: np.ndarray, specials: tuple[str, ...]) -> list[tuple[int, int]]:
    spans = []
    for i, text in enumerate(texts):
        at = 0
        while found := [(text.find(s, at), -len(s)) for s in specials if s and text.find(s, at) >= 0]:
            start, length = min(found)
            spans.append((int(bounds[i]) + start, int(bounds[i]) + start - length))
            at = start - length
    return spans


def _split_contractions(codes: np.ndarray, first: np.ndarray, starts: np.ndarray) -> None:
    """Marks 's 't 'm 'd 're 've 'll as pre-tokens where an apostrophe begins one."""
    n = len(codes)
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        k = len(ending)
        at = np.flatnonzero(starts[: max(0, n - k)] & (codes[: max(0, n - k)] == 0x27))
        for i, letter in enumerate(ending, 1):
            at = at[(codes[at + i] == ord(letter)) & ~first[at + i]]
        starts[at + 1] = False
        starts[at[at + k + 1 < n] + k + 1] = True


class PieceTable:
    """Remembers the token ids of distinct pre-tokens; ``encode`` is asked once for each new one."""

    def __init__(self, encode):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.int32)
        self.ends = np.zeros(1 << 16, np.int64)

    def lookup(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Position of each piece's first id in ``ids`` and its number of ids."""
        if len(self.slots) > REMEMBERED:
            self._forget()
        names, slots = pieces.to_pylist(), self.slots
        new = [p for p in names if p not in slots]
        if new:
            found = self.encode(new)
            known, used = len(slots), int(self.ends[len(slots) - 1]) if slots else 0
            ends = used + np.cumsum([len(x) for x in found])
            flat = np.fromiter((i for x in found for i in x), np.int32, int(ends[-1]) - used)
            self.ids = _with_room(self.ids, used + len(flat))
            self.ends = _with_room(self.ends, known + len(new))
            self.ids[used : used + len(flat)] = flat
            self.ends[known : known + len(new)] = ends
            slots.update(zip(new, range(known, known + len(new))))
        at = np.fromiter((slots[p] for p in names), np.int64, len(names))
        begin = np.where(at > 0, self.ends[at - 1], 0)
        return begin, self.ends[at] - begin


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


def encode_texts(texts: list[str], table: PieceTable, specials: tuple[str, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the texts in order, and where each text's ids begin (one more at the end)."""
    pieces, bounds = split_pieces(texts, specials)
    begin, count = table.lookup(pieces.dictionary)
    which = pieces.indices.to_numpy()
    sizes = count[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    ids = table.ids[np.repeat(begin[which] - ends[:-1], sizes) + np.arange(ends[-1])]
    return ids, ends[bounds]


@cache
def library_table(path: str) -> tuple[PieceTable, tuple[str, ...]]:
    """Pre-token ids by the ``tokenizers`` library, and the special strings that it looks for in texts."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()

    def encode(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceTable(encode), tuple(t.content for t in tokenizer.get_added_tokens_decoder().values())
