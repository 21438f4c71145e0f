"""A run-length compressed text index that reports matching statistics.

The texts are joined and their suffixes sorted; the letters before the sorted
suffixes form the Burrows-Wheeler transform.  In repetitive text it has long
runs, of which only the letter, the first row and the text positions at both
ends are kept.  Matching reads a text backwards and carries, for every
position, one place of the index where the longest match from there begins.
"""

from __future__ import annotations

import numpy as np

#: Letters of one kind of text: 256 bytes and the end.
LETTERS = 257


class RunIndex:
    """Index over ``texts``; ``depth`` is the longest match length of interest.

    With ``kinds``, one number from 0 per text, texts match only texts of their kind.
    """

    def __init__(self, texts: list[bytes], depth: int, kinds: np.ndarray | None = None):
        self.depth = depth
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        sizes = np.array([len(t) + 1 for t in texts])
        if kinds is not None:
            data += LETTERS * np.repeat(kinds, sizes)
        ends = np.cumsum(sizes) - 1
        data[ends] = 0
        self.data, self.left = data, np.repeat(ends, sizes) - np.arange(len(data))  # letters up to the text's end
        # Eight letters from each position on, to compare them at once; kinds are compared apart.
        letters = np.concatenate([((data - 1) % LETTERS).astype(np.uint64) & np.uint64(255), np.zeros(depth + 8, np.uint64)])
        self.eight = letters.copy()
        for k in range(1, 8):
            self.eight[:-k] |= letters[k:] << np.uint64(8 * k)
        order = self._sort_suffixes(data)

        self.size, before = len(data), data[order - 1]
        first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        last = np.concatenate([first[1:], [len(data)]]) - 1
        self.run_row, self.run_letter = first, before[first]
        self.run_last = last
        self.at_first, self.at_last = order[first], order[last]
        by_letter = np.argsort(self.run_letter, kind="stable")
        sizes = (last - first + 1)[by_letter]
        # Rows of a letter follow each other, in the order of the runs: the row that a run's first row leads to.
        self.leads_to = np.empty(len(first), np.int64)
        self.leads_to[by_letter] = np.cumsum(sizes) - sizes
        self.letter_runs = self.run_letter[by_letter] * len(first) + by_letter

    def _sort_suffixes(self, data: np.ndarray) -> np.ndarray:
        """Orders all suffixes by doubling the compared length of those that are still tied."""
        n, bits = len(data), int(data.max() + 1).bit_length()
        reach = max(1, min(63 // bits, self.depth))  # so many letters fit into the first key
        letters = np.concatenate([data + 1, np.zeros(reach, np.int64)])
        key = letters[:n]
        for k in range(1, reach):
            key = key << bits | letters[k : n + k]
        order, slots, rank = np.arange(n), np.arange(n), np.zeros(n + 1, np.int64)
        while True:
            by_key = np.argsort(key)
            places, key = order[slots][by_key], key[by_key]
            order[slots] = places
            new = np.concatenate([[True], key[1:] != key[:-1], [True]])
            rank[places] = np.maximum.accumulate(np.where(new[:-1], slots, 0)) + 1
            slots = slots[~(new[:-1] & new[1:])]
            if not len(slots):
                return order
            tied = order[slots]
            key, reach = rank[tied] * (n + 1) + rank[np.minimum(tied + reach, n)], 2 * reach

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Letters that the suffixes at a and b share, up to ``most``."""
        most = np.minimum(np.minimum(self.left[a], self.left[b]), most)
        most[(self.data[a] - 1) // LETTERS != (self.data[b] - 1) // LETTERS] = 0
        shared, going = np.zeros(len(a), np.int64), np.flatnonzero(most)
        while len(going):
            differ = self.eight[a[going] + shared[going]] ^ self.eight[b[going] + shared[going]]
            low = differ & (~differ + np.uint64(1))
            shared[going] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) >> 3)
            going = going[(differ == 0) & (shared[going] < most[going])]
        return np.minimum(shared, most)

    def matching_statistics(self, texts: list[bytes], kinds: np.ndarray | None = None, full: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Per text (row) and position (column): length of the longest match, up to ``depth``, and a place of it.

        With ``full``, only matches of length ``depth`` are asked for: a text is left where none can follow, and 0 stands
        for the lengths before that position.
        """
        longest = max(map(len, texts))
        letters = np.zeros((len(texts), longest), np.int64)
        for i, text in enumerate(texts):
            letters[i, longest - len(text) :] = np.frombuffer(text, np.uint8)
        letters[np.arange(longest) >= longest - np.array([[len(t)] for t in texts])] += 1
        if kinds is not None:
            letters += np.where(letters > 0, LETTERS * kinds[:, None], 0)
        lengths, places = np.zeros_like(letters), np.zeros_like(letters)
        row, length = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        place, runs = np.full(len(texts), self.at_first[0]), len(self.run_row)
        begin = longest - np.array([len(t) for t in texts])
        for column in range(longest - 1, -1, -1):
            active = np.flatnonzero(letters[:, column])
            letter, run = letters[active, column], np.searchsorted(self.run_row, row[active], "right") - 1
            off = np.flatnonzero(self.run_letter[run] != letter)
            if len(off):
                jump = active[off]
                next_one = np.searchsorted(self.letter_runs, letter[off] * runs + run[off])
                above, below = np.maximum(next_one - 1, 0), np.minimum(next_one, runs - 1)
                has_above, has_below = (self.letter_runs[x] // runs == letter[off] for x in (above, below))
                above, below = self.letter_runs[above] % runs, self.letter_runs[below] % runs
                up = np.where(has_above, self._common(place[jump], self.at_last[above], length[jump]), -1)
                down = np.where(has_below, self._common(place[jump], self.at_first[below], length[jump]), -1)
                higher, found = up >= down, has_above | has_below
                run[off] = np.where(higher, above, below)
                row[jump] = np.where(higher, self.run_last[above], self.run_row[below])
                place[jump] = np.where(higher, self.at_last[above], self.at_first[below])
                length[jump] = np.where(found, np.maximum(up, down), -1)
            row[active] = self.leads_to[run] + row[active] - self.run_row[run]
            place[active] = (place[active] - 1) % self.size
            length[active] = np.minimum(length[active] + 1, self.depth)
            lengths[active, column], places[active, column] = length[active], place[active]
            if full:  # no match from an earlier position ends later than this one
                letters[active[column - begin[active] + length[active] < self.depth], :column] = 0
        # Texts stand at the right edge; their columns are turned to begin at the left one.
        turned = (np.arange(longest) + longest - np.array([[len(t)] for t in texts])) % longest
        return np.take_along_axis(lengths, turned, 1), np.take_along_axis(places, turned, 1)
