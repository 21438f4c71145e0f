"""An adaptive range coder for token ids that codes many independent blocks at once.

Each block predicts its next id from what it has coded so far.  Order 2 and
order 1 remember, for the last two ids and the last id, which id came next
and how often in a row that held; a small logistic mix of both confidences
gives the chance that the remembered id comes again.  Order 0 is the share of
every id in the whole chunk, stored with it, and codes all other ids.

All blocks of a chunk take their n-th step together, as arrays, so a step is
a few array operations.  Everything is integer arithmetic: every machine
decodes the same ids.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Remembered contexts per block and order, as a power of two.
CONTEXT_BITS = 9
#: The chance of the remembered id is a multiple of 1 / HIT.
HIT_BITS = 5
HIT = 1 << HIT_BITS
WORD, LOW = 16, np.int64(1) << 32
#: Chance in HIT-ths for each value of the mix, from -127 to 127 sixteenths.
CHANCES = np.clip(np.round(HIT / (1 + np.exp(-np.arange(-127, 128) / 16))), 1, HIT - 1).astype(np.int64)


class IdShares:
    """Order 0: ids and their shares of 2**bits, at least 1 each."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids, self.counts = ids.astype(np.int64), counts.astype(np.int64)
        self.bits = max(18, int(len(ids)).bit_length() + 2)
        room, total = (1 << self.bits) - len(ids), max(1, int(self.counts.sum()))
        self.share = 1 + self.counts * room // total
        self.share[np.argmax(self.share)] += (1 << self.bits) - int(self.share.sum())
        self.start = np.cumsum(self.share) - self.share
        self.place = np.repeat(np.arange(len(ids), dtype=np.int32), self.share)


class _Blocks:
    """The predictions of every block, which coder and decoder bring forward alike."""

    def __init__(self, n: int):
        self.rows = np.arange(n, dtype=np.int64)
        self.memory = [np.full(n << CONTEXT_BITS, -4, np.int64) for _ in range(2)]
        self.weights = [np.full(n * 8, -560, np.int64), np.zeros(n * 4, np.int64)]
        self.last = np.zeros(n, np.int64)
        self.before = np.zeros(n, np.int64)

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The remembered id of each block (below 0: none) and its chance in HIT-ths."""
        mask, base = (1 << CONTEXT_BITS) - 1, self.rows << CONTEXT_BITS
        one = (self.last * 0x9E3779B1 >> 12) & mask
        two = ((self.last * 0x85EBCA6B + self.before * 0xC2B2AE35) >> 12) & mask
        self.at = [base + one, base + two]
        self.held = [memory[at] for memory, at in zip(self.memory, self.at)]
        one, two = self.held
        self.guess = np.where(two >= 0, two, one) >> 2
        agree = (one >> 2) == self.guess
        self.cell = [self.rows * 8 + agree * 4 + (one & 3), self.rows * 4 + (two & 3)]
        mix = np.clip((self.weights[0][self.cell[0]] + self.weights[1][self.cell[1]]) >> 4, -127, 127)
        self.chance = np.where(self.guess < 0, 1, CHANCES[mix + 127])
        return self.guess, self.chance

    def shorten(self, n: int) -> None:
        """Goes on with the first n blocks; the last one was shorter than the others."""
        self.rows, self.last, self.before = self.rows[:n], self.last[:n], self.before[:n]

    def update(self, ids: np.ndarray) -> None:
        step = ((ids == self.guess) * HIT - self.chance) << 1
        for k in (0, 1):
            self.weights[k][self.cell[k]] += step
            held = self.held[k]
            right = (held >> 2) == ids
            self.memory[k][self.at[k]] = np.where(right, held + ((held & 3) < 3), ids << 2)
        self.before, self.last = self.last, ids


def _scaled(shares: IdShares, places: np.ndarray, hit: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and width of each symbol in the interval 2**(bits + HIT_BITS)."""
    line = chance << shares.bits
    rest = HIT - chance
    return np.where(hit, 0, line + shares.start[places] * rest), np.where(hit, line, shares.share[places] * rest)


def encode_blocks(ids: np.ndarray, shares: IdShares) -> list[bytes]:
    """Codes consecutive blocks of BLOCK ids, each from a fresh start."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return []
    last = len(ids) - BLOCK * (n - 1)
    places = np.zeros(n * BLOCK, np.int64)
    places[: len(ids)] = np.searchsorted(shares.ids, ids)
    places = places.reshape(n, BLOCK).T.copy()
    blocks, going = _Blocks(n), n
    low, width = np.zeros(n, np.int64), np.full(n, LOW << WORD, np.int64)
    digits, used = np.zeros((n, 2 * BLOCK + 4), np.int64), np.ones(n, np.int64)  # the first digit takes a carry
    for step in range(BLOCK):
        if step == last:
            going -= 1
            if not going:
                break
            blocks.shorten(going)
        _encode_step(blocks, shares, places[step, :going], low[:going], width[:going], digits, used[:going])
    for shift in (32, 16, 0):
        digits[np.arange(n), used] += (low >> shift) & 0xFFFF if shift < 32 else low >> shift
        used += 1
    while (over := digits[:, 1:] >> WORD).any():
        digits[:, :-1] += over
        digits[:, 1:] -= over << WORD
    words = digits.astype(">u2")
    return [words[i, 1 : used[i]].tobytes() for i in range(n)]


def _encode_step(blocks, shares, places, low, width, digits, used) -> None:
    ids = shares.ids[places]
    guess, chance = blocks.predict()
    start, size = _scaled(shares, places, guess == ids, chance)
    unit = width >> (shares.bits + HIT_BITS)
    low += start * unit
    width[:] = size * unit
    while len(small := np.flatnonzero(width < LOW)):
        digits[small, used[small]] += low[small] >> 32
        used[small] += 1
        low[small] = (low[small] & (LOW - 1)) << WORD
        width[small] <<= WORD
    blocks.update(ids)


def decode_blocks(coded: list[bytes], length: int, shares: IdShares) -> np.ndarray:
    """The ``length`` ids that encode_blocks coded."""
    n = len(coded)
    if not n:
        return np.zeros(0, np.int32)
    last = length - BLOCK * (n - 1)
    ends = np.cumsum([len(c) // 2 for c in coded])
    words = np.concatenate([np.frombuffer(b"".join(coded), ">u2").astype(np.int64), np.zeros(4, np.int64)])
    at = ends - [len(c) // 2 for c in coded]
    code = (words[at] << 32) | (words[at + 1] << 16) | words[at + 2]
    at, width = at + 3, np.full(n, LOW << WORD, np.int64)
    blocks, out = _Blocks(n), np.zeros((BLOCK, n), np.int32)
    for step in range(BLOCK):
        if step == last:
            n -= 1
            if not n:
                break
            blocks.shorten(n)
            at, code, width = at[:n], code[:n], width[:n]
        guess, chance = blocks.predict()
        unit = width >> (shares.bits + HIT_BITS)
        value = np.minimum(code // unit, (1 << (shares.bits + HIT_BITS)) - 1)
        line = chance << shares.bits
        hit = value < line
        places = shares.place[np.where(hit, 0, (value - line) // (HIT - chance))]
        start, size = _scaled(shares, places, hit, chance)
        code -= start * unit
        width = size * unit
        while len(small := np.flatnonzero(width < LOW)):
            code[small] = (code[small] << WORD) | words[at[small]]
            at[small] += 1
            width[small] <<= WORD
        ids = np.where(hit, guess, shares.ids[places])
        out[step, :n] = ids
        blocks.update(ids)
    return out.T.reshape(-1)[:length]
