"""Packs many small numbers into few bytes, for the rows that tasks send to each other."""

from __future__ import annotations

import numpy as np


def packed(numbers: np.ndarray, width: int) -> bytes:
    """Whole numbers from 0, in ``width`` bytes each: all lowest bytes first, then all second ones, and so on.

    Kept together like this, the upper bytes of small numbers are runs of
    zeros, which Spark's compression removes.
    """
    return np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    numbers = np.zeros((len(data) // width, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return numbers.view("<i8").ravel()
