"""64-bit hashes of many words or sequences at once, with numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number spread over all 64 bits; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grown(size: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse, for texts of up to size bytes."""
    if len(_powers[0]) < size:
        steps = np.full((2, 1 << (size - 1).bit_length()), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
        _powers[:] = np.multiply.accumulate(steps, axis=1)
    return _powers


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word data[start:end] of a text's bytes, the same wherever the word stands."""
    powers, inverses = _grown(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def chained(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    return mixed(first * np.uint64(0xA0761D6478BD642F) + mixed(then))
