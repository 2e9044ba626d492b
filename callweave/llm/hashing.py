"""Hashes of words and of runs of words, computed for a whole text at once.

All arithmetic is on unsigned 64-bit integers and wraps around.  A run of items is
hashed as a polynomial in an odd base, so that the hashes of all runs of one length
come from one running sum.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
SEPARATOR = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_VALUES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base², ..."""
    found = np.full(count, base, np.uint64)
    found[:1] = 1
    return np.cumprod(found, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a value over all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def word_hashes(text) -> np.ndarray:
    """A hash of every word of a UTF-8 text (``bytes`` or any buffer)."""
    data = np.frombuffer(text, np.uint8)
    inside = ~SEPARATOR[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    letters = BYTE_VALUES[data[inside]]
    firsts = np.cumsum(lengths) - lengths
    letters *= powers(BASE, lengths.max())[np.arange(len(letters)) - np.repeat(firsts, lengths)]
    return mix(np.add.reduceat(letters, firsts))


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive items."""
    count = len(items) - length + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(items * powers(BASE, len(items)), dtype=np.uint64)])
    return mix((sums[length:] - sums[:-length]) * powers(BASE_INVERSE, count))


def smallest_of_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest value of every run of ``length`` consecutive values."""
    reach = 1
    while 2 * reach <= length:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = length - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values
