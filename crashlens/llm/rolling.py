"""Rolling hashes and sliding minima over numpy arrays; unsigned 64-bit arithmetic wraps around."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse."""
    steps = [np.full(size, b % 2**64, np.uint64) for b in (BASE, pow(BASE, -1, 2**64))]
    for s in steps:
        s[0] = 1
        np.multiply.accumulate(s, out=s)
    return tuple(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Rabin-Karp hashes of the windows of a sequence of 64-bit values, any width."""

    def __init__(self, values: np.ndarray):
        size = 1 << max(20, int(len(values)).bit_length())
        self.powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=self.sums[1:])

    def windows(self, width: int) -> np.ndarray:
        """One hash per start; equal windows have equal hashes wherever they stand."""
        n = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[:len(x) - (width - reach)], x[width - reach:]) if width > reach else x


def word_hashes(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between white space in a byte array, and where they start."""
    space = SPACE[joined]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    first = np.zeros(len(joined), np.int64)
    first[starts] = starts
    place = np.arange(len(joined)) - np.maximum.accumulate(first)
    values = np.where(space, np.uint64(0), BYTE_VALUES[joined])
    values *= _powers(1 << max(20, int(len(joined)).bit_length()))[0][place]
    return mixed(np.add.reduceat(values, starts)), starts


def runs(*keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys start."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    change = np.zeros(len(keys[0]), bool)
    change[0] = True
    for k in keys:
        change[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(change)
