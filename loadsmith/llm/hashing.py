"""Vectorised hashing of the words of a text."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, np.uint8)
SPACE[[9, 10, 11, 12, 13, 32]] = 1
#: White space 1, letters, digits and everything beyond ASCII 0, other marks 2.
MARKS = np.array([1 if SPACE[b] else 0 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xCA6B5E3D1F4A92B7) ^ (h >> np.uint64(31))


class WordHasher:
    """Hashes all words of a text at once, from sums of byte values times powers of an odd number.

    Words are runs of bytes of one kind; ``kinds`` says which kind a byte is, and kind 1 is white space.
    """

    def __init__(self, kinds: np.ndarray = SPACE):
        self.kinds = kinds
        self.powers = self.inverses = np.ones(1, np.uint64)

    def __call__(self, data: bytes) -> np.ndarray:
        n = len(data)
        if n >= len(self.powers):
            size = max(1 << 16, 1 << n.bit_length())
            self.powers, self.inverses = (np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)]).cumprod(dtype=np.uint64)
                                          for b in (BASE, INVERSE))
        values = np.frombuffer(data, np.uint8)
        kind = np.concatenate([[1], self.kinds[values], [1]])
        change = np.flatnonzero(kind[1:] != kind[:-1])
        if not len(change):
            return np.zeros(0, np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum((values + np.uint64(1)) * self.powers[:n], dtype=np.uint64)])
        # Every change ends one run and starts the next; the runs of white space are left out.
        starts, ends = change[:-1], change[1:]
        words = kind[starts + 1] != 1
        starts, ends = starts[words], ends[words]
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of pairs of neighbouring words."""
    return mixed(first * np.uint64(3) + second)
