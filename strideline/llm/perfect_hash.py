"""A minimal perfect hash over 64-bit keys, built and probed with NumPy.

Each level is a bit array.  A key that is alone at its place on a level stays
there; keys that meet go on to the next level.  The rank of a key's bit among
all set bits is its slot, so n keys get the slots 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

GAMMA = 2.0  # bits for each key on a level; more bits, fewer levels
BYTE_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each key on a level of ``size`` bits, from a mix of all its bits."""
    with np.errstate(over="ignore"):
        x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Levels (arrays of bytes, eight places each) for distinct ``keys``."""
    levels = []
    while len(keys):
        size = (int(GAMMA * len(keys)) // 8 + 1) * 8
        at = _place(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone, bitorder="little"))
        keys = keys[~alone[at]]
    return levels


class PerfectHash:
    """Slots of keys; a key that was not among those built gets any slot or -1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = []  # set bits before each byte, over all levels
        count = 0
        for level in levels:
            ones = np.cumsum(BYTE_BITS[level], dtype=np.int64)
            self.before.append(np.concatenate(([0], ones[:-1])) + count)
            count += int(ones[-1])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for number, (level, before) in enumerate(zip(self.levels, self.before, strict=True)):
            at = _place(keys[left], number, len(level) * 8)
            byte, bit = at >> 3, (at & 7).astype(np.uint8)
            found = (level[byte] >> bit) & 1 == 1
            lower = level[byte] & ((np.uint16(1) << bit) - 1).astype(np.uint8)
            slot = before[byte] + BYTE_BITS[lower]
            out[left[found]] = slot[found]
            left = left[~found]
        return out
