"""Suffix sorting with a difference cover, in NumPy.

Suffixes that start at positions 1 and 2 of every three are sorted by their
first three symbols.  If some are equal, their names form a shorter text whose
suffixes are sorted the same way.  The remaining suffixes are sorted by one
symbol and the rank of the sorted suffix behind it, and both lists are merged.
"""

from __future__ import annotations

import numpy as np


def _pack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """One number for each row of symbols, in the order of the rows."""
    key, bits = columns[0].astype(np.uint64), int(columns[0].max()).bit_length()
    for column in columns[1:]:
        more = int(column.max()).bit_length()
        if bits + more > 64:  # too wide: go on with the ranks of what is there
            key = np.unique(key, return_inverse=True)[1].astype(np.uint64)
            bits = int(key.max()).bit_length()
        key, bits = key << np.uint64(more) | column.astype(np.uint64), bits + more
    return key


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` (whole numbers from 1 to 2**31) in ascending order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate((text, [0, 0, 0])).astype(np.int64)
    first, second = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate((first, second))
    names = np.unique(_keys([s[sampled], s[sampled + 1], s[sampled + 2]]), return_inverse=True)[1] + 1
    if names.max() < len(sampled):
        order = suffix_order(names)
        names = np.empty(len(sampled), np.int64)
        names[order] = np.arange(1, len(sampled) + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sampled] = names

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_pack(s[rest], rank[rest + 1]), kind="stable")]
    # How many of the rest come before each sampled suffix.  Both have a sampled
    # suffix one symbol on, or, from positions 2 of three, two symbols on.
    before = np.empty(len(sampled), np.int64)
    before[:len(first)] = np.searchsorted(_pack(s[rest], rank[rest + 1]), _pack(s[first], rank[first + 1]))
    pair = _keys([np.concatenate((s[rest], s[second])), np.concatenate((s[rest + 1], s[second + 1])),
                  np.concatenate((rank[rest + 2], rank[second + 2]))])
    before[len(first):] = np.searchsorted(pair[:len(rest)], pair[len(rest):])
    out = np.full(len(sampled) + len(rest), -1, np.int64)
    out[names - 1 + before] = sampled
    out[out < 0] = rest
    return out[out < n]


def repeated_starts(texts: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its strings of ``length`` bytes also start in a
    text with a smaller owner."""
    sizes = np.array([len(t) + 1 for t in texts])
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    joined[ends - 1] = 257  # no byte, so no string of bytes reaches into the next text
    text_of = np.repeat(np.arange(len(texts)), sizes)
    order = suffix_order(joined)
    order = order[order + length < ends[text_of[order]]]
    found = np.zeros(len(joined), bool)
    if len(order):
        # Neighbours in the order whose first bytes are equal form a group.
        same = np.ones(len(order) - 1, bool)
        for i in range(length):
            same &= joined[order[1:] + i] == joined[order[:-1] + i]
        starts = np.flatnonzero(np.concatenate(([True], ~same)))
        owner = np.asarray(owners)[text_of[order]]
        smallest = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(order))))
        found[order] = owner > smallest
    return [found[end - size:max(end - length, end - size)] for end, size in zip(ends.tolist(), sizes.tolist(), strict=True)]
