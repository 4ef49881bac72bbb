"""Exact penalised change-point segmentation with a Gaussian (RBF) kernel cost.

For a series ``y_1..y_n`` the kernel is ``k(a, a) = 1`` on the diagonal and
``exp(-clip(gamma * (a - b)^2, 0.01, 100))`` between distinct positions, with
``gamma`` the inverse median pairwise squared distance (1 when that median is
0).  A segment costs ``sum k(y_i, y_i) - sum_ij k(y_i, y_j) / length``.  The
segmentation into runs of at least ``min_size`` values minimising total cost
plus ``penalty`` per change-point is found exactly by dynamic programming over
segment end points.  Near-ties (within ``tol``) go to fewer change-points,
then to the earlier ones.

Memory grows with the length of the series: kernel rows are made a few at a
time and added to the sums of the segments that start at each place, and the median distance is selected without keeping distances.
Places where no best segment can start any more are dropped (PELT, Killick et
al. 2012).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Exponent clipping range of the kernel.
CLIP_LOW, CLIP_HIGH = 0.01, 100.0
#: Distances held at a time while their median is selected.
BLOCK = 1_000_000
#: Kernel rows made at a time.
ROWS = 64


def squared_distances(y: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``y`` (values by columns) to each of ``others``."""
    return sum((a[:, None] - b[None, :]) ** 2 for a, b in zip(y.T, others.T, strict=True))


def _distance_blocks(y: np.ndarray) -> Iterator[np.ndarray]:
    """The squared distances of all pairs, in blocks."""
    rows = max(1, BLOCK // len(y))
    for start in range(0, len(y) - 1, rows):
        block = squared_distances(y[start:start + rows], y[start + 1:])
        yield block[np.triu_indices(*block.shape[:1], m=block.shape[1])]


def median_distance(y: np.ndarray) -> float:
    """Median squared distance over all pairs of two or more rows, 0 for fewer.

    The bits of non-negative floats sort as the floats do, so the middle one is
    found 16 bits at a time, counting in each pass those that share the bits found."""
    pairs = len(y) * (len(y) - 1) // 2
    if pairs == 0:
        return 0.0
    if pairs <= BLOCK:
        return float(np.median(np.concatenate(list(_distance_blocks(y)))))
    rank, found = (pairs - 1) // 2, 0
    for shift in (48, 32, 16, 0):
        counts = np.zeros(1 << 16, np.int64)
        for block in _distance_blocks(y):
            bits = block.view(np.int64) >> shift
            counts += np.bincount(bits[bits >> 16 == found] & 0xFFFF, minlength=1 << 16)
        upto = np.cumsum(counts)
        digit = int(np.searchsorted(upto, rank, side="right"))
        rank -= int(upto[digit] - counts[digit])
        found = found << 16 | digit
    low = float(np.int64(found).view(np.float64))
    if pairs % 2 or rank + 1 < counts[digit]:
        return low
    return (low + min(float(block[block > low].min(initial=np.inf)) for block in _distance_blocks(y))) / 2


def _kernel_growth(y: np.ndarray, first: int, start: int, gamma: float) -> np.ndarray:
    """What each of the ``ROWS`` values from ``start`` on adds to the kernel sum of a
    segment that begins at ``first``, ``first + 1``, ... and ends with that value."""
    stop = min(start + ROWS, len(y))
    scaled = gamma * squared_distances(y[start:stop], y[first:stop])
    earlier = np.tril(np.exp(-np.minimum(np.maximum(scaled, CLIP_LOW), CLIP_HIGH)), start - first - 1)
    return 2 * np.cumsum(earlier[:, ::-1], axis=1)[:, ::-1] + 1


def segment(values, penalty: float = 10.0, min_size: int = 14, tol: float = 1e-9) -> list[int]:
    """Return the change-points as 0-based positions of the last value of each
    segment except the final one.  With several columns, squared differences add up."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n < 2 * min_size:
        return []
    y = y.reshape(n, -1)
    median = median_distance(y)
    gamma = 1.0 / median if median > 0 else 1.0
    best = np.full(n + 1, np.inf)
    best[0] = -penalty
    changes = np.zeros(n + 1, dtype=int)
    previous = np.zeros(n + 1, dtype=int)

    def path(end: int) -> list[int]:
        found = []
        while end > 0:
            found.append(end)
            end = int(previous[end])
        return found[::-1]

    may_start = np.zeros(n + 1, bool)  # places where a segment may still start
    may_start[0] = True
    sums = np.zeros(n)  # kernel sum from each place to the current value
    dropped: dict[int, np.ndarray] = {}  # places to drop once a segment can start at the key
    for t in range(1, n + 1):
        row = (t - 1) % ROWS
        if row == 0:
            first = int(np.argmax(may_start))
            growth = _kernel_growth(y, first, t - 1, gamma)
        sums[first:t] += growth[row, :t - first]
        if t < min_size:
            continue
        if t - min_size in dropped:
            may_start[dropped.pop(t - min_size)] = False
        able = np.flatnonzero(may_start[:t - min_size + 1])
        length = t - able
        without = best[able] + length - sums[able] / length
        total = without + penalty
        low = total.min()
        near = able[total <= low + tol]
        if len(near) > 1:
            counts = changes[near] + (near > 0)
            near = near[counts == counts.min()]
        chosen = int(min(near, key=path) if len(near) > 1 else near[0])
        best[t] = total[np.searchsorted(able, chosen)]
        changes[t] = changes[chosen] + (chosen > 0)
        previous[t] = chosen
        may_start[t] = True
        # Cutting a segment at t lowers its cost, but for what clipping takes from the
        # kernel of near values: at most 2 * (1 - exp(-CLIP_LOW)) for each value before t.
        slack = 2 * -np.expm1(-CLIP_LOW) * length + 2 * tol
        if (useless := able[without > best[t] + slack]).size:
            dropped[t] = useless
    return [end - 1 for end in path(int(previous[n]))]
