"""Two-sided permutation test of a difference in means.

Only the sum of the relabelled "pre" group is needed for each draw, so a draw
picks ``k`` distinct positions of the pooled values: those with the ``k``
smallest random keys.  The smaller of the two groups is drawn, since the
statistic is symmetric.  Draws are made in blocks of bounded size.
Draws come from a generator seeded by the caller, so results repeat exactly.
"""

from __future__ import annotations

import zlib

import numpy as np

TIE_TOLERANCE = 1e-9
BLOCK_KEYS = 500_000  # random keys held at once


def stable_seed(*parts) -> list[int]:
    """Seed material from text and integers, independent of Python's hash salt."""
    out = []
    for p in parts:
        if isinstance(p, (int, np.integer)):
            v = int(p) & ((1 << 64) - 1)
            out.extend([v & 0xFFFFFFFF, v >> 32])
        else:
            out.append(zlib.crc32(str(p).encode("utf-8")))
    return out


def _drawn_sums(pooled: np.ndarray, k: int, n: int, rng: np.random.Generator) -> np.ndarray:
    """Sums of ``k`` distinct values for each of ``n`` draws."""
    block = max(1, BLOCK_KEYS // len(pooled))
    sums = []
    for start in range(0, n, block):
        keys = rng.random((min(block, n - start), len(pooled)))
        sums.append(pooled[np.argpartition(keys, k - 1, axis=1)[:, :k]].sum(axis=1))
    return np.concatenate(sums)


def permutation_test(pre: np.ndarray, comp: np.ndarray, n_draws: int, rng: np.random.Generator):
    """Return ``(observed_diff, p_value)`` or ``(None, None)`` if a side is empty.

    ``observed_diff`` is mean(pre) - mean(comp); a draw is extreme when its
    absolute mean difference is at least ``|observed| - 1e-9``; the p-value is
    ``(extreme + 1) / (n_draws + 1)``."""
    pre = np.asarray(pre, dtype=float)
    comp = np.asarray(comp, dtype=float)
    k, r = len(pre), len(comp)
    if k == 0 or r == 0:
        return None, None
    observed = pre.mean() - comp.mean()
    pooled = np.concatenate([pre, comp])
    total = pooled.sum()
    small = min(k, r)
    sums = _drawn_sums(pooled, small, n_draws, rng)
    s_pre = sums if small == k else total - sums
    diffs = np.abs(s_pre / k - (total - s_pre) / r)
    extreme = int(np.count_nonzero(diffs >= abs(observed) - TIE_TOLERANCE))
    return float(observed), (extreme + 1) / (n_draws + 1)


def largest_first(values: np.ndarray, pre: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """For each draw and measure, the largest statistic among the measures whose
    observed one is no larger.

    ``pre`` holds the positions drawn as the first group, one row for each draw."""
    k, n = pre.shape[1], len(values)
    sums = values[pre].sum(axis=1)
    apart = np.abs(sums / k - (values.sum(axis=0) - sums) / (n - k))
    order = np.argsort(observed, kind="stable")
    out = np.empty_like(apart)
    out[:, order] = np.maximum.accumulate(apart[:, order], axis=1)
    return out


def corrected_tests(pre: np.ndarray, comp: np.ndarray, n_draws: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Differences in means of several measures (columns), and p-values that hold
    for all of them at once.

    Step-down max-T: measures are scaled to one deviation and share each draw, so
    the draws keep how they go together.  A measure is compared with the largest
    statistic of those that stand out no more than it does, and no p-value is
    smaller than that of a measure which stands out more."""
    pooled = np.vstack([pre, comp]).astype(float)
    spread = pooled.std(axis=0)
    scaled = (pooled - pooled.mean(axis=0)) / np.where(spread > 0, spread, 1)
    k, n = len(pre), len(pooled)
    observed = np.abs(scaled[:k].mean(axis=0) - scaled[k:].mean(axis=0))
    extreme = np.zeros(len(observed), int)
    block = max(1, BLOCK_KEYS // (n * max(1, len(observed))))
    for start in range(0, n_draws, block):
        drawn = np.argpartition(rng.random((min(block, n_draws - start), n)), k - 1, axis=1)[:, :k]
        extreme += (largest_first(scaled, drawn, observed) >= observed - TIE_TOLERANCE).sum(axis=0)
    p_values, order = (extreme + 1) / (n_draws + 1), np.argsort(-observed, kind="stable")
    p_values[order] = np.maximum.accumulate(p_values[order])
    return pre.mean(axis=0) - comp.mean(axis=0), p_values
