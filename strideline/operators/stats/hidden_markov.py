"""A hidden Markov model with Gaussian emissions, fitted by expectation-maximisation.

Dimensions are independent within a state, so a missing value simply adds
nothing to the likelihood of its day.
"""

from __future__ import annotations

import numpy as np

#: Smallest variance of a state, in units of the whole series' variance.
LEAST_VARIANCE = 0.05


def _log_emissions(x: np.ndarray, mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    terms = -0.5 * (np.log(2 * np.pi * variance) + (x[:, None, :] - mean) ** 2 / variance)
    return np.nansum(terms, axis=2)


def _smooth(log_emission: np.ndarray, start: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """State probabilities of each day, expected transitions, and log-likelihood."""
    top = log_emission.max(axis=1)
    emission = np.exp(log_emission - top[:, None])
    n, k = emission.shape
    forward, backward, scale = np.empty((n, k)), np.ones((n, k)), np.empty(n)
    state = start
    for t in range(n):
        state = (state if t == 0 else state @ step) * emission[t]
        scale[t] = state.sum()
        state = state / scale[t]
        forward[t] = state
    for t in range(n - 2, -1, -1):
        backward[t] = step @ (emission[t + 1] * backward[t + 1]) / scale[t + 1]
    moves = step * (forward[:-1].T @ (emission[1:] * backward[1:] / scale[1:, None]))
    return forward * backward, moves, float(np.log(scale).sum() + top.sum())


def fit(values: np.ndarray, states: int = 3, iterations: int = 100, tolerance: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each state on each day, and the transition probabilities.

    ``values`` has one row per day and NaN where a value is missing; every
    column needs a value.  The fit starts from equal groups of days by the first
    column, so it gives the same result each time.  States are numbered by the
    mean of the first column, the lowest first."""
    spread = np.nanstd(values, axis=0)
    x = (values - np.nanmean(values, axis=0)) / np.where(spread > 0, spread, 1.0)
    known = ~np.isnan(x)
    filled = np.where(known, x, 0.0)
    group = np.argsort(np.argsort(filled[:, 0], kind="stable"), kind="stable") * states // len(x)
    weight = np.eye(states)[group]
    start = np.full(states, 1 / states)
    step = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(step, 0.9)
    last = -np.inf
    for _ in range(iterations):
        # One day's weight at the overall mean and variance keeps an empty state defined.
        mass = weight.T @ known + 1.0
        mean = weight.T @ filled / mass
        square = weight.T @ filled**2 + 1.0
        variance = np.maximum(square / mass - mean**2, LEAST_VARIANCE)
        weight, moves, likelihood = _smooth(_log_emissions(x, mean, variance), start, step)
        start = weight[0] / weight[0].sum()
        step = (moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True)
        if likelihood - last < tolerance:
            break
        last = likelihood
    order = np.argsort(mean[:, 0], kind="stable")
    return weight[:, order], step[np.ix_(order, order)]
