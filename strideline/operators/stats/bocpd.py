"""Bayesian online change-point detection (Adams and MacKay 2007) in log space.

Each observation either continues the current run (probability ``1 - H``) or
starts a new one (``H``); the hazard ``H`` is constant, ``1 / expected run
length``.  Within a run, values are Normal with unknown mean and variance under
a Normal-Gamma prior, so the predictive of the next value is a Student t.  The
run-length posterior is propagated in log space (log-sum-exp normalisation),
which keeps long stable runs from underflowing.

The change probability at day ``t`` is the posterior mass of ``r_t = 0``: the
probability that ``x_t`` is the first value of a new regime, with ``x_t``
scored under the prior predictive for that branch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

LOG_PI = math.log(math.pi)


def _logsumexp(a: np.ndarray) -> float:
    m = float(np.max(a))
    return m + math.log(float(np.sum(np.exp(a - m))))


def _log_student_t(x: float, mu, kappa, alpha, beta, lg_ratio):
    scale2 = beta * (kappa + 1.0) / (alpha * kappa)
    nu = 2.0 * alpha
    z = (x - mu) ** 2 / (nu * scale2)
    return lg_ratio - 0.5 * (np.log(nu) + LOG_PI + np.log(scale2)) - (nu + 1.0) / 2.0 * np.log1p(z)


def run_length_filter(values, hazard: float = 1 / 30, mu0: float = 0.0, kappa0: float = 1.0,
                      alpha0: float = 1.0, beta0: float = 1.0):
    """Filter one series; returns per-step arrays ``(change_probability,
    map_run_length, mean_run_length, prob_run_at_most_7)``.

    Run length counts the values of the current run including today's, so a
    change today means run length 1.  The first value always starts a run;
    its change probability is reported as the prior hazard."""
    posteriors = run_length_posteriors(values, hazard, mu0, kappa0, alpha0, beta0)
    steps = [(post[0], np.argmax(post) + 1, np.sum(post * np.arange(1, len(post) + 1)), np.sum(post[:7]))
             for post in posteriors]
    cp, rmap, rmean, upto7 = np.array(steps, dtype=float).reshape(-1, 4).T
    cp[:1] = hazard
    return cp, rmap.astype(np.int64), rmean, upto7


def run_length_posteriors(values, hazard: float = 1 / 30, mu0: float = 0.0, kappa0: float = 1.0,
                          alpha0: float = 1.0, beta0: float = 1.0) -> Iterator[np.ndarray]:
    """For each value, the probabilities of run lengths 1, 2, ... given the values so far."""
    prior = Prior(mu0, kappa0, alpha0, beta0)
    runs = None
    for value in np.asarray(values, dtype=float):
        runs = first_run(value, prior) if runs is None else next_runs(runs, value, prior, hazard)
        yield np.exp(runs.log_post)


class Prior(NamedTuple):
    """Normal-Gamma prior of the mean and variance of a run."""

    mu: float = 0.0
    kappa: float = 1.0
    alpha: float = 1.0
    beta: float = 1.0


class Runs(NamedTuple):
    """What is known after a value, for runs of 1, 2, ... values that end with it:
    their log probabilities and the updated prior of each."""

    log_post: np.ndarray
    mu: np.ndarray
    kappa: np.ndarray
    beta: np.ndarray


def first_run(value: float, prior: Prior) -> Runs:
    """The first value always starts a run."""
    return Runs(np.zeros(1), *(np.array([a]) for a in _updated(prior.mu, prior.kappa, prior.beta, value)))


def next_runs(runs: Runs, value: float, prior: Prior, hazard: float) -> Runs:
    """Each run goes on with ``value``, or a new one starts with it."""
    n = len(runs.log_post)
    ratios = _gamma_ratios(prior.alpha, 1 << n.bit_length())[:n + 1]
    alphas = prior.alpha + np.arange(n + 1) / 2.0
    log_pred = _log_student_t(value, runs.mu, runs.kappa, alphas[1:], runs.beta, ratios[1:])
    log_new = float(_log_student_t(value, prior.mu, prior.kappa, prior.alpha, prior.beta, ratios[0]))
    joint = np.concatenate(([_logsumexp(runs.log_post) + math.log(hazard) + log_new],
                            runs.log_post + math.log1p(-hazard) + log_pred))
    old, new = _updated(runs.mu, runs.kappa, runs.beta, value), _updated(prior.mu, prior.kappa, prior.beta, value)
    return Runs(joint - _logsumexp(joint), *(np.concatenate(([b], a)) for a, b in zip(old, new, strict=True)))


def _updated(mu, kappa, beta, value: float):
    return (kappa * mu + value) / (kappa + 1.0), kappa + 1.0, beta + kappa * (value - mu) ** 2 / (2.0 * (kappa + 1.0))


@lru_cache(maxsize=32)
def _gamma_ratios(alpha: float, n: int) -> np.ndarray:
    """``lgamma(a + 1 / 2) - lgamma(a)`` for runs of 0 to ``n`` values, which have ``a = alpha + length / 2``."""
    return np.array([math.lgamma(a + 0.5) - math.lgamma(a) for a in (alpha + np.arange(n + 1) / 2.0).tolist()])


def run_length_filter_direct(values, hazard: float = 1 / 30, mu0: float = 0.0, kappa0: float = 1.0,
                             alpha0: float = 1.0, beta0: float = 1.0):
    """The same recursion in probability space over explicit run lists (for
    checks on short series)."""
    x = [float(v) for v in values]

    def pdf(v, vals):
        kappa, mu, alpha, beta = kappa0, mu0, alpha0, beta0
        for u in vals:
            mu, kappa, alpha, beta = ((kappa * mu + u) / (kappa + 1), kappa + 1, alpha + 0.5,
                                      beta + kappa * (u - mu) ** 2 / (2 * (kappa + 1)))
        nu, s2 = 2 * alpha, beta * (kappa + 1) / (alpha * kappa)
        return math.exp(math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2)) / math.sqrt(nu * math.pi * s2) \
            * (1 + (v - mu) ** 2 / (nu * s2)) ** (-(nu + 1) / 2)

    post = {1: 1.0}
    out = [hazard]
    for t in range(1, len(x)):
        new = {1: sum(post.values()) * hazard * pdf(x[t], [])}
        for length, p in post.items():
            new[length + 1] = p * (1 - hazard) * pdf(x[t], x[t - length:t])
        z = sum(new.values())
        post = {k: v / z for k, v in new.items()}
        out.append(post[1])
    return out
