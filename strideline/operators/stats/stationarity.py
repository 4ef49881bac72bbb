"""Augmented Dickey-Fuller and KPSS level-stationarity tests of one series.

ADF (Said and Dickey 1984) regresses the first difference on a constant, the
lagged level and ``p`` lagged differences; ``p`` minimises the Gaussian AIC
over ``0..min(ceil(12 (n/100)^(1/4)), n // 2 - 2)`` with every candidate fitted
on the same rows, and the chosen model is refitted on all rows it allows.
The p-value uses MacKinnon's (1994) response-surface approximation for the
constant-only case.

KPSS (Kwiatkowski et al. 1992) uses Bartlett weights and the automatic
bandwidth of Hobijn, Franses and Ooms (2004); the p-value interpolates the
published critical values and is clamped to [0.01, 0.10].
"""

from __future__ import annotations

import math

import numpy as np

MIN_VALUES = 20

# MacKinnon (1994) approximate p-value surface, constant-only ADF, one variable:
# bounds of the statistic, the switch point, and the small-p / large-p polynomial
# coefficients in increasing powers.
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# KPSS level-test critical values and their significance levels.
KPSS_CRITICAL = (0.347, 0.463, 0.574, 0.739)
KPSS_LEVELS = (0.10, 0.05, 0.025, 0.01)


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def mackinnon_p(tau: float) -> float:
    """Approximate p-value of an ADF statistic (constant only, one variable)."""
    if tau > ADF_TAU_MAX:
        return 1.0
    if tau < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if tau <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * tau ** i for i, c in enumerate(coef)))


def _ols(yv: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, yv, rcond=None)
    resid = yv - x @ beta
    return beta, float(resid @ resid), int(rank)


def _design(y: np.ndarray, lags: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Last ``rows`` observations of dy_t on [const, y_{t-1}, dy_{t-1..t-lags}]."""
    dy = np.diff(y)
    m = len(dy)
    idx = np.arange(m - rows, m)
    cols = [np.ones(rows), y[idx]]
    for j in range(1, lags + 1):
        cols.append(dy[idx - j])
    return dy[idx], np.column_stack(cols)


def _nothing(y: np.ndarray) -> float:
    """Squared residuals up to this are rounding errors."""
    return 1e-22 * len(y) * float(np.max(np.abs(y))) ** 2


def adf(values) -> tuple[float, float] | None:
    """ADF statistic and p-value, or None for short or constant series and those
    that a regression fits without any residual."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n < MIN_VALUES or np.ptp(y) == 0:
        return None
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    if maxlag < 0:
        return None
    rows = (n - 1) - maxlag
    best = None
    for p in range(0, maxlag + 1):
        yv, x = _design(y, p, rows)
        _, ssr, rank = _ols(yv, x)
        # Lags that explain every value leave nothing over: the likelihood has no bound.
        llf = -rows / 2.0 * (math.log(2 * math.pi) + math.log(ssr / rows) + 1.0) if ssr > _nothing(y) else math.inf
        aic = -2.0 * llf + 2.0 * rank
        if best is None or aic < best[0]:
            best = (aic, p)
    p = best[1]
    rows = (n - 1) - p
    yv, x = _design(y, p, rows)
    beta, ssr, rank = _ols(yv, x)
    if ssr <= _nothing(y) or rows <= rank:
        return None
    sigma2 = ssr / (rows - rank)
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    if cov[1, 1] <= 0:
        return None
    tau = float(beta[1] / math.sqrt(cov[1, 1]))
    return tau, mackinnon_p(tau)


def _autocov_sum(e: np.ndarray, i: int) -> float:
    return float(e[i:] @ e[: len(e) - i])


def kpss(values) -> tuple[float, float] | None:
    """KPSS level statistic and interpolated p-value, or None for short or
    constant series."""
    y = np.asarray(values, dtype=float)
    n = len(y)
    if n < MIN_VALUES or np.ptp(y) == 0:
        return None
    e = y - y.mean()
    cov_lags = int(n ** (2.0 / 9.0))
    s0 = float(e @ e) / n
    s1 = 0.0
    for i in range(1, cov_lags + 1):
        prod = _autocov_sum(e, i) / (n / 2.0)
        s0 += prod
        s1 += i * prod
    if s0 <= 0:
        return None
    ratio = s1 / s0
    lags = int(1.1447 * (ratio * ratio) ** (1.0 / 3.0) * n ** (1.0 / 3.0))
    lags = min(lags, n - 1)
    eta = float(np.sum(np.cumsum(e) ** 2)) / (n * n)
    s_hat = float(e @ e)
    for i in range(1, lags + 1):
        s_hat += 2.0 * _autocov_sum(e, i) * (1.0 - i / (lags + 1.0))
    s_hat /= n
    if s_hat <= 0:
        return None
    stat = eta / s_hat
    return stat, float(np.interp(stat, KPSS_CRITICAL, KPSS_LEVELS))
