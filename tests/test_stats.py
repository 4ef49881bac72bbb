"""Checks of the per-series statistics against independent computations."""

import itertools
import math

import numpy as np
import pytest

from strideline.operators.stats import changepoint, permutation, stationarity


def exact_p_value(pre, comp):
    """Share of all relabellings at least as extreme."""
    pre = np.asarray(pre, dtype=float)
    comp = np.asarray(comp, dtype=float)
    pooled = np.concatenate([pre, comp])
    k, m = len(pre), len(pooled)
    observed = abs(pre.mean() - comp.mean())
    total = pooled.sum()
    hits = count = 0
    for idx in itertools.combinations(range(m), k):
        s = pooled[list(idx)].sum()
        d = abs(s / k - (total - s) / (m - k))
        hits += d >= observed - permutation.TIE_TOLERANCE
        count += 1
    return hits / count


def kernel_matrix(values):
    """1 on the diagonal, the clipped Gaussian kernel elsewhere."""
    y = np.asarray(values, dtype=float).reshape(len(values), -1)
    distances = ((y[:, None] - y[None, :]) ** 2).sum(axis=2)
    median = np.median(distances[np.triu_indices(len(y), 1)])
    kernel = np.exp(-np.clip(distances / median if median > 0 else distances, 0.01, 100))
    np.fill_diagonal(kernel, 1)
    return kernel


def segmentation_cost(kernel, ends):
    """Cost of the segments that end at ``ends`` and at the last value."""
    edges = [0, *(e + 1 for e in ends), len(kernel)]
    return sum((b - a) - kernel[a:b, a:b].sum() / (b - a) for a, b in itertools.pairwise(edges))


def brute_force_segmentation(y, penalty, min_size, tol=1e-9):
    """Enumerate every segmentation and keep the best by the same tie rules."""
    n = len(y)
    if n < 2 * min_size:
        return []
    best = None
    kernel = kernel_matrix(y)
    for k in range(0, n // min_size):
        for ends in itertools.combinations(range(min_size - 1, n - min_size), k):
            edges = [0] + [e + 1 for e in ends] + [n]
            if any(b - a < min_size for a, b in zip(edges[:-1], edges[1:])):
                continue
            total = segmentation_cost(kernel, ends) + penalty * k
            cand = (total, k, ends)
            if best is None or total < best[0] - tol or (abs(total - best[0]) <= tol and (k, ends) < best[1:]):
                best = cand
    return list(best[2])


@pytest.mark.parametrize("seed", range(6))
def test_segmentation_is_exact_on_small_series(seed):
    rng = np.random.default_rng(seed)
    n = 18
    y = np.concatenate([rng.normal(0, 1, n // 2), rng.normal(seed % 3, 1, n - n // 2)])
    for penalty in (0.5, 2.0):
        assert changepoint.segment(y, penalty=penalty, min_size=3) == brute_force_segmentation(y, penalty, 3)


@pytest.mark.parametrize("seed", range(4))
def test_long_series_agree_with_a_plain_search_over_all_starts(seed):
    """Rounded values with ties, one and several columns, more values than kernel rows are made at a time."""
    rng = np.random.default_rng(seed)
    y = np.round(np.concatenate([rng.normal(level, 1, 70) for level in (0, 3, 3, -2)]), seed % 2)
    y = np.stack([y, rng.normal(size=len(y))], axis=1) if seed > 1 else y
    total = kernel_matrix(y).cumsum(axis=0).cumsum(axis=1)
    total = np.pad(total, ((1, 0), (1, 0)))
    best = {0: (-2.0, [])}
    for t in range(10, len(y) + 1):
        options = [(best[s][0] + 2 + (t - s) - (total[t, t] - total[s, t] - total[t, s] + total[s, s]) / (t - s),
                    best[s][1] + [s - 1] * (s > 0)) for s in best if t - s >= 10]
        low = min(cost for cost, _ in options)
        best[t] = min((o for o in options if o[0] <= low + 1e-9), key=lambda o: (len(o[1]), o[1]))
    found = changepoint.segment(y, penalty=2, min_size=10)
    assert found == best[len(y)][1] and len(found) >= 2


@pytest.mark.parametrize("n", [1, 2, 3, 40, 41, 42, 43])
def test_median_distance_is_selected_exactly(monkeypatch, n):
    monkeypatch.setattr(changepoint, "BLOCK", 100)
    for decimals in (0, 8):
        y = np.round(np.random.default_rng(n).normal(0, 2, (n, 1)), decimals)
        distances = [(a - b) ** 2 for a, b in itertools.combinations(y[:, 0].tolist(), 2)]
        assert changepoint.median_distance(y) == (np.median(distances) if distances else 0)


def test_level_shift_is_found_on_last_day_of_first_regime():
    y = [0.0] * 40 + [10.0] * 40
    assert changepoint.segment(y, penalty=10, min_size=14) == [39]


def test_short_series_has_no_change_point():
    assert changepoint.segment(list(range(27)), penalty=10, min_size=14) == []


def test_constant_series_has_no_change_point():
    assert changepoint.segment([5.0] * 60, penalty=10, min_size=14) == []


@pytest.mark.parametrize("tau,p", [(-3.065, 0.0292), (-3.239, 0.0179), (-3.060, 0.0296), (-4.232, 0.0006)])
def test_mackinnon_p_values_match_published_pairs(tau, p):
    assert abs(stationarity.mackinnon_p(tau) - p) < 1e-4


def _adf_direct(y):
    """ADF by explicit normal equations, lag chosen by AIC on common rows."""
    y = np.asarray(y, float)
    n = len(y)
    dy = np.diff(y)
    maxlag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)

    def fit(p, start):
        rows = list(range(start, len(dy)))
        X = np.array([[1.0, y[t]] + [dy[t - j] for j in range(1, p + 1)] for t in rows])
        Y = np.array([dy[t] for t in rows])
        xtx_inv = np.linalg.inv(X.T @ X)
        b = xtx_inv @ X.T @ Y
        r = Y - X @ b
        return b, r @ r, len(rows), X.shape[1], xtx_inv

    aics = []
    for p in range(maxlag + 1):
        _, ssr, m, k, _ = fit(p, maxlag)
        aics.append((m * (math.log(2 * math.pi) + math.log(ssr / m) + 1) + 2 * k, p))
    p = min(aics)[1]
    b, ssr, m, k, inv = fit(p, p)
    return b[1] / math.sqrt(ssr / (m - k) * inv[1, 1])


@pytest.mark.parametrize("seed", range(4))
def test_adf_statistic_matches_direct_regression(seed):
    rng = np.random.default_rng(seed)
    y = np.cumsum(rng.normal(size=130)) * 0.3 + rng.normal(size=130)
    tau, p = stationarity.adf(y)
    assert tau == pytest.approx(_adf_direct(y), rel=1e-8)
    assert 0.0 <= p <= 1.0


def _kpss_direct(y):
    y = np.asarray(y, float)
    n = len(y)
    e = y - y.mean()

    def g(i):
        return sum(e[t] * e[t - i] for t in range(i, n)) / n

    m = int(n ** (2 / 9))
    s0 = g(0) + 2 * sum(g(i) for i in range(1, m + 1))
    s1 = 2 * sum(i * g(i) for i in range(1, m + 1))
    lags = min(n - 1, int(1.1447 * ((s1 / s0) ** 2) ** (1 / 3) * n ** (1 / 3)))
    partial = np.cumsum(e)
    lrv = g(0) + 2 * sum((1 - i / (lags + 1)) * g(i) for i in range(1, lags + 1))
    return (partial @ partial / n ** 2) / lrv


@pytest.mark.parametrize("seed", range(4))
def test_kpss_statistic_matches_direct_formula(seed):
    rng = np.random.default_rng(seed)
    y = rng.normal(size=120) + np.linspace(0, seed, 120)
    stat, p = stationarity.kpss(y)
    assert stat == pytest.approx(_kpss_direct(y), rel=1e-9)
    assert 0.01 <= p <= 0.10


def test_short_or_constant_series_are_not_tested():
    assert stationarity.adf(list(range(19))) is None
    assert stationarity.kpss([3.0] * 50) is None


def test_permutation_hand_case():
    rng = np.random.default_rng(permutation.stable_seed(42, 1, "f", "g"))
    diff, p = permutation.permutation_test([10.0], [1.0, 2.0, 3.0], 10_000, rng)
    assert diff == pytest.approx(8.0)
    assert abs(p - (10_000 * 0.25 + 1) / 10_001) < 0.02


@pytest.mark.parametrize("seed", range(5))
def test_permutation_p_agrees_with_enumeration(seed):
    rng = np.random.default_rng(seed)
    k = 1 + seed % 3
    pre = rng.normal(1, 1, k).round(1)
    comp = rng.normal(0, 1, 11).round(1)
    exact = exact_p_value(pre, comp)
    _, p = permutation.permutation_test(pre, comp, 10_000, np.random.default_rng(7))
    assert abs(p - (10_000 * exact + 1) / 10_001) < 0.02


def test_permutation_large_group_uses_key_draws():
    rng = np.random.default_rng(3)
    pre = rng.normal(0.5, 1, 9)
    comp = rng.normal(0, 1, 9)
    exact = exact_p_value(pre, comp)
    _, p = permutation.permutation_test(pre, comp, 10_000, np.random.default_rng(1))
    assert abs(p - (10_000 * exact + 1) / 10_001) < 0.02


def test_empty_side_gives_nulls():
    assert permutation.permutation_test([], [1.0], 100, np.random.default_rng(0)) == (None, None)
    assert permutation.permutation_test([1.0], [], 100, np.random.default_rng(0)) == (None, None)


def test_bocpd_log_space_matches_direct_recursion():
    from strideline.operators.stats import bocpd

    rng = np.random.default_rng(5)
    y = np.concatenate([rng.normal(50, 3, 20), rng.normal(60, 3, 15)])
    cp, _, _, _ = bocpd.run_length_filter(y, hazard=1 / 30, mu0=50, beta0=9)
    direct = bocpd.run_length_filter_direct(y, hazard=1 / 30, mu0=50, beta0=9)
    assert np.allclose(cp, direct, rtol=1e-9, atol=1e-12)


def test_bocpd_long_stable_run_does_not_underflow():
    from strideline.operators.stats import bocpd

    y = np.concatenate([np.full(600, 50.0) + np.sin(np.arange(600)) * 0.01, np.full(30, 70.0)])
    cp, rmap, _, _ = bocpd.run_length_filter(y, mu0=50, beta0=1)
    assert np.isfinite(cp).all()
    assert rmap[599] == 600 and rmap[-1] <= 31
