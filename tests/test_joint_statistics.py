"""Quantile sketches, joint outliers and corrected permutation tests against direct calculation."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideline.operators import load, regimes, sketches
from strideline.operators.stats.permutation import corrected_tests, largest_first
from strideline.plans import daily, loadstudy

DAY = dt.date(2026, 1, 1)


def test_month_quantiles_from_daily_sketches(spark):
    rng = np.random.default_rng(3)
    rows = [(s, dt.datetime(2026, 1 + d // 28, 1 + d % 28), float(v)) for s in (1, 2) for d in range(56) for v in rng.normal(60 + d, 15, 400)]
    rows += [(3, dt.datetime(2026, 1, 1), None), (4, dt.datetime(2026, 1, 1), 50.0)]
    readings = spark.createDataFrame(rows, "subject_id bigint, start_time timestamp_ntz, heart_rate double")
    got = {(r.subject_id, r.span_start.month): r for r in sketches.span_quantiles(sketches.daily_heart_rate_sketches(readings)).collect()}
    assert set(got) == {(1, 1), (1, 2), (2, 1), (2, 2), (4, 1)} and got[4, 1].median == 50
    for (subject, month), r in got.items():
        values = np.sort([v for s, t, v in rows if s == subject and t.month == month])
        assert r.readings == len(values)
        for name, q in sketches.QUANTILES.items():
            assert abs((values <= r[name]).mean() - q) < 0.03 or len(values) == 1


def test_every_reading_is_in_the_quantiles(spark, sf001):
    total = daily.stage_heart_rate(spark, sf001).count()
    assert daily.heart_rate_quantiles(spark, sf001).agg(F.sum("readings")).first()[0] == total


def regime_days(signals):
    names = ", ".join(f"{s} double" for s in regimes.SIGNALS)
    rows = [(subject, "Regime 1", f"Regime {1 + (i >= split)}", DAY + dt.timedelta(days=i), *map(float, v))
            for subject, split, values in signals for i, v in enumerate(values)]
    return rows, f"subject_id bigint, regime_hrv string, regime_resting_hr string, activity_date date, {names}"


def test_joint_outliers_find_what_no_signal_shows(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(0, 1, (120, 1)) * [10, -4, 3, 5] + rng.normal(0, 0.4, (120, 4)) + [70, 50, 85, 80]
    base[40] = [82, 55, 85, 80]  # made up: HRV and resting heart rate both high, which never go together here
    constant = base.copy()
    constant[:, 3] = 1
    rows, schema = regime_days([(1, 60, base), (2, 100, base), (3, 200, constant)])
    rows.append((1, "Regime 1", "Regime 1", DAY + dt.timedelta(days=500), 1.0, None, 1.0, 1.0))
    got = {(r.subject_id, r.activity_date): r for r in regimes.joint_outliers(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == len(rows) - 1
    planted = got[1, DAY + dt.timedelta(days=40)]
    assert planted.stands_out and planted.largest_z < 2
    for part in (base[:60], base[60:]):
        inverse = np.linalg.inv(np.cov(part.T))
        first = 0 if part is base[:60] or len(part) == 60 and (part == base[:60]).all() else 60
        for i, day in enumerate(part - part.mean(axis=0)):
            assert got[1, DAY + dt.timedelta(days=first + i)].distance_squared == pytest.approx(day @ inverse @ day, rel=1e-6)
    assert {r.distance_squared for (s, d), r in got.items() if s == 3 or s == 2 and d >= DAY + dt.timedelta(days=100)} == {None}


def test_corrected_p_values_equal_enumeration():
    rng = np.random.default_rng(7)
    pre, comp = rng.normal(1, 1, (3, 4)), rng.normal(0, 1, (8, 4))
    pre[:, 1] = pre[:, 0] + 0.1  # two measures that go together
    pooled = np.vstack([pre, comp])
    scaled = (pooled - pooled.mean(axis=0)) / pooled.std(axis=0)
    observed = np.abs(scaled[:3].mean(axis=0) - scaled[3:].mean(axis=0))
    order = sorted(range(4), key=lambda f: -observed[f])
    exact, draws = np.zeros(4), list(combinations(range(11), 3))
    for draw in draws:
        apart = np.abs(scaled[list(draw)].mean(axis=0) - np.delete(scaled, draw, axis=0).mean(axis=0))
        for i, f in enumerate(order):
            exact[f] += max(apart[g] for g in order[i:]) >= observed[f] - 1e-9
    exact /= len(draws)
    for i, f in enumerate(order[1:], 1):
        exact[f] = max(exact[f], exact[order[i - 1]])
    assert (largest_first(scaled, np.array(draws), observed) >= observed - 1e-9).mean(axis=0) == pytest.approx(exact, abs=0.2)
    diff, p_values = corrected_tests(pre, comp, 40_000, np.random.default_rng(1))
    assert diff == pytest.approx(pre.mean(axis=0) - comp.mean(axis=0))
    assert p_values == pytest.approx(exact, abs=0.01)


def test_corrected_grid(spark, sf01):
    labels = loadstudy.window_labels_frame(spark, sf01)
    got = load.corrected_permutation_grid(labels, n_draws=500).collect()
    plain = {(r.subject_id, r.comparison_to, r.feature): r for r in load.permutation_grid(labels, n_draws=500).collect()}
    assert len(got) == len(plain) == 18 * len({r.subject_id for r in got})
    tested = [r for r in got if r.p_value is not None]
    assert tested and all(0 < r.p_value <= 1 for r in tested)
    assert all(r.n_pre == 0 or r.observed_diff is None for r in got if r.p_value is None)
    assert sum(r.p_value for r in tested) > sum(plain[r.subject_id, r.comparison_to, r.feature].p_value for r in tested)
