"""Training-load features against sums over plain lists of rows."""

import datetime as dt
import random

import pytest

from strideline.operators.load import training_load_features

COLUMNS = ("subject_id bigint, activity_date date, regime_hrv string, regime_resting_hr string, average_hrv bigint, lowest_heart_rate bigint, "
           "readiness_score bigint, workout_count bigint, total_distance_meters double, total_elapsed_time bigint, total_kilojoules double")


def test_sums_and_ratios_count_rows(spark):
    rng = random.Random(6)
    rows = []
    for subject, days in ((1, 80), (2, 27), (3, 28), (4, 1)):
        date = dt.date(2025, 12, 1)
        for _ in range(days):
            date += dt.timedelta(days=rng.choice([1, 1, 1, 5]))  # days are missing
            load = (rng.randint(1, 3), rng.randint(0, 9) * 1000.0, rng.randint(1, 9) * 600, 500.0) if rng.random() < 0.3 else (None,) * 4
            rows.append((subject, date, "Regime 1", "Regime 2", rng.randint(40, 90), None, 80, *load))
    rows += [(5, dt.date(2026, 1, 1) + dt.timedelta(days=i), None, None, None, None, None, 0, None, None, None) for i in range(40)]
    got = {(r.subject_id, r.activity_date): r for r in training_load_features(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()}
    assert len(got) == len(rows)
    for subject in range(1, 6):
        own = sorted(r for r in rows if r[0] == subject)
        for i, row in enumerate(own):
            r = got[subject, row[1]]
            assert tuple(r[:7]) == row[:7] and r.is_workout_day == int((row[7] or 0) > 0)
            for n in (7, 14, 28):
                last = own[max(0, i - n + 1):i + 1]
                assert r[f"distance_{n}d"] == pytest.approx(sum(x[8] or 0 for x in last))
                assert r[f"elapsed_{n}d"] == sum(x[9] or 0 for x in last)
                assert r[f"workout_days_{n}d"] == sum((x[7] or 0) > 0 for x in last)
                if n < 28:
                    assert r[f"kj_{n}d"] == pytest.approx(sum(x[10] or 0 for x in last))
            assert r.rows_in_28d_window == min(i + 1, 28)
            for name in ("distance", "elapsed"):
                month = r[f"{name}_28d"]
                want = r[f"{name}_7d"] / 7 / (month / 28) if i >= 27 and month > 0 else None
                assert r[f"acwr_{name}"] == (want if want is None else pytest.approx(want))


def test_an_even_load_has_ratio_one(spark):
    rows = [(1, dt.date(2026, 1, 1) + dt.timedelta(days=i), "Regime 1", "Regime 1", 60, 50, 80, 1, 5000.0, 1800, 300.0) for i in range(28)]
    (last,) = training_load_features(spark.createDataFrame(rows, COLUMNS)).filter("rows_in_28d_window = 28").collect()
    assert (last.acwr_distance, last.acwr_elapsed, last.distance_7d, last.workout_days_28d) == (1.0, 1.0, 35000.0, 28)
