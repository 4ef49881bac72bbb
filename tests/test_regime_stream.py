import datetime as dt
import tempfile

import numpy as np
import pytest

from strideline.operators import series
from strideline.streaming import regime_changes
from strideline.streaming.alerts import SERIES_SCHEMA

START = dt.date(2026, 1, 1)


def made_up_series():
    """Two subjects with planted level shifts after days 50 and 90, and one without any."""
    rng = np.random.default_rng(4)
    levels = {1: [60] * 50 + [75] * 40 + [62] * 40, 2: [50] * 50 + [40] * 80, 3: [55] * 130}
    return [(subject, "average_hrv", START + dt.timedelta(days=day), float(level + rng.normal(0, 2)))
            for subject, days in levels.items() for day, level in enumerate(days)]


@pytest.fixture(scope="module")
def streamed(spark):
    """The series after three runs: first days with gaps, later days, then the missing and corrected ones."""
    scratch = tempfile.mkdtemp(prefix="regime-stream-")
    rows = made_up_series()
    late = {START + dt.timedelta(days=d) for d in (3, 40, 41, 70)}
    wrong = START + dt.timedelta(days=20)
    first = [(*r[:3], 500.0 if r[2] == wrong else r[3]) for r in rows if r[2] not in late and r[2].month < 4]
    last = [r for r in rows if r[2] in late or r[2] == wrong] + [(1, "average_hrv", None, 1.0), (None, "average_hrv", START, 1.0)]
    for part in (first, [r for r in rows if r[2].month >= 4], last):
        spark.createDataFrame(part, SERIES_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch}/landing")
        regime_changes.run_stream(spark, f"{scratch}/landing", f"{scratch}/state", max_files_per_trigger=2)
    return regime_changes.current_verdicts(spark, f"{scratch}/state").cache()


def test_late_rows_and_restarts_leave_the_batch_verdicts(spark, streamed):
    batch = series.bocpd_change_probability(spark.createDataFrame(made_up_series(), SERIES_SCHEMA))
    want = {(r.subject_id, r.activity_date): (r.change_probability, r.map_run_length) for r in batch.collect()}
    got = {(r.subject_id, r.activity_date): (r.change_probability, r.run_days) for r in streamed.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_planted_changes_are_found_as_the_batch_detector_finds_them(spark, streamed):
    found = {(r.subject_id, r.regime_start): r.noticed_on for r in regime_changes.regime_changes(streamed).collect()}
    cps = series.change_points(spark.createDataFrame(made_up_series(), SERIES_SCHEMA)).collect()
    assert set(found) == {(r.subject_id, r.cp_date + dt.timedelta(days=1)) for r in cps}
    assert set(found) == {(s, START + dt.timedelta(days=d)) for s, d in ((1, 50), (1, 90), (2, 50))}
    assert all((noticed - start).days < 14 for (_, start), noticed in found.items())


def test_a_regime_that_is_doubted_for_a_while_is_listed_once(spark):
    """Made-up verdicts: the run from day 30 is likeliest, then for two days the one from day 0, then the former again."""
    likeliest = [0] * 40 + [30] * 5 + [0] * 2 + [31] + [30] * 5
    rows = [(1, "average_hrv", START + dt.timedelta(days=day), 0.0, START + dt.timedelta(days=first), day - first + 1, 0.95)
            for day, first in enumerate(likeliest)]
    found = regime_changes.regime_changes(spark.createDataFrame(rows, regime_changes.VERDICT_SCHEMA)).collect()
    assert [tuple(r)[2:] for r in found] == [(START + dt.timedelta(days=30), START + dt.timedelta(days=40), 11)]


def test_no_rows(spark):
    assert regime_changes.regime_changes(spark.createDataFrame([], regime_changes.VERDICT_SCHEMA)).count() == 0
