"""Odd but real input: large bodies, damaged exports, empty batches, degenerate series."""

import datetime as dt
import math

import numpy as np
import pytest

from strideline.operators import load
from strideline.operators.stats import stationarity
from strideline.sources import exports

T0 = dt.datetime(2026, 1, 5)
PAGE = "file_name string, subject_id bigint, feed string, fetched_at timestamp_ntz, body string"
EXPORT = "file_name string, subject_id bigint, exported_at timestamp_ntz, body string"


def test_series_without_residual():
    outlier = [100.0] + [5.0] * 60
    for values in (outlier, [1.0, 2.0] * 40, [float(i) for i in range(80)]):
        for found in (stationarity.adf(values), stationarity.kpss(values)):
            assert found is None or all(math.isfinite(x) for x in found)
    assert stationarity.adf(np.random.default_rng(1).normal(size=100))[1] < 0.05


def test_weeks_without_activity_are_zero(spark):
    rows = [(1, dt.date(2025, 12, 31), 1000.0, 60), (1, dt.date(2026, 1, 1), 500.0, 30), (1, dt.date(2026, 1, 1), None, 5), (1, dt.date(2026, 1, 18), 1.0, 1),
            (2, dt.date(2026, 1, 4), 2.0, 2)]
    table = spark.createDataFrame(rows, "subject_id bigint, activity_date date, distance_meters double, elapsed_time bigint")
    assert sorted(tuple(r) for r in load.weekly_load_summary(table).collect()) == [
        (1, dt.date(2025, 12, 29), 3, 2, 1500.0, 95), (1, dt.date(2026, 1, 5), 0, 0, 0.0, 0), (1, dt.date(2026, 1, 12), 1, 1, 1.0, 1),
        (2, dt.date(2025, 12, 29), 1, 1, 2.0, 2)]
