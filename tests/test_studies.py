"""End-to-end studies write their result tables as CSV with the published rounding."""

import glob
import os

import pandas as pd

from strideline.plans import loadstudy, study
from strideline.session import output_path
from strideline.sources.sinks import latest_version


def _csv(spark, study_name, table):
    folder = latest_version(spark, output_path(spark, "results", study_name, table)).replace("file:", "")
    parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
    assert parts, folder
    return pd.concat([pd.read_csv(p) for p in parts if os.path.getsize(p) > 0] or [pd.DataFrame()])


def _decimals(x):
    text = repr(float(x))
    return len(text.split(".")[1]) if "." in text and "e" not in text else 0


def test_regime_study_writes_its_tables(spark, sf01):
    out = study.regime_study(spark, sf01).toPandas()
    assert len(out) > 0 and out["cp_number"].min() == 1
    tests = _csv(spark, "regime_study", "stationarity_tests")
    assert list(tests.columns)[:3] == ["subject_id", "signal", "n_values"]
    assert all(_decimals(v) <= 4 for v in tests["adf_stat"].dropna())
    means = _csv(spark, "regime_study", "regime_means")
    assert all(_decimals(v) <= 2 for v in means["before_mean"].dropna())
    assert all(_decimals(v) <= 1 for v in means["pct_change"].dropna())
    assert len(_csv(spark, "regime_study", "detection_latency")) == len(out)


def test_load_study_writes_its_tables(spark, sf01):
    out = loadstudy.load_study(spark, sf01).toPandas()
    n_subjects = out["subject_id"].nunique()
    assert len(out) == 18 * n_subjects
    assert set(out["comparison_to"]) == {"pre_hrv_transition", "pre_rhr_transition", "pre_combined"}
    grid = _csv(spark, "load_study", "permutation_grid")
    assert len(grid) == len(out)
    desc = _csv(spark, "load_study", "describe_comparison")
    assert len(desc) == 6 * n_subjects
    counts = _csv(spark, "load_study", "window_label_counts")
    assert {"pre_hrv_transition", "pre_rhr_transition"} <= set(counts["window_label"])
