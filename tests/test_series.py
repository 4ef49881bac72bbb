"""Regime-study jobs against DuckDB statements, given the Spark change-points."""

import datetime as dt

import pytest

from strideline.operators import load, series
from strideline.plans import loadstudy, study
from strideline.sql_statements import sql_statement

from .oracle import assert_same_rows

DOWNSTREAM = [
    "regime_means", "detection_latency", "regime_intervals", "annotated_change_points", "marked_vs_detected",
    "cohort_change_point_summary", "cohort_latency_summary",
]


@pytest.fixture(scope="module")
def cps_sf01(spark, sf01):
    return study.change_points(spark, sf01).toPandas()


def test_rolling_baseline_matches_sql(spark, sf001):
    assert assert_same_rows(study.rolling_baseline(spark, sf001), sql_statement("rolling_baseline"), sf001) > 0


@pytest.mark.parametrize("name", DOWNSTREAM)
def test_change_point_consumers_match_sql(spark, sf01, cps_sf01, name):
    assert len(cps_sf01) > 0
    df = getattr(study, name)(spark, sf01)
    assert assert_same_rows(df, sql_statement(name), sf01, extra={"change_points": cps_sf01}) > 0


def test_change_points_on_planted_shift(spark):
    start = dt.date(2025, 1, 1)
    rows = [(7, "average_hrv", start + dt.timedelta(days=i), 50.0 if i < 40 else 70.0) for i in range(80)]
    rows += [(8, "average_hrv", start + dt.timedelta(days=i), 60.0) for i in range(80)]
    rows += [(9, "average_hrv", start + dt.timedelta(days=i), float(i % 3)) for i in range(20)]
    df = spark.createDataFrame(rows, "subject_id bigint, signal string, activity_date date, value double")
    got = series.change_points(df.repartition(3)).collect()
    assert [(r.subject_id, r.cp_number, r.cp_date) for r in got] == [(7, 1, start + dt.timedelta(days=39))]


def test_stationarity_of_short_series_is_null(spark):
    start = dt.date(2025, 1, 1)
    rows = [(1, "readiness_score", start + dt.timedelta(days=i), float(i % 5)) for i in range(15)]
    df = spark.createDataFrame(rows, "subject_id bigint, signal string, activity_date date, value double")
    (r,) = series.stationarity_tests(df).collect()
    assert r.n_values == 15 and r.adf_stat is None and r.kpss_p is None and r.verdict is None


def test_permutation_grid_independent_of_partitioning(spark, sf01):
    labels = loadstudy.window_labels_frame(spark, sf01).cache()
    a = load.permutation_grid(labels.repartition(1), n_draws=2000).toPandas()
    b = load.permutation_grid(labels.repartition(7, "activity_date"), n_draws=2000).toPandas()
    keys = ["subject_id", "feature", "comparison_to"]
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    assert a.equals(b)
    assert len(a) == 18 * labels.select("subject_id").distinct().count()
    assert a["p_value"].notna().any()


def test_bocpd_resets_run_length_after_planted_shift(spark):
    start = dt.date(2025, 1, 1)
    rows = [(3, "average_hrv", start + dt.timedelta(days=i), (50.0 if i < 60 else 75.0) + (i % 5) * 0.5)
            for i in range(90)]
    df = spark.createDataFrame(rows, "subject_id bigint, signal string, activity_date date, value double")
    out = series.bocpd_change_probability(df).orderBy("activity_date").toPandas()
    assert len(out) == 90
    assert out["map_run_length"].iloc[59] >= 50
    assert out["map_run_length"].iloc[-1] <= 31
    assert out["change_probability"].between(0, 1).all()


def test_regime_mart_from_detected_change_points(spark, sf01, cps_sf01):
    from pyspark.sql import functions as F

    from strideline.plans import regimes as regime_jobs

    lab = regime_jobs.regime_frame(spark, sf01, change_source="detected")
    hrv = cps_sf01[cps_sf01["signal"] == "average_hrv"]
    assert len(hrv) > 0
    subject, cp = int(hrv.iloc[0]["subject_id"]), hrv.iloc[0]["cp_date"]
    rows = lab.filter(F.col("subject_id") == subject).select("activity_date", "regime_hrv").collect()
    assert {r.regime_hrv for r in rows if r.activity_date <= cp} == {"Regime 1"}
    assert {r.regime_hrv for r in rows if r.activity_date > cp} == {"Regime 2"}
