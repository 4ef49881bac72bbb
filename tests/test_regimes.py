import pytest

from strideline.plans import loadstudy, regimes
from strideline.sql_statements import needed_tables, sql_statement

from .oracle import assert_same_rows

QUERIES = [
    "regime_labels", "regime_dashboard_extract", "dashboard_measures", "regime_shift",
    "regime_summary", "baseline_disagreement", "acwr_exposure", "signal_series", "series_profile",
]
LOAD_QUERIES = [
    "window_labels", "window_label_counts", "pre_transition_features", "describe_comparison", "feature_histogram",
    "cohort_pre_transition_percentiles",
]


def same_as_sql(spark, df, name, data_dir):
    """Compare with the statement; load features that it reads come from their job."""
    extra = {"training_load_features": regimes.features_frame(spark, data_dir).toPandas()} if needed_tables(name) else {}
    return assert_same_rows(df, sql_statement(name), data_dir, extra=extra)


@pytest.mark.parametrize("name", QUERIES)
def test_regime_and_load_queries_match_sql(spark, sf001, name):
    df = getattr(regimes, name)(spark, sf001)
    assert same_as_sql(spark, df, name, sf001) > 0


@pytest.mark.parametrize("name", LOAD_QUERIES)
def test_load_queries_match_sql(spark, sf001, name):
    df = getattr(loadstudy, name)(spark, sf001)
    assert same_as_sql(spark, df, name, sf001) >= 0


@pytest.mark.parametrize("name", ["pre_transition_features", "describe_comparison", "window_label_counts"])
def test_load_study_queries_match_sql_with_transitions(spark, sf01, name):
    # sf0.01 marks no change-point inside a series, so the pre-transition rows
    # are checked on the larger tables.
    df = getattr(loadstudy, name)(spark, sf01)
    assert same_as_sql(spark, df, name, sf01) > 0


@pytest.mark.parametrize("name", ["acwr_exposure", *LOAD_QUERIES])
def test_queries_on_load_features_match_sql_on_odd_tables(spark, odd_dir, name):
    df = getattr(regimes if hasattr(regimes, name) else loadstudy, name)(spark, odd_dir)
    same_as_sql(spark, df, name, odd_dir)
