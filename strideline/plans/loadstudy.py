"""Jobs of the training-load study: window labels, label checks, comparison
summaries, histograms and permutation tests, written as CSV result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import load
from ..sources.sinks import materialize, write_csv
from ..sources.tables import RawTables
from .regimes import features_frame

STUDY = "load_study"


def window_labels_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows labelled incomplete, comparison or pre-transition (lazy plan)."""
    marked = RawTables(spark, data_dir).marked_changes
    return load.label_windows(features_frame(spark, data_dir), marked)


def window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows labelled incomplete, comparison, or as ending the window before an HRV or resting-HR transition."""
    return window_labels_frame(spark, data_dir)


def window_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per subject and label; pre-transition labels not occurring exactly once are flagged."""
    return load.window_label_counts(window_labels_frame(spark, data_dir))


def pre_transition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-transition rows; also written as CSV."""
    pre = materialize(load.pre_transition_features(window_labels_frame(spark, data_dir)), "pre_transition")
    write_csv(pre, STUDY, "pre_transition_features")
    return pre


def describe_comparison_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison summaries with pre-transition percentiles (lazy plan, not written)."""
    return load.describe_comparison(window_labels_frame(spark, data_dir))


def describe_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison summaries with pre-transition percentiles; also written as CSV."""
    desc = materialize(describe_comparison_frame(spark, data_dir), "describe_comparison")
    write_csv(desc, STUDY, "describe_comparison")
    return desc


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of each load feature's comparison values per subject."""
    return load.feature_histogram(window_labels_frame(spark, data_dir))


def cohort_pre_transition_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where pre-transition load sits in subjects' own comparison distributions, across the cohort."""
    return load.cohort_pre_transition_percentiles(describe_comparison_frame(spark, data_dir))


def permutation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eighteen permutation tests per subject (seed 42); also written as CSV."""
    grid = materialize(load.permutation_grid(window_labels_frame(spark, data_dir)), "permutation_grid")
    write_csv(grid, STUDY, "permutation_grid")
    return grid


def corrected_permutation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The permutation tests with p-values corrected for testing six features at once."""
    return load.corrected_permutation_grid(window_labels_frame(spark, data_dir))


def load_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-load study end to end for every subject.

    Windows are labelled once and stored; label counts are checked per subject
    (violations are reported, not raised, so one subject cannot stop the
    cohort); then the descriptive, permutation and pre-transition tables are
    written as CSV.  Returns the permutation table with each subject's label
    check beside it."""
    from pyspark.sql import functions as F

    labels = materialize(window_labels_frame(spark, data_dir), "window_labels")
    counts = load.window_label_counts(labels)
    write_csv(counts, STUDY, "window_label_counts")
    write_csv(load.describe_comparison(labels), STUDY, "describe_comparison")
    write_csv(load.pre_transition_features(labels), STUDY, "pre_transition_features")
    grid = materialize(load.permutation_grid(labels), "permutation_grid")
    write_csv(grid, STUDY, "permutation_grid")
    bad = counts.groupBy("subject_id").agg(F.max("violation").alias("label_violation"))
    return grid.join(bad, "subject_id", "left")
