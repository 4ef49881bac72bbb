"""Jobs for the regime mart, the training-load mart and what the dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import load, regimes
from ..sources.sinks import write_mart
from ..sources.tables import RawTables
from .daily import daily_summary_frame


def regime_frame(spark: SparkSession, data_dir: str, change_source: str = "marked") -> DataFrame:
    """The regime mart as a lazy plan (not written).

    ``change_source="marked"`` labels regimes from the analyst-marked
    change-points; ``"detected"`` uses the change-points the kernel detector
    finds in the same daily series."""
    if change_source == "marked":
        changes = RawTables(spark, data_dir).marked_changes
    elif change_source == "detected":
        from .study import change_points

        changes = change_points(spark, data_dir)
    else:
        raise ValueError(f"change_source must be 'marked' or 'detected', not {change_source!r}")
    return regimes.label_regimes(daily_summary_frame(spark, data_dir), changes)


def features_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training-load mart as a lazy plan (not written)."""
    return load.training_load_features(regime_frame(spark, data_dir))


def regime_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regime mart and replace the stored ``regime_labels``."""
    return write_mart(regime_frame(spark, data_dir), "regime_labels")


def training_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training-load mart and replace the stored ``training_load_features``."""
    return write_mart(features_frame(spark, data_dir), "training_load_features")


def regime_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's columns of the regime mart, ordered by subject and date."""
    return regimes.dashboard_extract(regime_frame(spark, data_dir))


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums of the four signals and averages of the regime band columns."""
    return regimes.dashboard_measures(regime_frame(spark, data_dir))


def regime_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed Regime 1 minus Regime 2 mean of HRV and resting HR per subject."""
    return regimes.regime_shift(regime_frame(spark, data_dir))


def regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics per subject, signal and regime."""
    return regimes.regime_summary(regime_frame(spark, data_dir))


def baseline_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days outside the regime-aware band versus the whole-series band, per subject and signal."""
    return regimes.baseline_disagreement(regime_frame(spark, data_dir))


def joint_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's four signals together lie from what is usual in their regime."""
    return regimes.joint_outliers(regime_frame(spark, data_dir))


def acwr_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each subject's distance workload ratio is defined and above 1.5."""
    return load.acwr_exposure(features_frame(spark, data_dir))


def signal_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four daily signals in long form, nulls dropped: the input of the regime statistics."""
    return regimes.signal_series(daily_summary_frame(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, date range and nulls per signal of each subject's daily series."""
    return regimes.series_profile(daily_summary_frame(spark, data_dir))
