"""Jobs on regime transitions and on how the daily signals respond to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import physiology, series, transitions
from ..sources.sinks import materialize
from .daily import daily_summary_frame
from .regimes import features_frame
from .study import series_and_change_points


def joint_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regime changes shared by all four daily signals of a subject."""
    return transitions.joint_change_points(daily_summary_frame(spark, data_dir))


def detector_latency_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days the online detector and the rolling baseline each need to notice a regime change."""
    s, cps = series_and_change_points(spark, data_dir)
    return transitions.detector_latency_comparison(s, cps, series.detection_latency(cps, series.rolling_baseline(s)))


def transition_risk_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether regime changes follow more often on days with a high workload ratio."""
    _, cps = series_and_change_points(spark, data_dir)
    return transitions.transition_risk_by_load(features_frame(spark, data_dir), cps)


def transition_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regime change as a passing disruption or a lasting adaptation, by the signal's shape after it."""
    shapes = transitions.transition_shapes(*series_and_change_points(spark, data_dir))
    return transitions.transition_type_clusters(materialize(shapes, "transition_shapes"))


def readiness_response_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly and how late readiness follows HRV and resting heart rate."""
    return physiology.readiness_response_lag(materialize(daily_summary_frame(spark, data_dir), "daily_summary"))


def hmm_regime_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden physiological states of every day from HRV, workload ratio and sleep efficiency."""
    daily = materialize(daily_summary_frame(spark, data_dir), "daily_summary")
    load = features_frame(spark, data_dir).select("subject_id", "activity_date", "acwr_distance")
    return physiology.physiological_states(daily.join(load, ["subject_id", "activity_date"], "left"))
