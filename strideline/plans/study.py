"""Jobs of the regime study: stationarity, change-points, regime means,
rolling baselines, detection latency and their cohort summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import regimes, series
from ..sources.sinks import materialize, write_csv
from ..sources.tables import RawTables
from .daily import daily_summary_frame

STUDY = "regime_study"


def series_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort's signal series as a lazy plan over the raw tables."""
    return regimes.signal_series(daily_summary_frame(spark, data_dir))


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact penalised kernel change-points of every series; each is the last date of a regime."""
    return series.change_points(series_frame(spark, data_dir))


def series_and_change_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The signal series and their change-points, both stored for reuse."""
    s = materialize(series_frame(spark, data_dir), "signal_series")
    return s, materialize(series.change_points(s), "change_points")


def stationarity_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF and KPSS per series; also written as CSV rounded to 4 places."""
    tests = materialize(series.stationarity_tests(series_frame(spark, data_dir)), "stationarity_tests")
    write_csv(round_numbers(tests, 4), STUDY, "stationarity_tests")
    return tests


def regime_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before and after means of each change-point; the CSV rounds means and
    delta to 2 places and the percent to 1."""
    s, cps = series_and_change_points(spark, data_dir)
    means = materialize(series.regime_means(s, cps), "regime_means")
    write_csv(round_regime_means(means), STUDY, "regime_means")
    return means


def rolling_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The naive 30-observation rolling mean of every series beside its whole-series mean and SD."""
    return series.rolling_baseline(series_frame(spark, data_dir))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each change-point until the rolling baseline flags a deviation; also written as CSV."""
    s, cps = series_and_change_points(spark, data_dir)
    latency = materialize(series.detection_latency(cps, series.rolling_baseline(s)), "detection_latency")
    write_csv(latency, STUDY, "detection_latency")
    return latency


def regime_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date intervals of each series' regimes, from first date through change-points to last date."""
    s, cps = series_and_change_points(spark, data_dir)
    return series.regime_intervals(s, cps)


def annotated_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life events logged in the week up to each change-point."""
    events = RawTables(spark, data_dir).life_events
    return series.annotate_change_points(change_points(spark, data_dir), events)


def marked_vs_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest detected change-point to each analyst-marked one, with the signed gap in days."""
    marked = RawTables(spark, data_dir).marked_changes
    return series.marked_vs_detected(marked, change_points(spark, data_dir))


def cohort_stationarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series per signal and stationarity verdict across the cohort."""
    return series.cohort_stationarity_summary(series.stationarity_tests(series_frame(spark, data_dir)))


def cohort_change_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signal: series, series with change, change-points, downward ones and shift sizes."""
    s, cps = series_and_change_points(spark, data_dir)
    return series.cohort_change_point_summary(s, cps, series.regime_means(s, cps))


def cohort_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signal: how often and how late the rolling baseline flags detected changes."""
    s, cps = series_and_change_points(spark, data_dir)
    return series.cohort_latency_summary(series.detection_latency(cps, series.rolling_baseline(s)))


def round_numbers(df: DataFrame, places: int) -> DataFrame:
    """Round every double column to ``places`` (half away from zero)."""
    return df.select(*[F.round(c, places).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def round_regime_means(means: DataFrame) -> DataFrame:
    """Regime means as published: means and delta to 2 places, percent to 1."""
    return means.select(
        "subject_id", "signal", "cp_date",
        F.round("before_mean", 2).alias("before_mean"), F.round("after_mean", 2).alias("after_mean"),
        F.round("delta", 2).alias("delta"), F.round("pct_change", 1).alias("pct_change"), "direction")


def regime_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regime study end to end for every subject: the daily mart's signals
    are tested for stationarity, segmented into regimes, and each change-point
    gets its before/after means and the naive baseline's detection latency.
    The four result tables are written as CSV; the returned frame is one row
    per change-point joining the regime-mean and latency results with the
    series' stationarity verdict."""
    s, cps = series_and_change_points(spark, data_dir)
    tests = materialize(series.stationarity_tests(s), "stationarity_tests")
    means = series.regime_means(s, cps)
    latency = series.detection_latency(cps, series.rolling_baseline(s))
    write_csv(round_numbers(tests, 4), STUDY, "stationarity_tests")
    write_csv(cps, STUDY, "change_points")
    write_csv(round_regime_means(means), STUDY, "regime_means")
    write_csv(latency, STUDY, "detection_latency")
    keys = ["subject_id", "signal"]
    return (cps.join(means, keys + ["cp_date"])
            .join(latency.withColumnRenamed("pelt_cp_date", "cp_date"), keys + ["cp_date"])
            .join(tests.select(*keys, "verdict"), keys, "left")
            .select("subject_id", "signal", "cp_number", "cp_date", "before_mean", "after_mean", "delta",
                    "pct_change", "direction", "rolling_flag_date", "latency_days", "verdict"))


def bocpd_change_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online change-point probabilities of every signal series, the real-time
    counterpart of the batch change-point detector."""
    return series.bocpd_change_probability(series_frame(spark, data_dir))
