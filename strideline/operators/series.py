"""Regime statistics over the cohort's daily signal series.

A series is the non-null values of one signal of one subject in date order
(``subject_id, signal, activity_date, value``).  Positions in a series count
observations, not calendar days.  Statistics that need the whole series in one
place (ADF, KPSS, kernel segmentation) run as grouped Arrow UDFs, one group per
series; the rest are window and join plans.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .stats import changepoint, stationarity

SERIES_KEYS = ["subject_id", "signal"]

CHANGE_POINT_SCHEMA = "subject_id bigint, signal string, cp_number int, cp_date date"
STATIONARITY_SCHEMA = (
    "subject_id bigint, signal string, n_values bigint, adf_stat double, adf_p double, "
    "kpss_stat double, kpss_p double"
)


def change_points(series: DataFrame, penalty: float = 10.0, min_size: int = 14) -> DataFrame:
    """Exact penalised kernel segmentation of every series; one row per
    change-point, dated by the last value of the regime it ends."""

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("activity_date")
        ends = changepoint.segment(pdf["value"].to_numpy(dtype=float), penalty=penalty, min_size=min_size)
        dates = pdf["activity_date"].to_numpy()
        return pd.DataFrame({
            "subject_id": np.full(len(ends), pdf["subject_id"].iloc[0], dtype="int64"),
            "signal": pd.Series([pdf["signal"].iloc[0]] * len(ends), dtype="object"),
            "cp_number": np.arange(1, len(ends) + 1, dtype="int32"),
            "cp_date": pd.Series([dates[i] for i in ends], dtype="object"),
        })

    ship_package(series.sparkSession)
    return (series.select("subject_id", "signal", "activity_date", "value")
            .groupBy(*SERIES_KEYS).applyInPandas(per_series, CHANGE_POINT_SCHEMA))


def _verdict(adf_reject, kpss_reject):
    return (F.when(adf_reject & kpss_reject, "Trend-stationary")
            .when(kpss_reject, "Non-stationary")
            .when(adf_reject, "Stationary")
            .otherwise("Ambiguous"))


def stationarity_tests(series: DataFrame) -> DataFrame:
    """ADF and KPSS per series with the joint verdict.  Both tests run in one
    pass over each series; short or constant series give nulls."""

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("activity_date")["value"].to_numpy(dtype=float)
        a = stationarity.adf(y)
        k = stationarity.kpss(y)
        return pd.DataFrame({
            "subject_id": [int(pdf["subject_id"].iloc[0])],
            "signal": [pdf["signal"].iloc[0]],
            "n_values": [len(y)],
            "adf_stat": [a[0] if a else None],
            "adf_p": [a[1] if a else None],
            "kpss_stat": [k[0] if k else None],
            "kpss_p": [k[1] if k else None],
        })

    ship_package(series.sparkSession)
    tested = (series.select("subject_id", "signal", "activity_date", "value")
              .groupBy(*SERIES_KEYS).applyInPandas(per_series, STATIONARITY_SCHEMA))
    adf_reject = F.col("adf_p") < 0.05
    kpss_reject = F.col("kpss_p") < 0.05
    done = F.col("adf_p").isNotNull() & F.col("kpss_p").isNotNull()
    return tested.select(
        "subject_id", "signal", "n_values", "adf_stat", "adf_p",
        F.when(F.col("adf_p").isNotNull(), F.when(adf_reject, "Reject H0").otherwise("Fail")).alias("adf_result"),
        "kpss_stat", "kpss_p",
        F.when(F.col("kpss_p").isNotNull(), F.when(kpss_reject, "Reject H0").otherwise("Fail")).alias("kpss_result"),
        F.when(done, _verdict(adf_reject, kpss_reject)).alias("verdict"),
    )


def regime_means(series: DataFrame, cps: DataFrame) -> DataFrame:
    """Mean of all values on or before each change-point and of all after it,
    with the absolute and percent shift and its direction."""
    j = cps.select("subject_id", "signal", "cp_date").join(series, SERIES_KEYS)
    agg = j.groupBy("subject_id", "signal", "cp_date").agg(
        F.avg(F.when(F.col("activity_date") <= F.col("cp_date"), F.col("value"))).alias("before_mean"),
        F.avg(F.when(F.col("activity_date") > F.col("cp_date"), F.col("value"))).alias("after_mean"),
    )
    delta = F.abs(F.col("after_mean") - F.col("before_mean"))
    return agg.select(
        "subject_id", "signal", "cp_date", "before_mean", "after_mean",
        delta.alias("delta"),
        F.when(F.col("before_mean") != 0, delta / F.col("before_mean") * 100).alias("pct_change"),
        F.when(F.col("after_mean") < F.col("before_mean"), "↓ DOWN").otherwise("↑ UP").alias("direction"),
    )


def rolling_baseline(series: DataFrame, window: int = 30, min_periods: int = 10) -> DataFrame:
    """Mean of the last ``window`` observations, defined from ``min_periods``,
    beside the whole-series mean and sample SD."""
    ordered = Window.partitionBy(*SERIES_KEYS).orderBy("activity_date").rowsBetween(1 - window, 0)
    whole = Window.partitionBy(*SERIES_KEYS)
    n = F.count("value").over(ordered)
    return series.select(
        "subject_id", "signal", "activity_date", "value",
        n.cast("int").alias("n_in_window"),
        F.when(n >= min_periods, F.avg("value").over(ordered)).alias("rolling_mean_30"),
        F.avg("value").over(whole).alias("series_mean"),
        F.stddev_samp("value").over(whole).alias("series_sd"),
    )


def prior_regime_baselines(series: DataFrame, cps: DataFrame) -> DataFrame:
    """Mean and sample SD of the regime each change-point ends: the values
    after the previous change-point (or from the series start) up to and
    including this one."""
    prev = F.lag("cp_date").over(Window.partitionBy(*SERIES_KEYS).orderBy("cp_date"))
    c = cps.select("subject_id", "signal", "cp_date", prev.alias("prev_cp"))
    j = c.join(series, SERIES_KEYS).filter(
        (F.col("activity_date") <= F.col("cp_date"))
        & (F.col("prev_cp").isNull() | (F.col("activity_date") > F.col("prev_cp"))))
    return j.groupBy("subject_id", "signal", "cp_date").agg(
        F.avg("value").alias("ref_mean"), F.stddev_samp("value").alias("ref_sd"))


def detection_latency(cps: DataFrame, baseline: DataFrame, reference: str = "series",
                      series: DataFrame | None = None) -> DataFrame:
    """Days from each change-point to the first later date whose rolling mean
    is more than one SD from the reference mean; null when never.

    ``reference="series"`` (the default) compares with the mean and SD of the
    whole series; ``reference="prior_regime"`` with those of the regime the
    change-point ends (``series`` is then required)."""
    c = cps.select("subject_id", "signal", F.col("cp_date").alias("pelt_cp_date"))
    rolled = baseline.filter(F.col("rolling_mean_30").isNotNull())
    if reference == "series":
        flagged = (rolled
                   .filter(F.abs(F.col("rolling_mean_30") - F.col("series_mean")) > F.col("series_sd"))
                   .select("subject_id", "signal", F.col("activity_date").alias("flag_date")))
        pairs = c.join(flagged, SERIES_KEYS)
    elif reference == "prior_regime":
        if series is None:
            raise ValueError("reference='prior_regime' needs the series")
        refs = prior_regime_baselines(series, cps).withColumnRenamed("cp_date", "pelt_cp_date")
        pairs = (c.join(refs, ["subject_id", "signal", "pelt_cp_date"])
                 .join(rolled.select("subject_id", "signal", F.col("activity_date").alias("flag_date"),
                                     "rolling_mean_30"), SERIES_KEYS)
                 .filter(F.abs(F.col("rolling_mean_30") - F.col("ref_mean")) > F.col("ref_sd")))
    else:
        raise ValueError(f"reference must be 'series' or 'prior_regime', not {reference!r}")
    first = (pairs
             .filter(F.col("flag_date") > F.col("pelt_cp_date"))
             .groupBy("subject_id", "signal", "pelt_cp_date")
             .agg(F.min("flag_date").alias("rolling_flag_date")))
    out = c.join(first, ["subject_id", "signal", "pelt_cp_date"], "left")
    return out.select(
        "subject_id", "signal", "pelt_cp_date", "rolling_flag_date",
        F.datediff("rolling_flag_date", "pelt_cp_date").cast("int").alias("latency_days"),
    )


def regime_intervals(series: DataFrame, cps: DataFrame) -> DataFrame:
    """Consecutive date intervals from each series' first date through its
    change-points to its last date."""
    ends = series.groupBy(*SERIES_KEYS).agg(F.min("activity_date").alias("first_date"),
                                            F.max("activity_date").alias("last_date"))
    lists = cps.groupBy(*SERIES_KEYS).agg(F.array_sort(F.collect_list("cp_date")).alias("cps"))
    b = (ends.join(lists, SERIES_KEYS, "left")
         .select(*SERIES_KEYS,
                 F.concat(F.array("first_date"), F.coalesce("cps", F.array().cast("array<date>")),
                          F.array("last_date")).alias("bounds")))
    pairs = F.transform(F.sequence(F.lit(1), F.size("bounds") - 1),
                        lambda i: F.struct(i.alias("interval_number"),
                                           F.element_at("bounds", i).alias("start_date"),
                                           F.element_at("bounds", i + 1).alias("end_date")))
    return b.select(*SERIES_KEYS, F.inline(pairs))


def annotate_change_points(cps: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Life events logged from ``days`` days before each change-point up to it.

    Each change-point is expanded to the dates of its window and joined to the
    events on ``(subject_id, date)``: an exact equi-join, so no event is paired
    with a change-point it cannot match."""
    window_days = cps.select(
        "subject_id", "signal", "cp_date",
        F.explode(F.sequence(F.date_sub("cp_date", days), F.col("cp_date"))).alias("event_date"))
    ev = events.select("subject_id", "event_date", F.regexp_replace("label", r"(?U)^\s+|\s+$", "").alias("label"))
    matched = window_days.join(ev, ["subject_id", "event_date"])
    per_label = matched.groupBy("subject_id", "signal", "cp_date", "label").agg(
        F.min("event_date").alias("first_date"), F.count(F.lit(1)).alias("n"))
    per_cp = per_label.groupBy("subject_id", "signal", "cp_date").agg(
        F.concat_ws("; ", F.transform(F.array_sort(F.collect_list(F.struct("first_date", "label"))),
                                      lambda s: s["label"])).alias("labels"),
        F.sum("n").alias("n_events"))
    return (cps.select("subject_id", "signal", "cp_date")
            .join(per_cp, ["subject_id", "signal", "cp_date"], "left")
            .select("subject_id", "signal", "cp_date", "labels",
                    F.coalesce("n_events", F.lit(0).cast("bigint")).alias("n_events")))


def marked_vs_detected(marked: DataFrame, cps: DataFrame) -> DataFrame:
    """Nearest detected change-point of the same series for each distinct
    marked date, and the signed gap in days (ties to the earlier detection).

    Marked and detected dates are merged per series and the neighbours found
    with ordered window frames, so no pairs are formed."""
    m = marked.select("subject_id", "signal", F.col("cp_date").alias("d")).distinct().withColumn("kind", F.lit(1))
    d = cps.select("subject_id", "signal", F.col("cp_date").alias("d")).withColumn("kind", F.lit(0))
    both = m.unionByName(d).withColumn("det", F.when(F.col("kind") == 0, F.col("d")))
    w = Window.partitionBy(*SERIES_KEYS).orderBy("d", "kind")
    prev_det = F.last("det", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    next_det = F.first("det", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    near = (both.select("*", prev_det.alias("prev"), next_det.alias("next"))
            .filter(F.col("kind") == 1))
    chosen = (F.when(F.col("prev").isNull(), F.col("next"))
              .when(F.col("next").isNull(), F.col("prev"))
              .when(F.datediff("d", "prev") <= F.datediff("next", "d"), F.col("prev"))
              .otherwise(F.col("next")))
    return near.select(
        "subject_id", "signal", F.col("d").alias("marked_date"), chosen.alias("detected_date"),
    ).withColumn("days_off", F.datediff("detected_date", "marked_date").cast("int"))


def cohort_stationarity_summary(tests: DataFrame) -> DataFrame:
    """Series per signal and verdict (``Not tested`` for null), with shares."""
    v = tests.select("signal", F.coalesce("verdict", F.lit("Not tested")).alias("verdict"))
    counts = v.groupBy("signal", "verdict").agg(F.count(F.lit(1)).alias("n_series"))
    total = F.sum("n_series").over(Window.partitionBy("signal"))
    return counts.select("signal", "verdict", "n_series", (F.col("n_series") / total).alias("share"))


def cohort_change_point_summary(series: DataFrame, cps: DataFrame, means: DataFrame) -> DataFrame:
    """Per signal: series, series with change, change-points, downward ones,
    mean absolute shift and median percent shift."""
    per_series = series.select(*SERIES_KEYS).distinct()
    n_cp = cps.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("n_cp"))
    s = (per_series.join(n_cp, SERIES_KEYS, "left")
         .groupBy("signal")
         .agg(F.count(F.lit(1)).alias("n_series"),
              F.count(F.when(F.col("n_cp") > 0, 1)).alias("n_with_change"),
              F.coalesce(F.sum("n_cp"), F.lit(0)).cast("bigint").alias("n_change_points")))
    m = means.groupBy("signal").agg(
        F.count(F.when(F.col("direction") == "↓ DOWN", 1)).alias("n_down"),
        F.avg("delta").alias("mean_delta"),
        F.median("pct_change").alias("median_pct_change"))
    return (s.join(m, "signal", "left")
            .select("signal", "n_series", "n_with_change", "n_change_points",
                    F.coalesce("n_down", F.lit(0).cast("bigint")).alias("n_down"),
                    "mean_delta", "median_pct_change"))


def cohort_latency_summary(latency: DataFrame) -> DataFrame:
    """Per signal: change-points, flagged ones, mean, median and max latency."""
    return latency.groupBy("signal").agg(
        F.count(F.lit(1)).alias("n_change_points"),
        F.count("latency_days").alias("n_flagged"),
        F.avg("latency_days").alias("mean_latency_days"),
        F.median("latency_days").alias("median_latency_days"),
        F.max("latency_days").alias("max_latency_days"),
    )


BOCPD_SCHEMA = (
    "subject_id bigint, signal string, activity_date date, value double, change_probability double, "
    "map_run_length bigint, mean_run_length double, prob_run_at_most_7 double"
)


def run_length_prior(y: np.ndarray, burn_in: int = 14) -> dict[str, float]:
    """Normal-Gamma prior of the online detector, from the first ``burn_in``
    values: their mean, and their variance as scale."""
    head = y[:burn_in]
    mu0 = float(head.mean()) if len(head) else 0.0
    var0 = float(head.var(ddof=1)) if len(head) > 1 else 0.0
    return {"mu0": mu0, "kappa0": 1.0, "alpha0": 1.0, "beta0": var0 if var0 > 0 else max(abs(mu0), 1.0) * 1e-2}


def bocpd_change_probability(series: DataFrame, hazard: float = 1 / 30, burn_in: int = 14) -> DataFrame:
    """Online Bayesian change-point detection per series: for every day, the
    probability that a new regime starts that day, the most likely and the
    expected run length, and the probability that the current regime is at
    most a week old.

    The Normal-Gamma prior is centred on the mean of the first ``burn_in``
    values with their variance as scale (one unit of prior weight); the
    expected regime length ``1 / hazard`` defaults to 30 days."""
    from .stats import bocpd

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("activity_date")
        y = pdf["value"].to_numpy(dtype=float)
        cp, rmap, rmean, upto7 = bocpd.run_length_filter(y, hazard=hazard, **run_length_prior(y, burn_in))
        return pd.DataFrame({
            "subject_id": pdf["subject_id"].astype("int64").to_numpy(),
            "signal": pdf["signal"].to_numpy(),
            "activity_date": pdf["activity_date"].to_numpy(),
            "value": y,
            "change_probability": cp,
            "map_run_length": rmap.astype("int64"),
            "mean_run_length": rmean,
            "prob_run_at_most_7": upto7,
        })

    ship_package(series.sparkSession)
    return (series.select("subject_id", "signal", "activity_date", "value")
            .groupBy(*SERIES_KEYS).applyInPandas(per_series, BOCPD_SCHEMA))
