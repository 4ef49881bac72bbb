"""Training-load features and the windows of the training-load study.

Load windows count rows, not calendar days: each subject's daily rows are
ordered by date and a 7, 14 or 28-row frame ends at the current row, partial
frames included.  The acute-to-chronic workload ratio is defined only when the
28-row frame is full and its load positive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .windows import trailing_days, trailing_rows

FEATURES = ["distance_14d", "elapsed_14d", "kj_14d", "workout_days_14d", "acwr_distance", "acwr_elapsed"]
PRE_HRV = "pre_hrv_transition"
PRE_RHR = "pre_rhr_transition"
PRE_COMBINED = "pre_combined"
COMPARISON = "comparison"
INCOMPLETE = "incomplete"


def acwr(acute_sum, chronic_sum, rows, acute: int = 7, chronic: int = 28):
    """``(acute_sum / acute) / (chronic_sum / chronic)`` when the chronic frame
    is full and positive, else null."""
    ok = (rows == chronic) & (chronic_sum > 0)
    return F.when(ok, (acute_sum.cast("double") / acute) / (chronic_sum.cast("double") / chronic))


def training_load_features(regimes: DataFrame, frame: str = "rows") -> DataFrame:
    """Zero-filled daily load, trailing sums and workload ratios.

    ``frame="rows"`` (the default) counts the subject's daily rows, partial
    windows kept; ``frame="days"`` counts calendar days instead, so days
    without a row add nothing to a window."""
    base = regimes.select(
        "subject_id", "activity_date", "regime_hrv", "regime_resting_hr", "average_hrv", "lowest_heart_rate",
        "readiness_score",
        F.coalesce("workout_count", F.lit(0).cast("bigint")).alias("workout_count"),
        F.coalesce("total_distance_meters", F.lit(0.0)).alias("distance_m"),
        F.coalesce("total_elapsed_time", F.lit(0).cast("bigint")).alias("elapsed_sec"),
        F.coalesce("total_kilojoules", F.lit(0.0)).alias("kilojoules"),
    ).withColumn("is_workout_day", F.when(F.col("workout_count") > 0, 1).otherwise(0))
    key, order = ["subject_id"], "activity_date"
    if frame not in ("rows", "days"):
        raise ValueError(f"frame must be 'rows' or 'days', not {frame!r}")
    make = trailing_rows if frame == "rows" else trailing_days
    w7, w14, w28 = (make(key, order, n) for n in (7, 14, 28))
    out = base.select(
        "*",
        F.sum("distance_m").over(w7).alias("distance_7d"),
        F.sum("elapsed_sec").over(w7).alias("elapsed_7d"),
        F.sum("kilojoules").over(w7).alias("kj_7d"),
        F.sum("is_workout_day").over(w7).cast("bigint").alias("workout_days_7d"),
        F.sum("distance_m").over(w14).alias("distance_14d"),
        F.sum("elapsed_sec").over(w14).alias("elapsed_14d"),
        F.sum("kilojoules").over(w14).alias("kj_14d"),
        F.sum("is_workout_day").over(w14).cast("bigint").alias("workout_days_14d"),
        F.sum("distance_m").over(w28).alias("distance_28d"),
        F.sum("elapsed_sec").over(w28).alias("elapsed_28d"),
        F.sum("is_workout_day").over(w28).cast("bigint").alias("workout_days_28d"),
        F.count(F.lit(1)).over(w28).alias("rows_in_28d_window"),
    )
    return out.select(
        *[c for c in out.columns],
        acwr(F.col("distance_7d"), F.col("distance_28d"), F.col("rows_in_28d_window")).alias("acwr_distance"),
        acwr(F.col("elapsed_7d"), F.col("elapsed_28d"), F.col("rows_in_28d_window")).alias("acwr_elapsed"),
    )


def acwr_exposure(features: DataFrame, threshold: float = 1.5) -> DataFrame:
    """How often the distance ratio is defined and how often it passes ``threshold``."""
    high = F.col("acwr_distance") > threshold
    ratio_days = F.count("acwr_distance")
    high_days = F.count(F.when(high, 1))
    return features.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        ratio_days.alias("ratio_days"),
        high_days.alias("high_days"),
        F.max("acwr_distance").alias("max_acwr_distance"),
        F.when(ratio_days > 0, high_days / ratio_days).alias("high_share"),
        F.min(F.when(high, F.col("activity_date"))).alias("first_high_date"),
    )


def label_windows(features: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each load row ``incomplete`` (before the first date + 13 calendar
    days), ``comparison``, or the pre-transition row ending on an HRV or
    resting-HR change-point; the resting-HR label wins when both apply."""
    marks = (changes.filter(F.col("signal").isin("average_hrv", "lowest_heart_rate"))
             .groupBy("subject_id", F.col("cp_date").alias("activity_date"))
             .agg(F.max(F.col("signal") == "average_hrv").alias("is_hrv"),
                  F.max(F.col("signal") == "lowest_heart_rate").alias("is_rhr")))
    first = F.min("activity_date").over(Window.partitionBy("subject_id"))
    base = F.when(F.col("activity_date") < F.date_add(first, 13), F.lit(INCOMPLETE)).otherwise(F.lit(COMPARISON))
    label = (F.when(F.col("is_rhr"), F.lit(PRE_RHR))
             .when(F.col("is_hrv"), F.lit(PRE_HRV))
             .otherwise(base))
    return (features.join(marks, ["subject_id", "activity_date"], "left")
            .select("subject_id", "activity_date", label.alias("window_label"), *FEATURES))


def window_label_counts(labels: DataFrame) -> DataFrame:
    """Rows per subject and label, with both pre-transition labels always
    present and flagged unless they occur exactly once."""
    counts = labels.groupBy("subject_id", "window_label").agg(F.count(F.lit(1)).alias("n_rows"))
    expected = (labels.select("subject_id").distinct()
                .select("subject_id", F.explode(F.array(F.lit(PRE_HRV), F.lit(PRE_RHR))).alias("window_label")))
    allrows = (counts.join(expected, ["subject_id", "window_label"], "full")
               .select("subject_id", "window_label",
                       F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")))
    violation = F.col("window_label").isin(PRE_HRV, PRE_RHR) & (F.col("n_rows") != 1)
    return allrows.select("*", violation.alias("violation"))


def pre_transition_features(labels: DataFrame) -> DataFrame:
    """The pre-transition rows with their six load features."""
    return labels.filter(F.col("window_label").isin(PRE_HRV, PRE_RHR))


def long_features(labels: DataFrame) -> DataFrame:
    """One row per labelled row and feature (value may be null)."""
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                     for f in FEATURES])
    return labels.select("subject_id", "activity_date", "window_label", F.inline(rows))


def describe_comparison(labels: DataFrame) -> DataFrame:
    """Per subject and feature: the comparison distribution's summary, the
    pre-transition values and their percentile ranks within it.

    The pre-transition values are put on every row of their (subject,
    feature) group with window aggregates, and the group is then aggregated on
    the same keys, so one shuffle serves both steps and no self-join is
    needed."""
    long = long_features(labels)
    group = Window.partitionBy("subject_id", "feature")
    is_comp = F.col("window_label") == COMPARISON

    def earliest(label: str):
        hit = F.col("window_label") == label
        return F.min_by(F.when(hit, F.struct("value")), F.when(hit, F.col("activity_date"))).over(group)["value"]

    probed = long.select("*", earliest(PRE_HRV).alias("pre_hrv_value"), earliest(PRE_RHR).alias("pre_rhr_value"))
    cv = F.when(is_comp, F.col("value"))
    n = F.count(cv)

    def pct(probe: str):
        le = F.count(F.when(is_comp & (F.col("value") <= F.col(probe)), 1))
        return F.when(F.first(probe).isNotNull() & (n > 0), 100.0 * le / n)

    return probed.groupBy("subject_id", "feature").agg(
        n.alias("comparison_n"),
        F.avg(cv).alias("comparison_mean"),
        F.median(cv).alias("comparison_median"),
        F.stddev_samp(cv).alias("comparison_std"),
        F.min(cv).alias("comparison_min"),
        F.max(cv).alias("comparison_max"),
        F.first("pre_hrv_value").alias("pre_hrv_value"),
        pct("pre_hrv_value").alias("pre_hrv_percentile"),
        F.first("pre_rhr_value").alias("pre_rhr_value"),
        pct("pre_rhr_value").alias("pre_rhr_percentile"),
    )


def feature_histogram(labels: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of each feature's comparison values per subject; every
    bin is listed, empty ones with n = 0, and the top bin includes the maximum.

    The range is put on each value with window aggregates and the bin counts
    are gathered into one array per (subject, feature), all on one
    partitioning; the array is then exploded into the bin rows."""
    vals = (long_features(labels)
            .filter((F.col("window_label") == COMPARISON) & F.col("value").isNotNull())
            .select("subject_id", "feature", "value"))
    group = Window.partitionBy("subject_id", "feature")
    lo0, hi0 = F.min("value").over(group), F.max("value").over(group)
    ranged = vals.select(
        "subject_id", "feature", "value",
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # Candidate bin from the division, then nudged by one where rounding put a
    # value on the wrong side of the same edge expressions the output reports.
    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(1)),
                    F.lit(bins))
    low_edge = F.col("lo") + (F.col("b0") - 1) * F.col("w")
    high_edge = F.col("lo") + F.col("b0") * F.col("w")
    fixed = (F.when((F.col("b0") > 1) & (F.col("value") < low_edge), F.col("b0") - 1)
             .when((F.col("b0") < bins) & (F.col("value") >= high_edge), F.col("b0") + 1)
             .otherwise(F.col("b0")))
    binned = ranged.withColumn("b0", guess).withColumn("bin", fixed)
    counts = binned.groupBy("subject_id", "feature").agg(
        F.first("lo").alias("lo"), F.first("w").alias("w"),
        F.array(*[F.count(F.when(F.col("bin") == b, 1)) for b in range(1, bins + 1)]).alias("counts"))
    rows = F.posexplode("counts").alias("i", "n")
    return (counts.select("subject_id", "feature", "lo", "w", rows)
            .select("subject_id", "feature", (F.col("i") + 1).cast("int").alias("bin"),
                    (F.col("lo") + F.col("i") * F.col("w")).alias("bin_low"),
                    (F.col("lo") + (F.col("i") + 1) * F.col("w")).alias("bin_high"),
                    F.col("n").cast("bigint").alias("n")))


def cohort_pre_transition_percentiles(described: DataFrame) -> DataFrame:
    """Across subjects, the mean pre-transition percentile and the number in the
    top decile, per feature and transition type (twelve rows)."""
    rows = F.array(
        F.struct(F.lit(PRE_HRV).alias("transition"), F.col("pre_hrv_percentile").alias("pct")),
        F.struct(F.lit(PRE_RHR).alias("transition"), F.col("pre_rhr_percentile").alias("pct")),
    )
    long = described.select("feature", F.inline(rows))
    agg = long.groupBy("feature", "transition").agg(
        F.count("pct").alias("n_subjects"),
        F.avg("pct").alias("mean_percentile"),
        F.count(F.when(F.col("pct") >= 90, 1)).alias("n_top_decile"),
    )
    # Every feature and transition appears, also when no subject has a value.
    grid = described.sparkSession.createDataFrame(
        [(f, t) for f in FEATURES for t in (PRE_HRV, PRE_RHR)], "feature string, transition string")
    return grid.join(agg, ["feature", "transition"], "left").select(
        "feature", "transition",
        F.coalesce("n_subjects", F.lit(0).cast("bigint")).alias("n_subjects"),
        "mean_percentile",
        F.coalesce("n_top_decile", F.lit(0).cast("bigint")).alias("n_top_decile"),
    )


PERMUTATION_SCHEMA = (
    "subject_id bigint, feature string, comparison_to string, observed_diff double, p_value double, "
    "n_pre bigint, n_comparison bigint"
)
TRANSITION_GROUPS = {PRE_HRV: (PRE_HRV,), PRE_RHR: (PRE_RHR,), PRE_COMBINED: (PRE_HRV, PRE_RHR)}


def permutation_grid(labels: DataFrame, n_draws: int = 10_000, seed: int = 42) -> DataFrame:
    """Permutation tests of pre-transition load against the comparison windows:
    six features by three transition groups per subject.

    One Arrow group per (subject, feature) holds that subject's daily values,
    so group size is bounded by the days of one subject.  Values are ordered by
    date before drawing and every test is seeded from (seed, subject, feature,
    group), so results do not depend on partitioning or task order."""
    import pandas as pd

    from .stats.permutation import permutation_test, stable_seed

    def run(key, pdf):
        import numpy as np

        subject, feature = int(key[0]), key[1]
        vals = pdf[pdf["value"].notna()].sort_values(["activity_date", "window_label"])
        comp = vals.loc[vals["window_label"] == COMPARISON, "value"].to_numpy(dtype=float)
        rows = []
        for group, members in TRANSITION_GROUPS.items():
            pre = vals.loc[vals["window_label"].isin(members), "value"].to_numpy(dtype=float)
            rng = np.random.default_rng(stable_seed(seed, subject, feature, group))
            diff, p = permutation_test(pre, comp, n_draws, rng)
            rows.append((subject, feature, group, diff, p, len(pre), len(comp)))
        return pd.DataFrame(rows, columns=["subject_id", "feature", "comparison_to", "observed_diff", "p_value",
                                           "n_pre", "n_comparison"])

    ship_package(labels.sparkSession)
    return (long_features(labels)
            .groupBy("subject_id", "feature")
            .applyInPandas(run, PERMUTATION_SCHEMA))


CORRECTED_SCHEMA = (
    "subject_id bigint, comparison_to string, feature string, observed_diff double, p_value double, n_pre bigint, n_comparison bigint"
)


def corrected_permutation_grid(labels: DataFrame, n_draws: int = 10_000, seed: int = 42) -> DataFrame:
    """The permutation tests with p-values that hold for all six features of a
    subject and transition group at once, so that one feature among six doesn't
    look unusual by chance.

    The features share their draws, which needs whole rows: features that a
    pre-transition row lacks have no test, and comparison rows that lack one of
    the others are left out.  One group holds the daily rows of one subject."""
    import pandas as pd

    from .stats.permutation import corrected_tests, stable_seed

    def run(key, pdf):
        import numpy as np

        subject, rows = int(key[0]), []
        pdf = pdf.sort_values(["activity_date", "window_label"])
        for group, members in TRANSITION_GROUPS.items():
            pre = pdf.loc[pdf["window_label"].isin(members), FEATURES].astype(float)
            tested = [f for f in FEATURES if len(pre) and pre[f].notna().all()]
            comp = pdf.loc[pdf["window_label"] == COMPARISON, tested].astype(float).dropna()
            found = {}
            if tested and len(comp):
                rng = np.random.default_rng(stable_seed(seed, subject, group))
                found = dict(zip(tested, zip(*corrected_tests(pre[tested].to_numpy(), comp.to_numpy(), n_draws, rng))))
            rows += [(subject, group, f, *found.get(f, (None, None)), len(pre), len(comp) if f in found else 0) for f in FEATURES]
        return pd.DataFrame(rows, columns=["subject_id", "comparison_to", "feature", "observed_diff", "p_value", "n_pre", "n_comparison"])

    ship_package(labels.sparkSession)
    return labels.select("subject_id", "activity_date", "window_label", *FEATURES).groupBy("subject_id").applyInPandas(run, CORRECTED_SCHEMA)


def weekly_load_summary(activities: DataFrame) -> DataFrame:
    """Training totals per subject and ISO week (from Monday), with zeros in the
    weeks without activity between a subject's first and last one."""
    weeks = activities.groupBy("subject_id", F.date_trunc("week", "activity_date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("workouts"), F.countDistinct("activity_date").alias("workout_days"),
        F.sum("distance_meters").alias("distance_m"), F.sum("elapsed_time").alias("elapsed_sec"))
    spine = weeks.groupBy("subject_id").agg(F.explode(F.sequence(
        F.min("week_start"), F.max("week_start"), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return spine.join(weeks, ["subject_id", "week_start"], "left").na.fill(0).select(
        "subject_id", "week_start", "workouts", "workout_days", "distance_m", "elapsed_sec")
