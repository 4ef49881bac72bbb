"""Regime labels, regime-aware baselines and the dashboard measures built on them.

Change-points are dates that end a regime.  A daily row's regime number is one
plus the number of the subject's change-points strictly before its date, so a
subject with no change-point lies wholly in ``Regime 1``.  Baselines are
computed with window aggregates partitioned by subject (and regime), which
keeps every statistic on the rows of one subject without a join back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import count_where, regime_name

HRV_SIGNAL = "average_hrv"
RHR_SIGNAL = "lowest_heart_rate"
SIGNALS = ["average_hrv", "lowest_heart_rate", "sleep_efficiency", "readiness_score"]

REGIME_LABEL_COLUMNS = [
    "subject_id", "activity_date", "average_hrv", "lowest_heart_rate", "sleep_efficiency", "readiness_score",
    "hrv_balance", "total_sleep_duration", "deep_sleep_duration", "rem_sleep_duration", "light_sleep_duration",
    "bedtime_start", "bedtime_end", "workout_count", "total_distance_meters", "total_kilojoules",
    "total_elapsed_time", "sport_types", "regime_hrv", "regime_resting_hr",
]
_STAT_PREFIXES = {"hrv": "average_hrv", "rhr": "lowest_heart_rate", "sleep": "sleep_efficiency",
                  "readiness": "readiness_score"}


def change_point_lists(changes: DataFrame) -> DataFrame:
    """Per subject, the distinct HRV and resting-HR change-point dates as arrays.
    Other signals are ignored; the arrays are small (a handful of dates)."""
    rel = changes.filter(F.col("signal").isin(HRV_SIGNAL, RHR_SIGNAL))
    return rel.groupBy("subject_id").agg(
        F.array_distinct(F.collect_list(F.when(F.col("signal") == HRV_SIGNAL, F.col("cp_date")))).alias("hrv_cps"),
        F.array_distinct(F.collect_list(F.when(F.col("signal") == RHR_SIGNAL, F.col("cp_date")))).alias("rhr_cps"),
    )


def regime_number(cps: Column, date: Column) -> Column:
    """1 + number of change-points strictly before ``date``; a missing list counts as empty."""
    return F.size(F.filter(F.coalesce(cps, F.array().cast("array<date>")), lambda c: c < date)) + 1


def _band_stats(value: Column, w: Window, prefix: str) -> list[Column]:
    mean = F.avg(value).over(w)
    sd = F.stddev_samp(value).over(w)
    return [
        mean.alias(f"regime_{prefix}_mean"),
        sd.alias(f"regime_{prefix}_sd"),
        (mean + sd).alias(f"regime_{prefix}_upper"),
        (mean - sd).alias(f"regime_{prefix}_lower"),
        F.min(value).over(w).alias(f"regime_{prefix}_min"),
        F.max(value).over(w).alias(f"regime_{prefix}_max"),
    ]


def label_regimes(daily: DataFrame, changes: DataFrame) -> DataFrame:
    """The regime mart: daily rows with HRV and resting-HR regimes and their
    per-regime baselines, plus whole-series baselines of sleep efficiency and
    readiness."""
    lists = change_point_lists(changes)
    labelled = (daily.join(lists, "subject_id", "left")
                .withColumn("regime_hrv", regime_name(regime_number(F.col("hrv_cps"), F.col("activity_date"))))
                .withColumn("regime_resting_hr",
                            regime_name(regime_number(F.col("rhr_cps"), F.col("activity_date")))))
    by_subject = Window.partitionBy("subject_id")
    hrv_w = Window.partitionBy("subject_id", "regime_hrv")
    rhr_w = Window.partitionBy("subject_id", "regime_resting_hr")
    return labelled.select(
        *REGIME_LABEL_COLUMNS,
        *_band_stats(F.col("average_hrv").cast("double"), hrv_w, "hrv"),
        *_band_stats(F.col("lowest_heart_rate").cast("double"), rhr_w, "rhr"),
        *_band_stats(F.col("sleep_efficiency").cast("double"), by_subject, "sleep"),
        *_band_stats(F.col("readiness_score").cast("double"), by_subject, "readiness"),
    )


DASHBOARD_EXTRACT_COLUMNS = [
    "subject_id", "activity_date", "average_hrv", "lowest_heart_rate", "sleep_efficiency", "readiness_score",
    "regime_hrv", "regime_resting_hr", "regime_hrv_mean", "regime_hrv_sd", "regime_hrv_upper", "regime_hrv_lower",
    "regime_rhr_mean", "regime_rhr_sd", "regime_rhr_upper", "regime_rhr_lower", "regime_sleep_mean",
    "regime_readiness_mean",
]


def dashboard_extract(regimes: DataFrame) -> DataFrame:
    """The 17 dashboard columns (plus subject), ordered by subject and date."""
    return regimes.select(*DASHBOARD_EXTRACT_COLUMNS).orderBy("subject_id", "activity_date")


def dashboard_measures(regimes: DataFrame) -> DataFrame:
    """Monthly sums of the four signals and averages of the six band columns."""
    return (regimes
            .groupBy("subject_id", F.trunc("activity_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("average_hrv").alias("hrv_sum"),
                 F.sum("lowest_heart_rate").alias("rhr_sum"),
                 F.sum("sleep_efficiency").alias("sleep_efficiency_sum"),
                 F.sum("readiness_score").alias("readiness_sum"),
                 F.avg("regime_hrv_mean").alias("hrv_mean_avg"),
                 F.avg("regime_hrv_upper").alias("hrv_upper_avg"),
                 F.avg("regime_hrv_lower").alias("hrv_lower_avg"),
                 F.avg("regime_rhr_mean").alias("rhr_mean_avg"),
                 F.avg("regime_rhr_upper").alias("rhr_upper_avg"),
                 F.avg("regime_rhr_lower").alias("rhr_lower_avg")))


def regime_shift(regimes: DataFrame) -> DataFrame:
    """Signed Regime 1 mean minus Regime 2 mean of HRV and resting HR per subject."""
    def shift(mean_col: str, regime_col: str) -> Column:
        first = F.avg(F.when(F.col(regime_col) == "Regime 1", F.col(mean_col)))
        second = F.avg(F.when(F.col(regime_col) == "Regime 2", F.col(mean_col)))
        return first - second

    return regimes.groupBy("subject_id").agg(
        shift("regime_hrv_mean", "regime_hrv").alias("hrv_regime_shift"),
        shift("regime_rhr_mean", "regime_resting_hr").alias("rhr_regime_shift"),
    )


def _long_signals(regimes: DataFrame) -> DataFrame:
    """One row per daily row and signal, with the regime that signal is read in."""
    first = F.lit("Regime 1")
    pairs = [
        ("average_hrv", F.col("regime_hrv")),
        ("lowest_heart_rate", F.col("regime_resting_hr")),
        ("sleep_efficiency", first),
        ("readiness_score", first),
    ]
    rows = F.array(*[F.struct(F.lit(s).alias("signal"), r.alias("regime"),
                              F.col(s).cast("double").alias("value")) for s, r in pairs])
    return regimes.select("subject_id", "activity_date", F.inline(rows))


def regime_summary(regimes: DataFrame) -> DataFrame:
    """Descriptive statistics per subject, signal and regime."""
    return (_long_signals(regimes)
            .groupBy("subject_id", "signal", "regime")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.count("value").alias("n_values"),
                 F.avg("value").alias("mean"),
                 F.stddev_samp("value").alias("sd"),
                 F.min("value").alias("min"),
                 F.max("value").alias("max"),
                 F.min("activity_date").alias("first_date"),
                 F.max("activity_date").alias("last_date")))


def baseline_disagreement(regimes: DataFrame) -> DataFrame:
    """Days outside the regime band versus outside the whole-series band, per
    subject and signal (HRV and resting HR)."""
    by_subject = Window.partitionBy("subject_id")
    bands = [("average_hrv", "regime_hrv_lower", "regime_hrv_upper"),
             ("lowest_heart_rate", "regime_rhr_lower", "regime_rhr_upper")]
    banded = regimes.select(
        "subject_id", *[c for _, lo, hi in bands for c in (lo, hi)],
        *[F.col(signal).cast("double").alias(signal) for signal, _, _ in bands],
        *[F.avg(F.col(signal).cast("double")).over(by_subject).alias(f"{signal}_gm") for signal, _, _ in bands],
        *[F.stddev_samp(F.col(signal).cast("double")).over(by_subject).alias(f"{signal}_gs")
          for signal, _, _ in bands],
    )
    rows = [F.struct(F.lit(signal).alias("signal"), F.col(signal).alias("value"),
                     F.col(lo).alias("r_lo"), F.col(hi).alias("r_hi"),
                     (F.col(f"{signal}_gm") - F.col(f"{signal}_gs")).alias("g_lo"),
                     (F.col(f"{signal}_gm") + F.col(f"{signal}_gs")).alias("g_hi"))
            for signal, lo, hi in bands]
    long = banded.select("subject_id", F.inline(F.array(*rows))).filter(F.col("value").isNotNull())
    regime_flag = F.coalesce((F.col("value") < F.col("r_lo")) | (F.col("value") > F.col("r_hi")), F.lit(False))
    global_flag = F.coalesce((F.col("value") < F.col("g_lo")) | (F.col("value") > F.col("g_hi")), F.lit(False))
    return (long.groupBy("subject_id", "signal")
            .agg(F.count(F.lit(1)).alias("n_values"),
                 count_where(regime_flag).alias("regime_flags"),
                 count_where(global_flag).alias("global_flags"),
                 count_where(regime_flag & global_flag).alias("both_flags"),
                 count_where(regime_flag & ~global_flag).alias("only_regime"),
                 count_where(global_flag & ~regime_flag).alias("only_global")))


#: A day this far from its regime's centre is one in a thousand, if the four
#: signals are normally distributed (99.9 % point of chi-square with 4 degrees).
FAR_SQUARED = 18.467
#: A regime needs this many whole days for a covariance that its own days can stand out from.
LEAST_REGIME_DAYS = 30


def joint_outliers(regimes: DataFrame, least_days: int = LEAST_REGIME_DAYS) -> DataFrame:
    """How far each day's four signals together lie from their regime.

    A regime is a subject's days with the same HRV and resting-HR regime.  Its
    means and covariance matrix come from one aggregation.  ``distance_squared``
    is the squared Mahalanobis distance, so a day stands out if its signals don't
    go together as they usually do, even with each of them within its band;
    ``largest_z`` is the largest distance of one signal alone, in standard
    deviations.  Days that lack a signal have no row.  The distance is null in
    regimes of fewer than ``least_days`` such days and where a signal is constant
    or follows from the others."""
    key = ["subject_id", "regime_hrv", "regime_resting_hr"]
    days = regimes.select(*key, "activity_date", *[F.col(s).cast("double").alias(s) for s in SIGNALS]).na.drop(subset=SIGNALS)
    pairs = [(i, j) for i in range(len(SIGNALS)) for j in range(i + 1)]
    about = days.groupBy(*key).agg(
        F.count(F.lit(1)).alias("regime_days"), *[F.avg(s).alias(f"mean_{i}") for i, s in enumerate(SIGNALS)],
        *[F.covar_samp(SIGNALS[i], SIGNALS[j]).alias(f"cov_{i}{j}") for i, j in pairs])
    # Lower triangle L of the covariance (L times its transpose), row by row; no root where a signal adds nothing new.
    for i, j in pairs:
        rest = F.col(f"cov_{i}{j}") - sum((F.col(f"low_{i}{k}") * F.col(f"low_{j}{k}") for k in range(j)), F.lit(0.0))
        value = F.when(rest > 1e-9 * F.col(f"cov_{i}{i}"), F.sqrt(rest)) if i == j else rest / F.col(f"low_{j}{j}")
        about = about.withColumn(f"low_{i}{j}", value)
    out = days.join(about, key)
    # Solving L y = x - mean gives the distance as the length of y.
    for i, signal in enumerate(SIGNALS):
        rest = F.col(signal) - F.col(f"mean_{i}") - sum((F.col(f"low_{i}{k}") * F.col(f"y_{k}") for k in range(i)), F.lit(0.0))
        out = out.withColumn(f"y_{i}", rest / F.col(f"low_{i}{i}"))
    squared = F.when(F.col("regime_days") >= least_days, sum((F.col(f"y_{i}") ** 2 for i in range(len(SIGNALS))), F.lit(0.0)))
    largest = F.greatest(*[F.abs(F.try_divide(F.col(s) - F.col(f"mean_{i}"), F.sqrt(f"cov_{i}{i}"))) for i, s in enumerate(SIGNALS)])
    return out.select("subject_id", "activity_date", "regime_hrv", "regime_resting_hr", "regime_days", squared.alias("distance_squared"),
                      largest.alias("largest_z")).withColumn("stands_out", F.coalesce(F.col("distance_squared") > FAR_SQUARED, F.lit(False)))


def signal_series(daily: DataFrame) -> DataFrame:
    """The four daily signals in long form, nulls dropped per signal."""
    rows = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in SIGNALS])
    return (daily.select("subject_id", "activity_date", F.inline(rows))
            .filter(F.col("value").isNotNull())
            .select("subject_id", "signal", "activity_date", "value"))


def series_profile(daily: DataFrame) -> DataFrame:
    """Row count, date range and null count of each signal per subject."""
    return daily.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("activity_date").alias("first_date"),
        F.max("activity_date").alias("last_date"),
        *[count_where(F.col(s).isNull()).alias(f"null_{s}") for s in SIGNALS],
    )
