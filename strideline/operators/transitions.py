"""Regime transitions: shared by all signals, noticed online, linked to load, and sorted by shape."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .regimes import SIGNALS
from .series import SERIES_KEYS, run_length_prior
from .stats import bocpd, changepoint

JOINT_SCHEMA = (
    "subject_id bigint, cp_number int, cp_date date, hrv_shift double, rhr_shift double, sleep_shift double, "
    "readiness_shift double"
)
JOINT_SIGNALS = ["average_hrv", "lowest_heart_rate", "sleep_efficiency", "readiness_score"]


def joint_change_points(daily: DataFrame, penalty: float = 10.0, min_size: int = 14) -> DataFrame:
    """Change-points of the four daily signals taken together, with each
    signal's shift between the neighbouring segments in its own SDs.

    Days that lack a signal are left out; a constant signal counts as zero."""

    def per_subject(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("activity_date")
        values = pdf[JOINT_SIGNALS].to_numpy(dtype=float)
        scaled = np.zeros_like(values)
        for i, column in enumerate(values.T):
            if column.min() < column.max():
                scaled[:, i] = column / column.std(ddof=1)
        ends = changepoint.segment(scaled, penalty=penalty, min_size=min_size)
        edges = [0, *[end + 1 for end in ends], len(scaled)]
        means = np.array([scaled[a:b].mean(axis=0) for a, b in zip(edges[:-1], edges[1:], strict=True)])
        dates = pdf["activity_date"].tolist()
        rows = [(int(pdf["subject_id"].iloc[0]), i + 1, dates[end], *(means[i + 1] - means[i]).tolist())
                for i, end in enumerate(ends)]
        return pd.DataFrame(rows, columns=["subject_id", "cp_number", "cp_date", "hrv_shift", "rhr_shift",
                                           "sleep_shift", "readiness_shift"])

    ship_package(daily.sparkSession)
    return (daily.select("subject_id", "activity_date", *[F.col(s).cast("double") for s in JOINT_SIGNALS])
            .dropna(subset=JOINT_SIGNALS)
            .groupBy("subject_id").applyInPandas(per_subject, JOINT_SCHEMA))


def online_flags(series: DataFrame, cps: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``online_flag_date`` of each change-point: the first later day on which
    the online detector gives more than ``threshold`` to a regime that began
    after the change-point; null when it never does."""

    def per_series(values: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("activity_date")
        y, dates = values["value"].to_numpy(dtype=float), values["activity_date"].tolist()
        position = {date: i for i, date in enumerate(dates)}
        waiting = {position[date] for date in changes["cp_date"]}
        flagged = {}
        for t, posterior in enumerate(bocpd.run_length_posteriors(y, **run_length_prior(y))):
            if not waiting:
                break
            up_to = np.cumsum(posterior)
            for cp in [cp for cp in waiting if cp < t and up_to[t - cp - 1] > threshold]:
                flagged[dates[cp]] = dates[t]
                waiting.remove(cp)
        return changes.assign(online_flag_date=pd.Series([flagged.get(d) for d in changes["cp_date"]],
                                                         index=changes.index, dtype="object"))

    ship_package(series.sparkSession)
    return (series.select(*SERIES_KEYS, "activity_date", "value").groupBy(*SERIES_KEYS)
            .cogroup(cps.select(*SERIES_KEYS, "cp_date").groupBy(*SERIES_KEYS))
            .applyInPandas(per_series, "subject_id bigint, signal string, cp_date date, online_flag_date date"))


def detector_latency_comparison(series: DataFrame, cps: DataFrame, latency: DataFrame) -> DataFrame:
    """Days that the online detector and the rolling baseline (``latency``) need
    to notice each change-point, and how many days the former gains."""
    rolling = latency.select(*SERIES_KEYS, F.col("pelt_cp_date").alias("cp_date"),
                             F.col("latency_days").alias("rolling_latency_days"))
    online = F.datediff("online_flag_date", "cp_date")
    return (online_flags(series, cps).join(rolling, [*SERIES_KEYS, "cp_date"], "left")
            .select(*SERIES_KEYS, "cp_date", "online_flag_date", online.alias("online_latency_days"),
                    "rolling_latency_days", (F.col("rolling_latency_days") - online).alias("days_gained")))


def transition_risk_by_load(features: DataFrame, cps: DataFrame, days: int = 14, limit: float = 1.5) -> DataFrame:
    """How many days of each workload band fall in the ``days`` days that end
    with a change-point, per signal; all bands and signals are listed."""
    before = (cps.select("subject_id", "signal", F.explode(F.sequence(F.date_sub("cp_date", days - 1), "cp_date"))
                         .alias("activity_date"))
              .groupBy("subject_id", "activity_date").agg(F.collect_set("signal").alias("signals")))
    band = (F.when(F.col("acwr_distance") > limit, "high").when(F.col("acwr_distance") <= limit, "normal")
            .otherwise("undefined"))
    counts = (features.select("subject_id", "activity_date", band.alias("load_band"))
              .join(before, ["subject_id", "activity_date"], "left")
              .groupBy("load_band").agg(
                  F.count(F.lit(1)).alias("n_days"),
                  *[F.count_if(F.array_contains("signals", s)).alias(s) for s in SIGNALS]))
    bands = features.sparkSession.createDataFrame([("high",), ("normal",), ("undefined",)], "load_band string")
    per_signal = F.array(*[F.struct(F.lit(s).alias("signal"), F.coalesce(s, F.lit(0)).alias("n_before")) for s in SIGNALS])
    return (bands.join(counts, "load_band", "left")
            .select("load_band", F.coalesce("n_days", F.lit(0)).alias("n_days"), F.inline(per_signal))
            .select("signal", "load_band", "n_days", "n_before", F.try_divide("n_before", "n_days").alias("share")))


#: Days after a change-point that each figure of its shape covers.
SHAPE_WEEKS = {"week_1": (1, 7), "week_2": (8, 14), "weeks_3_4": (15, 28), "weeks_5_8": (29, 56)}


def transition_shapes(series: DataFrame, cps: DataFrame) -> DataFrame:
    """The signal after each change-point: mean distance from the four weeks up
    to it, in SDs of the series, positive in the direction of the first two
    weeks.  A span without values repeats the one before it."""
    sd = F.stddev_samp("value").over(Window.partitionBy(*SERIES_KEYS))
    near = (cps.select(*SERIES_KEYS, "cp_date", F.explode(F.sequence(F.date_sub("cp_date", 27), F.date_add("cp_date", 56)))
                       .alias("activity_date"))
            .join(series.withColumn("sd", sd), [*SERIES_KEYS, "activity_date"]))
    day = F.datediff("activity_date", "cp_date")

    def mean(first: int, last: int):
        return F.avg(F.when(day.between(first, last), F.col("value")))

    found = near.groupBy(*SERIES_KEYS, "cp_date").agg(
        F.first("sd").alias("sd"), mean(-27, 0).alias("before"), mean(1, 14).alias("after"),
        *[mean(*span).alias(name) for name, span in SHAPE_WEEKS.items()])
    direction = F.when(F.col("after") < F.col("before"), -1).otherwise(1)
    names, columns = list(SHAPE_WEEKS), []
    for i, name in enumerate(names):
        level = F.coalesce(*names[i::-1], "before")
        columns.append(F.coalesce(F.try_divide((level - F.col("before")) * direction, "sd"), F.lit(0.0)).alias(name))
    return found.select(*SERIES_KEYS, "cp_date", *columns)


def transition_type_clusters(shapes: DataFrame, seed: int = 7) -> DataFrame:
    """Sort transitions into two clusters by shape (k-means).  The cluster that
    loses more of its first two weeks' shift later on is ``disruption``, the one
    that keeps it ``adaptation``.  Fewer than two transitions get a null type."""
    names = list(SHAPE_WEEKS)
    if len(shapes.take(2)) < 2:
        return shapes.withColumn("transition_type", F.lit(None).cast("string"))
    vectors = VectorAssembler(inputCols=names, outputCol="shape").transform(shapes)
    model = KMeans(k=2, seed=seed, featuresCol="shape", predictionCol="cluster").fit(vectors)
    lost = [max(c[0], c[1]) - c[3] for c in model.clusterCenters()]
    kind = F.when(F.col("cluster") == int(np.argmax(lost)), "disruption").otherwise("adaptation")
    return model.transform(vectors).select(*shapes.columns, kind.alias("transition_type"))
