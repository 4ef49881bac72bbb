"""How the body's daily signals move together: hidden states and delayed responses."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .stats import hidden_markov

STATE_INPUTS = ["average_hrv", "acwr_distance", "sleep_efficiency"]
STATE_SCHEMA = (
    "subject_id bigint, activity_date date, average_hrv double, acwr_distance double, sleep_efficiency double, "
    "state int, state_probability double, next_state_probabilities array<double>"
)


def physiological_states(days: DataFrame, states: int = 3, min_days: int = 28) -> DataFrame:
    """The likeliest hidden state of each day from HRV, workload ratio and sleep
    efficiency, and the chances of each state on the day after.

    Each subject has a model of their own; state 1 has the lowest HRV.  Missing
    values are allowed, but a subject with fewer than ``min_days`` values of a
    signal gets null states."""

    def per_subject(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("activity_date").reset_index(drop=True)
        values = pdf[STATE_INPUTS].to_numpy(dtype=float)
        if (~np.isnan(values)).sum(axis=0).min() < min_days:
            return pdf.assign(state=None, state_probability=None, next_state_probabilities=None)
        weight, step = hidden_markov.fit(values, states)
        state = weight.argmax(axis=1)
        return pdf.assign(state=state + 1, state_probability=weight.max(axis=1),
                          next_state_probabilities=(weight @ step).tolist())

    ship_package(days.sparkSession)
    return (days.select("subject_id", "activity_date", *[F.col(c).cast("double") for c in STATE_INPUTS])
            .groupBy("subject_id").applyInPandas(per_subject, STATE_SCHEMA))


def readiness_response_lag(daily: DataFrame, max_lag: int = 14, min_pairs: int = 10) -> DataFrame:
    """Correlation of HRV and resting heart rate with the readiness score 0 to
    ``max_lag`` days later, per subject, and which lag is the strongest."""
    signals = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("x"))
                        for s in ("average_hrv", "lowest_heart_rate")])
    lagged = (daily.select("subject_id", "activity_date", F.inline(signals))
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"))
              .withColumn("activity_date", F.date_add("activity_date", F.col("lag_days"))))
    scores = daily.select("subject_id", "activity_date", F.col("readiness_score").cast("double").alias("score"))
    both = F.col("x").isNotNull() & F.col("score").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("score"))
    keys = ["subject_id", "signal", "lag_days"]
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    found = (lagged.join(scores, ["subject_id", "activity_date"], "left").groupBy(*keys)
             .agg(F.count(x).alias("n_pairs"), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r"), varied.alias("varied"))
             .select(*keys, "n_pairs", F.when((F.col("n_pairs") >= min_pairs) & F.col("varied"), F.col("r")).alias("correlation")))
    series = Window.partitionBy("subject_id", "signal")
    strongest = F.max(F.abs("correlation")).over(series)
    ties = found.withColumn("tied_lag", F.when(F.abs("correlation") >= strongest - 1e-9, F.col("lag_days")))
    peak = F.col("lag_days").eqNullSafe(F.min("tied_lag").over(series))
    return ties.select(*keys, "n_pairs", "correlation", peak.alias("is_peak"))
