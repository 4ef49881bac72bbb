"""Heart-rate distributions from mergeable quantile sketches.

One sketch per subject and day stands for all its readings in a few kilobytes.
Sketches of any days merge into one, so quantiles of a week, a month or a regime
need no second look at the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Accuracy of a sketch: ranks are right to about 1.7 % of the readings, with 99 % confidence.
SKETCH_SIZE = 200
QUANTILES = {"p05": 0.05, "p25": 0.25, "median": 0.5, "p75": 0.75, "p95": 0.95}


def daily_heart_rate_sketches(heart_rate: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``subject_id``, ``activity_date``, ``readings`` and their ``sketch``.

    Readings without a rate don't count.  Sketches are built before the shuffle,
    so a continuous recorder sends one for each task."""
    return (heart_rate.filter(F.col("heart_rate").isNotNull() & ~F.isnan("heart_rate"))
            .groupBy("subject_id", F.to_date("start_time").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("heart_rate", F.lit(size)).alias("sketch")))


def span_quantiles(sketches: DataFrame, span: str = "month") -> DataFrame:
    """Heart-rate quantiles of each subject per ``span`` (``week``, ``month``,
    ``quarter`` or ``year``), from daily sketches alone."""
    merged = (sketches.groupBy("subject_id", F.trunc("activity_date", span).alias("span_start"))
              .agg(F.count(F.lit(1)).alias("days"), F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch")))
    return merged.select("subject_id", "span_start", "days", "readings",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
