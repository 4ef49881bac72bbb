"""Online deviation alerts over daily signal series.

Rows of a series may arrive in any order and any micro-batch split.  Each
series' values are kept in keyed state (bounded by the days one subject has
data).  When rows arrive, the series is re-evaluated from the earliest new
date on: at every position the running baseline (mean and sample SD of all
values up to it) is compared with the mean of the last 30 values, and the
position's verdict is emitted, alerting or not.  The sink stores verdicts in
batch-keyed folders; the current alerts are the latest verdict of every
position that is an alert, so a late row revises the alerts after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import ship_package
from .common import read_batches, state_dir_for, stream_source, write_batch

SERIES_SCHEMA = "subject_id bigint, signal string, activity_date date, value double"
VERDICT_SCHEMA = (
    "subject_id bigint, signal string, activity_date date, alert boolean, rolling_mean_30 double, "
    "baseline_mean double, baseline_sd double"
)
STATE_SCHEMA = "days array<int>, values array<double>"
ALERT_COLUMNS = ["subject_id", "signal", "activity_date", "rolling_mean_30", "baseline_mean", "baseline_sd"]
EPOCH = np.datetime64("1970-01-01", "D")


def evaluate(values: np.ndarray, window: int = 30, min_periods: int = 10):
    """Running baseline, rolling mean, window counts and alerts of one series."""
    n = len(values)
    pos = np.arange(1, n + 1)
    csum = np.cumsum(values)
    csq = np.cumsum(values * values)
    mean = csum / pos
    with np.errstate(invalid="ignore", divide="ignore"):
        var = (csq - pos * mean * mean) / (pos - 1)
    sd = np.where(pos > 1, np.sqrt(np.maximum(var, 0.0)), np.nan)
    start = np.maximum(pos - window, 0)
    prev = np.concatenate([[0.0], csum])
    count = pos - start
    rolling = (csum - prev[start]) / count
    rolling = np.where(count >= min_periods, rolling, np.nan)
    alert = (count >= min_periods) & ~np.isnan(sd) & (np.abs(rolling - mean) > sd)
    return rolling, mean, sd, alert


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    subject, signal = key
    new = pd.concat(list(batches))
    new_days = (pd.to_datetime(new["activity_date"]).values.astype("datetime64[D]") - EPOCH).astype(int)
    series = {}
    if state.exists:
        days, vals = state.get
        series.update(zip(days, vals))
    series.update(zip(new_days.tolist(), new["value"].astype(float).tolist()))
    days = np.array(sorted(series), dtype=np.int64)
    vals = np.array([series[d] for d in days], dtype=float)
    state.update((days.tolist(), vals.tolist()))
    rolling, mean, sd, alert = evaluate(vals)
    keep = days >= int(new_days.min())
    yield pd.DataFrame({
        "subject_id": np.full(int(keep.sum()), int(subject), dtype="int64"),
        "signal": [signal] * int(keep.sum()),
        "activity_date": (EPOCH + days[keep].astype("timedelta64[D]")).astype("datetime64[D]").astype(object),
        "alert": alert[keep],
        "rolling_mean_30": rolling[keep],
        "baseline_mean": mean[keep],
        "baseline_sd": sd[keep],
    })


def run_stream(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every signal row landed under ``source`` and not yet processed, then stop."""
    reader = spark.readStream.schema(SERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ship_package(spark)
    rows = reader.parquet(stream_source(spark, source))
    verdicts = rows.groupBy("subject_id", "signal").applyInPandasWithState(
        _update, VERDICT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_dir, batch_id)

    (verdicts.writeStream.outputMode("append").foreachBatch(sink)
     .option("checkpointLocation", f"{state_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Positions whose latest verdict is an alert."""
    b = read_batches(spark, state_dir, VERDICT_SCHEMA)
    w = Window.partitionBy("subject_id", "signal", "activity_date").orderBy(F.col("batch_id").desc())
    latest = b.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return latest.filter(F.col("alert")).select(*ALERT_COLUMNS)


def stream_deviation_alerts(spark: SparkSession, source: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the signal rows under ``source`` and return the current alerts."""
    state_dir = state_dir or state_dir_for(spark, "online_deviation_alerts", source)
    run_stream(spark, source, state_dir, max_files_per_trigger)
    return current_alerts(spark, state_dir)


def batch_deviation_alerts(series: DataFrame, window: int = 30, min_periods: int = 10) -> DataFrame:
    """The same alerts computed in one batch with window functions."""
    ordered = Window.partitionBy("subject_id", "signal").orderBy("activity_date")
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    last = ordered.rowsBetween(1 - window, 0)
    n = F.count("value").over(last)
    out = series.select(
        "subject_id", "signal", "activity_date",
        F.when(n >= min_periods, F.avg("value").over(last)).alias("rolling_mean_30"),
        F.avg("value").over(upto).alias("baseline_mean"),
        F.stddev_samp("value").over(upto).alias("baseline_sd"),
        n.alias("_n"),
    )
    return (out.filter((F.col("_n") >= min_periods)
                       & (F.abs(F.col("rolling_mean_30") - F.col("baseline_mean")) > F.col("baseline_sd")))
            .select(*ALERT_COLUMNS))
