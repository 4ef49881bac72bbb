"""Regime changes found while daily values arrive.

The Bayesian online detector (:mod:`..operators.stats.bocpd`) runs as a stateful
processor with one state per series: its values by day, and the posterior over
run lengths after the latest.  A value for a later day costs one step of the
detector.  One that arrives late, or corrects an earlier day, replays the series
from its stored values, so that the verdicts follow from the values alone, not
from the order in which they came or from restarts.  State is bounded by
the days one subject has data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..operators.series import run_length_prior
from ..operators.stats import bocpd
from ..session import ship_package
from .alerts import EPOCH, SERIES_SCHEMA
from .common import read_batches, stream_source, write_batch

VERDICT_SCHEMA = (
    "subject_id bigint, signal string, activity_date date, change_probability double, run_start date, "
    "run_days bigint, certainty double"
)
STATE_SCHEMA = (
    "days array<int>, values array<double>, prior array<double>, "
    "log_post array<double>, mu array<double>, kappa array<double>, beta array<double>"
)
WEEK = 7
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RegimeDetector(StatefulProcessor):
    """Verdicts on the days of one series: those that are new, or all after a replay.

    Each gives the probability that a regime starts that day, the first day and
    the number of values of the likeliest run, and the ``certainty``: the
    probability that the run began there, give or take seven values."""

    def __init__(self, hazard: float = 1 / 30, burn_in: int = 14) -> None:
        self.hazard, self.burn_in = hazard, burn_in

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("series", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows)).dropna(subset=["activity_date", "value"])
        if arrived.empty:
            return
        days = (pd.to_datetime(arrived["activity_date"]).to_numpy().astype("datetime64[D]") - EPOCH).astype(int)
        new = dict(zip(days.tolist(), arrived["value"].astype(float).tolist(), strict=True))
        values, seen, runs, prior = {}, 0, None, None
        if self.state.exists():
            known, stored, prior, *posterior = self.state.get()
            values, seen = dict(zip(known, stored, strict=True)), len(known)
            runs, prior = bocpd.Runs(*map(np.array, posterior)), bocpd.Prior(*prior)
        if seen < self.burn_in or min(new) <= max(values):
            seen, runs = 0, None
        values = dict(sorted((values | new).items()))
        days, series = list(values), list(values.values())
        if runs is None:
            prior = bocpd.Prior(**{name.rstrip("0"): v for name, v in run_length_prior(np.array(series), self.burn_in).items()})
        verdicts = []
        for i in range(seen, len(days)):
            runs = (bocpd.next_runs(runs, series[i], prior, self.hazard) if i else bocpd.first_run(series[i], prior))
            likely = np.exp(runs.log_post)
            before = int(np.argmax(likely))  # values of the likeliest run before this one
            verdicts.append((days[i], likely[0] if i else self.hazard, days[i - before], before + 1,
                             likely[max(before - WEEK, 0):before + WEEK + 1].sum()))
        self.state.update((days, series, [float(p) for p in prior], *(a.tolist() for a in runs)))
        out = pd.DataFrame(verdicts, columns=["activity_date", "change_probability", "run_start", "run_days", "certainty"])
        for column in ("activity_date", "run_start"):
            out[column] = (EPOCH + out[column].to_numpy().astype("timedelta64[D]")).astype(object)
        out.insert(0, "subject_id", int(key[0]))
        out.insert(1, "signal", key[1])
        yield out

    def close(self) -> None:
        pass


def run_stream(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every signal row landed under ``source`` and not yet processed, then stop."""
    reader = spark.readStream.schema(SERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ship_package(spark)
    rows = reader.parquet(stream_source(spark, source)).where("subject_id IS NOT NULL AND signal IS NOT NULL")
    verdicts = rows.groupBy("subject_id", "signal").transformWithStateInPandas(
        RegimeDetector(), VERDICT_SCHEMA, "Append", "None")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_dir, batch_id)

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # which such processors need; a query keeps the store that it starts with
    try:
        query = (verdicts.writeStream.outputMode("append").foreachBatch(sink)
                 .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def current_verdicts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest verdict on each day of each series."""
    newest = F.max_by(F.struct("change_probability", "run_start", "run_days", "certainty"), "batch_id")
    return (read_batches(spark, state_dir, VERDICT_SCHEMA).groupBy("subject_id", "signal", "activity_date")
            .agg(newest.alias("v")).select("subject_id", "signal", "activity_date", "v.*"))


def regime_changes(verdicts: DataFrame, lasting: int = WEEK, certainty: float = 0.9) -> DataFrame:
    """The regimes that began after a series' first day, with the day each was noticed.

    A regime is noticed on the first day on which the likeliest run has at least
    ``lasting`` values and is as certain as ``certainty``.  As values come in, the likeliest first day can move a
    little: a run whose first day lies less than ``lasting`` days from the last
    one's belongs to the same regime, which keeps the first day held longest
    (the earlier of two held equally long)."""
    series = Window.partitionBy("subject_id", "signal")
    in_order = series.orderBy("activity_date")
    moved = F.abs(F.datediff("run_start", F.lag("run_start").over(in_order))) >= lasting
    runs = (verdicts.withColumn("first_day", F.min("activity_date").over(series))
            .where((F.col("run_days") >= lasting) & (F.col("certainty") >= certainty))
            .withColumn("regime", F.sum(F.coalesce(moved, F.lit(False)).cast("int")).over(in_order)))
    starts = (runs.groupBy("subject_id", "signal", "regime", "run_start")
              .agg(F.min("activity_date").alias("noticed_on"), F.count("*").alias("days"), F.min("first_day").alias("first_day")))
    held = F.struct("days", (-F.datediff("run_start", F.lit("1970-01-01"))).alias("earlier"))
    return (starts.groupBy("subject_id", "signal", "regime")
            .agg(F.max_by("run_start", held).alias("regime_start"), F.min("noticed_on").alias("noticed_on"),
                 F.sum("days").alias("days_held"), F.min("first_day").alias("first_day"))
            .where(F.datediff("regime_start", "first_day") >= lasting)
            .groupBy("subject_id", "signal", "regime_start")  # a regime may be doubted for some days and come back
            .agg(F.min("noticed_on").alias("noticed_on"), F.sum("days_held").alias("days_held")))
