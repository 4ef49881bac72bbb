"""Streaming jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming import alerts, regime_changes
from ..streaming.common import state_dir_for
from ..streaming.heart_rate import stream_heart_rate_daily
from ..streaming.sleep_pages import stream_sleep_pages
from .study import series_frame

__all__ = ["stream_sleep_pages", "stream_heart_rate_daily", "online_deviation_alerts", "online_regime_changes"]

KEYS = ["subject_id", "signal", "activity_date"]


def land_new_values(series: DataFrame, landing: str) -> None:
    """Add the rows of ``series`` to ``landing`` that are new or have changed
    since they last landed, spread over files without regard to dates."""
    spark = series.sparkSession
    spark.createDataFrame([], f"{alerts.SERIES_SCHEMA}, landed_at timestamp").write.mode("append").parquet(landing)
    landed = (spark.read.parquet(landing).groupBy(*KEYS).agg(F.max_by("value", "landed_at").alias("value")))
    (series.join(landed, [*KEYS, "value"], "left_anti").repartition(F.xxhash64(*KEYS))
     .withColumn("landed_at", F.current_timestamp()).write.mode("append").parquet(landing))


def online_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the daily signal rows from the raw tables and stream those not
    seen by an earlier call through the online alerting job."""
    state_dir = state_dir_for(spark, "online_deviation_alerts", data_dir)
    landing = f"{state_dir}/landing"
    land_new_values(series_frame(spark, data_dir), landing)
    return alerts.stream_deviation_alerts(spark, landing, state_dir)


def online_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily signal rows not seen by an earlier call through the online
    regime detector; one row per regime that began after a series' first week, with
    the day on which it was noticed."""
    state_dir = state_dir_for(spark, "online_regime_changes", data_dir)
    landing = f"{state_dir}/landing"
    land_new_values(series_frame(spark, data_dir), landing)
    regime_changes.run_stream(spark, landing, state_dir)
    return regime_changes.regime_changes(regime_changes.current_verdicts(spark, state_dir))
