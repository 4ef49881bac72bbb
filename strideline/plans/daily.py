"""Jobs for the staging tables and the daily mart.

Each job takes a Spark session and the folder that holds the raw tables and
returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import daily, load, sketches, staging
from ..sources.sinks import write_mart
from ..sources.tables import RawTables


def daily_summary_of(raw: RawTables) -> DataFrame:
    """The daily mart of these raw tables as a lazy plan."""
    return daily.daily_health_summary(
        staging.stage_sleep(raw.raw_sleep), staging.stage_heart_rate(raw.raw_heart_rate),
        staging.stage_body_composition(raw.raw_body_composition), staging.stage_activities(raw.raw_activities))


def stage_sleep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sleep periods, naps included: the latest load of each record with its JSON fields."""
    return staging.stage_sleep(RawTables(spark, data_dir).raw_sleep)


def stage_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily readiness records: score, temperature deviations, contributors, timestamp."""
    return staging.stage_readiness(RawTables(spark, data_dir).raw_readiness)


def stage_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activities: the latest load of each activity, its UTC date and JSON fields."""
    return staging.stage_activities(RawTables(spark, data_dir).raw_activities)


def stage_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate readings renamed and typed; every raw row kept, all devices."""
    return staging.stage_heart_rate(RawTables(spark, data_dir).raw_heart_rate)


def stage_body_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale readings renamed and typed; body-fat fractions become percentages."""
    return staging.stage_body_composition(RawTables(spark, data_dir).raw_body_composition)


def main_sleep_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main sleep of each subject and date; its dates are the daily spine."""
    return daily.main_sleep_per_day(stage_sleep(spark, data_dir))


def daily_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, max, min and count of heart-rate readings per subject and day."""
    return daily.daily_heart_rate(stage_heart_rate(spark, data_dir))


def heart_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly heart-rate quantiles per subject, merged from the stored mart of daily sketches."""
    daily_sketches = write_mart(sketches.daily_heart_rate_sketches(stage_heart_rate(spark, data_dir)), "heart_rate_sketches")
    return sketches.span_quantiles(daily_sketches)


def daily_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workout count, distance, energy, time, climb and sport list per subject and day."""
    return daily.daily_activity_totals(stage_activities(spark, data_dir))


def daily_body_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's last weight, body fat, lean mass and BMI per subject."""
    return daily.daily_body_composition(stage_body_composition(spark, data_dir))


def daily_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily mart as a lazy plan over the raw tables (not written)."""
    return daily_summary_of(RawTables(spark, data_dir))


def daily_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart and replace the stored ``daily_health_summary``."""
    return write_mart(daily_summary_frame(spark, data_dir), "daily_health_summary")


def weekly_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distance, time and workout days per subject, idle weeks shown."""
    return load.weekly_load_summary(stage_activities(spark, data_dir))
