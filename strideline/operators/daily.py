"""Daily aggregates and the daily health summary mart.

The spine of the daily mart is the main sleep of each subject and date; every
other source joins it by exact date, so measurements on days without a main
sleep are not part of the mart.  Body composition is forward-filled over the
spine after that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .windows import forward_fill, latest_per_key

HK = "HKQuantityTypeIdentifier"
# Body-composition measures of the daily mart and the record type each comes from.
BODY_MEASURES = {
    "weight_kg": HK + "BodyMass",
    "body_fat_pct": HK + "BodyFatPercentage",
    "lean_body_mass_kg": HK + "LeanBodyMass",
    "bmi": HK + "BodyMassIndex",
}

DAILY_SUMMARY_COLUMNS = [
    "subject_id", "activity_date", "sleep_type", "readiness_score", "hrv_balance", "average_hrv",
    "oura_avg_heart_rate", "lowest_heart_rate", "total_sleep_duration", "deep_sleep_duration",
    "rem_sleep_duration", "light_sleep_duration", "sleep_efficiency", "bedtime_start", "bedtime_end",
    "apple_avg_heart_rate", "max_heart_rate", "min_heart_rate", "hr_reading_count", "weight_kg",
    "body_fat_pct", "lean_body_mass_kg", "bmi", "workout_count", "total_distance_meters",
    "total_kilojoules", "total_elapsed_time", "total_elevation_gain", "sport_types",
]


def main_sleep_records(sleep: DataFrame) -> DataFrame:
    """Staged sleep rows of the main sleep per subject and date: the longest
    ``long_sleep``; a null duration loses, ties go to the earlier bedtime, then
    the smaller id.  Dates with only naps give no row."""
    long_sleep = sleep.filter(F.col("sleep_type") == "long_sleep")
    return latest_per_key(
        long_sleep, ["subject_id", "sleep_date"],
        [F.col("total_sleep_duration").desc_nulls_last(), F.col("bedtime_start").asc_nulls_last(),
         F.col("id").asc()],
    )


def main_sleep_per_day(sleep: DataFrame) -> DataFrame:
    """The daily spine: one main sleep per subject and date."""
    return main_sleep_records(sleep).select(
        "subject_id", F.col("sleep_date").alias("activity_date"), "id", "total_sleep_duration")


def daily_heart_rate(heart_rate: DataFrame) -> DataFrame:
    """Mean, max, min and count of readings per subject and wall-clock date,
    across every device and repeat.  Partial aggregation runs before the
    shuffle, so a subject with a continuous recorder costs one row per task."""
    return (heart_rate
            .groupBy("subject_id", F.to_date("start_time").alias("activity_date"))
            .agg(F.avg("heart_rate").alias("avg_heart_rate"),
                 F.max("heart_rate").alias("max_heart_rate"),
                 F.min("heart_rate").alias("min_heart_rate"),
                 F.count(F.lit(1)).alias("hr_reading_count")))


def daily_activity_totals(activities: DataFrame) -> DataFrame:
    """Workout count and sums per subject and UTC date, with the day's sport
    types joined by ``', '`` in start order (ties by id text), repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("start_date", "id", "sport_type")))
    return (activities
            .groupBy("subject_id", "activity_date")
            .agg(F.count(F.lit(1)).alias("workout_count"),
                 F.sum("distance_meters").alias("total_distance_meters"),
                 F.sum("kilojoules").alias("total_kilojoules"),
                 F.sum("elapsed_time").alias("total_elapsed_time"),
                 F.sum("elevation_gain").alias("total_elevation_gain"),
                 F.concat_ws(", ", F.transform(ordered, lambda s: s["sport_type"])).alias("sport_types")))


def daily_body_composition(body: DataFrame) -> DataFrame:
    """Per subject and day, the last non-null value of each body measure, each
    chosen separately: latest start time, ties to the greater value."""
    aggs = []
    for name, rtype in BODY_MEASURES.items():
        ok = (F.col("measurement_type") == rtype) & F.col("value").isNotNull()
        aggs.append(F.max(F.when(ok, F.struct("start_time", "value")))["value"].alias(name))
    return body.groupBy("subject_id", F.to_date("start_time").alias("activity_date")).agg(*aggs)


def daily_health_summary(sleep: DataFrame, heart_rate: DataFrame, body: DataFrame,
                         activities: DataFrame) -> DataFrame:
    """The 28-column daily mart, one row per subject and main-sleep date.

    ``sleep``, ``body`` and ``activities`` are staged tables; ``heart_rate`` the
    staged readings."""
    spine = main_sleep_records(sleep).select(
        "subject_id",
        F.col("sleep_date").alias("activity_date"),
        "sleep_type", "readiness_score", "hrv_balance", "average_hrv",
        F.col("average_heart_rate").alias("oura_avg_heart_rate"),
        "lowest_heart_rate", "total_sleep_duration", "deep_sleep_duration", "rem_sleep_duration",
        "light_sleep_duration",
        F.col("efficiency").alias("sleep_efficiency"),
        "bedtime_start", "bedtime_end",
    )
    hr = daily_heart_rate(heart_rate).withColumnRenamed("avg_heart_rate", "apple_avg_heart_rate")
    keys = ["subject_id", "activity_date"]
    joined = (spine
              .join(hr, keys, "left")
              .join(daily_body_composition(body), keys, "left")
              .join(daily_activity_totals(activities), keys, "left"))
    filled = forward_fill(joined, ["subject_id"], "activity_date", list(BODY_MEASURES))
    return filled.select(*DAILY_SUMMARY_COLUMNS)
