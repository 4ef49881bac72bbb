"""Staging: typed projections of the raw tables.

The raw ring and workout tables keep each record as JSON text next to a few
promoted columns, and may hold the same record several times (reloads after
edits, exact repeats).  Staging parses the JSON once per row with an explicit
schema, rounds JSON numbers that are integers by meaning, and keeps the latest
load of every record.  Watch and scale readings are only renamed and typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round_to_long, wall_clock
from .windows import latest_per_key

# JSON payload schemas.  Integer fields are read as doubles and rounded half
# away from zero afterwards, so 72.6 becomes 73 instead of null.
_CONTRIBUTORS = (
    "struct<activity_balance double, body_temperature double, hrv_balance double, "
    "previous_day_activity double, previous_night double, recovery_index double, "
    "resting_heart_rate double, sleep_balance double>"
)

SLEEP_JSON = (
    "struct<id string, day string, type string, efficiency double, average_hrv double, "
    "average_heart_rate double, lowest_heart_rate double, average_breath double, "
    "total_sleep_duration double, deep_sleep_duration double, rem_sleep_duration double, "
    "light_sleep_duration double, awake_time double, latency double, bedtime_start string, "
    "bedtime_end string, sleep_phase_5_min string, "
    f"readiness struct<score double, temperature_deviation double, contributors {_CONTRIBUTORS}>>"
)

READINESS_JSON = (
    "struct<id string, day string, score double, temperature_deviation double, "
    f"temperature_trend_deviation double, timestamp string, contributors {_CONTRIBUTORS}>"
)

ACTIVITY_JSON = (
    "struct<start_date_local string, moving_time double, total_elevation_gain double, "
    "average_speed double, average_watts double, weighted_average_watts double, kilojoules double, "
    "elev_high double, elev_low double, has_heartrate boolean, device_name string>"
)

BODY_FAT_TYPE = "HKQuantityTypeIdentifierBodyFatPercentage"


def parsed_json(text: str, schema: str, strict: bool = False):
    """``from_json`` with an explicit schema.  Malformed text gives nulls, or,
    with ``strict``, fails the job naming the problem."""
    parsed = F.from_json(text, schema)
    if not strict:
        return parsed
    bad = F.col(text).isNotNull() & F.try_parse_json(text).isNull()
    return F.when(bad, F.raise_error(F.lit(f"malformed JSON in {text}"))).otherwise(parsed)


def latest_load(raw: DataFrame, key: str = "id") -> DataFrame:
    """Latest load of each ``(subject_id, key)``: greatest ``loaded_at``, ties to
    the greater ``raw_json`` text."""
    return latest_per_key(raw, ["subject_id", key], [F.col("loaded_at").desc(), F.col("raw_json").desc()])


def stage_sleep(raw_sleep: DataFrame, strict: bool = False) -> DataFrame:
    """Typed sleep periods (naps included), one row per record.  With
    ``strict``, a record whose JSON does not parse fails the job."""
    j = parsed_json("raw_json", SLEEP_JSON, strict)
    r = latest_load(raw_sleep).select("subject_id", "id", "day", "loaded_at", j.alias("j"))
    contrib = "j.readiness.contributors"
    return r.select(
        "subject_id",
        "id",
        F.col("day").alias("sleep_date"),
        F.col("j.type").alias("sleep_type"),
        round_to_long("j.readiness.score").alias("readiness_score"),
        round_to_long(f"{contrib}.activity_balance").alias("activity_balance"),
        round_to_long(f"{contrib}.hrv_balance").alias("hrv_balance"),
        round_to_long(f"{contrib}.resting_heart_rate").alias("resting_heart_rate_score"),
        round_to_long(f"{contrib}.sleep_balance").alias("sleep_balance"),
        round_to_long(f"{contrib}.body_temperature").alias("body_temperature_score"),
        F.col("j.readiness.temperature_deviation").alias("temperature_deviation"),
        round_to_long("j.efficiency").alias("efficiency"),
        round_to_long("j.average_hrv").alias("average_hrv"),
        F.col("j.average_heart_rate").alias("average_heart_rate"),
        round_to_long("j.lowest_heart_rate").alias("lowest_heart_rate"),
        F.col("j.average_breath").alias("average_breath"),
        round_to_long("j.total_sleep_duration").alias("total_sleep_duration"),
        round_to_long("j.deep_sleep_duration").alias("deep_sleep_duration"),
        round_to_long("j.rem_sleep_duration").alias("rem_sleep_duration"),
        round_to_long("j.light_sleep_duration").alias("light_sleep_duration"),
        round_to_long("j.awake_time").alias("awake_time"),
        round_to_long("j.latency").alias("sleep_latency"),
        wall_clock("j.bedtime_start").alias("bedtime_start"),
        wall_clock("j.bedtime_end").alias("bedtime_end"),
        F.col("j.sleep_phase_5_min").alias("sleep_phases"),
        "loaded_at",
    )


def stage_readiness(raw_readiness: DataFrame, strict: bool = False) -> DataFrame:
    """Typed daily readiness records, one row per record (``strict`` as in
    :func:`stage_sleep`)."""
    j = parsed_json("raw_json", READINESS_JSON, strict)
    r = latest_load(raw_readiness).select("subject_id", "id", "day", "loaded_at", j.alias("j"))
    names = ["activity_balance", "body_temperature", "hrv_balance", "previous_day_activity",
             "previous_night", "recovery_index", "resting_heart_rate", "sleep_balance"]
    return r.select(
        "subject_id",
        "id",
        F.col("day").alias("readiness_date"),
        round_to_long("j.score").alias("readiness_score"),
        F.col("j.temperature_deviation").alias("temperature_deviation"),
        F.col("j.temperature_trend_deviation").alias("temperature_trend_deviation"),
        *[round_to_long(f"j.contributors.{n}").alias(f"contrib_{n}") for n in names],
        wall_clock("j.timestamp").alias("readiness_timestamp"),
        "loaded_at",
    )


def stage_activities(raw_activities: DataFrame, strict: bool = False) -> DataFrame:
    """Typed activities, one row per activity id, dated by their UTC start
    (``strict`` as in :func:`stage_sleep`)."""
    j = parsed_json("raw_json", ACTIVITY_JSON, strict)
    r = latest_load(raw_activities).select(
        "subject_id", "id", "name", "sport_type", "start_date", "elapsed_time", "distance",
        "loaded_at", j.alias("j"))
    return r.select(
        "subject_id",
        "id",
        "name",
        "sport_type",
        "start_date",
        F.to_date("start_date").alias("activity_date"),
        "elapsed_time",
        round_to_long("j.moving_time").alias("moving_time"),
        F.col("distance").alias("distance_meters"),
        F.col("j.total_elevation_gain").alias("elevation_gain"),
        F.col("j.average_speed").alias("average_speed"),
        F.col("j.average_watts").alias("average_watts"),
        F.col("j.weighted_average_watts").alias("weighted_avg_watts"),
        F.col("j.kilojoules").alias("kilojoules"),
        F.col("j.elev_high").alias("elev_high"),
        F.col("j.elev_low").alias("elev_low"),
        F.col("j.has_heartrate").alias("has_heartrate"),
        F.col("j.device_name").alias("device_name"),
        wall_clock("j.start_date_local").alias("start_date_local"),
        "loaded_at",
    )


def stage_heart_rate(raw_heart_rate: DataFrame) -> DataFrame:
    """Heart-rate readings renamed; every raw row kept, no device filter."""
    return raw_heart_rate.select(
        "subject_id", "id", "source",
        F.col("start_date").alias("start_time"),
        F.col("end_date").alias("end_time"),
        "heart_rate", "unit", "raw_json",
        F.col("creation").alias("created_at"),
    )


def stage_body_composition(raw_body: DataFrame) -> DataFrame:
    """Scale readings renamed; body-fat fractions become percentages.

    Units are not converted: pound weights stay pounds."""
    return raw_body.select(
        "subject_id", "id", "source",
        F.col("start_date").alias("start_time"),
        F.col("end_date").alias("end_time"),
        F.when(F.col("type") == BODY_FAT_TYPE, F.col("value") * 100).otherwise(F.col("value")).alias("value"),
        F.col("type").alias("measurement_type"),
        "unit", "raw_json",
        F.col("creation").alias("created_at"),
    )
