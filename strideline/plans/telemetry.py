"""Jobs for activity telemetry, the heart-rate backfill and the run marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import staging, telemetry
from ..sources.sinks import bucketed_table, input_state, materialize, write_bucketed, write_mart
from ..sources.store import StoredTable
from ..sources.tables import RawTables, schema_of

# Fixes the bucket count of the sample tables; unset, it follows the data size.
SAMPLE_BUCKETS_KEY = "strideline.sample.buckets"
BUCKET_BYTES = 256 * 2**20
MOST_BUCKETS = 32_768  # larger tables get larger buckets


def _activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_activities(RawTables(spark, data_dir).raw_activities)


def _telemetry_state(spark: SparkSession, data_dir: str) -> tuple[int, str]:
    """Bucket count for the telemetry in ``data_dir``, and what it was counted on."""
    stored = StoredTable.find(spark, data_dir, "raw_streams", schema_of("raw_streams"))
    size, state = input_state(spark, stored.folder if stored else f"{data_dir.rstrip('/')}/raw_streams.parquet")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(spark.conf.get(SAMPLE_BUCKETS_KEY, str(min(MOST_BUCKETS, max(least, -(-size // BUCKET_BYTES)))))), state


def _build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed sample table and store it bucketed by
    ``(subject_id, activity_id)`` and sorted by sample within each bucket, so
    later joins and aggregations by activity read it without a shuffle."""
    buckets, state = _telemetry_state(spark, data_dir)
    samples = telemetry.activity_streams(RawTables(spark, data_dir).raw_streams)
    return write_bucketed(samples, "activity_streams", buckets, ["subject_id", "activity_id"],
                          ["subject_id", "activity_id", "sample_index"], state)


def stored_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sample table, built first if the telemetry has changed since."""
    stored = bucketed_table(spark, "activity_streams", _telemetry_state(spark, data_dir)[1])
    return _build_samples(spark, data_dir) if stored is None else stored


def activity_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed telemetry, one row per activity and sample position; stored bucketed by activity."""
    return _build_samples(spark, data_dir).select(*telemetry.SAMPLE_COLUMNS)


def needs_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activities whose telemetry has no heart-rate value at all."""
    return telemetry.needs_backfill(telemetry.activity_channels(RawTables(spark, data_dir).raw_streams))


def _targets_and_readings(spark: SparkSession, data_dir: str, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Backfill samples, and the watch readings of the hours they lie in."""
    targets = telemetry.backfill_targets(samples, _activities(spark, data_dir))
    return targets, telemetry.readings_near(targets, telemetry.watch_readings(RawTables(spark, data_dir).raw_heart_rate))


def hr_band_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watch reading within five seconds of each backfill sample's UTC time."""
    return telemetry.band_join(*_targets_and_readings(spark, data_dir, stored_samples(spark, data_dir)))


def nearest_watch_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest watch reading for each backfill sample."""
    return telemetry.nearest_reading(*_targets_and_readings(spark, data_dir, stored_samples(spark, data_dir)))


def with_hr_frame(spark: SparkSession, data_dir: str, samples: DataFrame | None = None) -> DataFrame:
    """Samples with backfilled heart rate.  The samples are read three times
    (own heart rate, backfill targets, backfilled rows), so they come from the
    stored sample table rather than re-parsing the channel JSON each time."""
    if samples is None:
        samples = stored_samples(spark, data_dir)
    nearest = telemetry.nearest_reading(*_targets_and_readings(spark, data_dir, samples))
    return telemetry.streams_with_hr(samples, nearest)


def streams_with_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample, with heart rate backfilled from the watch where the activity has none."""
    return with_hr_frame(spark, data_dir)


def activity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate and GPS coverage of every activity over all its samples."""
    return telemetry.activity_coverage(with_hr_frame(spark, data_dir))


def eligible_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs fit for analysis: run sport, at least 300 s, positive distance, heart rate and GPS."""
    return telemetry.eligible_runs(_activities(spark, data_dir), activity_coverage(spark, data_dir))


def _runs_with_samples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Eligible runs, and the stored samples of all activities with heart rate."""
    samples = stored_samples(spark, data_dir)
    buckets, _ = _telemetry_state(spark, data_dir)
    # Stored bucketed by activity like the samples: the coverage aggregate and
    # the join with the (much smaller) eligible runs then need no shuffle of samples.
    with_hr = write_bucketed(with_hr_frame(spark, data_dir, samples), "streams_with_hr", buckets,
                             ["subject_id", "activity_id"], ["subject_id", "activity_id", "sample_index"])
    return telemetry.eligible_runs(_activities(spark, data_dir), telemetry.activity_coverage(with_hr)), with_hr


def run_samples_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving samples of eligible runs with run metadata (lazy plan over stored samples)."""
    return telemetry.run_samples(*_runs_with_samples(spark, data_dir))


def run_heart_rate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heart-rate load and time in five zones of every eligible run."""
    return telemetry.run_heart_rate_load(*_runs_with_samples(spark, data_dir))


def run_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-sample run mart and replace the stored ``run_samples``."""
    return write_mart(run_samples_frame(spark, data_dir), "run_samples")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per eligible run from its moving samples: counts, heart-rate and speed figures."""
    return telemetry.run_summary(run_samples_frame(spark, data_dir))


def pending_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run activities without telemetry yet, oldest first per subject: the next fetch list."""
    raw = RawTables(spark, data_dir)
    return telemetry.pending_streams(staging.latest_load(raw.raw_activities), raw.raw_streams,
                                     store=lambda df: materialize(df, "pending_streams_numbering"))
