"""Activity telemetry: channel arrays to samples, heart-rate backfill from the
watch, run eligibility and the per-sample run mart.

Raw telemetry holds one JSON array per activity and channel.  The channels of
an activity are gathered into one row (a shuffle keyed by activity, so a
subject with many activities spreads over many tasks) and exploded together by
position, so samples themselves are never shuffled to be pivoted.  Whether an
activity has any heart rate of its own is known on that row and travels with
each sample; only samples of activities without one are matched with watch
readings, and only with those of the same hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round_to_long
from ..sources.sinks import materialize
from .windows import row_number_within

# Known channels, the JSON element type each is parsed as, and the sample column
# each becomes.
NUMERIC_CHANNELS = {
    "time": "time_offset_sec",
    "heartrate": "heartrate",
    "cadence": "cadence_spm",
    "velocity_smooth": "velocity_mps",
    "altitude": "altitude_m",
    "grade_smooth": "grade_pct",
    "distance": "distance_m",
}
INTEGER_CHANNELS = {"time", "heartrate", "cadence"}
CHANNELS = [*NUMERIC_CHANNELS, "moving", "latlng"]
RUN_SPORTS = ("Run", "TrailRun", "VirtualRun")
# Device-name suffix of watch readings; the space is a no-break space (U+00A0).
WATCH_SUFFIX = "Apple\u00a0Watch"

SAMPLE_COLUMNS = [
    "subject_id", "activity_id", "sample_index", "time_offset_sec", "heartrate", "cadence_spm", "velocity_mps",
    "altitude_m", "grade_pct", "distance_m", "is_moving", "latitude", "longitude",
]
BLOCK_MICROS = 3_600_000_000  # an hour of a subject is matched in one task
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _parsed(channel: str) -> Column:
    if channel == "moving":
        schema = "array<boolean>"
    elif channel == "latlng":
        schema = "array<array<double>>"
    else:
        schema = "array<double>"
    arr = F.first(F.when(F.col("stream_type") == channel, F.from_json("stream_json", schema)), ignorenulls=True)
    return F.coalesce(arr, F.array().cast(schema))


def activity_channels(raw_streams: DataFrame) -> DataFrame:
    """One row per activity with the latest load of each known channel parsed
    into an array (absent channels as empty arrays), its sample count and
    whether it holds any heart rate of its own."""
    known = raw_streams.filter(F.col("stream_type").isin(*CHANNELS))
    by_activity = known.repartition("subject_id", "activity_id")
    w = Window.partitionBy("subject_id", "activity_id", "stream_type").orderBy(
        F.col("loaded_at").desc(), F.col("stream_json").desc())
    latest = by_activity.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    ch = latest.groupBy("subject_id", "activity_id").agg(*[_parsed(c).alias(c) for c in CHANNELS])
    n = F.greatest(*[F.size(c) for c in CHANNELS])
    own_hr = F.exists("heartrate", lambda x: x.isNotNull())
    return ch.select("*", n.cast("bigint").alias("n_samples"), own_hr.alias("has_own_hr"))


def explode_samples(channels: DataFrame) -> DataFrame:
    """One row per activity and sample position; channels shorter than the
    longest give nulls.  Keeps ``has_own_hr`` for the backfill split."""
    zipped = F.arrays_zip(*[F.col(c).alias(c) for c in CHANNELS])
    exploded = channels.select("subject_id", "activity_id", "has_own_hr",
                               F.posexplode(zipped).alias("sample_index", "s"))
    cols = []
    for ch, name in NUMERIC_CHANNELS.items():
        v = F.col(f"s.{ch}")
        cols.append((round_to_long(v) if ch in INTEGER_CHANNELS else v).alias(name))
    return exploded.select(
        "subject_id", "activity_id", F.col("sample_index").cast("bigint").alias("sample_index"),
        *cols,
        F.col("s.moving").alias("is_moving"),
        F.get(F.col("s.latlng"), 0).alias("latitude"),
        F.get(F.col("s.latlng"), 1).alias("longitude"),
        "has_own_hr",
    )


def activity_streams(raw_streams: DataFrame) -> DataFrame:
    """Typed samples of every activity (``has_own_hr`` kept for later jobs)."""
    return explode_samples(activity_channels(raw_streams))


def needs_backfill(channels: DataFrame) -> DataFrame:
    """Activities with no heart-rate value at all, with their sample counts.
    Computed on the per-activity rows, before any sample is exploded."""
    return (channels.filter(~F.col("has_own_hr") & (F.col("n_samples") > 0))
            .select("subject_id", "activity_id", "n_samples"))


def _epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (no zone applied)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)


def watch_readings(heart_rate: DataFrame, offset_hours: int = 5, zone: str | None = None) -> DataFrame:
    """Watch readings (source ending in ``Apple<NBSP>Watch``) moved from local
    wall clock to UTC: by a fixed offset of ``offset_hours``, or, when ``zone``
    names a time zone (such as ``America/Chicago``), by that zone's offset on
    each reading's date, daylight saving included."""
    if zone is None:
        utc = F.timestamp_add("HOUR", F.lit(offset_hours), F.col("start_date"))
    else:
        utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("start_date"))
    return (heart_rate.filter(F.col("source").endswith(WATCH_SUFFIX))
            .select("subject_id", utc.alias("reading_ts_utc"), "heart_rate"))


def backfill_targets(samples: DataFrame, activities: DataFrame) -> DataFrame:
    """Samples of activities without own heart rate, with their UTC time."""
    starts = activities.select("subject_id", F.col("id").alias("activity_id"), "start_date")
    return (samples.filter(~F.col("has_own_hr"))
            .join(starts, ["subject_id", "activity_id"])
            .select("subject_id", "activity_id", "sample_index",
                    F.timestamp_add("SECOND", F.col("time_offset_sec"), F.col("start_date")).alias("sample_ts_utc")))


def band_join(targets: DataFrame, readings: DataFrame, tolerance_s: int = 5) -> DataFrame:
    """Every reading within ``tolerance_s`` seconds either side of each target
    (both ends included), with the gap in whole seconds after truncating both
    times.

    Range join as an equi-join: readings are keyed by their
    ``tolerance_s``-second bucket, each target probes its own bucket and both
    neighbours, and the exact bound is applied after the join.  A reading has
    one bucket, so no pair appears twice, and a busy subject is split across
    its buckets instead of meeting in one task."""
    width = tolerance_s * 1_000_000
    r = readings.select("subject_id", "reading_ts_utc", "heart_rate",
                        F.floor(_epoch_micros(F.col("reading_ts_utc")) / width).alias("bucket"))
    t = (targets.filter(F.col("sample_ts_utc").isNotNull())
         .withColumn("_b", F.floor(_epoch_micros(F.col("sample_ts_utc")) / width))
         .select("*", F.explode(F.array(F.col("_b") - 1, F.col("_b"), F.col("_b") + 1)).alias("bucket"))
         .drop("_b"))
    lo = F.timestamp_add("SECOND", F.lit(-tolerance_s), F.col("sample_ts_utc"))
    hi = F.timestamp_add("SECOND", F.lit(tolerance_s), F.col("sample_ts_utc"))
    whole = F.abs(F.timestamp_diff("SECOND", F.date_trunc("second", F.col("sample_ts_utc")),
                                   F.date_trunc("second", F.col("reading_ts_utc"))))
    return (t.join(r, ["subject_id", "bucket"])
            .filter(F.col("reading_ts_utc").between(lo, hi))
            .select("subject_id", "activity_id", "sample_index", "sample_ts_utc", "reading_ts_utc", "heart_rate",
                    whole.alias("gap_sec")))


def _blocks(micros: Column, tolerance: int) -> Column:
    """The blocks of time that hold a time or end within ``tolerance`` of it."""
    return F.array_distinct(F.transform(F.array(F.lit(-tolerance), F.lit(0), F.lit(tolerance)), lambda shift: F.floor((micros + shift) / BLOCK_MICROS)))


def readings_near(targets: DataFrame, readings: DataFrame, tolerance_s: int = 5) -> DataFrame:
    """The readings that lie in or just beside an hour of their subject that has
    targets.  The list of hours is stored, so a short one is broadcast and all
    other readings are left out before anything is shuffled."""
    micros = _epoch_micros(F.col("sample_ts_utc"))
    hours = materialize(targets.select("subject_id", F.explode(_blocks(micros, tolerance_s * 1_000_000)).alias("block")).distinct(), "sample-hours")
    block = F.floor(_epoch_micros(F.col("reading_ts_utc")) / BLOCK_MICROS)
    return readings.withColumn("block", block).join(hours, ["subject_id", "block"], "left_semi").drop("block")


def nearest_reading(targets: DataFrame, readings: DataFrame, tolerance_s: int = 5) -> DataFrame:
    """The closest reading within ``tolerance_s`` seconds of each target: smallest
    gap in whole seconds, then earlier reading, then lower heart rate.

    Samples and readings lie on one timeline for each subject and hour, sorted
    once; readings close to the end of an hour are on both sides of it.  Window
    frames find the candidates before and after each sample, so no pairs are
    formed, however many readings lie close together."""
    tolerance, second = tolerance_s * 1_000_000, 1_000_000
    at = F.col("micros")
    samples = targets.filter(F.col("sample_ts_utc").isNotNull()).select(
        "subject_id", "activity_id", "sample_index", _epoch_micros(F.col("sample_ts_utc")).alias("micros"))
    samples = samples.select("*", F.floor(at / BLOCK_MICROS).alias("block"))
    known = readings.select("subject_id", _epoch_micros(F.col("reading_ts_utc")).alias("micros"), "heart_rate")
    known = known.select("*", F.explode(_blocks(at, tolerance)).alias("block"), F.lit(True).alias("is_reading"))
    line = samples.unionByName(known, allowMissingColumns=True).withColumn("second", at - F.pmod(at, F.lit(second)))

    hour = Window.partitionBy("subject_id", "block")
    reading = F.when(F.col("is_reading"), F.struct("second", "micros", "heart_rate"))
    # The first reading of each second stands for it, as gaps count whole seconds.
    line = line.withColumn("first", F.min(reading).over(Window.partitionBy("subject_id", "block", "second")))
    before, after = (hour.orderBy("micros").rangeBetween(*ends) for ends in ((-tolerance, 0), (0, tolerance)))
    latest = F.max(F.when(F.col("is_reading"), F.struct("micros", "first"))).over(before)["first"]
    found = line.select("*", latest.alias("latest"), F.min(reading).over(before).alias("oldest"), F.min(reading).over(after).alias("next"))
    # If all earlier readings within reach share a second, its first one may be out of reach; the oldest is not.
    previous = F.when(F.col("oldest.second") == F.col("latest.second"), F.col("oldest")).otherwise(F.col("latest"))

    def gap(candidate: Column) -> Column:
        apart = F.abs(F.col("second") - candidate["second"]) / second
        return F.when(candidate.isNotNull(), F.struct(apart.cast("bigint").alias("gap_sec"), candidate["micros"], candidate["heart_rate"].alias("heart_rate")))

    return (found.filter(F.col("is_reading").isNull()).withColumn("best", F.least(gap(previous), gap(F.col("next"))))
            .filter(F.col("best").isNotNull())
            .select("subject_id", "activity_id", "sample_index", F.col("best.heart_rate").alias("heartrate_aw"), "best.gap_sec"))


STREAMS_WITH_HR_COLUMNS = [
    "subject_id", "activity_id", "sample_index", "time_offset_sec", "heartrate", "hr_source", "backfill_gap_sec",
    "cadence_spm", "velocity_mps", "altitude_m", "grade_pct", "distance_m", "is_moving", "latitude", "longitude",
]


def streams_with_hr(samples: DataFrame, nearest: DataFrame) -> DataFrame:
    """Every sample, with heart rate backfilled from the nearest watch reading
    for activities with none of their own.  Samples of activities with own
    heart rate bypass the join."""
    own = samples.filter(F.col("has_own_hr")).select(
        "*",
        F.col("heartrate").cast("double").alias("_hr"),
        F.when(F.col("heartrate").isNotNull(), F.lit("strava")).alias("hr_source"),
        F.lit(None).cast("bigint").alias("backfill_gap_sec"),
    )
    keys = ["subject_id", "activity_id", "sample_index"]
    filled = (samples.filter(~F.col("has_own_hr"))
              .join(nearest, keys, "left")
              .select("*",
                      F.col("heartrate_aw").alias("_hr"),
                      F.when(F.col("heartrate_aw").isNotNull(), F.lit("apple_watch_backfill")).alias("hr_source"),
                      F.when(F.col("heartrate_aw").isNotNull(), F.col("gap_sec")).alias("backfill_gap_sec")))
    cols = [F.col("_hr").alias("heartrate") if c == "heartrate" else F.col(c) for c in STREAMS_WITH_HR_COLUMNS]
    return own.select(*cols).unionByName(filled.select(*cols))


def activity_coverage(with_hr: DataFrame) -> DataFrame:
    """Per activity over all samples: heart-rate and GPS sample counts, the
    separate minima of latitude and longitude, and the greatest source."""
    return with_hr.groupBy("subject_id", "activity_id").agg(
        F.count("heartrate").alias("n_hr_samples"),
        F.count("latitude").alias("n_gps_samples"),
        F.min("latitude").alias("first_lat"),
        F.min("longitude").alias("first_lon"),
        F.max("hr_source").alias("hr_source"),
    )


ELIGIBLE_COLUMNS = [
    "subject_id", "activity_id", "activity_name", "sport_type", "start_date", "start_date_local", "local_date",
    "elapsed_time", "distance_meters", "device_name", "first_lat", "first_lon", "hr_source", "n_hr_samples",
    "n_gps_samples",
]


def eligible_runs(activities: DataFrame, coverage: DataFrame, min_seconds: int = 300) -> DataFrame:
    """Runs of at least ``min_seconds`` with positive distance and at least
    one heart-rate and one GPS sample."""
    runs = (activities
            .filter(F.col("sport_type").isin(*RUN_SPORTS) & (F.col("elapsed_time") >= min_seconds)
                    & (F.col("distance_meters") > 0))
            .select("subject_id", F.col("id").alias("activity_id"), F.col("name").alias("activity_name"),
                    "sport_type", "start_date", "start_date_local",
                    F.to_date("start_date_local").alias("local_date"), "elapsed_time", "distance_meters",
                    "device_name"))
    cov = coverage.filter((F.col("n_hr_samples") > 0) & (F.col("n_gps_samples") > 0))
    return runs.join(cov, ["subject_id", "activity_id"]).select(*ELIGIBLE_COLUMNS)


def run_samples(eligible: DataFrame, with_hr: DataFrame) -> DataFrame:
    """Moving samples of eligible runs with the run's metadata and UTC time."""
    moving = with_hr.filter(F.col("is_moving"))
    return eligible.join(moving.drop("hr_source"), ["subject_id", "activity_id"]).select(
        *ELIGIBLE_COLUMNS,
        "sample_index", "time_offset_sec",
        F.timestamp_add("SECOND", F.col("time_offset_sec"), F.col("start_date")).alias("sample_ts_utc"),
        "heartrate", "cadence_spm", "velocity_mps", "altitude_m", "grade_pct", "distance_m", "latitude",
        "longitude", "backfill_gap_sec",
    )


def run_summary(samples: DataFrame) -> DataFrame:
    """One row per run from its moving samples."""
    return samples.groupBy("subject_id", "activity_id").agg(
        F.first("local_date").alias("local_date"),
        F.first("sport_type").alias("sport_type"),
        F.count(F.lit(1)).alias("moving_samples"),
        F.count("heartrate").alias("hr_samples"),
        F.avg("heartrate").alias("avg_heartrate"),
        F.max("heartrate").alias("max_heartrate"),
        F.avg("velocity_mps").alias("avg_velocity_mps"),
        F.max("velocity_mps").alias("max_velocity_mps"),
        (F.max("time_offset_sec") - F.min("time_offset_sec")).alias("moving_span_sec"),
    )


def run_heart_rate_load(eligible: DataFrame, with_hr: DataFrame) -> DataFrame:
    """Seconds in five heart-rate zones and the load of every eligible run.

    A moving sample stands for the time since the sample before it, moving or
    not.  Zones are tenths of the subject's greatest heart rate in any run, from
    half of it up; the load is the sum of zone number times minutes."""
    activity = Window.partitionBy("subject_id", "activity_id").orderBy("sample_index")
    since = F.col("time_offset_sec") - F.lag("time_offset_sec").over(activity)
    rates = (with_hr.select("subject_id", "activity_id", "is_moving", "heartrate",
                            F.greatest(F.coalesce(since, F.lit(0)), F.lit(0)).alias("sec"))
             .filter(F.col("is_moving") & F.col("heartrate").isNotNull())
             .groupBy("subject_id", "activity_id", "heartrate").agg(F.sum("sec").alias("sec"))
             .join(eligible.select("subject_id", "activity_id", "local_date"), ["subject_id", "activity_id"]))
    top = rates.withColumn("max_hr", F.max("heartrate").over(Window.partitionBy("subject_id")))
    share = F.try_divide("heartrate", "max_hr")
    zone = sum((F.when(share >= low, 1).otherwise(0) for low in (0.5, 0.6, 0.7, 0.8, 0.9)), F.lit(0))
    return top.withColumn("zone", zone).groupBy("subject_id", "activity_id").agg(
        F.first("local_date").alias("local_date"), F.first("max_hr").alias("max_hr"),
        *[F.sum(F.when(F.col("zone") == z, F.col("sec")).otherwise(0)).cast("bigint").alias(f"zone_{z}_sec") for z in range(1, 6)],
        (F.sum(F.col("zone") * F.col("sec")) / 60).alias("hr_load"))


def pending_streams(activities: DataFrame, raw_streams: DataFrame, store=None) -> DataFrame:
    """Run-type activities with no telemetry rows yet, ranked oldest first per
    subject (ties by activity id text).

    The rank is a distributed row number (see
    :func:`strideline.operators.windows.row_number_within`), so a subject with
    a long backlog does not end up in a single task; ``store`` writes and
    reads back the intermediate numbering."""
    have = raw_streams.select("subject_id", "activity_id").distinct()
    runs = (activities.filter(F.col("sport_type").isin(*RUN_SPORTS))
            .select("subject_id", F.col("id").alias("activity_id"), "start_date"))
    pending = runs.join(have, ["subject_id", "activity_id"], "left_anti")
    ranked = row_number_within(pending, "subject_id", ["start_date", "activity_id"], "fetch_rank", store)
    return ranked.select("subject_id", "activity_id", "start_date", "fetch_rank")
