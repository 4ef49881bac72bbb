"""Hand-made cases for rules that are easy to get wrong.  All rows are made up."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strideline.operators import daily, load, regimes, series, staging, telemetry
from strideline.sources.tables import RAW_SCHEMAS

D0 = dt.date(2026, 1, 1)
T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def day(i):
    return D0 + dt.timedelta(days=i)


def _sleep(spark, rows):
    return spark.createDataFrame(rows, "subject_id bigint, id string, sleep_date date, sleep_type string, "
                                       "total_sleep_duration bigint, bedtime_start timestamp_ntz")


def test_main_sleep_is_longest_long_sleep(spark):
    s = _sleep(spark, [(1, "s1", day(0), "long_sleep", 20000, T0), (1, "s2", day(0), "long_sleep", 27000, T0),
                       (1, "n1", day(0), "late_nap", 30000, T0), (1, "s3", day(1), "long_sleep", None, T0),
                       (1, "n2", day(2), "rest", 9000, T0)])
    got = {(r.activity_date, r.id) for r in daily.main_sleep_per_day(s).collect()}
    assert got == {(day(0), "s2"), (day(1), "s3")}


def test_last_measure_of_the_day_each_chosen_separately(spark):
    hk = "HKQuantityTypeIdentifier"
    raw = spark.createDataFrame(
        [(1, "w1", hk + "BodyMass", "Scale", dt.datetime(2026, 1, 1, 7), dt.datetime(2026, 1, 1, 7), 70.0, "kg",
          dt.datetime(2026, 1, 1, 7), "{}", T0),
         (1, "f1", hk + "BodyFatPercentage", "Scale", dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 1, 8), 0.2,
          "%", dt.datetime(2026, 1, 1, 8), "{}", T0),
         (1, "w2", hk + "BodyMass", "Scale", dt.datetime(2026, 1, 1, 20), dt.datetime(2026, 1, 1, 20), 71.0, "kg",
          dt.datetime(2026, 1, 1, 20), "{}", T0),
         (1, "w3", hk + "BodyMass", "Scale", dt.datetime(2026, 1, 1, 21), dt.datetime(2026, 1, 1, 21), None, "kg",
          dt.datetime(2026, 1, 1, 21), "{}", T0)],
        RAW_SCHEMAS["raw_body_composition"])
    (r,) = daily.daily_body_composition(staging.stage_body_composition(raw)).collect()
    assert (r.weight_kg, r.body_fat_pct, r.lean_body_mass_kg) == (71.0, 20.0, None)


def test_forward_fill_only_over_spine_dates(spark):
    spine = spark.createDataFrame([(1, day(i), None if i else 70.0) for i in (1, 3, 4)],
                                  "subject_id bigint, activity_date date, weight_kg double")
    spine = spine.withColumn("weight_kg", F.when(F.col("activity_date") == day(1), 70.0))
    filled = daily.forward_fill(spine, ["subject_id"], "activity_date", ["weight_kg"])
    assert [r.weight_kg for r in filled.orderBy("activity_date").collect()] == [70.0, 70.0, 70.0]


def _streams(spark, channels, activity="9"):
    rows = [(1, activity, k, json.dumps(v), len(v), "high", "time", T0) for k, v in channels.items()]
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_streams"])


def test_short_and_missing_channels_give_nulls(spark):
    s = telemetry.activity_streams(_streams(spark, {"time": [0, 1, 2], "heartrate": [100, 101]}))
    assert [r.heartrate for r in s.orderBy("sample_index").collect()] == [100, 101, None]
    s = telemetry.activity_streams(_streams(spark, {"time": [0, 1, 2], "latlng": [[10.0, 20.1], [10.1, 20.0]]}))
    rows = s.orderBy("sample_index").collect()
    assert [r.heartrate for r in rows] == [None, None, None]
    assert [r.sample_index for r in rows] == [0, 1, 2]
    assert (rows[1].latitude, rows[1].longitude, rows[2].latitude) == (10.1, 20.0, None)


def test_rounding_of_integer_channels(spark):
    s = telemetry.activity_streams(_streams(spark, {"time": [0, 1.5, 2.5], "cadence": [72.6, -2.5, None]}))
    rows = s.orderBy("sample_index").collect()
    assert [r.time_offset_sec for r in rows] == [0, 2, 3]
    assert [r.cadence_spm for r in rows] == [73, -3, None]


def _targets_and_readings(spark, offsets):
    targets = spark.createDataFrame([(1, "9", 0, T0)],
                                    "subject_id bigint, activity_id string, sample_index bigint, "
                                    "sample_ts_utc timestamp_ntz")
    readings = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=o), 100.0 + o) for o in offsets],
                                     "subject_id bigint, reading_ts_utc timestamp_ntz, heart_rate double")
    return targets, readings


def _band(spark, offsets):
    return telemetry.band_join(*_targets_and_readings(spark, offsets))


def test_band_join_includes_both_ends_only(spark):
    got = sorted(r.gap_sec for r in _band(spark, [-6, -5, 5, 6, 5.5]).collect())
    assert got == [5, 5]


def test_band_join_equals_naive_pairs(spark):
    offsets = [-7.2, -5.0, -4.99, -2.5, 0, 0.4, 3.3, 5.0, 5.01, 9.9]
    got = sorted((r.heart_rate, r.gap_sec) for r in _band(spark, offsets).collect())
    want = sorted((100.0 + o, int(abs(int((T0 + dt.timedelta(seconds=o)).timestamp()) - int(T0.timestamp()))))
                  for o in offsets if abs(o) <= 5)
    assert got == want


def test_nearest_reading_prefers_smaller_gap_then_earlier(spark):
    (r,) = telemetry.nearest_reading(*_targets_and_readings(spark, [-2, 2, 5])).collect()
    assert (r.heartrate_aw, r.gap_sec) == (98.0, 2)


def test_activity_with_one_heart_rate_needs_no_backfill(spark):
    hr = [None] * 99 + [120]
    ch = telemetry.activity_channels(_streams(spark, {"time": list(range(100)), "heartrate": hr}))
    assert telemetry.needs_backfill(ch).count() == 0
    ch = telemetry.activity_channels(_streams(spark, {"time": list(range(100))}))
    assert [r.n_samples for r in telemetry.needs_backfill(ch).collect()] == [100]


def test_run_eligibility_boundary_and_coverage_minima(spark):
    acts = spark.createDataFrame(
        [(1, "a", "r1", "Run", T0, 299, 1000.0, T0, "w"), (1, "b", "r2", "Run", T0, 300, 1000.0, T0, "w")],
        "subject_id bigint, id string, name string, sport_type string, start_date timestamp_ntz, "
        "elapsed_time bigint, distance_meters double, start_date_local timestamp_ntz, device_name string")
    cov = spark.createDataFrame([(1, a, 1, 2, 10.0, 20.0, "strava") for a in ("a", "b")],
                                "subject_id bigint, activity_id string, n_hr_samples bigint, n_gps_samples bigint, "
                                "first_lat double, first_lon double, hr_source string")
    assert [r.activity_id for r in telemetry.eligible_runs(acts, cov).collect()] == ["b"]
    samples = spark.createDataFrame([(1, "a", 10.0, 20.1, 100.0, "strava"), (1, "a", 10.1, 20.0, None, "strava")],
                                    "subject_id bigint, activity_id string, latitude double, longitude double, "
                                    "heartrate double, hr_source string")
    (c,) = telemetry.activity_coverage(samples).collect()
    assert (c.first_lat, c.first_lon, c.n_hr_samples, c.n_gps_samples) == (10.0, 20.0, 1, 2)


def _regime_input(spark, n, loads):
    rows = [(1, day(i), 60, 50, 90, 80, 70, 1, 1, 1, 1, None, None, 1 if loads[i] else None,
             float(loads[i]) if loads[i] else None, None, None, None) for i in range(n)]
    return spark.createDataFrame(
        rows, "subject_id bigint, activity_date date, average_hrv bigint, lowest_heart_rate bigint, "
              "sleep_efficiency bigint, readiness_score bigint, hrv_balance bigint, total_sleep_duration bigint, "
              "deep_sleep_duration bigint, rem_sleep_duration bigint, light_sleep_duration bigint, "
              "bedtime_start timestamp_ntz, bedtime_end timestamp_ntz, workout_count bigint, "
              "total_distance_meters double, total_kilojoules double, total_elapsed_time bigint, sport_types string")


def _changes(spark, rows):
    return spark.createDataFrame([(1, s, d, T0, None) for s, d in rows], RAW_SCHEMAS["marked_changes"])


def test_first_ratio_needs_a_full_chronic_window(spark):
    daily_rows = _regime_input(spark, 28, [0] * 27 + [10])
    feats = load.training_load_features(regimes.label_regimes(daily_rows, _changes(spark, [])))
    ratios = [r.acwr_distance for r in feats.orderBy("activity_date").collect()]
    assert ratios[:27] == [None] * 27 and ratios[27] == pytest.approx(4.0)


def test_change_point_on_first_date_and_subject_without_changes(spark):
    d = _regime_input(spark, 5, [0] * 5)
    lab = regimes.label_regimes(d, _changes(spark, [("average_hrv", day(0)), ("sleep_efficiency", day(2))]))
    rows = lab.orderBy("activity_date").collect()
    assert rows[0].regime_hrv == "Regime 1" and rows[0].regime_hrv_sd is None and rows[0].regime_hrv_upper is None
    assert {r.regime_hrv for r in rows[1:]} == {"Regime 2"}
    assert {r.regime_resting_hr for r in rows} == {"Regime 1"}


def test_percentile_rank_counts_ties_and_skips_nulls(spark):
    rows = [(1, day(i), "comparison", v) for i, v in enumerate([0.0, 0.0, 0.0, 5.0, None])]
    rows += [(1, day(10), "pre_hrv_transition", 0.0)]
    labels = spark.createDataFrame(rows, "subject_id bigint, activity_date date, window_label string, "
                                         "distance_14d double")
    for f in load.FEATURES[1:]:
        labels = labels.withColumn(f, F.lit(None).cast("double"))
    got = {r.feature: r for r in load.describe_comparison(labels).collect()}
    assert got["distance_14d"].pre_hrv_percentile == 75.0
    assert got["distance_14d"].comparison_n == 4
    assert got["kj_14d"].comparison_n == 0 and got["kj_14d"].comparison_mean is None


def test_regime_means_use_the_whole_series(spark):
    s = spark.createDataFrame([(1, "average_hrv", day(i), v) for i, v in enumerate([10.0, 10.0, 8.0, 8.0])],
                              "subject_id bigint, signal string, activity_date date, value double")
    cps = spark.createDataFrame([(1, "average_hrv", 1, day(1))], series.CHANGE_POINT_SCHEMA)
    (r,) = series.regime_means(s, cps).collect()
    assert (r.before_mean, r.after_mean, r.delta, r.pct_change, r.direction) == (10.0, 8.0, 2.0, 20.0, "↓ DOWN")


def test_heart_rate_record_without_value_fails_the_load(spark):
    from strideline.sources import exports

    # A made-up export with one heart-rate record missing its value.
    body = ('<?xml version="1.0"?><HealthData>'
            '<Record type="HKQuantityTypeIdentifierHeartRate" sourceName="W" unit="count/min" '
            'startDate="2026-01-01 07:00:00 -0600" endDate="2026-01-01 07:00:00 -0600" '
            'creationDate="2026-01-01 07:00:00 -0600"/></HealthData>')
    ex = spark.createDataFrame([("exports/1/export.xml", 1, T0, body)], RAW_SCHEMAS["landed_exports"])
    rows = exports.heart_rate_rows(exports.export_records(exports.parse_exports(ex)), F.lit(T0))
    with pytest.raises(Exception, match="without value"):
        rows.collect()


def test_nested_records_are_not_loaded(spark):
    from strideline.sources import exports

    # Made-up export: one root record, one record nested in a correlation.
    body = ('<HealthData><Record type="HKQuantityTypeIdentifierBodyMass" sourceName="S &amp; Co" unit="kg" '
            'startDate="2026-01-01 07:00:00 -0600" endDate="2026-01-01 07:00:00 -0600" '
            'creationDate="2026-01-01 07:00:00 -0600" value=""/>'
            '<Correlation type="C"><Record type="HKQuantityTypeIdentifierBodyMass" sourceName="N" value="1"/>'
            '</Correlation></HealthData>')
    ex = spark.createDataFrame([("exports/1/export.xml", 1, T0, body)], RAW_SCHEMAS["landed_exports"])
    (r,) = exports.body_composition_rows(exports.export_records(exports.parse_exports(ex)), F.lit(T0)).collect()
    assert (r.source, r.value, r.start_date) == ("S & Co", None, dt.datetime(2026, 1, 1, 7))
    assert r.id == "2026-01-01 07:00:00 -0600_S & Co_HKQuantityTypeIdentifierBodyMass"


def test_calendar_day_frames_skip_missing_days(spark):
    d = _regime_input(spark, 10, [1] * 10).filter(F.col("activity_date") != day(5))
    lab = regimes.label_regimes(d, _changes(spark, []))
    rows = {r.activity_date: r for r in load.training_load_features(lab, frame="days").collect()}
    by_rows = {r.activity_date: r for r in load.training_load_features(lab).collect()}
    assert rows[day(9)].distance_7d == 6.0 and by_rows[day(9)].distance_7d == 7.0


def test_latency_against_prior_regime(spark):
    vals = [10.0] * 30 + [20.0] * 30
    s = spark.createDataFrame([(1, "average_hrv", day(i), v) for i, v in enumerate(vals)],
                              "subject_id bigint, signal string, activity_date date, value double")
    cps = spark.createDataFrame([(1, "average_hrv", 1, day(29))], series.CHANGE_POINT_SCHEMA)
    base = series.rolling_baseline(s)
    (prior,) = series.detection_latency(cps, base, reference="prior_regime", series=s).collect()
    (whole,) = series.detection_latency(cps, base).collect()
    # The prior regime is constant (SD 0), so the first rolling mean above 10 flags.
    assert prior.latency_days == 1
    # Against the whole series (mean 15, SD 5.04) the rolling mean reaches 20 at
    # most, 5 from the mean, which is not more than one SD: never flagged.
    assert whole.latency_days is None and whole.rolling_flag_date is None


def test_named_zone_follows_daylight_saving(spark):
    # Two watch readings (no-break space in the name) and one name with an
    # ordinary space, which must not count as a watch.
    hr = spark.createDataFrame([(1, "W Apple\u00a0Watch", dt.datetime(2026, 1, 15, 8), 60.0),
                                (1, "W Apple\u00a0Watch", dt.datetime(2026, 7, 15, 8), 61.0),
                                (1, "W Apple Watch", dt.datetime(2026, 7, 15, 8), 62.0)],
                               "subject_id bigint, source string, start_date timestamp_ntz, heart_rate double")
    got = sorted((r.heart_rate, r.reading_ts_utc.hour)
                 for r in telemetry.watch_readings(hr, zone="America/Chicago").collect())
    assert got == [(60.0, 14), (61.0, 13)]


def test_strict_staging_fails_on_malformed_json(spark):
    raw = spark.createDataFrame(
        [(1, "a", D0, '{"id": "a", "type": "long_sleep"}', T0),
         (1, "b", D0, '{"id": "b", "type": "long_', T0)],  # made-up truncated record
        RAW_SCHEMAS["raw_sleep"])
    lenient = {r.id: r.sleep_type for r in staging.stage_sleep(raw).collect()}
    assert lenient == {"a": "long_sleep", "b": None}
    with pytest.raises(Exception, match="malformed JSON"):
        staging.stage_sleep(raw, strict=True).collect()
