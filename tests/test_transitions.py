"""Transitions, hidden states and delayed responses on small made-up data with known answers."""

import datetime as dt
import json

import numpy as np
import pytest

from strideline.operators import physiology, telemetry, transitions
from strideline.plans.refresh import catch_up
from strideline.sources.tables import RAW_SCHEMAS, RawTables

DAILY = ("subject_id bigint, activity_date date, average_hrv bigint, lowest_heart_rate bigint, "
         "sleep_efficiency bigint, readiness_score bigint")


def day(i):
    return dt.date(2026, 1, 1) + dt.timedelta(days=i)


@pytest.mark.parametrize("unit", [1, 1000])
def test_joint_change_point_of_signals_that_shift_together(spark, unit):
    rows = [(1, day(i), (50 + 20 * (i >= 40) + i % 3) * unit, 60 - 8 * (i >= 40) + i % 2, 90, 80 + 5 * (i >= 40) + i % 2) for i in range(80)]
    rows += [(1, day(90), None, 50, 90, 80)] + [(2, day(i), 50 + i, 60, 90, 80) for i in range(27)]
    got = transitions.joint_change_points(spark.createDataFrame(rows, DAILY)).collect()
    assert [(r.subject_id, r.cp_number, r.cp_date) for r in got] == [(1, 1, day(39))]
    before, after = ([50 + 20 * late + i % 3 for i in part] for late, part in ((0, range(40)), (1, range(40, 80))))
    assert got[0].hrv_shift == pytest.approx((np.mean(after) - np.mean(before)) / np.std(before + after, ddof=1))
    assert got[0].rhr_shift < 0 < got[0].readiness_shift and got[0].sleep_shift == 0


def test_online_detector_notices_a_jump_at_once_and_steady_values_never(spark):
    rows = [(1, "average_hrv", day(i), float(50 + 40 * (i >= 40) + i % 3)) for i in range(80)]
    rows += [(2, "average_hrv", day(i), float(50 + i % 3)) for i in range(80)]
    cps = spark.createDataFrame([(1, "average_hrv", day(39)), (2, "average_hrv", day(39))], "subject_id bigint, signal string, cp_date date")
    latency = spark.createDataFrame([(1, "average_hrv", day(39), 9), (2, "average_hrv", day(39), None)],
                                    "subject_id bigint, signal string, pelt_cp_date date, latency_days int")
    series = spark.createDataFrame(rows, "subject_id bigint, signal string, activity_date date, value double")
    got = {r.subject_id: r for r in transitions.detector_latency_comparison(series, cps, latency).collect()}
    assert 1 <= got[1].online_latency_days <= 3 and got[1].days_gained == 9 - got[1].online_latency_days
    assert (got[2].online_flag_date, got[2].online_latency_days, got[2].days_gained) == (None, None, None)


def test_days_before_a_transition_count_once_in_their_load_band(spark):
    features = spark.createDataFrame([(1, day(i), (None, 1.5, 1.6)[i % 3]) for i in range(30)],
                                     "subject_id bigint, activity_date date, acwr_distance double")
    cps = spark.createDataFrame([(1, "average_hrv", day(20)), (1, "average_hrv", day(22)), (2, "average_hrv", day(5))],
                                "subject_id bigint, signal string, cp_date date")
    got = {(r.signal, r.load_band): (r.n_days, r.n_before) for r in transitions.transition_risk_by_load(features, cps).collect()}
    near = [i % 3 for i in range(7, 23)]
    assert len(got) == 12
    assert [got["average_hrv", b] for b in ("undefined", "normal", "high")] == [(10, near.count(k)) for k in range(3)]
    assert got["readiness_score", "high"] == (10, 0)
    none = transitions.transition_risk_by_load(features.limit(0), cps).collect()
    assert {(r.n_days, r.n_before, r.share) for r in none} == {(0, 0, None)} and len(none) == 12


def test_passing_and_lasting_shifts_fall_into_two_clusters(spark):
    rows, cps = [], []
    for subject in range(8):
        passing = subject % 2
        sign = 1 if subject < 4 else -1
        cps.append((subject, "average_hrv", day(39)))
        rows += [(subject, "average_hrv", day(i), 50.0 + i % 3 + sign * 20 * (i >= 40 and not (passing and i > 54))) for i in range(100)]
    shapes = transitions.transition_shapes(
        spark.createDataFrame(rows, "subject_id bigint, signal string, activity_date date, value double"),
        spark.createDataFrame(cps, "subject_id bigint, signal string, cp_date date"))
    got = {r.subject_id: r.transition_type for r in transitions.transition_type_clusters(shapes).collect()}
    assert got == {s: "disruption" if s % 2 else "adaptation" for s in range(8)}
    assert [r.transition_type for r in transitions.transition_type_clusters(shapes.limit(1)).collect()] == [None]


def test_readiness_that_repeats_hrv_three_days_later(spark):
    hrv = [int(x) for x in np.random.default_rng(1).integers(30, 90, 60)]
    rows = [(1, day(i), hrv[i], 50, 90, hrv[i - 3] if i >= 3 else None) for i in range(60)]
    got = physiology.readiness_response_lag(spark.createDataFrame([*rows, (2, day(0), 40, 50, 90, 70)], DAILY)).collect()
    assert len(got) == 60
    peaks = [(r.subject_id, r.signal, r.lag_days, r.n_pairs) for r in got if r.is_peak]
    assert peaks == [(1, "average_hrv", 3, 57)]
    assert all(r.correlation is None for r in got if r.signal == "lowest_heart_rate" or r.subject_id == 2)


def test_hidden_states_follow_planted_blocks(spark):
    noise = np.random.default_rng(2).normal(0, 1, (150, 3))
    planted = [i // 50 for i in range(150)]
    rows = [(1, day(i), 40.0 + 20 * s + e[0], None if i < 28 else 1.0 + s + e[1] / 5, 95.0 - 5 * s + e[2])
            for i, (s, e) in enumerate(zip(planted, noise.tolist(), strict=True))]
    rows += [(2, day(i), 40.0, None, 90.0) for i in range(40)]
    days = spark.createDataFrame(rows, "subject_id bigint, activity_date date, average_hrv double, acwr_distance double, sleep_efficiency double")
    got = physiology.physiological_states(days).orderBy("subject_id", "activity_date").collect()
    assert [r.state for r in got[:150]] == [s + 1 for s in planted]
    assert all(sum(r.next_state_probabilities) == pytest.approx(1) for r in got[:150])
    assert {r.state for r in got[150:]} == {None}


def test_seconds_of_a_zone_reach_back_to_the_sample_before(spark):
    samples = spark.createDataFrame(
        [(1, "a", 0, 0, True, 200.0), (1, "a", 1, 10, False, 200.0), (1, "a", 2, 15, True, 100.0), (1, "a", 3, 75, True, 180.0),
         (1, "a", 4, 70, True, 140.0), (1, "a", 5, 80, True, None), (1, "a", 6, 90, True, 99.0), (1, "b", 0, 5, True, None)],
        "subject_id bigint, activity_id string, sample_index int, time_offset_sec bigint, is_moving boolean, heartrate double")
    runs = spark.createDataFrame([(1, "a", day(0)), (1, "b", day(1))], "subject_id bigint, activity_id string, local_date date")
    got = telemetry.run_heart_rate_load(runs, samples).collect()
    assert [tuple(r) for r in got] == [(1, "a", day(0), 200.0, 5, 0, 0, 0, 60, pytest.approx((5 + 5 * 60) / 60))]


def test_catching_up_keeps_what_an_earlier_day_fetched(spark, sf0001):
    def page(name, i, *records):
        return (name, 1, "sleep", dt.datetime(2026, 5, i, 6), json.dumps({"data": [{"id": k, "day": "2026-05-01", "v": v} for k, v in records]}))

    # Made-up pages of two days, and a made-up export that was cut off beside an older whole one.
    pages = [page("p9", 1, ("a", 1), ("b", 1)), page("p1", 2, ("b", 2)), ("p2", 1, "sleep", dt.datetime(2026, 5, 2), '{"data": [')]
    record = ('<Record type="HKQuantityTypeIdentifierHeartRate" sourceName="W" unit="count/min" value="61" '
              'creationDate="2026-05-01 07:00:00 +0000" startDate="2026-05-01 07:00:00 +0000" endDate="2026-05-01 07:00:00 +0000"/>')
    exports = [("e1", 1, dt.datetime(2026, 5, 3, 1), f"<HealthData>{record}</HealthData>"), ("e2", 1, dt.datetime(2026, 5, 3, 2), f"<HealthData>{record}")]
    raw = RawTables(spark, sf0001, {"landed_pages": spark.createDataFrame(pages, RAW_SCHEMAS["landed_pages"]),
                                    "landed_exports": spark.createDataFrame(exports, RAW_SCHEMAS["landed_exports"])})
    done = catch_up(raw)
    got = {r.id: json.loads(r.raw_json)["v"] for r in done.raw_sleep.filter("subject_id = 1").collect()}
    assert got == {"a": 1, "b": 2}
    assert done.raw_sleep.count() == raw.raw_sleep.count() + 2
    assert [r.heart_rate for r in done.raw_heart_rate.filter("subject_id = 1").collect()] == [61.0]
    assert done.raw_streams.count() == raw.raw_streams.count()
