"""Properties: the bucketed band join equals the naive one, results do not
depend on partitioning or on other subjects, and plans avoid nested loops and
single-partition windows."""

import datetime as dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strideline.operators import daily, staging, telemetry
from strideline.plans import daily as daily_jobs
from strideline.plans import loadstudy, regimes, telemetry as telemetry_jobs
from strideline.sources.tables import RawTables

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

offsets = st.lists(st.integers(min_value=-12_000_000, max_value=12_000_000), min_size=0, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(samples=offsets, readings=offsets)
def test_bucketed_band_join_equals_naive_pairs(spark, samples, readings):
    us = dt.timedelta(microseconds=1)
    targets = spark.createDataFrame([(1, "a", i, T0 + o * us) for i, o in enumerate(samples)],
                                    "subject_id bigint, activity_id string, sample_index bigint, "
                                    "sample_ts_utc timestamp_ntz")
    reads = spark.createDataFrame([(1, T0 + o * us, float(i)) for i, o in enumerate(readings)],
                                  "subject_id bigint, reading_ts_utc timestamp_ntz, heart_rate double")
    got = sorted((r.sample_index, r.heart_rate, r.gap_sec) for r in telemetry.band_join(targets, reads).collect())

    def whole_seconds(o):
        return (T0 + o * us).replace(microsecond=0)

    want = sorted((i, float(j), abs(int((whole_seconds(b) - whole_seconds(a)).total_seconds())))
                  for i, a in enumerate(samples) for j, b in enumerate(readings) if abs(b - a) <= 5_000_000)
    assert got == want


def test_nearest_reading_equals_the_best_of_all_pairs(spark):
    rng = random.Random(8)
    us = dt.timedelta(microseconds=1)

    def offset():  # around the turn of an hour, often on whole and half seconds
        return rng.choice([rng.randint(-12_000_000, 12_000_000), rng.randint(-24, 24) * 500_000])

    samples = [(s, "a", i, offset()) for s in range(400) for i in range(rng.randint(0, 4))]
    readings = [(s, offset(), float(rng.randint(50, 53))) for s in range(400) for _ in range(rng.choice([0, 1, 2, 5, 20]))]
    targets = spark.createDataFrame([(s, a, i, T0 + o * us) for s, a, i, o in samples] + [(1, "b", 0, None)],
                                    "subject_id bigint, activity_id string, sample_index bigint, sample_ts_utc timestamp_ntz")
    far = [(s, T0 + dt.timedelta(days=40), 99.0) for s in range(500)]
    reads = spark.createDataFrame([(s, T0 + o * us, h) for s, o, h in readings] + far, "subject_id bigint, reading_ts_utc timestamp_ntz, heart_rate double")
    near = telemetry.readings_near(targets, reads)
    assert near.filter("heart_rate = 99").isEmpty()
    want = []
    for s, a, i, o in samples:
        pairs = [(abs(r // 1_000_000 - o // 1_000_000), r, h) for t, r, h in readings if t == s and abs(r - o) <= 5_000_000]
        want += [(s, a, i, min(pairs)[2], min(pairs)[0])] if pairs else []
    assert len(want) > 200
    assert sorted(map(tuple, telemetry.nearest_reading(targets, near).collect())) == want


def _daily(raw):
    return daily.daily_health_summary(staging.stage_sleep(raw.raw_sleep), staging.stage_heart_rate(raw.raw_heart_rate),
                                      staging.stage_body_composition(raw.raw_body_composition),
                                      staging.stage_activities(raw.raw_activities))


def _rows(df):
    return sorted(map(repr, df.toPandas().astype(str).values.tolist()))


def test_daily_mart_does_not_depend_on_partitioning(spark, sf001):
    raw = RawTables(spark, sf001)
    tables = ["raw_sleep", "raw_heart_rate", "raw_body_composition", "raw_activities"]
    shuffled = RawTables(spark, sf001, {t: raw.table(t).repartition(7, F.rand(3)) for t in tables})
    assert _rows(_daily(raw)) == _rows(_daily(shuffled))


def test_adding_a_subject_changes_no_other_subject(spark, sf001):
    raw = RawTables(spark, sf001)
    tables = ["raw_sleep", "raw_heart_rate", "raw_body_composition", "raw_activities"]
    source = raw.raw_sleep.agg(F.min("subject_id")).first()[0]
    clone = 999_000_000_001

    def with_clone(t):
        df = raw.table(t)
        return df.unionByName(df.filter(F.col("subject_id") == source).withColumn("subject_id", F.lit(clone)))

    grown = RawTables(spark, sf001, {t: with_clone(t) for t in tables})
    before, after = _daily(raw), _daily(grown)
    assert _rows(after.filter(F.col("subject_id") != clone)) == _rows(before)
    copied = after.filter(F.col("subject_id") == clone).withColumn("subject_id", F.lit(source))
    assert _rows(copied) == _rows(before.filter(F.col("subject_id") == source))


PLANS = {
    "daily_health_summary": lambda s, d: daily_jobs.daily_summary_frame(s, d),
    "training_load_features": lambda s, d: regimes.features_frame(s, d),
    "describe_comparison": lambda s, d: loadstudy.describe_comparison_frame(s, d),
    "hr_band_matches": lambda s, d: telemetry_jobs.hr_band_matches(s, d),
    "nearest_watch_reading": lambda s, d: telemetry_jobs.nearest_watch_reading(s, d),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plans_have_no_nested_loops_or_global_windows(spark, sf001, name):
    plan = PLANS[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("stored", [False, True])
def test_distributed_row_number_equals_window_row_number(spark, stored):
    from pyspark.sql import Window

    from strideline.operators.windows import row_number_within
    from strideline.sources.sinks import materialize

    # One key holds most rows, as a very active subject would.
    rows = [(1, i % 97, f"a{i:04d}") for i in range(600)] + [(k, i, f"b{i}") for k in range(2, 30) for i in range(4)]
    df = spark.createDataFrame(rows, "subject_id bigint, start int, activity_id string")
    store = (lambda d: materialize(d, "row_number_test")) if stored else None
    got = row_number_within(df, "subject_id", ["start", "activity_id"], "rn", store)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("subject_id").orderBy("start", "activity_id")))
    assert sorted(map(tuple, got.select("subject_id", "activity_id", "rn").collect())) == \
        sorted(map(tuple, want.select("subject_id", "activity_id", "rn").collect()))
    assert got.select("rn").distinct().count() == 600
