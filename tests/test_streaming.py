"""Streaming jobs: restarts neither lose nor repeat input, late rows update results."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strideline.operators import daily as daily_ops
from strideline.operators import staging
from strideline.plans import streams, study
from strideline.sources.tables import RAW_SCHEMAS, read_table
from strideline.streaming import alerts, heart_rate, sleep_pages


def _land(df, folder, n_files, order_col):
    """Write ``df`` as ``n_files`` Parquet files, one folder write per file so
    each lands as its own file."""
    rows = df.withColumn("_f", F.pmod(F.xxhash64(order_col), F.lit(n_files)))
    for i in range(n_files):
        rows.filter(F.col("_f") == i).drop("_f").coalesce(1).write.mode("append").parquet(folder)


def _keyed(pdf, cols):
    return sorted(map(tuple, pdf[cols].astype(str).values.tolist()))


def test_heart_rate_stream_with_late_rows_matches_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="hr-stream-")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    raw = read_table(spark, sf001, "raw_heart_rate")
    median_day = "2026-02-01"
    recent = raw.filter(F.col("start_date") >= median_day)
    late = raw.filter(F.col("start_date") < median_day)
    _land(recent, landing, 4, "id")
    heart_rate.run_stream(spark, landing, state, max_files_per_trigger=2)
    _land(late, landing, 4, "id")  # readings for old dates arrive after newer ones
    heart_rate.run_stream(spark, landing, state, max_files_per_trigger=2)
    got = heart_rate.current_table(spark, state).toPandas()
    want = daily_ops.daily_heart_rate(staging.stage_heart_rate(raw)).toPandas()
    key = ["subject_id", "activity_date"]
    m = got.merge(want, on=key, suffixes=("_s", "_b"))
    assert len(m) == len(want) == len(got)
    assert (m.hr_reading_count_s == m.hr_reading_count_b).all()
    assert ((m.avg_heart_rate_s - m.avg_heart_rate_b).abs() < 1e-9).all()
    assert (m.max_heart_rate_s == m.max_heart_rate_b).all() and (m.min_heart_rate_s == m.min_heart_rate_b).all()


def test_alert_stream_out_of_order_matches_batch(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="alert-stream-")
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    series = study.series_frame(spark, sf001).cache()
    _land(series.filter(F.col("activity_date") >= "2026-01-15"), landing, 3, "activity_date")
    alerts.run_stream(spark, landing, state, max_files_per_trigger=1)
    _land(series.filter(F.col("activity_date") < "2026-01-15"), landing, 3, "activity_date")
    alerts.run_stream(spark, landing, state, max_files_per_trigger=2)
    got = alerts.current_alerts(spark, state).toPandas()
    want = alerts.batch_deviation_alerts(series).toPandas()
    key = ["subject_id", "signal", "activity_date"]
    assert _keyed(got, key) == _keyed(want, key)
    both = got.merge(want, on=key)
    for column in ("rolling_mean_30", "baseline_mean", "baseline_sd"):
        assert ((both[f"{column}_x"] - both[f"{column}_y"]).abs() < 1e-6).all()


def test_sleep_record_of_the_last_file_name_wins_in_any_order(spark):
    scratch = tempfile.mkdtemp(prefix="sleep-order-")
    stored = spark.createDataFrame([], RAW_SCHEMAS["raw_sleep"])
    for name, value, hour in (("p9", 9, 1), ("p1", 1, 2)):  # made-up pages
        body = json.dumps({"data": [{"id": "a", "day": "2026-05-01", "v": value}]})
        page = spark.createDataFrame([(name, 1, "sleep", dt.datetime(2026, 5, 1, hour), body)], RAW_SCHEMAS["landed_pages"])
        page.write.mode("append").parquet(f"{scratch}/landing")
        sleep_pages.run_stream(spark, f"{scratch}/landing", f"{scratch}/state")
    got = sleep_pages.current_table(spark, stored, f"{scratch}/state").collect()
    assert [(r.id, json.loads(r.raw_json)["v"], r.loaded_at.hour) for r in got] == [("a", 9, 1)]


@pytest.mark.parametrize("job", [streams.stream_sleep_pages, streams.stream_heart_rate_daily, streams.online_deviation_alerts,
                                 streams.online_regime_changes])
def test_a_second_call_goes_on_from_the_first(spark, sf0001, job):
    first = sorted(map(repr, job(spark, sf0001).collect()))
    assert sorted(map(repr, job(spark, sf0001).collect())) == first


def test_only_new_and_changed_values_land_again(spark):
    landing = tempfile.mkdtemp(prefix="values-") + "/landing"
    for values in ([1.0, 2.0], [1.0, 3.0], [1.0, 2.0]):
        rows = [(1, "average_hrv", dt.date(2026, 1, i + 1), v) for i, v in enumerate(values)]
        streams.land_new_values(spark.createDataFrame(rows, alerts.SERIES_SCHEMA), landing)
    assert sorted(r.value for r in spark.read.parquet(landing).collect()) == [1.0, 2.0, 2.0, 3.0]


def test_alert_evaluation_hand_case():
    import numpy as np

    vals = np.array([10.0] * 100 + [20.0] * 30)
    rolling, mean, sd, alert = alerts.evaluate(vals)
    assert np.isnan(rolling[:9]).all() and not np.isnan(rolling[9])
    assert not alert[:100].any()
    # Last position: baseline 12.31 with SD 4.23, rolling mean 20.
    assert alert[-1]
    assert mean[-1] == np.float64(1600 / 130)
