"""The incremental daily mart equals a full rebuild and recomputes only changed subjects."""

import tempfile

from pyspark.sql import functions as F

from strideline.operators import daily, staging
from strideline.plans import refresh
from strideline.sources.tables import RawTables


def _full(raw):
    return daily.daily_health_summary(
        staging.stage_sleep(raw.raw_sleep), staging.stage_heart_rate(raw.raw_heart_rate),
        staging.stage_body_composition(raw.raw_body_composition), staging.stage_activities(raw.raw_activities),
    ).select(*refresh.INCREMENTAL_COLUMNS)


def _rows(df):
    return sorted(map(repr, df.toPandas().astype(str).values.tolist()))


def test_incremental_mart_tracks_changes(spark, sf001):
    state = tempfile.mkdtemp(prefix="incr-")
    raw = RawTables(spark, sf001)
    first = refresh.refresh_daily_incrementally(spark, raw, state)
    assert _rows(first) == _rows(_full(raw))

    # Change one subject: drop its sleep records of one week and a weigh-in.
    subject = raw.raw_sleep.agg(F.min("subject_id")).first()[0]
    sleep = raw.raw_sleep.filter(~((F.col("subject_id") == subject) & F.col("day").between("2026-01-05", "2026-01-11")))
    body = raw.raw_body_composition.filter(~((F.col("subject_id") == subject)
                                             & (F.to_date("start_date") == "2025-12-01")))
    changed_raw = RawTables(spark, sf001, {"raw_sleep": sleep, "raw_body_composition": body})
    changed = refresh.changed_subjects(refresh.input_fingerprints(raw), refresh.input_fingerprints(changed_raw))
    assert [r.subject_id for r in changed.collect()] == [subject]
    second = refresh.refresh_daily_incrementally(spark, changed_raw, state)
    assert _rows(second) == _rows(_full(changed_raw))
    other = F.col("subject_id") != subject
    assert _rows(second.filter(other)) == _rows(first.filter(other))

    # A rerun without new input changes nothing.
    third = refresh.refresh_daily_incrementally(spark, changed_raw, state)
    assert _rows(third) == _rows(second)
