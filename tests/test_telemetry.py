import pytest

from strideline.plans import telemetry
from strideline.sql_statements import sql_statement

from .oracle import assert_same_rows

QUERIES = [
    "activity_streams", "needs_backfill", "hr_band_matches", "nearest_watch_reading", "streams_with_hr",
    "activity_coverage", "eligible_runs", "run_samples", "run_summary", "pending_streams",
]


@pytest.mark.parametrize("name", QUERIES)
def test_telemetry_queries_match_sql(spark, sf001, name):
    df = getattr(telemetry, name)(spark, sf001)
    assert assert_same_rows(df, sql_statement(name), sf001) > 0
