import pytest

from strideline.plans import daily
from strideline.sql_statements import sql_statement

from .oracle import assert_same_rows

QUERIES = [
    "stage_sleep", "stage_readiness", "stage_activities", "stage_heart_rate", "stage_body_composition",
    "main_sleep_per_day", "daily_heart_rate", "daily_activity_totals", "daily_body_composition",
]


@pytest.mark.parametrize("name", QUERIES)
def test_staging_and_daily_match_sql(spark, sf001, name):
    df = getattr(daily, name)(spark, sf001)
    assert assert_same_rows(df, sql_statement(name), sf001) > 0


def test_daily_health_summary_matches_sql(spark, sf001):
    df = daily.daily_health_summary(spark, sf001)
    assert assert_same_rows(df, sql_statement("daily_health_summary"), sf001) > 0
