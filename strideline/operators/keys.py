"""Key lists used to restrict large tables to some subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources.sinks import materialize


def subject_list(df: DataFrame) -> DataFrame:
    """Distinct ``subject_id`` values of ``df``, stored.

    The planner sees the true size of the stored list.  A short one is broadcast,
    so the large table that it filters isn't shuffled; a long one is joined like
    any other table."""
    return materialize(df.select("subject_id").distinct(), "subjects")
