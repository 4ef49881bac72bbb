"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_long(c: Column | str) -> Column:
    """Round a double half away from zero and cast to bigint (72.6 -> 73, -2.5 -> -3)."""
    return F.round(_col(c), 0).cast("bigint")


def wall_clock(text: Column | str) -> Column:
    """Read ISO-8601 text such as ``2026-01-31T00:47:25-06:00`` or ``...Z`` as a
    wall-clock ``timestamp_ntz``: the offset or ``Z`` is dropped, not applied.
    Unparseable text gives null."""
    return _col(text).try_cast("timestamp_ntz")


def regime_name(number: Column) -> Column:
    """``Regime <n>`` label from a 1-based regime number."""
    return F.concat(F.lit("Regime "), number.cast("string"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (nulls count as false)."""
    return F.count(F.when(cond, F.lit(1)))


def wall_clock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime`` (or ISO text) that
    does not pass through the session or process time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
