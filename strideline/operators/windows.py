"""Window-style operators shared by several marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first row by ``order`` (give descending columns).

    ``row_number() == 1`` is planned with a partial ``WindowGroupLimit`` before the
    shuffle, so repeated loads of a record are reduced map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def forward_fill(df: DataFrame, partition: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Carry each column's last non-null value forward in ``order`` with no age
    limit; leading nulls stay null."""
    w = (Window.partitionBy(*partition).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.select(
        *[F.last(F.col(c), ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
          for c in df.columns]
    )


def trailing_rows(partition: Sequence[str], order: str, n: int):
    """Frame of the current row and up to ``n - 1`` preceding rows."""
    return Window.partitionBy(*partition).orderBy(order).rowsBetween(1 - n, Window.currentRow)


def trailing_days(partition: Sequence[str], order: str, n: int):
    """Frame of the current day and the ``n - 1`` calendar days before it
    (``order`` must be a date column); days without a row count as empty."""
    key = F.datediff(F.col(order), F.lit("1970-01-01"))
    return Window.partitionBy(*partition).orderBy(key).rangeBetween(1 - n, Window.currentRow)


def row_number_within(df: DataFrame, key: str, order: Sequence[str], alias: str,
                      store=None) -> DataFrame:
    """``row_number()`` over ``key`` ordered by ``order``, without putting a
    whole key into one task.

    Rows are range-partitioned by ``(key, *order)``, so a key holding a large
    share of the rows is spread over several partitions.  Each partition
    numbers its rows per key; the numbering is stored (``store`` writes a
    DataFrame and reads it back) so the counts below see exactly the same
    partitions; per-(partition, key) counts then give each partition its
    offset within the key through a window over one row per partition and key.
    ``order`` must make rows of a key unique for the result to be
    deterministic."""
    tagged = (df.repartitionByRange(key, *order)
              .withColumn("_part", F.spark_partition_id()))
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", key).orderBy(*order)))
    if store is not None:
        local = store(local)
    counts = local.groupBy("_part", key).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_part", key])
            .withColumn(alias, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_part", "_local", "_offset"))
