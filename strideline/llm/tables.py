"""Readers of the corpus tables and small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize

# White space that separates words: space, tab, line feed, vertical tab, form
# feed and carriage return.  Other Unicode spaces belong to words.
ASCII_SPACE = r"[\x20\x09-\x0D]"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """``<data_dir>/<table>.parquet`` with every column it has."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def text_of(column: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


#: Bits below a row's version in a combined number; lengths and line numbers need fewer.
VERSION_SHIFT = 31


def with_versions(documents: DataFrame, text: str) -> DataFrame:
    """Tell apart rows that share an id but not a text.

    Adds ``repeated``, whether other rows have the same ``doc_id``, and
    ``version``, a 31-bit hash of the ``text`` column for those rows and 0 for all
    others."""
    ids = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("repeated"))
    ids = materialize(ids, "repeated-ids")  # the planner sees how few they are
    if ids.isEmpty():
        return documents.withColumns({"repeated": F.lit(False), "version": F.lit(0).cast("long")})
    version = F.when(F.col("repeated"), F.pmod(F.xxhash64(text), F.lit(1 << VERSION_SHIFT))).otherwise(0)
    return documents.join(ids, "doc_id", "left").withColumn("repeated", F.coalesce("repeated", F.lit(False))).withColumn("version", version)


def shard_count(spark: SparkSession, per_task: int = 4) -> int:
    """How many shards keyed state is cut into: a few for each shuffle task, so
    the session's partition setting also sets how much one shard holds."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))) * per_task


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
