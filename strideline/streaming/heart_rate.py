"""Daily heart-rate statistics maintained as readings arrive.

A streaming aggregation keyed by ``(subject_id, activity_date)`` keeps running
sums, counts and extremes in the state store, so a reading for an old date
updates that date however late it arrives (no watermark drops it; the state
grows with subject-days, not with readings).  In update mode each micro-batch
emits the groups it changed; the sink writes them to a batch-keyed folder and
the current table is the latest emitted version of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import RAW_SCHEMAS
from .common import read_batches, state_dir_for, stream_source, write_batch

DAILY_HR_SCHEMA = (
    "subject_id bigint, activity_date date, avg_heart_rate double, max_heart_rate double, "
    "min_heart_rate double, hr_reading_count bigint"
)


def run_stream(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every reading file under ``source`` not yet processed, then stop."""
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_heart_rate"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    readings = reader.parquet(stream_source(spark, source))
    daily = (readings.groupBy("subject_id", F.to_date("start_date").alias("activity_date"))
             .agg(F.avg("heart_rate").alias("avg_heart_rate"), F.max("heart_rate").alias("max_heart_rate"),
                  F.min("heart_rate").alias("min_heart_rate"),
                  F.count(F.lit(1)).alias("hr_reading_count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, state_dir, batch_id)

    (daily.writeStream.outputMode("update").foreachBatch(sink)
     .option("checkpointLocation", f"{state_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def current_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest emitted version of every group."""
    b = read_batches(spark, state_dir, DAILY_HR_SCHEMA)
    w = Window.partitionBy("subject_id", "activity_date").orderBy(F.col("batch_id").desc())
    return (b.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .drop("_rn", "batch_id"))


def stream_heart_rate_daily(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream ``raw_heart_rate`` of ``data_dir`` and return the daily table."""
    source = f"{data_dir.rstrip('/')}/raw_heart_rate.parquet"
    state_dir = state_dir or state_dir_for(spark, "stream_heart_rate_daily", source)
    run_stream(spark, source, state_dir)
    return current_table(spark, state_dir)
