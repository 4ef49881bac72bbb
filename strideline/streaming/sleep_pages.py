"""Continuous ingestion of landed sleep pages into raw_sleep.

Landed page files are read as a stream.  Each micro-batch writes only the
records it holds, with the file and position they came from; stored rows are
never rewritten.  Readers take the last record of each key in file name order,
whatever order the files arrived in, and the stored rows of all other keys.
The micro-batch time recorded in ``loaded_at`` is the newest fetch time among
its files, which repeats on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import wall_clock_literal
from ..plans.ingest import page_batch
from ..sources.pages import last_per_key
from ..sources.tables import RAW_SCHEMAS, conform, read_table
from .common import read_batches, state_dir_for, stream_source, write_attempt, write_batch

PAGE_SCHEMA = RAW_SCHEMAS["landed_pages"]
RECORD_SCHEMA = "subject_id bigint, id string, file_name string, pos int, day date, raw_json string, loaded_at timestamp_ntz"


def _quarantine(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/quarantine/batch_id={batch_id:012d}"


def run_stream(spark: SparkSession, landing: str, state_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet processed, then stop.

    ``landing`` holds landed-page Parquet files (``landed_pages`` rows)."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_source(spark, landing)).filter(F.col("feed") == "sleep")

    def write_records(batch: DataFrame, batch_id: int) -> None:
        ts = batch.agg(F.max("fetched_at")).first()[0]
        if ts is None:
            return
        records, rejected = page_batch(batch, "sleep")
        write_attempt(rejected, _quarantine(state_dir, batch_id))
        write_batch(records.withColumn("loaded_at", wall_clock_literal(ts)), state_dir, batch_id)

    (stream.writeStream.foreachBatch(write_records)
     .option("checkpointLocation", f"{state_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def current_table(spark: SparkSession, stored: DataFrame, state_dir: str) -> DataFrame:
    """raw_sleep with all records streamed so far; ``stored`` is the table before them."""
    streamed = last_per_key(read_batches(spark, state_dir, RECORD_SCHEMA), ["subject_id", "id"])
    kept = stored.join(streamed, ["subject_id", "id"], "left_anti")
    return kept.unionByName(conform(streamed, "raw_sleep"))


def stream_sleep_pages(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the landed sleep pages of ``data_dir`` into raw_sleep and return
    the table after every landed file has been applied."""
    landing = f"{data_dir.rstrip('/')}/landed_pages.parquet"
    state_dir = state_dir or state_dir_for(spark, "stream_sleep_pages", landing)
    run_stream(spark, landing, state_dir)
    return current_table(spark, read_table(spark, data_dir, "raw_sleep"), state_dir)
