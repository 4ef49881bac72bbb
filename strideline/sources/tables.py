"""Raw table layouts and the reader that loads them from a folder of Parquet files.

Each raw table is one Parquet dataset named ``<table>.parquet`` inside a data
folder, or a table of a store that loads keep current (see :mod:`.store`).  The reader selects the documented columns with their documented
types, so later operators see a fixed schema whatever the writer used, and
Catalyst prunes every column an operator does not touch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from .sinks import write_snapshot
from .store import StoredTable

RAW_SCHEMAS: dict[str, str] = {
    "raw_sleep": "subject_id bigint, id string, day date, raw_json string, loaded_at timestamp_ntz",
    "raw_readiness": "subject_id bigint, id string, day date, raw_json string, loaded_at timestamp_ntz",
    "raw_activities": (
        "subject_id bigint, id string, name string, sport_type string, start_date timestamp_ntz, "
        "elapsed_time bigint, distance double, raw_json string, loaded_at timestamp_ntz"
    ),
    "raw_streams": (
        "subject_id bigint, activity_id string, stream_type string, stream_json string, "
        "original_size bigint, resolution string, series_type string, loaded_at timestamp_ntz"
    ),
    "raw_heart_rate": (
        "subject_id bigint, id string, source string, start_date timestamp_ntz, end_date timestamp_ntz, "
        "heart_rate double, unit string, creation timestamp_ntz, raw_json string, loaded_at timestamp_ntz"
    ),
    "raw_body_composition": (
        "subject_id bigint, id string, type string, source string, start_date timestamp_ntz, "
        "end_date timestamp_ntz, value double, unit string, creation timestamp_ntz, raw_json string, "
        "loaded_at timestamp_ntz"
    ),
    "landed_pages": "file_name string, subject_id bigint, feed string, fetched_at timestamp_ntz, body string",
    "landed_exports": "file_name string, subject_id bigint, exported_at timestamp_ntz, body string",
    "marked_changes": "subject_id bigint, signal string, cp_date date, marked_at timestamp_ntz, note string",
    "life_events": "subject_id bigint, event_date date, label string, entered_at timestamp_ntz",
}


def schema_of(table: str):
    """The documented schema of a raw table as a ``StructType``."""
    return _parse_datatype_string(RAW_SCHEMAS[table])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto the documented columns and types of ``table``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its documented schema."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
    return conform(df, table)


class RawTables:
    """Lazy access to the raw tables of one data folder; ``overrides`` replaces
    some of them (for example by freshly loaded snapshots).

    If the folder is a store, loads change its tables in place and every later
    reader sees them.  Plain folders are never written to: a load's result is a
    snapshot that only this object reads from then on."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def stored(self, name: str) -> StoredTable | None:
        """The store's table behind ``name``, if that is where it comes from."""
        return None if name in self.overrides else StoredTable.find(self.spark, self.data_dir, name, schema_of(name))

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return conform(self.overrides[name], name)
        stored = self.stored(name)
        return stored.read() if stored else read_table(self.spark, self.data_dir, name)

    def replace(self, name: str, subjects: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Change the rows of some ``subjects`` and return the whole table.
        ``change`` gets rows that hold at least theirs, and keeps all others."""
        if stored := self.stored(name):
            return stored.rewrite(subjects, change)
        self.overrides[name] = write_snapshot(change(self.table(name)), name)
        return self.overrides[name]

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows and return the whole table."""
        if stored := self.stored(name):
            return stored.append(rows)
        self.overrides[name] = self.table(name).unionByName(write_snapshot(rows, f"{name}_batches"))
        return self.overrides[name]
