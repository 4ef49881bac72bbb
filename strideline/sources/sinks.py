"""Sinks: marts replaced on every run, immutable snapshots and CSV result tables.

All locations sit under :func:`strideline.session.output_root`, a shared
folder on a cluster.  Every run writes a new version folder (named by time,
so the newest sorts last) instead of writing over an earlier run's files;
the newest version is the current table.  Writers return a DataFrame read
back from what was written, which also cuts the lineage of long plans.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import output_path


def new_version() -> str:
    """Name of a new version folder; later versions sort after earlier ones."""
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version under ``folder``, if any."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(hpath)
                   if st.getPath().getName().startswith("v=")
                   and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    return f"{folder.rstrip('/')}/{names[-1]}" if names else None


def write_mart(df: DataFrame, name: str) -> DataFrame:
    """Publish a new version of mart ``name`` and return it.

    The version is written to ``marts/<name>/v=...`` and table
    ``strideline_<name>`` is pointed at it, so readers use the table name and
    always see the newest mart.  The catalog entry is external: re-pointing it
    removes no files."""
    spark = df.sparkSession
    path = output_path(spark, "marts", name, new_version())
    df.write.parquet(path)
    table = f"strideline_{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")
    return spark.table(table)


def input_state(spark: SparkSession, path: str) -> tuple[int, str]:
    """Bytes of the files under ``path``, and a text that changes when files
    are added, removed or replaced."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    held = fs.getContentSummary(hpath)
    changed = fs.getFileStatus(hpath).getModificationTime()
    return held.getLength(), f"{path} {held.getLength()} {held.getFileCount()} {changed}"


def bucketed_table(spark: SparkSession, name: str, built_from: str) -> DataFrame | None:
    """Table ``strideline_<name>`` if it was written from just this input."""
    table = f"strideline_{name}"
    if not spark.catalog.tableExists(table):
        return None
    properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return spark.table(table) if properties.get("strideline.built.from") == built_from else None


def write_bucketed(df: DataFrame, name: str, buckets: int, keys: list[str], sort: list[str],
                   built_from: str = "") -> DataFrame:
    """Publish ``df`` as table ``strideline_<name>``, bucketed by ``keys`` and
    stored in a new version folder, and return it through the catalog, so
    scans know the bucketing and joins or aggregations on ``keys`` need no
    shuffle.  ``built_from`` names the input for :func:`bucketed_table`.

    Rows are dealt out as the buckets are, which gives one file for each.  The
    catalog entry is external and takes the name once all is written; dropping
    the old one removes no files."""
    spark = df.sparkSession
    table, version = f"strideline_{name}", new_version()
    written = f"{table}_{version.rpartition('-')[2]}"
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*sort)
     .option("path", output_path(spark, "tables", name, version)).saveAsTable(written))
    value = built_from.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {written} SET TBLPROPERTIES ('strideline.built.from' = '{value}')")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {written} RENAME TO {table}")
    return spark.table(table)


def new_snapshot_path(spark: SparkSession, name: str) -> str:
    """A fresh snapshot folder; snapshots are never written over."""
    return output_path(spark, "snapshots", name, new_version())


def write_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new snapshot of table ``name``.  The files being read
    by ``df`` are never overwritten, so a merge may read the previous snapshot."""
    spark = df.sparkSession
    path = new_snapshot_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_csv(df: DataFrame, study: str, name: str) -> str:
    """Write a result table as CSV with a header, as a new version of
    ``results/<study>/<name>``; returns its folder."""
    path = output_path(df.sparkSession, "results", study, name, new_version())
    df.write.option("header", True).csv(path)
    return path


def write_quarantine(df: DataFrame, name: str) -> str:
    """Record rejected input (``file_name``, ``reason``) of one run for audit,
    in a new folder per run; returns the folder."""
    path = output_path(df.sparkSession, "quarantine", name, new_version())
    df.write.parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to a fresh folder of the shared output
    location and read it back.  Used where a costly result (such as the
    change-points, computed in Python workers) feeds several outputs: the
    work runs once and the lineage is cut, so a lost executor re-reads the
    table instead of recomputing it."""
    spark = df.sparkSession
    path = output_path(spark, "work", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.parquet(path)
