"""Batch-keyed folders shared by the streaming sinks."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import output_path


def state_dir_for(spark: SparkSession, job: str, source: str) -> str:
    """The folder of a job's checkpoint and batch outputs for this input.

    It is the same on every call, so a later call goes on where the last one
    stopped.  A single file that was replaced counts as a new input."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(source)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    name = f"{source.rstrip('/')}@{status.getModificationTime()}" if status.isFile() else source.rstrip("/")
    return output_path(spark, "streams", f"{job}-{hashlib.sha1(name.encode()).hexdigest()[:16]}")


def batch_folder(state_dir: str, batch_id: int) -> str:
    """Folder of one micro-batch's outputs (one sub-folder per attempt)."""
    return f"{state_dir}/batches/batch_id={batch_id:012d}"


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write one attempt of a micro-batch's output into its own sub-folder.

    A batch replayed after a failure writes a second attempt beside the
    first instead of writing over it; attempts of one batch hold the same
    rows, and readers take one complete attempt per batch."""
    path = f"{folder}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def write_batch(df: DataFrame, state_dir: str, batch_id: int) -> None:
    write_attempt(df, batch_folder(state_dir, batch_id))


def complete_attempt(spark: SparkSession, folder: str) -> str | None:
    """One complete attempt under a batch folder (the first by name), if any."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    done = sorted(st.getPath().toString() for st in fs.listStatus(hpath)
                  if st.getPath().getName().startswith("attempt=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))
    return done[0] if done else None


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders under ``root`` that hold a complete attempt."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    ids = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and complete_attempt(spark, st.getPath().toString()):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single file
    as a one-file glob (the file source lists folders, not files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = path.rstrip("/")
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_batches(spark: SparkSession, state_dir: str, schema: str) -> DataFrame:
    """Every batch output written so far, one complete attempt per batch,
    with its ``batch_id`` (empty when none).  One scan over the chosen
    attempt folders; ``batch_id`` comes from the folder names."""
    root = f"{state_dir}/batches"
    paths = [complete_attempt(spark, batch_folder(state_dir, b)) for b in batch_ids(spark, root)]
    full = schema + ", batch_id bigint"
    if not paths:
        return spark.createDataFrame([], full)
    read = spark.read.schema(full + ", attempt string").option("basePath", root).parquet(*paths)
    return read.drop("attempt")
