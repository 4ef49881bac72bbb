"""Exact deduplication as a stateful stream.

Documents pass through a streaming aggregation whose keyed state lives in
RocksDB on disk and never expires.  For each content digest the state holds
the row to keep (its length, its id and the file it came from) and how many
rows had that digest.  Rows whose digest was seen before are hits; for them
the full text is compared, and a digest that stands for different texts is
split by text.  All work uses built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_path
from ..sources.sinks import materialize, new_version
from .tables import ASCII_SPACE, read_corpus_table, session_settings, text_of

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Without preallocation each state partition takes only the disk its keys need.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text: Column) -> Column:
    """The text without any ASCII white space; texts are equal when these are."""
    return F.regexp_replace(text, ASCII_SPACE + "+", "")


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


#: Files of one micro-batch, at most.  Later batches meet the state that earlier
#: ones kept, and a batch that fails is all that is read again.
FILES_PER_BATCH = 1000


def stream_of(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet folder or single file as a stream of files.  The path is given
    as a pattern because the file source takes a plain path for a folder."""
    schema = spark.read.parquet(path).schema
    path = path.rstrip("/")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]")


def _keeper(n_chars: Column, doc_id: Column, locator: Column) -> Column:
    """Orders the rows of a class: the longest text first, then the smallest id,
    a missing id last."""
    return F.struct(n_chars.alias("n_chars"), (-doc_id).alias("minus_id"), locator.alias("locator"))


def digest_state(stream: DataFrame, checkpoint: str, digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """Run ``stream`` (``doc_id``, ``text``) to its end and return the state:
    one row per digest with ``keeper`` (length, negated id, file) and
    ``group_size``.

    ``checkpoint`` holds the state; a later call with the same folder goes on
    with the files that arrived since."""
    spark = stream.sparkSession
    text = text_of()
    updates = f"{checkpoint}/updates"
    state = (stream.select(digest(normalised(text)).alias("digest"),
                           _keeper(F.length(text).cast("long"), F.col("doc_id"), F.col("_metadata.file_path")).alias("keeper"))
             .groupBy("digest").agg(F.max("keeper").alias("keeper"), F.count("*").alias("group_size")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    with session_settings(spark, STREAM_SETTINGS):
        query = (state.writeStream.outputMode("update").foreachBatch(write_batch)
                 .option("checkpointLocation", f"{checkpoint}/state").trigger(availableNow=True).start())
        query.awaitTermination()
    # A digest is written again by each batch that touched it; the last is current.
    return (spark.read.schema("digest binary, keeper struct<n_chars: long, minus_id: long, locator: string>, "
                              "group_size long, batch_id long").parquet(f"{updates}/batch=*")
            .groupBy("digest").agg(F.max(F.struct("batch_id", "keeper", "group_size")).alias("last"))
            .select("digest", "last.keeper", "last.group_size"))


def duplicate_classes(documents: DataFrame, state: DataFrame,
                      digest: Callable[[Column], Column] = sha256_digest) -> DataFrame:
    """One row per document with its class of equal texts.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty.  Returns ``doc_id``, ``keep_id`` (the class's longest
    original text, ties to the smaller id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.  Rows that share an id
    share its decision; a missing id is kept only if its whole class has none.
    Other columns of ``documents`` are not read."""
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    normal = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), normalised(F.col("text")).alias("normal"))
    hits = state.where("group_size > 1").select("digest")
    # Full bytes of every hit: the class's smallest and largest text are the
    # same exactly if all are.  Both are found before the shuffle in each task,
    # so a class of any size moves one row for each task.
    suspects = normal.withColumn("digest", digest(F.col("normal"))).join(hits, "digest", "left_semi")
    collided = materialize(suspects.groupBy("digest").agg(F.min("normal").alias("low"), F.max("normal").alias("high"))
                           .where("low <> high").select("digest"), "digest-collisions")

    members = normal.select("doc_id", digest(F.col("normal")).alias("digest"), F.sha2("normal", 256).alias("text_sha256"))
    plain = members.join(state.join(collided, "digest", "left_anti"), "digest").drop("digest")
    split = normal.withColumn("digest", digest(F.col("normal"))).join(collided, "digest", "left_semi")
    by_text = split.groupBy("normal").agg(
        F.max(_keeper(F.col("n_chars"), F.col("doc_id"), F.lit(None).cast("string"))).alias("keeper"),
        F.count("*").alias("group_size"))
    apart = (split.select("doc_id", "normal", F.sha2("normal", 256).alias("text_sha256")).join(by_text, "normal")
             .drop("normal"))
    keep_id = -F.col("keeper.minus_id")
    return plain.unionByName(apart).select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the corpus repeat another one, and which row stays."""
    path = f"{data_dir.rstrip('/')}/documents.parquet"
    checkpoint = output_path(spark, "streams", "exact-dedup", new_version())
    state = digest_state(stream_of(spark, path), checkpoint)
    return duplicate_classes(read_corpus_table(spark, data_dir, "documents"), state)
