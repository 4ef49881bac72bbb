"""Removing lines that many documents share, such as menus and notices.

Every line that is long enough is known by a 128-bit hash of its normalised
form.  Distinct hashes are dealt into shards.  Each shard gets a minimal
perfect hash whose slots index compact arrays: a fingerprint that tells
whether a hash is in the shard at all, the number of documents with that line
and the largest id among them.  Documents send packed line hashes to the
shards, probe the arrays there and get back the numbers of the lines to drop;
the lines themselves are never shuffled or joined.

Lines are counted in each Arrow batch before they leave a task, and a shard
that many probes ask for, because of one very common line, is probed in as
many splits as its count of occurrences needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import ship_package
from ..sources.sinks import materialize
from .perfect_hash import PerfectHash, build
from .tables import VERSION_SHIFT, read_corpus_table, shard_count, text_of, with_versions

MIN_CHARS = 40
MIN_DOCUMENTS = 5
PROBES_PER_SPLIT = 1_000_000
SPACE = " \t\n\v\f\r"
#: A-Z to a-z; other capitals stay.
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

ENTRY = np.dtype([("hash", "<u8"), ("check", "<u8"), ("documents", "<i8"), ("last", "<i8")])
PROBE = np.dtype([("hash", "<u8"), ("check", "<u8"), ("doc", "<i8"), ("line", "<i8")])


def line_hashes(text: str, min_chars: int) -> tuple[list[bytes], list[int]]:
    """16-byte hashes of the long lines of a text, and their line numbers."""
    hashes, numbers = [], []
    for number, line in enumerate(text.split("\n")):
        key = line.strip(SPACE)
        if len(key) >= min_chars:
            hashes.append(xxhash.xxh3_128_digest(key.translate(LOWER).encode("utf-8", "surrogatepass")))
            numbers.append(number)
    return hashes, numbers


def _probes(batch: pa.RecordBatch, min_chars: int, once: bool = False) -> np.ndarray:
    """Every long line of a batch of (doc_id, text, version); ``once``: only the
    first of equal lines of a text.  Line numbers carry the row's version, so that
    they come back to that row only."""
    hashes, numbers, ids = [], [], []
    for doc_id, text, version in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
        found, at = line_hashes(text.as_py(), min_chars)
        if once:
            found = list(dict.fromkeys(found))
            at = at[:len(found)]
        hashes += found
        numbers += [n + (version << VERSION_SHIFT) for n in at] if version else at
        ids += [doc_id] * len(at)
    return _rows(hashes, ids, numbers)


def _rows(hashes: list[bytes], ids: list[int], numbers: list[int] | int = 0) -> np.ndarray:
    out = np.empty(len(ids), PROBE)
    both = np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)
    out["hash"], out["check"], out["doc"], out["line"] = both[:, 0], both[:, 1], ids, numbers
    return out


def _merged(entries: np.ndarray) -> np.ndarray:
    """One entry for each hash, with counts added and the largest last id."""
    entries = entries[np.lexsort((entries["check"], entries["hash"]))]
    if not len(entries):
        return entries
    starts = np.flatnonzero(np.concatenate(([True], (entries["hash"][1:] != entries["hash"][:-1])
                                            | (entries["check"][1:] != entries["check"][:-1]))))
    out = entries[starts].copy()
    out["documents"] = np.add.reduceat(entries["documents"], starts)
    out["last"] = np.maximum.reduceat(entries["last"], starts)
    return out


def _by_shard(rows: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    shard = (rows["check"] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    rows, shard = rows[order], shard[order]
    cuts = np.flatnonzero(np.diff(shard)) + 1
    for part, number in zip(np.split(rows, cuts), shard[np.concatenate(([0], cuts))] if len(shard) else [], strict=False):
        yield int(number), part


def _counted(probes: np.ndarray, shards: int) -> pa.RecordBatch:
    """Lines of distinct documents, counted and packed for each shard."""
    entries = np.empty(len(probes), ENTRY)
    entries["hash"], entries["check"], entries["documents"], entries["last"] = probes["hash"], probes["check"], 1, probes["doc"]
    packed = [(s, part.tobytes()) for s, part in _by_shard(_merged(entries), shards)]
    return pa.RecordBatch.from_arrays([pa.array([s for s, _ in packed], pa.int32()), pa.array([b for _, b in packed], pa.binary())], ["shard", "entries"])


def count_lines(batches: Iterator[pa.RecordBatch], min_chars: int, shards: int) -> Iterator[pa.RecordBatch]:
    """Document counts of the lines of each batch.  A line counts once for each
    row, however often it stands there."""
    for batch in batches:
        yield _counted(_probes(batch, min_chars, once=True), shards)


def list_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """One row for each long line: the document and the line's hash."""
    for batch in batches:
        found = [(doc_id, line) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                 for line in set(line_hashes(text.as_py(), min_chars)[0])]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())], ["doc_id", "line"])


def count_listed(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _counted(_rows(batch.column(1).to_pylist(), batch.column(0).to_pylist()), shards)


def build_shard(table: pa.Table) -> pa.Table:
    """The perfect hash and arrays of one shard."""
    entries = _merged(np.concatenate([np.frombuffer(b.as_py(), ENTRY) for b in table.column("entries")]))
    keys, first = np.unique(entries["hash"], return_index=True)
    entries = entries[first]
    levels = build(keys)
    slots = PerfectHash(levels).slots(keys)
    arrays = {name: np.empty(len(keys), kind) for name, kind in (("check", "<u8"), ("documents", "<i8"), ("last", "<i8"))}
    for name, values in arrays.items():
        values[slots] = entries[name]
    return pa.table({
        "shard": pa.array([table.column("shard")[0].as_py()], pa.int32()),
        "levels": pa.array([[level.tobytes() for level in levels]], pa.list_(pa.binary())),
        "fingerprints": pa.array([arrays["check"].tobytes()], pa.binary()),
        "documents": pa.array([arrays["documents"].tobytes()], pa.binary()),
        "last": pa.array([arrays["last"].tobytes()], pa.binary()),
        "occurrences": pa.array([int(entries["documents"].sum())], pa.int64()),
    })


INDEX_SCHEMA = ("shard int, levels array<binary>, fingerprints binary, documents binary, last binary, occurrences long")


def line_index(documents: DataFrame, min_chars: int = MIN_CHARS, shards: int | None = None) -> DataFrame:
    """The sharded index of all long lines of ``documents`` (``doc_id``, ``text``,
    ``version``, ``repeated``), written to the shared output folder.

    Lines of rows that share an id are listed first, so that a document counts
    once for a line, in however many rows it stands."""
    spark = documents.sparkSession
    ship_package(spark)
    shards = shards or shard_count(spark)
    rows = documents.select("doc_id", "text", "version", "repeated")
    counted = rows.where("not repeated").drop("repeated").mapInArrow(partial(count_lines, min_chars=min_chars, shards=shards), "shard int, entries binary")
    listed = rows.where("repeated").select("doc_id", "text").mapInArrow(partial(list_lines, min_chars=min_chars), "doc_id long, line binary").distinct()
    counted = counted.unionByName(listed.mapInArrow(partial(count_listed, shards=shards), "shard int, entries binary"))
    return materialize(counted.groupBy("shard").applyInArrow(build_shard, INDEX_SCHEMA), "line-index")


def send_probes(batches: Iterator[pa.RecordBatch], min_chars: int, shards: int, splits: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """The line hashes of each batch, packed for each shard and split."""
    for batch in batches:
        packed = []
        for shard, part in _by_shard(_probes(batch, min_chars), shards):
            n = splits.get(shard, 1)
            packed += [(shard, s, chunk.tobytes()) for s in range(n) if len(chunk := part[part["doc"] % n == s])]
        yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in packed], pa.int32()), pa.array([p[1] for p in packed], pa.int32()),
                                          pa.array([p[2] for p in packed], pa.binary())], ["shard", "split", "probes"])


def probe_shard(probes: pa.Table, index: pa.Table, min_documents: int) -> pa.Table:
    """Numbers of the lines to drop, for each document that asked this shard."""
    ids, lines = pa.array([], pa.int64()), pa.array([], pa.list_(pa.int64()))
    if len(probes) and len(index):
        row = index.to_pylist()[0]
        asked = np.concatenate([np.frombuffer(b.as_py(), PROBE) for b in probes.column("probes")])
        slots = PerfectHash([np.frombuffer(level, np.uint8) for level in row["levels"]]).slots(asked["hash"])
        known = np.frombuffer(row["fingerprints"], "<u8")[slots] == asked["check"]
        common = np.frombuffer(row["documents"], "<i8")[slots] >= min_documents
        drop = asked[known & common & (np.frombuffer(row["last"], "<i8")[slots] != asked["doc"])]
        if len(drop):
            drop = drop[np.argsort(drop["doc"], kind="stable")]
            starts = np.flatnonzero(np.concatenate(([True], drop["doc"][1:] != drop["doc"][:-1])))
            ids = pa.array(drop["doc"][starts], pa.int64())
            lines = pa.ListArray.from_arrays(pa.array(np.append(starts, len(drop)), pa.int32()), pa.array(drop["line"], pa.int64()))
    return pa.table({"doc_id": ids, "lines": lines})


def cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their dropped lines; columns after the fourth stay as they are."""
    for batch in batches:
        ids, texts, drops, versions, *others = batch.columns
        counts, dropped, kept = [], [], []
        for text, drop, version in zip(texts, drops, versions, strict=True):
            lines, first = text.as_py().split("\n"), version.as_py() << VERSION_SHIFT
            gone = {line - first for part in drop.as_py() or () for line in part if first <= line < first + (1 << VERSION_SHIFT)}
            counts.append(len(lines))
            dropped.append(len(gone))
            kept.append("\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone else text.as_py())
        yield pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string()), *others],
                                         ["doc_id", "n_lines", "n_dropped", "text", *batch.schema.names[4:]])


def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                      probes_per_split: int = PROBES_PER_SPLIT, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped``, the ``text`` that stays and the
    columns named in ``carry``.

    A line's key is the line without ASCII white space at its ends and with A-Z
    in lower case.  Keys of at least ``min_chars`` code points found in at least
    ``min_documents`` documents lose all their lines but those in the document
    with the largest id.  A null or empty text is one empty line.  Rows that
    share an id count as one document, and each loses only lines that it holds
    itself.  Rows without an id keep all lines and count for none.  Other columns of ``documents`` are not read."""
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"), *carry)
    docs = with_versions(docs, "text")
    known = docs.select("doc_id", "text", "version", "repeated").where("doc_id is not null")
    shards = shard_count(spark)
    index = line_index(known, min_chars, shards)
    # One small number for each shard, never more than there are shards.
    splits = {r.shard: r.n for r in index.select("shard", F.ceil(F.col("occurrences") / probes_per_split).cast("int").alias("n"))
              .where("n > 1").collect()}
    probes = known.drop("repeated").mapInArrow(partial(send_probes, min_chars=min_chars, shards=shards, splits=splits),
                              "shard int, split int, probes binary")
    dealt = index.withColumn("split", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(1), F.ceil(F.col("occurrences") / probes_per_split)).cast("int") - 1)))
    drops = (probes.groupBy("shard", "split").cogroup(dealt.groupBy("shard", "split"))
             .applyInArrow(partial(probe_shard, min_documents=min_documents), "doc_id long, lines array<long>"))
    marked = docs.join(drops.groupBy("doc_id").agg(F.collect_list("lines").alias("drops")), "doc_id", "left")
    schema = StructType().add("doc_id", "long").add("n_lines", "long").add("n_dropped", "long").add("text", "string")
    return marked.select("doc_id", "text", "drops", "version", *carry).mapInArrow(cut_lines, StructType(schema.fields + docs.select(*carry).schema.fields))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document of the corpus and a digest of what stays."""
    out = drop_shared_lines(read_corpus_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
