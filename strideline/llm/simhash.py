"""Near-duplicate documents by SimHash, linked with a covering code.

A document's fingerprint has one bit for each of 64 positions, set if more than
half of the hashes of its word shingles have it set.  Two fingerprints within
three bits of each other differ in at most one bit in one of their 32-bit
halves.  In each half the anchors are the words of a Hamming code over 31 bits,
with the last bit taken as it is: every half lies within one bit of its home
anchor.  A fingerprint within one bit of another therefore lies within two bits
of that one's home, so each fingerprint is sent to all anchors that near (17 at
most) and compared there with those at home.  Equal fingerprints are one before
they are sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.sinks import materialize
from .components import connected_components, join_labels
from .tables import read_corpus_table, shard_count, text_of

SHINGLE_WORDS = 3
MAX_BITS = 3  # the two halves cover three differing bits and no more
SEED = 42
PAIRS_AT_ONCE = 2_000_000

#: For each syndrome of the Hamming code, the 15 pairs of bits that lead to a code word two bits away.
TWO_BITS = np.array([[1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, 32) if i < i ^ s] if s else [0] * 15
                     for s in range(32)], np.uint32)
MEMBER = np.dtype([("anchor", "<u8"), ("fingerprint", "<u8"), ("doc", "<i8"), ("home", "?")])


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()  # A-Z only, ASCII white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64), pa.int64())], ["doc_id", "fingerprint"])


def anchors_of(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Home anchor of each 32-bit value, and all (up to 17) anchors within two
    bits as rows; places without an anchor repeat the home."""
    syndrome = np.zeros(len(half), np.uint32)
    for bit in range(31):
        syndrome ^= np.where(half >> np.uint32(bit) & np.uint32(1), np.uint32(bit + 1), np.uint32(0))
    home = half ^ np.where(syndrome > 0, np.uint32(1) << (np.maximum(syndrome, 1) - np.uint32(1)), np.uint32(0)).astype(np.uint32)
    far = half[:, None] ^ TWO_BITS[syndrome]
    return home, np.column_stack([home, home ^ np.uint32(1 << 31), far])


def _send(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Members of every anchor near each fingerprint, packed for each shard."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        docs = batch.column(1).to_numpy()
        rows = []
        for side in (0, 1):
            half = (prints >> np.uint64(32 * side) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            home, near = anchors_of(half)
            first = np.ones(near.shape, bool)
            first[:, 2:] = near[:, 2:] != home[:, None]
            row, _ = np.nonzero(first)
            part = np.empty(len(row), MEMBER)
            part["anchor"] = near[first].astype(np.uint64) | np.uint64(side << 32)
            part["fingerprint"], part["doc"] = prints[row], docs[row]
            part["home"] = near[first] == home[row]
            rows.append(part)
        members = np.concatenate(rows)
        shard = (members["anchor"] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        numbers, starts = np.unique(shard[order], return_index=True)
        packed = [p.tobytes() for p in np.split(members[order], starts[1:])] if len(numbers) else []
        yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array(packed, pa.binary())], ["shard", "members"])


def _compare(table: pa.Table, max_bits: int) -> pa.Table:
    """Links within one shard's anchors, as a star for each connected class."""
    members = np.concatenate([np.frombuffer(m.as_py(), MEMBER) for m in table.column("members")])
    members = members[np.lexsort((~members["home"], members["anchor"]))]  # those at home first
    starts = np.flatnonzero(np.concatenate(([True], members["anchor"][1:] != members["anchor"][:-1])))
    sizes = np.diff(np.append(starts, len(members)))
    homes = np.add.reduceat(members["home"], starts, dtype=np.int64)
    busy = (sizes > 1) & (homes > 0)
    docs, index = np.unique(members["doc"], return_inverse=True)
    labels = np.arange(len(docs))
    # Each fingerprint at home meets every later member of its anchor.
    left = np.concatenate([np.arange(s, s + h) for s, h in zip(starts[busy], homes[busy], strict=True)] or [np.empty(0, np.int64)])
    after = np.repeat((starts + sizes)[busy], homes[busy]) - left - 1
    at = 0
    total = np.cumsum(after)
    while at < len(left):
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        a = np.repeat(left[at:end], after[at:end])
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after[at:end]) - after[at:end], after[at:end])
        near = np.bitwise_count(members["fingerprint"][a] ^ members["fingerprint"][b]) <= max_bits
        labels = join_labels(labels, index[a[near]], index[b[near]])
        at = end
    moved = labels != np.arange(len(docs))
    return pa.table({"a": pa.array(docs[moved]), "b": pa.array(docs[labels[moved]])})


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``:
    the smallest id reachable over links of at most ``max_bits`` differing bits.

    Null texts count as empty; texts without words have fingerprint zero and are
    linked like any other.  Rows that share an id may differ in text and then
    link their texts' classes.  Rows without an id have no component and link
    nothing.  Other columns of ``documents`` are not read."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the anchors cover at most {MAX_BITS} differing bits")
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    prints = materialize(docs.mapInArrow(partial(_fingerprints, words=words), "doc_id long, fingerprint long"), "fingerprints")
    known = prints.where("doc_id is not null")
    first = known.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    sent = first.mapInArrow(partial(_send, shards=shard_count(spark)), "shard int, members binary")
    links = sent.groupBy("shard").applyInArrow(lambda table: _compare(table, max_bits), "a long, b long")
    repeated = (known.groupBy("doc_id").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low <> high")
                .select("doc_id").join(known, "doc_id").join(first, "fingerprint").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    classes = connected_components(links.unionByName(repeated))
    component = first.join(classes, first["first"] == classes["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(component, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document of the corpus."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))
