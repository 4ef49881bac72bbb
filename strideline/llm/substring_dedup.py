"""Removing long passages that an earlier document already has.

Every string of 50 bytes is dealt out by its smallest 16-byte hash, so equal
strings meet in one shard wherever they stand, and neighbouring strings mostly
travel together as one piece of text.  Equal pieces are one at once.  Pieces
that differ, but share a hash and some bytes beside the hashed ones, are sorted
by suffixes with a difference cover: sampled triples, then their names, then the
rest, merged; neighbours in that order with the same first 50 bytes are repeats.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.sinks import materialize
from .suffix_array import repeated_starts
from .tables import VERSION_SHIFT, read_corpus_table, session_settings, shard_count, text_of, with_versions

LENGTH = 50
GRAM = 16
CHUNK_BYTES = 2_000_000
PLACE_BITS = 22  # enough for a position in two chunks
#: Half of the hash is enough within a shard: texts decide, not hashes.
PIECE = np.dtype([("hash", "<u4"), ("doc", "<i8"), ("start", "<i8"), ("size", "<i4")])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes at each position."""
    with np.errstate(over="ignore"):
        h, span, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
        while span < GRAM:
            h = h[:-span] * np.uint64(factor) + h[span:]
            span, factor = span * 2, factor * factor & 0xFFFFFFFFFFFFFFFF
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value among ``width`` from each position on; the
    leftmost of equal ones, so equal strings choose the same place.  Values count
    as equal if all but their last ``PLACE_BITS`` bits are."""
    mask = np.uint64((1 << PLACE_BITS) - 1)
    least, span = values & ~mask | np.arange(len(values), dtype=np.uint64), 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    return (least & mask).astype(np.int64)


def _pieces(data: bytes, ends: np.ndarray, docs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of joined texts that end at ``ends``; also where each starts in
    ``data``, and the half of its hash that chooses the shard."""
    none = np.empty(0, PIECE), np.empty(0, np.int64), np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none
    hashes = gram_hashes(np.frombuffer(data, np.uint8))
    chosen = leftmost_smallest(hashes, LENGTH - GRAM + 1)
    sizes = np.diff(ends, prepend=0)
    at = np.flatnonzero(np.arange(len(chosen)) <= np.repeat(ends - LENGTH, sizes)[:len(chosen)])
    if not len(at):
        return none
    # Strings of different texts never choose the same place.
    place = chosen[at]
    begin = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    out = np.empty(len(begin), PIECE)
    start, found = at[begin], hashes[place[begin]]
    text = np.searchsorted(ends, start, "right")
    out["hash"], out["doc"] = found & np.uint64(0xFFFFFFFF), docs[text]
    out["start"] = start - (ends - sizes)[text] + firsts[text]
    out["size"] = np.diff(np.append(begin, len(at))) + LENGTH - 1
    return out, start, (found >> np.uint64(32)).astype(np.int64)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """Texts of a batch a few megabytes at a time; long ones in overlapping parts.
    Positions carry the row's version, so that they come back to that row only."""
    texts, docs, firsts, size = [], [], [], 0
    for doc, text, version in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
        data = text.as_buffer()
        for first in range(0, max(1, len(data) - LENGTH + 1), CHUNK_BYTES):
            part = data[first:first + CHUNK_BYTES + LENGTH - 1].to_pybytes() if len(data) else b""
            texts.append(part)
            docs.append(doc)
            firsts.append(first + (version << VERSION_SHIFT))
            size += len(part)
            if size >= CHUNK_BYTES:
                yield texts, docs, firsts
                texts, docs, firsts, size = [], [], [], 0
    yield texts, docs, firsts


def deal_pieces(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Pieces of all texts, packed and compressed for each shard."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        for texts, docs, firsts in _chunks(batch):
            data = b"".join(texts)
            pieces, at, half = _pieces(data, np.cumsum([len(t) for t in texts], dtype=np.int64), np.array(docs, np.int64), np.array(firsts, np.int64))
            shard = half % shards
            order = np.argsort(shard, kind="stable")
            pieces, at = pieces[order], at[order]
            numbers, cuts = np.unique(shard[order], return_index=True)
            rows = []
            for number, a, b in zip(numbers.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=False):
                part = pieces[a:b]
                body = b"".join([data[s:s + n] for s, n in zip(at[a:b].tolist(), part["size"].tolist(), strict=True)])
                # Each column by itself, so that the compressor finds runs.
                rows.append((number, b - a, squeeze(b"".join(part[name].tobytes() for name in PIECE.names)), squeeze(body)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
                                              pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.binary())],
                                             ["shard", "pieces", "heads", "bodies"])


def find_repeats(table: pa.Table) -> pa.Table:
    """Spans (first byte, byte after the last) that smaller documents also have."""
    spread = zstandard.ZstdDecompressor().decompress
    heads = []
    for count, head in zip(table.column("pieces").to_pylist(), table.column("heads"), strict=True):
        part, raw, at = np.empty(count, PIECE), spread(head.as_py()), 0
        for name in PIECE.names:
            part[name] = np.frombuffer(raw, PIECE[name], count, at)
            at += count * PIECE[name].itemsize
        heads.append(part)
    # Most pieces are alone with their hash; nothing can equal them.
    _, group, sizes = np.unique(np.concatenate([h["hash"] for h in heads]), return_inverse=True, return_counts=True)
    smallest: dict[bytes, int] = {}
    shared, texts, at = [], [], 0
    for part, body in zip(heads, table.column("bodies"), strict=True):
        rows = np.flatnonzero(sizes[group[at:at + len(part)]] > 1)
        at += len(part)
        if not len(rows):
            continue
        raw, ends = spread(body.as_py()), np.cumsum(part["size"])[rows]
        part = part[rows]
        shared.append(part)
        for doc, end, size in zip(part["doc"].tolist(), ends.tolist(), part["size"].tolist(), strict=True):
            text = raw[end - size:end]
            if doc < smallest.setdefault(text, doc):
                smallest[text] = doc
            texts.append(text)
    pieces = np.concatenate(shared) if shared else np.empty(0, PIECE)
    by_hash = defaultdict(set)
    for text, value in zip(texts, pieces["hash"].tolist(), strict=True):
        by_hash[value].add(text)
    differing = may_overlap([sorted(texts_of) for texts_of in by_hash.values() if len(texts_of) > 1])
    marks = {}
    if differing:
        for text, found in zip(differing, repeated_starts(differing, np.array([smallest[t] for t in differing]), LENGTH), strict=True):
            if found.any():
                marks[text] = np.flatnonzero(np.diff(np.concatenate(([False], found, [False])).astype(np.int8))).reshape(-1, 2)

    spans = defaultdict(list)
    for text, doc, start, size in zip(texts, pieces["doc"].tolist(), pieces["start"].tolist(), pieces["size"].tolist(), strict=True):
        if doc > smallest[text]:
            spans[doc] += (start, start + size)
        elif text in marks:
            spans[doc] += (marks[text] + [start, start + LENGTH - 1]).ravel().tolist()
    return pa.table({"doc_id": pa.array(list(spans), pa.int64()), "spans": pa.array(list(spans.values()), pa.list_(pa.int64()))})


def may_overlap(groups: list[list[bytes]]) -> list[bytes]:
    """Pieces that can share a string of 50 bytes with another of their group.

    Such a string holds the 16 bytes that the group's hash stands for and 34
    more, so at least 17 bytes agree on one side of them."""
    texts = [text for group in groups for text in group]
    if not texts:
        return []
    sizes = np.array([len(t) for t in texts])
    firsts = np.cumsum(sizes) - sizes
    hashes = gram_hashes(np.frombuffer(b"".join(texts), np.uint8)) >> np.uint64(PLACE_BITS)
    # All strings of a piece hold its chosen place, which lies in this range.
    low, high = np.maximum(sizes - LENGTH, 0), LENGTH - GRAM + 1
    places = np.empty(len(texts), np.int64)
    for width in np.unique(high - low).tolist():
        rows = np.flatnonzero(high - low == width)
        begin = firsts[rows] + low[rows]
        places[rows] = low[rows] + hashes[begin[:, None] + np.arange(width)].argmin(axis=1)
    side = (LENGTH - GRAM) // 2
    sides, at = [], 0
    seen = Counter()
    for number, group in enumerate(groups):
        for text, place in zip(group, places[at:at + len(group)].tolist(), strict=True):
            keys = [(number, text[place - side:place], 0)] if place >= side else []
            if len(text) >= place + GRAM + side:
                keys.append((number, text[place + GRAM:place + GRAM + side], 1))
            seen.update(keys)
            sides.append(keys)
        at += len(group)
    return [text for text, keys in zip(texts, sides, strict=True) if any(seen[key] > 1 for key in keys)]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Spans that touch or overlap become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate(([True], spans[1:, 0] > reach[:-1])))
    return np.column_stack((spans[new, 0], reach[np.append(new[1:] - 1, len(spans) - 1)]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, all_spans = [], []
        for text, found, version in zip(*batch.columns[1:], strict=True):
            data, first = text.as_py(), version.as_py() << VERSION_SHIFT
            flat = np.array([x for part in found.as_py() or () for x in part], np.int64).reshape(-1, 2) - first
            flat = flat[(flat[:, 0] >= 0) & (flat[:, 0] < 1 << VERSION_SHIFT)]
            spans = merge_spans(flat).tolist() if len(flat) else []
            edges = [0, *[x for span in spans for x in span], len(data)]
            kept.append(b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]))
            all_spans.append(spans)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)], pa.int64()),
                                          pa.array(all_spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` (first byte, byte after the last)
    and the bytes ``kept`` of each document.

    A byte goes if a string of 50 bytes covers it that also starts in a document
    with a smaller id; strings are compared as they stand in the input.  A null
    text counts as empty.  Rows that share an id belong to one document, but each
    loses only what it holds itself.
    Rows without an id stay whole and match nothing.  Other columns of
    ``documents`` are not read."""
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(text_of(), "UTF-8").alias("data"))
    docs = with_versions(docs, "data")
    docs = docs.select("doc_id", "data", "version")
    dealt = docs.where("doc_id is not null").mapInArrow(partial(deal_pieces, shards=shard_count(spark)),
                                                        "shard int, pieces int, heads binary, bodies binary")
    # The pieces are the bulk of what this moves.  Their shuffle files go as soon
    # as the spans are written, before the documents are joined with them.
    with session_settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        repeats = materialize(dealt.groupBy("shard").applyInArrow(find_repeats, "doc_id long, spans array<long>"), "repeated-spans")
    marked = docs.join(repeats.groupBy("doc_id").agg(F.collect_list("spans").alias("found")), "doc_id", "left")
    return marked.select("doc_id", "data", "found", "version").mapInArrow(_cut, "doc_id long, n_bytes long, spans array<array<long>>, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document of the corpus repeats earlier ones, and a digest of the rest."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return remove_repeats(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
