"""Exact top-k search by inner product, with bounds from segment statistics.

A vector is cut into segments; of each the mean and the deviation (length of
what the mean leaves over) are kept.  For two vectors, the products of means and
of deviations give the largest inner product, and so the smallest distance, that
they can have.  Coarse to fine, those numbers of segments are used whose bounds rule
out enough, and exact products are computed for what remains.  Vectors travel in
packed blocks, and every block of queries meets every block of vectors once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import read_corpus_table, shard_count

SCALE = 256
TOP_K = 5
QUERY_EVERY = 50
SEGMENTS = (2, 8, 16)  # coarse to fine; the last is also the finest bound
BLOCK_ROWS = 4096
TRIED_QUERIES = 32  # queries of a block on which the bounds are tried
LEAST_EXCLUDED = 0.3  # share of pairs that a bound must rule out to be used
DENSE = 0.05  # share of pairs from which on all products are computed at once
BLOCK_SCHEMA = "dim int, ids binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Blocks of whole-number vectors of one length, without those that hold
    null, infinite or undefined components."""
    for batch in batches:
        ids, lists = batch.column(0).to_numpy(), batch.column(1)
        sizes = np.diff(lists.offsets.to_numpy())
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(sizes) - sizes
        out = []
        for dim in np.unique(sizes[sizes > 0]).tolist():
            rows = np.flatnonzero(sizes == dim)
            values = np.floor(flat[starts[rows][:, None] + np.arange(dim)] * scale)
            good = np.isfinite(values).all(axis=1)
            own, first = np.unique(ids[rows][good], return_index=True)
            values = values[good][first].astype("<i4")
            out += [(dim, own[a:a + BLOCK_ROWS].tobytes(), values[a:a + BLOCK_ROWS].tobytes()) for a in range(0, len(own), BLOCK_ROWS)]
        yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int32()), pa.array([o[1] for o in out], pa.binary()),
                                          pa.array([o[2] for o in out], pa.binary())], ["dim", "ids", "vectors"])


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations; their inner product bounds that of the vectors."""
    out = []
    for part in np.array_split(vectors, min(segments, vectors.shape[1]), axis=1):
        mean = part.mean(axis=1, keepdims=True)
        out += [mean * np.sqrt(part.shape[1]), np.linalg.norm(part - mean, axis=1, keepdims=True)]
    return np.hstack(out)


def useful_levels(queries: np.ndarray, vectors: np.ndarray, reach: np.ndarray, slack: np.ndarray) -> list[int]:
    """Numbers of segments, coarse to fine, whose bounds rule out enough of what
    the coarser ones leave, as measured on some of the queries.

    Vectors without any structure are ruled out by no bound, and then bounds only cost."""
    some = slice(0, TRIED_QUERIES)
    stays, levels = np.ones((len(queries[some]), len(vectors)), bool), []
    for segments in SEGMENTS:
        left = stays & (segment_statistics(queries[some], segments) @ segment_statistics(vectors, segments).T + slack[some] >= reach[some, None])
        if left.sum() <= (1 - LEAST_EXCLUDED) * stays.sum():
            stays = left
            levels.append(segments)
    return levels


def search_block(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a block for each query: positions of queries, ids, scores."""
    others = query_ids[:, None] != ids
    slack = 1e-9 * np.linalg.norm(queries, axis=1)[:, None] * np.linalg.norm(vectors, axis=1).max(initial=1) + 1e-6
    # Exact scores of the k most promising by the coarsest bound give a score that the others must reach.
    bound = np.where(others, segment_statistics(queries, SEGMENTS[0]) @ segment_statistics(vectors, SEGMENTS[0]).T, -np.inf)
    n = min(k, len(ids))
    best = np.argpartition(-bound, n - 1, axis=1)[:, :n]
    reach = np.where(np.take_along_axis(others, best, 1), np.einsum("qd,qkd->qk", queries, vectors[best]), -np.inf).min(axis=1)
    stays = others
    for segments in useful_levels(queries, vectors, reach, slack):
        stays = stays & (segment_statistics(queries, segments) @ segment_statistics(vectors, segments).T + slack >= reach[:, None])
    if stays.mean() > DENSE:  # one product of matrices beats one for each pair
        scores = queries @ vectors.T
        row, column = np.nonzero(stays & (scores >= reach[:, None]))
        exact = scores[row, column]
    else:
        row, column = np.nonzero(stays)
        exact = np.empty(len(row))
        for a in range(0, len(row), 200_000):
            exact[a:a + 200_000] = np.einsum("nd,nd->n", queries[row[a:a + 200_000]], vectors[column[a:a + 200_000]])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    starts = np.searchsorted(row, np.arange(len(query_ids)))
    top = np.arange(len(row)) - starts[row] < k
    return row[top], ids[column[top]], exact[top].astype(np.int64)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim, query_ids, queries, ids, vectors in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
            row, found, scores = search_block(query_ids, np.frombuffer(queries, "<i4").reshape(-1, dim).astype(np.float64),
                                              ids, np.frombuffer(vectors, "<i4").reshape(-1, dim).astype(np.float64), k)
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])


def top_k(queries: DataFrame, vectors: DataFrame, k: int = TOP_K, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k``
    vectors with the highest inner product, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``.  Components are scaled and
    rounded down to whole numbers first.  A query doesn't meet vectors with its
    own id or of another length.  Rows without an id or vector, or with null or
    non-finite components, take no part; rows that share an id are taken for
    copies of one row."""
    spark = vectors.sparkSession
    ship_package(spark)

    def blocks(table: DataFrame) -> DataFrame:
        return table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
            "vec_id is not null and embedding is not null").mapInArrow(partial(_pack, scale=scale), BLOCK_SCHEMA)

    groups = shard_count(spark, 1)
    dealt = blocks(vectors).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(groups)))
    asked = blocks(queries).select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                                   F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))
    found = dealt.join(asked, ["dim", "part"]).select("dim", "query_ids", "queries", "ids", "vectors").mapInArrow(
        partial(_search, k=k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
