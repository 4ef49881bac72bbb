"""Clustering around centroids with distances kept up to date.

Vectors are rounded to whole numbers, so every product is exact.  A table holds
each vector with its inner products with all centroids.  When centroids move, a
product changes only by the components that moved: they are multiplied with the
change and added.  The nearest centroid then follows from the products alone,
and a round in which nothing moved ends the work.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.sinks import materialize
from .tables import read_corpus_table

SCALE = 64
DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
#: Whole-number components stay below this, so that squared distances fit 64 bits.
LARGEST = 2**27
STATE = "vec_id long, vector array<int>, products array<long>"


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A list column, every list ``width`` long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(matrix.reshape(-1), kind))


def round_vectors(batches: Iterator[pa.RecordBatch], scale: int, dimensions: int) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors of the right length, without those that hold null,
    non-finite or too large components."""
    for batch in batches:
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
        whole = np.floor(values * scale)
        good = (np.abs(whole) < LARGEST).all(axis=1)  # false for what isn't finite
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), _lists(whole[good].astype(np.int64), pa.int32())], ["vec_id", "vector"])


def first_products(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Inner products of each vector with all centroids."""
    for batch in batches:
        products = _matrix(batch.column(1), centroids.shape[1]) @ centroids.T
        yield pa.RecordBatch.from_arrays([*batch.columns, _lists(products, pa.int64())], ["vec_id", "vector", "products"])


def update_products(batches: Iterator[pa.RecordBatch], change: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Products after centroids moved by ``change``."""
    moved = [(k, np.flatnonzero(row)) for k, row in enumerate(change) if row.any()]
    for batch in batches:
        vectors, products = _matrix(batch.column(1), change.shape[1]), _matrix(batch.column(2), len(change))
        for k, components in moved:
            products[:, k] += vectors[:, components] @ change[k, components]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(products, pa.int64())], ["vec_id", "vector", "products"])


def nearest(products: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smaller of equally near ones, and the
    squared distance without the vector's own square."""
    apart = (centroids**2).sum(axis=1) - 2 * products
    cluster = apart.argmin(axis=1)
    return cluster, apart[np.arange(len(apart)), cluster]


def sum_clusters(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Component sums and counts of the vectors nearest to each centroid, one set
    of rows for a whole task.  The count stands behind the last component."""
    clusters, dimensions = centroids.shape
    total = np.zeros((clusters, dimensions + 1), np.int64)
    for batch in batches:
        vectors = _matrix(batch.column(0), dimensions)
        cluster, _ = nearest(_matrix(batch.column(1), clusters), centroids)
        for k in np.unique(cluster).tolist():
            own = vectors[cluster == k]
            total[k] += np.append(own.sum(axis=0), len(own))
    k, component = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(k, pa.int32()), pa.array(component, pa.int32()), pa.array(total[k, component])], ["cluster", "component", "total"])


def assign(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _matrix(batch.column(1), centroids.shape[1])
        cluster, apart = nearest(_matrix(batch.column(2), len(centroids)), centroids)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(apart + (vectors**2).sum(axis=1))], ["vec_id", "cluster", "distance"])


def moved_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = state.select("vector", "products").mapInArrow(
        partial(sum_clusters, centroids=centroids), "cluster int, component int, total long")
    # As many rows as the centroids have components, whatever the number of vectors.
    rows = sums.groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    counts = {r.cluster: int(r.total) for r in rows if r.component == centroids.shape[1]}
    out = centroids.copy()
    out[list(counts)] = 0
    for r in rows:
        if r.component < centroids.shape[1]:
            out[r.cluster, r.component] = int(r.total) // counts[r.cluster]
    return out


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
            scale: int = SCALE, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the
    centroids it was assigned to.

    Components of ``embedding`` are scaled and rounded down.  Vectors that are
    null, of another length than ``dimensions``, or hold null, non-finite or
    components beyond 2**27 after scaling take no part.  Each row is a vector of
    its own, repeated ids included.  The first centroids are the ``clusters``
    vectors whose id has the smallest hash with the seed, all if there are fewer,
    those without an id last.  A table without vectors gives no rows and no
    centroids.  Other columns are not read."""
    spark = vectors.sparkSession
    ship_package(spark)
    whole = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
             .where(F.size("embedding") == dimensions)
             .mapInArrow(partial(round_vectors, scale=scale, dimensions=dimensions), "vec_id long, vector array<int>"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(len(first), dimensions)
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    state = materialize(whole.mapInArrow(partial(first_products, centroids=centroids), STATE), "centroid-products")
    for _ in range(rounds):
        moved = moved_centroids(state, centroids)
        change, centroids = moved - centroids, moved
        if not change.any():
            break
        state = materialize(state.mapInArrow(partial(update_products, change=change), STATE), "centroid-products")
    return state.mapInArrow(partial(assign, centroids=centroids), "vec_id long, cluster int, distance long"), centroids


def cluster_table(vectors: DataFrame) -> DataFrame:
    """Every vector's cluster and squared distance, the summed distances of its
    cluster and of all vectors, and a digest of its centroid."""
    spark = vectors.sparkSession
    assigned, centroids = cluster(vectors)
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(k, sums[k], sum(sums.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
             for k, row in enumerate(centroids.tolist()) if k in sums]
    # One row for each centroid.
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_table(read_corpus_table(spark, data_dir, "embeddings"))
