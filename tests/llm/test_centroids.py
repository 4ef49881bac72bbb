import hashlib
import math
import os
import random

from pyspark.sql import functions as F

from strideline.llm.centroids import LARGEST, cluster, cluster_table, clustered_vectors


def expected(rows, clusters=16, rounds=3, dimensions=64):
    """Brute force over (vec_id, embedding) rows."""
    kept = []
    for vec_id, vector in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(64 * x) for x in vector]
            if max(map(abs, whole)) < LARGEST:
                kept.append((vec_id, whole))
    drawn = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in drawn[:clusters]]

    def assigned():
        out = []
        for _, v in kept:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            out.append((apart.index(min(apart)), min(apart)))
        return out

    for _ in range(rounds):
        now = [k for k, _ in assigned()]
        for k in set(now):
            own = [v for (_, v), j in zip(kept, now, strict=True) if j == k]
            centroids[k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    last = assigned()
    sums = {k: sum(d for j, d in last if j == k) for k, _ in last}
    return sorted([(vec_id, k, d, sums[k], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                   for (vec_id, _), (k, d) in zip(kept, last, strict=True)], key=str)


def test_matches_brute_force_with_odd_rows(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2001, []), (2002, [None] * 64), (2003, [float("nan")] * 64), (2004, [0.0] * 63 + [float("-inf")]),
             (2005, [1.0] * 63), (2006, [1e300] * 64), (2007, [2.0**20] * 64), (None, rows[0][1]), rows[5], rows[5]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(4)
    assert sorted(map(tuple, cluster_table(table).collect()), key=str) == expected(rows)
    assert cluster_table(table.limit(0)).collect() == []


def test_fewer_vectors_than_clusters_and_no_movement(spark):
    rows = [(i, [float(i)] * 3) for i in range(4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assigned, centroids = cluster(table, clusters=9, dimensions=3)
    assert len(centroids) == 4 and {r.distance for r in assigned.collect()} == {0}
    assert len({r.cluster for r in assigned.collect()}) == 4


def test_whole_table(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()]
    assert sorted(map(tuple, clustered_vectors(spark, sf001).collect()), key=str) == expected(rows)
