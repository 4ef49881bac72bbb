import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from strideline.llm.vector_search import nearest_vectors, search_block, top_k, useful_levels


def expected(rows, queries, k=5):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in sorted(set(queries) & set(whole)):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return out


def test_matches_brute_force_with_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(24)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(2000, None), (2001, []), (2002, [None] * 24), (2003, [float("nan")] * 24), (2004, [float("inf")] * 24), (2005, [1.0, 2.0]),
             (2006, [3.0, -1.0]), (None, rows[0][1]), rows[5], rows[5], (2050, [0.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash")).repartition(4)
    queries = [0, 7, 50, 1001, 2000, 2005, 2050]
    got = top_k(table.where(F.col("vec_id").isin(queries)), table).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, queries)
    assert top_k(table.limit(0), table).collect() == top_k(table, table.limit(0)).collect() == []


def test_whole_table(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()]
    got = sorted(tuple(r) for r in nearest_vectors(spark, sf001).collect())
    assert got == expected(rows, [i for i, _ in rows if i % 50 == 0])


def test_bounds_are_used_where_they_exclude(spark):
    rng = np.random.default_rng(4)
    steps = np.repeat(rng.normal(0, 300, (40, 16)), 4, axis=1)  # vectors that are level within segments
    clustered = np.rint(steps[rng.integers(0, 40, 3000)] + rng.normal(0, 8, (3000, 64)))
    scattered = np.rint(rng.normal(0, 100, (3000, 64)))
    for vectors, useful in ((clustered, True), (scattered, False)):
        ids, queries = np.arange(3000), vectors[:300]
        scores = queries @ vectors.T
        scores[np.arange(300), np.arange(300)] = -np.inf
        reach = np.sort(scores, axis=1)[:, -5]
        assert bool(useful_levels(queries, vectors, reach, np.ones((300, 1)))) == useful
        row, found, exact = search_block(ids[:300], queries, ids, vectors, 5)
        want = [sorted(range(3000), key=lambda i, s=s: (-s[i], i))[:5] for s in scores]
        assert found.reshape(300, 5).tolist() == want and exact.tolist() == scores[row, found].tolist()
