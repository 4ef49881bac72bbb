import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strideline.llm.substring_dedup import remove_repeats
from strideline.llm.suffix_array import suffix_order


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60) | st.lists(st.integers(1, 2**30), max_size=20))
def test_suffix_order(text):
    assert suffix_order(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def expected(rows):
    first = {}
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, d in data:
        for a in range(len(d) - 49) if i is not None else ():
            first[d[a:a + 50]] = min(i, first.get(d[a:a + 50], i))
    out = []
    for i, d in data:
        gone = bytearray(len(d))
        for a in range(len(d) - 49) if i is not None else ():
            if first[d[a:a + 50]] < i:
                gone[a:a + 50] = b"\1" * 50
        spans = [[m, n] for m, n in zip([k for k in range(len(d)) if gone[k] and not (k and gone[k - 1])],
                                        [k + 1 for k in range(len(d)) if gone[k] and not (k + 1 < len(d) and gone[k + 1])], strict=True)]
        out.append((i, len(d), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(9)
    word = ["the", "of", "é", "tion", "and", "x" * 9, "日本"]
    passages = [" ".join(rng.choice(word) for _ in range(40)) for _ in range(15)]
    rows = [(i, " ".join(rng.choice(passages)[rng.randrange(60):][:rng.randrange(30, 200)] if rng.random() < 0.6
                         else " ".join(rng.choice(word) for _ in range(rng.randrange(20))) for _ in range(rng.randrange(8)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a" * 49), (203, "a" * 50), (204, "a" * 51), (205, "a" * 3000), (1, rows[1][1]), (None, "a" * 80), (206, "ab" * 400)]
    return rows


def shared_ids():
    """Rows that share an id, with equal and with different texts."""
    rows = corpus()
    return rows + [(i % 20, text) for i, text in rows[60:] if i is not None] + rows[:5] * 5


@pytest.mark.parametrize("rows", [corpus(), shared_ids(), [], [(1, None)]])
def test_matches_brute_force(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("data", F.lit("clash")).repartition(4)
    assert sorted((tuple(r) for r in remove_repeats(docs).collect()), key=str) == expected(rows)


def test_texts_longer_than_a_chunk(spark):
    rng = random.Random(1)
    long = "".join(rng.choice("abcdefghijklmnop") for _ in range(4_500_000))
    docs = spark.createDataFrame([(1, long), (2, "new " + long[1_900_000:4_200_000] + " end")], "doc_id long, text string")
    got = {r.doc_id: (r.spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got[1][0] == [] and got[2] == ([[4, 2_300_004]], b"new  end")
