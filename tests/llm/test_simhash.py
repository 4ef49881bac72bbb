import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strideline.llm.components import connected_components
from strideline.llm.simhash import anchors_of, fingerprint, near_duplicates


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def expected(rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    ids = sorted({i for i, _ in prints if i is not None})
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if a is not None and b is not None and (x ^ y).bit_count() <= 3 and label[a] < label[b]:
                    label[b], changed = label[a], True
    return sorted(((i, f"{x:016x}", label.get(i)) for i, x in prints), key=str)


def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = [(None, "a b c"), (1, None), (2, ""), (3, "one"), (4, "ONE"), (5, "É é"), (6, "long " * 70_000), (7, "long " * 70_001)]
    for group in range(12):
        words = [rng.choice(vocabulary) for _ in range(400)]
        for _ in range(12):
            words[rng.randrange(400)] = rng.choice(vocabulary)
            rows.append((100 + len(rows), " ".join(words)))
    return rows


@pytest.mark.parametrize("rows", [corpus(), [], [(1, None)], [(1, "a"), (1, "b c d"), (2, "a"), (3, "b c d")]])
def test_matches_comparing_all(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash")).repartition(3)
    assert sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str) == expected(rows)


def test_anchors_cover_one_differing_bit():
    values = np.random.default_rng(1).integers(0, 2**32, 2000, dtype=np.uint32)
    home, _ = anchors_of(values)
    for bit in range(32):
        _, near = anchors_of(values ^ np.uint32(1 << bit))
        assert (near == home[:, None]).any(axis=1).all()


def test_fingerprint_of_many_shingles():
    text = " ".join(str(i * i) for i in range(70_000))
    assert fingerprint(text) == plain_fingerprint(text)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200), (300, 299)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {299: 299, 300: 299}
