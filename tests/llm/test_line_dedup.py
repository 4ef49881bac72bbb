import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from strideline.llm.line_dedup import drop_shared_lines
from strideline.llm.perfect_hash import PerfectHash, build

MENU = "Home | About | Contact | All rights reserved"
LONG = "this sentence stands in exactly five documents"
ROWS = ([(i, f"Title {i}\n  {MENU.upper() if i % 2 else MENU}\t\nbody of document number {i}, long enough to count") for i in range(40)]
        + [(100 + i, f"{LONG}\n{LONG}\nshort\nshort\n") for i in range(5)] + [(200 + i, "É" * 40) for i in range(4)]
        + [(300 + i, "é" * 40) for i in range(3)] + [(400, None), (401, ""), (402, "\n\n"), (403, "a\r\n" + "wide　" * 10)]
        + [(500, "\n".join([MENU, "x" * 100_000] * 50))])


def expected(rows, min_docs=5):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


# Made-up rows that share an id: one row five times, and different texts of one document.
SHARED = ([(1, f"only here, but in this row five times over\n{MENU}")] * 5 + [(i, MENU) for i in (2, 3, 4)]
          + [(7, f"{LONG}\nthe first line of the first text stays where it is"), (7, f"a first line that nothing else in the corpus holds\n{LONG}")]
          + [(10 + i, f"x\n{LONG}") for i in range(4)])


@pytest.mark.parametrize("rows", [ROWS, SHARED, [], [(1, None)]])
@pytest.mark.parametrize("per_split", [1_000_000, 7])
def test_matches_counting_every_line(spark, rows, per_split):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("clash")).repartition(3)
    got = drop_shared_lines(docs, probes_per_split=per_split)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_rows_without_an_id_stay_whole(spark):
    docs = spark.createDataFrame([(None, MENU)] * 9 + [(i, MENU) for i in range(4)], "doc_id long, text string")
    assert [r.n_dropped for r in drop_shared_lines(docs).collect()] == [0] * 13


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.frombuffer(hashlib.shake_128(b"keys").digest(80_000), "<u8"))
    slots = PerfectHash(build(keys)).slots(keys)
    assert sorted(slots) == list(range(len(keys)))
    assert PerfectHash(build(keys[:0])).slots(keys).max() == -1
