import random
from collections import Counter, defaultdict
from importlib import resources

import pytest
from pyspark.sql import functions as F

from strideline.llm import source_divergence
from strideline.llm.source_divergence import divergence, source_audit

from ..oracle import assert_same_rows

SQL = resources.files("strideline.llm").joinpath("source_divergence.sql").read_text()


def terms_in(text):
    out, word = [], ""
    for c in text + " ":
        if ord(c) > 127 or c.isascii() and c.isalpha():
            word += c.lower() if c.isascii() else c
        else:
            out += [word] if word else []
            word = ""
    return out


def expected(rows, least, top):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in row] for row in rows):
        groups[lang, source].update(terms_in(text))
        documents[lang].update(set(terms_in(text)))
    out = []
    for lang in documents.keys() | {g[0] for g in groups}:
        kept = sorted(t for t, n in documents[lang].items() if n >= least)

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: shares(counts) for (at, source), counts in groups.items() if at == lang}
        whole = shares(sum((counts for (at, _), counts in groups.items() if at == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != source]
            above = [(whole[t] - p[t], t) for t in kept if groups[lang, source][t] and p[t] > whole[t]]
            out += [(lang, source, "pair", item, -v, n + 1) for n, (v, item) in enumerate(sorted(pairs, key=lambda x: (x[0], x[1].encode())))]
            out += [(lang, source, "term", item, -v, n + 1) for n, (v, item) in enumerate(sorted(above, key=lambda x: (x[0], x[1].encode()))[:top])]
    return sorted(out)


@pytest.mark.parametrize(("groups", "terms"), [(128, 4096), (3, 5)])
def test_matches_brute_force_with_odd_rows(spark, monkeypatch, groups, terms):
    monkeypatch.setattr(source_divergence, "GROUP_BLOCK", groups)
    monkeypatch.setattr(source_divergence, "TERM_BLOCK", terms)
    rng = random.Random(1)
    words = [a + b for a in ("Ka", "mé", "日", "ZO", "ı", "\U0001d4d0") for b in "abcdefg"]
    rows = [(rng.choice(["en", "de"]), f"s{rng.randint(0, 9)}", " 1\n".join(rng.choice(words[:rng.randint(5, 42)]) for _ in range(rng.randint(0, 30)))) for _ in range(300)]
    rows += [(None, None, None), (None, "a", "rare words"), ("en", None, ""), ("en", "only numbers", "12 34"), ("fr", "alone", "x"), *[("de", "same", "Ka-a")] * 50]
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit("clash")).repartition(5)
    assert sorted(map(tuple, divergence(table, 20, 7).collect())) == expected(rows, 20, 7)
    assert divergence(table.limit(0)).collect() == []


def test_very_long_text_is_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "TEXT_PART", 10)
    text = "Some words, of many lengths; äöü " * 20 + "x" * 100
    assert [t.decode() for part in source_divergence.terms_of(text) for t in part] == terms_in(text)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir", "sf001"])
def test_same_rows_as_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert assert_same_rows(source_audit(spark, data_dir), SQL, data_dir) > 0
