import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strideline.llm.mixing import leaf_budgets, mix, token_count

WEIGHTS = {("domain", "a"): 3.0, ("lang", "x"): 2.0}


def share(budget, children):
    """Share a budget among (weight, room) children by repeated rounds."""
    got, open_ = [0.0] * len(children), set(range(len(children)))
    while open_ and budget > 1e-9:
        per = budget / sum(children[i][0] for i in open_)
        full = {i for i in open_ if children[i][1] - got[i] <= per * children[i][0]}
        for i in full or open_:
            more = children[i][1] - got[i] if full else per * children[i][0]
            got[i] += more
            budget -= more
        open_ = open_ - full if full else set()
    return got


def expected_budgets(leaves, total, epochs):
    def walk(items, depth, budget):
        if depth == 3:
            return {items[0][0]: budget}
        groups = defaultdict(list)
        for item in items:
            groups[item[0][depth]].append(item)
        names = sorted(groups)
        children = [(WEIGHTS.get((("domain", "lang", "source")[depth], n), 1.0), epochs * sum(t for _, t in groups[n])) for n in names]
        out = {}
        for name, part in zip(names, share(budget, children), strict=True):
            out |= walk(groups[name], depth + 1, part)
        return out

    return walk(list(leaves.items()), 0, min(total, epochs * sum(leaves.values())))


@pytest.mark.parametrize("total", [0, 700, 5_000, 20_000, 10**9])
def test_shortages_go_to_siblings_first(spark, total):
    rng = random.Random(4)
    leaves = {(d, lang, s): rng.choice([1, 30, 400, 2000]) for d in "ab" for lang in "xyz" for s in "pqr"}
    table = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "domain string, lang string, source string, tokens long")
    got = {(r.domain, r.lang, r.source): r.budget for r in leaf_budgets(table, WEIGHTS, F.lit(total), 2).collect()}
    assert got == pytest.approx(expected_budgets(leaves, total, 2))


def test_each_leaf_reads_a_prefix(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice("xy"), rng.choice("pq" + "p" * 9)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n", F.lit("clash"))
    domain = F.when(F.col("source") == "p", "a").otherwise("b")
    got = mix(docs, domain, WEIGHTS, 0.8, 2).collect()
    assert len({r.doc_id for r in got}) == len(got)
    spent, most, tokens = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, lang, source in rows:
        leaf = ("a" if source == "p" else "b", lang, source)
        tokens[leaf] += len(text.split())
        most[leaf] = max(most[leaf], len(text.split()))
    for r in got:
        spent[r.domain, r.lang, r.source] += r.n_tokens * r.epochs
        assert 1 <= r.epochs <= 2
    for leaf, budget in expected_budgets(dict(tokens), 0.8 * sum(tokens.values()), 2).items():
        assert budget - most[leaf] - 1e-6 <= spent[leaf] <= budget + 1e-6
    again = mix(docs.repartition(5), domain, WEIGHTS, 0.8, 2)
    assert sorted(again.collect()) == sorted(got)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (None, "a b", "x", "p"), (2, "", "x", None), (3, "a", "x", "p"), (3, "a", "x", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mix(docs, F.lit(None).cast("string"), {}, 1.0, 1).collect()
    assert sum(r.n_tokens for r in got) == 4 and {r.domain for r in got} == {"unknown"}
    assert mix(docs.limit(0), F.lit("a"), {}).collect() == []
    texts = [None, "", " ", "a", " a ", "a\tb\n", "é　x y", "\n\na"]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    counted = [r.n for r in table.select(token_count(F.coalesce("t", F.lit(""))).alias("n")).collect()]
    assert counted == [0, 0, 0, 1, 1, 2, 2, 1]
