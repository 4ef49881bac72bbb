import os
import random

from pyspark.sql import functions as F

from strideline.llm.toxicity import Lexicon, _automaton, fold, learn_lexicon, toxic_documents, toxicity, weight_of

# Insults in these texts are made up for the tests.
LEXICON = Lexicon({fold("scum"): 4.0, fold("vile") + "*": 3.0}, ("pond scum",), 0.3)


def test_folding_boundaries_and_exceptions():
    found = _automaton(LEXICON)
    assert weight_of(found, "you scum") == weight_of(found, "you ѕcum") == weight_of(found, "YOU $CUM") == weight_of(found, "you s​cum") * 1 > 0
    assert weight_of(found, "vileness") > 0 and weight_of(found, "v1leness") > 0
    assert weight_of(found, "scummy") == weight_of(found, "servile") == weight_of(found, "pond scum") == weight_of(found, "") == 0
    assert weight_of(found, "pond scum, you scum") > 0
    assert weight_of(found, "scum") > weight_of(found, "scum" + " word" * 1000)


def test_odd_rows_and_repeated_rows(spark):
    rows = [(1, None), (2, ""), (3, "scum"), (3, "scum"), (None, "fine"), (4, "fine " * 200_000 + "scum")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = docs.select("doc_id", toxicity(F.col("text"), LEXICON).alias("s")).collect()
    assert [r.s >= 0.5 for r in got if r.doc_id == 3] == [True, True]
    assert all(r.s == 0 for r in got if r.doc_id in (1, 2, None))


def test_learns_terms_and_stems(spark):
    rng = random.Random(1)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(60)]
        if i % 6 == 0:
            words[7:7] = ["scum", "qerk" + rng.choice(plain)]
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(docs, docs.select("doc_id", "toxic"))
    assert {"scum", "qerk*"} <= set(lexicon.terms)
    new = spark.createDataFrame([("qerkxyz is here",), (" ".join(plain[:80]),)], "text string")
    assert [r.s >= 0.5 for r in new.select(toxicity(F.col("text"), lexicon).alias("s")).collect()] == [True, False]
    assert learn_lexicon(docs, docs.where("toxic = 0")).terms == {}
    assert learn_lexicon(docs.limit(0), docs.limit(0)).terms == {}


def test_learns_harmless_phrases(spark):
    rows = [(i, f"word{i} you{i} scum text{i}", 1) if i % 6 == 0 else (i, f"plain{i} pond scum grows{i}" if i < 10 else f"plain{i} text", 0) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(docs, docs.select("doc_id", "toxic"))
    assert "scum" in lexicon.terms and lexicon.exceptions == ("pond scum",)
    found = _automaton(lexicon)
    assert weight_of(found, "green pond scum") == 0 < weight_of(found, "pond scum, you scum")


def test_held_out_documents(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    rows = toxic_documents(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 300
    right = [r.predicted == r.toxic for r in rows]
    assert sum(right) / len(right) > 0.98, [(r.doc_id, r.score, r.toxic) for r in rows if r.predicted != r.toxic]
