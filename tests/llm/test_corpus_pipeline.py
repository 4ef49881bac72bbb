"""The pipeline's stages on a small corpus with nulls, repeated rows and an extra column."""

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "This notice stands below many documents of the corpus"


def prose(seed, words=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijk") for _ in range(rng.randrange(3, 9))) for _ in range(words))


def row(doc_id, text, lang="en", source="src1"):
    return doc_id, text, lang, source, None if text is None else len(text)


CLEAN = [row(i, prose(i), ("en", "de", None)[i % 3], ("src0", "src1", None)[i % 4 % 3]) for i in range(120)]
# "zwumpf" is made up for this test and stands for an insult.
TOXIC = [row(i, f"{prose(i)} zwumpf {prose(-i)} zwumpf") for i in range(200, 260)]
ODD = [row(300, None), row(301, ""), row(None, prose(1000)), row(302, prose(302, 30_000))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(CLEAN + TOXIC + ODD, COLUMNS).write.parquet(f"{out}/documents.parquet")
    labels = [(r[0], int(r in TOXIC)) for r in CLEAN + TOXIC]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    return out


def apply(spark, stage, rows, folder):
    out = stage(spark, spark.createDataFrame(rows, COLUMNS).repartition(3), folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter(tuple(r) for r in out.collect())


def test_toxic_documents_go_and_all_others_stay(spark, folder):
    assert apply(spark, corpus_pipeline.drop_toxic, CLEAN + TOXIC + ODD, folder) == Counter(CLEAN + ODD)


def test_shared_lines_go_and_each_row_stays_once(spark, folder):
    shared = [row(400 + i, f"{prose(400 + i)}\n{NOTICE}", None) for i in range(6)]
    got = apply(spark, corpus_pipeline.drop_repeated_lines, CLEAN[:9] + CLEAN[:2] + shared + ODD, folder)
    cut = [row(r[0], r[1].split("\n")[0], None) for r in shared[:-1]]
    assert got == Counter(CLEAN[:9] + CLEAN[:2] + cut + shared[-1:] + [row(300, "")] + ODD[1:])


def test_one_of_each_group_of_copies_stays(spark, folder):
    copies = [row(500 + i, CLEAN[i % 5][1].upper() + " " * i) for i in range(20)]
    got = apply(spark, corpus_pipeline.drop_near_copies, CLEAN + copies + ODD, folder)
    assert got == Counter(CLEAN + [r for r in ODD if r[0] != 301])  # 300 and 301 have no words, so they are copies


def test_mixed_rows_are_whole_and_read_in_epochs(spark, folder):
    rows = CLEAN + CLEAN[:1] + ODD
    got, given = apply(spark, corpus_pipeline.mix_sources, rows, folder), Counter(rows)
    assert got and got.keys() <= given.keys()
    assert all(1 <= n / given[r] <= 3 for r, n in got.items())
    words = [sum(len((r[1] or "").split()) * n for r, n in c.items()) for c in (got, given)]
    assert words[0] <= words[1]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_no_documents(spark, folder, stage):
    assert stage(spark, spark.createDataFrame([], COLUMNS), folder).count() == 0


def test_whole_pipeline(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in got} <= {r[0] for r in CLEAN + ODD}
    assert all(r.n_tokens == len(r.ids) > 0 for r in got)
