import hashlib
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from strideline.llm.exact_dedup import digest_state, duplicate_classes, exact_duplicates, sha256_digest, stream_of

ROWS = [(1, "a b"), (2, "ab"), (3, "a  b\n"), (4, None), (5, ""), (6, " \t"), (7, "c"), (8, "c"), (9, "C"),
        (10, "a b"), (11, "x" * 200_000), (12, "x" * 200_000 + " ")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    out = []
    for normal, members in groups.items():
        keep = min(members)[1]
        out += [(i, keep, len(members), i == keep, hashlib.sha256(normal.encode()).hexdigest()) for _, i in members]
    return sorted(out)


def write(spark, rows, parts=3):
    folder = tempfile.mkdtemp(prefix="exact-")
    (spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
     .withColumn("keeper", F.lit(1)).repartition(parts).write.parquet(f"{folder}/documents.parquet"))
    return folder


@pytest.mark.parametrize("rows", [ROWS, [], [(1, None)]])
def test_matches_grouping_by_text(spark, rows):
    got = exact_duplicates(spark, write(spark, rows))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_texts_behind_one_digest_are_split(spark):
    def one_digit(text):
        return F.substring(sha256_digest(text), 1, 1)

    rows = [(i, f"text {i % 700}") for i in range(1500)]
    path = write(spark, rows) + "/documents.parquet"
    state = digest_state(stream_of(spark, path), tempfile.mkdtemp(prefix="state-"), one_digit)
    assert state.count() <= 256
    got = duplicate_classes(spark.read.parquet(path), state, one_digit)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_state_goes_on_with_new_files(spark):
    folder, state_dir = write(spark, ROWS), tempfile.mkdtemp(prefix="state-")
    path = f"{folder}/documents.parquet"
    digest_state(stream_of(spark, path), state_dir)
    more = [(0, "ab"), (20, "new")]
    spark.createDataFrame(more, "doc_id long, text string").write.mode("append").parquet(path)
    got = duplicate_classes(spark.read.parquet(path), digest_state(stream_of(spark, path), state_dir))
    assert sorted(tuple(r) for r in got.collect()) == expected(ROWS + more)


def test_later_batches_meet_the_kept_state(spark):
    rows = [(i, f"text {i % 9}") for i in range(60)]
    path, state_dir = write(spark, rows, parts=5) + "/documents.parquet", tempfile.mkdtemp(prefix="state-")
    got = duplicate_classes(spark.read.parquet(path), digest_state(stream_of(spark, path, files_per_batch=2), state_dir))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)
    assert spark.read.parquet(f"{state_dir}/updates").select("batch_id").distinct().count() == 3


def test_rows_without_id_and_repeated_rows(spark):
    folder = write(spark, [(None, "a"), (None, "a"), (3, "a"), (3, "a"), (None, "b")])
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(spark, folder).collect()}
    assert got == {(None, 3, 4, False), (3, 3, 4, True), (None, None, 1, True)}
