import hashlib
import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strideline.llm.sentencepiece_bpe import (
    decode_ids, encode_texts, encoded_documents, load_merges, model_path, token_digests)

MERGES = load_merges(model_path())
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=model_path())
ODD = ["", " ", "   ", "a", " a  b ", "\n", "a\n\nb", "▁x ▁", "tab\there", "１２３ 4567", "日本語のテキスト", "😀 👩‍👩‍👧", "\x00\x01 a",
       "<s> </s> <unk> <0x41>", "éé", "　 wide", "a" * 3000, " " * 3000, "ab " * 3000, "https://example.com/" + "x/y?" * 200]


def same(texts):
    ids = [i.tolist() for i in encode_texts(MERGES, texts, {})]
    assert ids == LIBRARY.encode(texts, add_eos=True)
    assert [decode_ids(MERGES, i) for i in ids] == LIBRARY.decode(ids)


def test_odd_texts():
    same(ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=5), st.lists(st.text(alphabet="theinaor .▁ \n019", max_size=60), max_size=5))
def test_any_text(free, dense):
    same(free + dense)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 31999), max_size=12))
def test_decoding_any_ids(ids):
    assert decode_ids(MERGES, ids) == LIBRARY.decode(ids)


@pytest.mark.parametrize("alphabet", ["a", "ab", "acgt", "etaoinshrdlu", "=-", "ABCDEFabcdef0123456789+/", "的一是不了人", "éèê_"])
def test_long_words(alphabet):
    rng = random.Random(5)
    same(["".join(rng.choices(alphabet, k=k)) for k in (1, 2, 3, 50, 201, 5_000, 60_000)])


def test_very_long_text():
    rng = random.Random(6)
    same(["".join(rng.choice(["the ", "of", " ", "\n", "tion ", "é"]) for _ in range(900_000))])


@pytest.mark.parametrize("rows", [list(enumerate(ODD)) + [(None, "x"), (1, None), (1, None)], []])
def test_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    want = []
    for doc_id, text in rows:
        ids = LIBRARY.encode(text or "", add_eos=True)
        digest = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), LIBRARY.decode(ids))]
        want.append((doc_id, len(ids), *digest))
    got = [tuple(r) for r in token_digests(docs, model_path()).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_whole_table(spark, sf001):
    got = {r.doc_id: r.n_tokens for r in encoded_documents(spark, sf001).collect()}
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    assert got == {r.doc_id: len(LIBRARY.encode(r.text or "", add_eos=True)) for r in rows}
