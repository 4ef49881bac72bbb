import hashlib
import itertools
import os
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strideline.llm import byte_bpe
from strideline.llm.byte_bpe import Encoder, decode_ids, encoded_documents, load_vocabulary, merge_word, model_path, token_digests

VOCABULARY = load_vocabulary(model_path())
LIBRARY = Tokenizer.from_file(model_path())
ENCODER = Encoder(VOCABULARY)
END = "<|endoftext|>"
ODD = ["", " ", "   ", "a  b", "\n a", "x\n\n  y", "I'll don't 's", "日本語 テキスト", "😀 👩‍👩‍👧", "\x00\x1c a\x1f", "é́", "١٢٣ ½", "՘a࢏",
       f"a{END} {END}{END}b", END, "<|endoftext", "a" * 3000, " " * 3000, "ab " * 3000, "https://example.com/" + "x/y?" * 200]


def ids_of(text):
    packed = ENCODER.encode(text)
    return list(struct.unpack(f"<{len(packed) // 4}i", packed))


def same(text):
    ids = ids_of(text)
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids
    assert decode_ids(VOCABULARY, ids) == LIBRARY.decode(ids, skip_special_tokens=False) == text


def test_odd_texts():
    for text in [*ODD, *map("".join, itertools.product("a1!' \n\x85s　", repeat=4))]:
        same(text)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(), st.text(alphabet="theinaor' .\n019é", max_size=80)))
def test_any_text(text):
    same(text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 50256), max_size=12))
def test_decoding_any_ids(ids):
    assert decode_ids(VOCABULARY, ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_merges_agree_with_searching_all_pairs_each_time():
    rng = random.Random(3)
    for _ in range(500):
        word = bytes(rng.choice(b"etaoinshrdlu") for _ in range(rng.randint(1, 40)))
        symbols = [VOCABULARY.byte_ids[b] for b in word]
        while found := [(r, i) for i in range(len(symbols) - 1) if (r := VOCABULARY.ranks[symbols[i]].get(symbols[i + 1])) is not None]:
            rank, i = min(found)
            symbols[i:i + 2] = [VOCABULARY.made[rank]]
        assert merge_word(VOCABULARY, word) == symbols


def test_texts_are_cut_into_parts_without_effect(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PART_CHARS", 7)
    rng = random.Random(4)
    for _ in range(200):
        same("".join(rng.choice(["the", " ", "  ", "\n", "tion", "é", "!", "1234567890"]) for _ in range(30)))


@pytest.mark.parametrize("rows", [list(enumerate(ODD)) + [(None, "x"), (1, None), (1, None)], []])
def test_rows(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))
    want = []
    for doc_id, text in rows:
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    got = [tuple(r) for r in token_digests(docs, model_path()).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_whole_table(spark, sf001):
    got = {r.doc_id: r.n_tokens for r in encoded_documents(spark, sf001).collect()}
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    assert got == {r.doc_id: len(LIBRARY.encode(r.text or "", add_special_tokens=False).ids) for r in rows}
