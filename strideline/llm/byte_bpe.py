"""Encoding and decoding with a byte-level BPE vocabulary.

A text is cut into words, and the merges of a word's bytes never cross its ends.
The symbols of a word form a doubly linked list.  A priority queue holds the rank
and place of every pair that can merge; the lowest rank goes first, the leftmost
of equal ones.  A merge leaves entries of pairs that are gone in the queue, and
these are skipped when they come up.  Decoding joins the byte strings that ids
stand for.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import read_corpus_table, text_of

MODEL_FILE = "byte_bpe_50k.json"

#: Characters that Unicode calls white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SIGN = 0xFFFD  # a character that is neither letter, digit nor white space
#: White space and what follows it up to the next white space.  No word crosses the start of such a chunk.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Sizes that bound a task's memory; they change no result.
PART_CHARS = 1_000_000  # characters of a text that are cut into chunks at once
CACHED_CHUNKS = 300_000  # chunks and words whose ids a task remembers
CACHED_WORDS = 100_000
BATCH_ROWS = 500


@dataclass(frozen=True)
class Vocabulary:
    """Tables of a model."""

    ranks: tuple[dict[int, int], ...]  # left id -> right id -> order in which the pair merges
    made: tuple[int, ...]  # rank -> id of the merged symbol
    byte_ids: tuple[int, ...]  # ids of the 256 bytes
    strings: tuple[bytes, ...]  # id -> bytes it stands for
    added: dict[str, int]  # texts with an id of their own, which merges don't touch
    newer: dict[int, int]  # code points to read as signs


def byte_letters() -> list[str]:
    """The printable character that stands for each byte inside vocabulary files:
    the byte's own Latin-1 character, or the next free one from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in own else next(free)) for b in range(256)]


def newer_characters(splitter) -> dict[int, int]:
    """Letters and digits that are newer than the tokenizer's own character
    tables, which take them for signs."""
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    text = "\n!".join(["", *known])
    return {ord(text[end - 1]): SIGN for _, (start, end) in splitter.pre_tokenize_str(text) if end - start > 1}


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a tokenizer file; kinds with other rules than merges of bytes are refused."""
    from tokenizers import Tokenizer

    with open(model_file, encoding="utf-8") as file:
        content = json.load(file)
    model, split = content["model"], content["pre_tokenizer"]
    plain = not any(model.get(key) for key in ("unk_token", "dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    whole = not any(token[key] for token in content["added_tokens"] for key in ("single_word", "lstrip", "rstrip"))
    if not (plain and whole and model["type"] == "BPE" and split["type"] == "ByteLevel" and split["use_regex"]
            and not split["add_prefix_space"] and not content["normalizer"]):
        raise ValueError(f"{model_file} is no plain byte-level BPE model")
    ids, letters = model["vocab"], byte_letters()
    byte_of = {letter: b for b, letter in enumerate(letters)}
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    strings = [b""] * (max([*ids.values(), *added.values()]) + 1)
    for text, i in ids.items():
        strings[i] = bytes(map(byte_of.__getitem__, text))
    for text, i in added.items():
        strings[i] = text.encode()
    merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
    ranks: tuple[dict[int, int], ...] = tuple({} for _ in strings)
    for rank, (left, right) in enumerate(merges):
        ranks[ids[left]][ids[right]] = rank
    return Vocabulary(
        ranks, tuple(ids[left + right] for left, right in merges), tuple(ids[letter] for letter in letters),
        tuple(strings), added, newer_characters(Tokenizer.from_file(model_file).pre_tokenizer))


def merge_word(vocabulary: Vocabulary, word: bytes) -> list[int]:
    """Ids of one word after all merges."""
    ranks, made = vocabulary.ranks, vocabulary.made
    symbols = [vocabulary.byte_ids[b] for b in word]
    n = len(symbols)
    # An entry is rank * n + place of the left symbol.
    queue = [rank * n + i for i, (a, b) in enumerate(pairwise(symbols)) if (rank := ranks[a].get(b)) is not None]
    heapify(queue)
    following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
    while queue:
        entry = heappop(queue)
        left = entry % n
        right, symbol = following[left], symbols[left]
        if symbol < 0 or right == n or (rank := ranks[symbol].get(symbols[right])) is None or rank != entry // n:
            continue  # the pair is gone
        symbol = symbols[left] = made[rank]
        symbols[right] = -1
        after, before = following[right], previous[left]
        following[left] = after
        if after < n:
            previous[after] = left
            if (rank := ranks[symbol].get(symbols[after])) is not None:
                heappush(queue, rank * n + left)
        if before >= 0 and (rank := ranks[symbols[before]].get(symbol)) is not None:
            heappush(queue, rank * n + before)
    return [s for s in symbols if s >= 0]


class Encoder:
    """Encodes texts into packed 32-bit ids, and remembers those of the chunks
    and words it met last."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.added = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")")
        self.word = lru_cache(CACHED_WORDS)(self._word)
        self.chunk = lru_cache(CACHED_CHUNKS)(self._chunk)

    def _word(self, word: str) -> bytes:
        return array("i", merge_word(self.vocabulary, word.encode())).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isascii():
            return b"".join(map(self.word, WORD.findall(chunk)))
        shape = chunk.translate(self.vocabulary.newer)
        return b"".join([self.word(chunk[word.start():word.end()]) for word in WORD.finditer(shape)])

    def _plain(self, text: str) -> Iterator[bytes]:
        """Packed ids of the parts of a text without added tokens."""
        start = 0
        while start < len(text):
            chunks = CHUNK.findall(text, start, start + PART_CHARS)
            if start + PART_CHARS < len(text):  # the last chunk may go on
                chunks = chunks[:-1] or [CHUNK.match(text, start).group()]
            yield b"".join(map(self.chunk, chunks))
            start += sum(map(len, chunks))

    def encode(self, text: str) -> bytes:
        parts = self.added.split(text) if self.vocabulary.added else [text]
        return b"".join(array("i", [self.vocabulary.added[part]]).tobytes() if i % 2 else b"".join(self._plain(part))
                        for i, part in enumerate(parts))


def decode_ids(vocabulary: Vocabulary, ids: list[int]) -> str:
    """The text of some ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(vocabulary.strings.__getitem__, ids)).decode("utf-8", "replace")


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary.value)
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            packed = [encoder.encode(text.as_py()) for text in part.column(1)]
            offsets = np.concatenate(([0], np.cumsum([len(ids) // 4 for ids in packed])))
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4"), pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            texts = [decode_ids(vocabulary.value, ids.values.to_numpy().tolist()) for ids in part.column(1)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def model_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, without ids at its start or end.

    A null or empty text has no ids.  Every row is encoded, repeated ids
    included; other columns of ``documents`` are not read."""
    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(model_file))  # as large as the vocabulary
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return docs.mapInArrow(partial(_encode_batches, vocabulary=vocabulary), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for; null ids are none."""
    spark = encoded.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(load_vocabulary(model_file))
    lists = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return lists.mapInArrow(partial(_decode_batches, vocabulary=vocabulary), "doc_id long, ids array<int>, text string")


def packed_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids, packed as little-endian 32-bit numbers."""
    return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() for row in ids], pa.string())


def token_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Token count of each document, and digests of its ids and decoded text."""
    digest = F.arrow_udf(packed_digest, "string")
    return decode(encode(documents, model_file), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level tokens of every document of the corpus, encoded and decoded again."""
    return token_digests(read_corpus_table(spark, data_dir, "documents"), model_path())
