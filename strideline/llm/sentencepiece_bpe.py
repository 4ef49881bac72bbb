"""Encoding and decoding with the merges of a SentencePiece BPE model.

The model's vocabulary is read once on the driver and sent to the tasks as
NumPy tables.  No piece holds a space after another character, so merges never
cross the start of a word, and each distinct word needs encoding only once in a
task.  Distinct words are encoded together: their symbols lie in one flat
array, each round finds every word's best pair, merges it from the left in all
words at once and closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import read_corpus_table, text_of

SPACE = "▁"  # stands for a space inside pieces
MODEL_FILE = "piece_bpe_32k.model"
NO_PAIR = np.int32(2**31 - 1)
UNICODE = 0x110000

#: Sizes that bound a task's memory; they change no result.
GROUP_CHARS = 1_000_000  # characters whose words are looked up together
CACHED_WORDS = 400_000  # words whose ids a task remembers


@dataclass(frozen=True)
class Merges:
    """Tables of a model.  Symbols are piece ids, or ``size`` plus the code point
    of a character that is no piece."""

    size: int
    chars: np.ndarray  # code point -> symbol
    pairs: np.ndarray  # left symbol * 2**32 + right symbol, ascending
    merged: np.ndarray  # piece that each pair makes
    rank: np.ndarray  # order in which pairs merge, equal for equal scores
    neighbours: np.ndarray  # pairs of characters side by side in some piece, as in ``pairs``
    byte_ids: tuple[int, ...]  # ids of the 256 byte pieces
    pieces: tuple[bytes, ...]  # text of each id, empty for control ids
    starts_with_space: frozenset[int]
    end_id: int
    word_pattern: str


def load_merges(model_file: str) -> Merges:
    """Read a SentencePiece BPE model that has byte pieces and leaves text as it is."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    texts = [model.id_to_piece(i) for i in range(size)]
    special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    ids = {text: i for i, text in enumerate(texts) if i not in special}
    chars = np.arange(UNICODE, dtype=np.int64) + size
    for text, i in ids.items():
        if len(text) == 1:
            chars[ord(text)] = i

    def symbol(text: str) -> int | None:
        return ids.get(text, size + ord(text) if len(text) == 1 else None)

    scores = {s: n for n, s in enumerate(sorted({model.get_score(i) for i in ids.values()}, reverse=True))}
    table = {}
    for text, i in ids.items():
        for cut in range(1, len(text)):
            left, right = symbol(text[:cut]), symbol(text[cut:])
            if left is not None and right is not None:
                table[left << 32 | right] = (i, scores[model.get_score(i)])
    pairs = np.array(sorted(table), np.int64)
    within = {c for text in ids if len(text) > 1 for c in text}
    alone = "".join(c for c in "\n\t\r0123456789" if c not in within)
    solo = f"[{re.escape(alone)}]|" if alone else ""
    if any(SPACE in text.lstrip(SPACE) for text in ids):
        raise ValueError("the model has pieces with a space after other characters")
    return Merges(
        size, chars, pairs, np.array([table[p][0] for p in pairs.tolist()], np.int64),
        np.array([table[p][1] for p in pairs.tolist()], np.int32),
        np.unique([chars[ord(a)] << 32 | chars[ord(b)] for text in ids for a, b in pairwise(text)]),
        tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)),
        tuple(bytes([int(t[3:5], 16)]) if model.is_byte(i) else b" \xe2\x81\x87 " if model.is_unknown(i)
              else b"" if i in special else t.replace(SPACE, " ").encode() for i, t in enumerate(texts)),
        frozenset(i for t, i in ids.items() if t.startswith(SPACE)), model.eos_id(),
        f"{solo}{SPACE}*[^{SPACE}{re.escape(alone)}]+|{SPACE}+")


def _is_in(ascending: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return ascending[np.minimum(np.searchsorted(ascending, keys), len(ascending) - 1)] == keys


def _lookup(merges: Merges, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and resulting piece of pairs; ``NO_PAIR`` where they don't merge."""
    key = left << 32 | right
    at = np.minimum(np.searchsorted(merges.pairs, key), len(merges.pairs) - 1)
    return np.where(merges.pairs[at] == key, merges.rank[at], NO_PAIR), merges.merged[at]


def merge_rounds(merges: Merges, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all (non-empty) words after all merges, and where each word's end.

    A word falls into stretches, cut between characters that stand side by side
    in no piece: no merge crosses such a cut.  A round merges every occurrence
    of a stretch's best pair, from the left, as long as none of these merges
    makes a pair that would have to go before the next."""
    symbols = merges.chars[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]
    ends = np.cumsum([len(w) for w in words])
    left = np.zeros(len(symbols), np.int64)  # left at each place when all is merged, plus 1; 0 where swallowed
    place = np.arange(len(symbols))
    cut = np.ones(len(symbols), bool)
    cut[1:] = ~_is_in(merges.neighbours, symbols[:-1] << 32 | symbols[1:])
    cut[ends[:-1]] = True
    stretch = np.cumsum(cut)
    rank, made = np.full(len(symbols), NO_PAIR), np.zeros(len(symbols), np.int64)
    inside = np.flatnonzero(~cut[1:])
    rank[inside], made[inside] = _lookup(merges, symbols[inside], symbols[inside + 1])
    while len(symbols):
        starts = np.flatnonzero(np.concatenate(([True], stretch[1:] != stretch[:-1])))
        best = np.minimum.reduceat(rank, starts)
        best = np.repeat(best, np.diff(np.append(starts, len(symbols))))
        keep = best != NO_PAIR
        ended = np.flatnonzero(~keep)
        left[place[ended]] = symbols[ended] + 1
        at = np.flatnonzero((rank == best) & keep)
        if not len(at):
            break
        at = _merges_of_round(merges, symbols, stretch, made, at, best)
        symbols[at] = made[at]
        keep[at + 1] = False
        at = np.cumsum(keep)[at] - 1  # where the merged symbols lie once the gaps are closed
        kept = np.flatnonzero(keep)
        symbols, place, stretch, rank, made = (a[kept] for a in (symbols, place, stretch, rank, made))
        changed = np.concatenate((at, at[at > 0] - 1))
        rank[changed] = NO_PAIR
        changed = changed[changed < len(symbols) - 1]
        changed = changed[stretch[changed] == stretch[changed + 1]]
        rank[changed], made[changed] = _lookup(merges, symbols[changed], symbols[changed + 1])
    kept = left > 0
    return left[kept] - 1, np.cumsum(kept)[ends - 1]


def _merges_of_round(merges: Merges, symbols, stretch, made, at: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Those of the best pairs ``at`` that merge one after another before any other pair does."""
    first = np.concatenate(([True], at[1:] != at[:-1] + 1))
    in_row = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    at = at[in_row % 2 == 0]  # of pairs that overlap, every second one
    more = np.flatnonzero(stretch[at[:-1]] == stretch[at[1:]])  # merges with another one after them
    if not len(more):
        return at
    here = at[more]
    piece = made[here]
    stops = _lookup(merges, piece, symbols[here + 2])[0] <= best[here]  # the next pair starts there or later
    before = np.maximum(here - 1, 0)
    beside = (more > 0) & (at[more - 1] == here - 2)  # the symbol before was merged in this round, too
    symbol = np.where(beside, made[np.maximum(here - 2, 0)], symbols[before])
    stops |= (here > 0) & (stretch[before] == stretch[here]) & (_lookup(merges, symbol, piece)[0] <= best[here])
    if not stops.any():
        return at
    stopped = np.zeros(len(at) + 1, np.int64)
    stopped[more[stops] + 1] = 1
    stopped = np.cumsum(stopped)[:-1]  # merges before this one that have to be the last of their round
    opens = np.concatenate(([True], stretch[at[1:]] != stretch[at[:-1]]))
    return at[stopped == stopped[np.flatnonzero(opens)[np.cumsum(opens) - 1]]]


def encode_words(merges: Merges, words: list[str]) -> dict[str, bytes]:
    """Packed 32-bit ids of each word; characters without a piece become bytes."""
    symbols, ends = merge_rounds(merges, words)
    starts = np.concatenate(([0], ends[:-1]))
    packed = symbols.astype(np.int32).tobytes()
    out = {word: packed[4 * start:4 * end] for word, start, end in zip(words, starts.tolist(), ends.tolist(), strict=True)}
    for i in np.flatnonzero(np.maximum.reduceat(symbols, starts) >= merges.size).tolist():
        ids = [i for s in symbols[starts[i]:ends[i]].tolist() for i in (
            (s,) if s < merges.size else [merges.byte_ids[b] for b in chr(s - merges.size).encode("utf-8", "surrogatepass")])]
        out[words[i]] = np.array(ids, np.int32).tobytes()
    return out


def _parts(text: str) -> Iterator[str]:
    """A text as the model sees it, in parts that end where a word ends."""
    text = SPACE + text.replace(" ", SPACE) if text else ""
    start = 0
    while len(text) - start > GROUP_CHARS:
        cut = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, start + GROUP_CHARS)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_texts(merges: Merges, texts: list[str], cache: dict[str, bytes]) -> list[np.ndarray]:
    """Ids of each text, ended by the end id."""
    split = re.compile(merges.word_pattern).findall
    out: list[list[bytes]] = [[] for _ in texts]
    group: list[tuple[int, list[str]]] = []
    chars = 0

    def flush() -> None:
        if len(cache) > CACHED_WORDS:
            cache.clear()
        missing = {w for _, words in group for w in words if w not in cache}
        if missing:
            cache.update(encode_words(merges, list(missing)))
        for row, words in group:
            out[row].append(b"".join(map(cache.__getitem__, words)))
        group.clear()

    for row, text in enumerate(texts):
        for part in _parts(text):
            group.append((row, split(part)))
            chars += len(part)
            if chars >= GROUP_CHARS:
                flush()
                chars = 0
    flush()
    end = np.int32(merges.end_id).tobytes()
    return [np.frombuffer(b"".join([*parts, end]), np.int32) for parts in out]


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def decode_ids(merges: Merges, ids: list[int]) -> str:
    """The text of some ids, without the space that encoding puts in front."""
    codecs.register_error("replace_each_byte", _replace_each_byte)
    first = next((i for i in ids if merges.pieces[i]), None)
    data = b"".join(map(merges.pieces.__getitem__, ids))
    return data[first in merges.starts_with_space:].decode("utf-8", "replace_each_byte")


def _encode_batches(batches: Iterator[pa.RecordBatch], merges) -> Iterator[pa.RecordBatch]:
    cache: dict[str, bytes] = {}
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            ids = encode_texts(merges.value, part.column(1).to_pylist(), cache)
            offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids])))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))], ["doc_id", "ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], merges) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            texts = [decode_ids(merges.value, ids.values.to_numpy().tolist()) for ids in part.column(1)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, ended by the model's end id.

    A null or empty text has the end id only.  Every row is encoded, repeated
    ids included; other columns of ``documents`` are not read."""
    spark = documents.sparkSession
    ship_package(spark)
    merges = spark.sparkContext.broadcast(load_merges(model_file))  # as large as the vocabulary
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    return docs.mapInArrow(partial(_encode_batches, merges=merges), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for."""
    spark = encoded.sparkSession
    ship_package(spark)
    merges = spark.sparkContext.broadcast(load_merges(model_file))
    lists = encoded.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))
    return lists.mapInArrow(partial(_decode_batches, merges=merges), "doc_id long, ids array<int>, text string")


def token_digests(documents: DataFrame, model_file: str) -> DataFrame:
    """Token count of each document, and digests of its ids and decoded text."""
    return decode(encode(documents, model_file), model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document of the corpus, encoded and decoded again."""
    return token_digests(read_corpus_table(spark, data_dir, "documents"), model_path())
