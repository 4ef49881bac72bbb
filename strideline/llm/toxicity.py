"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits used as letters
compare equal.  The lexicon is learned from labelled documents: words, and
beginnings of words, that toxic documents hold far more often than others, and
phrases around them that only other documents hold, as exceptions.  An
Aho-Corasick automaton finds all terms in one pass over a text; a term inside an
exception phrase doesn't count.  The summed weight is divided by a measure of the
text's length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.sinks import materialize
from .tables import read_corpus_table, text_of

#: Letters of other scripts, digits and signs that are read as Latin letters.
LOOKS_LIKE = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a",
    "$": "s", "!": "i", "|": "i", "l": "i",
}
#: Characters without width, used to split words invisibly.
INVISIBLE = "­​‌‍⁠﻿"
FOLD = str.maketrans(LOOKS_LIKE | {chr(c): chr((c - 0xFF21) % 32 + 97) for c in [*range(0xFF21, 0xFF3B), *range(0xFF41, 0xFF5B)]}
                     | dict.fromkeys(INVISIBLE))

MAX_LABELLED = 20_000  # labelled documents that a lexicon is learned from, at most
MIN_WEIGHT = 3.0  # log of how much oftener toxic documents hold a term, at least
MIN_HARMLESS = 3  # documents that hold an exception phrase, at least
STEMS = (4, 5, 6)  # letters of the word beginnings that are tried
WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Folded terms (a beginning of words ends in ``*``) with weights, folded
    phrases in which terms don't count, and the score that separates."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 1.0


def fold(text: str) -> str:
    return text.lower().translate(FOLD)


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in lexicon.exceptions:
        found.add_word(fold(phrase), (len(fold(phrase)), None, True))
    for term, weight in lexicon.terms.items():
        word = term.rstrip("*")
        if (known := found.get(word, None)) is None or known[1] is not None and weight > known[1]:
            found.add_word(word, (len(word), weight, not term.endswith("*")))
    if len(found):
        found.make_automaton()
    return found


def weight_of(automaton: ahocorasick.Automaton, text: str) -> float:
    """Summed weight of the terms in a text for each unit of its length."""
    if not text or not len(automaton):
        return 0.0
    folded = fold(text)
    hits, spared = {}, []
    for end, (length, weight, whole) in automaton.iter(folded):
        start = end - length + 1
        if start and folded[start - 1].isalnum() or whole and end + 1 < len(folded) and folded[end + 1].isalnum():
            continue
        if weight is None:
            spared.append((start, end))
        else:
            hits[start] = (end, max(weight, hits.get(start, (0, 0.0))[1]))
    spared.sort()
    starts, reach = [a for a, _ in spared], [-1, *accumulate((b for _, b in spared), max)]
    total = sum(w for s, (e, w) in hits.items() if reach[bisect_right(starts, s)] < e)
    return total / math.log2(64 + len(folded))


def score_of(weight: float, threshold: float) -> float:
    """0 for no weight, one half at the threshold, towards 1 above."""
    return weight / (weight + threshold)


def _words_and_stems(folded: str) -> set[str]:
    words = set(WORD.findall(folded))
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n}


def _phrases(folded: str, terms: frozenset[str]) -> set[str]:
    """Terms of a text with the word before or after them, one character apart."""
    words = [(m.start(), m.end(), m[0] in terms or any(f"{m[0][:n]}*" in terms for n in STEMS if len(m[0]) >= n)) for m in WORD.finditer(folded)]
    return {folded[a:d] for (a, b, one), (c, d, two) in zip(words, words[1:], strict=False) if (one or two) and c == b + 1}


def _count_terms(batches: Iterator[pa.RecordBatch], terms_of: Callable[[str], set[str]]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of a batch hold each term."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
            counts[toxic.as_py()].update(terms_of(fold(text.as_py())))
        terms = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([counts[1][t] for t in terms], pa.int64()),
                                          pa.array([counts[0][t] for t in terms], pa.int64())], ["term", "toxic", "other"])


def _weigh(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(lexicon)
    for batch in batches:
        weights = [weight_of(automaton, t.as_py()) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array(weights, pa.float64()), batch.column(1)], ["weight", "toxic"])


def _best_threshold(rows: list) -> float:
    """The cut with the fewest errors, half way (by ratio) to the next lower weight."""
    errors = sum(r.toxic == 1 for r in rows)
    best, cut = errors, None
    ordered = sorted(rows, key=lambda r: -r.weight)
    for i, row in enumerate(ordered):
        errors += -1 if row.toxic == 1 else 1
        below = ordered[i + 1].weight if i + 1 < len(ordered) else 0.0
        if row.weight > below and errors < best:
            best, cut = errors, math.sqrt(row.weight * max(below, row.weight / 16))
    return cut or 1.0


def learn_lexicon(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED,
                  exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn terms, exceptions and the threshold from at most ``max_labelled`` labelled rows.

    Phrases with a term that several other documents and no toxic one hold are
    added to the given ``exceptions``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with null are left
    out).  Without toxic examples the lexicon is empty and every score is 0."""
    spark = documents.sparkSession
    ship_package(spark)
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled ids and labels, so small enough to send to every task.
    sample = materialize(documents.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")
                         .select("text", "toxic").distinct(), "toxicity-sample")
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return Lexicon({}, exceptions)
    # Rarer terms could stand in toxic documents alone by chance.
    support = max(3, math.ceil(math.log(100 * (toxic + other)) / math.log((toxic + other) / toxic)))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    terms = {r.term: r.weight for r in (
        sample.mapInArrow(partial(_count_terms, terms_of=_words_and_stems), "term string, toxic long, other long").groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= support)
        .withColumn("weight", weight).where(F.col("weight") >= MIN_WEIGHT)
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "term").select("term", "weight").collect())}
    if terms:
        harmless = (sample.mapInArrow(partial(_count_terms, terms_of=partial(_phrases, terms=frozenset(terms))), "term string, toxic long, other long")
                    .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                    .where((F.col("toxic") == 0) & (F.col("other") >= MIN_HARMLESS)).orderBy(F.desc("other"), "term").collect())
        exceptions = (*exceptions, *(r.term for r in harmless))
    lexicon = Lexicon(terms, exceptions)
    rows = sample.mapInArrow(partial(_weigh, lexicon=lexicon), "weight double, toxic int").collect()
    return Lexicon(terms, exceptions, _best_threshold(rows))


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(lexicon)
        for texts in batches:
            yield pd.Series([score_of(weight_of(automaton, t), lexicon.threshold) for t in texts], dtype="float64")

    return score(text_of(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, which no lexicon learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon that the corpus's labelled documents teach, without those held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out())
    return learn_lexicon(read_corpus_table(spark, data_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the corpus."""
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), toxicity(F.col("text"), corpus_lexicon(spark, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
