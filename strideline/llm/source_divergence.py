"""How far the sources of each language differ in the words they use.

A group is a language and source.  Its share of each kept term is compared with
the language's, which lists the terms a source overuses, and with every other
source's, which gives a distance for each pair of sources.

For the pairs, groups and terms are cut into blocks.  A task owns one cell of a
cube: a block of groups, another one, and a block of terms.  The slices of a block
of groups are sent to all cells it takes part in, each cell adds up the differences
of its pairs over its terms, and these partial distances are summed along the terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.sinks import materialize
from .tables import read_corpus_table, text_of

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SHARE = 1_000_000_000  # shares are whole parts of this
PRIOR = 5  # added to each count

#: Sizes that bound a cell's memory; they change no result.
GROUP_BLOCK = 128
TERM_BLOCK = 4096
TEXT_PART = 4_000_000  # bytes of a text that are cut into terms at once
HELD_TERMS = 300_000  # terms that a task counts before it sends them on

#: A-Z to a-z; all other bytes up to 0x7F separate terms.
LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, part by part."""
    data, start = text.encode("utf-8", "surrogatepass").translate(LETTERS), 0
    while start < len(data):
        end = data.find(b" ", start + TEXT_PART)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of a group, summed within a task."""
    found: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            n = len(occurrences)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang]).take(pa.array(np.zeros(n, np.int32))), pa.array([source]).take(pa.array(np.zeros(n, np.int32))),
                 pa.array(list(occurrences), pa.binary()).cast(pa.string()), pa.array(list(occurrences.values()), pa.int64()),
                 pa.array([documents[term] for term in occurrences], pa.int64())], ["lang", "source", "term", "n", "documents"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            occurrences, documents = found[lang, source]
            own: set[bytes] = set()
            for terms in terms_of(text):
                occurrences.update(terms)
                own.update(terms)
            documents.update(own)
        if sum(len(occurrences) for occurrences, _ in found.values()) > HELD_TERMS:
            yield from counted()
    yield from counted()


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all kept terms, exact for any count."""
    return F.lit(1).cast("long") + F.call_function("div", (count + PRIOR).cast("decimal(38,0)") * SHARE, (total + PRIOR * terms).cast("decimal(38,0)"))


def cell_distances(table: pa.Table) -> pa.Table:
    """Summed differences of the pairs of one cell over its terms.

    A term that a group doesn't hold has the share ``base`` there.  Terms that no
    group of the cell holds have no column; the cells of the first block of terms
    count all terms that way, and each cell takes its columns off again."""
    first, second, part = (table.column(name)[0].as_py() for name in ("first", "second", "part"))
    sources, row = np.unique(np.array(table.column("source").to_pylist(), object), return_inverse=True)
    lists = table.column("shares").combine_chunks()
    entries = lists.flatten()
    entry_row = np.repeat(row, np.diff(lists.offsets.to_numpy()))
    terms, column = np.unique(entries.field("term_id").to_numpy(), return_inverse=True)
    base, block = np.zeros(len(sources), np.int64), np.zeros(len(sources), np.int64)
    base[row], block[row] = table.column("base").to_numpy(), table.column("block").to_numpy()
    shares = np.repeat(base[:, None], len(terms), axis=1)
    shares[entry_row, column] = entries.field("share").to_numpy()
    absent = table.column("terms")[0].as_py() if part == 0 else 0
    left, right, values = [], [], []
    for i in np.flatnonzero(block == first).tolist():
        others = np.flatnonzero(block == second)
        others = others[others > i] if first == second else others
        apart = np.abs(base[others] - base[i])
        values.append(np.abs(shares[others] - shares[i]).sum(axis=1) + (absent - len(terms)) * apart)
        left += [sources[i]] * len(others)
        right += sources[others].tolist()
    return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * len(left), pa.string()), "left": pa.array(left, pa.string()),
                     "right": pa.array(right, pa.string()), "value": pa.array(np.concatenate([[], *values]).astype(np.int64))})


def source_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: the distance of each source
    of a language from each other one.

    ``groups`` has ``lang``, ``source``, the number of ``terms`` kept for the
    language and the ``base`` share of a term that the group doesn't hold;
    ``shares`` the ``share`` of each ``term_id`` that it holds."""
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / GROUP_BLOCK).alias("blocks"), F.ceil(F.max("terms") / TERM_BLOCK).alias("parts"))
    placed = groups.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
    entry = F.struct("term_id", "share")
    slices = (shares.join(placed, ["lang", "source"]).withColumn("part", F.pmod(F.xxhash64("term_id"), "parts"))
              .groupBy("lang", "source", "terms", "base", "block", "blocks", "part").agg(F.collect_list(entry).alias("shares")))
    # Every group takes part in all its cells, also in those whose terms it doesn't hold.
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("parts", F.lit(1)) - 1)).alias("part")
    empty = F.array().cast(slices.schema["shares"].dataType)
    slices = slices.unionByName(placed.select(*[c for c in placed.columns if c != "parts"], parts, empty.alias("shares")))
    cells = slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "lang", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "part",
        "block", "source", "terms", "base", "shares")
    partial = cells.groupBy("lang", "first", "second", "part").applyInArrow(cell_distances, "lang string, left string, right string, value long")
    whole = partial.groupBy("lang", "left", "right").agg(F.sum("value").alias("value"))
    sides = F.array(F.struct(F.col("left").alias("source"), F.col("right").alias("item")), F.struct(F.col("right").alias("source"), F.col("left").alias("item")))
    return whole.select("lang", F.explode(sides).alias("side"), "value").select("lang", "side.*", "value")


def divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of what sets
    each source apart.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in
    lower case.  A language keeps terms found in at least ``min_documents`` of
    its rows.  Part ``pair`` has the distance from every other source of the
    language (0 if no term is kept), part ``term`` the ``top_terms`` terms whose
    share is furthest above the language's.  Null texts, languages and sources
    count as empty; repeated rows count each time.  No rows give no rows, and
    other columns are not read."""
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.select(text_of("lang").alias("lang"), text_of("source").alias("source"), text_of().alias("text"))
    counts = materialize(docs.mapInArrow(count_terms, "lang string, source string, term string, n long, documents long")
                         .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "term-counts")
    # Written before it is read, so the numbers of terms hold.
    kept = materialize(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                       .where(F.col("documents") >= min_documents).drop("documents")
                       .withColumn("term_id", F.monotonically_increasing_id()), "kept-terms")
    used = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "term_id", "n", "lang_n")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
        .withColumns({name: F.coalesce(name, F.lit(0).cast("long")) for name in ("terms", "lang_total", "total")})
        .withColumn("base", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)), "source-groups")
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "term_id", share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    pairs = source_distances(groups.select("lang", "source", "terms", "base"), shares.select("lang", "source", "term_id", "share"))
    above = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    order = ("lang", "source", "part", "item", "value", "rank")
    return (pairs.select("*", F.lit("pair").alias("part"), rank.alias("rank")).select(*order)
            .unionByName(above.select("*", F.lit("term").alias("part"), rank.alias("rank")).where(F.col("rank") <= top_terms).select(*order)))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sets the sources of each language of the corpus apart."""
    return divergence(read_corpus_table(spark, data_dir, "documents"))
