"""Mixing a corpus to target weights, by budgets that flow down a tree.

The tree has the levels domain, language and source.  Every node shares its
token budget among its children by weight.  A child that has fewer tokens than
its share, however often it may be repeated, takes what it has; the rest goes to
its siblings first, and only what none of them can take is felt one level up.
A leaf spends its budget on whole epochs and then on the beginning of one more,
in an order that the seed and the epoch fix.  All work uses built-in column
expressions, and documents are matched with their leaf's cut, never sorted whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from .tables import ASCII_SPACE, read_corpus_table, text_of

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 3
SEED = 17
BITS = 10  # bits of the order that each search step fixes
STEPS = 3

#: Target weights of the corpus: (level, name) to weight; names not listed weigh 1.
TARGET_WEIGHTS = {("domain", "crawl"): 1.0, ("domain", "curated"): 2.0, ("lang", "en"): 3.0, ("lang", "de"): 1.5, ("lang", "fr"): 1.5}
CRAWL_SOURCES = ("src0",)


def token_count(text: Column) -> Column:
    """Number of words, the unit of all budgets."""
    return F.greatest(F.size(F.split(F.regexp_replace(text, f"^{ASCII_SPACE}+", ""), f"{ASCII_SPACE}+")).cast("long")
                      - F.when(text.rlike(f"{ASCII_SPACE}$") | (F.length(text) == 0), 1).otherwise(0), F.lit(0))


def leaf_budgets(leaves: DataFrame, weights: dict[tuple[str, str], float], total: Column, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the ``budget`` of each leaf.

    ``total`` is the budget of the root, cut to ``max_epochs`` times all tokens."""
    table = leaves.withColumn("capacity", F.col("tokens") * max_epochs).withColumn("budget", F.least(
        total.cast("double"), F.sum("capacity").over(Window.partitionBy(F.lit(1))).cast("double")))
    for depth, level in enumerate(LEVELS):
        parent = list(LEVELS[:depth])
        nodes = table.groupBy(*parent, level).agg(F.sum("capacity").cast("double").alias("room"), F.first("budget").alias("budget"))
        listed = {name: weight for (at, name), weight in weights.items() if at == level}
        weight = reduce(lambda c, kv: c.when(F.col(level) == kv[0], F.lit(float(kv[1]))), listed.items(), F.when(F.lit(False), 1.0)).otherwise(1.0)
        nodes = nodes.withColumn("weight", weight).withColumn("full_at", F.col("room") / F.col("weight"))
        # Children fill up in the order of room for each unit of weight.  Once
        # one takes its whole share, so do all after it.
        order = Window.partitionBy(*(parent or [F.lit(1)])).orderBy("full_at", level)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        after = order.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
        nodes = nodes.withColumn("share", left / F.sum("weight").over(after))
        nodes = nodes.withColumn("open", F.first(F.when(F.col("share") < F.col("full_at"), F.col("share")), ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, 0)))
        granted = nodes.select(*parent, level, F.coalesce(F.least("room", F.col("open") * F.col("weight")), "room").alias("granted"))
        table = table.join(granted, [*parent, level]).withColumn("budget", F.col("granted")).drop("granted")
    return table.drop("capacity")


def _order(epoch: Column, seed: int) -> Column:
    """A document's place (30 bits) in the epoch's order."""
    return F.pmod(F.xxhash64("doc_id", epoch, F.lit(seed)), F.lit(1 << BITS * STEPS))


def prefix_cuts(tokens: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """For each leaf its whole ``epochs`` and the place ``cut`` where its last,
    partial epoch ends: documents before it fit into what is left of the budget.

    The cut is found by halving the order into 1,024 ranges three times; only
    sums for ranges are grouped, so a leaf of any size needs no sort."""
    cuts = budgets.select(*LEVELS, F.floor(F.col("budget") / F.greatest("tokens", F.lit(1))).cast("long").alias("epochs"),
                          (F.col("budget") - F.floor(F.col("budget") / F.greatest("tokens", F.lit(1))) * F.col("tokens")).alias("left"),
                          F.lit(0).cast("long").alias("cut"))
    for step in range(STEPS):
        width = 1 << BITS * (STEPS - 1 - step)
        cuts = materialize(cuts, "mix-cuts")
        place = tokens.join(cuts, list(LEVELS)).withColumn("at", _order(F.col("epochs"), seed)).where(
            (F.col("at") >= F.col("cut")) & (F.col("at") < F.col("cut") + (width << BITS)))
        ranges = place.groupBy(*LEVELS, "cut", "left", F.floor((F.col("at") - F.col("cut")) / width).alias("range")).agg(F.sum("n").alias("n"))
        so_far = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("range"))
        # The first range that no longer fits is searched further.
        over = (ranges.withColumn("so_far", so_far).where("so_far > left").groupBy(*LEVELS)
                .agg(F.min(F.struct("range", (F.col("so_far") - F.col("n")).alias("used"))).alias("stop")))
        cuts = cuts.join(over, list(LEVELS), "left").select(
            *LEVELS, "epochs", F.when(F.col("stop").isNull(), F.lit(-1.0)).otherwise(F.col("left") - F.col("stop.used")).alias("left"),
            F.when(F.col("stop").isNull(), F.col("cut") + (width << BITS)).otherwise(F.col("cut") + F.col("stop.range") * width).alias("cut"))
        cuts = cuts.withColumn("left", F.when(F.col("left") < 0, F.lit(float("inf"))).otherwise(F.col("left")))
    return materialize(cuts.select(*LEVELS, "epochs", "cut"), "mix-cuts")


def mix(documents: DataFrame, domain: Column, weights: dict[tuple[str, str], float], budget_share: float = 1.0,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED, carry: tuple[str, ...] = ()) -> DataFrame:
    """The documents of the mix: ``doc_id``, ``domain``, ``lang``, ``source``,
    ``n_tokens`` and ``epochs``, how many times the document is read (1 or more),
    and the columns named in ``carry``.

    The budget is ``budget_share`` of all tokens.  A null level is a group of its
    own, named ``unknown``.  Documents without words cost nothing; they are read
    once in each epoch that is begun.  Repeated rows are rows of their own but
    share their place in the order."""
    rows = documents.select(
        "doc_id", F.coalesce(domain, F.lit("unknown")).alias("domain"), F.coalesce("lang", F.lit("unknown")).alias("lang"),
        F.coalesce("source", F.lit("unknown")).alias("source"), token_count(text_of()).alias("n"), *carry)
    tokens = materialize(rows.drop(*carry), "mix-tokens")
    leaves = tokens.groupBy(*LEVELS).agg(F.sum("n").alias("tokens"))
    total = F.sum("tokens").over(Window.partitionBy(F.lit(1))) * budget_share
    budgets = materialize(leaf_budgets(leaves.withColumn("total", total), weights, F.col("total"), max_epochs), "mix-budgets")
    cuts = prefix_cuts(tokens, budgets, seed)
    read = F.col("epochs") + (_order(F.col("epochs"), seed) < F.col("cut")).cast("long")
    return (rows if carry else tokens).join(cuts, list(LEVELS)).select(
        "doc_id", *LEVELS, F.col("n").alias("n_tokens"), read.alias("epochs"), *carry).where("epochs > 0")


def corpus_domain() -> Column:
    """Sources filled by the crawler form one domain, all others the curated one."""
    return F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").when(F.col("source").isNotNull(), "curated")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed to its target weights, as many tokens as it has."""
    return mix(read_corpus_table(spark, data_dir, "documents"), corpus_domain(), TARGET_WEIGHTS)
