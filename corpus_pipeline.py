"""The corpus pipeline: from raw documents to token ids.

Each stage takes the documents that the stage before it kept and returns those
it keeps, with the columns of the documents table; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.line_dedup import drop_shared_lines
from strideline.llm.mixing import TARGET_WEIGHTS, corpus_domain, mix
from strideline.llm.sentencepiece_bpe import encode, model_path
from strideline.llm.simhash import near_duplicates
from strideline.llm.tables import read_corpus_table
from strideline.llm.toxicity import corpus_lexicon, toxicity
from strideline.sources.sinks import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned lexicon doesn't call toxic.  Those without text stay."""
    return docs.where(toxicity(F.col("text"), corpus_lexicon(spark, sf_dir)) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share.  A null text becomes an empty one."""
    return drop_shared_lines(docs, carry=("lang", "source")).select(
        "doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each near-duplicate class.

    Rows that share an id are one document.  Rows without an id are in no class and stay."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix, once for each epoch that reads them."""
    mixed = mix(docs.withColumn("document", F.struct(*docs.columns)), corpus_domain(), TARGET_WEIGHTS, carry=("document",))
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("epochs").cast("int")))).select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; one without text has the end id only."""
    return encode(docs, model_path()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written before the next reads it."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
