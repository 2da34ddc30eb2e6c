"""From raw documents to a training mix: drop toxic texts, copies, near copies and benchmark
passages, then mix the sources to their target weights.

Each stage takes the documents that the one before it kept, written as Parquet and read again,
and returns documents with the same columns; the last adds `epoch` and `take_words`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import decontamination, exact_dedup, mixing, similarity_join, toxicity
from hearthbook.llm.jobs import MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS, TOXIC_FROM
from hearthbook.llm.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train on the labelled documents, save for the held-out quarter, and drop what scores as toxic."""
    trained = ~toxicity.is_held_out(F.col("doc_id"))
    model = toxicity.train_toxicity(docs.where(trained), read_table(spark, folder, "labels").where(trained))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).drop("toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that share 80 % of their five-word shingles, keep the document with the smallest id."""
    return similarity_join.drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents up to its budget, some of them twice."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored in the shared folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
