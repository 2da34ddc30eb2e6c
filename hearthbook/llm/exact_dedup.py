"""Exact deduplication: equal texts are grouped by content hash and verified by their bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import without


def normalized_text(text: str = "text") -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     content_hash=F.md5) -> DataFrame:
    """For each document the one that stands for its text: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are grouped by a 128-bit hash together with the normalised text itself, so two texts
    that share a hash stay apart because their bytes differ. Spark combines equal texts on each
    partition first: of a text held by a third of all documents, every task sends one copy.
    What is joined back to the documents is narrow, and only groups of two or more take part, so
    a hot group can be split among tasks.

    The smallest doc_id of a group stays. Null and empty texts are equal. Rows that repeat a
    doc_id count one by one in group_size, and stay if their id does. A null doc_id is never
    chosen while the group has another. An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalized_text(text).alias("_text"))
    groups = (rows.groupBy(content_hash(F.col("_text")).alias("_hash"), "_text")
              .agg(F.min("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
              .where(F.col("_size") > 1)
              .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "_keep", "_size"))
    marked = rows.select("doc_id", content_hash(F.col("_text")).alias("_hash"),
                         F.sha2("_text", 256).alias("text_sha256"))
    joined = marked.join(groups, ["_hash", "text_sha256"], "left")
    alone = F.col("_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("_keep"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("_size", F.lit(1)).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay, with all their columns; one without an id always stays."""
    return without(docs, duplicate_groups(docs, text, doc_id).where(~F.col("kept")), doc_id)
