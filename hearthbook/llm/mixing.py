"""Mixing sources to target weights: a hash-random order within each source, cut at its budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents in one slice of a source's random order: the unit that one window task sorts.
SLICE_ROWS = 20_000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Each source's target: `share` of all words, divided by weight, none above max_epochs times its size.

    `totals` has one row per source (source, source_size, n_docs). Weights are dealt in the
    order of the source names by code point, null last, and repeat. What a full source can't
    take is shared again by weight, which means that all others stand at one level:
    target = min(cap, level * weight). Sorted by cap / weight, the full sources come first, so
    running sums find the level. The table has one row per source, so this needs one small task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    by_level = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rows = (totals.withColumn("_weight", weight)
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_full_at", F.col("_cap") / F.col("_weight"))
            .withColumn("_goal", F.least(F.sum("source_size").over(everything) * F.lit(float(share)),
                                         F.sum("_cap").over(everything)))
            .withColumn("_capped", F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
            .withColumn("_open", F.sum("_weight").over(everything)
                        - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
            .withColumn("_level", (F.col("_goal") - F.col("_capped")) / F.col("_open")))
    # The level is the one found at the first source that doesn't fill up.
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everything)
    target = F.least(F.col("_cap"), F.coalesce(level["_level"] * F.col("_weight"), F.col("_cap")))
    return rows.select("source", "source_size", "n_docs", target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_epochs: float = 1.0,
                seed: int = 0, text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """How many words the mix takes of each document: doc_id, source, size, source_size, target, taken.

    Every document gets a random key from a hash of its id, so reruns agree. A source's key range
    is cut into slices of about SLICE_ROWS documents; sums per slice, added up over the slices,
    tell where each slice begins in the source's word count, and a window inside the slice does
    the rest. A source with a third of all documents is thus spread over many tasks, and only ids
    and sizes are shuffled. The mix takes whole rounds of a source while they fit, and then the
    documents from the front of the random order up to the budget; of the last one it takes the
    words that are left, so a source gives its target to the word.

    Null and empty texts have size 0 and give nothing. Documents without a source form a source
    of their own. Rows that repeat a doc_id count one by one. An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"))
    key = F.xxhash64(F.col("doc_id"), F.lit(seed))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(totals, weights, share, max_epochs)
    slices = F.ceil(F.col("n_docs") / F.lit(SLICE_ROWS))
    same = F.col("source").eqNullSafe(F.col("_source"))
    dealt = (rows.join(targets.withColumnRenamed("source", "_source"), same, "left").drop("_source")
             .withColumn("_key", key)
             .withColumn("_slice", F.floor((F.col("_key") / F.lit(2.0 ** 64) + F.lit(0.5)) * slices)))
    sums = dealt.groupBy("source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("_source"), F.col("_slice").alias("_at"),
                         F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy("source", "_slice").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumn("_before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(starts, same & (F.col("_slice") == F.col("_at"))))
    budget = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    left = budget - rounds * F.col("source_size") - F.col("_start") - F.col("_before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The mixed corpus: a document's row once per time it is taken, with `epoch` and `take_words`,
    the number of its words that this pass takes (all but in the one document where a budget ends)."""
    taken = (mix.where(F.col("taken") > 0).groupBy(F.col("doc_id").alias("_taken_id"))
             .agg(F.max("size").alias("_size"), F.max("taken").alias("_taken")))
    passes = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))
    rows = docs.join(taken, F.col(doc_id).eqNullSafe(F.col("_taken_id"))).withColumn("epoch", F.explode(passes))
    words = F.least(F.col("_size"), F.col("_taken") - (F.col("epoch") - 1) * F.col("_size"))
    return rows.withColumn("take_words", words).drop("_taken_id", "_size", "_taken")
