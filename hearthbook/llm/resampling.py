"""Importance resampling: draw the documents that look most like a target collection, with some chance.

Words and word pairs are hashed into buckets; how much more frequent a bucket is in the target than
in the corpus gives its gain. A document's weight is its mean gain. With Gumbel noise added, the
highest scores are a random draw without replacement in which likelier documents come first.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import numbered, stored

#: ASCII letters and digits and all other characters beyond ASCII, as UTF-8 bytes in lower case.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NO_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
#: Long texts are hashed in pieces of about this many bytes.
PIECE_BYTES = 1_000_000


def text_features(text: bytes, width: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text its number of words, and the buckets of all runs of 1 to `width` words that end in it."""
    text, start, before = text.lower(), 0, []
    while start < len(text):
        border = NO_WORD.search(text, start + PIECE_BYTES)
        end = border.start() if border else len(text)
        words = before + WORD.findall(text, start, end)
        hashes, found = list(map(crc32, words)), []
        for longer in range(1, width + 1):
            found += hashes[max(len(before) - longer + 1, 0):]
            # The CRC of "a b" goes on from that of "a", then from that of the space.
            hashes = list(map(crc32, words[longer:], map(crc32, repeat(b" "), hashes)))
        yield len(words) - len(before), np.array(found, np.int64) % buckets
        before = words[max(len(words) - width + 1, 0):] if width > 1 else []
        start = end


def _texts(batch: pa.RecordBatch) -> Iterable[bytes]:
    return (value.as_py() or b"" for value in batch.column("text").cast(pa.large_binary()))


def bucket_counts(docs: DataFrame, text: str, width: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts. Each task sends at most one count per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in _texts(batch):
                for _, found in text_features(value, width, buckets):
                    total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in rows.toLocalIterator():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus, one added to every count."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(rows: DataFrame, gains: np.ndarray, width: int) -> DataFrame:
    """Replace `text` by n_words, n_features and weight, the floored mean gain of the features."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.int64)
            for k, value in enumerate(_texts(batch)):
                for words, found in text_features(value, width, len(gains)):
                    out[:, k] += words, len(found), gains[found].sum()
            weight = np.where(out[1] > 0, out[2] // np.maximum(out[1], 1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (out[0], out[1], weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends only on the id and the seed."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def _weighted_median(medians: pd.Series, sizes: pd.Series) -> int:
    order = np.argsort(medians.to_numpy(), kind="stable")
    reached = np.cumsum(sizes.to_numpy()[order])
    return int(medians.to_numpy()[order[np.searchsorted(reached, reached[-1] / 2)]])


def kth_highest(rows: DataFrame, column: str, k: int) -> int:
    """The k-th highest value of a whole-number column without nulls, found without sorting the table.

    Every partition tells the median of its values that are still in question and how many these are.
    At least a quarter of all values lie on either side of the medians' weighted median, so counting on
    which side the k-th value is discards that share in each pass. Only one row per partition goes to the driver.
    """
    low, high, pivot, higher = -math.inf, math.inf, None, 0
    while True:
        def summarise(batches: Iterator[pa.RecordBatch], low=low, high=high, pivot=pivot) -> Iterator[pa.RecordBatch]:
            parts = [batch.column(0).to_numpy() for batch in batches]
            values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
            values = values[(values > low) & (values < high)]
            sides = (values, values[:0]) if pivot is None else (values[values > pivot], values[values < pivot])
            middle = [int(np.partition(side, len(side) // 2)[len(side) // 2]) if len(side) else 0 for side in sides]
            counts = [len(sides[0]), middle[0], len(sides[1]), middle[1], len(values)]
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()) for n in counts],
                                             ["n_above", "above", "n_below", "below", "n"])

        found = (rows.select(F.col(column).cast("long")).mapInArrow(summarise, "n_above long, above long, n_below long, below long, n long")
                 .where("n > 0").toPandas())
        above, below = found[found.n_above > 0], found[found.n_below > 0]
        reached = higher + above.n_above.sum()
        if pivot is None:
            pivot = _weighted_median(above.above, above.n_above)
        elif k <= reached:
            low, pivot = pivot, _weighted_median(above.above, above.n_above)
        elif k <= higher + found.n.sum() - below.n_below.sum():
            return pivot
        else:
            higher += found.n.sum() - below.n_below.sum()
            high, pivot = pivot, _weighted_median(below.below, below.n_below)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, width: int = 2, buckets: int = 10_000,
             seed: int = 7, text: str = "text", doc_id: str = "doc_id", target_text: str = "text") -> DataFrame:
    """Draw `percent` of the documents with at least `min_words` words, the likeliest in the target first.

    Returns for every document doc_id, n_words, n_features, weight, score and rank, its place in the draw,
    null if it isn't drawn. All texts are counted whole, and what the tasks share is one array of `buckets`
    gains. The lowest score drawn is found by counting; only documents from that score on are sorted, over
    all tasks. Equal scores go by the smaller id, null last.

    Null texts and those without a word have weight 0 and aren't drawn. Rows that repeat an id count one by
    one. Reruns agree. An empty table gives an empty result; an empty target leaves the weights to rarity.
    """
    gains = bucket_gains(bucket_counts(docs, text, width, buckets), bucket_counts(target, target_text, width, buckets))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scored = stored(weigh_documents(rows, gains, width)
                    .withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "resampling-scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    size = percent * eligible.count() // 100
    if size == 0:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cutoff = kth_highest(eligible, "score", size)
    near = (F.col("n_words") >= min_words) & (F.col("score") >= cutoff)
    order = (F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("weight"), F.col("n_features"), F.col("n_words"))
    placed = numbered(scored.where(near), *order)
    rank = F.when(F.col("position") < size, F.col("position") + 1)
    return placed.withColumn("rank", rank).drop("position").unionByName(scored.where(~near).withColumn("rank", F.lit(None).cast("long")))
