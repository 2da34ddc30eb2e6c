"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Non-negative positive-unlabelled learning (Kiryo et al., 2017): unlabelled text is a mixture of
toxic and clean text, so its loss as clean text, less the part that its toxic share explains,
estimates the loss on clean text. That loss can't be negative, so training ignores the estimate
where it falls below zero by more than sampling explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hearthbook.llm.words import find_words, mix, pieces, prefix_hashes

FEATURE_BITS = 22
PREFIX_BYTES = 4
#: All ASCII but digits and letters parts words.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of hashed words and word beginnings (sorted `features`), and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first, last, document, feature) for runs of documents: each word and its first bytes, hashed."""
    for piece in pieces(column):
        words = find_words(piece.data, piece.offsets, NOT_ALPHANUMERIC)
        doc = np.repeat(np.arange(piece.last - piece.first), np.diff(words.bounds))
        starts = prefix_hashes(piece.data, words, PREFIX_BYTES)
        both = np.concatenate([words.hashes, mix(starts + np.uint64(1))]) >> np.uint64(64 - FEATURE_BITS)
        yield piece.first, piece.last, np.concatenate([doc, doc]), both.astype(np.int64)


def _distinct(doc: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pair = np.unique((doc << FEATURE_BITS) | feature)
    return pair >> FEATURE_BITS, pair & ((1 << FEATURE_BITS) - 1)


def lowest_share(part: np.ndarray, whole: np.ndarray, deviations: float) -> np.ndarray:
    """The lower end of Wilson's interval for a share of which `part` of `whole` were seen."""
    whole = np.maximum(whole, 1e-9)
    share, z = part / whole, deviations ** 2 / whole
    return (share + z / 2 - np.sqrt(z * (share * (1 - share) + z / 4))) / (1 + z)


def _places(texts: list[np.ndarray], features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted `features` the texts have: text numbers, and places among the features."""
    if len(features) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = []
    for text in texts:
        at = np.searchsorted(features, text)
        found.append(at[features[np.minimum(at, len(features) - 1)] == text])
    return np.repeat(np.arange(len(texts)), [len(at) for at in found]), np.concatenate(found)


def fit_nnpu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 400,
             rate: float = 0.1, penalty: float = 3e-4, slack: float = 0.05, min_purity: float = 0.5,
             deviations: float = 1.64) -> ToxicityModel:
    """A logistic classifier over sets of features, trained on the non-negative risk.

    `prior` is the toxic share of unlabelled text. A feature gets a weight if it occurs in
    two toxic texts and if more than min_purity of its unlabelled texts are toxic by that share, even at the
    lower end of what so few texts can tell (`deviations` standard deviations; 1.64 stand for 95 %). So
    the more labels there are, the smaller a language or group of words can be and still count. Weights
    are 0 or more and pay `penalty`, or what one toxic text weighs if that is less. Training stops lowering the risk on clean text once it is under -slack.
    Without toxic texts the model scores every text near 0.
    """
    prior = min(max(prior, 1e-3), 0.999)
    base = float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -10.0)
    # Only features of two toxic texts can get a weight, so the unlabelled texts are searched for no others.
    features, in_positive = np.unique(np.concatenate(positive), return_counts=True)
    features, in_positive = features[in_positive >= 2], in_positive[in_positive >= 2]
    in_unlabelled = np.bincount(_places(unlabelled, features)[1], minlength=len(features))
    toxic = prior * len(unlabelled) / len(positive) * in_positive
    features = features[lowest_share(toxic, np.maximum(in_unlabelled, toxic), deviations) >= min_purity]
    penalty = min(penalty, prior / len(positive))
    p_text, p_at = _places(positive, features)
    u_text, u_at = _places(unlabelled, features)
    weights, bias = np.zeros(len(features)), base
    m, v = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, rounds + 1):
        zp = bias + np.bincount(p_text, weights[p_at], len(positive))
        zu = bias + np.bincount(u_text, weights[u_at], len(unlabelled))
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        gp = -prior * (1 - sigmoid(zp)) / len(positive)
        gu = np.zeros(len(unlabelled))
        if clean_risk >= -slack:
            gp = gp - prior * sigmoid(zp) / len(positive)
            gu = sigmoid(zu) / len(unlabelled)
        g = np.append(np.bincount(p_at, gp[p_text], len(features)) + np.bincount(u_at, gu[u_text], len(features))
                      + penalty * (weights > 0), gp.sum() + gu.sum())
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = np.maximum(weights - move[:-1], 0), bias - move[-1]
    return ToxicityModel(features[weights != 0], weights[weights != 0], float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_unlabelled: int = 12000,
                   text: str = "text", doc_id: str = "doc_id", seed: int = 0) -> ToxicityModel:
    """Train on up to max_toxic texts that `labels` (doc_id, toxic) marks, and on about
    max_unlabelled texts of `docs` whatever their label; both are chosen by a hash of their id.

    The share of toxic texts is taken from all labelled rows. Texts become sets of hashed features
    where they lie; only these sets, of a number bounded by the two parameters, reach the driver.
    Null labels and ids are left out.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col(doc_id).isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    draw = lambda column: F.xxhash64(column, F.lit(seed))
    toxic = (known.where(F.col("toxic") == 1).select(F.col(doc_id).alias("_toxic_id")).distinct()
             .orderBy(draw(F.col("_toxic_id"))).limit(max_toxic).withColumn("_toxic", F.lit(True)))
    share = min(1.0, max_unlabelled / max(docs.count(), 1))
    chosen = (docs.join(F.broadcast(toxic), F.col(doc_id) == F.col("_toxic_id"), "left")
              .withColumn("_draw", draw(F.col(doc_id)) / F.lit(2.0 ** 64) + F.lit(0.5))
              .withColumn("_toxic", F.coalesce("_toxic", F.lit(False)))
              .where(F.col("_toxic") | (F.col("_draw") < share))
              .select("_toxic", (F.col("_draw") < share).alias("_unlabelled"), F.col(text).alias("_text")))

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, doc, feature in text_features(batch.column(2)):
                doc, feature = _distinct(doc, feature)
                ends = np.searchsorted(doc, np.arange(last - first + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], batch.column(1)[first:last], sets], ["toxic", "unlabelled", "features"])

    sets = chosen.mapInArrow(featurise, "toxic boolean, unlabelled boolean, features array<int>").toArrow()
    toxic_row, unlabelled_row = sets["toxic"].to_numpy(), sets["unlabelled"].to_numpy()
    features = [np.asarray(x.values) for x in sets["features"]]
    return fit_nnpu([f for f, use in zip(features, toxic_row) if use],
                    [f for f, use in zip(features, unlabelled_row) if use], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """All columns of `docs` and `toxicity`, the chance between 0 and 1 that the whole text is toxic.

    Null and empty texts get the score of a text without any known word.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        weight = np.zeros(1 << FEATURE_BITS, np.float32)
        weight[known.features] = known.weights
        for batch in batches:
            scores = np.full(len(batch), known.bias)
            for first, last, doc, feature in text_features(batch.column(at)):
                speaks = weight[feature] != 0
                doc, feature = _distinct(doc[speaks], feature[speaks])
                scores[first:last] += np.bincount(doc, weight[feature], last - first)
            scores = 1 / (1 + np.exp(-np.clip(scores, -40, 40)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("toxicity", DoubleType())]))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, kept out of training so that scores can be measured on it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
