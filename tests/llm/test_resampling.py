"""Importance resampling against a plain version that works text by text; texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from hearthbook.llm import jobs, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_resample(docs, target):
    """Of (doc_id, text) rows: {doc_id: (n_features, weight, score, rank)}."""
    bucket = lambda feature: crc32(feature.encode()) % 10_000
    s, t = [Counter(bucket(f) for text in texts for f in plain_features(text)[1]) for texts in ([d[1] for d in docs], target)]
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
    out, keys = {}, []
    for doc_id, text in docs:
        n_words, features = plain_features(text)
        weight = sum(gain(bucket(f)) for f in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(features), weight, score, None]
        if n_words >= 20:
            keys.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(keys)[:25 * len(keys) // 100], 1):
        out[doc_id][3] = rank
    return {doc_id: tuple(values) for doc_id, values in out.items()}


def made_up_texts(n):
    draw = random.Random(3)
    words = ["the", "Energy", "año", "x1", "of", "heat", "straße", "A", "plan", "日本"]
    texts = [" ".join(draw.choices(words[k % 4:], k=draw.choice([3, 19, 20, 21, 60]))) for k in range(n)]
    return texts + [None, "", "...", "one", " ".join(words * 40), texts[0]]


def test_draw_equals_the_plain_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    docs = [(k * 31 % 997, text) for k, text in enumerate(made_up_texts(300))]
    target = ["Energy of heat", "heat plan 日本 año", None]
    spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, rank int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(str(k), text) for k, text in enumerate(target)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in jobs.target_resampling(spark, str(tmp_path)).collect()}
    assert found == plain_resample(docs, target)


@pytest.mark.parametrize("values", [[5], [3] * 50, list(range(-40, 60)), [random.Random(1).randrange(30) for _ in range(500)]])
def test_kth_highest(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long").repartition(7)
    for k in {1, 2, len(values) // 3, len(values)} - {0}:
        if k <= len(values):
            assert resampling.kth_highest(rows, "v", k) == sorted(values, reverse=True)[k - 1]


def test_rows_without_ids_and_repeated_rows_are_drawn_one_by_one(spark):
    text = " ".join(["word"] * 30)
    docs = spark.createDataFrame([("a", text)] * 6 + [(None, text)] * 2, "doc_id string, text string")
    found = resampling.resample(docs, docs.limit(0), percent=50).collect()
    assert len(found) == 8 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
    assert resampling.resample(docs.limit(0), docs).count() == 0
