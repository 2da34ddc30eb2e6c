"""Language of web pages: text, markup, address and host weighed together by Bayes' rule.

The text gives a likelihood for each language from letter triples. What a page declares, the parts
of its address and its host each add evidence, as far as they have proved to go with a language
across all pages. These counts are grouped sums of the text's verdicts, so nobody has to list which
domain ending or path means which language.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.extraction import MARKUP
from hearthbook.llm.tables import stored
from hearthbook.llm.url_rules import url_host, url_path
from hearthbook.llm.words import pieces

TRIPLE_BITS = 14
#: Triples overlap and repeat, so each counts as this part of an independent observation.
TEXT_WEIGHT = 0.2


class TripleModel(NamedTuple):
    languages: list[str]
    log_odds: np.ndarray


def letter_triples(data: np.ndarray) -> np.ndarray:
    """The hashed triple of letters that begins at each byte; all but letters counts as a gap."""
    code = np.where(((data >= 65) & (data <= 90)), data + 32, data).astype(np.uint32)
    code[(code < 97) | ((code > 122) & (code < 128))] = 0
    padded = np.concatenate([code, np.zeros(2, np.uint32)])
    packed = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    return ((packed * np.uint32(2654435761)) >> np.uint32(32 - TRIPLE_BITS)).astype(np.int64)


def train_triples(docs: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.5) -> TripleModel:
    """Counts letter triples of all texts by language; each task sends one sum per language and triple."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            own = np.array(batch.column(0).to_pylist(), object)
            for piece in pieces(batch.column(1)):
                triples = letter_triples(piece.data)
                languages, which = np.unique(own[piece.first:piece.last].astype(str), return_inverse=True)
                cell = (np.repeat(which, np.diff(piece.offsets)) << TRIPLE_BITS) | triples
                counts = np.bincount(cell, minlength=len(languages) << TRIPLE_BITS).reshape(len(languages), -1)
                for name, row in zip(languages, counts):
                    sums[name] = sums.get(name, 0) + row
        for name, row in sums.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(row[seen])],
                                             ["language", "triple", "n"])

    rows = docs.select(F.col(language).alias("language"), F.col(text).alias("text")).dropna()
    sums = rows.mapInArrow(count, "language string, triple long, n long").groupBy("language", "triple").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums["language"].to_pylist()))
    counts = np.full((len(languages), 1 << TRIPLE_BITS), smoothing)
    place = {name: k for k, name in enumerate(languages)}
    counts[[place[x] for x in sums["language"].to_pylist()], sums["triple"].to_numpy()] += sums["n"].to_numpy()
    log = np.log(counts / counts.sum(axis=1, keepdims=True))
    return TripleModel(languages, (log - log.mean(axis=0, keepdims=True)).astype(np.float32) if languages else log)


def _visible(page: str | None) -> str:
    return html.unescape(MARKUP.sub(" ", page or ""))


def text_evidence(pages: DataFrame, model: TripleModel, page_id: str = "page_id", url: str = "url",
                  html_column: str = "html") -> DataFrame:
    """Per page its address parts, its declared language, and the text's log-likelihood by language."""
    shared = pages.sparkSession.sparkContext.broadcast(model.log_odds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for whole in batches:
            for first in range(0, len(whole), 512):
                batch = whole[first:first + 512]
                texts = pa.array([_visible(p.as_py()) for p in batch.column(batch.num_columns - 1)], pa.string())
                scores = np.zeros((len(batch), len(table)))
                for piece in pieces(texts):
                    triples = letter_triples(piece.data)
                    for k, row in enumerate(table):
                        total = np.concatenate([[0.0], np.cumsum(row[triples], dtype=np.float64)])
                        scores[piece.first:piece.last, k] = np.diff(total[piece.offsets])
                ends = np.arange(len(batch) + 1, dtype=np.int32) * len(table)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel() * TEXT_WEIGHT))],
                    [*batch.schema.names[:-1], "text_score"])

    declared = F.lower(F.regexp_extract(html_column, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = (pages.withColumn("_host", url_host(url)).withColumn("_path", url_path(url))
            .select(F.col(page_id).alias("page_id"), F.col("_host").alias("host"),
                    F.regexp_extract("_host", r"[^.]+\.[^.]+$", 0).alias("domain"),
                    F.concat_ws("/", F.regexp_extract("_host", r"[^.]+$", 0), F.regexp_extract("_path", r"^/([a-z]{2})(?:[-_/]|$)", 1)).alias("address"),
                    F.coalesce(declared, F.lit("")).alias("declared"), F.col(html_column).alias("html")))
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"page_id {kind}, host string, domain string, address string, declared string, text_score array<double>")


def _shares(logs: list[Column]) -> list[Column]:
    """Probabilities from log scores."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    total = sum((F.exp(x - top) for x in logs), F.lit(0.0))
    return [F.exp(x - top) / total for x in logs]


def identify_languages(pages: DataFrame, docs: DataFrame, smoothing: float = 10.0) -> DataFrame:
    """The language of each page: page_id, lang, probability, text_lang, declared.

    `docs` (text, lang) teach the triples; `pages` have page_id, url and html. Each host's share of a
    language is smoothed towards its domain's, and that towards the share among all pages, by
    `smoothing` pages. A page's own text isn't counted twice: its verdict is taken out of the sums that judge it.
    Null and empty pages are judged by their address and host. Without any text to learn from, lang is null.
    """
    model = train_triples(docs)
    languages = model.languages
    if not languages:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_lang"), F.lit(None).cast("string").alias("declared"))
    each = range(len(languages))
    seen = text_evidence(pages, model)
    own = _shares([F.col("text_score")[k] for k in each])
    seen = stored(seen.select("*", *[p.alias(f"p{k}") for k, p in zip(each, own)]), "language-evidence")
    everywhere = seen.agg(*[F.sum(f"p{k}") for k in each]).first()
    rows = seen.withColumns({f"all_{k}": F.lit(everywhere[k] or 0.0) for k in each})
    for name in ("host", "domain", "address", "declared"):
        sums = seen.groupBy(name).agg(*[F.sum(f"p{k}").alias(f"{name}_{k}") for k in each])
        rows = rows.join(sums, name)
    less_own = lambda name, k: F.greatest(F.col(f"{name}_{k}") - F.col(f"p{k}"), F.lit(0.0))
    total = lambda name: sum((less_own(name, k) for k in each), F.lit(0.0))
    scores = []
    for k in each:
        overall = (less_own("all", k) + 1.0) / (total("all") + float(len(languages)))
        domain = (less_own("domain", k) + smoothing * overall) / (total("domain") + smoothing)
        prior = (less_own("host", k) + smoothing * domain) / (total("host") + smoothing)
        evidence = F.col("text_score")[k] + F.log(prior)
        for name in ("address", "declared"):
            # How much more often the sign goes with the language than pages at large do.
            share = (less_own(name, k) + smoothing * overall) / (total(name) + smoothing)
            evidence = evidence + F.log(share) - F.log(overall)
        scores.append(evidence)
    named = F.array_max(F.array(*[F.struct(p.alias("p"), F.lit(languages[k]).alias("lang")) for k, p in zip(each, _shares(scores))]))
    by_text = F.array_max(F.array(*[F.struct(F.col(f"p{k}").alias("p"), F.lit(languages[k]).alias("lang")) for k in each]))
    return (rows.select("page_id", named.alias("_best"), by_text["lang"].alias("text_lang"), "declared")
            .select("page_id", F.col("_best.lang").alias("lang"), F.col("_best.p").alias("probability"), "text_lang", "declared"))
