"""Each corpus operator applied to a folder of tables (`<folder>/<table>.parquet`).

The operators themselves return texts, spans and scores; these jobs run them with their
production parameters over whole tables and reduce long outputs to counts and digests.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.llm import (decontamination, exact_dedup, extraction, language, merkle, mixing, passages, repeats, resampling,
                            secret_scan, similarity_join, toxicity, url_rules)
from hearthbook.llm.tables import read_table

#: Sources in the order of their names get these weights in turn, and together this share of all words.
MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS = (3, 1, 2), 1.5, 2.0
#: A text at or above this score is taken as toxic.
TOXIC_FROM = 0.3
#: Hosts (with their subdomains) and the start of the path that are blocked or allowed outright.
URL_RULES = (
    url_rules.UrlRule("net", "/", url_rules.BLOCK),
    url_rules.UrlRule("example.net", "/en/", url_rules.ALLOW),
    url_rules.UrlRule("example.com", "/de/", url_rules.BLOCK),
    url_rules.UrlRule("org", "/fr/", url_rules.ALLOW),
)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its class of texts that share 90 % of their three-word shingles."""
    return similarity_join.similar_documents(read_table(spark, folder, "documents"), width=3, percent=90)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw a quarter of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = toxicity.is_held_out(F.col("doc_id"))
    model = toxicity.train_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stands for its text."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is verbatim benchmark text, and of which items."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest_match")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    found = extraction.extract_main_text(pages.select("page_id", "url", "html"), extraction.train_labeller(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, learned from the documents' texts."""
    return language.identify_languages(read_table(spark, folder, "pages"), read_table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of earlier text, and a hash of the rest."""
    found = repeats.find_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 30 words or more that a document shares with an earlier one, small changes allowed."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has passwords and keys, and which other tokens look like a live one of a single owner."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.OPAQUE)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in (secret_scan.ASSIGN, secret_scan.ACCESS, secret_scan.HEX)],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.filter("secrets", lambda s: (s["kind"] != secret_scan.OPAQUE) | s["live"])).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the manifest, checked against a copy in which a fifth of the texts lost their capitals."""
    docs = read_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copy = F.when(changed, merkle.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), lower))
    proofs = merkle.prove_rows(docs, extra={"copy": copy}).withColumn("folded_root", merkle.fold(F.coalesce("copy", "leaf"), F.col("siblings")))
    proof = F.array_join(F.transform("siblings", lambda level: F.concat(level["left"], level["right"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark's texts."""
    drawn = resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
