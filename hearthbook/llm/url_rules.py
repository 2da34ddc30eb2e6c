"""URL filters: fixed host and path rules, and rules mined from the URLs that those decide."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with `path`."""

    host: str
    path: str
    verdict: str


class MinedRule(NamedTuple):
    """URLs with all of `tokens` got `verdict` in `confidence` of `support` cases."""

    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: int


def url_host(url: str = "url") -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z in lower case; empty without ://."""
    host = F.regexp_extract(F.col(url), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(F.col(url), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[UrlRule], host: str = "host", path: str = "path") -> Column:
    """The longest rule that fits (name, verdict), or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)) & F.col(path).startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """A URL's distinct parts: labels of its host and words of its path."""
    part = lambda column, pattern, mark: F.transform(
        F.filter(F.split(column, pattern), lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    return F.array_distinct(F.concat(part(host, r"\.", "host:"), part(F.lower(path), r"[/._\-]+", "path:")))


def mine_rules(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9) -> list[MinedRule]:
    """Association rules from URL tokens to verdicts, mined by FP-growth from (tokens, verdict).

    A combination becomes a rule if it occurs in min_support of the labelled URLs and min_confidence of
    those agree. Where a longer combination covers the very same URLs, only the longer one is kept: the
    labels don't show that the shorter would hold for others. Tokens that occur in exactly the same
    URLs are mined as one, so that long paths that many URLs share don't multiply the combinations.
    """
    labelled = labelled.where(F.col("verdict").isNotNull() & F.col("tokens").isNotNull())
    urls = labelled.count()
    if not urls:
        return []
    # Frequent tokens only: at most a URL's number of tokens divided by min_support.
    held = labelled.select(F.explode("tokens").alias("token"), F.xxhash64("tokens").cast("decimal(20,0)").alias("url"))
    inseparable = (held.groupBy("token").agg(F.count(F.lit(1)).alias("uses"), F.sum("url").alias("urls")).where(F.col("uses") >= min_support * urls)
                   .groupBy("uses", "urls").agg(F.sort_array(F.collect_list("token")).alias("tokens")).where(F.size("tokens") > 1).collect())
    whole = {row["tokens"][0]: row["tokens"] for row in inseparable}
    implied = F.array(*[F.lit(token) for tokens in whole.values() for token in tokens[1:]]).cast("array<string>")
    baskets = labelled.select(F.concat(F.array_except("tokens", implied), F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).freqItemsets.collect()
    support = {frozenset(row["items"]): row["freq"] for row in found}
    covered = {items - {token} for items, n in support.items() if not any(t.startswith("verdict:") for t in items)
               for token in items if support.get(items - {token}) == n}
    rules = []
    for items, n in support.items():
        verdict = next((t for t in items if t.startswith("verdict:")), None)
        tokens = items - {verdict}
        if verdict and tokens and tokens not in covered and n >= min_confidence * support[tokens]:
            every = frozenset(t for token in tokens for t in whole.get(token, (token,)))
            rules.append(MinedRule(every, verdict.removeprefix("verdict:"), n / support[tokens], n))
    return sorted(rules, key=lambda r: (-r.confidence, -len(r.tokens), -r.support, sorted(r.tokens)))


class RuleIndex:
    """An inverted index: each rule is listed under its rarest token, and found by URLs that have it."""

    def __init__(self, rules: Sequence[MinedRule]):
        uses: dict[str, int] = defaultdict(int)
        for rule in rules:
            for token in rule.tokens:
                uses[token] += 1
        self.lists: dict[str, list[tuple[int, MinedRule]]] = defaultdict(list)
        for rank, rule in enumerate(rules):
            self.lists[min(rule.tokens, key=lambda t: (uses[t], t))].append((rank, rule))

    def first(self, tokens: Sequence[str]) -> MinedRule | None:
        """The best rule all of whose tokens the URL has."""
        own = set(tokens)
        fits = (entry for token in own for entry in self.lists.get(token, ()) if entry[1].tokens <= own)
        return min(fits, default=(0, None), key=lambda entry: entry[0])[1]


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = ALLOW,
               min_support: float = 0.005, min_confidence: float = 0.9) -> DataFrame:
    """All columns of `pages`, and host, path, rule, mined_rule, verdict.

    A fixed rule that fits decides; the longest wins. Other URLs are decided by the rules mined from the
    URLs that fixed rules decide, best confidence first, and if none fits, by `default`. Null URLs
    and such without :// have an empty host and path, and so get the default.
    """
    pages = pages.drop("host", "path", "rule", "mined_rule", "verdict")
    judged = (pages.withColumn("host", url_host(url)).withColumn("path", url_path(url))
              .withColumn("_fixed", fitting_rule(rules)).withColumn("rule", F.col("_fixed.name"))
              .withColumn("_verdict", F.col("_fixed.verdict")).drop("_fixed"))
    tokens = url_tokens(F.col("host"), F.col("path"))
    mined = mine_rules(judged.select(tokens.alias("tokens"), F.col("_verdict").alias("verdict")), min_support, min_confidence)
    index = pages.sparkSession.sparkContext.broadcast(RuleIndex(mined))
    rows = judged.withColumn("_tokens", F.when(F.col("_verdict").isNull(), tokens))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, own = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()
            found = [index.value.first(t) if t else None for t in own]
            names = [" ".join(sorted(rule.tokens)) if rule else None for rule in found]
            verdicts = [known or (rule.verdict if rule else default) for known, rule in zip(fixed, found)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                                             [*batch.schema.names[:-2], "mined_rule", "verdict"])

    kept = [field for field in rows.schema if field.name not in ("_verdict", "_tokens")]
    return rows.mapInArrow(match, StructType([*kept, StructField("mined_rule", StringType()), StructField("verdict", StringType())]))
