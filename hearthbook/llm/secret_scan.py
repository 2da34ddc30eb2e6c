"""Secret scans: find credentials in texts and tell live ones from copied examples by who owns them.

A key that many owners have in their texts is an example from some manual; a random-looking one
that a single owner has is probably live. Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored

#: Kinds of secrets in the order in which spans with one start are listed.
ASSIGN, ACCESS, HEX, OPAQUE = KINDS = ("assign", "access", "hex", "opaque")
#: A value given to a name such as password or token; it counts from ASSIGNED_FROM characters on.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_FROM = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
#: Any other long run of the characters that encoded keys are made of.
OPAQUE_TOKEN = "[A-Za-z0-9+/=_-]{20,}"
UUID = "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
#: Prefix sums are worked out in blocks of this many values, as appending to an array copies it.
BLOCK = 256


def _prefix_sums(values: Column, start: Column | int = 0) -> Column:
    first = F.struct(F.lit(start).cast("int").alias("sum") if isinstance(start, int) else start.alias("sum"),
                     F.array().cast("array<int>").alias("sums"))
    return F.aggregate(values, first, lambda seen, value: F.struct(
        (seen["sum"] + value).alias("sum"), F.array_append(seen["sums"], seen["sum"] + value).alias("sums")))["sums"]


def running_totals(values: Column) -> Column:
    """The sum of an integer array up to each of its elements."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
                         lambda k: F.slice(values, k * BLOCK + 1, BLOCK))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b))
    inside = F.zip_with(blocks, F.zip_with(_prefix_sums(sums), sums, lambda end, size: end - size), _prefix_sums)
    return F.when(F.size(values) > 0, F.flatten(inside)).otherwise(F.array().cast("array<int>"))


def with_matches(df: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Add `name`, the array of a pattern's leftmost matches (start, end, value) in code points, and
    `name`_gaps, the text between them. The gaps' and matches' lengths add up to the places."""
    df = df.withColumn("_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = df.withColumn(f"{name}_gaps", F.when(F.size("_found") > 0, F.split(text, pattern, -1)))
    steps = F.transform("_found", lambda value, k: F.char_length(value) + F.char_length(F.get(f"{name}_gaps", k)))
    df = df.withColumn("_steps", steps)
    spans = F.zip_with("_found", running_totals(F.col("_steps")), lambda value, end: F.struct(
        (end - F.char_length(value)).alias("start"), end.alias("end"), value.alias("value")))
    return df.withColumn(name, spans).drop("_found", "_steps")


def looks_random(value: Column) -> Column:
    """Whether a string could be a generated key: letters and digits in turns, many different characters, no UUID."""
    turns = F.regexp_count(value, F.lit("[0-9](?![0-9])"))
    return (turns >= 3) & (F.size(F.array_distinct(F.split(value, ""))) >= 10) & value.rlike("[A-Za-z]") & ~value.rlike(UUID)


def assigned_value(span: Column) -> Column:
    return F.regexp_extract(span["value"], ASSIGNMENT, 2)


def _candidates(kind: str, spans: Column, value=lambda span: span["value"]) -> Column:
    return F.transform(spans, lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"), span["end"].alias("end"),
        F.sha2(value(span), 256).alias("value_sha256"), looks_random(value(span)).alias("random")))


def scan_text(df: DataFrame, text: str) -> DataFrame:
    """Replace the text column by `candidates`: every span that may hold a secret, in order.

    Each kind is matched by itself, so a hex key that is assigned to a name gives two spans. Opaque
    tokens are searched outside of assignments, and left out where they hold a key of another kind.
    """
    df = with_matches(df, text, ASSIGNMENT, "_assign")
    rest = F.array_join(F.zip_with("_assign_gaps", "_assign", lambda gap, span: F.concat(
        gap, F.coalesce(F.repeat(F.lit(" "), F.char_length(span["value"])), F.lit("")))), "")
    df = df.withColumn("_rest", F.coalesce(rest, F.col(text)))
    df = with_matches(df, text, ACCESS_KEY, "_access")
    df = with_matches(df, text, HEX_KEY, "_hex")
    df = with_matches(df, "_rest", OPAQUE_TOKEN, "_opaque")
    long_enough = F.filter("_assign", lambda span: F.char_length(assigned_value(span)) >= ASSIGNED_FROM)
    unknown = F.filter("_opaque", lambda span: ~span["value"].rlike(f"{ACCESS_KEY}|{HEX_KEY}"))
    found = F.concat(
        _candidates(ASSIGN, long_enough, assigned_value),
        _candidates(ACCESS, F.col("_access")), _candidates(HEX, F.col("_hex")),
        F.filter(_candidates(OPAQUE, unknown), lambda span: span["random"]))
    return df.select(*[c for c in df.columns if not c.startswith("_") and c != text], F.array_sort(found).alias("candidates"))


def find_secrets(docs: DataFrame, repository: Column | None = None, owner: Column | None = None, max_owners: int = 1,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Every document's possible secrets: doc_id and `secrets`, an array of kind, start, end (in code
    points), value_sha256, n_repositories, n_owners and live.

    A value's hash is counted once per repository and owner over the whole corpus, combined on each
    partition first, so an example that a third of all texts quote costs no more than another. A secret
    is `live` if it looks random and at most `max_owners` owners have it. The repository is the
    document's source unless another column is given, and its owner the part before the last slash.

    Null and empty texts have no secrets; documents without a source share one unnamed owner. Each row
    comes back once, rows that repeat an id or have none included. An empty table gives an empty result.
    """
    repository = F.col("source") if repository is None else repository
    owner = F.regexp_replace(repository, "/[^/]*$", "") if owner is None else owner
    rows = docs.select(F.col(doc_id).alias("doc_id"), repository.alias("repository"), owner.alias("owner"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    scanned = stored(scan_text(rows, "text").withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    spans = scanned.select("row", "doc_id", "repository", "owner", F.explode_outer("candidates").alias("span"))
    # A struct counts even if what it holds is null. As a stored table its size is known, so while it is
    # small the spans aren't shuffled to meet it, however many of them hold the same value.
    known = (spans.where(F.col("span").isNotNull()).groupBy(F.col("span.value_sha256").alias("value_sha256"))
             .agg(F.count_distinct(F.struct("repository")).alias("n_repositories"),
                  F.count_distinct(F.struct("owner")).alias("n_owners")))
    judged = spans.join(stored(known, "secret-owners"), F.col("span.value_sha256") == F.col("value_sha256"), "left")
    secret = F.when(F.col("span").isNotNull(), F.struct(
        "span.start", "span.place", "span.kind", "span.end", "span.value_sha256", "n_repositories", "n_owners",
        (F.col("span.random") & (F.col("n_owners") <= max_owners)).alias("live")))
    listed = judged.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    return listed.select("doc_id", F.transform("secrets", lambda s: F.struct(
        *[s[name].alias(name) for name in ("kind", "start", "end", "value_sha256", "n_repositories", "n_owners", "live")])).alias("secrets"))
