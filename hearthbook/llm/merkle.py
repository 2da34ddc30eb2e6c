"""Merkle manifests: one hash for a whole dataset, and a proof for each row that it is part of it.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a tree above them.
Every node knows the interval of leaf places that it covers: a node's ancestors are those whose
interval contains its own, and its siblings cover the rest of their parent's interval.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import numbered, stored

#: How many nodes share a parent.
FAN_OUT = 16
NO_SIBLINGS = "array<struct<left string, right string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of a row's values. Each is written as its length in bytes, a colon and its text, or as
    a dash if null, so no two different rows are written alike."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parents(nodes: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The level above: every FAN_OUT neighbours of a tree under one node, with its `members`."""
    members = F.array_sort(F.collect_list(F.struct("lo", "hi", "digest", *carry)))
    runs = (nodes.where(F.col("size") > 1)
            .groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("place"))
            .agg(F.ceil(F.first("size") / FAN_OUT).alias("size"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
                 members.alias("members")))
    digest = F.sha2(F.array_join(F.col("members.digest"), ""), 256)
    return stored(runs.withColumn("digest", digest), "manifest-level")


def _levels(leaves: DataFrame, carry: Sequence[str]) -> list[DataFrame]:
    """All levels above the leaves, from the bottom up, until every tree has one node left."""
    levels, widest = [], leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        levels.append(_parents(levels[-1] if levels else leaves, () if levels else carry))
        widest = -(-widest // FAN_OUT)
    return levels


def _roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    found = leaves.where(F.col("size") == 1).select("tree", "lo", "hi", "digest")
    for level in levels:
        found = found.unionByName(level.where(F.col("size") == 1).select("tree", "lo", "hi", "digest"))
    return found


def _attach(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Give every leaf its `siblings` on each level up to the top, from what lies `above` each tree.

    From the top down, each node hands its ancestors on to its members. A node finds its parent by
    tree, level and place within the level; it is the one whose interval contains the node's.
    Paths thus travel with one row per FAN_OUT leaves, and are never shuffled with the leaves.
    """
    facts = [c for c in above.columns if c not in ("tree", "siblings")]
    known = None
    for depth, level in reversed(list(enumerate(levels))):
        here = level.where(F.col("size") == 1).join(above, "tree")
        if known is not None:
            upper = known.select("tree", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), "place", "siblings", *facts)
            inside = (F.col("lo") >= F.col("_lo")) & (F.col("hi") <= F.col("_hi"))
            inner = level.where(F.col("size") > 1).join(upper, ["tree", "place"]).where(inside).drop("_lo", "_hi")
            here = here.unionByName(inner)
        each = here.select("tree", "siblings", "members", *facts, F.col("place").alias("_parent"), F.posexplode("members").alias("_k", "node"))
        left = F.filter("members", lambda other: other["hi"] <= F.col("node.lo"))["digest"]
        right = F.filter("members", lambda other: other["lo"] >= F.col("node.hi"))["digest"]
        beside = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
        known = each.select("tree", "node.lo", "node.hi", "node.digest", (F.col("_parent") * FAN_OUT + F.col("_k")).alias("place"),
                            F.concat(F.array(beside), "siblings").alias("siblings"), *facts,
                            *([f"node.{c}" for c in carry] if depth == 0 else []))
    alone = leaves.where(F.col("size") == 1).join(above, "tree")
    columns = ["tree", "lo", "hi", "digest", "siblings", *facts, *carry]
    return alone.select(columns) if known is None else known.select(columns).unionByName(alone.select(columns))


def prove_rows(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
               group: str = "source", order: str = "doc_id", extra: Mapping[str, Column] | None = None) -> DataFrame:
    """The manifest of a table with a proof for every row: `order`, leaf, subroot, root and siblings.

    Within a group, rows are ordered by `order` (null first, ties by hash). FAN_OUT neighbours get a parent,
    their digests' hash, level by level up to the group's subroot; groups in the order of their names, null
    first, are joined likewise under the root. `siblings` holds for each level the digests to the left and
    right of the row's own branch. `extra` names more columns to be worked out from the rows and returned.

    Leaves are numbered by range partitions and each level is a table of its own, so a group with a third of
    all rows is spread like any other. Null values are part of the hash. Each of several equal rows has its
    leaf. A single row is its own root. An empty table gives an empty result.
    """
    extra = extra or {}
    carry = ("row_id", *extra)
    # A leading mark keeps rows without a group apart from those whose group is an empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = stored(docs.select(tree.alias("tree"), F.col(order).alias("row_id"), row_hash(*[F.col(c) for c in columns]).alias("digest"),
                                *[column.alias(name) for name, column in extra.items()]), "manifest-leaves")
    placed = numbered(hashed, "tree", "row_id", "digest", name="lo")
    trees = stored(placed.groupBy("tree").agg(F.min("lo").alias("first"), F.count(F.lit(1)).alias("size")), "manifest-groups")
    leaves = placed.join(trees, "tree").select("tree", "size", (F.col("lo") - F.col("first")).alias("place"), "lo",
                                               (F.col("lo") + 1).alias("hi"), "digest", *carry)
    levels = _levels(leaves, carry)

    subroots = numbered(_roots(leaves, levels), "tree", name="place")
    top = subroots.select(F.lit("").alias("tree"), F.lit(trees.count()).cast("long").alias("size"), "place", "lo", "hi", "digest",
                          F.col("tree").alias("group"))
    top_levels = _levels(top, ["group"])
    root = _roots(top, top_levels).select("tree", F.array().cast(NO_SIBLINGS).alias("siblings"), F.col("digest").alias("root"))
    above = (_attach(top, top_levels, root, ["group"])
             .select(F.col("group").alias("tree"), "siblings", F.col("digest").alias("subroot"), "root"))

    proofs = _attach(leaves, levels, stored(above, "manifest-subroots"), carry)
    return proofs.select(F.col("row_id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "siblings", *extra)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with the given siblings: the manifest's root if the row is as it was."""
    return F.aggregate(siblings, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))
