"""Merkle manifests against trees built with plain lists; rows are made up for the tests."""

from __future__ import annotations

import hashlib
import string
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from hearthbook.llm import jobs, merkle

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(leaves):
    """The root of some digests, and for each of them its siblings' digests, joined in order."""
    nodes, paths, owners = list(leaves), ["" for _ in leaves], [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 16, len(nodes))) for k in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for owner in owners[k]:
                    paths[owner] += "".join(nodes[j] for j in run if j != k)
        owners = [[owner for k in run for owner in owners[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    """Of rows (doc_id, source, lang, n_chars, text): {row: (leaf, subroot, root, hash of the proof)}."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([leaf(r) for r in group]) for group in groups.values()]
    root, above = tree([subroot for subroot, _ in trees])
    return [(row[0], leaf(row), subroot, root, digest(path + upper))
            for group, (subroot, paths), upper in zip(groups.values(), trees, above) for row, path in zip(group, paths)]


def made_up_rows(sizes):
    rows = [(k * 7919 % 100_003, source, None if k % 5 == 0 else "es", k, [None, "", "Ñandú TEXT", f"Text {k}"][k % 4])
            for source, size in sizes.items() for k in range(size)]
    return rows + rows[:2] + [(None, "b", None, None, "No id"), (None, "b", None, None, None)]


@pytest.mark.parametrize("sizes", [{None: 1, "": 17, "a": 300, "b": 16}, {"b": 1}, {f"s{k}": k % 3 + 1 for k in range(40)}])
def test_every_row_has_the_proof_of_a_plain_tree(spark, tmp_path, sizes):
    rows = made_up_rows(sizes)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.withColumn("root", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.manifest_proofs(spark, str(tmp_path)).collect()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found], key=key) == sorted(plain_manifest(rows), key=key)
    changed = {leaf(r) for r in rows if r[0] is not None and r[4] is not None
               and crc32(str(r[0]).encode()) % 5 == 0 and r[4].translate(LOWER) != r[4]}
    assert {r.leaf for r in found if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_a_single_row_is_the_root_and_an_empty_table_has_none(spark):
    schema = "doc_id string, source string, lang string, n_chars long, text string"
    one = merkle.prove_rows(spark.createDataFrame([("x", None, None, None, None)], schema)).collect()[0]
    assert one.leaf == one.subroot == one.root == leaf(("x", None, None, None, None)) and one.siblings == []
    assert merkle.prove_rows(spark.createDataFrame([], schema)).count() == 0
