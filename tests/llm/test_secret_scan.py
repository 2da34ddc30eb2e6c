"""Secret scans against regular expressions run text by text; all keys and passwords are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from hearthbook.llm import jobs, secret_scan

ASSIGNMENT = re.compile(secret_scan.ASSIGNMENT[4:], re.I | re.A)
HEX = "0123456789abcdef01234567"
TOKEN = "Zx9Qw7Er5Ty3Ui1OpAsDf8"


def plain_spans(text):
    """The spans every scan must find, by the rules' wording."""
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGNMENT.finditer(text) if len(m.group(2)) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def check_jobs_rows(rows, texts):
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) | {""}


TEXTS = [
    None, "", "no secrets here", f"é😀 token = \"{HEX}\" and then PASSWORD:hunter2 x", "token: token: abcdef", "token=abc, api-key",
    f"AKIA{'Z' * 16} AKIA{'Z' * 15} akia{'Z' * 16}", f"{HEX}{HEX}g{HEX[:23]}", f"apikey='{TOKEN}' {TOKEN}x", f"see {TOKEN}",
    "secret = 'aaaaaa' " * 700, "ſecret=abcdefgh toKen=abcdefgh", "id 550e8400-e29b-41d4-a716-446655440000",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("secrets"))
    rows = [(k, text, [None, "a/x", "a/y", "b"][k % 4], "clash") for k, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, candidates string").write.parquet(f"{path}/documents.parquet")
    return path


def test_every_plain_match_is_found_at_its_place(spark, folder):
    rows = jobs.secret_spans(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    check_jobs_rows(rows, TEXTS)


def test_owners_tell_examples_from_live_keys(spark):
    docs = spark.createDataFrame(
        [(1, f"use {TOKEN}", "ann/one"), (2, f"use {TOKEN}", "ann/two"), (None, f"{TOKEN[::-1]}", "ann/one"), (4, TOKEN[::-1], "bob/one"),
         (4, "password=changeme", None), (4, "password=changeme", None)], "doc_id long, text string, source string")
    found = [(r.doc_id, s) for r in secret_scan.find_secrets(docs).collect() for s in r.secrets]
    own, copied = hashlib.sha256(TOKEN.encode()).hexdigest(), hashlib.sha256(TOKEN[::-1].encode()).hexdigest()
    assert {(d, s.start, s.n_repositories, s.n_owners, s.live) for d, s in found if s.value_sha256 == own} == {(1, 4, 2, 1, True), (2, 4, 2, 1, True)}
    assert {(d, s.n_owners, s.live) for d, s in found if s.value_sha256 == copied} == {(None, 2, False), (4, 2, False)}
    assert [(s.kind, s.n_owners, s.live) for _, s in found if s.kind == "assign"] == [("assign", 1, False)] * 2


def test_an_empty_table_has_no_secrets(spark):
    assert secret_scan.find_secrets(spark.createDataFrame([], "doc_id string, text string, source string")).count() == 0


def test_running_totals_over_many_blocks(spark):
    sizes = list(range(1, 1500))
    df = spark.createDataFrame([(sizes,), ([],)], "v array<int>").select(secret_scan.running_totals(F.col("v")).alias("t"))
    assert sorted(len(r.t) for r in df.collect()) == [0, len(sizes)]
    assert max(df.collect()).t == [k * (k + 1) // 2 for k in sizes]
