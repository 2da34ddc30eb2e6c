"""Each query that has a SQL statement beside its code returns exactly what the statement
returns, over the small tables and over the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

from importlib import resources

import pytest

from hearthbook import jobs
from hearthbook.plans import reference_sql
from tests.helpers import assert_same, duck

NAMES = sorted(p.name[:-4] for p in resources.files("hearthbook.plans").iterdir() if p.name.endswith(".sql"))


def test_every_statement_names_a_job():
    assert NAMES
    for name in NAMES:
        assert callable(getattr(jobs, name)), name


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_statement(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base), duck(base), reference_sql(name))
