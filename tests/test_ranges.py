"""Range joins and settlements against plain loops; all amounts and dates are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthbook import jobs
from hearthbook.model import Ledger
from hearthbook.operators.ranges import join_range
from hearthbook.operators.relational import sequence_within_groups
from hearthbook.plans.settlement import allocate_payments
from hearthbook.session import new_run_dir


@pytest.mark.parametrize("reach", [10, 10_000, 10 ** 15])
def test_range_join_equals_a_plain_loop(spark, reach):
    draw = random.Random(reach)
    points = [(k, draw.choice("ab"), draw.randrange(-reach, reach)) for k in range(300)] + [(900, "a", None), (901, None, 1)]
    intervals = []
    for k in range(120):
        low = draw.randrange(-reach, reach)
        intervals.append((k, draw.choice("ab"), low, low + draw.choice([0, 1, reach // 3, -1, draw.randrange(reach)])))
    intervals += [(200, "a", None, 0), (201, "b", 0, None), (202, "a", None, None), (203, None, None, None)]
    rows = join_range(spark.createDataFrame(points, "p long, k string, at long"), spark.createDataFrame(intervals, "i long, k string, lo long, hi long"),
                      ["k"], "at", "lo", "hi")
    expected = {(p, i) for p, pk, at in points for i, ik, lo, hi in intervals
                if at is not None and pk == ik and pk is not None and (lo is None or lo <= at) and (hi is None or at <= hi)}
    found = [(r.p, r.i) for r in rows.collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert "NestedLoop" not in rows._jdf.queryExecution().toString() and "Cartesian" not in rows._jdf.queryExecution().toString()


def test_dates_join_by_their_day(spark):
    days = spark.sql("select date'2024-02-29' as day, 1 as id")
    terms = spark.sql("select date'2024-02-01' as start, date'2024-02-29' as stop, 1 as id union all select date'2024-03-01', null, 1")
    assert [r.start for r in join_range(days, terms, ["id"], F.unix_date("day"), F.unix_date("start"), F.unix_date("stop")).collect()] == [dt.date(2024, 2, 1)]


def plain_settlement(entries):
    """Credits settle debits in order, for one unit: (debit, credit, amount, days late)."""
    order = lambda e: (e[2], e[0], e[1])
    debits, credits = [sorted((list(e) for e in entries if (e[0] == "charge") == (e[3] > 0)), key=order),
                       sorted((list(e) for e in entries if (e[0] == "charge") != (e[3] > 0)), key=order)]
    for e in debits + credits:
        e[3] = abs(e[3])
    out = []
    while debits and credits:
        (dk, di, dd, da), (ck, ci, cd, ca) = debits[0], credits[0]
        part = min(da, ca)
        out.append((dk, di, ck, ci, part, (cd - dd).days))
        debits[0][3] -= part
        credits[0][3] -= part
        debits, credits = [side[1:] if not side[0][3] else side for side in (debits, credits)]
    return out


def test_settlements_are_the_same_for_units_spread_over_many_tasks(spark, small_ledger):
    """Refunds, several entries a day and ends that coincide, once in windows and once by range."""
    ledger = Ledger.load(spark, small_ledger)
    rows = [(k, 10 + k % 2, dt.date(2025, 1 + k % 5, 1 + k % 4), Decimal((k * 37) % 11 - 3) * 100) for k in range(400)]
    ledger = ledger.with_tables(payments=ledger.payments.limit(0).unionAll(spark.createDataFrame(rows, ledger.payments.schema)))
    found = [Counter(map(tuple, allocate_payments(ledger, new_run_dir(spark, small_ledger, "test"), limit).collect())) for limit in (10, 1000)]
    assert found[0] == found[1] and found[0].total() > 100


def test_entries_of_ordinary_units_are_not_multiplied_to_settle_them(spark, small_ledger):
    plan = jobs.allocate_payments(spark, small_ledger)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Generate" not in plan


def test_numbering_is_the_same_in_windows_and_in_parts(spark):
    rows = spark.createDataFrame([(k % 3, (k * 7) % 50, k, 1 + k % 4) for k in range(150)], "g int, day int, id int, w int")

    def numbered(large):
        return {r.id: tuple(r) for r in sequence_within_groups(rows, "g", ["day", "id"], carry=["day"], weight="w", large=large).collect()}

    assert numbered([]) == numbered([0, 2]) == numbered([0, 1, 2]) and len(numbered([1])) == 150
