"""Collection reports, payment intervals and audits on one small building, with results worked out by hand."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal as D

import pytest

from hearthbook.model import Ledger
from hearthbook.plans import audits, reports


@pytest.fixture
def ledger(spark, small_ledger):
    return Ledger.load(spark, small_ledger)


def plus(ledger, table, *rows):
    """The ledger with rows added to one of its tables."""
    stored = ledger.table(table)
    return ledger.with_tables(**{table: stored.unionAll(ledger.spark.createDataFrame(list(rows), stored.schema))})


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def months(**amounts):
    """Twelve monthly amounts, 0 where none is given."""
    return tuple(amounts.get(m, 0) for m in ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"))


def test_collections_by_door_and_building(ledger):
    more = plus(plus(ledger, "units", (12, 2, 1, "3", "A", D("100"), None)), "payments", (6, 12, date(2025, 1, 2), D("5")))
    # Both buildings' doors A are pooled in the first report only.
    assert found(reports.collections_by_door(more, 2025)) == [("A", *months(jan=405, mar=70)), ("B", *months(feb=200))]
    assert found(reports.collections_by_door(more, 2024)) == [("A", *months()), ("B", *months())]
    assert found(reports.collections_pivot_by_building(more, 2025)) == [(1, *months(jan=400, feb=200, mar=70)), (2, *months(jan=5))]
    assert found(reports.collections_by_door_by_building(more)) == [
        (1, "A", 2025, 1, 2, 400), (1, "A", 2025, 3, 1, 70), (1, "B", 2025, 2, 1, 200), (2, "A", 2025, 1, 1, 5)]


def test_collections_by_type_repeat_or_split_payments(ledger):
    rows = [tuple(v or 0 for v in r[1:]) for r in reports.collections_by_type(ledger, 2025).collect()]
    assert rows == [months(jan=400, feb=200), months(jan=400)]
    rows = [tuple(v or 0 for v in r[1:]) for r in reports.collections_by_type(ledger, 2025, semantics="corrected").collect()]
    assert rows == [months(jan=240, feb=200), months(jan=160)]


def test_top_months(ledger):
    assert [tuple(r)[1:3] + tuple(r)[4:] for r in reports.top_expense_months(ledger, 2025).collect()] == [(2025, 1, 1000, 2), (2025, 2, 500, 1)]
    # March was not billed.
    assert [tuple(r)[1:3] + tuple(r)[4:] for r in reports.top_income_months(ledger, 2025).collect()] == [(2025, 1, 400, 2), (2025, 2, 200, 1)]
    assert len(reports.top_income_months(ledger, 2025, k=1).collect()) == 1


def test_payments_by_delay(ledger):
    assert found(reports.payment_delay_tiers(ledger)) == [
        (1, 2025, 1, "tier_2pct", 1, 100), (1, 2025, 1, "tier_5pct", 1, 300), (1, 2025, 2, "on_time", 1, 200)]


def test_unmatched_and_repeated_payments(ledger):
    more = plus(ledger, "payments", (6, 99, date(2025, 1, 2), D("5")), (7, 10, date(2025, 1, 15), D("100")), (8, 10, date(2025, 1, 16), D("100")))
    assert {(r.payment_id, r.reason) for r in reports.unmatched_payments(more).collect()} == {(4, "no_unit"), (5, "no_statement"), (6, "unknown_unit")}
    assert found(reports.duplicate_payments(more)) == [(10, date(2025, 1, 15), 100, 2, [1, 7])]


def test_audits_find_broken_rows(ledger):
    assert found(audits.share_sum_check(plus(ledger, "units", (12, 1, 3, "2", "A", None, 55)))) == [(1, 3, 1, 100, 0)]
    assert found(audits.units_without_person(plus(ledger, "units", (12, 1, 3, "2", "A", None, 55)))) == [
        (11, 1, 2, None, "vacant"), (12, 1, 3, 55, "unknown_person")]
    orphans = {r.relation: (r.n_refs, r.n_orphans) for r in audits.orphan_references(
        plus(ledger, "payments", (6, 99, date(2025, 1, 2), D("5")), (7, 99, date(2025, 1, 2), D("5")))).collect()}
    assert orphans == {"units.building_id": (2, 0), "units.person_id": (1, 0), "statements.building_id": (2, 0),
                       "expenses.statement_id": (3, 0), "payments.unit_id": (6, 2)}
    assert found(audits.shared_accounts(plus(ledger, "people", (8, "Leo", "Paz", None, None, "11", 0)))) == [("11", 2, [7, 8], 1)]
    twice = plus(ledger, "statements", (90, 1, 2025, 2, date(2025, 2, 1), date(2025, 2, 2)))
    assert found(audits.statement_duplicates(twice)) == [(1, 2025, 2, 2, [90, 101])]


def test_expenses_by_category(ledger):
    more = plus(ledger, "expenses", (4, 101, 0, "gas", D("900")))
    assert found(audits.expense_category_trend(more)) == [
        (1, 2025, 1, "water", 600, None, None), (1, 2025, 2, "gas", 900, None, None), (1, 2025, 2, "water", 500, 600, -100)]
    assert {(r.category, r.amount, r.share) for r in audits.category_share_of_expenses(more).collect()} == {("water", 1100, 0.55), ("gas", 900, 0.45)}


def test_split_payments_run_in_methods_that_the_jvm_compiles(spark, ledger):
    # Longer ones than 8,000 bytes are interpreted for every payment.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for report in (reports.weekly_cash_flow(ledger, semantics="corrected"), reports.weekly_cash_flow_by_building(ledger),
                       reports.collections_by_type(ledger, 2025, semantics="corrected")):
            code = spark._jvm.PythonSQLUtils.explainString(report._jdf.queryExecution(), "codegen")
            sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
