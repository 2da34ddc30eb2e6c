"""XML exports, dollar conversions, month matrices and estimates, with results worked out by hand or by plain loops.

All names, amounts and rates are made up for the tests.
"""

from __future__ import annotations

import math
import xml.etree.ElementTree as ET
from collections import Counter
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from hearthbook import jobs
from hearthbook.functions.columns import month_name_es
from hearthbook.model import SCHEMAS, Ledger
from hearthbook.plans import analytics, fx, reports


@pytest.fixture
def ledger(spark, small_ledger):
    return Ledger.load(spark, small_ledger)


def plus(ledger, table, *rows):
    """The ledger with rows added to one of its tables."""
    stored = ledger.table(table)
    return ledger.with_tables(**{table: stored.unionAll(ledger.spark.createDataFrame(list(rows), stored.schema))})


def with_rates(ledger, *rates):
    return ledger.with_tables(fx_rates=ledger.spark.createDataFrame([(day, D(rate)) for day, rate in rates], SCHEMAS["fx_rates"]))


def text(value):
    return None if value is None else f"{value:f}" if isinstance(value, D) else str(value)


def test_payments_convert_at_the_last_earlier_rate(ledger):
    rated = with_rates(ledger, (date(2025, 1, 3), "3"), (date(2025, 1, 15), "7"), (date(2025, 2, 10), "0.5"))
    found = {r.payment_id: (r.rate_date, r.amount_usd) for r in fx.payments_in_dollars(rated).collect()}
    assert found == {
        1: (date(2025, 1, 15), D("14.285714")), 2: (date(2025, 1, 15), D("42.857143")), 3: (date(2025, 1, 15), D("28.571429")),
        4: (None, None),  # before the first rate
        5: (date(2025, 2, 10), D("140"))}
    months = {(r.year, r.month): tuple(r)[3:] for r in fx.collections_usd_by_month(plus(rated, "payments", (9, 10, date(2025, 1, 1), D("1")))).collect()}
    assert months == {(2025, 1): (3, 401, D("57.142857"), 1), (2025, 2): (1, 200, D("28.571429"), 0), (2025, 3): (1, 70, 140, 0)}


@pytest.mark.parametrize("as_of,rate", [(None, D("8")), (date(2025, 1, 9), D("4")), (date(2025, 1, 1), None)])
def test_debts_convert_at_the_rate_of_one_day(ledger, as_of, rate):
    rated = with_rates(ledger, (date(2025, 1, 3), "4"), (date(2025, 2, 3), "8"))
    rows = {(r.unit_id, r.month): (r.pending_usd, r.fee_usd, r.rate) for r in fx.debts_in_dollars(rated, as_of).collect()}
    assert rows == {(u, m): (None if rate is None else p / rate, None if rate is None else f / rate, rate)
                    for (u, m), (p, f) in {(10, 1): (D(200), D(14)), (10, 2): (D(300), D(15)), (11, 1): (D(400), D(20)), (11, 2): (D(0), D(0))}.items()}


def test_month_matrices_take_a_range_of_months(ledger):
    found = reports.collections_by_door(ledger, 2025, first_month=2, last_month=3)
    assert found.columns == ["door", "febrero", "marzo"]
    assert [tuple(r) for r in found.collect()] == [("A", 0, 70), ("B", 200, 0)]
    with pytest.raises(ValueError):
        reports.collections_by_door(ledger, 2025, first_month=3, last_month=2)


def test_reports_name_months_and_average_weeks(spark, ledger):
    assert [r.month_name for r in reports.top_expense_months(ledger, 2025).collect()] == ["January", "February"]
    names = spark.range(14).select(month_name_es("id").alias("m")).collect()
    assert [r.m for r in names][::6] == [None, "junio", "diciembre"] and names[1].m == "enero" and names[13].m is None
    # Five weeks with totals 0, 200, 600, 200 and 0.
    assert {r.period_avg for r in reports.weekly_cash_flow(ledger).collect()} == {D(200)}


def test_estimates_stay_within_their_bounds(spark, small_dir):
    ledger = Ledger.load(spark, small_dir)
    building = {r.unit_id: r.building_id for r in ledger.units.collect()}
    payments = [r for r in ledger.payments.collect() if r.unit_id in building]
    amounts, paying = {}, {}
    for r in payments:
        amounts.setdefault(building[r.unit_id], []).append(r.amount)
        paying.setdefault((building[r.unit_id], r.paid_on.year, r.paid_on.month), set()).add(r.unit_id)
    found = {tuple(r)[:3]: r.paying_units for r in analytics.approx_distinct_paying_units(ledger).collect()}
    assert found.keys() == paying.keys()
    assert all(abs(n - len(paying[k])) <= (0 if len(paying[k]) <= 10 else 0.05 * len(paying[k])) for k, n in found.items())
    for r in analytics.approx_payment_quantiles(ledger).collect():
        own = sorted(amounts[r.building_id])
        assert r.n_payments == len(own)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [k for k, a in enumerate(own, 1) if a == value]
            assert min(abs(k - math.ceil(share * len(own))) for k in ranks) <= max(1, 0.01 * len(own))
    sample = analytics.sample_payments(ledger).collect()
    sizes = Counter(r.building_id for r in sample)
    assert len({r.payment_id for r in sample}) == len(sample) and sample == analytics.sample_payments(ledger).collect()
    assert all(abs(sizes[b] - 0.01 * len(a)) <= 4 * math.sqrt(0.01 * len(a)) + 2 for b, a in amounts.items())


def test_heavy_accounts_are_those_with_many_rows(spark):
    accounts = ["a"] * 500 + [" a "] * 100 + ["b"] * 30 + [f"c{k}" for k in range(900)] + [None, "", " "] * 100
    rows = spark.createDataFrame([(str(k), None, a, "1") for k, a in enumerate(accounts)], "payment_id string, paid_on string, account string, amount string")
    found = {r.account: r.est_rows for r in analytics.heavy_accounts(rows).collect()}
    assert found.keys() == {"a", "b"} and abs(found["a"] - 600) <= 1.6 and abs(found["b"] - 30) <= 1.6


def test_exported_hashes_depend_on_the_salt(spark, small_ledger):
    first, second, drawn = [jobs.hash_sensitive(spark, small_ledger, salt).first() for salt in ("one", "one", None)]
    assert first == second and first.person_hash != drawn.person_hash and len(drawn.person_hash) == 64
    assert drawn.person_hash != jobs.hash_sensitive(spark, small_ledger).first().person_hash
