"""Billing, load and analysis rules on small tables with results worked out by hand or by plain loops."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from hearthbook import jobs
from hearthbook.functions.columns import parse_int_id, parse_money
from hearthbook.model import Ledger
from hearthbook.operators.components import connected_components
from hearthbook.plans import analytics
from hearthbook.sources.files import read_delimited
from hearthbook.streaming import collections


def test_late_fees_with_payments_of_all_months(spark, small_ledger):
    rows = {(r.unit_id, r.month): (r.charge, r.paid, r.pending, r.fee, r.total_due) for r in jobs.late_fees(spark, small_ledger).collect()}
    assert rows == {
        # 600 - 400 is pending: 2 % as the first payment came after the first due date, 5 % as the last came after the second.
        (10, 1): (600, 400, 200, 14, 214),
        # The same payments against February's 300; January's dates lie before both due dates.
        (10, 2): (300, 400, -100, 0, -100),
        (11, 1): (400, 200, 200, 10, 210),
        (11, 2): (200, 200, 0, 0, 0),
    }


def test_late_fees_with_each_month_on_its_own(spark, small_ledger):
    rows = {(r.unit_id, r.month): (r.charge, r.paid, r.pending, r.fee) for r in jobs.late_fees_corrected(spark, small_ledger).collect()}
    assert rows == {(10, 1): (600, 400, 200, 14), (10, 2): (300, None, 300, 15), (11, 1): (400, None, 400, 20), (11, 2): (200, 200, 0, 0)}


def test_unit_ledger_runs_balances_over_all_months(spark, small_ledger):
    rows = {(r.unit_id, r.month): (r.opening_balance, r.charge, r.fee, r.paid, r.closing_balance) for r in jobs.unit_ledger(spark, small_ledger).collect()}
    assert rows == {
        (10, 1): (0, 600, 14, 400, 214), (10, 2): (214, 300, 15, 0, 529), (10, 3): (529, 0, 0, 70, 459),
        (11, 1): (0, 400, 20, 0, 420), (11, 2): (420, 200, 0, 200, 420),
    }


def test_statement_history_shows_payments_and_due_dates(spark, small_ledger):
    rows = {(r.unit_id, r.month): (r.building_id, r.unit_no, r.due1, r.due2, r.n_payments, r.first_paid_on, r.last_paid_on, r.closing_balance)
            for r in jobs.unit_statement_history(spark, small_ledger).collect()}
    january, february = (date(2025, 1, 10), date(2025, 1, 20)), (date(2025, 2, 10), date(2025, 2, 20))
    assert rows == {
        (10, 1): (1, 1, *january, 2, date(2025, 1, 15), date(2025, 1, 25), 214), (10, 2): (1, 1, *february, 0, None, None, 529),
        (10, 3): (1, 1, None, None, 1, date(2025, 3, 1), date(2025, 3, 1), 459),
        (11, 1): (1, 2, *january, 0, None, None, 420), (11, 2): (1, 2, *february, 1, date(2025, 2, 3), date(2025, 2, 3), 420),
    }


def test_debts_by_person_and_building(spark, small_ledger):
    assert [tuple(r) for r in jobs.debt_by_person(spark, small_ledger).collect()] == [(7, 1, 2, 500, 29, 529)]
    assert {tuple(r) for r in jobs.late_fee_totals_by_building(spark, small_ledger).collect()} == {
        (1, 2025, 1, 2, 2, 34, 600), (1, 2025, 2, 2, 1, 15, 300)}
    top = jobs.report_top_debtors_corrected(spark, small_ledger).collect()
    assert [(r.unit_id, r.last_name, r.month, r.fee) for r in top] == [(10, "Paz", 2, 15), (10, "Paz", 1, 14)]


def test_building_balances_stay_current_as_payments_arrive(spark, small_ledger, tmp_path):
    ledger = Ledger.load(spark, small_ledger)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for late in (False, True):   # January's payments arrive last, after a restart
        ledger.payments.where((F.month("paid_on") == 1) == late).write.mode("append").parquet(landing)
        collections.stream_building_month_balance(spark, landing, ledger.units, state)
    expected = {(1, 2025, 1, 1000, 400, 2, 600), (1, 2025, 2, 500, 200, 1, 300), (1, 2025, 3, None, 70, 1, -70)}
    assert {tuple(r) for r in collections.building_month_balance(spark, state, ledger.statements, ledger.expenses).collect()} == expected
    collections.compact_building_month_balance(spark, state)
    assert {tuple(r) for r in collections.building_month_balance(spark, state, ledger.statements, ledger.expenses).collect()} == expected


def test_weekly_cash_flow_counts_a_payment_once_per_line(spark, small_ledger):
    rows = [(r.week, r.week_start, r.ordinary, r.extraordinary, r.total, r.running_total)
            for r in jobs.report_weekly_cash_flow(spark, small_ledger).orderBy("year", "week").collect()]
    assert rows == [
        (1, date(2025, 1, 2), 0, 0, 0, 0),
        (3, date(2025, 1, 15), 100, 100, 200, 200),
        (4, date(2025, 1, 25), 300, 300, 600, 800),
        (6, date(2025, 2, 3), 200, 0, 200, 1000),
        (9, date(2025, 3, 1), 0, 0, 0, 1000),
    ]


def area_under_curve(rows, score):
    ranked = sorted(rows, key=score)
    ranks, at = {}, 0
    while at < len(ranked):
        end = at
        while end < len(ranked) and score(ranked[end]) == score(ranked[at]):
            end += 1
        for k in range(at, end):
            ranks[k] = (at + end + 1) / 2
        at = end
    late = [ranks[k] for k, r in enumerate(ranked) if r["late"]]
    return (sum(late) - len(late) * (len(late) + 1) / 2) / (len(late) * (len(ranked) - len(late)))


def test_late_payment_risk_ranks_as_well_as_past_lateness(spark, small_dir):
    ledger = Ledger.load(spark, small_dir)
    labels = analytics.late_labels(ledger)
    past = labels.where(F.col("year") * 12 + F.col("month") <= 2025 * 12 + 6).groupBy("unit_id").agg(F.avg(F.col("late").cast("double")).alias("past"))
    rows = analytics.late_payment_risk(ledger).join(labels, ["unit_id", "year", "month"]).join(past, "unit_id", "left").na.fill(0.5, ["past"]).collect()
    assert all(0 <= r["risk"] <= 1 for r in rows)
    assert area_under_curve(rows, lambda r: r["risk"]) >= area_under_curve(rows, lambda r: r["past"]) - 0.01


def test_a_chain_of_a_thousand_links_is_one_component(spark):
    edges = spark.range(1000).select((F.col("id") * 37 % 1009).alias("src"), ((F.col("id") + 1) * 37 % 1009).alias("dst"))
    found = connected_components(edges.unionAll(spark.createDataFrame([(2000, 2001), (5, None), (2002, 2002)], "src long, dst long"))).collect()
    assert len(found) == 1003 and {r.component for r in found} == {0, 2000}


def test_reversals_match_a_plain_loop(spark, small_dir):
    entries = [(s, r.payment_id, r.unit_id, r.paid_on, r.amount) for s in ("payments", "bank_entries")
               for r in spark.read.parquet(f"{small_dir}/{s}.parquet").select("payment_id", "unit_id", "paid_on", "amount").collect()]
    order = lambda e: (e[3], e[0] != "payments", e[1])
    fits, taken, expected = {}, set(), set()
    for e in sorted(entries, key=order):
        fits.setdefault((e[2], e[4]), []).append(e)
    for e in sorted((e for e in entries if e[4] < 0), key=order):
        found = next((o for o in reversed(fits.get((e[2], -e[4]), [])) if e[2] is not None and o[3] <= e[3] and o[:2] not in taken), None)
        taken.add(found and found[:2])
        expected.add((e[0], e[1], *((found[0], found[1], found[3]) if found else (None, None, None))))
    rows = jobs.payment_reversals(spark, small_dir).collect()
    assert {(r.source, r.payment_id, r.original_source, r.original_id, r.original_paid_on) for r in rows} == expected
    assert len(rows) == len(expected) and any(e[2] for e in expected)


@pytest.mark.parametrize("first_row", [1, 2, 4])
def test_delimited_files_skip_leading_rows(spark, tmp_path, first_row):
    lines = ["h1;h2", "note", "a;b", "1;x;y", '2;"q"', "3"]
    (tmp_path / "a.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.csv").write_text("\r\n".join(lines) + "\r\n")
    rows = read_delimited(spark, str(tmp_path), ["one", "two"], first_row=first_row).collect()
    expected = [(p[0], p[1] if len(p) > 1 else None) for p in (line.split(";") for line in lines[first_row - 1:])]
    assert sorted(rows, key=str) == sorted(2 * expected, key=str)


def test_a_final_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("123\n", "12,50\n")], "id string, amount string").select(parse_int_id("id"), parse_money("amount")).first()
    assert tuple(row) == (None, None)
