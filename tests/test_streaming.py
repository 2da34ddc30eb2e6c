"""Streaming jobs over small files landed by the tests, restarted between landings.

All ids, accounts and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hearthbook.model import  SCHEMAS
from hearthbook.streaming import collections

D = dt.date
UNITS = [(1, 10, 1, "1", "A", Decimal("60.0000"), 11111111), (2, 10, 2, "1", "B", Decimal("40.0000"), 22222222),
         (3, 20, 1, "PB", None, Decimal("100.0000"), None)]
PEOPLE = [(11111111, "Ana", "Gómez", "ana@mail.test", None, "0" * 22, 1),
          (22222222, "Luis", "Pérez", "luis@mail.test", None, "1" * 22, 0)]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_collections_update_old_dates_and_survive_restarts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    units = spark.createDataFrame(UNITS, SCHEMAS["units"])
    first = [(1, 1, D(2024, 3, 1), Decimal("10.00")), (2, 2, D(2024, 3, 1), Decimal("5.50")),
             (3, None, D(2024, 3, 1), Decimal("99.00")), (4, 9, D(2024, 3, 2), Decimal("1.00"))]
    late = [(5, 1, D(2024, 3, 1), Decimal("-2.00")), (6, 3, D(2024, 1, 15), Decimal("7.25")),
            (7, 1, D(2024, 3, 1), Decimal("0.00"))]
    _land(spark, first, SCHEMAS["payments"], landing)
    collections.stream_daily_collections(spark, landing, units, state)
    assert _rows(collections.daily_collections(spark, state)) == [(10, D(2024, 3, 1), 2, Decimal("15.50"))]
    collections.stream_daily_collections(spark, landing, units, state)   # restart, nothing new
    collections.compact_daily_collections(spark, state)
    assert _rows(collections.daily_collections(spark, state)) == [(10, D(2024, 3, 1), 2, Decimal("15.50"))]
    _land(spark, late, SCHEMAS["payments"], landing)
    collections.stream_daily_collections(spark, landing, units, state)
    got = _rows(collections.daily_collections(spark, state))
    assert got == [(10, D(2024, 3, 1), 4, Decimal("13.50")), (20, D(2024, 1, 15), 1, Decimal("7.25"))]


def test_unit_month_paid_matches_batch(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    rows = [(i, 1 if i % 3 else 2, D(2024, 1 + i % 2, 1 + i % 27), Decimal(i) / 4) for i in range(1, 40)]
    for part in (rows[:15], rows[15:30], rows[30:] + [(99, None, D(2024, 1, 1), Decimal("1.00"))]):
        _land(spark, part, SCHEMAS["payments"], landing)
        collections.stream_unit_month_paid(spark, landing, state)
    batch = collections.unit_month_totals(spark.createDataFrame(rows, SCHEMAS["payments"]))
    assert _rows(collections.unit_month_paid(spark, state)) == _rows(batch)


def test_batches_append_their_own_totals_and_compaction_adds_them_up(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    days = [D(2024, 1, 9), D(2024, 1, 2), D(2024, 1, 20)]
    for k, day in enumerate(days):
        _land(spark, [(k, 1, day, Decimal(10 ** k))], SCHEMAS["payments"], landing)
        collections.stream_unit_month_paid(spark, landing, state)
        written = spark.read.parquet(str(tmp_path / "state" / "updates" / f"batch_id={k}"))
        assert [(r.paid, r.n_payments) for r in written.collect()] == [(Decimal(10 ** k), 1)]
        if k < 2:
            collections.compact_unit_month_paid(spark, state)
    assert _rows(collections.unit_month_paid(spark, state)) == [(1, 2024, 1, Decimal("111.00"), 3, days[1], days[2])]


def test_units_are_not_broadcast_for_each_batch(spark):
    payments, units = spark.createDataFrame([], SCHEMAS["payments"]), spark.createDataFrame(UNITS, SCHEMAS["units"])
    for totals in (collections.daily_collections_totals, collections.building_month_totals):
        assert "Broadcast" not in totals(payments, units)._jdf.queryExecution().sparkPlan().toString()


BANK_1 = [("1001", "05/01/2026", "0" * 22, "100,00"), ("1002", "06/01/2026", "1" * 22, "50"),
          ("1003", "07/01/2026", "0" * 22, "7"), ("x", "07/01/2026", "0" * 22, "7"),
          ("1004", "99/01/2026", "0" * 22, "1")]
BANK_2 = [("1002", "06/01/2026", "1" * 22, "50"),         # identical copy: counts once
          ("1003", "07/01/2026", "0" * 22, "8"),          # same id, other amount: retracts 1003
          ("x", "07/01/2026", "0" * 22, "7"),             # second copy of a bad row
          ("1005", "30/12/2025", None, "3,5")]            # late row, no account


PEOPLE_1 = [("ana", "gómez", "11111111", "ana@new.test", None, None, "1"),
            ("Eva", "Paz", "33333333", "eva@mail.test", None, None, "0"),
            ("Tom", "Lee", " ", "tom@mail.test", None, None, None)]
PEOPLE_2 = [("Eva", "Paz", "033333333", "eva@mail.test", None, None, "0"),   # same id in another batch
            ("Rui", "Sa", "44444444", "rui@mail.test", "  7 ", "9" * 24, "S")]
