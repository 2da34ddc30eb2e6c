"""The forecast of collected and spent money: lines worked out by hand, and its error on stored tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from hearthbook import jobs


def test_forecast_follows_the_line_through_each_buildings_months(spark, tmp_path):
    tables = {
        "buildings": ("building_id long, name string", [(1, "A"), (2, "B")]),
        "units": ("unit_id long, building_id long, unit_no int, floor string, door string, share_pct decimal(7,4), person_id long",
                  [(10, 1, 1, "1", "A", D("100"), None)]),
        "statements": ("statement_id long, building_id long, year int, month int, due1 date, due2 date",
                       [(100, 1, 2025, 6, None, None), (101, 1, 2025, 7, None, None)]),
        "expenses": ("expense_id long, statement_id long, expense_type int, category string, amount decimal(18,2)",
                     [(1, 100, 0, "water", D("60")), (2, 100, 1, "pump", None), (3, 101, 0, "water", D("999"))]),
        # 100 in April, 120 in May, 140 in June; July is past the months to learn from.
        "payments": ("payment_id long, unit_id long, paid_on date, amount decimal(18,2)",
                     [(1, 10, date(2025, 4, 1), D("100")), (2, 10, date(2025, 5, 2), D("70")), (3, 10, date(2025, 5, 31), D("50")),
                      (4, 10, date(2025, 6, 30), D("140")), (5, 10, date(2025, 7, 1), D("999")), (6, None, date(2025, 6, 1), D("999"))]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {(r.building_id, r.year, r.month): (r.expected_collected, r.expected_spent)
             for r in jobs.cash_forecast(spark, str(tmp_path)).collect()}
    assert set(found) == {(b, 2025, m) for b in (1, 2) for m in range(7, 13)}
    for m in range(7, 13):
        assert found[1, 2025, m] == (pytest.approx(160 + 20 * (m - 7)), 60)
        assert found[2, 2025, m] == (None, None)


def test_forecast_beats_the_mean_of_the_last_three_months(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    paid = (table("payments").join(table("units"), "unit_id").groupBy("building_id", F.year("paid_on").alias("year"), F.month("paid_on").alias("month"))
            .agg(F.sum("amount").cast("double").alias("total")))
    spent = (table("expenses").where("amount is not null").join(table("statements"), "statement_id").groupBy("building_id", "year", "month")
             .agg(F.sum("amount").cast("double").alias("total")))
    for totals, column in ((paid, "expected_collected"), (spent, "expected_spent")):
        base = totals.where("year = 2025 and month between 4 and 6").groupBy("building_id").agg(F.avg("total").alias("base")).where("base > 0")
        errors = jobs.cash_forecast(spark, folder).join(totals, ["building_id", "year", "month"]).join(base, "building_id").agg(
            F.avg(F.abs(F.col(column) - F.col("total")) / F.col("base")), F.avg(F.abs(F.col("base") - F.col("total")) / F.col("base"))).first()
        assert errors[0] <= errors[1]
