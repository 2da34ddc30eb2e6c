"""Published tables: reruns replace, failed writes change nothing, merges write only what they touch.

All payments below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthbook import jobs
from hearthbook.model import PAYMENT_MONTH, SCHEMAS
from hearthbook.operators.published import PublishedTable
from hearthbook.session import dataset_dir


def payment(payment_id, month, amount, day=5):
    return payment_id, 1, None if month is None else dt.date(2025, month, day), Decimal(amount)


def frame(spark, *rows):
    return spark.createDataFrame(rows, SCHEMAS["payments"])


def content(df):
    return sorted(tuple(r)[:4] for r in df.select("payment_id", "unit_id", "paid_on", "amount").collect())


def test_a_rerun_replaces_the_table_and_an_empty_one_leaves_nothing(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"))
    with pytest.raises(FileNotFoundError):
        table.read()
    first = [payment(1, 1, "5"), payment(2, 2, "6")]
    assert content(table.replace(frame(spark, *first))) == first
    assert content(table.replace(frame(spark, first[1]))) == first[1:]
    assert content(table.replace(frame(spark))) == []
    assert content(table.read(version=1)) == first and table.versions() == [1, 2, 3]


def test_a_failed_write_changes_nothing(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"), PAYMENT_MONTH)
    rows = [payment(1, 1, "5"), payment(2, 2, "6")]
    table.replace(frame(spark, *rows))
    broken = frame(spark, *rows).withColumn("amount", F.when(F.col("payment_id") == 2, F.raise_error(F.lit("stop")).cast("decimal(18,2)")).otherwise(F.col("amount")))
    with pytest.raises(Exception, match="stop"):
        table.replace(broken)
    assert content(table.read()) == rows and table.versions() == [1]


def test_a_merge_writes_only_the_months_it_touches(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "t"), PAYMENT_MONTH)
    table.replace(frame(spark, payment(1, 1, "5"), payment(2, 2, "6"), payment(3, 3, "7"), payment(4, 4, "8"), payment(9, None, "1")))
    before = table._load(1)["parts"]
    # Payment 2 moves from February, which it leaves empty, to March; payment 5 is new in May.
    table.merge(frame(spark, payment(2, 3, "60"), payment(5, 5, "9")), ["payment_id"])
    assert content(table.read().where("paid_on is not null")) == [payment(1, 1, "5"), payment(2, 3, "60"), payment(3, 3, "7"), payment(4, 4, "8"), payment(5, 5, "9")]
    after = table._load(2)["parts"]
    unchanged = {part for part in after if before.get(part) == after[part]}
    assert unchanged == {"year=2025/month=1", "year=2025/month=4", "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__"}
    assert set(after) - unchanged == {"year=2025/month=3", "year=2025/month=5"}
    assert content(table.read().where("year = 2025 and month = 3")) == [payment(2, 3, "60"), payment(3, 3, "7")]
    again = table.merge(frame(spark, payment(2, 3, "60"), payment(5, 5, "9")), ["payment_id"])
    assert again.count() == 6


@pytest.mark.parametrize("job,folder", [(jobs.monthly_statements_all, "statements-2025-02"), (jobs.partition_payments_by_month, "payments_by_month")])
def test_published_jobs_replace_their_earlier_run(spark, small_ledger, job, folder):
    first, second = job(spark, small_ledger).collect(), job(spark, small_ledger).collect()
    assert sorted(first, key=str) == sorted(second, key=str) and first
    table = PublishedTable(spark, f"{dataset_dir(spark, small_ledger)}/tables/{folder}")
    assert len(table.versions()) == 2
    assert sorted(map(str, table.read().collect())) == sorted(map(str, second))
