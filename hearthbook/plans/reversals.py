"""Matching of reversals (negative payments) to the payments they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def match_reversals(payments: DataFrame, bank_entries: DataFrame) -> DataFrame:
    """One row per reversal with the payment it cancels, or nulls if none is left that fits.

    A reversal cancels the latest payment of the same unit and opposite amount, dated no later than
    itself, that no earlier reversal has taken. Within a unit and amount, payments and reversals thus
    pair up like brackets: a payment opens, a reversal closes the last one open. The number of open
    brackets gives each pair its level, and on one level a reversal belongs to the payment just
    before it. Only units and amounts with a reversal are sorted.
    """
    columns = ["payment_id", "unit_id", "paid_on", "amount"]
    entries = (payments.select(F.lit("payments").alias("source"), *columns)
               .unionAll(bank_entries.select(F.lit("bank_entries"), *columns)))
    back = F.col("amount") < 0
    keys = entries.where(back & F.col("unit_id").isNotNull()).select("unit_id", F.abs("amount").alias("size")).distinct()
    rows = entries.withColumn("size", F.abs("amount")).where(F.col("amount") != 0).join(keys, ["unit_id", "size"])

    # Payments of a day come before its reversals, as any of them can be cancelled that day.
    order = ["paid_on", back, F.col("source") != "payments", "payment_id"]
    group = Window.partitionBy("unit_id", "size").orderBy(*order)
    upto = group.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_sum", F.sum(F.when(back, -1).otherwise(1)).over(upto))
    # Reversals that found nothing open don't count towards the level.
    rows = rows.withColumn("_unmatched", F.greatest(F.lit(0), -F.min("_sum").over(upto)))
    rows = rows.withColumn("_level", F.col("_sum") + F.col("_unmatched") + F.when(back, 1).otherwise(0))
    alone = back & (F.col("_unmatched") > F.coalesce(F.lag("_unmatched").over(group), F.lit(0)))
    rows = rows.withColumn("_alone", alone)
    level = Window.partitionBy("unit_id", "size", "_alone", "_level").orderBy(*order)
    original = F.lag(F.struct("source", "payment_id", "paid_on")).over(level)
    matched = (rows.withColumn("_original", F.when(~F.col("_alone"), original)).where(back)
               .select("source", *columns, F.col("_original.source").alias("original_source"),
                       F.col("_original.payment_id").alias("original_id"), F.col("_original.paid_on").alias("original_paid_on")))
    without_unit = entries.where(back & F.col("unit_id").isNull()).select(
        "source", *columns, F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("date"))
    return matched.unionAll(without_unit)
