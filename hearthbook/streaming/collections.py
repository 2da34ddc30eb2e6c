"""Collections kept current as payments are booked: per building and day, per unit and month.

Each micro-batch appends the totals of its own payments, one row per key that it touched, and readers add
them up. So a batch costs what its payments cost, however long the history is, and payments booked
months after their date still count in their day or month. Compaction adds up the batches so far.
Payments are summed per unit before they meet the units, so a unit with many payments does not
skew that join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthbook.model import SCHEMAS
from hearthbook.operators.merge import join_path
from hearthbook.streaming.sink import BATCH_COL, batch_writer, compact, file_stream, read_batches, run_until_caught_up

DAILY_SCHEMA = T.StructType([
    T.StructField("building_id", T.LongType()), T.StructField("paid_on", T.DateType()),
    T.StructField("n_payments", T.LongType()), T.StructField("amount", T.DecimalType(28, 2)),
])

UNIT_MONTH_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("paid", T.DecimalType(28, 2)),
    T.StructField("n_payments", T.LongType()), T.StructField("first_paid_on", T.DateType()),
    T.StructField("last_paid_on", T.DateType()),
])


BUILDING_MONTH_SCHEMA = T.StructType([
    T.StructField("building_id", T.LongType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("collected", T.DecimalType(28, 2)),
    T.StructField("n_payments", T.LongType()),
])


DAILY_KEYS, UNIT_MONTH_KEYS, BUILDING_MONTH_KEYS = ["building_id", "paid_on"], ["unit_id", "year", "month"], ["building_id", "year", "month"]


def _by_building(paid: DataFrame, units: DataFrame, period: list[str], amount: str) -> DataFrame:
    """Sums per unit and period (amount, n_payments), added up per building."""
    # A broadcast would send all units through the driver once for every micro-batch.
    known = paid.join(units.select("unit_id", "building_id").hint("merge"), "unit_id")
    return known.groupBy("building_id", *period).agg(
        F.sum("n_payments").alias("n_payments"), F.sum("amount").cast("decimal(28,2)").alias(amount))


def daily_collections_totals(payments: DataFrame, units: DataFrame) -> DataFrame:
    """Payments per building (the unit's) and day; payments without a known unit are left out."""
    paid = payments.where(F.col("unit_id").isNotNull()).groupBy("unit_id", "paid_on").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("amount"))
    return _by_building(paid, units, ["paid_on"], "amount")


def unit_month_totals(payments: DataFrame) -> DataFrame:
    """Each unit's paid amount, number of payments and first and last payment date per month."""
    return (payments.where(F.col("unit_id").isNotNull())
            .groupBy("unit_id", F.year("paid_on").alias("year"), F.month("paid_on").alias("month"))
            .agg(F.sum("amount").cast("decimal(28,2)").alias("paid"),
                 F.count(F.lit(1)).alias("n_payments"),
                 F.min("paid_on").alias("first_paid_on"), F.max("paid_on").alias("last_paid_on")))


def building_month_totals(payments: DataFrame, units: DataFrame) -> DataFrame:
    """Payments per building (the unit's) and month; payments without a known unit are left out."""
    paid = unit_month_totals(payments).withColumnRenamed("paid", "amount")
    return _by_building(paid, units, ["year", "month"], "collected")


def _run(payments: DataFrame, totals: Callable[[DataFrame], DataFrame], state_dir: str) -> None:
    """Append each micro-batch's totals; a replayed batch replaces its own."""
    writer = payments.writeStream.foreachBatch(batch_writer(join_path(state_dir, "updates"), lambda batch, _: totals(batch)))
    run_until_caught_up(writer, join_path(state_dir, "checkpoint"))


def _added_up(rows: DataFrame, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The totals of all batches per key, with the latest batch that had the key."""
    how = {"first_paid_on": F.min, "last_paid_on": F.max}
    return rows.groupBy(*keys).agg(
        *[how.get(f.name, F.sum)(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in keys],
        F.max(BATCH_COL).alias(BATCH_COL)).select(*schema.fieldNames(), BATCH_COL)


def _current(spark: SparkSession, state_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    return _added_up(read_batches(spark, join_path(state_dir, "updates"), schema), schema, keys).drop(BATCH_COL)


def _compact(spark: SparkSession, state_dir: str, schema: T.StructType, keys: list[str]) -> None:
    compact(spark, join_path(state_dir, "updates"), schema, lambda rows: _added_up(rows, schema, keys))


def stream_daily_collections(spark: SparkSession, landing: str, units: DataFrame, state_dir: str,
                             files_per_batch: int = 1) -> None:
    """Consume the payment files landed so far into the daily collections of `state_dir`."""
    payments = file_stream(spark, landing, SCHEMAS["payments"], files_per_batch)
    _run(payments, lambda batch: daily_collections_totals(batch, units), state_dir)


def daily_collections(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current daily collections: each building-day's totals over all batches."""
    return _current(spark, state_dir, DAILY_SCHEMA, DAILY_KEYS)


def stream_unit_month_paid(spark: SparkSession, landing: str, state_dir: str, files_per_batch: int = 1) -> None:
    """Consume the payment files landed so far into the unit-month totals of `state_dir`."""
    payments = file_stream(spark, landing, SCHEMAS["payments"], files_per_batch)
    _run(payments, unit_month_totals, state_dir)


def unit_month_paid(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current unit-month totals over all batches."""
    return _current(spark, state_dir, UNIT_MONTH_SCHEMA, UNIT_MONTH_KEYS)


def stream_building_month_balance(spark: SparkSession, landing: str, units: DataFrame, state_dir: str,
                                  files_per_batch: int = 1) -> None:
    """Consume the payment files landed so far into the building-month collections of `state_dir`."""
    payments = file_stream(spark, landing, SCHEMAS["payments"], files_per_batch)
    _run(payments, lambda batch: building_month_totals(batch, units), state_dir)


def building_month_balance(spark: SparkSession, state_dir: str, statements: DataFrame, expenses: DataFrame) -> DataFrame:
    """What each building billed and has collected so far per month, and the difference."""
    keys = BUILDING_MONTH_KEYS
    billed = (statements.join(expenses.groupBy("statement_id").agg(F.sum("amount").alias("amount")), "statement_id")
              .groupBy(*keys).agg(F.sum("amount").cast("decimal(28,2)").alias("billed")))
    rows = billed.join(_current(spark, state_dir, BUILDING_MONTH_SCHEMA, keys), keys, "full")
    collected = F.coalesce("collected", F.lit(0)).cast("decimal(28,2)")
    return rows.select(*keys, "billed", collected.alias("collected"),
                       F.coalesce("n_payments", F.lit(0)).cast("long").alias("n_payments"),
                       (F.coalesce("billed", F.lit(0)).cast("decimal(28,2)") - collected).cast("decimal(29,2)").alias("balance"))


def compact_building_month_balance(spark: SparkSession, state_dir: str) -> None:
    """Snapshot each building-month's totals so later reads skip the older batches."""
    _compact(spark, state_dir, BUILDING_MONTH_SCHEMA, BUILDING_MONTH_KEYS)


def compact_daily_collections(spark: SparkSession, state_dir: str) -> None:
    """Snapshot each building-day's totals so later reads skip the older batches."""
    _compact(spark, state_dir, DAILY_SCHEMA, DAILY_KEYS)


def compact_unit_month_paid(spark: SparkSession, state_dir: str) -> None:
    """Snapshot each unit-month's totals so later reads skip the older batches."""
    _compact(spark, state_dir, UNIT_MONTH_SCHEMA, UNIT_MONTH_KEYS)
