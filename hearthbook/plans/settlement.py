"""Which payment settled which charge."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.model import Ledger
from hearthbook.operators.merge import materialize
from hearthbook.operators.ranges import join_range
from hearthbook.operators.relational import LARGE_GROUP, is_among, large_groups, sequence_within_groups
from hearthbook.plans.billing import prorate_charges

#: Amounts are laid end to end in units of a millionth.
SCALE = 1_000_000
NAMES = ("kind", "id", "day", "low", "high")


def _entries(ledger: Ledger) -> DataFrame:
    """All charges and payments of units, as debits or credits with their absolute amount."""
    charges = prorate_charges(ledger).join(ledger.statements.select("statement_id", "due1"), "statement_id").select(
        "unit_id", F.lit("charge").alias("kind"), F.col("statement_id").alias("id"), F.col("due1").alias("day"), F.col("charge").alias("amount"))
    payments = ledger.payments.where(F.col("unit_id").isNotNull()).select(
        "unit_id", F.lit("payment").alias("kind"), F.col("payment_id").alias("id"), F.col("paid_on").alias("day"), "amount")
    rows = charges.unionByName(payments).where(F.col("amount") != 0)
    return rows.select("unit_id", "kind", "id", "day", ((F.col("kind") == "charge") == (F.col("amount") > 0)).alias("debit"),
                       (F.abs("amount") * SCALE).cast("long").alias("size"))


def _settled(met: DataFrame) -> DataFrame:
    """The result's columns from pairs of a debit and a credit, each with the places that it covers."""
    overlap = F.least("debit_high", "credit_high") - F.greatest("debit_low", "credit_low") + 1
    return met.select("unit_id", "debit_kind", "debit_id", "credit_kind", "credit_id",
                      (overlap.cast("decimal(19,0)") * F.lit(Decimal(1) / SCALE)).cast("decimal(38,6)").alias("amount"),
                      F.datediff("credit_day", "debit_day").alias("days_late"))


def _meet_in_windows(entries: DataFrame) -> DataFrame:
    """Pairs of debits and credits that overlap, for units whose entries fit one task.

    Read from the end, the last entry of the other line before an end is the one that covers it. All
    windows are of one unit, so the entries are shuffled once.
    """
    unit, debit = Window.partitionBy("unit_id"), F.col("debit")
    by_date = unit.orderBy("day", "kind", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    debits, credits = (F.sum(F.when(side, F.col("size"))).over(by_date) for side in (debit, ~debit))
    placed = entries.withColumn("high", F.when(debit, debits).otherwise(credits)).withColumn("low", F.col("high") - F.col("size") + 1)
    # Where both end at once, the credit comes first, so that the two meet once.
    from_end = unit.orderBy(F.col("high").desc(), "debit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    entry = F.struct(*NAMES)
    met = placed.select("unit_id", F.last(F.when(debit, entry), ignorenulls=True).over(from_end).alias("_debit"),
                        F.last(F.when(~debit, entry), ignorenulls=True).over(from_end).alias("_credit"))
    # A credit that ends with a debit sees the next debit, which starts only after it; they don't overlap.
    return met.where((F.col("_debit.low") <= F.col("_credit.high")) & (F.col("_credit.low") <= F.col("_debit.high"))).select(
        "unit_id", *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for side in ("debit", "credit") for c in NAMES])


def _meet_by_range(entries: DataFrame, path: str) -> DataFrame:
    """The same pairs for units with too many entries for one task: running totals and look-ups are both
    spread over many tasks. Every end is looked up among the intervals of the other line."""
    side = F.concat_ws("/", "unit_id", "debit")
    placed = materialize(sequence_within_groups(entries, side, ["day", "kind", "id"], seq_col="low", weight="size", seq_type="long")
                         .withColumn("high", F.col("low") + F.col("size") - 1), path)

    def line(debits: bool, prefix: str) -> DataFrame:
        return placed.where(F.col("debit") == debits).select("unit_id", *[F.col(c).alias(f"{prefix}_{c}") for c in NAMES])

    debits, credits = line(True, "debit"), line(False, "credit")
    ended_debit = join_range(debits, credits, ["unit_id"], "debit_high", "credit_low", "credit_high")
    # Where both end at once, the row above has them already.
    ended_credit = join_range(credits, debits, ["unit_id"], "credit_high", "debit_low", F.col("debit_high") - 1)
    return ended_debit.unionByName(ended_credit)


def allocate_payments(ledger: Ledger, run_dir: str, limit: int = LARGE_GROUP) -> DataFrame:
    """One row per debit and credit of a unit that meet: how much was settled, and how many days late.

    Credits (payments, and charges below zero) settle debits (charges, and payments sent back) in the order
    of their dates, each in full before the next. Laid end to end, a unit's debits and its credits cover two
    lines; a debit and a credit meet where they overlap, and each overlap ends where one of the two ends.
    Units with more than `limit` payments are spread over many tasks.
    """
    entries = _entries(ledger)
    # A unit has one charge per statement, so its payments tell whether it is large.
    large = large_groups(ledger.payments, "unit_id", limit)
    rows = _settled(_meet_in_windows(entries.where(~is_among("unit_id", large))))
    if large:
        rows = rows.unionByName(_settled(_meet_by_range(entries.where(is_among("unit_id", large)), f"{run_dir}/settlement-lines")))
    return rows
