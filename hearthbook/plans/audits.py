"""Data quality audits and expense analyses over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.model import ORDINARY, Ledger


def share_sum_check(ledger: Ledger) -> DataFrame:
    """Per building: units, NULL shares, the sum of shares and its deviation from 100."""
    share_sum = F.coalesce(F.sum("share_pct"), F.lit(0)).cast("decimal(17,4)")
    return (ledger.units.groupBy("building_id")
            .agg(F.count(F.lit(1)).alias("n_units"),
                 F.count(F.when(F.col("share_pct").isNull(), F.lit(1))).alias("null_shares"),
                 share_sum.alias("share_sum"))
            .withColumn("deviation", (F.col("share_sum") - F.lit(100)).cast("decimal(18,4)")))


def units_without_person(ledger: Ledger) -> DataFrame:
    """Units with nobody to bill: vacant, or holding a person missing from people."""
    known = ledger.people.select("person_id").withColumn("_known", F.lit(True))
    rows = ledger.units.join(known, "person_id", "left")
    reason = (F.when(F.col("person_id").isNull(), F.lit("vacant"))
              .when(F.col("_known").isNull(), F.lit("unknown_person")))
    return (rows.select("unit_id", "building_id", "unit_no", "person_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def shared_accounts(ledger: Ledger) -> DataFrame:
    """Bank accounts held by two or more people, with their ids and the units they hold."""
    people = ledger.people.where(F.col("account").isNotNull()).select("account", "person_id")
    shared = people.groupBy("account").count().where(F.col("count") >= 2).drop("count")
    holders = people.join(shared, "account", "left_semi")
    per_account = holders.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_people"), F.array_sort(F.collect_list("person_id")).alias("person_ids"))
    units = (holders.join(ledger.units.select("unit_id", "person_id"), "person_id")
             .groupBy("account").agg(F.countDistinct("unit_id").alias("n_units")))
    return (per_account.join(units, "account", "left")
            .select("account", "n_people", "person_ids",
                    F.coalesce(F.col("n_units"), F.lit(0)).cast("long").alias("n_units")))


def _orphans(name: str, refs: DataFrame, col: str, keys: DataFrame, key: str) -> DataFrame:
    present = refs.select(F.col(col).alias("ref")).where(F.col("ref").isNotNull())
    counted = present.groupBy("ref").count()   # each distinct value is looked up once
    found = keys.select(F.col(key).alias("ref")).distinct().withColumn("_found", F.lit(True))
    return (counted.join(found, "ref", "left")
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n_refs"),
                 F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("count"))), F.lit(0))
                  .cast("long").alias("n_orphans"))
            .select(F.lit(name).alias("relation"), "n_refs", "n_orphans"))


def orphan_references(ledger: Ledger) -> DataFrame:
    """For each reference between stored tables: how many rows use it and how many point nowhere."""
    checks = [
        ("units.building_id", ledger.units, "building_id", ledger.buildings, "building_id"),
        ("units.person_id", ledger.units, "person_id", ledger.people, "person_id"),
        ("statements.building_id", ledger.statements, "building_id", ledger.buildings, "building_id"),
        ("expenses.statement_id", ledger.expenses, "statement_id", ledger.statements, "statement_id"),
        ("payments.unit_id", ledger.payments, "unit_id", ledger.units, "unit_id"),
    ]
    out = None
    for check in checks:
        part = _orphans(*check)
        out = part if out is None else out.unionByName(part)
    return out


def statement_duplicates(ledger: Ledger) -> DataFrame:
    """Building-months with more than one statement."""
    keys = ["building_id", "year", "month"]
    repeated = ledger.statements.groupBy(*keys).count().where(F.col("count") >= 2).drop("count")
    return (ledger.statements.join(repeated, keys, "left_semi").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("statement_id")).alias("statement_ids")))


def _ordinary_by_month(ledger: Ledger) -> DataFrame:
    lines = (ledger.expenses.where((F.col("expense_type") == ORDINARY) & F.col("amount").isNotNull())
             .select("statement_id", "category", "amount"))
    stmts = ledger.statements.select("statement_id", "building_id", "year", "month")
    return (lines.groupBy("statement_id", "category").agg(F.sum("amount").alias("amount"))
            .join(stmts, "statement_id")
            .groupBy("building_id", "year", "month", "category").agg(F.sum("amount").alias("amount")))


def expense_category_trend(ledger: Ledger) -> DataFrame:
    """Each building's ordinary expense per category and month, with the change from the previous month."""
    cur = _ordinary_by_month(ledger).withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    prev = cur.select("building_id", "category", (F.col("_m") + 1).alias("_m"),
                      F.col("amount").alias("previous_amount"))
    rows = cur.join(prev, ["building_id", "category", "_m"], "left")
    return rows.select(
        "building_id", "year", "month", "category",
        F.col("amount").cast("decimal(28,2)"), F.col("previous_amount").cast("decimal(28,2)"),
        (F.col("amount") - F.col("previous_amount")).cast("decimal(29,2)").alias("change"),
    )


def category_share_of_expenses(ledger: Ledger) -> DataFrame:
    """Each ordinary category's part of a building's ordinary spending per year."""
    per_year = (_ordinary_by_month(ledger).groupBy("building_id", "year", "category")
                .agg(F.sum("amount").cast("decimal(28,2)").alias("amount")))
    # A building-year has one row per category, so this window stays small.
    total = F.sum("amount").over(Window.partitionBy("building_id", "year"))
    return per_year.withColumn(
        "share", F.when(total != 0, F.col("amount").cast("double") / total.cast("double")))
