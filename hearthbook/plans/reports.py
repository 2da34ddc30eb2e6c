"""Collection reports: weekly cash flow, month matrices, top months and payment reconciliation.

Payments are matched to statements by the unit's building and the calendar month of the
payment date. Before that match, payments are pre-aggregated per unit and day (or per unit,
day and amount where each payment is rounded on its own). The time span is fixed while the
data grows, so even the unit that makes a large share of all payments contributes a bounded
number of rows to every join and shuffle after that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import door_label, month_name_en, week_of_year
from hearthbook.model import EXPENSE_TYPE_LABELS, EXTRAORDINARY, ORDINARY, Ledger
from hearthbook.operators.relational import (
    check_month_range, date_range_filter, filter_optional, pivot_months, round_ratio,
)
from hearthbook.plans.billing import month_lines, unit_month_paid


def payment_days(payments: DataFrame, by_amount: bool = False) -> DataFrame:
    """Payments summed per (unit_id, paid_on), or counted per (unit_id, paid_on, amount).

    With by_amount, `amount` stays a single payment's amount and `n_payments` says how many
    payments share it, so per-payment rounding can still be applied exactly once per payment.
    """
    if by_amount:
        g = payments.groupBy("unit_id", "paid_on", "amount").agg(F.count(F.lit(1)).alias("n_payments"))
    else:
        g = payments.groupBy("unit_id", "paid_on").agg(
            F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n_payments"))
    return g.withColumn("year", F.year("paid_on")).withColumn("month", F.month("paid_on"))


def _with_month_lines(days: DataFrame, ledger: Ledger, how: str = "left") -> DataFrame:
    units = ledger.units.select("unit_id", "building_id")
    ml = month_lines(ledger)
    joined = days.join(units, "unit_id", "left" if how == "left" else "inner")
    return joined.join(ml, ["building_id", "year", "month"], how)


def _with_split(rows: DataFrame) -> DataFrame:
    """Adds each payment's ordinary and extraordinary parts, by its statement month's line sums.

    The parts are named columns rather than inlined expressions, so the exact rounding is
    generated once per row instead of once per use.
    """
    o = F.coalesce(F.col("ordinary_sum"), F.lit(0)).cast("decimal(28,2)")
    e = F.coalesce(F.col("extraordinary_sum"), F.lit(0)).cast("decimal(28,2)")
    rows = rows.withColumn("_o", o).withColumn("_t", o + e)
    amount = F.col("amount")
    ordinary = F.when(F.col("_t") != 0, round_ratio(amount, F.col("_o"), F.col("_t"), 2)) \
                .otherwise(amount.cast("decimal(38,2)"))
    rows = rows.withColumn("_ordinary", ordinary)
    return rows.withColumn("_extraordinary", (amount - F.col("_ordinary")).cast("decimal(38,2)")).drop("_o", "_t")


def weekly_cash_flow(ledger: Ledger, start=None, end=None, building_id=None, expense_type=None,
                     semantics: str = "reference") -> DataFrame:
    """Weekly collections split by expense type, with the period average and a running total.

    Weeks are those with a payment in [start, end] (None leaves a side open); their first and
    last dates come from all those payments whatever the filters. semantics='reference'
    counts a payment once per expense line of its statement month; 'corrected' counts it once,
    split by the month's ordinary and extraordinary line sums.
    """
    if expense_type not in (None, ORDINARY, EXTRAORDINARY):
        raise ValueError(f"unknown expense type {expense_type!r}")
    payments = date_range_filter(ledger.payments, "paid_on", start=start, end=end)
    corrected = semantics == "corrected"
    if semantics not in ("reference", "corrected"):
        raise ValueError(f"unknown semantics {semantics!r}")
    rows = _with_month_lines(payment_days(payments, by_amount=corrected), ledger)
    rows = rows.withColumn("week", week_of_year("paid_on"))

    n_ord, n_ext = F.col("ordinary_lines"), F.col("extraordinary_lines")
    if corrected:
        rows = _with_split(rows)
        ordinary, extraordinary = F.col("_ordinary"), F.col("_extraordinary")
        n = F.col("n_payments")
        ord_v, ext_v = ordinary * n, extraordinary * n
        matched = F.col("n_statements").isNotNull()
        no_total = (F.coalesce(F.col("ordinary_sum"), F.lit(0)) + F.coalesce(F.col("extraordinary_sum"), F.lit(0))) == 0
        has_type = {ORDINARY: matched & ((n_ord > 0) | no_total), EXTRAORDINARY: matched & (n_ext > 0)}
    else:
        ord_v, ext_v = F.col("amount") * n_ord, F.col("amount") * n_ext
        matched = F.lit(True)
        has_type = {ORDINARY: n_ord > 0, EXTRAORDINARY: n_ext > 0}

    # Corrected: only payments matched to a statement month count; unmatched ones add zero.
    keep = matched if corrected else F.lit(True)
    if building_id is not None:
        keep = keep & (F.col("building_id") == F.lit(building_id))
    if expense_type is not None:
        keep = keep & has_type[expense_type]
    take_ord = keep if expense_type in (None, ORDINARY) else F.lit(False)
    take_ext = keep if expense_type in (None, EXTRAORDINARY) else F.lit(False)

    zero = F.lit(0).cast("decimal(38,2)")
    weekly = rows.groupBy("year", "week").agg(
        F.min("paid_on").alias("week_start"), F.max("paid_on").alias("week_end"),
        F.coalesce(F.sum(F.when(take_ord, ord_v)), zero).cast("decimal(38,2)").alias("ordinary"),
        F.coalesce(F.sum(F.when(take_ext, ext_v)), zero).cast("decimal(38,2)").alias("extraordinary"),
        F.count(F.when(keep, F.lit(1))).alias("_kept"),
    )
    if building_id is not None or expense_type is not None:
        weekly = weekly.where(F.col("_kept") > 0)
    weekly = weekly.withColumn("total", (F.col("ordinary") + F.col("extraordinary")).cast("decimal(38,2)"))
    # At most 54 weeks a year reach these two windows, so running them in one partition is cheap.
    everything = Window.partitionBy()
    running = Window.orderBy("year", "week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weekly.select(
        "year", "week", "week_start", "week_end", "ordinary", "extraordinary", "total",
        round_ratio(F.sum("total").over(everything), F.lit(1), F.count(F.lit(1)).over(everything))
         .alias("period_avg"),
        F.sum("total").over(running).cast("decimal(38,2)").alias("running_total"),
    ).orderBy("year", "week")


def weekly_cash_flow_by_building(ledger: Ledger) -> DataFrame:
    """Weekly collections per building, each payment split once, with running totals per building."""
    rows = _with_month_lines(payment_days(ledger.payments, by_amount=True), ledger, how="inner")
    rows = _with_split(rows.where((F.col("ordinary_lines") + F.col("extraordinary_lines")) > 0))
    ordinary, extraordinary = F.col("_ordinary"), F.col("_extraordinary")
    n = F.col("n_payments")
    weekly = (rows.withColumn("week", week_of_year("paid_on"))
              .groupBy("building_id", "year", "week")
              .agg(F.sum(ordinary * n).cast("decimal(38,2)").alias("ordinary"),
                   F.sum(extraordinary * n).cast("decimal(38,2)").alias("extraordinary"),
                   F.sum(n).alias("n_payments")))
    w = Window.partitionBy("building_id").orderBy("year", "week").rowsBetween(Window.unboundedPreceding, 0)
    total = (F.col("ordinary") + F.col("extraordinary")).cast("decimal(38,2)")
    return weekly.select(
        "building_id", "year", "week", "ordinary", "extraordinary", total.alias("total"),
        F.col("n_payments").cast("long"), F.sum(total).over(w).cast("decimal(38,2)").alias("running_total"),
    )


def collections_by_type(ledger: Ledger, year: int, building_id=None, semantics: str = "reference") -> DataFrame:
    """Expense type by month matrix of a year's payments matched to their statement month."""
    corrected = semantics == "corrected"
    if semantics not in ("reference", "corrected"):
        raise ValueError(f"unknown semantics {semantics!r}")
    payments = date_range_filter(ledger.payments, "paid_on", year=year).where(F.col("unit_id").isNotNull())
    rows = _with_month_lines(payment_days(payments, by_amount=corrected), ledger, how="inner")
    rows = filter_optional(rows, building_id=building_id)
    n_ord, n_ext = F.col("ordinary_lines"), F.col("extraordinary_lines")
    if corrected:
        rows = _with_split(rows.where((n_ord + n_ext) > 0))
        ordinary, extraordinary = F.col("_ordinary"), F.col("_extraordinary")
        n = F.col("n_payments")
        parts = [(ORDINARY, ordinary * n, n_ord > 0), (EXTRAORDINARY, extraordinary * n, n_ext > 0)]
    else:
        a = F.col("amount")
        parts = [(ORDINARY, a * n_ord, n_ord > 0), (EXTRAORDINARY, a * n_ext, n_ext > 0)]
    stacked = rows.select("month", F.explode(F.array(*[
        F.struct(F.lit(t).alias("expense_type"), v.cast("decimal(38,2)").alias("value"), present.alias("present"))
        for t, v, present in parts
    ])).alias("p")).select("month", "p.*")
    present = stacked.groupBy("expense_type").agg(F.max(F.col("present").cast("int")).alias("present"))
    matrix = pivot_months(stacked, ["expense_type"], "month", F.col("value"))
    labels = F.when(F.col("expense_type") == ORDINARY, F.lit(EXPENSE_TYPE_LABELS[ORDINARY])) \
              .otherwise(F.lit(EXPENSE_TYPE_LABELS[EXTRAORDINARY]))
    month_cols = [c for c in matrix.columns if c != "expense_type"]
    return (matrix.join(present.where(F.col("present") == 1), "expense_type")
            .orderBy("expense_type")
            .select(labels.alias("expense_type_label"), *[F.col(c).cast("decimal(38,2)") for c in month_cols]))


def collections_by_door(ledger: Ledger, year: int, first_month: int = 1, last_month: int = 12,
                        building_id=None) -> DataFrame:
    """Door by month matrix, pooling every unit with the same door label across floors and buildings.

    Units without a door give one all-zero row with a NULL label, as they match no label.
    """
    months = check_month_range(first_month, last_month)
    units = filter_optional(ledger.units, building_id=building_id).select("unit_id", door_label("door").alias("door"))
    labels = units.select("door").distinct()
    payments = date_range_filter(ledger.payments, "paid_on", year=year)
    paid = (unit_month_paid(payments).where(F.col("month").between(first_month, last_month))
            .join(units.where(F.col("door").isNotNull()), "unit_id"))
    matrix = pivot_months(paid, ["door"], "month", F.col("paid"), months)
    out = labels.join(matrix, "door", "left")
    month_cols = [c for c in matrix.columns if c != "door"]
    return out.select("door", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in month_cols]) \
              .orderBy(F.col("door").asc_nulls_first())


def collections_pivot_by_building(ledger: Ledger, year: int) -> DataFrame:
    """Building by month matrix of a year's payments, one row per building that has units."""
    units = ledger.units.select("unit_id", "building_id")
    payments = date_range_filter(ledger.payments, "paid_on", year=year)
    paid = unit_month_paid(payments).join(units, "unit_id")
    matrix = pivot_months(paid, ["building_id"], "month", F.col("paid"))
    buildings = units.select("building_id").where(F.col("building_id").isNotNull()).distinct()
    month_cols = [c for c in matrix.columns if c != "building_id"]
    return buildings.join(matrix, "building_id", "left").select(
        "building_id", *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in month_cols]
    ).orderBy("building_id")


def collections_by_door_by_building(ledger: Ledger) -> DataFrame:
    """Monthly payments per building and door label, doors of different buildings kept apart."""
    units = ledger.units.select("unit_id", "building_id", door_label("door").alias("door"))
    paid = unit_month_paid(ledger.payments).join(units, "unit_id")
    return paid.groupBy("building_id", "door", "year", "month").agg(
        F.sum("n_payments").cast("long").alias("n_payments"),
        F.sum("paid").cast("decimal(28,2)").alias("amount"),
    )


def top_expense_months(ledger: Ledger, year: int, building_id=None, k: int = 5) -> DataFrame:
    """The k months of a year with the highest expenses."""
    stmts = filter_optional(ledger.statements, year=year, building_id=building_id).select("statement_id", "month")
    lines = ledger.expenses.select("statement_id", "amount").join(stmts, "statement_id")
    per_month = lines.groupBy("month").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("n"))
    top = per_month.orderBy(F.col("total").desc_nulls_last(), F.col("month").asc()).limit(k)
    return top.select(F.lit("MAYORES_GASTOS").alias("kind"), F.lit(year).alias("year"), "month",
                      month_name_en("month").alias("month_name"),
                      F.col("total").cast("decimal(38,2)"), F.col("n").cast("long"))


def top_income_months(ledger: Ledger, year: int, building_id=None, k: int = 5) -> DataFrame:
    """The k months of a year with the highest income from payments made in billed months."""
    payments = date_range_filter(ledger.payments, "paid_on", year=year).where(F.col("unit_id").isNotNull())
    units = filter_optional(ledger.units.select("unit_id", "building_id"), building_id=building_id)
    billed = ledger.statements.where(F.col("year") == year).select("building_id", "year", "month").distinct()
    per_unit_month = unit_month_paid(payments).join(units, "unit_id").join(billed, ["building_id", "year", "month"],
                                                                           "left_semi")
    per_month = per_unit_month.groupBy("month").agg(F.sum("paid").alias("total"), F.sum("n_payments").alias("n"))
    top = per_month.orderBy(F.col("total").desc_nulls_last(), F.col("month").asc()).limit(k)
    return top.select(F.lit("MAYORES_INGRESOS").alias("kind"), F.lit(year).alias("year"), "month",
                      month_name_en("month").alias("month_name"),
                      F.col("total").cast("decimal(38,2)"), F.col("n").cast("long"))


def payment_delay_tiers(ledger: Ledger) -> DataFrame:
    """Each building's monthly payments counted and summed by lateness against the due dates."""
    rows = _with_month_lines(payment_days(ledger.payments), ledger, how="inner")
    d, due1, due2 = F.col("paid_on"), F.col("due1"), F.col("due2")
    tier = (F.when(d <= due1, F.lit("on_time"))
            .when(due2.isNull(), F.lit("unknown"))
            .when(d <= due2, F.lit("tier_2pct"))
            .otherwise(F.lit("tier_5pct")))
    return rows.groupBy("building_id", "year", "month", tier.alias("tier")).agg(
        F.sum("n_payments").cast("long").alias("n_payments"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )


def unmatched_payments(ledger: Ledger) -> DataFrame:
    """Payments that cannot be set against any statement, with the first reason that applies.

    Reasons are worked out per unit and month first, a table bounded by units x months, and
    only then joined back to the individual payments.
    """
    payments = ledger.payments.withColumn("year", F.year("paid_on")).withColumn("month", F.month("paid_on"))
    unit_months = payments.where(F.col("unit_id").isNotNull()).select("unit_id", "year", "month").distinct()
    units = ledger.units.select("unit_id", "building_id")
    billed = ledger.statements.select("building_id", "year", "month").distinct().withColumn("_billed", F.lit(True))
    classified = (unit_months.join(units.withColumn("_known", F.lit(True)), "unit_id", "left")
                  .join(billed, ["building_id", "year", "month"], "left")
                  .select("unit_id", "year", "month",
                          F.when(F.col("_known").isNull(), F.lit("unknown_unit"))
                           .when(F.col("_billed").isNull(), F.lit("no_statement")).alias("reason"))
                  .where(F.col("reason").isNotNull()))
    with_unit = payments.join(classified, ["unit_id", "year", "month"])
    no_unit = payments.where(F.col("unit_id").isNull()).withColumn("reason", F.lit("no_unit"))
    cols = ["payment_id", "unit_id", "paid_on", "amount", "reason"]
    return no_unit.select(*cols).unionByName(with_unit.select(*cols))


def duplicate_payments(ledger: Ledger) -> DataFrame:
    """Suspected double postings: same unit, date and amount under different payment ids.

    Repeated keys are found with a count first, so ids are gathered only for those groups.
    """
    keys = ["unit_id", "paid_on", "amount"]
    payments = ledger.payments.where(F.col("unit_id").isNotNull())
    repeated = payments.groupBy(*keys).count().where(F.col("count") >= 2).drop("count")
    return (payments.join(repeated, keys, "left_semi")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("payment_id")).alias("payment_ids")))
