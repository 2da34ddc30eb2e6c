"""Estimates, samples, household clusters, late-payment risk and expense forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.model import ORDINARY, PAYMENT_MONTH, Ledger
from hearthbook.operators.components import connected_components
from hearthbook.operators.published import published_table
from hearthbook.plans.billing import charge_rows, unit_month_paid
from hearthbook.plans.reports import payment_days


def approx_distinct_paying_units(ledger: Ledger, lg_k: int = 14) -> DataFrame:
    """Distinct paying units per building and month, from mergeable HyperLogLog sketches.

    Payments are first reduced to one row per unit and month; the sketches then merge across
    partitions. In list mode (small counts) the sketch is exact; beyond it the relative
    standard error at lg_k=14 is about 0.8%.
    """
    units = ledger.units.select("unit_id", "building_id")
    rows = unit_month_paid(ledger.payments).select("unit_id", "year", "month").join(units, "unit_id")
    return rows.groupBy("building_id", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("unit_id", lg_k)).cast("long").alias("paying_units"))


def approx_payment_quantiles(ledger: Ledger, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of payment amounts per building, with an exact count.

    percentile_approx keeps a bounded summary per group (relative rank error 1/accuracy), so a
    building with a huge share of the payments still needs only constant memory per task.
    """
    units = ledger.units.select("unit_id", "building_id")
    rows = ledger.payments.where(F.col("unit_id").isNotNull()).join(units, "unit_id")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return rows.groupBy("building_id").agg(F.count(F.lit(1)).alias("n_payments"), q.alias("q")).select(
        "building_id", "n_payments",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"), F.col("q")[1].cast("decimal(18,2)").alias("p90"))


def heavy_accounts(bank_rows: DataFrame, share: float = 0.0075) -> DataFrame:
    """Accounts sending more than `share` of the bank file's rows, with their row counts.

    Counting per account aggregates partially on every partition, so the output of the map
    side is bounded by the number of distinct accounts.
    """
    rows = bank_rows.select(F.trim("account").alias("account")).where(
        F.col("account").isNotNull() & (F.col("account") != ""))
    counts = rows.groupBy("account").agg(F.count(F.lit(1)).alias("est_rows"))
    n = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") > F.lit(share * n))


def sample_payments(ledger: Ledger, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each payment of a known unit kept with probability `fraction`, decided by a seeded hash
    of its id, so the same seed gives the same sample however the data is partitioned."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be within [0, 1]")
    units = ledger.units.select("unit_id", "building_id")
    draw = F.pmod(F.xxhash64(F.col("payment_id"), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (ledger.payments.where(draw < F.lit(fraction)).join(units, "unit_id")
            .select("payment_id", "unit_id", "building_id", "paid_on", "amount"))


def household_clusters(ledger: Ledger) -> DataFrame:
    """People linked through a shared account, email or phone, chaining links of any length.

    All holders of a value are linked to the smallest of them, so a value with many holders gives
    as many links, never pairs of people.
    """
    p = ledger.people
    held = (p.select("person_id", F.concat(F.lit("a:"), "account").alias("value"))
            .unionByName(p.select("person_id", F.concat(F.lit("e:"), "email").alias("value")))
            .unionByName(p.select("person_id", F.concat(F.lit("p:"), "phone").alias("value")))
            .where(F.col("value").isNotNull()))
    shared = (held.groupBy("value").agg(F.min("person_id").alias("dst"), F.max("person_id").alias("_last"))
              .where(F.col("dst") < F.col("_last")))
    clusters = connected_components(held.join(shared, "value").select(F.col("person_id").alias("src"), "dst"))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("cluster_id"), "cluster_size")


def late_labels(ledger: Ledger) -> DataFrame:
    """Unit-months with a charge, labelled late when the payments from the first of the month
    through the second due date fall short of the charge (or there is no second due date)."""
    charges = (charge_rows(ledger).where(F.col("charge_exact").isNotNull())
               .groupBy("unit_id", "building_id", "year", "month")
               .agg(F.sum("charge_exact").alias("charge"), F.min("due2").alias("due2")))
    days = payment_days(ledger.payments.where(F.col("unit_id").isNotNull()))
    on_time = (days.join(charges.select("unit_id", "year", "month", "due2"), ["unit_id", "year", "month"])
               .where(F.col("paid_on") <= F.col("due2"))
               .groupBy("unit_id", "year", "month").agg(F.sum("amount").alias("paid_by_due2")))
    rows = charges.join(on_time, ["unit_id", "year", "month"], "left")
    late = F.col("due2").isNull() | (F.coalesce(F.col("paid_by_due2"), F.lit(0)) < F.col("charge"))
    return rows.select("unit_id", "building_id", "year", "month", late.alias("late"))


def late_payment_risk(ledger: Ledger, train_until: tuple[int, int] = (2025, 6),
                      score_from: tuple[int, int] = (2025, 7), score_until: tuple[int, int] = (2025, 12),
                      prior_weight: float = 4.0) -> DataFrame:
    """Risk in [0, 1] that a unit pays a month's charge late or not at all.

    The share of the unit's training months that were late, shrunk towards its building's share by
    `prior_weight` pseudo-months; a building without training months counts as one half.
    """
    labels = late_labels(ledger).withColumn("_m", F.col("year") * 12 + F.col("month"))
    t_end = train_until[0] * 12 + train_until[1]
    s_lo, s_hi = score_from[0] * 12 + score_from[1], score_until[0] * 12 + score_until[1]
    train = labels.where(F.col("_m") <= t_end).withColumn("_late", F.col("late").cast("double"))
    building = train.groupBy("building_id").agg(F.avg("_late").alias("b_rate"))
    unit = train.groupBy("unit_id").agg(F.sum("_late").alias("u_late"), F.count(F.lit(1)).alias("u_n"))
    scored = (labels.where(F.col("_m").between(s_lo, s_hi))
              .join(building, "building_id", "left").join(unit, "unit_id", "left"))
    risk = ((F.coalesce(F.col("u_late"), F.lit(0.0)) + prior_weight * F.coalesce(F.col("b_rate"), F.lit(0.5)))
            / (F.coalesce(F.col("u_n"), F.lit(0)) + prior_weight))
    return scored.select("unit_id", "year", "month", risk.alias("risk"))


def expense_forecast(ledger: Ledger, horizon: int = 3) -> DataFrame:
    """Each building's ordinary expense per category for the `horizon` months after its history.

    A least-squares line over the series (month index against amount) is fitted per building
    and category from five sums, so fitting is one grouped aggregation however long the history.
    """
    lines = ledger.expenses.where((F.col("expense_type") == ORDINARY) & F.col("amount").isNotNull())
    stmts = ledger.statements.select("statement_id", "building_id", "year", "month")
    series = (lines.join(stmts, "statement_id")
              .groupBy("building_id", "category", "year", "month").agg(F.sum("amount").alias("amount"))
              .withColumn("x", (F.col("year") * 12 + F.col("month") - 1).cast("double"))
              .withColumn("y", F.col("amount").cast("double")))
    fit = series.groupBy("building_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("x").alias("last_x"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    x = F.col("last_x") + F.col("step")
    value = F.greatest(F.col("intercept") + F.col("slope") * x, F.lit(0.0))
    return ahead.select(
        "building_id", "category",
        F.floor(x / 12).cast("int").alias("year"), (F.pmod(x, F.lit(12.0)) + 1).cast("int").alias("month"),
        F.round(value, 2).cast("decimal(28,2)").alias("forecast"),
        F.col("n").alias("history_months"),
    )


def cash_forecast(ledger: Ledger, learn_until: tuple[int, int] = (2025, 6), horizon: int = 6) -> DataFrame:
    """What each building will collect and spend in the `horizon` months after `learn_until`.

    Both follow a least-squares line through the building's monthly totals up to then, and are never
    below zero. A building with a single total is expected to repeat it; one with none gets null.
    """
    until = learn_until[0] * 12 + learn_until[1] - 1
    units = ledger.units.select("unit_id", "building_id")
    at = F.year("paid_on") * 12 + F.month("paid_on") - 1
    collected = ledger.payments.join(units, "unit_id").select("building_id", at.alias("x"), "amount")
    stmts = ledger.statements.select("statement_id", "building_id", (F.col("year") * 12 + F.col("month") - 1).alias("x"))
    spent = ledger.expenses.join(stmts, "statement_id").select("building_id", "x", "amount")

    def expected(rows: DataFrame, name: str) -> DataFrame:
        totals = (rows.where((F.col("x") <= until) & F.col("amount").isNotNull())
                  .groupBy("building_id", "x").agg(F.sum("amount").cast("double").alias("y")))
        return totals.groupBy("building_id").agg(F.struct(
            F.avg("y").alias("mean"), F.avg("x").alias("middle"), F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope")).alias(name))

    months = F.explode(F.sequence(F.lit(until + 1), F.lit(until + horizon))).alias("x")
    rows = (ledger.buildings.select("building_id").distinct()
            .join(expected(collected, "in"), "building_id", "left").join(expected(spent, "out"), "building_id", "left")
            .select("*", months))
    value = lambda line: F.when(F.col(line).isNotNull(), F.greatest(
        F.col(line)["mean"] + F.col(line)["slope"] * (F.col("x") - F.col(line)["middle"]), F.lit(0.0)))
    return rows.select("building_id", F.floor(F.col("x") / 12).cast("int").alias("year"), (F.col("x") % 12 + 1).cast("int").alias("month"),
                       value("in").alias("expected_collected"), value("out").alias("expected_spent"))


def partition_payments_by_month(ledger: Ledger, source: str) -> DataFrame:
    """Publish payments as a table partitioned by year and month of payment, in place of an earlier run's."""
    table = published_table(ledger.spark, source, "payments_by_month", PAYMENT_MONTH)
    return table.replace(ledger.payments)
