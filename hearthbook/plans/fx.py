"""Conversion to US dollars with the exchange rate in force on a date.

Rates are published on working days only. An as-of join ("latest rate on or before the
date") is turned into an equi-join by expanding the rates into one row per calendar day,
each day carrying the latest earlier rate. That calendar is bounded by the number of days
in the rate history, not by the data, so it is broadcast after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.functions.columns import round_money
from hearthbook.model import Ledger
from hearthbook.plans.billing import late_fees

MAX_CALENDAR_DAYS = 200_000   # about five centuries of days; beyond that, do not broadcast


def daily_rates(fx_rates: DataFrame, last_day: dt.date | None) -> DataFrame:
    """One row per calendar day from the first rate to `last_day`: day, rate_date, rate."""
    # The rate history does not grow with the data (one row per working day), so ordering it
    # in one partition is cheap.
    w = Window.orderBy("rate_date")
    nxt = F.lead("rate_date").over(w)
    bounded = fx_rates.select("rate_date", "rate", nxt.alias("next_date"))
    until = F.coalesce(F.date_sub("next_date", 1),
                       F.greatest(F.col("rate_date"), F.lit(last_day).cast("date")) if last_day else F.col("rate_date"))
    return bounded.select(F.explode(F.sequence("rate_date", until)).alias("day"), "rate_date", "rate")


def _broadcast_calendar(ledger: Ledger, last_day: dt.date | None) -> DataFrame:
    span = ledger.fx_rates.agg(F.min("rate_date").alias("lo"), F.max("rate_date").alias("hi")).first()
    if span["lo"] is None:
        return daily_rates(ledger.fx_rates, last_day)
    hi = max(span["hi"], last_day) if last_day else span["hi"]
    days = (hi - span["lo"]).days + 1
    calendar = daily_rates(ledger.fx_rates, last_day)
    return F.broadcast(calendar) if days <= MAX_CALENDAR_DAYS else calendar


def _usd(amount, rate):
    return round_money(F.try_divide(amount, rate))


def payments_in_dollars(ledger: Ledger) -> DataFrame:
    """Each payment converted at the latest rate published on or before its date."""
    last_day = ledger.payments.agg(F.max("paid_on")).first()[0]
    calendar = _broadcast_calendar(ledger, last_day)
    rows = ledger.payments.join(calendar, ledger.payments["paid_on"] == calendar["day"], "left")
    return rows.select("payment_id", "unit_id", "paid_on", "amount", "rate_date", "rate",
                       _usd(F.col("amount"), F.col("rate")).alias("amount_usd"))


def rate_on(ledger: Ledger, as_of: dt.date | None = None):
    """(rate_date, rate) of the latest rate on or before `as_of`, default the latest rate."""
    rates = ledger.fx_rates
    if as_of is not None:
        rates = rates.where(F.col("rate_date") <= F.lit(as_of).cast("date"))
    row = rates.agg(F.max_by(F.struct("rate_date", "rate"), "rate_date").alias("r")).first()["r"]
    return (row["rate_date"], row["rate"]) if row is not None else (None, None)


def debts_in_dollars(ledger: Ledger, as_of: dt.date | None = None) -> DataFrame:
    """Every unit's monthly debt and late fee (each month standing alone) in dollars at one rate."""
    _, rate = rate_on(ledger, as_of)
    rate_c = F.lit(rate).cast("decimal(18,4)")
    fees = late_fees(ledger, semantics="corrected")
    return fees.select(
        "unit_id", "statement_id", "year", "month", "pending", "fee", "total_due",
        rate_c.alias("rate"),
        _usd(F.col("pending"), rate_c).alias("pending_usd"),
        _usd(F.col("fee"), rate_c).alias("fee_usd"),
        _usd(F.col("total_due"), rate_c).alias("total_due_usd"),
    )


def collections_usd_by_month(ledger: Ledger) -> DataFrame:
    """Each building's monthly collections in local currency and in dollars at each payment's date.

    Payments are first counted per (unit, day, amount): every payment in such a group converts
    to the same rounded dollar amount, so the sums stay exact while the hot unit's rows shrink.
    """
    last_day = ledger.payments.agg(F.max("paid_on")).first()[0]
    calendar = _broadcast_calendar(ledger, last_day)
    groups = ledger.payments.groupBy("unit_id", "paid_on", "amount").agg(F.count(F.lit(1)).alias("n"))
    units = ledger.units.select("unit_id", "building_id")
    rows = (groups.join(units, "unit_id")
            .join(calendar, groups["paid_on"] == calendar["day"], "left")
            .withColumn("usd", _usd(F.col("amount"), F.col("rate"))))
    n = F.col("n")
    return rows.groupBy("building_id", F.year("paid_on").alias("year"), F.month("paid_on").alias("month")).agg(
        F.sum(n).cast("long").alias("n_payments"),
        F.sum(F.col("amount") * n).cast("decimal(28,2)").alias("amount"),
        F.sum(F.col("usd") * n).cast("decimal(34,6)").alias("amount_usd"),
        F.sum(F.when(F.col("usd").isNull(), n).otherwise(0)).cast("long").alias("n_unconverted"),
    )
