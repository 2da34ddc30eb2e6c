"""Ready-to-run jobs: each takes a Spark session and the folder holding the stored tables
(`<folder>/<table>.parquet`) and returns the job's result as a DataFrame.

Report parameters that the tables must supply (a year, a building, a unit) default to values
derived from the data with one small aggregate each, so a job always covers the newest data:

- year: the latest statement year;
- year and month: the latest statement month;
- building: the building with most units (lowest id on ties), at its latest statement month;
- unit: the unit with most payments (lowest id on ties), at its latest payment month.

Import jobs read the incoming files stored beside the tables (`person_rows`, `unit_links`,
`expense_docs`, `instalment_docs`, `bank_rows`) and publish new table snapshots in a fresh run
folder under the cluster's shared folder, so every call starts from the stored tables.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.model import Ledger
from hearthbook.operators.published import published_table
from hearthbook.plans import analytics, audits, billing, exports, fx, intervals, privacy, reports, reversals, settlement
from hearthbook.plans.load import LoadRun
from hearthbook.session import new_run_dir

# The year that the incoming expense documents are for: they name a month only.
DOCUMENT_YEAR = 2026


def latest_statement_year(ledger: Ledger) -> int:
    return ledger.statements.agg(F.max("year")).first()[0]


def latest_statement_month(ledger: Ledger) -> tuple[int, int]:
    row = ledger.statements.agg(F.max(F.struct("year", "month")).alias("m")).first()["m"]
    return row["year"], row["month"]


def largest_building(ledger: Ledger) -> tuple[int, int, int]:
    """(building_id, year, month): the building with most units and its latest statement month."""
    biggest = (ledger.units.groupBy("building_id").count()
               .orderBy(F.col("count").desc(), F.col("building_id")).first()["building_id"])
    row = (ledger.statements.where(F.col("building_id") == biggest)
           .agg(F.max(F.struct("year", "month")).alias("m")).first()["m"])
    return biggest, row["year"], row["month"]


def busiest_unit(ledger: Ledger) -> tuple[int, int, int]:
    """(unit_id, year, month): the unit with most payments and its latest payment month."""
    row = (ledger.payments.where(F.col("unit_id").isNotNull()).groupBy("unit_id")
           .agg(F.count(F.lit(1)).alias("n"), F.max("paid_on").alias("last"))
           .orderBy(F.col("n").desc(), F.col("unit_id")).first())
    return row["unit_id"], row["last"].year, row["last"].month


def _ledger(spark: SparkSession, source: str) -> Ledger:
    return Ledger.load(spark, source)


# Billing

def statement_totals(spark: SparkSession, source: str) -> DataFrame:
    return billing.statement_totals(_ledger(spark, source))


def prorate_charges(spark: SparkSession, source: str) -> DataFrame:
    return billing.prorate_charges(_ledger(spark, source))


def late_fees(spark: SparkSession, source: str) -> DataFrame:
    return billing.late_fees(_ledger(spark, source), semantics="reference")


def late_fees_corrected(spark: SparkSession, source: str) -> DataFrame:
    return billing.late_fees(_ledger(spark, source), semantics="corrected")


def monthly_statement(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    building_id, year, month = largest_building(ledger)
    return billing.monthly_statement(ledger, building_id, year, month)


def account_status(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    unit_id, year, month = busiest_unit(ledger)
    return billing.account_status(ledger, unit_id, year, month)


def unit_ledger(spark: SparkSession, source: str) -> DataFrame:
    return billing.unit_ledger(_ledger(spark, source))


def overpaid_units(spark: SparkSession, source: str) -> DataFrame:
    return billing.overpaid_units(_ledger(spark, source))


def building_month_balance(spark: SparkSession, source: str) -> DataFrame:
    return billing.building_month_balance(_ledger(spark, source))


def late_fee_totals_by_building(spark: SparkSession, source: str) -> DataFrame:
    return billing.late_fee_totals_by_building(_ledger(spark, source))


def debt_by_person(spark: SparkSession, source: str) -> DataFrame:
    return billing.debt_by_person(_ledger(spark, source))


def report_top_debtors(spark: SparkSession, source: str) -> DataFrame:
    return billing.top_debtors(_ledger(spark, source), semantics="reference")


def report_top_debtors_corrected(spark: SparkSession, source: str) -> DataFrame:
    return billing.top_debtors(_ledger(spark, source), semantics="corrected")


def report_top_debtors_xml(spark: SparkSession, source: str) -> DataFrame:
    return exports.top_debtors_xml(_ledger(spark, source), semantics="reference")


def top_debtors_per_building(spark: SparkSession, source: str) -> DataFrame:
    return billing.top_debtors_per_building(_ledger(spark, source))


def unit_statement_history(spark: SparkSession, source: str) -> DataFrame:
    return billing.unit_statement_history(_ledger(spark, source))


def overdue_charges(spark: SparkSession, source: str) -> DataFrame:
    return billing.overdue_charges(_ledger(spark, source))


def allocate_payments(spark: SparkSession, source: str) -> DataFrame:
    return settlement.allocate_payments(_ledger(spark, source), new_run_dir(spark, source, "allocate_payments"))


def monthly_statements_all(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    year, month = latest_statement_month(ledger)
    return billing.publish_monthly_statements(ledger, year, month, source)


# Reports

def report_weekly_cash_flow(spark: SparkSession, source: str) -> DataFrame:
    return reports.weekly_cash_flow(_ledger(spark, source), semantics="reference")


def report_weekly_cash_flow_corrected(spark: SparkSession, source: str) -> DataFrame:
    return reports.weekly_cash_flow(_ledger(spark, source), semantics="corrected")


def weekly_cash_flow_by_building(spark: SparkSession, source: str) -> DataFrame:
    return reports.weekly_cash_flow_by_building(_ledger(spark, source))


def report_collections_by_door(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    return reports.collections_by_door(ledger, latest_statement_year(ledger))


def report_collections_by_type(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    return reports.collections_by_type(ledger, latest_statement_year(ledger), semantics="reference")


def report_collections_by_type_corrected(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    return reports.collections_by_type(ledger, latest_statement_year(ledger), semantics="corrected")


def collections_pivot_by_building(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    return reports.collections_pivot_by_building(ledger, latest_statement_year(ledger))


def collections_by_door_by_building(spark: SparkSession, source: str) -> DataFrame:
    return reports.collections_by_door_by_building(_ledger(spark, source))


def report_top_expense_months(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    return reports.top_expense_months(ledger, latest_statement_year(ledger))


def report_top_income_months(spark: SparkSession, source: str) -> DataFrame:
    ledger = _ledger(spark, source)
    return reports.top_income_months(ledger, latest_statement_year(ledger))


def payment_delay_tiers(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_delay_tiers(_ledger(spark, source))


def unmatched_payments(spark: SparkSession, source: str) -> DataFrame:
    return reports.unmatched_payments(_ledger(spark, source))


def duplicate_payments(spark: SparkSession, source: str) -> DataFrame:
    return reports.duplicate_payments(_ledger(spark, source))


# Payment intervals

def report_payment_intervals(spark: SparkSession, source: str) -> DataFrame:
    return intervals.payment_intervals(_ledger(spark, source), semantics="reference")


def report_payment_intervals_corrected(spark: SparkSession, source: str) -> DataFrame:
    return intervals.payment_intervals(_ledger(spark, source), semantics="corrected")


def report_payment_intervals_xml(spark: SparkSession, source: str) -> DataFrame:
    return exports.payment_intervals_xml(_ledger(spark, source))


def payment_history_document(spark: SparkSession, source: str) -> DataFrame:
    """The payment interval report as one XML document, in numbered fragments."""
    return exports.payment_history_fragments(_ledger(spark, source))


def unit_payment_stats(spark: SparkSession, source: str) -> DataFrame:
    return intervals.unit_payment_stats(_ledger(spark, source))


# Currency

def payments_in_dollars(spark: SparkSession, source: str) -> DataFrame:
    return fx.payments_in_dollars(_ledger(spark, source))


def debts_in_dollars(spark: SparkSession, source: str) -> DataFrame:
    return fx.debts_in_dollars(_ledger(spark, source))


def collections_usd_by_month(spark: SparkSession, source: str) -> DataFrame:
    return fx.collections_usd_by_month(_ledger(spark, source))


# Data quality audits

def share_sum_check(spark: SparkSession, source: str) -> DataFrame:
    return audits.share_sum_check(_ledger(spark, source))


def units_without_person(spark: SparkSession, source: str) -> DataFrame:
    return audits.units_without_person(_ledger(spark, source))


def shared_accounts(spark: SparkSession, source: str) -> DataFrame:
    return audits.shared_accounts(_ledger(spark, source))


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    return audits.orphan_references(_ledger(spark, source))


def statement_duplicates(spark: SparkSession, source: str) -> DataFrame:
    return audits.statement_duplicates(_ledger(spark, source))


def expense_category_trend(spark: SparkSession, source: str) -> DataFrame:
    return audits.expense_category_trend(_ledger(spark, source))


def category_share_of_expenses(spark: SparkSession, source: str) -> DataFrame:
    return audits.category_share_of_expenses(_ledger(spark, source))


# Imports

def _load_run(spark: SparkSession, source: str, job: str, year: int = DOCUMENT_YEAR) -> LoadRun:
    return LoadRun(_ledger(spark, source), new_run_dir(spark, source, job), year)


def import_people(spark: SparkSession, source: str) -> DataFrame:
    return _load_run(spark, source, "import_people").run_step("import_people").loaded


def link_people_units(spark: SparkSession, source: str) -> DataFrame:
    return _load_run(spark, source, "link_people_units").run_step("link_people_units").loaded


def import_ordinary_expenses(spark: SparkSession, source: str, year: int = DOCUMENT_YEAR) -> DataFrame:
    return _load_run(spark, source, "import_ordinary", year).run_step("import_ordinary_expenses").loaded


def import_extraordinary_expenses(spark: SparkSession, source: str, year: int = DOCUMENT_YEAR) -> DataFrame:
    run = _load_run(spark, source, "import_extraordinary", year)
    run.run_step("import_ordinary_expenses")
    return run.run_step("import_extraordinary_expenses").loaded


def import_payments(spark: SparkSession, source: str) -> DataFrame:
    return _load_run(spark, source, "import_payments").run_step("import_payments").loaded


def load_all_files(spark: SparkSession, source: str, year: int = DOCUMENT_YEAR) -> DataFrame:
    return _load_run(spark, source, "load_all", year).run_all()


def import_reject_summary(spark: SparkSession, source: str, year: int = DOCUMENT_YEAR) -> DataFrame:
    run = _load_run(spark, source, "load_all", year)
    run.run_all()
    return run.reject_summary()


def load_changes(spark: SparkSession, source: str, year: int = DOCUMENT_YEAR) -> DataFrame:
    """Every stored value that a full load overwrites."""
    run = _load_run(spark, source, "load_changes", year)
    run.run_all()
    return run.overwritten_values()


def onboard_buildings(spark: SparkSession, source: str) -> DataFrame:
    """Register new buildings from the workbooks' rows, then add and update units from the units file."""
    run = _load_run(spark, source, "onboard_buildings")
    run.run_step("register_buildings")
    return run.run_step("import_units").loaded.select(
        "building_name", "unit_no", "action", "building_id", "unit_id", "floor", "door", "share_pct", "previous_share_pct")


def close_month(spark: SparkSession, source: str, year: int = 2026, month: int = 1) -> DataFrame:
    """Load all incoming files, then publish every unit's bill for the month, in place of an earlier run's."""
    run = _load_run(spark, source, f"close-{year}-{month:02d}")
    run.run_all()
    return published_table(spark, source, f"bills-{year}-{month:02d}").replace(billing.month_bills(run.ledger, year, month))


def restated_balances(spark: SparkSession, source: str) -> DataFrame:
    """Balances of closed months that the incoming bank file changes."""
    run = _load_run(spark, source, "restated_balances")
    before = run.ledger
    run.run_step("import_payments")
    return billing.restated_balances(before, run.ledger)


def payment_reversals(spark: SparkSession, source: str) -> DataFrame:
    entries = spark.read.parquet(f"{source.rstrip('/')}/bank_entries.parquet")
    return reversals.match_reversals(_ledger(spark, source).payments, entries)


# Privacy

def hash_sensitive(spark: SparkSession, source: str, salt: str | None = None) -> DataFrame:
    """Exports made with one secret salt can be joined on their hashes. Without one, a random salt is drawn:
    national ids are few enough to be found by trying them all if the salt is known."""
    return privacy.hash_sensitive(_ledger(spark, source), salt or secrets.token_hex(16))


def mask_sensitive(spark: SparkSession, source: str) -> DataFrame:
    return privacy.mask_sensitive(_ledger(spark, source))


# Estimates, samples and models

def approx_distinct_paying_units(spark: SparkSession, source: str) -> DataFrame:
    return analytics.approx_distinct_paying_units(_ledger(spark, source))


def approx_payment_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return analytics.approx_payment_quantiles(_ledger(spark, source))


def approx_heavy_accounts(spark: SparkSession, source: str) -> DataFrame:
    return analytics.heavy_accounts(spark.read.parquet(f"{source.rstrip('/')}/bank_rows.parquet"))


def sample_payments_for_audit(spark: SparkSession, source: str) -> DataFrame:
    return analytics.sample_payments(_ledger(spark, source))


def household_clusters(spark: SparkSession, source: str) -> DataFrame:
    return analytics.household_clusters(_ledger(spark, source))


def late_payment_risk(spark: SparkSession, source: str) -> DataFrame:
    return analytics.late_payment_risk(_ledger(spark, source))


def expense_forecast(spark: SparkSession, source: str) -> DataFrame:
    return analytics.expense_forecast(_ledger(spark, source))


def cash_forecast(spark: SparkSession, source: str) -> DataFrame:
    return analytics.cash_forecast(_ledger(spark, source))


def partition_payments_by_month(spark: SparkSession, source: str) -> DataFrame:
    return analytics.partition_payments_by_month(_ledger(spark, source), source)
