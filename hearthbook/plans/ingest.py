"""Imports of the administrator's files: validate, normalise, upsert and log rejects.

Every import returns an `ImportResult`: the rows it loaded (with their action where the
target is keyed), the reject log (source fields and one reason code per broken rule) and the
complete new target table(s). What several of these are made from, the classified source rows
and the changes, is passed to `keep`, which may store it; `load.py` does, so that a source is parsed
once, and publishes the tables.
Every source row is either loaded or has at least one reason, and running an import again
on its own output changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.functions.columns import (
    is_blank, is_email_like, match_key, normalize_email, normalize_person_name, parse_int_id, parse_money,
    parse_month_es,
)
from hearthbook.model import (
    BANK_FILE_COLUMNS, EXTRAORDINARY, ORDINARY, ORDINARY_CATEGORIES, PERSON_FILE_COLUMNS, UNIT_FILE_COLUMNS,
    UNIT_LINK_COLUMNS, Ledger,
)
from hearthbook.operators.merge import change_log, reasons, reject_log, stable_id, upsert

MAX_LONG = 9223372036854775807


#: Takes a name, an intermediate result and rows to count in it by name, and returns the result or a stored copy.
Keep = Callable[..., DataFrame]


def as_is(name: str, df: DataFrame, **counts: Column) -> DataFrame:
    return df


@dataclass
class ImportResult:
    """What an import produced.

    loaded: the rows it loaded; rejects: one row per source row and broken rule; changes: the target
    rows that are new or different; tables: the complete new target tables.
    """
    loaded: DataFrame
    rejects: DataFrame
    changes: DataFrame
    tables: dict[str, DataFrame]


def _keep_classified(keep: Keep, rows: DataFrame) -> DataFrame:
    return keep("classified", rows, source_rows=F.lit(True), rejected_rows=F.size("reasons") > 0)


def _keep_changes(keep: Keep, log: DataFrame) -> DataFrame:
    return keep("changes", log, inserted=F.col("action") == "INSERT", updated=F.col("action") == "UPDATE")


def _trim_all(df: DataFrame, cols) -> DataFrame:
    return df.select(*[F.trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def _unique_match(keys: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """key -> id for keys held by exactly one row; ambiguous keys map to NULL."""
    return keys.groupBy(key_col).agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias(id_col)) \
               .select(key_col, F.when(F.col("_n") == 1, F.col(id_col)).alias(id_col))


def building_lookup(buildings: DataFrame) -> DataFrame:
    """Building match key -> building_id, NULL when several buildings share the key."""
    return _unique_match(buildings.select(match_key("name").alias("_bkey"), "building_id"), "_bkey", "building_id")


# People

def person_row_rules() -> list[tuple[Column, str]]:
    """The rules a person row breaks on its own, over the raw file columns and `person_id`."""
    blank = is_blank(F.col("dni"))
    return [
        (blank, "blank_id"),
        (~blank & F.col("person_id").isNull(), "non_numeric_id"),
        (~is_email_like(F.col("email")), "invalid_email"),
        (F.col("email").isNull(), "missing_email"),
    ]


def person_columns() -> list[Column]:
    """The seven people columns of a clean person row, normalised."""
    return [
        F.col("person_id").cast("long"),
        normalize_person_name("first_name").alias("first_name"),
        normalize_person_name("last_name").alias("last_name"),
        normalize_email("email").alias("email"),
        F.trim("phone").alias("phone"),
        F.substring(F.trim("account"), 1, 22).alias("account"),
        F.when(F.trim("tenant") == "1", F.lit(0)).otherwise(F.lit(1)).alias("person_type"),
    ]


def import_people(raw: DataFrame, people: DataFrame, keep: Keep = as_is) -> ImportResult:
    """Validate the people file, normalise clean rows and upsert them into people by national id.

    Reject reasons: blank_id, non_numeric_id (not all digits or above 32 bits), duplicate_id
    (an id value on several rows, identical rows included, so '012' and '12' collide),
    invalid_email (raw email not shaped like an address) and missing_email.
    """
    src = raw.toDF(*PERSON_FILE_COLUMNS)
    rows = src.withColumn("person_id", parse_int_id(F.col("dni")))
    counts = rows.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.join(counts, "person_id", "left")
    classified = _keep_classified(keep, rows.withColumn(
        "reasons", reasons(*person_row_rules(), (F.col("_n") > 1, "duplicate_id"))))
    clean = classified.where(F.size("reasons") == 0).select(*person_columns())
    changes = _keep_changes(keep, change_log(people, clean, ["person_id"]))
    return ImportResult(changes, reject_log(classified, PERSON_FILE_COLUMNS), changes,
                        {"people": upsert(people, changes, ["person_id"])})


# Account-to-unit links

def link_people_units(links: DataFrame, people: DataFrame, buildings: DataFrame, units: DataFrame,
                      keep: Keep = as_is) -> ImportResult:
    """Assign each unit its paying person from the account-to-unit file.

    Reject reasons: unknown_building (no or several buildings with that name, ignoring case
    and spacing), unknown_unit (unit number not digits, or no or several such units in the
    building), unknown_account (no or several people with that account) and conflicting_link
    (accepted rows giving one unit different persons).
    """
    src = links.toDF(*UNIT_LINK_COLUMNS)
    rows = _trim_all(src, UNIT_LINK_COLUMNS)
    rows = rows.join(building_lookup(buildings), match_key("building_name") == F.col("_bkey"), "left").drop("_bkey")
    unit_keys = _unique_match(units.select(F.struct("building_id", "unit_no").alias("_ukey"), "unit_id"),
                              "_ukey", "unit_id")
    rows = rows.withColumn("_unit_no", parse_int_id(F.col("unit_no")).cast("int")) \
               .withColumn("_ukey", F.struct(F.col("building_id"), F.col("_unit_no").alias("unit_no")))
    rows = rows.join(unit_keys, "_ukey", "left").drop("_ukey")
    accounts = _unique_match(people.where(F.col("account").isNotNull()).select("account", "person_id"),
                             "account", "person_id")
    rows = rows.join(accounts, "account", "left")
    first = rows.withColumn("reasons", reasons(
        (F.col("building_id").isNull(), "unknown_building"),
        (F.col("unit_id").isNull(), "unknown_unit"),
        (F.col("person_id").isNull(), "unknown_account"),
    ))
    ok = first.where(F.size("reasons") == 0)
    conflicts = (ok.groupBy("unit_id").agg(F.countDistinct("person_id").alias("_persons"))
                 .where(F.col("_persons") > 1).select("unit_id", F.lit(True).alias("_conflict")))
    classified = _keep_classified(keep, first.join(conflicts, "unit_id", "left").withColumn(
        "reasons", F.when(F.col("_conflict"), F.array_append("reasons", F.lit("conflicting_link")))
                    .otherwise(F.col("reasons"))))
    assigned = classified.where(F.size("reasons") == 0).select("unit_id", "person_id").distinct()
    before = units.select("unit_id", F.col("person_id").alias("previous_person_id"))
    loaded = keep("changes", assigned.join(before, "unit_id").select(
        "unit_id", "person_id", "previous_person_id",
        (F.col("previous_person_id").isNull() | (F.col("previous_person_id") != F.col("person_id"))).alias("changed")),
        inserted=F.lit(False), updated=F.col("changed"))
    new_units = (units.join(loaded.select("unit_id", F.col("person_id").alias("_new_person")), "unit_id", "left")
                 .withColumn("person_id", F.coalesce(F.col("_new_person"), F.col("person_id")))
                 .select(*units.columns))
    return ImportResult(loaded, reject_log(classified, UNIT_LINK_COLUMNS), loaded, {"units": new_units})


# Ordinary expense documents

EXPENSE_DOC_FIELDS = ["building_name", "month_name", *ORDINARY_CATEGORIES]
INSTALMENT_DOC_FIELDS = ["building_name", "month_name", "instalment", "instalments_total", "amount", "detail"]


def _doc_source(docs: DataFrame, fields) -> DataFrame:
    return docs.select(F.col("doc_id.oid").alias("doc_id"), *fields)


def _statement_for(statements: DataFrame) -> DataFrame:
    """(building_id, year, month) -> the statement that receives new lines (lowest id)."""
    return statements.groupBy("building_id", "year", "month").agg(F.min("statement_id").alias("statement_id"))


def _new_statements(months: DataFrame, statements: DataFrame, due1_day: int, due2_day: int) -> DataFrame:
    """Statements for accepted building-months that lack one, with deterministic ids."""
    missing = months.join(statements.select("building_id", "year", "month"), ["building_id", "year", "month"],
                          "left_anti")
    return missing.select(
        stable_id(F.lit("statement"), "building_id", "year", "month").alias("statement_id"),
        "building_id", "year", "month",
        F.make_date("year", "month", F.lit(due1_day)).alias("due1"),
        F.make_date("year", "month", F.lit(due2_day)).alias("due2"),
    )


def _ordinary_classified(docs: DataFrame, buildings: DataFrame, year: int) -> DataFrame:
    src = _doc_source(docs, EXPENSE_DOC_FIELDS)
    rows = src.join(building_lookup(buildings), match_key("building_name") == F.col("_bkey"), "left").drop("_bkey")
    rows = rows.withColumn("year", F.lit(year)).withColumn("month", parse_month_es("month_name"))
    parsed = [parse_money(F.col(c)) for c in ORDINARY_CATEGORIES]
    bad_amount = F.exists(F.array(*[F.col(c).isNotNull() & p.isNull() for c, p in zip(ORDINARY_CATEGORIES, parsed)]),
                          lambda x: x)
    empty = F.col("building_name").isNull() | F.col("month_name").isNull()
    rows = rows.withColumn("_valid", ~empty & F.col("building_id").isNotNull() & F.col("month").isNotNull())
    # Documents equal in all fields but their id count once; a building-month with several
    # different documents is rejected whole.
    versions = (rows.where("_valid").select("building_id", "month", *EXPENSE_DOC_FIELDS).distinct()
                .groupBy("building_id", "month").agg(F.count(F.lit(1)).alias("_versions")))
    rows = rows.join(versions, ["building_id", "month"], "left")
    return rows.withColumn("reasons", reasons(
        (empty, "empty_document"),
        (~empty & F.col("building_id").isNull(), "unknown_building"),
        (~empty & F.col("month").isNull(), "bad_month"),
        (F.col("_versions") > 1, "conflicting_document"),
        (bad_amount, "bad_amount"),
    ))


def _accepted_ordinary(classified: DataFrame) -> DataFrame:
    blocking = ["empty_document", "unknown_building", "bad_month", "conflicting_document"]
    return classified.where(~F.arrays_overlap("reasons", F.array(*[F.lit(b) for b in blocking])))


def import_ordinary_expenses(docs: DataFrame, buildings: DataFrame, statements: DataFrame, expenses: DataFrame,
                             year: int, due1_day: int = 10, due2_day: int = 20, keep: Keep = as_is) -> ImportResult:
    """One statement per building and month, one ordinary line per parseable category field.

    Reject reasons: empty_document, unknown_building, bad_month, conflicting_document and
    bad_amount (that field gives no line; the others still load).
    """
    classified = _keep_classified(keep, _ordinary_classified(docs, buildings, year))
    accepted = _accepted_ordinary(classified).dropDuplicates(["building_id", "month"])
    lines = accepted.select("building_id", "year", "month", F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), parse_money(F.col(c)).alias("amount")) for c in ORDINARY_CATEGORIES
    ])).alias("l")).select("building_id", "year", "month", "l.category", "l.amount").where(F.col("amount").isNotNull())

    months = accepted.select("building_id", "year", "month").distinct()
    created = _new_statements(months, statements, due1_day, due2_day)
    all_statements = statements.unionByName(created)
    targets = _statement_for(all_statements)
    stored = (lines.join(targets, ["building_id", "year", "month"])
              .select(stable_id(F.lit("line"), "statement_id", "category").alias("_new_id"), "statement_id",
                      F.lit(ORDINARY).alias("expense_type"), "category", F.col("amount").cast("decimal(18,2)")))
    existing = expenses.where(F.col("expense_type") == ORDINARY).select("statement_id", "category",
                                                                         F.col("expense_id").alias("_old_id"))
    existing = existing.groupBy("statement_id", "category").agg(F.min("_old_id").alias("_old_id"))
    stored = stored.join(existing, ["statement_id", "category"], "left")
    changes = _keep_changes(keep, stored.select(
        F.when(F.col("_old_id").isNull(), "INSERT").otherwise("UPDATE").alias("action"),
        F.coalesce("_old_id", "_new_id").alias("expense_id"), "statement_id", "expense_type", "category", "amount"))
    return ImportResult(
        loaded=lines.select("building_id", "year", "month", "category", "amount"),
        rejects=reject_log(classified, ["doc_id", *EXPENSE_DOC_FIELDS]), changes=changes,
        tables={"statements": all_statements, "expenses": upsert(expenses, changes, ["expense_id"])},
    )


def import_extraordinary_expenses(docs: DataFrame, buildings: DataFrame, statements: DataFrame,
                                  expenses: DataFrame, year: int, keep: Keep = as_is) -> ImportResult:
    """Attach instalments of building works to existing statements of the year.

    `statements` must already include those the ordinary import of the same year creates.
    Reject reasons: unknown_building, bad_month, bad_instalment, bad_amount,
    conflicting_document and no_statement.
    """
    src = _doc_source(docs, INSTALMENT_DOC_FIELDS)
    rows = src.join(building_lookup(buildings), match_key("building_name") == F.col("_bkey"), "left").drop("_bkey")
    inst = parse_int_id(F.col("instalment"))
    total = parse_int_id(F.col("instalments_total"))
    rows = rows.select(
        "*", F.lit(year).alias("year"), parse_month_es("month_name").alias("month"),
        inst.cast("int").alias("_inst"), total.cast("int").alias("_total"),
        parse_money(F.col("amount")).alias("_amount"), F.trim("detail").alias("_detail"),
    )
    bad_instalment = ~F.coalesce((F.col("_inst") >= 1) & (F.col("_inst") <= F.col("_total")), F.lit(False))
    usable = F.col("building_id").isNotNull() & F.col("month").isNotNull() & ~bad_instalment \
        & F.col("_amount").isNotNull()
    rows = rows.withColumn("_usable", usable)
    key = ["building_id", "month", "_detail", "_inst"]
    # Documents equal in all fields but their id count once: several different amounts for one
    # instalment reject them all.
    versions = (rows.where("_usable").groupBy(*key).agg(F.countDistinct("_amount").alias("_amounts"))
                .select(*[F.col(k).alias(f"_v{k}") for k in key], "_amounts"))
    rows = rows.join(versions, [F.col(k).eqNullSafe(F.col(f"_v{k}")) for k in key], "left") \
               .drop(*[f"_v{k}" for k in key])
    months = statements.where(F.col("year") == year).select("building_id", "month").distinct() \
                       .withColumn("_has_statement", F.lit(True))
    rows = rows.join(months, ["building_id", "month"], "left")
    classified = _keep_classified(keep, rows.withColumn("reasons", reasons(
        (F.col("building_id").isNull(), "unknown_building"),
        (F.col("month").isNull(), "bad_month"),
        (bad_instalment, "bad_instalment"),
        (F.col("_amount").isNull(), "bad_amount"),
        (F.col("_amounts") > 1, "conflicting_document"),
        (F.col("building_id").isNotNull() & F.col("month").isNotNull() & F.col("_has_statement").isNull(),
         "no_statement"),
    )))
    loaded = (classified.where(F.size("reasons") == 0)
              .select("building_id", "year", "month", F.col("_detail").alias("detail"),
                      F.col("_inst").alias("instalment"), F.col("_total").alias("instalments_total"),
                      F.col("_amount").alias("amount"))
              # Documents that differ only in their number of instalments: the smallest counts.
              .groupBy("building_id", "year", "month", "detail", "instalment")
              .agg(F.min("instalments_total").alias("instalments_total"), F.min("amount").alias("amount")))
    targets = _statement_for(statements)
    stored = loaded.join(targets, ["building_id", "year", "month"]).select(
        stable_id(F.lit("instalment"), "statement_id", F.coalesce("detail", F.lit("")), "instalment").alias("expense_id"),
        "statement_id", F.lit(EXTRAORDINARY).alias("expense_type"),
        F.coalesce("detail", F.lit("")).alias("category"), F.col("amount").cast("decimal(18,2)"))
    changes = _keep_changes(keep, change_log(expenses, stored, ["expense_id"]))
    return ImportResult(loaded, reject_log(classified, ["doc_id", *INSTALMENT_DOC_FIELDS]), changes,
                        {"expenses": upsert(expenses, changes, ["expense_id"])})


# Bank payments

def account_units(people: DataFrame, units: DataFrame) -> DataFrame:
    """account -> unit_id for accounts of exactly one person who holds exactly one unit."""
    person = _unique_match(people.where(F.col("account").isNotNull()).select("account", "person_id"),
                           "account", "person_id")
    unit = _unique_match(units.where(F.col("person_id").isNotNull()).select("person_id", "unit_id"),
                         "person_id", "unit_id")
    return person.join(unit, "person_id", "left").select("account", "unit_id")


def classify_bank_rows(raw: DataFrame) -> DataFrame:
    """Bank rows trimmed and parsed, with the reasons of the per-row rules."""
    src = raw.toDF(*BANK_FILE_COLUMNS)
    return _trim_all(src, BANK_FILE_COLUMNS).select("*", *bank_parsed_columns())


def bank_parsed_columns() -> list[Column]:
    """`_id`, `_date` and `_amount` parsed from trimmed bank row text; NULL where invalid."""
    pid = parse_int_id(F.col("payment_id"), MAX_LONG)
    date_ok = F.col("paid_on").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    paid_on = F.when(date_ok, F.try_to_date(F.col("paid_on"), "dd/MM/yyyy"))
    return [pid.alias("_id"), paid_on.alias("_date"), parse_money(F.col("amount")).alias("_amount")]


def _bank_reasons(rows: DataFrame) -> DataFrame:
    valid = F.col("_id").isNotNull() & F.col("_date").isNotNull() & F.col("_amount").isNotNull()
    rows = rows.withColumn("_valid", valid)
    # Identical rows count once; an id left on several different valid rows rejects them all.
    versions = (rows.where("_valid").select(*BANK_FILE_COLUMNS, "_id").distinct()
                .groupBy("_id").agg(F.count(F.lit(1)).alias("_versions")))
    rows = rows.join(versions, "_id", "left")
    return rows.withColumn("reasons", reasons(
        *bank_row_rules(), (F.col("_valid") & (F.col("_versions") > 1), "duplicate_id")))


def bank_row_rules() -> list[tuple[Column, str]]:
    """The rules a parsed bank row breaks on its own."""
    return [
        (F.col("_id").isNull(), "bad_id"),
        (F.col("_date").isNull(), "bad_date"),
        (F.col("_amount").isNull(), "bad_amount"),
    ]


def import_payments(raw: DataFrame, people: DataFrame, units: DataFrame, payments: DataFrame,
                    keep: Keep = as_is) -> ImportResult:
    """Load the bank's payment file, find each payment's unit by account and upsert by payment id.

    Reject reasons: bad_id, bad_date, bad_amount and duplicate_id. A payment whose account is
    unknown, shared or belongs to a person with several units loads with a NULL unit.
    """
    classified = _keep_classified(keep, _bank_reasons(classify_bank_rows(raw)))
    clean = (classified.where(F.size("reasons") == 0)
             .select(F.col("_id").alias("payment_id"), F.col("account"), F.col("_date").alias("paid_on"),
                     F.col("_amount").alias("amount"))
             .dropDuplicates(["payment_id"]))
    resolved = clean.join(account_units(people, units), "account", "left").select(
        F.col("payment_id").cast("long"), F.col("unit_id").cast("long"), "paid_on",
        F.col("amount").cast("decimal(18,2)"))
    changes = _keep_changes(keep, change_log(payments, resolved, ["payment_id"]))
    return ImportResult(changes, reject_log(classified, BANK_FILE_COLUMNS), changes,
                        {"payments": upsert(payments, changes, ["payment_id"])})


# Buildings and units from the administrator's own files

def import_buildings(names: DataFrame, buildings: DataFrame, keep: Keep = as_is, rename: bool = True) -> ImportResult:
    """Upsert building names read from workbooks; names match ignoring case and spacing.

    A new name gets an id derived from its match key. With `rename`, a matched building takes the file's
    (trimmed) spelling; otherwise stored buildings stay as they are. Blank names are rejected (no_name).
    """
    rows = names.withColumn("_name", F.trim("name")).withColumn("_bkey", match_key("name"))
    classified = _keep_classified(keep, rows.withColumn("reasons", reasons((is_blank(F.col("name")), "no_name"))))
    clean = classified.where(F.size("reasons") == 0).groupBy("_bkey").agg(F.min("_name").alias("name"))
    known = buildings.select(match_key("name").alias("_bkey"), "building_id")
    known = known.groupBy("_bkey").agg(F.min("building_id").alias("building_id"))
    matched = clean.join(known, "_bkey", "left")
    if not rename:
        matched = matched.where(F.col("building_id").isNull())
    source = matched.select(
        F.coalesce(F.col("building_id"), stable_id(F.lit("building"), "_bkey")).alias("building_id"), "name")
    changes = _keep_changes(keep, change_log(buildings, source, ["building_id"]))
    return ImportResult(changes, reject_log(classified, names.columns), changes,
                        {"buildings": upsert(buildings, changes, ["building_id"])})


def import_units(raw: DataFrame, buildings: DataFrame, units: DataFrame, keep: Keep = as_is) -> ImportResult:
    """Upsert units from the tab-separated units file, keyed by building and unit number.

    Reject reasons: unknown_building (no or several buildings with that name), bad_unit_no, bad_share (not
    a number in (0, 100]), and, among the rows without these, conflicting_unit (one building and unit
    number with different values) and ambiguous_unit (several stored units fit). Existing units keep their
    id and person; new units get an id derived from their key. The changes also tell the building's match
    key and the share that was stored before.
    """
    src = raw.toDF(*UNIT_FILE_COLUMNS)
    rows = _trim_all(src, UNIT_FILE_COLUMNS)
    rows = rows.join(building_lookup(buildings), match_key("building") == F.col("_bkey"), "left")
    share = F.when(F.col("share_pct").rlike(r"^[0-9]+([.,][0-9]{1,4})?\z"),
                   F.regexp_replace("share_pct", ",", ".").try_cast("decimal(7,4)"))
    rows = rows.select("*", parse_int_id(F.col("unit_no")).cast("int").alias("_unit_no"), share.alias("_share"))
    good_no = F.coalesce(F.col("_unit_no") >= 1, F.lit(False))
    good_share = F.coalesce((F.col("_share") > 0) & (F.col("_share") <= 100), F.lit(False))
    rows = rows.withColumn("_usable", F.col("building_id").isNotNull() & good_no & good_share)
    key = ["building_id", "_unit_no"]
    versions = (rows.where("_usable").select(*key, "floor", "door", "_share").distinct()
                .groupBy(*key).agg(F.count(F.lit(1)).alias("_versions")))
    current = units.groupBy("building_id", F.col("unit_no").alias("_unit_no")).agg(
        F.count(F.lit(1)).alias("_fitting"), F.first("unit_id").alias("_unit_id"), F.first("person_id").alias("person_id"),
        F.first("share_pct").alias("previous_share_pct"))
    rows = rows.join(versions, key, "left").join(current, key, "left")
    classified = _keep_classified(keep, rows.withColumn("reasons", reasons(
        (F.col("building_id").isNull(), "unknown_building"),
        (~good_no, "bad_unit_no"),
        (~good_share, "bad_share"),
        (F.col("_usable") & (F.col("_versions") > 1), "conflicting_unit"),
        (F.col("_usable") & (F.col("_fitting") > 1), "ambiguous_unit"),
    )))
    source = (classified.where(F.size("reasons") == 0)
              .select(F.coalesce("_unit_id", stable_id(F.lit("unit"), "building_id", "_unit_no")).alias("unit_id"), "building_id",
                      F.col("_unit_no").alias("unit_no"), "floor", "door", F.col("_share").alias("share_pct"), "person_id",
                      F.col("_bkey").alias("building_name"), "previous_share_pct").distinct())
    changes = _keep_changes(keep, change_log(units, source, ["unit_id"]))
    return ImportResult(changes, reject_log(classified, UNIT_FILE_COLUMNS), changes,
                        {"units": upsert(units, changes, ["unit_id"])})
