"""Imports over small hand-made files, checked against plain-Python versions of their rules.

All names, ids, e-mails and accounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

from hearthbook.model import SCHEMAS
from hearthbook.plans import ingest

PEOPLE = [
    (11111111, "Ana", "Gómez", "ana@mail.test", "111", "0" * 22, 1),
    (22222222, "Luis", "Pérez", "luis@mail.test", None, "1" * 22, 0),
]

PERSON_ROWS = [
    ("  aNA  ", "gómez   de la  PEÑA", "11111111", "ANA@Mail.Test ", " 555 ", " 0000000000000000000000123 ", "1"),
    ("Juan", "Soto", "33.333.333", "juan@mail.test", None, None, "0"),
    ("Marta", "Ruiz", " 044444444 ", "marta @mail.test", "9", "2" * 24, "si"),
    ("Eva", "Paz", "44444444", "eva@mail.test", None, None, "1"),
    ("Tom", "Lee", "\t", "tom@mail.test", None, None, ""),
    ("Tom", "Lee", "   ", "tom@mail.test", None, None, None),
    ("Rita", "Sol", "55555555", "rita-at-mail", None, None, "S"),
    ("Rita", "Sol", "66666666", None, None, None, "2"),
    ("Big", "Id", "2147483648", "big@mail.test", None, None, "1"),
    ("Dup", "Row", "77777777", "dup@mail.test", None, None, "1"),
    ("Dup", "Row", "77777777", "dup@mail.test", None, None, "1"),
    ("New", "Person", "88888888", "new@mail.test", "  12 34  ", None, " 1 "),
    ("Old", "Friend", "22222222", "luis@other.test", None, None, "0"),
    (None, None, None, None, None, None, None),
]


def _brute_people(rows, existing_ids):
    def pid(dni):
        s = None if dni is None else dni.strip(" ")
        if s and re.fullmatch(r"[0-9]+", s) and int(s) <= 2147483647:
            return int(s)
        return None
    counts = Counter(pid(r[2]) for r in rows if pid(r[2]) is not None)
    loaded, rejects = [], []
    for r in rows:
        first, last, dni, email, phone, account, tenant = r
        p = pid(dni)
        why = []
        blank = dni is None or dni.strip(" ") == ""
        if blank:
            why.append("blank_id")
        elif p is None:
            why.append("non_numeric_id")
        if p is not None and counts[p] > 1:
            why.append("duplicate_id")
        if email is not None and not re.fullmatch(r"(?s).+@.+\..+", email):
            why.append("invalid_email")
        if email is None:
            why.append("missing_email")
        rejects += [(r, w) for w in why]
        if not why:
            def name(s):
                return " ".join(w[:1].upper() + w[1:].lower() for w in re.sub(r"\s+", " ", s.strip(" ")).split(" "))
            loaded.append(("UPDATE" if p in existing_ids else "INSERT", p, name(first), name(last),
                           email.replace(" ", "").lower(), None if phone is None else phone.strip(" "),
                           None if account is None else account.strip(" ")[:22],
                           0 if (tenant or "").strip(" ") == "1" else 1))
    return sorted(loaded), sorted(rejects, key=str)


def _person_frames(spark):
    people = spark.createDataFrame(PEOPLE, SCHEMAS["people"])
    raw = spark.createDataFrame(PERSON_ROWS, "a string, b string, c string, d string, e string, f string, g string")
    return raw, people


def test_import_people_follows_the_rules(spark):
    raw, people = _person_frames(spark)
    result = ingest.import_people(raw, people)
    expected_loaded, expected_rejects = _brute_people(PERSON_ROWS, {p[0] for p in PEOPLE})
    assert sorted(tuple(r) for r in result.loaded.collect()) == expected_loaded
    got_rejects = sorted(((tuple(r[:7]), r[7]) for r in result.rejects.collect()), key=str)
    assert got_rejects == expected_rejects
    # Every source row is loaded or rejected.
    assert len(expected_loaded) + len({r for r, _ in expected_rejects}) == len(set(PERSON_ROWS))


def test_import_people_snapshot_and_rerun(spark):
    raw, people = _person_frames(spark)
    snapshot = ingest.import_people(raw, people).tables["people"]
    ids = [r[0] for r in snapshot.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {11111111, 22222222, 88888888}
    again = ingest.import_people(raw, snapshot).tables["people"]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, snapshot.collect()))


BANK_ROWS = [
    ("1001", "05/01/2026", "0" * 22, "1.500,00"),
    ("1002", "06/01/2026", " " + "0" * 22 + " ", "200"),
    ("1003", "07/01/2026", "9" * 22, "300.5"),           # unknown account
    ("1004", "08/01/2026", None, "10"),                   # no account
    ("1005", "31/02/2026", "0" * 22, "10"),              # not a real date
    ("1006", "2026-01-09", "0" * 22, "10"),              # other pattern
    ("x7", "09/01/2026", "0" * 22, "10"),
    ("", "09/01/2026", "0" * 22, "abc"),
    ("1008", "10/01/2026", "1" * 22, "5"),
    ("1008", "10/01/2026", "1" * 22, "5"),               # identical copy counts once
    ("1009", "11/01/2026", "1" * 22, "5"),
    ("1009", "11/01/2026", "1" * 22, "6"),               # same id, other amount
    ("500", "15/11/2025", "3" * 22, "-20,5"),            # late row, account of a person with two units
    ("99999999999999999999", "01/01/2026", "0" * 22, "1"),
]

BANK_PEOPLE = [
    (11111111, "Ana", "Gómez", "ana@mail.test", None, "0" * 22, 1),
    (22222222, "Luis", "Pérez", "luis@mail.test", None, "1" * 22, 0),
    (33333333, "Eva", "Paz", "eva@mail.test", None, "3" * 22, 0),
]
BANK_UNITS = [(1, 1, 1, "1", "A", Decimal("50.0000"), 11111111), (2, 1, 2, "1", "B", Decimal("25.0000"), 22222222),
              (3, 1, 3, "2", "A", Decimal("12.5000"), 33333333), (4, 1, 4, "2", "B", Decimal("12.5000"), 33333333)]
BANK_PAYMENTS = [(500, 3, dt.date(2025, 11, 15), Decimal("1.00")), (600, 1, dt.date(2025, 12, 1), Decimal("2.00"))]


def test_import_payments_follows_the_rules(spark):
    raw = spark.createDataFrame(BANK_ROWS, "a string, b string, c string, d string")
    result = ingest.import_payments(
        raw, spark.createDataFrame(BANK_PEOPLE, SCHEMAS["people"]),
        spark.createDataFrame(BANK_UNITS, SCHEMAS["units"]),
        spark.createDataFrame(BANK_PAYMENTS, SCHEMAS["payments"]))
    loaded = sorted(tuple(r) for r in result.loaded.collect())
    assert loaded == [
        ("INSERT", 1001, 1, dt.date(2026, 1, 5), Decimal("1500.00")),
        ("INSERT", 1002, 1, dt.date(2026, 1, 6), Decimal("200.00")),
        ("INSERT", 1003, None, dt.date(2026, 1, 7), Decimal("300.50")),
        ("INSERT", 1004, None, dt.date(2026, 1, 8), Decimal("10.00")),
        ("INSERT", 1008, 2, dt.date(2026, 1, 10), Decimal("5.00")),
        ("UPDATE", 500, None, dt.date(2025, 11, 15), Decimal("-20.50")),
    ]
    reasons = sorted((r["payment_id"], r["reason"]) for r in result.rejects.collect())
    assert reasons == sorted([
        ("1005", "bad_date"), ("1006", "bad_date"), ("x7", "bad_id"), ("", "bad_id"), ("", "bad_amount"),
        ("1009", "duplicate_id"), ("1009", "duplicate_id"), ("99999999999999999999", "bad_id"),
    ])
    table = sorted(tuple(r) for r in result.tables["payments"].collect())
    assert [r[0] for r in table] == [500, 600, 1001, 1002, 1003, 1004, 1008]


def test_links_give_units_their_payer(spark):
    people = spark.createDataFrame(BANK_PEOPLE + [(44444444, "Leo", "Sol", None, None, "1" * 22, 0)], SCHEMAS["people"])
    buildings = spark.createDataFrame([(1, "Torre  Norte"), (2, "Sur"), (3, "sur ")], SCHEMAS["buildings"])
    units = spark.createDataFrame(BANK_UNITS + [(5, 1, 9, "3", "A", Decimal(1), None), (6, 1, 9, "3", "B", Decimal(1), None)], SCHEMAS["units"])
    rows = [("0" * 22, " torre NORTE ", " 2 ", None, None), ("0" * 22, " torre NORTE ", " 2 ", None, None), ("3" * 22, "Torre Norte", "003", None, None),
            ("0" * 22, "Torre Norte", "1", None, None), ("3" * 22, "Torre Norte", "1", None, None),   # one unit, two payers
            ("0" * 22, "Sur", "1", None, None), ("0" * 22, "Torre Norte", "9", None, None), ("1" * 22, "Torre Norte", "4B", None, None)]
    result = ingest.link_people_units(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), people, buildings, units)
    assert sorted(map(tuple, result.loaded.collect())) == [(2, 11111111, 22222222, True), (3, 33333333, 33333333, False)]
    reasons = Counter((r.account[0], r.unit_no, r.reason) for r in result.rejects.collect())
    assert reasons == Counter([("0", "1", "conflicting_link"), ("3", "1", "conflicting_link"), ("0", "1", "unknown_building"), ("0", "1", "unknown_unit"),
                               ("0", "9", "unknown_unit"), ("1", "4B", "unknown_unit"), ("1", "4B", "unknown_account")])
    assert {r.unit_id: r.person_id for r in result.tables["units"].collect()} == {1: 11111111, 2: 11111111, 3: 33333333, 4: 33333333, 5: None, 6: None}


DOCUMENTS = "doc_id struct<oid: string>, building_name string, month_name string, "


def test_expense_documents_become_statements_and_lines(spark):
    buildings = spark.createDataFrame([(1, "Torre Norte"), (2, "Sur")], SCHEMAS["buildings"])
    statements = spark.createDataFrame([(10, 1, 2026, 1, dt.date(2026, 1, 5), dt.date(2026, 1, 9))], SCHEMAS["statements"])
    expenses = spark.createDataFrame([(100, 10, 0, "water", Decimal("1.00"))], SCHEMAS["expenses"])
    none = [None] * 4
    rows = [(("a",), "torre  norte", "Enero ", "1.500,00", "abc", "0,00", *none), (("b",), "torre  norte", "Enero ", "1.500,00", "abc", "0,00", *none),
            (("c",), "Sur", "marzo", None, None, None, None, None, "7", None), (("d",), "Sur", "abril", "1", None, None, *none),
            (("e",), "Sur", "ABRIL", "2", None, None, *none), (("f",), "Oeste", "mayo", "1", None, None, *none), (("g",), "Sur", "mai", "1", None, None, *none),
            (("h",), None, None, None, None, None, *none)]
    schema = DOCUMENTS + "banking string, cleaning string, administration string, insurance string, general string, water string, power string"
    result = ingest.import_ordinary_expenses(spark.createDataFrame(rows, schema), buildings, statements, expenses, 2026)
    assert sorted(map(tuple, result.loaded.collect())) == [
        (1, 2026, 1, "administration", 0), (1, 2026, 1, "banking", 1500), (2, 2026, 3, "water", 7)]
    assert sorted((r.doc_id, r.reason) for r in result.rejects.collect()) == [
        ("a", "bad_amount"), ("b", "bad_amount"), ("d", "conflicting_document"), ("e", "conflicting_document"), ("f", "unknown_building"),
        ("g", "bad_month"), ("h", "empty_document")]
    known, created = sorted(result.tables["statements"].collect(), key=lambda r: r.building_id)
    assert known.statement_id == 10 and tuple(created)[1:] == (2, 2026, 3, dt.date(2026, 3, 10), dt.date(2026, 3, 20))
    lines = {(r.statement_id, r.category): r.amount for r in result.tables["expenses"].collect()}
    assert lines == {(10, "water"): 1, (10, "administration"): 0, (10, "banking"): 1500, (created.statement_id, "water"): 7}

    works = [(("a",), "Sur", "marzo", "1", "3", "90,5", " bomba "), (("b",), "Sur", "marzo", "1", "3", "90,5", "bomba"), (("c",), "Sur", "marzo", "4", "3", "1", "x"),
             (("d",), "Sur", "junio", "1", "3", "1", "x"), (("e",), "Sur", "marzo", "2", "3", "1", "y"), (("f",), "Sur", "marzo", "2", "3", "2", "y"),
             (("g",), "Sur", "marzo", "0", "3", "-", "x"), (("h",), None, "marzo", "1", "1", "1", None)]
    schema = DOCUMENTS + "instalment string, instalments_total string, amount string, detail string"
    more = ingest.import_extraordinary_expenses(spark.createDataFrame(works, schema), buildings, result.tables["statements"], result.tables["expenses"], 2026)
    assert sorted(map(tuple, more.loaded.collect())) == [(2, 2026, 3, "bomba", 1, 3, Decimal("90.50"))]
    assert sorted((r.doc_id, r.reason) for r in more.rejects.collect()) == [
        ("c", "bad_instalment"), ("d", "no_statement"), ("e", "conflicting_document"), ("f", "conflicting_document"), ("g", "bad_amount"),
        ("g", "bad_instalment"), ("h", "unknown_building")]
    assert [(r.statement_id, r.category, r.amount) for r in more.tables["expenses"].collect() if r.expense_type == 1] == [(created.statement_id, "bomba", Decimal("90.50"))]


UNITS_FILE = "building string, unit_no string, floor string, door string, share_pct string"
