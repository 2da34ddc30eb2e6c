"""Column expressions shared by the imports and reports.

All of them are built from `pyspark.sql.functions`, so they run inside whole-stage codegen;
none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthbook.model import MONEY, MONTHS_EN, MONTHS_ES

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_of_year(d: ColumnOrName) -> Column:
    """Week number 1-54 of a date: week 1 holds 1 January and weeks start on Sunday.

    This is the US convention, not ISO `weekofyear`. Spark's `dayofweek` is 1 for Sunday, so a
    date's week is found by offsetting its day of year by the weekday of 1 January.
    """
    d = _col(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def month_name_es(m: ColumnOrName) -> Column:
    """Spanish month name for 1-12, NULL otherwise."""
    m = _col(m)
    return F.when(m.between(1, 12), F.element_at(F.array(*[F.lit(x) for x in MONTHS_ES]), m.cast("int")))


def month_name_en(m: ColumnOrName) -> Column:
    """English month name for 1-12, NULL otherwise."""
    m = _col(m)
    return F.when(m.between(1, 12), F.element_at(F.array(*[F.lit(x) for x in MONTHS_EN]), m.cast("int")))


def parse_month_es(c: ColumnOrName) -> Column:
    """Month number from a Spanish month name, ignoring case and surrounding spaces; NULL if unknown."""
    pos = F.array_position(F.array(*[F.lit(x) for x in MONTHS_ES]), F.lower(F.trim(_col(c))))
    return F.when(pos > 0, pos.cast("int"))


MONEY_SHAPE = r"^-?[0-9.,]*[0-9][0-9.,]*\z"


def parse_money(c: ColumnOrName) -> Column:
    """Amount text to decimal(18,2), or NULL when the text is not an amount.

    The text is trimmed and may start with '-'; the rest is ASCII digits with '.' or ','
    marks. A final mark followed by one or two digits is the decimal point and every other
    mark is a thousands separator, so '22,648.59', '33.706,04', '127,080,00' and '2000000.00'
    all parse, and '1.234' is 1234.
    """
    s = F.trim(_col(c))
    negative = s.startswith("-")
    body = F.regexp_replace(s, r"^-", "")
    has_decimals = body.rlike(r"[.,][0-9]{1,2}\z")
    whole = F.when(has_decimals, F.regexp_extract(body, r"^(.*)[.,][0-9]{1,2}\z", 1)).otherwise(body)
    cents = F.when(has_decimals, F.regexp_extract(body, r"[.,]([0-9]{1,2})\z", 1)).otherwise(F.lit("0"))
    digits = F.regexp_replace(whole, r"[.,]", "")
    text = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        F.when(digits == "", F.lit("0")).otherwise(digits),
        F.lit("."),
        cents,
    )
    return F.when(s.rlike(MONEY_SHAPE), text.try_cast(MONEY))


def parse_int_id(c: ColumnOrName, max_value: int = 2147483647) -> Column:
    """Trimmed all-digit text within [0, max_value] as a long; NULL otherwise. '012' is 12."""
    s = F.trim(_col(c))
    value = F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("decimal(38,0)"))
    return F.when(value <= F.lit(max_value), value.cast("long"))


def is_blank(c: ColumnOrName) -> Column:
    """NULL, or empty once leading and trailing spaces are removed."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def is_email_like(c: ColumnOrName) -> Column:
    """The loose e-mail shape `%_@_%._%`; NULL input gives NULL."""
    return _col(c).like("%_@_%._%")


def normalize_email(c: ColumnOrName) -> Column:
    """Every space removed, lower case."""
    return F.lower(F.regexp_replace(_col(c), " ", ""))


def normalize_person_name(c: ColumnOrName) -> Column:
    """Trimmed, inner white-space runs made one space, each word capitalised, the rest lower case."""
    return F.initcap(F.regexp_replace(F.trim(_col(c)), r"\s+", " "))


def match_key(c: ColumnOrName) -> Column:
    """Key for matching names typed by people: trimmed, inner spaces collapsed, case folded."""
    return F.lower(F.regexp_replace(F.trim(_col(c)), r"\s+", " "))


def door_label(c: ColumnOrName) -> Column:
    """Door letters compare trimmed and upper-cased, so 'a', 'A' and 'A ' are one door."""
    return F.upper(F.trim(_col(c)))


def round_money(c: ColumnOrName, scale: int = 6, precision: int = 24) -> Column:
    """Round half away from zero and fix the decimal type of a derived amount."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")
