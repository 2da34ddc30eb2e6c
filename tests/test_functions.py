"""Column functions over small hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hearthbook.functions.columns import (
    door_label, is_email_like, match_key, normalize_email, normalize_person_name, parse_int_id, parse_money,
    parse_month_es, week_of_year,
)
from hearthbook.functions.privacy import mask_email, mask_tail, salted_sha256
from hearthbook.operators.relational import round_ratio


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_money_formats(spark):
    values = ["22,648.59", "33.706,04", "127,080,00", "2000000,00", "2000000.00", "0,00", " -1.234,5 ",
              "1.234", "abc", "-", "N/A", "", None, "12.3.4,56", "1,2,3", "--5", "5-"]
    expected = [Decimal("22648.59"), Decimal("33706.04"), Decimal("127080.00"), Decimal("2000000.00"),
                Decimal("2000000.00"), Decimal("0.00"), Decimal("-1234.50"), Decimal("1234.00"),
                None, None, None, None, None, Decimal("1234.56"), Decimal("12.30"), None, None]
    assert _one_col(spark, values, parse_money) == expected


def test_parse_int_id(spark):
    values = ["12345678", " 012 ", "12.345.678", "1e5", "", "\t", None, "2147483647", "2147483648", "-5"]
    expected = [12345678, 12, None, None, None, None, None, 2147483647, None, None]
    assert _one_col(spark, values, parse_int_id) == expected


def test_week_of_year_counts_sunday_weeks_from_first_january(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 1, 7), dt.date(2023, 1, 8), dt.date(2023, 12, 31),
            dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2024, 12, 31)]
    # Brute force: count the Sundays from 1 January up to the date, plus one unless 1 January is a Sunday.
    def brute(d):
        first = dt.date(d.year, 1, 1)
        sundays = sum(1 for i in range((d - first).days + 1)
                      if (first + dt.timedelta(days=i)).weekday() == 6)
        return sundays + (0 if first.weekday() == 6 else 1)
    assert _one_col(spark, days, week_of_year, "date") == [brute(d) for d in days]


def test_month_names_and_text(spark):
    assert _one_col(spark, ["Enero", " febrero ", "DICIEMBRE", "Marzo2", None], parse_month_es) == [1, 2, 12, None, None]
    assert _one_col(spark, ["  aNA   maría  ", "JOSÉ  luis"], normalize_person_name) == ["Ana María", "José Luis"]
    assert _one_col(spark, [" A@B.Com ", "x y@z.org"], normalize_email) == ["a@b.com", "xy@z.org"]
    assert _one_col(spark, ["a@b.co", "ab.co", "a@b", "@b.co", None], is_email_like) == [True, False, False, False, None]
    assert _one_col(spark, ["a ", "A", " b", None], door_label) == ["A", "A", "B", None]
    assert _one_col(spark, ["  Torre   Sol ", "torre sol"], match_key) == ["torre sol", "torre sol"]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(Decimal("10.00"), Decimal("1.00"), Decimal("3.00")),
            (Decimal("0.05"), Decimal("1.00"), Decimal("2.00")),
            (Decimal("-0.05"), Decimal("1.00"), Decimal("2.00")),
            (Decimal("123456789.99"), Decimal("33.33"), Decimal("100.00")),
            (Decimal("5.00"), Decimal("0.00"), Decimal("0.00"))]
    df = spark.createDataFrame(rows, "a decimal(18,2), n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("n"), F.col("d"))).collect()]

    def brute(a, n, d):
        if d == 0:
            return None
        q = a * n / d
        return (abs(q).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")) * (1 if q >= 0 else -1)
    assert got[:4] == [brute(*r) for r in rows[:4]]
    assert got[4] is None


def test_masks_and_hashes(spark):
    assert _one_col(spark, ["12345678", "123", "", None, "****"], lambda c: mask_tail(c, 4)) == \
        ["****5678", "***", "", None, "*****"]
    assert _one_col(spark, ["ana@mail.test", "nomail", None], mask_email) == ["a***@mail.test", "******", None]
    import hashlib
    expected = hashlib.sha256(b"s3cret12345678").hexdigest()
    assert _one_col(spark, ["12345678", None], lambda c: salted_sha256(c, "s3cret")) == [expected, None]


def test_round_ratio_matches_exact_decimal_on_random_values(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal as D
    rnd = random.Random(7)

    def money(digits):
        return D(rnd.randint(-10 ** digits, 10 ** digits)).scaleb(-2)
    rows = []
    for _ in range(3000):
        # Mostly everyday magnitudes (long path), some wide ones (decimal path), zeros and ties.
        da, dn, dd = rnd.choice([(9, 9, 9), (11, 12, 12), (16, 18, 18), (16, 18, 3), (3, 3, 1)])
        a, n, d = money(da), money(dn), money(dd)
        # Stay inside the function's domain: a result below 10^31 in cents.
        if d == 0 or abs(a * n / d) < D(10) ** 29:
            rows.append((a, n, d))
    rows += [(D("0.01"), D("1.00"), D("2.00")), (D("-0.01"), D("1.00"), D("2.00")), (D("0.03"), D("1.00"), D("-2.00")),
             (D("5.00"), D("1.00"), D("0.00")), (D("0.00"), D("7.00"), D("3.00"))]
    df = spark.createDataFrame(rows, "a decimal(18,2), n decimal(28,2), d decimal(28,2)")
    got = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("n"), F.col("d"))).collect()]

    def exact(a, n, d):
        if d == 0:
            return None
        q = (a * 100 * n * 100) / (d * 100)     # in whole cents
        whole = abs(q).quantize(D(1), rounding=ROUND_HALF_UP)
        return (whole if q >= 0 else -whole).scaleb(-2)
    from decimal import localcontext
    with localcontext() as ctx:
        ctx.prec = 100
        want = [exact(*r) for r in rows]
    assert got == want
