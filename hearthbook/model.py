"""Schemas, constants and the `Ledger` bundle of stored tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Expense types: 0 ordinary monthly costs, 1 extraordinary instalments of building works.
ORDINARY = 0
EXTRAORDINARY = 1
EXPENSE_TYPE_LABELS = {ORDINARY: "Ordinario", EXTRAORDINARY: "Extraordinario"}

# Person types: 0 tenant, 1 owner.
TENANT = 0
OWNER = 1

# Spanish month names, January to December; report column headers and document month fields.
MONTHS_ES = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# English month names, January to December, for the top-months report.
MONTHS_EN = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# The seven ordinary expense categories, as fields of the expense documents and as line categories.
ORDINARY_CATEGORIES = [
    "banking", "cleaning", "administration", "insurance", "general", "water", "power",
]

# Monthly late-fee tiers: 2% when first paid between the due dates, 5% when paid after the
# second due date, 5% of the charge when nothing was paid.
FEE_BETWEEN_DUES = "0.02"
FEE_AFTER_DUE2 = "0.05"
FEE_UNPAID = "0.05"

MONEY = T.DecimalType(18, 2)
SHARE = T.DecimalType(7, 4)
CHARGE = T.DecimalType(24, 6)

SCHEMAS: dict[str, T.StructType] = {
    "buildings": T.StructType([
        T.StructField("building_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "people": T.StructType([
        T.StructField("person_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("person_type", T.IntegerType()),
    ]),
    "units": T.StructType([
        T.StructField("unit_id", T.LongType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("unit_no", T.IntegerType()),
        T.StructField("floor", T.StringType()),
        T.StructField("door", T.StringType()),
        T.StructField("share_pct", SHARE),
        T.StructField("person_id", T.LongType()),
    ]),
    "statements": T.StructType([
        T.StructField("statement_id", T.LongType()),
        T.StructField("building_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("due1", T.DateType()),
        T.StructField("due2", T.DateType()),
    ]),
    "expenses": T.StructType([
        T.StructField("expense_id", T.LongType()),
        T.StructField("statement_id", T.LongType()),
        T.StructField("expense_type", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("amount", MONEY),
    ]),
    "payments": T.StructType([
        T.StructField("payment_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("paid_on", T.DateType()),
        T.StructField("amount", MONEY),
    ]),
    "fx_rates": T.StructType([
        T.StructField("rate_date", T.DateType()),
        T.StructField("rate", T.DecimalType(18, 4)),
    ]),
}

# Incoming files, read as text by position.
PERSON_FILE_COLUMNS = ["first_name", "last_name", "dni", "email", "phone", "account", "tenant"]
UNIT_LINK_COLUMNS = ["account", "building_name", "unit_no", "floor", "door"]
BANK_FILE_COLUMNS = ["payment_id", "paid_on", "account", "amount"]
UNIT_FILE_COLUMNS = ["building", "unit_no", "floor", "door", "share_pct"]

# Payments are stored by year and month of payment.
PAYMENT_MONTH = {"year": "year(paid_on)", "month": "month(paid_on)"}

STORED_TABLES = ["buildings", "people", "units", "statements", "expenses", "payments", "fx_rates"]


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema for reading a file by position."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


@dataclass
class Ledger:
    """The stored tables of one administrator, loaded lazily as DataFrames.

    Tables are read from `<base>/<name>.parquet` with their declared column order, so that
    every plan sees the same types wherever the data came from.
    """

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Ledger":
        return cls(spark, base.rstrip("/"))

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(f"{self.base}/{name}.parquet")
            if name in SCHEMAS:
                df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
            self._cache[name] = df
        return self._cache[name]

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        """A copy of this ledger with some tables replaced, e.g. by freshly imported snapshots."""
        copy = Ledger(self.spark, self.base, dict(self._cache))
        copy._cache.update(tables)
        return copy

    @property
    def buildings(self) -> DataFrame:
        return self.table("buildings")

    @property
    def people(self) -> DataFrame:
        return self.table("people")

    @property
    def units(self) -> DataFrame:
        return self.table("units")

    @property
    def statements(self) -> DataFrame:
        return self.table("statements")

    @property
    def expenses(self) -> DataFrame:
        return self.table("expenses")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def fx_rates(self) -> DataFrame:
        return self.table("fx_rates")
