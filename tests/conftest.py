"""Shared fixtures: one local Spark session and the folders of the test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd (a small copy of
the tables with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import os
import tempfile
from datetime import date
from decimal import Decimal as D

import pytest

from hearthbook.session import build_session

# One building with two units, worked through by hand in the tests.
TABLES = {
    "buildings": ("building_id long, name string", [(1, "Torre A")]),
    "people": ("person_id long, first_name string, last_name string, email string, phone string, account string, person_type int",
               [(7, "Ana", "Paz", "a@b.c", "1", "11", 1)]),
    "units": ("unit_id long, building_id long, unit_no int, floor string, door string, share_pct decimal(7,4), person_id long",
              [(10, 1, 1, "1", "A", D("60"), 7), (11, 1, 2, "1", "B", D("40"), None)]),
    "statements": ("statement_id long, building_id long, year int, month int, due1 date, due2 date",
                   [(100, 1, 2025, 1, date(2025, 1, 10), date(2025, 1, 20)), (101, 1, 2025, 2, date(2025, 2, 10), date(2025, 2, 20))]),
    "expenses": ("expense_id long, statement_id long, expense_type int, category string, amount decimal(18,2)",
                 [(1, 100, 0, "water", D("600")), (2, 100, 1, "bomba", D("400")), (3, 101, 0, "water", D("500"))]),
    # Unit 10 pays part of January between the due dates and the rest of it late; unit 11 pays February on time.
    "payments": ("payment_id long, unit_id long, paid_on date, amount decimal(18,2)",
                 [(1, 10, date(2025, 1, 15), D("100")), (2, 10, date(2025, 1, 25), D("300")), (3, 11, date(2025, 2, 3), D("200")),
                  (4, None, date(2025, 1, 2), D("50")), (5, 10, date(2025, 3, 1), D("70"))]),
}


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hearthbook-tests", master="local[4]",
        **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
           "spark.ui.showConsoleProgress": "false"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs keep their tables under spark.checkpoint.dir; a test run sets its own only when unset.
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hearthbook-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_ledger(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ledger"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
