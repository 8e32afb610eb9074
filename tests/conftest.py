import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillroll import schemas
from tillroll.session import SESSION_DEFAULTS

TABLES = ["customers", "trans_log", "customer_lines", "trans_lines", "customer_changes", "customer", "orders"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("tillroll-tests")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tillroll-test-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(rows):
    def value(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, Decimal):
            return round(float(v), 6)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v

    return sorted((tuple(value(x) for x in r) for r in rows), key=repr)


# Small hand-built tables: the rows are made up for the tests. They cover age
# band edges, a duplicate name, an inactive customer alone in a country, an
# orphan transaction, a tie for least active and a half-cent average.
GOLDEN_CUSTOMERS = [
    (1, "Ada Alpha", 19, "Female", 1, "1000.50"),
    (2, "Bob Bravo", 20, "Male", 1, "2000.00"),
    (3, "Cy Charlie", 50, "Male", 2, "3000.25"),
    (4, "Di Delta", 51, "Female", 2, "4000.00"),
    (5, "Bob Bravo", 29, "Male", 1, "500.75"),
    (6, "Eve Echo", 60, "Female", 10, "9999.99"),
    (10, "Flo Foxtrot", 70, "Female", 3, "100.00"),
]
GOLDEN_TRANSACTIONS = [
    (1, 1, "10.00", 3, "plain"),
    (2, 1, "10.01", 1, " leading space"),
    (3, 2, "1000.00", 10, "back\\slash"),
    (4, 2, "250.50", 4, "#hash;semi|pipe"),
    (5, 3, "99.99", 2, "[a]{b}"),
    (6, 4, "500.00", 5, "x"),
    (7, 5, "20.25", 7, "y"),
    (8, 5, "30.25", 6, "z"),
    (9, 6, "75.00", 8, "p"),
    (10, 6, "25.00", 9, "q"),
    (11, 99, "42.00", 2, "orphan"),
]


def _typed(rows, money_positions):
    out = []
    for r in rows:
        out.append(tuple(Decimal(v) if i in money_positions and v is not None else v for i, v in enumerate(r)))
    return out


@pytest.fixture(scope="session")
def golden(spark):
    customers = spark.createDataFrame(_typed(GOLDEN_CUSTOMERS, {5}), schemas.CUSTOMERS)
    trans = spark.createDataFrame(_typed(GOLDEN_TRANSACTIONS, {2}), schemas.TRANSACTIONS)
    # Every row delivered twice: results must not change.
    return customers.unionAll(customers), trans.unionAll(trans)
