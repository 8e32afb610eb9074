"""Declared schemas of the tables the jobs read. Nothing is ever inferred."""

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
MONEY_SUM = DecimalType(22, 2)

CUSTOMERS = StructType(
    [
        StructField("cid", LongType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("gender", StringType()),
        StructField("country_code", IntegerType()),
        StructField("salary", MONEY),
    ]
)

TRANSACTIONS = StructType(
    [
        StructField("tid", LongType()),
        StructField("cid", LongType()),
        StructField("trans_total", MONEY),
        StructField("trans_num_items", IntegerType()),
        StructField("transdesc", StringType()),
    ]
)

CUSTOMER_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

TRANS_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

CUSTOMER_CHANGES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("entered_at", TimestampType()),
        StructField("line", StringType()),
    ]
)

# Columns of the shared benchmark tables that the stand-in register and
# log are derived from (see sources.adapt).
BENCH_CUSTOMER = StructType(
    [
        StructField("c_custkey", LongType()),
        StructField("c_name", StringType()),
        StructField("c_nationkey", IntegerType()),
        StructField("c_acctbal", DoubleType()),
    ]
)

BENCH_ORDERS = StructType(
    [
        StructField("o_orderkey", LongType()),
        StructField("o_custkey", LongType()),
        StructField("o_totalprice", DoubleType()),
        StructField("o_orderpriority", StringType()),
    ]
)
