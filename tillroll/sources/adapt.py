"""Stand-in register and log derived from the shared benchmark tables.

Used for correctness runs on data that has no demographics: age, gender and
item counts are derived from keys. Some customers and orders are left out on
purpose, which creates inactive customers and orphan transactions, so a
wrong join type cannot pass unnoticed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import MONEY


def adapt_customers(customer: DataFrame) -> DataFrame:
    """Customer register from the benchmark ``customer`` table.

    Keys ending in 07 (mod 100) are dropped; age = 10 + (key*37 mod 61);
    even keys are male; the balance is rounded half-up to cents.
    """
    key = F.col("c_custkey")
    return customer.where(key % 100 != 7).select(
        key.alias("cid"),
        F.col("c_name").alias("name"),
        (F.lit(10) + F.pmod(key * 37, F.lit(61))).cast("int").alias("age"),
        F.when(key % 2 == 0, F.lit("Male")).when(key.isNotNull(), F.lit("Female")).alias("gender"),
        F.col("c_nationkey").cast("int").alias("country_code"),
        F.col("c_acctbal").cast(MONEY).alias("salary"),
    )


def adapt_transactions(orders: DataFrame) -> DataFrame:
    """Transaction log from the benchmark ``orders`` table.

    Orders of customers whose key is 49 mod 50 are dropped (those customers
    become inactive); item count = 1 + order key mod 10.
    """
    okey = F.col("o_orderkey")
    return orders.where(F.col("o_custkey") % 50 != 49).select(
        okey.alias("tid"),
        F.col("o_custkey").alias("cid"),
        F.col("o_totalprice").cast(MONEY).alias("trans_total"),
        (F.lit(1) + F.pmod(okey, F.lit(10))).cast("int").alias("trans_num_items"),
        F.col("o_orderpriority").alias("transdesc"),
    )


# DuckDB statements stating the same rows, over tables named customer and orders.
ADAPT_CUSTOMERS_SQL = """
SELECT c_custkey AS cid, c_name AS name, CAST(10 + (c_custkey * 37) % 61 AS INTEGER) AS age,
       CASE WHEN c_custkey % 2 = 0 THEN 'Male' WHEN c_custkey IS NOT NULL THEN 'Female' END AS gender,
       CAST(c_nationkey AS INTEGER) AS country_code, CAST(c_acctbal AS DECIMAL(12,2)) AS salary
FROM customer WHERE c_custkey % 100 <> 7
"""

ADAPT_TRANSACTIONS_SQL = """
SELECT o_orderkey AS tid, o_custkey AS cid, CAST(o_totalprice AS DECIMAL(12,2)) AS trans_total,
       CAST(1 + o_orderkey % 10 AS INTEGER) AS trans_num_items, o_orderpriority AS transdesc
FROM orders WHERE o_custkey % 50 <> 49
"""
