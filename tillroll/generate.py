"""Seeded, distributed generator of customer and transaction tables.

Every value is a hash of the row id, the seed and a per-column tag, so the
output does not depend on the number of partitions or executors, and the
same seed always gives the same data. Rows are produced by ``spark.range``
and never pass through the driver.

Domains: customers get ids 1..n, two-word capitalised names, ages 10..70,
gender Male or Female, countries 1..10 and salaries 100.00..10001.00.
Transactions get ids 1..n, a customer id in 1..n_customers-1 (so the last
customer never buys), amounts 10.00..1000.00, 1..10 items and a 20..49
character description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import MONEY
from tillroll.sinks.text import delimited_lines, write_lines

# Everything printable in ASCII but the comma and the double quote, which comma-delimited lines without quoting can't hold.
DESCRIPTION_SYMBOLS = (
    " !#$%&'()*+-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\\]^_`abcdefghijklmnopqrstuvwxyz{|}~"
)


def draw(id_col: Column, seed: int, tag: int, n: int | Column, *more: Column) -> Column:
    """A uniform integer in 0..n-1 from the row id, seed, tag and extra columns."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(F.xxhash64(id_col, F.lit(seed), F.lit(tag), *more), n)


def random_word(id_col: Column, seed: int, tag: int, length: Column) -> Column:
    """Lower-case letters of the given length, one hash per position."""
    letters = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.char((F.lit(97) + draw(id_col, seed, tag, 26, i)).cast("long")),
    )
    return F.array_join(letters, "")


def random_name(id_col: Column, seed: int) -> Column:
    """Two capitalised words: the first of 4..8 letters, the second of 11..(19 - first)."""
    first_len = F.lit(4) + draw(id_col, seed, 11, 5)
    second_len = F.lit(11) + draw(id_col, seed, 12, F.lit(9) - first_len)
    first = random_word(id_col, seed, 13, first_len)
    second = random_word(id_col, seed, 14, second_len)
    return F.initcap(F.concat(first, F.lit(" "), second))


def random_text(id_col: Column, seed: int) -> Column:
    """20..49 symbols drawn uniformly from ``DESCRIPTION_SYMBOLS``."""
    length = F.lit(20) + draw(id_col, seed, 21, 30)
    symbols = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.substring(
            F.lit(DESCRIPTION_SYMBOLS), (draw(id_col, seed, 22, len(DESCRIPTION_SYMBOLS), i) + 1).cast("int"), 1
        ),
    )
    return F.array_join(symbols, "")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(14,0)") / 100).cast(MONEY)


def generate_customers(spark: SparkSession, n: int = 50_000, seed: int = 1, partitions: int | None = None) -> DataFrame:
    ids = spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("cid"))
    cid = F.col("cid")
    return ids.select(
        cid,
        random_name(cid, seed).alias("name"),
        (F.lit(10) + draw(cid, seed, 1, 61)).cast("int").alias("age"),
        F.when(draw(cid, seed, 2, 2) == 0, F.lit("Male")).otherwise(F.lit("Female")).alias("gender"),
        (F.lit(1) + draw(cid, seed, 3, 10)).cast("int").alias("country_code"),
        _money(F.lit(10_000) + draw(cid, seed, 4, 990_101)).alias("salary"),
    )


def generate_transactions(
    spark: SparkSession, n: int = 5_000_000, n_customers: int = 50_000, seed: int = 1, partitions: int | None = None
) -> DataFrame:
    ids = spark.range(1, n + 1, numPartitions=partitions).select(F.col("id").alias("tid"))
    tid = F.col("tid")
    return ids.select(
        tid,
        (F.lit(1) + draw(tid, seed, 5, max(n_customers - 1, 1))).alias("cid"),
        _money(F.lit(1_000) + draw(tid, seed, 6, 99_001)).alias("trans_total"),
        (F.lit(1) + draw(tid, seed, 7, 10)).cast("int").alias("trans_num_items"),
        random_text(tid, seed).alias("transdesc"),
    )


def write_dataset(
    spark: SparkSession,
    customer_path: str,
    transaction_path: str,
    n_customers: int = 50_000,
    n_transactions: int = 5_000_000,
    seed: int = 1,
    fmt: str = "text",
    overwrite: bool = False,
) -> None:
    """Generate both tables and write them as comma-delimited text or Parquet."""
    customers = generate_customers(spark, n_customers, seed)
    transactions = generate_transactions(spark, n_transactions, n_customers, seed)
    mode = "overwrite" if overwrite else "errorifexists"
    if fmt == "text":
        write_lines(delimited_lines(customers, customers.columns), customer_path, overwrite)
        write_lines(delimited_lines(transactions, transactions.columns), transaction_path, overwrite)
    else:
        customers.write.mode(mode).parquet(customer_path)
        transactions.write.mode(mode).parquet(transaction_path)
