"""Unusual amounts and whole sums of groups. The rows are made up for the tests."""

from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.ranking import running_sums
from tillroll.plans import accounts

from .test_plans import plan


@pytest.fixture(params=[1, 7])
def fixed_partitions(spark, request):
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, (request.param, "false"), strict=True):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before, strict=True):
        spark.conf.set(name, value)


def transactions(spark, rows):
    return spark.createDataFrame([(t, c, None if a is None else Decimal(a), 1, "") for t, c, a in rows], schemas.TRANSACTIONS)


def test_whole_sums_of_groups_that_fill_several_partitions(spark, fixed_partitions):
    hot = F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 11)
    df = spark.range(0, 3000, numPartitions=6).select(hot.alias("g"), "id", (F.col("id") % 7 - 3).cast("decimal(12,2)").alias("v"))
    found = running_sums(df, "g", ["id"], {"n": F.lit(1).cast("bigint")}, totals={"size": F.lit(1).cast("bigint"), "sum": F.col("v")})
    assert found.columns == ["g", "id", "v", "n", "size", "sum"]
    sizes = {r.g: (r.size, r.sum) for r in df.groupBy("g").agg(F.count("id").alias("size"), F.sum("v").alias("sum")).collect()}
    rows = found.collect()
    assert len(rows) == 3000 and all((r["size"], r["sum"]) == sizes[r.g] for r in rows)
    assert {r.g: r["size"] for r in rows if r.n == r["size"]} == {g: size for g, (size, _) in sizes.items()}


def test_unusual_amounts_of_a_hot_customer_with_copies_and_nulls(spark, fixed_partitions):
    # Customer 1 has most transactions, nearly all of one amount; every row comes twice.
    rows = [(i, 1, "2.00" if i % 10 else f"{i % 40}.01") for i in range(600)]
    rows += [(1000, 2, "1.00"), (1001, 2, "2.00"), (1002, 2, "7.50"), (1003, 2, "10.01"), (1004, 2, None)]
    rows += [(2000, 3, "-4.00"), (2001, 3, "0.00"), (2002, 3, "900.00"), (3000, None, "5000.00"), (4000, 4, None)]
    rows += [(5000, 5, "1.00"), (5001, 5, "1.00"), (5002, 5, "5.00"), (5003, 5, "5.01")]
    expected = set()
    for customer in range(1, 6):
        amounts = [(t, Decimal(a)) for t, c, a in rows if c == customer and a is not None]
        usual = median(a for _, a in amounts) if amounts else 0
        expected |= {(t, customer, a, usual) for t, a in amounts if usual > 0 and a > 5 * usual}
    found = accounts.unusual_transactions(transactions(spark, rows + rows)).collect()
    assert len(found) == len(expected) and {*map(tuple, found)} == expected
    assert accounts.unusual_transactions(transactions(spark, [])).collect() == []


def test_copies_are_dropped_after_the_comparison_with_the_usual_amount(spark):
    text = plan(accounts.unusual_transactions(transactions(spark, [(1, 1, "2.00")])))
    # Plans are printed from the last step to the first.
    assert text.count("hashpartitioning(tid") == 1 and text.index("hashpartitioning(tid") < text.index("Join")
