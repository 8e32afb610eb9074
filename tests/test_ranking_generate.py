"""Distributed ranking against row_number, and generator properties."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.generate import DESCRIPTION_SYMBOLS, generate_customers, generate_transactions
from tillroll.operators.ranking import previous, running_sums, sequential_rank


def test_sequential_rank_matches_row_number_with_a_hot_value(spark):
    # A third of the rows share one leading sort value.
    df = spark.range(0, 3000, numPartitions=6).select(
        F.col("id").alias("cid"), F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17).alias("n")
    )
    got = {r.cid: r.r for r in sequential_rank(df, ["n", "cid"], "r").collect()}
    exact = {
        r.cid: r.r for r in df.select("cid", F.row_number().over(Window.orderBy("n", "cid")).alias("r")).collect()
    }
    assert got == exact


@pytest.mark.parametrize("partitions", [1, 7])
def test_running_sums_and_previous_rows_with_a_hot_group(spark, partitions):
    # Group 5 holds two thirds of the rows, so it fills whole partitions.
    df = spark.range(0, 3000, numPartitions=6).select(
        F.when(F.col("id") % 3 > 0, F.lit(5)).otherwise(F.col("id") % 11).alias("g"), "id", (F.col("id") % 7 - 3).cast("decimal(12,2)").alias("v")
    )
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sums = running_sums(df, "g", ["id"], {"n": F.lit(1).cast("bigint"), "total": F.col("v")})
        assert sums.columns == ["g", "id", "v", "n", "total"]
        got = sorted(map(tuple, sums.collect()))
        earlier = sorted(map(tuple, previous(df, ["g", "id"], "id", "last").select("g", "id", "last").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    rows, expected, last = sorted(map(tuple, df.collect())), [], None
    for g, i, v in rows:
        n, total = (expected[-1][3], expected[-1][4]) if last == g else (0, 0)
        expected.append((g, i, v, n + 1, total + v))
        last = g
    assert got == expected
    assert earlier == [(g, i, p[1] if p else None) for (g, i, _), p in zip(rows, [None, *rows[:-1]], strict=True)]


def test_generator_domains_and_partition_independence(spark):
    c1 = generate_customers(spark, 500, seed=4, partitions=2).collect()
    c2 = generate_customers(spark, 500, seed=4, partitions=5).collect()
    assert sorted(c1) == sorted(c2)
    assert set(DESCRIPTION_SYMBOLS) == {chr(c) for c in range(32, 127)} - set(',"')
    for r in c1:
        assert 10 <= r.age <= 70 and r.gender in ("Male", "Female") and 1 <= r.country_code <= 10
        assert 100 <= r.salary <= 10001 and 16 <= len(r.name) <= 20 and r.name == r.name.title()
    t = generate_transactions(spark, 3000, 500, seed=4).collect()
    assert {r.tid for r in t} == set(range(1, 3001))
    assert all(1 <= r.cid <= 499 and 10 <= r.trans_total <= 1000 and 1 <= r.trans_num_items <= 10 for r in t)
    assert all(20 <= len(r.transdesc) <= 49 and set(r.transdesc) <= set(DESCRIPTION_SYMBOLS) for r in t)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_splits_a_hot_customer(spark, how):
    from tillroll.operators.dedup import transaction_facts
    from tillroll.operators.lookup import with_customer_per_transaction

    # A third of the rows on customer 1, some null cids, customers without a match.
    cid = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 50 == 1, None).otherwise(F.col("id") % 3000)
    trans = spark.range(0, 60000, numPartitions=8).select(
        F.col("id").alias("tid"), cid.cast("long").alias("cid"),
        F.lit(10).cast("decimal(12,2)").alias("trans_total"), F.lit(1).alias("trans_num_items"),
    )
    register = spark.range(2 if how == "left_anti" else 1, 2500).select(F.col("id").alias("cid"), (F.col("id") * 10).alias("attr"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    want = sorted(map(tuple, transaction_facts(trans).join(register, "cid", how).collect()), key=repr)
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = with_customer_per_transaction(transaction_facts(trans), register.union(register), ["attr"], how)
        assert sorted(map(tuple, joined.collect()), key=repr) == want
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_sorted_results_come_in_order(spark, data_dir):
    from tillroll import jobs

    counts = [(r.num_trans, r.cid) for r in jobs.order_by(spark, data_dir).collect()]
    assert counts and counts == sorted(counts)
    texts = [r.cid_text for r in jobs.order_by_text_key(spark, data_dir).collect()]
    assert texts and texts == sorted(texts)


def test_fill_forward_matches_a_window_with_a_hot_group(spark):
    # Group 0 holds a third of the rows; values appear sparsely.
    df = spark.range(0, 3000, numPartitions=5).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 7).alias("g"),
        F.when(F.col("id") % 97 == 0, F.col("id")).alias("v"),
    )
    from tillroll.operators.ranking import fill_forward

    got = {r.id: r.f for r in fill_forward(df, ["g", "id"], "v", "f").collect()}
    w = Window.orderBy("g", "id").rowsBetween(Window.unboundedPreceding, 0)
    exact = {r.id: r.f for r in df.select("id", F.last("v", ignorenulls=True).over(w).alias("f")).collect()}
    assert got == exact


def test_generate_write_scan_query_report(spark):
    import tempfile

    from tillroll.generate import write_dataset
    from tillroll.plans import reports, text_reports
    from tillroll.sources.text import scan_customers, scan_transactions

    work = tempfile.mkdtemp(prefix="tillroll-generated-")
    write_dataset(spark, f"{work}/c", f"{work}/t", n_customers=300, n_transactions=6000, seed=9)
    customers = scan_customers(spark, f"{work}/c")
    trans = scan_transactions(spark, f"{work}/t")
    assert customers.count() == 300 and trans.count() == 6000
    totals = {r.cid: r.num_trans for r in reports.customer_totals(customers, trans).collect()}
    assert sum(totals.values()) == 6000 and totals[300] == 0 and len(totals) == 300
    lines = [r.line for r in text_reports.customer_totals_report(customers, trans).collect()]
    assert len(lines) == 300 and lines[0].startswith("1\t") and lines[1].startswith("10\t")
