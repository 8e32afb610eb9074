"""Laws that tie the jobs to each other and to the tables."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import jobs

from .conftest import normalise


@pytest.fixture(scope="module")
def counts(spark, data_dir):
    from tillroll.sources.tables import read_customers, read_trans_log

    trans, customers = read_trans_log(spark, data_dir), read_customers(spark, data_dir)
    return {
        "tids": trans.select("tid").distinct().count(),
        "tids_with_cid": trans.where(F.col("cid").isNotNull()).select("tid").distinct().count(),
        "cids": customers.select("cid").distinct().count(),
        "trans_rows": trans.count(),
        "customer_rows": customers.count(),
    }


def total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_active_profile_is_profile_with_transactions(spark, data_dir):
    profile = jobs.customer_profile(spark, data_dir).where("num_trans > 0")
    assert normalise(jobs.active_customer_profile(spark, data_dir).collect()) == normalise(profile.collect())


def test_counts_add_up(spark, data_dir, counts):
    assert total(jobs.customer_totals(spark, data_dir), "num_trans") == counts["tids"]
    assert total(jobs.per_customer_aggregate(spark, data_dir), "num_trans") == counts["tids_with_cid"]
    assert total(jobs.age_gender_customer_counts(spark, data_dir), "num_customers") == counts["cids"]
    country = jobs.country_customer_counts(spark, data_dir)
    assert total(country, "num_customers") == counts["cids"]
    assert country.where("num_active > num_customers").count() == 0
    assert jobs.dedup_transactions(spark, data_dir).count() == counts["tids"]
    assert jobs.dedup_customers(spark, data_dir).count() == counts["cids"]
    assert jobs.tagged_union_by_customer(spark, data_dir).count() == counts["trans_rows"] + counts["customer_rows"]
    assert total(jobs.items_distribution(spark, data_dir), "num_trans") == counts["tids"]
    assert total(jobs.country_spend_summary(spark, data_dir), "num_trans") == counts["tids"]


def test_unrounded_average_rounds_to_the_report(spark, data_dir):
    rounded = {(r.age_range, r.gender): r.avg_total for r in jobs.age_gender_stats(spark, data_dir).collect()}
    for r in jobs.gender_age_stats(spark, data_dir).collect():
        want = rounded[(r.age_range, r.gender)]
        if r.avg_total is None:
            assert want is None
            continue
        got = Decimal(repr(r.avg_total)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert abs(got - want) <= Decimal("0.01")


def test_least_active_is_the_smallest_active_count(spark, data_dir):
    least = jobs.least_active_customer(spark, data_dir).collect()
    smallest = jobs.active_customer_profile(spark, data_dir).agg(F.min("num_trans")).first()[0]
    assert [r.num_trans for r in least] == ([smallest] if smallest is not None else [])
    ranked = jobs.customers_by_activity(spark, data_dir)
    assert sorted(r.activity_rank for r in ranked.collect()) == list(range(1, ranked.count() + 1))


def test_orphans_and_inactive_partition_the_tables(spark, data_dir, counts):
    orphans = jobs.orphan_transactions(spark, data_dir).count()
    registered = jobs.transactions_with_customer(spark, data_dir).where(F.col("name").isNotNull() | F.col("age").isNotNull())
    with_customer = total(jobs.active_customer_profile(spark, data_dir), "num_trans")
    assert orphans + with_customer == counts["tids"]
    inactive = jobs.inactive_customers(spark, data_dir).count()
    active = jobs.active_customer_profile(spark, data_dir).count()
    assert inactive + active == counts["cids"]
    assert registered.count() <= with_customer
