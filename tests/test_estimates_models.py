"""Approximate, sampled and fitted results against exact brute-force versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions import age_band
from tillroll.plans import estimates, models, reports
from tillroll.sources.tables import read_customers, read_trans_log


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_customers(spark, data_dir), read_trans_log(spark, data_dir)


def test_approx_country_stats_within_error(tables):
    c, t = tables
    approx = {r.country_code: r for r in estimates.approx_country_stats(c, t).collect()}
    exact = {r.country_code: r for r in reports.country_stats(c, t).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        allowed = 0.05 * e.num_customers if e.num_customers >= 40 else 2
        assert abs(approx[k].num_customers - e.num_customers) <= allowed
        assert (approx[k].min_total, approx[k].max_total) == (e.min_total, e.max_total)


def test_quantiles_are_group_values_near_their_rank(tables):
    c, t = tables
    got = estimates.approx_amount_quantiles(c, t).collect()
    joined = (
        t.dropDuplicates(["tid"]).join(c.dropDuplicates(["cid"]), "cid")
        .withColumn("age_range", age_band("age")).where(F.col("trans_total").isNotNull())
    )
    groups = {}
    for r in joined.select("age_range", "gender", "trans_total").collect():
        groups.setdefault((r.age_range, r.gender), []).append(r.trans_total)
    for r in got:
        values = sorted(groups.get((r.age_range, r.gender), []))
        n = len(values)
        assert r.num_amounts == n
        for q, v in zip(estimates.QUANTILES, (r.p50_total, r.p90_total, r.p99_total)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_sample_is_deterministic_and_per_transaction(spark, tables):
    _, t = tables
    a = estimates.sample_by_key(t, "tid", 0.1, 11)
    b = estimates.sample_by_key(t.repartition(7), "tid", 0.1, 11)
    assert sorted(r.tid for r in a.collect()) == sorted(r.tid for r in b.collect())
    kept = {r.tid for r in a.collect()}
    total = {r.tid for r in t.select("tid").collect()}
    assert 0.07 * len(total) < len({x for x in kept}) < 0.13 * len(total)
    counts = {}
    for r in a.groupBy("tid").count().collect():
        counts[r.tid] = r["count"]
    every = {r.tid: r["count"] for r in t.groupBy("tid").count().collect()}
    assert all(counts[k] == every[k] for k in counts)  # copies share the decision


def test_heavy_customers_bounds(spark):
    # 60,000 rows over 6,000 ordinary ids plus ids holding 30%, 2%, 0.6% and 0.4%
    # of the rows, so every task's summary has to drop counters.
    n = 60_000
    ids = spark.range(0, n, numPartitions=4)
    cid = (
        F.when(F.col("id") % 1000 < 300, F.lit(-1))
        .when(F.col("id") % 1000 < 320, F.lit(-2))
        .when(F.col("id") % 1000 < 326, F.lit(-3))
        .when(F.col("id") % 1000 < 330, F.lit(-4))
        .when(F.col("id") % 1000 < 335, F.lit(None))
        .otherwise(F.col("id") % 6000)
    )
    t = ids.select(cid.cast("long").alias("cid"))
    got = {r.cid: r.est_rows for r in estimates.approx_heavy_customers(t, capacity=1000).collect()}
    counts = {r.cid: r["count"] for r in t.groupBy("cid").count().collect()}
    assert set(got) >= {-1, -2}
    assert all(counts[c] >= 0.005 * n for c in got)
    assert all(abs(est - counts[c]) <= 0.001 * n for c, est in got.items())


def test_heavy_customers_on_the_log(tables):
    _, t = tables
    got = {r.cid: r.est_rows for r in estimates.approx_heavy_customers(t).collect()}
    counts = {r.cid: r["count"] for r in t.groupBy("cid").count().collect()}
    n = sum(counts.values())
    assert {c for c, k in counts.items() if c is not None and k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(est - counts[c]) <= 0.001 * n for c, est in got.items())


def test_heavy_customers_keeps_large_ids(spark):
    ids = [2**60 + 1] * 50 + [2**60 + 3] * 40 + [None] * 10
    t = spark.createDataFrame([(i,) for i in ids], "cid long")
    got = {r.cid: r.est_rows for r in estimates.approx_heavy_customers(t).collect()}
    assert got == {2**60 + 1: 50, 2**60 + 3: 40}
    assert estimates.approx_heavy_customers(t.limit(0)).collect() == []


def test_sample_estimates_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    c, t = read_customers(spark, d), read_trans_log(spark, d)
    exact = {
        (r.age_range, r.gender): r
        for r in t.dropDuplicates(["tid"]).join(c.dropDuplicates(["cid"]), "cid")
        .groupBy(age_band("age").alias("age_range"), "gender")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("trans_total").cast("double")).alias("mean")).collect()
        if r.n >= 10_000
    }
    got = {(r.age_range, r.gender): r for r in estimates.sampled_age_gender_stats(c, t).collect()}
    assert exact
    for group, r in exact.items():
        assert abs(got[group].est_num_trans - r.n) <= 0.1 * r.n
        assert abs(got[group].avg_total - r["mean"]) <= 0.05 * r["mean"]


def test_segments_are_a_fixed_point(tables):
    c, t = tables
    segs = {r.cid: r.segment for r in models.customer_spend_segments(c, t, k=4).collect()}
    pts = models.spend_features(c, t).select("cid", *models.SEGMENT_FEATURES).dropna().toPandas()
    assert set(segs) == set(pts.cid)
    z = (pts[list(models.SEGMENT_FEATURES)] - pts[list(models.SEGMENT_FEATURES)].mean()) / pts[
        list(models.SEGMENT_FEATURES)
    ].std(ddof=0)
    labels = np.array([segs[c] for c in pts.cid])
    assert set(labels) == {0, 1, 2, 3}
    means = np.array([z[labels == s].mean().values for s in range(4)])
    dist = ((z.values[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    assert np.all(dist[np.arange(len(labels)), labels] <= dist.min(1) + 1e-9)


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_segments_of_few_distinct_points(spark, distinct):
    rows = [(i, float(i % distinct) / 3, 0.1) for i in range(12)]
    found = models.kmeans_fixed_point(spark.createDataFrame(rows, "cid long, x double, y double"), 4, ("x", "y"))
    segments = {r.cid: r.segment for r in found.collect()}
    assert len(segments) == 12 and len(set(segments.values())) == min(distinct, 4)
    assert all(segments[i] == segments[i % distinct] for i in segments)


def test_salary_model_matches_least_squares(tables):
    c, t = tables
    got = {r.term: (r.coefficient, r.n_rows) for r in models.salary_from_spend_model(c, t).collect()}
    pdf = models.spend_features(c, t).select("num_trans", "total_sum", "min_items", "salary").dropna().toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf.num_trans, pdf.total_sum, pdf.min_items])
    beta = np.linalg.lstsq(x, pdf.salary, rcond=None)[0]
    for term, b in zip(["intercept", "num_trans", "total_sum", "min_items"], beta):
        assert got[term][0] == pytest.approx(b, rel=1e-6, abs=1e-6)
        assert got[term][1] == len(pdf)
