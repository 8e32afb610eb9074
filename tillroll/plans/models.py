"""Models fitted on per-customer spending features.

Both read the per-customer aggregate (one row per customer), so their data
volume is bounded by the customer count, not the log size. Only bounded
results reach the driver: k segment means per iteration, and a handful of
means and covariances for the linear fit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.activity import customer_activity
from tillroll.operators.dedup import dedup_customers
from tillroll.session import checkpoint_root

SEGMENT_FEATURES = ("num_trans", "total_sum", "avg_items")
SALARY_TERMS = ("num_trans", "total_sum", "min_items")


def spend_features(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Active registered customers with count, spend, basket size, smallest basket and salary."""
    activity = customer_activity(trans)
    joined = activity.join(dedup_customers(customers, ["salary"]), "cid", "inner")
    return joined.select(
        "cid",
        F.col("num_trans").cast("double").alias("num_trans"),
        F.coalesce(F.col("amount_sum"), F.lit(0)).cast("double").alias("total_sum"),
        (F.col("items_sum").cast("double") / F.col("num_items")).alias("avg_items"),
        F.col("min_items").cast("double").alias("min_items"),
        F.col("salary").cast("double").alias("salary"),
    )


def _standardised(points: DataFrame, features: tuple[str, ...]) -> DataFrame:
    stats = points.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]
    ).first()
    cols = []
    for f in features:
        sd = stats[f"s_{f}"] or 1.0
        cols.append(((F.col(f) - F.lit(stats[f"m_{f}"])) / F.lit(sd if sd > 0 else 1.0)).alias(f))
    return points.select("cid", *cols)


def _distances(centers: list[list[float]], features: tuple[str, ...]) -> list[Column]:
    return [
        sum(((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)), F.lit(0.0)) for c in centers
    ]


def _nearest(centers: list[list[float]], features: tuple[str, ...]) -> tuple[Column, Column]:
    """(index of the nearest center, distance to it); ties go to the lower index."""
    dists = _distances(centers, features)
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    index = F.lit(None).cast("int")
    for i in reversed(range(len(dists))):
        index = F.when(dists[i] == best, F.lit(i)).otherwise(index)
    return index, best


def _seed_centers(points: DataFrame, k: int, seed: int, features: tuple[str, ...]) -> list[list[float]]:
    """k-means++ seeding: each next center drawn with probability proportional to
    the squared distance to the chosen ones (exponential-clock sampling)."""
    u = (F.pmod(F.xxhash64("cid", F.lit(seed)), F.lit(1 << 53)).cast("double") + 1) / float(1 << 53)
    first = points.orderBy(u, "cid").select(*features).first()
    centers = [[float(first[f]) for f in features]]
    while len(centers) < k:
        _, d = _nearest(centers, features)
        u_k = (F.pmod(F.xxhash64("cid", F.lit(seed + len(centers))), F.lit(1 << 53)).cast("double") + 1) / float(
            1 << 53
        )
        clock = -F.log(u_k) / d
        nxt = points.where(d > 0).orderBy(clock, "cid").select(*features).first()
        if nxt is None:
            break
        centers.append([float(nxt[f]) for f in features])
    return centers


def _initial_centers(points: DataFrame, k: int, seed: int, features: tuple[str, ...]) -> list[list[float]]:
    """Near-converged starting means from MLlib's k-means (k-means|| seeding),
    falling back to k-means++ seeding when MLlib finds fewer distinct centers.
    MLlib fails on a single distinct point, so fewer than ``k`` never reach it."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    if points.select(*features).distinct().limit(k).count() < k:
        return _seed_centers(points, k, seed, features)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vectors)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    if len({tuple(c) for c in centers}) < k:
        return _seed_centers(points, k, seed, features)
    return centers


# Standardised features as decimals whose sums don't depend on the order of rows.
EXACT = "decimal(28,15)"


def kmeans_fixed_point(
    points: DataFrame, k: int, features: tuple[str, ...], seed: int = 7
) -> DataFrame:
    """Lloyd iterations until the assignment stops changing.

    Each round is a single aggregation over the points with the current and
    previous centers as literals: it yields the new segment means and the
    number of points whose segment changed. When nothing changed, every
    point sits in the segment whose mean is nearest (the means are the
    centers it was assigned by), which is the fixed point. Only the k means
    reach the driver. Sums are exact decimals, so a segment always has the same
    mean whatever the row order: each round lowers the cost and no assignment
    comes back, however many rounds it takes. An empty segment is re-seeded with the point farthest
    from its current mean. Returns (cid, segment).
    """
    centers = _initial_centers(points, k, seed, features)
    k = len(centers)
    previous: list[list[float]] | None = None
    while True:
        index, _ = _nearest(centers, features)
        assigned = points.withColumn("segment", index)
        if previous is None:
            changed = F.lit(1)
        else:
            prev_index, _ = _nearest(previous, features)
            changed = F.when(prev_index != F.col("segment"), 1).otherwise(0)
        stats = (
            assigned.withColumn("changed", changed)
            .groupBy("segment")
            .agg(
                *[F.sum(F.col(f).cast(EXACT)).alias(f) for f in features],
                F.count(F.lit(1)).alias("n"),
                F.sum("changed").alias("changed"),
            )
            .collect()
        )
        by_segment = {r["segment"]: [float(r[f] / r["n"]) for f in features] for r in stats}
        moved = sum(int(r["changed"]) for r in stats)
        if previous is not None and moved == 0 and len(by_segment) == k:
            return assigned.select("cid", F.col("segment").cast("int").alias("segment"))
        new_centers = []
        for s in range(k):
            if s in by_segment:
                new_centers.append(by_segment[s])
            else:
                _, d = _nearest(centers, features)
                far = points.orderBy(d.desc(), "cid").select(*features).first()
                new_centers.append([float(far[f]) for f in features])
        previous, centers = centers, new_centers


def customer_spend_segments(customers: DataFrame, trans: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Active customers in ``k`` segments by count, spend and basket size (standardised).

    The standardised points are checkpointed to the shared checkpoint folder
    so that every round reads them instead of recomputing the aggregate.
    """
    checkpoint_root(customers.sparkSession)
    points = spend_features(customers, trans).select("cid", *SEGMENT_FEATURES).dropna()
    scaled = _standardised(points, SEGMENT_FEATURES).checkpoint(eager=True)
    if scaled.isEmpty():
        return scaled.select("cid", F.lit(0).cast("int").alias("segment"))
    return kmeans_fixed_point(scaled, k, SEGMENT_FEATURES, seed)


def salary_from_spend_model(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Ordinary least squares of salary on count, spend and smallest item count.

    One aggregation computes the means and the population covariances
    (Spark's covariance aggregates merge partial results stably); the
    centred 3x3 normal equations are solved on the driver. Returns one row
    per term with the coefficient and the number of training rows.
    """
    cols = [*SALARY_TERMS, "salary"]
    rows = spend_features(customers, trans).select(*cols).dropna()
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    s = rows.agg(*aggs).first()
    n = int(s["n"])
    spark = customers.sparkSession
    schema = "term string, coefficient double, n_rows bigint"
    if n == 0:
        return spark.createDataFrame([(t, None, 0) for t in ("intercept", *SALARY_TERMS)], schema)

    def cov(a: str, b: str) -> float:
        key = f"c_{a}_{b}" if f"c_{a}_{b}" in s.asDict() else f"c_{b}_{a}"
        return float(s[key])

    xx = np.array([[cov(a, b) for b in SALARY_TERMS] for a in SALARY_TERMS])
    xy = np.array([cov(a, "salary") for a in SALARY_TERMS])
    beta = np.linalg.lstsq(xx, xy, rcond=None)[0]
    intercept = float(s["m_salary"]) - float(sum(beta[i] * s[f"m_{t}"] for i, t in enumerate(SALARY_TERMS)))
    result = [("intercept", intercept, n)] + [(t, float(beta[i]), n) for i, t in enumerate(SALARY_TERMS)]
    return spark.createDataFrame(result, schema)
