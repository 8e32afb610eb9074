"""Approximate and sampled statistics for very large logs.

These trade exactness for fewer or smaller shuffles: duplicate-insensitive
sketches need no deduplication pass, a hash-based sample is taken before
anything is shuffled, and the heavy-hitter search keeps a bounded sketch
per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions import age_band
from tillroll.operators.activity import customer_extremes
from tillroll.operators.dedup import transaction_facts
from tillroll.operators.lookup import with_customer

QUANTILES = (0.5, 0.9, 0.99)


def approx_country_stats(customers: DataFrame, trans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``country_stats`` with a HyperLogLog++ estimate of distinct buyers.

    Distinct counts, minimum and maximum are all insensitive to repeated
    rows, so no deduplication pass is needed: the log is reduced to one row
    per customer before the join. ``rsd`` is the sketch's relative standard
    deviation.
    """
    located = with_customer(customer_extremes(trans), customers, ["country_code"], "left")
    return located.groupBy("country_code").agg(
        F.approx_count_distinct("cid", rsd).alias("num_customers"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
    )


def approx_amount_quantiles(customers: DataFrame, trans: DataFrame, k: int = 2000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per age band and gender.

    Distinct transactions of registered customers. Each customer's amounts, in
    cents, become one KLL sketch before the register is joined; the sketches are
    merged per group. A sketch keeps all of up to ``k`` amounts and a few times ``k`` beyond that, with
    a rank error of about 2.3 / ``k``. ``num_amounts`` is exact.
    """
    cents = (F.col("trans_total") * 100).cast("bigint")
    sketches = transaction_facts(trans, with_cid_only=True).groupBy("cid").agg(
        F.count("trans_total").alias("n"), F.kll_sketch_agg_bigint(cents, k).alias("sketch")
    )
    banded = with_customer(sketches, customers, ["age", "gender"], "inner")
    grouped = banded.groupBy(age_band("age").alias("age_range"), "gender").agg(
        F.sum("n").alias("num_amounts"), F.kll_merge_agg_bigint("sketch", k).alias("sketch")
    )
    amounts = {
        f"p{round(q * 100)}_total": (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(schemas.MONEY)
        for q in QUANTILES
    }
    return grouped.select(
        "age_range", "gender", "num_amounts", *[F.when(F.col("num_amounts") > 0, amount).alias(name) for name, amount in amounts.items()]
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key independently with probability ``fraction``.

    The decision is a hash of the key and the seed, so it does not depend on
    partitioning or row order, copies of a key share it, and the same seed
    gives the same sample. The filter runs in the scan stage, before any
    shuffle.
    """
    scale = 1 << 53
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale)).cast("double") / scale
    return df.where(draw < fraction)


def sampled_age_gender_stats(
    customers: DataFrame, trans: DataFrame, fraction: float = 0.1, seed: int = 17
) -> DataFrame:
    """Estimated transaction count and mean amount per age band and gender from a sample."""
    sampled = sample_by_key(trans.where(F.col("cid").isNotNull()), "tid", fraction, seed)
    per_customer = transaction_facts(sampled).groupBy("cid").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("trans_total").alias("s"),
        F.count("trans_total").alias("m"),
    )
    banded = with_customer(per_customer, customers, ["age", "gender"], "inner").withColumn(
        "age_range", age_band("age")
    )
    grouped = banded.groupBy("age_range", "gender").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("m").alias("m")
    )
    return grouped.select(
        "age_range",
        "gender",
        (F.col("n") / F.lit(fraction)).alias("est_num_trans"),
        (F.col("s").cast("double") / F.col("m")).alias("avg_total"),
    )


def approx_heavy_customers(trans: DataFrame, min_share: float = 0.01, capacity: int = 2000) -> DataFrame:
    """Customer ids holding a large share of all log rows, found in one bounded pass.

    Each task keeps a frequent-items sketch of at most ``4 * capacity`` ids,
    enough for estimates within N/capacity rows of the truth; the sketches
    and the row count N are merged in one aggregate. Ids with an estimate of
    at least 0.75*min_share*N are returned, so every id with min_share*N rows
    appears and none with fewer than half of that.
    """
    if capacity <= 4 / min_share:
        raise ValueError("capacity must exceed 4 / min_share")
    most = math.ceil(2 / min_share) + 1  # ids that can reach half the share, and null
    sketch = F.expr(f"approx_top_k(cid, {most}, {4 * capacity})")
    found = trans.agg(F.count(F.lit(1)).alias("n"), sketch.alias("top")).select("n", F.explode("top").alias("top"))
    return found.select(F.col("top.item").alias("cid"), F.col("top.count").alias("est_rows"), "n").where(
        F.col("cid").isNotNull() & (F.col("est_rows") >= F.col("n") * (0.75 * min_share))
    ).drop("n")
