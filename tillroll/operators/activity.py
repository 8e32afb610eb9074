"""Per-customer activity: the shared aggregate behind the customer jobs.

Plan shape: distinct transactions (exchange on ``tid``, evenly spread) ->
partial aggregate by ``cid`` inside the same stage -> exchange of the small
partial rows on ``cid`` -> final aggregate. Because the partial aggregate
runs before the ``cid`` exchange, a hot customer (a walk-in counter account
holding a large share of the log) becomes one partial row per task instead
of one huge partition. Joining customers afterwards joins two tables of at
most one row per customer.

Unused aggregate columns are pruned by the optimizer, so jobs take what they
need from one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import zero_if_null
from tillroll.operators.dedup import transaction_facts


def customer_activity(trans: DataFrame, with_cid_only: bool = True) -> DataFrame:
    """Aggregates of distinct transactions per ``cid``.

    Columns: cid, num_trans (distinct transactions), amount_sum (null when no
    amount), num_amounts, min_total, max_total, min_items, items_sum,
    num_items. With ``with_cid_only=False`` a null-cid group is kept.
    """
    return (
        transaction_facts(trans, with_cid_only=with_cid_only)
        .groupBy("cid")
        .agg(
            F.count(F.lit(1)).alias("num_trans"),
            F.sum("trans_total").alias("amount_sum"),
            F.count("trans_total").alias("num_amounts"),
            F.min("trans_total").alias("min_total"),
            F.max("trans_total").alias("max_total"),
            F.min("trans_num_items").alias("min_items"),
            F.sum("trans_num_items").alias("items_sum"),
            F.count("trans_num_items").alias("num_items"),
        )
    )


def customer_extremes(trans: DataFrame) -> DataFrame:
    """Smallest and largest amount per ``cid`` (null cid kept as a group).

    Minimum and maximum ignore repeated rows, so no deduplication shuffle is
    needed: the partial aggregate runs straight after the scan.
    """
    return trans.groupBy("cid").agg(
        F.min("trans_total").alias("min_total"), F.max("trans_total").alias("max_total")
    )


def per_customer_aggregate(trans: DataFrame) -> DataFrame:
    """Count, spend and smallest item count per non-null ``cid`` of the log.

    Orphan ids are included; ``total_sum`` is 0.00 when no amount is known
    and ``min_items`` null when no item count is.
    """
    return customer_activity(trans).select(
        "cid",
        "num_trans",
        zero_if_null("amount_sum").alias("total_sum"),
        "min_items",
    )


def merge_activity(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Combine two per-customer aggregates over disjoint transaction sets.

    Both inputs have cid (never null), num_trans, total_sum, min_items. Customers present
    on one side only keep their row as it is.
    """
    o, d = old.alias("o"), delta.alias("d")
    return o.join(d, F.col("o.cid") == F.col("d.cid"), "full").select(
        F.coalesce(F.col("o.cid"), F.col("d.cid")).alias("cid"),
        (F.coalesce(F.col("o.num_trans"), F.lit(0)) + F.coalesce(F.col("d.num_trans"), F.lit(0))).alias(
            "num_trans"
        ),
        zero_if_null(
            F.coalesce(F.col("o.total_sum"), F.lit(0)) + F.coalesce(F.col("d.total_sum"), F.lit(0))
        ).alias("total_sum"),
        F.least(F.col("o.min_items"), F.col("d.min_items")).alias("min_items"),
    )
