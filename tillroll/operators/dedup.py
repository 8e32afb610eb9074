"""Removing re-delivered copies.

The register and the log may hold exact copies of a row, and rows equal in
their key (``cid``, ``tid``) are always exact copies. So after a job narrows
a table to the columns it needs, the narrowed rows equal in the key are
still identical, and ``distinct()`` keeps exactly one row per key: the
aggregate has no buffers, so string columns stay in a hash aggregate rather
than a sort. Narrowed numeric facts of the log keep one first value per
tid instead, which lets the optimizer prune the columns a job never uses.
Either way a map-side pre-aggregate drops copies within each task first. Keys are unique apart from the copies, so the exchange is
evenly spread; a table bucketed by the key needs no exchange at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSACTION_FACTS = ("tid", "cid", "trans_total", "trans_num_items")


def dedup_transactions(trans: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``tid``, optionally narrowed to ``columns``."""
    if columns is None:
        return trans.distinct()
    # Numeric facts: first-value buffers stay in a hash aggregate, and columns
    # a job never uses are pruned from the scan and the exchange.
    return trans.select(*dict.fromkeys(["tid", *columns])).dropDuplicates(["tid"])


def dedup_customers(customers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``cid``, optionally narrowed to ``columns``, hash-partitioned by cid."""
    if columns is not None:
        customers = customers.select(*dict.fromkeys(["cid", *columns]))
    if customers.columns == ["cid"]:
        return customers.distinct()
    # Exchange on cid alone so the result stays partitioned for joins on cid.
    return customers.repartition("cid").distinct()


def transaction_facts(trans: DataFrame, with_cid_only: bool = False) -> DataFrame:
    """Distinct transactions reduced to their numeric facts.

    With ``with_cid_only`` rows with a null ``cid`` are dropped before the
    shuffle (copies share their cid, so filtering first is safe and the
    predicate reaches the Parquet scan).
    """
    if with_cid_only:
        trans = trans.where(F.col("cid").isNotNull())
    return dedup_transactions(trans, TRANSACTION_FACTS)
