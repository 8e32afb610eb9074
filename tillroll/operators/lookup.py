"""Attaching customer attributes to per-customer or per-transaction rows.

No broadcast hint is forced: the customer register grows with the business,
so the choice is left to the optimizer's size check and to adaptive
execution, which switches to a broadcast when the real shuffle output is
small and otherwise splits the partition of a hot customer. Jobs join after
aggregating per customer wherever the semantics allow, so the large side of
the join has one row per customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillroll.operators.dedup import dedup_customers


def with_customer(
    rows: DataFrame, customers: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join distinct customers' ``columns`` onto rows with at most one row per ``cid``."""
    return rows.join(dedup_customers(customers, columns), "cid", how)


def with_customer_per_transaction(
    rows: DataFrame, customers: DataFrame, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """As ``with_customer`` for rows of which one customer may hold a large share.

    The register is deduplicated on all its columns, so both sides get their
    own exchange on cid right below the join. Adaptive execution can split a
    hot customer's partition only then; ``columns`` must not be empty for
    that reason, even in an anti join.
    """
    if not columns:
        raise ValueError("at least one column besides cid is needed")
    return rows.join(customers.select("cid", *columns).distinct(), "cid", how)
