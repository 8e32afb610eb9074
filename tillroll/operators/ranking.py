"""Computations over one global order without a single-partition window.

``row_number()`` or ``last()`` over an unpartitioned window moves every row
into one task. Instead the rows are range-partitioned by the sort (Spark
samples the keys, so a heavily repeated leading key is still split by the
following keys), each partition is processed on its own, and whatever has
to flow across partition boundaries (a row count, the last value seen) is
carried through a table with one row per partition. That table's size is
bounded by the partition count, so it is broadcast safely.

The ordered rows are checkpointed to the shared checkpoint folder so that
the per-partition pass and the carry see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _ordered(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Rows sorted globally, with their partition (_part) and position (_position), checkpointed."""
    checkpoint_root(df.sparkSession)
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_position", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return ordered.withColumn("_part", F.shiftright("_position", _ROW_BITS))


def sequential_rank(df: DataFrame, order_by: Sequence[Column | str], name: str) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_by`` order.

    The order must be total (include a unique column last) for the ranks to
    be deterministic. Rows are numbered inside their range partition and
    shifted by the number of rows in all earlier partitions.
    """
    ordered = _ordered(df, order_by)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.col("_position").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + within + 1).cast("bigint"))
        .drop("_part", "_offset", "_position")
    )


def _carried(ordered: DataFrame, value: str) -> DataFrame:
    """(_part, _carry): the last non-null ``value`` of all partitions before each one."""
    lasts = (
        ordered.where(F.col(value).isNotNull())
        .groupBy("_part")
        .agg(F.max_by(value, "_position").alias("_last"))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.select("_part").distinct()
    return parts.join(lasts, "_part", "left").select("_part", F.last("_last", ignorenulls=True).over(before).alias("_carry"))


def _with_carried(filled: DataFrame, ordered: DataFrame, value: str, name: str) -> DataFrame:
    carried = filled.join(F.broadcast(_carried(ordered, value)), "_part", "left")
    return carried.withColumn(name, F.coalesce("_inside", "_carry")).drop("_part", "_position", "_inside", "_carry")


def fill_forward(df: DataFrame, order_by: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row in ``order_by`` order.

    ``value`` may be a struct, so a caller can carry a group key along and
    discard fills that come from another group. The fill inside a partition
    is a window over that partition only; the value entering each partition
    is the last non-null value of the partitions before it.
    """
    ordered = _ordered(df, order_by)
    inside = Window.partitionBy("_part").orderBy("_position").rowsBetween(Window.unboundedPreceding, 0)
    filled = ordered.withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
    return _with_carried(filled, ordered, value, name)


def previous(df: DataFrame, order_by: Sequence[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the row just before each row in ``order_by`` order, null for the first.

    ``value`` must not be null; as in ``fill_forward`` a struct can carry the group key along.
    """
    ordered = _ordered(df, order_by)
    inside = Window.partitionBy("_part").orderBy("_position")
    return _with_carried(ordered.withColumn("_inside", F.lag(value).over(inside)), ordered, value, name)


def running_sums(
    df: DataFrame, group: str, order_by: Sequence[str], sums: dict[str, Column], totals: dict[str, Column] | None = None
) -> DataFrame:
    """Add running sums within each ``group``, in ``order_by`` order: for every name in ``sums`` the
    sum of its expression over the group's rows up to and including this one, and for every name in
    ``totals`` the sum over all rows of the group.

    ``group`` and the expressions must not be null. Rows are sorted by group, so a large group
    lies in several neighbouring partitions. Each partition adds up its own rows. Only its first and its last group can
    have rows elsewhere; what these add comes from a table with at most two rows for each partition.
    """
    added = {**sums, **(totals or {})}
    values = {name: f"_value_{i}" for i, name in enumerate(added)}
    ordered = _ordered(df, [group, *order_by]).withColumns({values[name]: value for name, value in added.items()})
    inside = Window.partitionBy("_part", group).orderBy("_position")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = ordered.withColumns({name: F.sum(value).over(upto if name in sums else whole) for name, value in values.items()})

    ends = ordered.groupBy("_part").agg(F.min(group).alias("_first"), F.max(group).alias("_final"))
    shared = ordered.join(F.broadcast(ends), "_part").where(F.col(group).isin(F.col("_first"), F.col("_final")))
    shared = shared.groupBy("_part", group).agg(*[F.sum(v).alias(v) for v in values.values()])
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    elsewhere = {
        name: F.sum(v).over(before) if name in sums else F.sum(v).over(Window.partitionBy(group)) - F.col(v) for name, v in values.items()
    }
    carry = shared.select("_part", group, *[value.alias(f"_carry{values[name]}") for name, value in elsewhere.items()])
    found = summed.join(F.broadcast(carry), ["_part", group], "left")
    carried = {}
    for name, value in values.items():
        kind = summed.schema[name].dataType
        carried[name] = (F.col(name) + F.coalesce(F.col(f"_carry{value}"), F.lit(0).cast(kind))).cast(kind)
    return found.withColumns(carried).select(*df.columns, *added)
