"""Transactions that never arrived, found by the gaps in their consecutive ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lines import (
    GOOD_TRANS_LINES_SQL,
    PARSE_TRANS_LINES_SQL,
    QUARANTINE_TRANS_LINES_SQL,
    good_trans_lines,
    parse_trans_lines,
    quarantine_trans_lines,
)
from tillroll.operators.ranking import fill_forward, previous
from tillroll.operators.storage import stored


def _shard_or_null(file_name: str) -> Column:
    """Feed shard of a landed file, null if its name has none."""
    last = F.substring_index(file_name, "/", -1)
    return F.when(last.rlike("tx-[^-]*-"), F.regexp_extract(last, "tx-([^-]*)-", 1))


def missing_transactions(trans_log: DataFrame, trans_lines: DataFrame) -> DataFrame:
    """Unbroken runs of ids that a feed shard should have sent and nobody received.

    An id is missing from a shard if it lies between the shard's smallest and
    largest one and came with no good line of any shard, nor is in the log. All
    known ids are sorted together, and each gap between neighbours is one run: the
    ends of a shard's range are known ids, so a gap lies wholly inside the range or
    outside. ``num_damaged`` counts the ids of a run that rejected lines carry, and
    ``near_file`` is the file with the shard's last transaction before it. Both are
    found by sorting them in among the gaps. The log is read only where ids of the feed lie.
    """
    good = good_trans_lines(trans_lines).select("tid", _shard_or_null("file_name").alias("shard"), "loaded_at", "file_name", "line_no")
    # The earliest line of each id in each shard.
    lines = stored(good.groupBy("shard", "tid").agg(F.min(F.struct("loaded_at", "file_name", "line_no")).alias("at")), "landed_ids")
    ranges = lines.groupBy("shard").agg(F.min("tid").alias("least"), F.max("tid").alias("most"))
    least, most = lines.agg(F.min("tid"), F.max("tid")).first()
    logged = trans_log.select("tid").where(F.col("tid").between(least, most))
    known = lines.select("tid").unionByName(logged).distinct()
    neighbours = previous(known, ["tid"], "tid", "below").where(F.col("tid") - F.col("below") > 1)
    gaps = neighbours.select("below", (F.col("below") + 1).alias("first_tid"), (F.col("tid") - 1).alias("last_tid"))

    broken = quarantine_trans_lines(trans_lines).drop("reason")
    damaged = parse_trans_lines(broken).select("tid").where(F.col("tid").between(least, most)).distinct()
    gaps = stored(gaps, "id_gaps")
    placed = gaps.select(F.col("first_tid").alias("at"), F.lit(0).alias("kind"), F.struct("first_tid", "last_tid").alias("gap")).unionByName(
        damaged.select(F.col("tid").alias("at"), F.lit(1).alias("kind")), allowMissingColumns=True
    )
    found = fill_forward(placed, ["at", "kind"], "gap", "its_gap").where((F.col("kind") == 1) & (F.col("at") <= F.col("its_gap.last_tid")))
    counts = found.groupBy(F.col("its_gap.first_tid").alias("first_tid")).agg(F.count(F.lit(1)).alias("num_damaged"))
    gaps = gaps.join(counts, "first_tid", "left").fillna(0, ["num_damaged"])

    # One row for each shard whose range holds the gap. Feeds have few shards.
    runs = gaps.join(ranges, (F.col("below") >= F.col("least")) & (F.col("last_tid") < F.col("most")))
    events = runs.select("shard", F.col("first_tid").alias("at"), F.lit(1).alias("kind"), "first_tid", "last_tid", "num_damaged").unionByName(
        lines.select("shard", F.col("tid").alias("at"), F.lit(0).alias("kind"), F.col("at.file_name").alias("file_name")), allowMissingColumns=True
    )
    near = fill_forward(events, ["shard", "at", "kind"], "file_name", "near_file").where("kind = 1")
    return near.select("shard", "first_tid", "last_tid", "num_damaged", "near_file")


# DuckDB statement stating the same result, one id at a time (tests compare them).
_SHARD = "nullif(regexp_extract(regexp_extract(file_name, '[^/]*$', 0), 'tx-([^-]*)-', 1), '')"

MISSING_TRANSACTIONS_SQL = f"""
WITH g AS (SELECT *, {_SHARD} AS shard FROM ({GOOD_TRANS_LINES_SQL})),
ids AS (SELECT shard, unnest(range(min(tid), max(tid))) AS tid FROM g GROUP BY shard),
missing AS (
  SELECT shard, tid, tid - row_number() OVER (PARTITION BY shard ORDER BY tid) AS run FROM ids
  WHERE tid NOT IN (SELECT tid FROM g) AND tid NOT IN (SELECT tid FROM trans_log)),
damaged AS (
  SELECT DISTINCT p.tid FROM ({PARSE_TRANS_LINES_SQL}) p JOIN ({QUARANTINE_TRANS_LINES_SQL}) q USING (file_name, line_no)),
runs AS (
  SELECT shard, min(m.tid) AS first_tid, max(m.tid) AS last_tid, count(d.tid) AS num_damaged
  FROM missing m LEFT JOIN damaged d USING (tid) GROUP BY shard, run)
SELECT r.shard, first_tid, last_tid, num_damaged, g.file_name AS near_file
FROM runs r JOIN g ON g.shard IS NOT DISTINCT FROM r.shard AND g.tid < r.first_tid
QUALIFY row_number() OVER (PARTITION BY r.shard, first_tid ORDER BY g.tid DESC, g.loaded_at, g.file_name, g.line_no) = 1
"""
