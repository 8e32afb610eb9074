"""Customers' accounts over time: statements, unusual amounts, and whether newcomers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.dedup import dedup_transactions
from tillroll.operators.lines import GOOD_TRANS_LINES_SQL
from tillroll.operators.ranking import running_sums
from tillroll.plans.landing import INGEST_TRANS_LINES_SQL, first_good_lines, unseen_transactions


def customer_statements(trans: DataFrame) -> DataFrame:
    """Every transaction with its number and the sum spent so far in its customer's account.

    Accounts run by ascending tid. A null amount leaves the sum as it was. The
    log is sorted by customer and tid, and the sums run across partitions,
    so that a customer with a third of all transactions is no single task's work.
    """
    entries = dedup_transactions(trans.where("cid IS NOT NULL"), ["cid", "trans_total"])
    amount = F.coalesce("trans_total", F.lit(0).cast(schemas.MONEY))
    found = running_sums(entries, "cid", ["tid"], {"entry_no": F.lit(1).cast("bigint"), "running_total": amount})
    return found.select("tid", "cid", "entry_no", "trans_total", F.col("running_total").cast(schemas.MONEY_SUM).alias("running_total"))


def usual_totals(trans: DataFrame) -> DataFrame:
    """(cid, usual_total): the exact median of each customer's distinct transactions' amounts.

    The amounts are numbered within each customer in ascending order, and the median is what stands
    in the middle; no task ever holds all amounts of one customer.
    """
    amounts = dedup_transactions(trans.where("cid IS NOT NULL AND trans_total IS NOT NULL"), ["cid", "trans_total"])
    one = F.lit(1).cast("bigint")
    # Sorted by tid as well, so that an amount which a customer pays very often is spread over tasks.
    placed = running_sums(amounts, "cid", ["trans_total", "tid"], {"place": one}, totals={"total": one})
    # The middle amount, or the two in the middle; places count from 1.
    middle = placed.where("place IN ((total + 1) div 2, total div 2 + 1)")
    ends = middle.groupBy("cid").agg(F.min("trans_total").alias("low"), F.max("trans_total").alias("high"))
    return ends.select("cid", ((F.col("low") + F.col("high")) * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(13,3)").alias("usual_total"))


def unusual_transactions(trans: DataFrame, factor: int = 5) -> DataFrame:
    """Transactions of more than ``factor`` times what their customer usually spends.

    Customers whose usual amount is zero or less have none. Copies are removed last, when few rows are left.
    """
    usual = usual_totals(trans).where("usual_total > 0")
    rows = trans.where("cid IS NOT NULL AND trans_total > 0").select("tid", "cid", "trans_total")
    found = rows.join(usual, "cid").where(F.col("trans_total") > factor * F.col("usual_total"))
    return dedup_transactions(found, ["cid", "trans_total", "usual_total"])


def newcomer_retention(trans_log: DataFrame, trans_lines: DataFrame) -> DataFrame:
    """How many of each week's new customers buy again, week by week.

    Newcomers are customers with landed transactions and none in the log; they
    belong to the week (from Monday, UTC) of their first one. Each customer is
    reduced to its distinct active weeks before anything is grouped by customer, so one with very many
    transactions costs no more than the number of weeks.
    """
    landed = unseen_transactions(trans_log, first_good_lines(trans_lines).where("cid IS NOT NULL"))
    # Day 0 of the epoch was a Thursday; weeks are numbered by their Mondays.
    day = F.floor(F.unix_micros("loaded_at") / 86_400_000_000)
    active = landed.select("cid", F.floor((day + 3) / 7).cast("int").alias("week")).distinct()
    known = trans_log.select("cid").join(active.select("cid"), "cid", "left_semi").distinct()
    active = active.join(known, "cid", "left_anti")
    weeks = active.groupBy("cid").agg(F.min("week").alias("first"), F.collect_set("week").alias("weeks"))
    later = weeks.select("first", F.explode("weeks").alias("week")).groupBy("first", "week").agg(F.count(F.lit(1)).alias("num_active"))
    sizes = weeks.groupBy("first").agg(F.count(F.lit(1)).alias("cohort_size"))
    return later.join(sizes, "first").select(
        F.date_from_unix_date(F.col("first") * 7 - 3).alias("cohort_week"),
        (F.col("week") - F.col("first")).alias("weeks_later"),
        "cohort_size",
        "num_active",
    )


# DuckDB statements stating the same results (tests compare them).
CUSTOMER_STATEMENTS_SQL = """
SELECT tid, cid, row_number() OVER w AS entry_no, trans_total,
       CAST(coalesce(sum(trans_total) OVER w, 0) AS DECIMAL(22, 2)) AS running_total
FROM (SELECT DISTINCT tid, cid, trans_total FROM trans_log WHERE cid IS NOT NULL)
WINDOW w AS (PARTITION BY cid ORDER BY tid)
"""

UNUSUAL_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT tid, cid, trans_total FROM trans_log WHERE cid IS NOT NULL AND trans_total IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY trans_total) AS place, count(*) OVER (PARTITION BY cid) AS n FROM t),
usual AS (
  SELECT cid, CAST((min(trans_total) + max(trans_total)) * 0.5 AS DECIMAL(13, 3)) AS usual_total
  FROM placed WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY cid)
SELECT tid, cid, trans_total, usual_total FROM t JOIN usual USING (cid)
WHERE usual_total > 0 AND trans_total > 5 * usual_total
"""

NEWCOMER_RETENTION_SQL = f"""
WITH first_lines AS (
  SELECT tid, cid FROM ({INGEST_TRANS_LINES_SQL}) WHERE cid IS NOT NULL AND tid NOT IN (SELECT tid FROM trans_log)),
dated AS (
  SELECT f.cid, CAST(date_trunc('week', min(l.loaded_at)) AS DATE) AS week
  FROM first_lines f JOIN ({GOOD_TRANS_LINES_SQL}) l USING (tid) GROUP BY f.tid, f.cid),
active AS (SELECT DISTINCT cid, week FROM dated WHERE cid NOT IN (SELECT cid FROM trans_log WHERE cid IS NOT NULL)),
cohorts AS (SELECT cid, min(week) AS cohort_week FROM active GROUP BY cid),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS num_active
FROM active JOIN cohorts USING (cid) JOIN sizes USING (cohort_week) GROUP BY ALL
"""
