"""Customers as they were at some time: every version of a register entry, and
landed transactions with the details that held when they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.dedup import dedup_customers
from tillroll.operators.lines import (
    GOOD_CUSTOMER_CHANGES_SQL,
    GOOD_CUSTOMER_LINES_SQL,
    GOOD_TRANS_LINES_SQL,
    good_customer_changes,
    good_customer_lines,
)
from tillroll.operators.ranking import fill_forward, previous, running_sums
from tillroll.operators.storage import stored
from tillroll.plans.landing import UPSERT_CUSTOMER_REGISTER_SQL, first_good_lines, upsert_customer_register

DETAILS = ["name", "age", "gender", "country_code", "salary"]


def feed_states(customer_lines: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """The good lines of both customer feeds; ``feed`` says which one a line is from (1, then 2)."""
    lines = good_customer_lines(customer_lines).withColumn("feed", F.lit(1))
    changes = good_customer_changes(customer_changes).drop("loaded_at", "entered_at").withColumn("feed", F.lit(2))
    return lines.unionByName(changes)


def current_customers(customers: DataFrame, customer_lines: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """One row per customer: the last state in both feeds, else the register's row."""
    place = ["file_name", "line_no", "feed"]
    latest = feed_states(customer_lines, customer_changes).groupBy("cid").agg(F.max(F.struct(*place, *DETAILS)).alias("s"))
    latest = latest.select("cid", *[F.col(f"s.{c}").alias(c) for c in DETAILS])
    return dedup_customers(customers).join(latest.select("cid"), "cid", "left_anti").unionByName(latest)


def register_history(customers: DataFrame, customer_lines: DataFrame, customer_changes: DataFrame) -> DataFrame:
    """Every version of each customer, with the feed line that set it.

    A customer's states are its register row, then its good feed lines in the
    order of files and lines. A state is a new version only if it differs from
    the one just before, so lines sent twice add nothing and a return to old
    values does. All states are sorted together and each looks at the
    row before it, so a customer with very many states is spread over tasks.
    """
    register = dedup_customers(customers).select(
        "cid", *DETAILS, F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), F.lit(0).alias("feed")
    )
    states = register.unionByName(feed_states(customer_lines, customer_changes))
    states = states.withColumn("state", F.struct("cid", *DETAILS))
    place = ["file_name", "line_no", "feed"]  # the register's row has a null file name, which sorts first
    changed = previous(states, ["cid", *place], "state", "before").where(~F.col("state").eqNullSafe(F.col("before")))
    versions = stored(running_sums(changed.drop("state", "before"), "cid", place, {"version": F.lit(1).cast("bigint")}), "versions")
    last = versions.groupBy("cid").agg(F.max("version").alias("last"))
    return versions.join(last, "cid").select(
        "cid", "version", *DETAILS, "file_name", "line_no", (F.col("version") == F.col("last")).alias("is_current")
    )


def transactions_as_of_landing(
    trans_lines: DataFrame, customers: DataFrame, customer_lines: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Landed transactions with their customer's details as they stood at landing time.

    A change counts from the moment the shop entered it, however late its
    line landed. Changes and transactions are sorted together by customer and
    time, and each transaction takes the nearest change before it; no
    transaction is paired with several changes, and a customer with a large
    share of the rows is spread over tasks. Transactions that no change
    precedes take the register with the sign-up feed merged in.
    """
    version = good_customer_changes(customer_changes).select(
        "cid", F.col("entered_at").alias("at"), F.lit(0).alias("kind"), "loaded_at", "file_name", "line_no",
        F.struct("cid", "entered_at", *DETAILS).alias("version"),
    )
    trans = first_good_lines(trans_lines).select(
        "tid", "cid", "trans_total", "trans_num_items", "loaded_at", F.col("loaded_at").alias("at"), F.lit(1).alias("kind")
    )
    events = trans.where("cid IS NOT NULL").unionByName(version, allowMissingColumns=True)
    order = ["cid", "at", "kind", "loaded_at", "file_name", "line_no", "tid"]
    dated = fill_forward(events, order, "version", "latest").where("kind = 1")
    own = F.when(F.col("latest.cid") == F.col("cid"), F.col("latest"))
    facts = ["tid", "cid", "trans_total", "trans_num_items", "loaded_at"]
    dated = dated.select(*facts, own.alias("v")).unionByName(trans.where("cid IS NULL").select(*facts), allowMissingColumns=True)
    register = upsert_customer_register(customers, customer_lines)
    register = register.select("cid", F.struct(*DETAILS).alias("r"))
    found = dated.join(register, "cid", "left")
    details = [F.when(F.col("v").isNotNull(), F.col(f"v.{c}")).otherwise(F.col(f"r.{c}")).alias(c) for c in DETAILS]
    return found.select(*facts, *details, F.col("v.entered_at").alias("valid_from"))


# DuckDB statements stating the same results (tests compare them).
_DETAILS = ", ".join(DETAILS)

REGISTER_HISTORY_SQL = f"""
WITH states AS (
  SELECT cid, {_DETAILS}, NULL AS file_name, NULL AS line_no, 0 AS feed FROM (SELECT DISTINCT * FROM customers)
  UNION ALL SELECT cid, {_DETAILS}, file_name, line_no, 1 FROM ({GOOD_CUSTOMER_LINES_SQL})
  UNION ALL SELECT cid, {_DETAILS}, file_name, line_no, 2 FROM ({GOOD_CUSTOMER_CHANGES_SQL})),
marked AS (
  SELECT *, row({_DETAILS}) AS state, lag(row({_DETAILS})) OVER w AS before, row_number() OVER w AS place
  FROM states WINDOW w AS (PARTITION BY cid ORDER BY feed > 0, file_name, line_no, feed)),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY cid ORDER BY place) AS version, count(*) OVER (PARTITION BY cid) AS last
  FROM marked WHERE place = 1 OR state IS DISTINCT FROM before)
SELECT cid, version, {_DETAILS}, file_name, line_no, version = last AS is_current FROM versions
"""

TRANSACTIONS_AS_OF_LANDING_SQL = f"""
WITH t AS (
  SELECT * FROM ({GOOD_TRANS_LINES_SQL})
  QUALIFY row_number() OVER (PARTITION BY tid ORDER BY loaded_at, file_name, line_no) = 1),
v AS ({GOOD_CUSTOMER_CHANGES_SQL}),
r AS ({UPSERT_CUSTOMER_REGISTER_SQL}),
dated AS (
  SELECT t.tid, t.cid, t.trans_total, t.trans_num_items, t.loaded_at, v.cid IS NOT NULL AS found, v.entered_at,
         {", ".join(f"v.{c}" for c in DETAILS)}
  FROM t LEFT JOIN v ON v.cid = t.cid AND v.entered_at <= t.loaded_at
  QUALIFY row_number() OVER (
    PARTITION BY t.tid ORDER BY v.entered_at DESC NULLS LAST, v.loaded_at DESC, v.file_name DESC, v.line_no DESC) = 1)
SELECT d.tid, d.cid, d.trans_total, d.trans_num_items, d.loaded_at,
       {", ".join(f"CASE WHEN d.found THEN d.{c} ELSE r.{c} END AS {c}" for c in DETAILS)}, d.entered_at AS valid_from
FROM dated d LEFT JOIN r ON r.cid = d.cid
"""
