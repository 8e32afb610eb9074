"""Single operations of the reports, each as a small query over the register and log.

The reporting jobs are built from a handful of Spark operations: projections,
range and having filters, inner, outer and broadcast joins, grouped
aggregates, sorts and top-k, a tagged union and a few scalar functions.
Each function here runs one of them on the real tables, so each can be
checked and timed on its own. They call Spark directly; there is no layer
of our own between them and the DataFrame API.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import age_band, text_or_empty
from tillroll.functions.fields import field, split_fields
from tillroll.functions.fields import parse_number as parse_number_field
from tillroll.operators import lines as _lines_sql
from tillroll.operators.activity import customer_activity
from tillroll.operators.dedup import dedup_customers, transaction_facts
from tillroll.operators.lookup import with_customer, with_customer_per_transaction

# Projections and filters -------------------------------------------------------------


def project_columns(customers: DataFrame) -> DataFrame:
    """cid, name and salary of every register row; repeated rows stay repeated."""
    return customers.select("cid", "name", "salary")


def project_rename(trans: DataFrame, positions: dict[int, str] | None = None) -> DataFrame:
    """Columns picked by position and renamed (default: 1 -> customer, 2 -> amount)."""
    positions = positions or {1: "customer", 2: "amount"}
    return trans.select(*[trans[trans.columns[i]].alias(alias) for i, alias in positions.items()])


def filter_range(customers: DataFrame, low: int = 20, high: int = 50) -> DataFrame:
    """Register rows with ``low <= age <= high``; the predicate reaches the scan."""
    return customers.where(F.col("age").between(low, high))


def filter_having(customers: DataFrame, low: int = 2000, high: int = 5000) -> DataFrame:
    """Countries whose distinct-customer count is at most ``low`` or at least ``high``."""
    counts = dedup_customers(customers, ["country_code"]).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("num_customers")
    )
    return counts.where((F.col("num_customers") <= low) | (F.col("num_customers") >= high))


# Joins ----------------------------------------------------------------------------------


def _counts(trans: DataFrame) -> DataFrame:
    return customer_activity(trans).select("cid", "num_trans", "amount_sum")


def join_inner(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Per-customer counts joined to the register; only ids present on both sides."""
    return _counts(trans).join(dedup_customers(customers, ["name"]), "cid", "inner")


def join_full_outer(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Register and per-customer counts, every id of either side (null cid group included)."""
    counts = customer_activity(trans, with_cid_only=False).select("cid", "num_trans", "amount_sum")
    return dedup_customers(customers, ["name"]).join(counts, "cid", "full")


def join_left_outer(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Every registered customer with its counts (null when it has no transaction)."""
    return dedup_customers(customers, ["name", "salary"]).join(_counts(trans), "cid", "left")


def join_broadcast(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Each distinct transaction of a registered customer with its country; Spark
    copies the register to every task when it is small enough."""
    facts = transaction_facts(trans, with_cid_only=True)
    return with_customer_per_transaction(facts, customers, ["country_code"], "inner")


def join_broadcast_left(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """As ``join_broadcast`` but keeping transactions without a known customer."""
    return with_customer_per_transaction(transaction_facts(trans), customers, ["country_code"], "left")


# Aggregates -----------------------------------------------------------------------------


def group_by_key(trans: DataFrame) -> DataFrame:
    """Distinct transactions per cid (null cid is a group)."""
    return transaction_facts(trans).groupBy("cid").agg(F.count(F.lit(1)).alias("num_trans"))


def group_by_composite(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Distinct transactions of registered customers per (age band, gender, country)."""
    counts = customer_activity(trans).select("cid", "num_trans")
    banded = counts.join(dedup_customers(customers, ["age", "gender", "country_code"]), "cid", "inner")
    return banded.groupBy(age_band("age").alias("age_range"), "gender", "country_code").agg(
        F.sum("num_trans").alias("num_trans")
    )


def agg_count(trans: DataFrame) -> DataFrame:
    """Per cid: rows and rows with a known amount, repeats included."""
    return trans.groupBy("cid").agg(
        F.count(F.lit(1)).alias("num_rows"), F.count("trans_total").alias("num_amounts")
    )


def agg_sum(trans: DataFrame) -> DataFrame:
    """Exact DECIMAL(22,2) spend per cid over distinct transactions."""
    return transaction_facts(trans).groupBy("cid").agg(F.sum("trans_total").alias("total_sum"))


def agg_min(trans: DataFrame) -> DataFrame:
    """Smallest amount and item count per cid (no sentinel, repeats ignored)."""
    return trans.groupBy("cid").agg(
        F.min("trans_total").alias("min_total"), F.min("trans_num_items").alias("min_items")
    )


def agg_max(trans: DataFrame) -> DataFrame:
    """Largest amount per cid."""
    return trans.groupBy("cid").agg(F.max("trans_total").alias("max_total"))


def agg_avg(trans: DataFrame) -> DataFrame:
    """Mean amount per cid as merged sum over merged count (a double)."""
    facts = transaction_facts(trans)
    return facts.groupBy("cid").agg(
        (F.sum("trans_total").cast("double") / F.count("trans_total")).alias("avg_total")
    )


def agg_count_distinct(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Exact distinct buyers per country; the log is reduced to its cids before the join."""
    located = with_customer(trans.select("cid").distinct(), customers, ["country_code"], "left")
    return located.groupBy("country_code").agg(F.count_distinct("cid").alias("num_customers"))


def agg_carry_attribute(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """A reduce-side join: the tagged union grouped by cid, carrying the customer's
    name through the group while counting its distinct transactions."""
    tagged = customers.select("cid", "name", F.lit(None).cast("bigint").alias("tid")).unionByName(
        trans.select("cid", F.lit(None).cast("string").alias("name"), "tid")
    )
    return tagged.groupBy("cid").agg(
        F.first("name", ignorenulls=True).alias("name"), F.count_distinct("tid").alias("num_trans")
    )


# Sorts ----------------------------------------------------------------------------------


def order_by(trans: DataFrame) -> DataFrame:
    """Per-customer counts in ascending order of count, then cid (a range-partitioned sort)."""
    return customer_activity(trans).select("cid", "num_trans").orderBy("num_trans", "cid")


def bottom_k(trans: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the fewest transactions (a distributed top-k)."""
    return order_by(trans).limit(k)


def order_by_text_key(customers: DataFrame) -> DataFrame:
    """Distinct customer ids ordered as text, so 10 comes before 2."""
    ids = customers.select("cid").distinct()
    return ids.orderBy(F.col("cid").cast("string")).select(F.col("cid").cast("string").alias("cid_text"))


# Scalar functions -------------------------------------------------------------------------


def split_field(lines: DataFrame, index: int = 1) -> DataFrame:
    """Zero-based field ``index`` of every landed line (null when the line is shorter)."""
    return lines.select("file_name", "line_no", field(split_fields("line"), index).alias("field"))


def parse_number(lines: DataFrame) -> DataFrame:
    """The id and amount fields of every landed line as numbers, null when malformed."""
    fields = split_fields("line")
    return lines.select(
        "file_name",
        "line_no",
        parse_number_field(field(fields, 0), "bigint").alias("tid"),
        parse_number_field(field(fields, 2), "decimal(12,2)", money=True).alias("trans_total"),
    )



def concat_fields(customers: DataFrame) -> DataFrame:
    """Each register row as one comma-joined line, nulls as empty fields."""
    return customers.select(F.concat_ws(",", *[text_or_empty(c) for c in customers.columns]).alias("line"))


def format_money(trans: DataFrame) -> DataFrame:
    """Amounts as text: two decimals, a point, no grouping, '-' when negative."""
    return trans.select("tid", F.col("trans_total").cast("string").alias("amount_text"))


# DuckDB statements stating the same results.
_D = """
WITH c AS (SELECT DISTINCT * FROM customers),
     t AS (SELECT DISTINCT * FROM trans_log),
     a AS (SELECT cid, COUNT(*) AS num_trans, SUM(trans_total) AS amount_sum FROM t GROUP BY cid)
"""
PROJECT_COLUMNS_SQL = "SELECT cid, name, salary FROM customers"
PROJECT_RENAME_SQL = "SELECT cid AS customer, trans_total AS amount FROM trans_log"
FILTER_RANGE_SQL = "SELECT * FROM customers WHERE age BETWEEN 20 AND 50"
FILTER_HAVING_SQL = _D + """
SELECT country_code, COUNT(*) AS num_customers FROM c GROUP BY country_code
HAVING COUNT(*) <= 2000 OR COUNT(*) >= 5000
"""
JOIN_INNER_SQL = _D + "SELECT a.cid, num_trans, amount_sum, name FROM a JOIN c ON a.cid = c.cid"
JOIN_FULL_OUTER_SQL = _D + """
SELECT COALESCE(c.cid, a.cid) AS cid, name, num_trans, amount_sum FROM c FULL JOIN a ON c.cid = a.cid
"""
JOIN_LEFT_OUTER_SQL = _D + """
SELECT c.cid, name, salary, num_trans, amount_sum FROM c LEFT JOIN a ON c.cid = a.cid
"""
JOIN_BROADCAST_SQL = _D + """
SELECT t.cid, tid, trans_total, trans_num_items, country_code FROM t JOIN c ON t.cid = c.cid
"""
JOIN_BROADCAST_LEFT_SQL = _D + """
SELECT t.cid, tid, trans_total, trans_num_items, country_code FROM t LEFT JOIN c ON t.cid = c.cid
"""
GROUP_BY_KEY_SQL = _D + "SELECT cid, COUNT(*) AS num_trans FROM t GROUP BY cid"
GROUP_BY_COMPOSITE_SQL = _D + """
SELECT CASE WHEN age < 20 THEN '[10,20)' WHEN age < 30 THEN '[20,30)' WHEN age < 40 THEN '[30,40)'
            WHEN age < 50 THEN '[40,50)' WHEN age < 60 THEN '[50,60)' WHEN age >= 60 THEN '[60,70]' END
         AS age_range, gender, country_code, SUM(num_trans) AS num_trans
FROM a JOIN c ON a.cid = c.cid GROUP BY 1, 2, 3
"""
AGG_COUNT_SQL = "SELECT cid, COUNT(*) AS num_rows, COUNT(trans_total) AS num_amounts FROM trans_log GROUP BY cid"
AGG_SUM_SQL = _D + "SELECT cid, SUM(trans_total) AS total_sum FROM t GROUP BY cid"
AGG_MIN_SQL = """
SELECT cid, MIN(trans_total) AS min_total, MIN(trans_num_items) AS min_items FROM trans_log GROUP BY cid
"""
AGG_MAX_SQL = "SELECT cid, MAX(trans_total) AS max_total FROM trans_log GROUP BY cid"
AGG_AVG_SQL = _D + """
SELECT cid, CAST(SUM(trans_total) AS DOUBLE) / COUNT(trans_total) AS avg_total FROM t GROUP BY cid
"""
AGG_COUNT_DISTINCT_SQL = _D + """
SELECT country_code, COUNT(DISTINCT trans_log.cid) AS num_customers
FROM trans_log LEFT JOIN c ON trans_log.cid = c.cid GROUP BY country_code
"""
AGG_CARRY_ATTRIBUTE_SQL = """
SELECT cid, MAX(name) AS name, COUNT(DISTINCT tid) AS num_trans FROM (
  SELECT cid, name, NULL AS tid FROM customers UNION ALL SELECT cid, NULL, tid FROM trans_log)
GROUP BY cid
"""
ORDER_BY_SQL = _D + "SELECT cid, num_trans FROM a WHERE cid IS NOT NULL ORDER BY num_trans, cid"
BOTTOM_K_SQL = ORDER_BY_SQL + " LIMIT 5"
ORDER_BY_TEXT_KEY_SQL = "SELECT DISTINCT CAST(cid AS VARCHAR) AS cid_text FROM customers"
SPLIT_FIELD_SQL = """
SELECT file_name, line_no, string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
       ELSE line END, ',')[2] AS field FROM trans_lines
"""
CONCAT_FIELDS_SQL = """
SELECT concat_ws(',', COALESCE(CAST(cid AS VARCHAR), ''), COALESCE(name, ''), COALESCE(CAST(age AS VARCHAR), ''),
       COALESCE(gender, ''), COALESCE(CAST(country_code AS VARCHAR), ''), COALESCE(CAST(salary AS VARCHAR), ''))
       AS line FROM customers
"""
FORMAT_MONEY_SQL = "SELECT tid, CAST(trans_total AS VARCHAR) AS amount_text FROM trans_log"
PARSE_NUMBER_SQL = (
    _lines_sql._sql_split("trans_lines")
    + f"SELECT file_name, line_no, {_lines_sql._sql_number(0, 'bigint', False)} AS tid, "
    f"{_lines_sql._sql_number(2, 'decimal(12,2)', True)} AS trans_total FROM s"
)

# Text round trips: empty strings come back as nulls (an empty field reads as null).
SCAN_CUSTOMERS_SQL = """
SELECT cid, NULLIF(name, '') AS name, age, NULLIF(gender, '') AS gender, country_code, salary FROM customers
"""
SCAN_TRANSACTIONS_SQL = """
SELECT tid, cid, trans_total, trans_num_items, NULLIF(transdesc, '') AS transdesc FROM trans_log
"""
