"""Summaries, lookups and rankings built on the per-customer aggregate.

As in ``reports``, re-delivered rows count once and every ``*_SQL`` constant
states the same result in DuckDB SQL over ``customers`` and ``trans_log``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import age_band, rounded_mean, zero_if_null
from tillroll.operators.activity import customer_activity, per_customer_aggregate
from tillroll.operators.dedup import dedup_customers, transaction_facts
from tillroll.operators.lookup import with_customer, with_customer_per_transaction
from tillroll.operators.ranking import sequential_rank
from tillroll.session import checkpoint_root
from tillroll.plans.reports import _SQL_BAND, _SQL_TABLES

__all__ = ["per_customer_aggregate"]

PER_CUSTOMER_AGGREGATE_SQL = _SQL_TABLES + """
SELECT cid, COUNT(*) AS num_trans,
       CAST(COALESCE(SUM(trans_total), 0) AS DECIMAL(22,2)) AS total_sum,
       MIN(trans_num_items) AS min_items
FROM t WHERE cid IS NOT NULL GROUP BY cid
"""


def buying_customer_ids(trans: DataFrame) -> DataFrame:
    """Distinct non-null cids of the log (pre-aggregated before the shuffle)."""
    return trans.select("cid").where(F.col("cid").isNotNull()).distinct()


def transactions_with_customer(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Every distinct transaction with its customer's attributes (null when unknown)."""
    facts = transaction_facts(trans)
    attributes = ["name", "age", "gender", "country_code", "salary"]
    return with_customer_per_transaction(facts, customers, attributes, "left").select(
        "tid", "cid", "trans_total", "trans_num_items", "name", "age", "gender", "country_code", "salary"
    )


TRANSACTIONS_WITH_CUSTOMER_SQL = _SQL_TABLES + """
SELECT t.tid, t.cid, t.trans_total, t.trans_num_items,
       c.name, c.age, c.gender, c.country_code, c.salary
FROM t LEFT JOIN c ON c.cid = t.cid
"""


def customer_age_bands(customers: DataFrame) -> DataFrame:
    """Each distinct customer's age and age band."""
    return dedup_customers(customers, ["age"]).select("cid", "age", age_band("age").alias("age_range"))


CUSTOMER_AGE_BANDS_SQL = _SQL_TABLES + f"SELECT cid, age, {_SQL_BAND} AS age_range FROM c"


def tagged_union_by_customer(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Customer rows tagged 'C' and transaction rows tagged 'T' in one cid-keyed bag.

    Repeats are kept: this is the input of a reduce-side join, not a result.
    """
    c = customers.select(F.lit("C").alias("tag"), "cid", "name", "salary")
    t = trans.select(F.lit("T").alias("tag"), "cid", "trans_total", "trans_num_items")
    return c.unionByName(t, allowMissingColumns=True)


TAGGED_UNION_BY_CUSTOMER_SQL = """
SELECT 'C' AS tag, cid, name, salary, CAST(NULL AS DECIMAL(12,2)) AS trans_total,
       CAST(NULL AS INTEGER) AS trans_num_items FROM customers
UNION ALL
SELECT 'T', cid, NULL, NULL, trans_total, trans_num_items FROM trans_log
"""


def customers_by_activity(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """All registered customers ranked by transaction count, then cid (1 = least active)."""
    activity = customer_activity(trans).select("cid", "num_trans")
    counted = dedup_customers(customers, ["name"]).join(activity, "cid", "left").select(
        "cid", "name", F.coalesce(F.col("num_trans"), F.lit(0).cast("bigint")).alias("num_trans")
    )
    ranked = sequential_rank(counted, ["num_trans", "cid"], "activity_rank")
    return ranked.select("activity_rank", "cid", "name", "num_trans")


CUSTOMERS_BY_ACTIVITY_SQL = _SQL_TABLES + """
, a AS (SELECT c.cid, c.name, COUNT(t.tid) AS num_trans
        FROM c LEFT JOIN t ON c.cid = t.cid GROUP BY c.cid, c.name)
SELECT ROW_NUMBER() OVER (ORDER BY num_trans, cid) AS activity_rank, cid, name, num_trans FROM a
"""


def inactive_customers(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Registered customers no transaction refers to."""
    return dedup_customers(customers, ["name", "country_code"]).join(
        buying_customer_ids(trans), "cid", "left_anti"
    )


INACTIVE_CUSTOMERS_SQL = _SQL_TABLES + """
SELECT cid, name, country_code FROM c
WHERE cid NOT IN (SELECT cid FROM t WHERE cid IS NOT NULL)
"""


def orphan_transactions(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Distinct transactions whose cid is null or not a registered customer."""
    facts = transaction_facts(trans)
    return with_customer_per_transaction(facts, customers, ["country_code"], "left_anti").select(
        "tid", "cid", "trans_total", "trans_num_items"
    )


ORPHAN_TRANSACTIONS_SQL = _SQL_TABLES + """
SELECT tid, cid, trans_total, trans_num_items FROM t
WHERE cid IS NULL OR cid NOT IN (SELECT cid FROM c)
"""


def top_spending_customers(customers: DataFrame, trans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` registered, active customers with the largest total spend."""
    activity = customer_activity(trans).select("cid", "num_trans", zero_if_null("amount_sum").alias("total_sum"))
    candidates = activity.join(dedup_customers(customers, ["name"]), "cid", "inner")
    top = candidates.orderBy(F.col("total_sum").desc(), F.col("cid")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_sum").desc(), F.col("cid")))
    return top.select(rank.cast("int").alias("spend_rank"), "cid", "name", "num_trans", "total_sum")


TOP_SPENDING_CUSTOMERS_SQL = _SQL_TABLES + """
, a AS (SELECT c.cid, c.name, COUNT(*) AS num_trans,
               CAST(COALESCE(SUM(t.trans_total), 0) AS DECIMAL(22,2)) AS total_sum
        FROM c JOIN t ON c.cid = t.cid GROUP BY c.cid, c.name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_sum DESC, cid) AS INTEGER) AS spend_rank,
       cid, name, num_trans, total_sum
FROM a ORDER BY total_sum DESC, cid LIMIT 10
"""


def country_customer_counts(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Registered and active distinct customers per country (null country is a group)."""
    active = buying_customer_ids(trans).withColumn("active", F.lit(1))
    marked = dedup_customers(customers, ["country_code"]).join(active, "cid", "left")
    return marked.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.count("active").alias("num_active"),
    )


COUNTRY_CUSTOMER_COUNTS_SQL = _SQL_TABLES + """
SELECT country_code, COUNT(*) AS num_customers,
       COUNT(*) FILTER (WHERE cid IN (SELECT cid FROM t WHERE cid IS NOT NULL)) AS num_active
FROM c GROUP BY country_code
"""


def country_spend_summary(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Transaction count, spend and rounded average amount per customer country."""
    activity = customer_activity(trans, with_cid_only=False).select(
        "cid", "num_trans", "amount_sum", "num_amounts"
    )
    located = with_customer(activity, customers, ["country_code"], "left")
    grouped = located.groupBy("country_code").agg(
        F.sum("num_trans").alias("num_trans"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("num_amounts").alias("num_amounts"),
    )
    return grouped.select(
        "country_code",
        "num_trans",
        zero_if_null("amount_sum").alias("total_sum"),
        rounded_mean("amount_sum", "num_amounts").alias("avg_total"),
    )


COUNTRY_SPEND_SUMMARY_SQL = _SQL_TABLES + """
, g AS (SELECT c.country_code, COUNT(*) AS num_trans, SUM(t.trans_total) AS s,
               COUNT(t.trans_total) AS n
        FROM t LEFT JOIN c ON c.cid = t.cid GROUP BY c.country_code)
SELECT country_code, num_trans, CAST(COALESCE(s, 0) AS DECIMAL(22,2)) AS total_sum,
       CASE WHEN n > 0 THEN CAST(
         CAST(SIGN(s) * ((CAST(ABS(s) * 100 AS HUGEINT) * 2 + n) // (2 * n)) AS DECIMAL(22,0))
         * 0.01 AS DECIMAL(22,2)) END AS avg_total
FROM g
"""


def age_gender_customer_counts(customers: DataFrame) -> DataFrame:
    """Distinct registered customers per age band and gender."""
    banded = dedup_customers(customers, ["age", "gender"]).withColumn("age_range", age_band("age"))
    return banded.groupBy("age_range", "gender").agg(F.count(F.lit(1)).alias("num_customers"))


AGE_GENDER_CUSTOMER_COUNTS_SQL = _SQL_TABLES + f"""
SELECT {_SQL_BAND} AS age_range, gender, COUNT(*) AS num_customers FROM c GROUP BY 1, 2
"""


def items_distribution(trans: DataFrame) -> DataFrame:
    """Number and total value of distinct transactions per item count (null included)."""
    return transaction_facts(trans).groupBy("trans_num_items").agg(
        F.count(F.lit(1)).alias("num_trans"),
        zero_if_null(F.sum("trans_total")).alias("total_sum"),
    )


ITEMS_DISTRIBUTION_SQL = _SQL_TABLES + """
SELECT trans_num_items, COUNT(*) AS num_trans,
       CAST(COALESCE(SUM(trans_total), 0) AS DECIMAL(22,2)) AS total_sum
FROM t GROUP BY trans_num_items
"""


def duplicate_customer_names(customers: DataFrame) -> DataFrame:
    """Exact names held by two or more distinct customer ids."""
    named = dedup_customers(customers.where(F.col("name").isNotNull()), ["name"])
    counts = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("num_customers"), F.min("cid").alias("min_cid")
    )
    return counts.where(F.col("num_customers") >= 2)


DUPLICATE_CUSTOMER_NAMES_SQL = _SQL_TABLES + """
SELECT name, COUNT(*) AS num_customers, MIN(cid) AS min_cid
FROM c WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) >= 2
"""


def heavy_customers(trans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Non-null cids holding at least ``min_share`` of the distinct transactions.

    The per-customer counts (one row per cid, null cid included) are
    checkpointed once; the total is a scalar subquery over them, not a
    window over all rows, and the log is deduplicated only once.
    """
    checkpoint_root(trans.sparkSession)
    counts = customer_activity(trans, with_cid_only=False).select("cid", "num_trans").checkpoint(eager=True)
    total = counts.select(F.sum("num_trans")).scalar()
    shares = counts.where(F.col("cid").isNotNull()).withColumn(
        "share", F.col("num_trans").cast("double") / total
    )
    return shares.where(F.col("share") >= min_share)


HEAVY_CUSTOMERS_SQL = _SQL_TABLES + """
SELECT cid, COUNT(*) AS num_trans, COUNT(*) / (SELECT COUNT(*) FROM t) AS share
FROM t WHERE cid IS NOT NULL GROUP BY cid
HAVING COUNT(*) / (SELECT COUNT(*) FROM t) >= 0.01
"""


def customer_spend_profile(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Average amount and basket size of each registered customer with transactions."""
    activity = customer_activity(trans)
    profile = activity.join(dedup_customers(customers, ["salary"]), "cid", "inner")
    return profile.select(
        "cid",
        "salary",
        "num_trans",
        (F.col("amount_sum").cast("double") / F.col("num_amounts")).alias("avg_total"),
        (F.col("items_sum").cast("double") / F.col("num_items")).alias("avg_items"),
    )


CUSTOMER_SPEND_PROFILE_SQL = _SQL_TABLES + """
SELECT c.cid, c.salary, COUNT(*) AS num_trans,
       CAST(SUM(t.trans_total) AS DOUBLE) / COUNT(t.trans_total) AS avg_total,
       AVG(t.trans_num_items) AS avg_items
FROM c JOIN t ON c.cid = t.cid GROUP BY c.cid, c.salary
"""


def _counts_per_check(counters: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row table of counters into one (check_name, num_rows) row per check."""
    return counters.unpivot([], names, "check_name", "num_rows").select(
        "check_name", F.col("num_rows").cast("bigint").alias("num_rows")
    )


def _flag(condition) -> F.Column:
    return F.count(F.when(condition, 1))


TRANS_LOG_CHECKS = [
    "repeated_row",
    "null_cid",
    "orphan_cid",
    "null_total",
    "total_below_10",
    "total_above_1000",
    "null_items",
    "items_outside_1_10",
    "null_desc",
]


def trans_log_quality_report(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Row counts (repeats included) of each kind of questionable log row."""
    total, items = F.col("trans_total"), F.col("trans_num_items")
    known = customers.select("cid").distinct()
    rows_per_cid = trans.where(F.col("cid").isNotNull()).groupBy("cid").agg(F.count(F.lit(1)).alias("n"))
    orphan_rows = rows_per_cid.join(known, "cid", "left_anti").select(F.sum("n")).scalar()
    # Counted apart, so that only tids and none of the counters are shuffled by tid.
    transactions = trans.select(F.count_distinct("tid")).scalar()
    counters = trans.agg(
        F.count(F.lit(1)).alias("num_rows"),
        _flag(F.col("cid").isNull()).alias("null_cid"),
        _flag(total.isNull()).alias("null_total"),
        _flag(total < 10).alias("total_below_10"),
        _flag(total > 1000).alias("total_above_1000"),
        _flag(items.isNull()).alias("null_items"),
        _flag((items < 1) | (items > 10)).alias("items_outside_1_10"),
        _flag(F.col("transdesc").isNull()).alias("null_desc"),
    )
    counters = counters.withColumn("repeated_row", F.col("num_rows") - transactions).withColumn(
        "orphan_cid", F.coalesce(orphan_rows, F.lit(0)).cast("bigint")
    )
    return _counts_per_check(counters, TRANS_LOG_CHECKS)


TRANS_LOG_QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT COUNT(*) - COUNT(DISTINCT tid) AS repeated_row,
         COUNT(*) FILTER (WHERE cid IS NULL) AS null_cid,
         COUNT(*) FILTER (WHERE cid IS NOT NULL AND cid NOT IN (SELECT cid FROM customers)) AS orphan_cid,
         COUNT(*) FILTER (WHERE trans_total IS NULL) AS null_total,
         COUNT(*) FILTER (WHERE trans_total < 10) AS total_below_10,
         COUNT(*) FILTER (WHERE trans_total > 1000) AS total_above_1000,
         COUNT(*) FILTER (WHERE trans_num_items IS NULL) AS null_items,
         COUNT(*) FILTER (WHERE trans_num_items < 1 OR trans_num_items > 10) AS items_outside_1_10,
         COUNT(*) FILTER (WHERE transdesc IS NULL) AS null_desc
  FROM trans_log)
UNPIVOT (num_rows FOR check_name IN (repeated_row, null_cid, orphan_cid, null_total, total_below_10,
         total_above_1000, null_items, items_outside_1_10, null_desc))
"""

CUSTOMER_CHECKS = [
    "repeated_row",
    "null_name",
    "null_age",
    "age_outside_10_70",
    "gender_other",
    "null_gender",
    "country_outside_1_10",
    "salary_outside_100_10001",
]


def customers_quality_report(customers: DataFrame) -> DataFrame:
    """Row counts (repeats included) of each kind of questionable register row."""
    age, gender, country, salary = F.col("age"), F.col("gender"), F.col("country_code"), F.col("salary")
    counters = customers.agg(
        (F.count(F.lit(1)) - F.count_distinct("cid")).alias("repeated_row"),
        _flag(F.col("name").isNull()).alias("null_name"),
        _flag(age.isNull()).alias("null_age"),
        _flag((age < 10) | (age > 70)).alias("age_outside_10_70"),
        _flag(gender.isNotNull() & ~gender.isin("Male", "Female")).alias("gender_other"),
        _flag(gender.isNull()).alias("null_gender"),
        _flag(country.isNull() | (country < 1) | (country > 10)).alias("country_outside_1_10"),
        _flag(salary.isNull() | (salary < 100) | (salary > 10001)).alias("salary_outside_100_10001"),
    )
    return _counts_per_check(counters, CUSTOMER_CHECKS)


CUSTOMERS_QUALITY_REPORT_SQL = """
SELECT * FROM (
  SELECT COUNT(*) - COUNT(DISTINCT cid) AS repeated_row,
         COUNT(*) FILTER (WHERE name IS NULL) AS null_name,
         COUNT(*) FILTER (WHERE age IS NULL) AS null_age,
         COUNT(*) FILTER (WHERE age < 10 OR age > 70) AS age_outside_10_70,
         COUNT(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female')) AS gender_other,
         COUNT(*) FILTER (WHERE gender IS NULL) AS null_gender,
         COUNT(*) FILTER (WHERE country_code IS NULL OR country_code < 1 OR country_code > 10)
           AS country_outside_1_10,
         COUNT(*) FILTER (WHERE salary IS NULL OR salary < 100 OR salary > 10001)
           AS salary_outside_100_10001
  FROM customers)
UNPIVOT (num_rows FOR check_name IN (repeated_row, null_name, null_age, age_outside_10_70, gender_other,
         null_gender, country_outside_1_10, salary_outside_100_10001))
"""


# Removing re-delivered copies: rows equal in the key are exact copies.
DEDUP_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM trans_log"
DEDUP_CUSTOMERS_SQL = "SELECT DISTINCT * FROM customers"
