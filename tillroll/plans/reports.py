"""The nine reporting jobs over the customer register and the transaction log.

All of them count a re-delivered row once (rows equal in their key are
copies) and keep amounts as exact decimals. They differ in which unmatched
rows they keep:

========================  ==========================  ===========================
job                       customer without purchases  transaction without customer
========================  ==========================  ===========================
customer_totals           kept, 0 and 0.00            kept, null name
customer_profile          kept, 0, 0.00, null items   ignored
country_stats             not counted                 grouped under null country
age_gender_stats          ignored                     ignored
least_active_customer     excluded                    ignored
active_customer_profile   excluded                    ignored
gender_age_stats          ignored                     ignored
========================  ==========================  ===========================

Jobs with an ``activity`` parameter compute ``customer_activity`` of the log
themselves, unless a caller who runs several of them on one log hands it over. It must
then hold the null-cid group too (``with_cid_only=False``); a join drops that where it isn't wanted.

Each ``*_SQL`` constant states the same result as DuckDB SQL over tables
named ``customers`` and ``trans_log``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import age_band, rounded_mean, zero_if_null
from tillroll.operators.activity import customer_activity, customer_extremes
from tillroll.operators.dedup import dedup_customers
from tillroll.operators.lookup import with_customer

# Distinct rows of each table, as the SQL statements below read them.
_SQL_TABLES = """
WITH c AS (SELECT DISTINCT * FROM customers),
     t AS (SELECT DISTINCT * FROM trans_log)
"""

# Age band of column ``age`` in SQL, matching functions.age_band.
_SQL_BAND = """CASE WHEN age < 20 THEN '[10,20)' WHEN age < 30 THEN '[20,30)'
            WHEN age < 40 THEN '[30,40)' WHEN age < 50 THEN '[40,50)'
            WHEN age < 60 THEN '[50,60)' WHEN age >= 60 THEN '[60,70]' END"""


def customers_in_age_range(customers: DataFrame, low: int = 20, high: int = 50) -> DataFrame:
    """Names of distinct customers aged ``low`` to ``high`` inclusive; names may repeat."""
    selected = customers.where(F.col("age").between(low, high))
    return dedup_customers(selected, ["name"]).select("name")


CUSTOMERS_IN_AGE_RANGE_SQL = (
    _SQL_TABLES + "SELECT name FROM c WHERE age BETWEEN 20 AND 50"
)


def customer_totals(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Transaction count and spend for every cid in the register or the log.

    A full outer join of the register with the per-customer aggregate: ids
    from either side are kept, plus one null-cid row when some transaction
    has no cid.
    """
    if activity is None:
        activity = customer_activity(trans, with_cid_only=False)
    activity = activity.select("cid", "num_trans", "amount_sum")
    names = dedup_customers(customers, ["name"])
    return names.join(activity, "cid", "full").select(
        "cid",
        "name",
        F.coalesce(F.col("num_trans"), F.lit(0).cast("bigint")).alias("num_trans"),
        zero_if_null("amount_sum").alias("total_sum"),
    )


CUSTOMER_TOTALS_SQL = _SQL_TABLES + """
, a AS (SELECT cid, COUNT(*) AS n, SUM(trans_total) AS s FROM t GROUP BY cid)
SELECT COALESCE(c.cid, a.cid) AS cid, c.name AS name,
       COALESCE(a.n, 0) AS num_trans,
       CAST(COALESCE(a.s, 0) AS DECIMAL(22,2)) AS total_sum
FROM c FULL JOIN a ON c.cid = a.cid
"""


def customer_profile(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Every registered customer with salary, count, spend and smallest item count."""
    if activity is None:
        activity = customer_activity(trans)
    activity = activity.select("cid", "num_trans", "amount_sum", "min_items")
    profile = dedup_customers(customers, ["name", "salary"]).join(activity, "cid", "left")
    return profile.select(
        "cid",
        "name",
        "salary",
        F.coalesce(F.col("num_trans"), F.lit(0).cast("bigint")).alias("num_trans"),
        zero_if_null("amount_sum").alias("total_sum"),
        "min_items",
    )


CUSTOMER_PROFILE_SQL = _SQL_TABLES + """
SELECT c.cid, c.name, c.salary, COUNT(t.tid) AS num_trans,
       CAST(COALESCE(SUM(t.trans_total), 0) AS DECIMAL(22,2)) AS total_sum,
       MIN(t.trans_num_items) AS min_items
FROM c LEFT JOIN t ON c.cid = t.cid
GROUP BY c.cid, c.name, c.salary
"""


def active_customer_profile(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """``customer_profile`` restricted to customers with at least one transaction."""
    if activity is None:
        activity = customer_activity(trans)
    activity = activity.select("cid", "num_trans", "amount_sum", "min_items")
    profile = activity.join(dedup_customers(customers, ["name", "salary"]), "cid", "inner")
    return profile.select(
        "cid",
        "name",
        "salary",
        "num_trans",
        zero_if_null("amount_sum").alias("total_sum"),
        "min_items",
    )


ACTIVE_CUSTOMER_PROFILE_SQL = _SQL_TABLES + """
SELECT c.cid, c.name, c.salary, COUNT(*) AS num_trans,
       CAST(COALESCE(SUM(t.trans_total), 0) AS DECIMAL(22,2)) AS total_sum,
       MIN(t.trans_num_items) AS min_items
FROM c JOIN t ON c.cid = t.cid
GROUP BY c.cid, c.name, c.salary
"""


def country_stats(customers: DataFrame, trans: DataFrame) -> DataFrame:
    """Per country: distinct buying customers and extreme single amounts.

    Every transaction counts; those without a known customer or country fall
    into the null country. Aggregating per customer first turns the distinct
    count into a plain count and keeps the join at one row per customer; as
    every aggregate here ignores repeated rows, the log is not deduplicated.
    """
    located = with_customer(customer_extremes(trans), customers, ["country_code"], "left")
    return located.groupBy("country_code").agg(
        F.count("cid").alias("num_customers"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
    )


COUNTRY_STATS_SQL = _SQL_TABLES + """
SELECT c.country_code, COUNT(DISTINCT t.cid) AS num_customers,
       MIN(t.trans_total) AS min_total, MAX(t.trans_total) AS max_total
FROM t LEFT JOIN c ON c.cid = t.cid
GROUP BY c.country_code
"""


def _banded_activity(customers: DataFrame, activity: DataFrame) -> DataFrame:
    """Per-customer amount aggregates of registered customers, with band and gender."""
    activity = activity.select("cid", "amount_sum", "num_amounts", "min_total", "max_total")
    joined = with_customer(activity, customers, ["age", "gender"], "inner")
    return joined.withColumn("age_range", age_band("age"))


def age_gender_stats(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Average (rounded half-up to cents), smallest and largest amount per band and gender."""
    if activity is None:
        activity = customer_activity(trans)
    return amounts_by_age_and_gender(activity, customers)


def amounts_by_age_and_gender(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """``age_gender_stats`` from each customer's amounts."""
    grouped = _banded_activity(customers, activity).groupBy("age_range", "gender").agg(
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("num_amounts").alias("num_amounts"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
    )
    return grouped.select(
        "age_range",
        "gender",
        rounded_mean("amount_sum", "num_amounts").alias("avg_total"),
        "min_total",
        "max_total",
    )


AGE_GENDER_STATS_SQL = _SQL_TABLES + f"""
, g AS (
  SELECT {_SQL_BAND} AS age_range, c.gender AS gender,
         SUM(t.trans_total) AS s, COUNT(t.trans_total) AS n,
         MIN(t.trans_total) AS min_total, MAX(t.trans_total) AS max_total
  FROM t JOIN c ON c.cid = t.cid
  GROUP BY 1, 2)
SELECT age_range, gender,
       CASE WHEN n > 0 THEN CAST(
         CAST(SIGN(s) * ((CAST(ABS(s) * 100 AS HUGEINT) * 2 + n) // (2 * n)) AS DECIMAL(22,0))
         * 0.01 AS DECIMAL(22,2)) END AS avg_total,
       min_total, max_total
FROM g
"""


def gender_age_stats(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Smallest, largest and unrounded average amount per gender and band."""
    if activity is None:
        activity = customer_activity(trans)
    grouped = _banded_activity(customers, activity).groupBy("gender", "age_range").agg(
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("num_amounts").alias("num_amounts"),
    )
    return grouped.select(
        "gender",
        "age_range",
        "min_total",
        "max_total",
        (F.col("amount_sum").cast("double") / F.col("num_amounts")).alias("avg_total"),
    )


GENDER_AGE_STATS_SQL = _SQL_TABLES + f"""
SELECT c.gender AS gender, {_SQL_BAND} AS age_range,
       MIN(t.trans_total) AS min_total, MAX(t.trans_total) AS max_total,
       CAST(SUM(t.trans_total) AS DOUBLE) / COUNT(t.trans_total) AS avg_total
FROM t JOIN c ON c.cid = t.cid
GROUP BY 1, 2
"""


def least_active_customer(customers: DataFrame, trans: DataFrame, k: int = 1, activity: DataFrame | None = None) -> DataFrame:
    """The ``k`` registered customers with the fewest (but at least one) transactions.

    Ties go to the lower cid. Planned as a distributed top-k: each task keeps
    its best ``k`` rows and only those reach the final merge.
    """
    if activity is None:
        activity = customer_activity(trans)
    ranked = activity.select("cid", "num_trans").join(dedup_customers(customers, ["name"]), "cid", "inner")
    return ranked.orderBy("num_trans", "cid").limit(k).select("name", "num_trans")


LEAST_ACTIVE_CUSTOMER_SQL = _SQL_TABLES + """
SELECT c.name, COUNT(*) AS num_trans
FROM c JOIN t ON c.cid = t.cid
GROUP BY c.cid, c.name
ORDER BY num_trans, c.cid
LIMIT 1
"""


def outlier_countries(customers: DataFrame, low: int = 2000, high: int = 5000) -> DataFrame:
    """Country codes with at most ``low`` or at least ``high`` distinct customers."""
    counts = dedup_customers(customers, ["country_code"]).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("num_customers")
    )
    return counts.where((F.col("num_customers") <= low) | (F.col("num_customers") >= high)).select(
        "country_code"
    )


OUTLIER_COUNTRIES_SQL = _SQL_TABLES + """
SELECT country_code FROM c
GROUP BY country_code
HAVING COUNT(DISTINCT cid) <= 2000 OR COUNT(DISTINCT cid) >= 5000
"""
