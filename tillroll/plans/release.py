"""Transactions for outside analysis that don't show who bought."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import age_band
from tillroll.operators.dedup import dedup_customers, dedup_transactions
from tillroll.plans.reports import _SQL_BAND

DETAILS = ["age_range", "gender", "country_code"]


def shared_details(buyers: DataFrame, k: int) -> DataFrame:
    """What may be shown of each combination of details in ``buyers``, so that at least ``k`` buyers share it.

    Buyers of one combination have the same fate, so combinations are counted
    once and all rounds work on that small table. Rare ones lose the country,
    then the gender too, then the age as well; what is still rare then is left out.
    """
    shown = [f"shown_{name}" for name in DETAILS]
    found = buyers.groupBy(*DETAILS).agg(F.count(F.lit(1)).alias("n"))
    found = found.select(*DETAILS, "n", *[F.col(name).alias(new) for name, new in zip(DETAILS, shown, strict=True)])
    buyers_alike = F.sum("n").over(Window.partitionBy(*shown))
    for first_lost in (2, 1, 0):
        found = found.withColumn("alike", buyers_alike)
        found = found.withColumns({name: F.when(F.col("alike") >= k, F.col(name)) for name in shown[first_lost:]})
    return found.withColumn("alike", buyers_alike).where(F.col("alike") >= k).drop("n", "alike")


def anonymous_transactions(customers: DataFrame, trans: DataFrame, k: int = 5) -> DataFrame:
    """The log's transactions of registered customers without ids or names, details only as shared by ``k`` buyers.

    ``person`` is a keyed hash of the customer id. Its key is drawn for this call and
    kept nowhere, so nobody can compute the hash of a known id. The key also
    decides the order of the rows. Write the result once: a second call gives other persons. The key
    stands in the query's plan, so Spark's event logs must not be released with the data.
    """
    key = secrets.token_hex(32)

    def keyed(column: str):
        return F.sha2(F.concat(F.lit(key), F.lit(column), F.col(column).cast("string"), F.lit(key)), 256)

    facts = dedup_transactions(trans.where("cid IS NOT NULL"), ["cid", "trans_total", "trans_num_items"])
    register = dedup_customers(customers, ["age", "gender", "country_code"])
    buyers = register.join(trans.select("cid"), "cid", "left_semi").select("cid", age_band("age").alias("age_range"), "gender", "country_code")
    shared = shared_details(buyers, k).alias("s")
    same = [F.col(f"b.{name}").eqNullSafe(F.col(f"s.{name}")) for name in DETAILS]
    persons = buyers.alias("b").join(shared, same).select(
        "b.cid", keyed("cid").alias("person"), *[F.col(f"s.shown_{name}").alias(name) for name in DETAILS]
    )
    return facts.join(persons, "cid").orderBy(keyed("tid")).select("person", *DETAILS, "trans_total", "trans_num_items")


# DuckDB statement stating all columns but ``person``, buyer by buyer (tests compare them).
ANONYMOUS_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT tid, cid, trans_total, trans_num_items FROM trans_log),
b0 AS (
  SELECT DISTINCT cid, gender, country_code, {_SQL_BAND} AS age_range
  FROM customers WHERE cid IN (SELECT cid FROM t)),
b1 AS (SELECT cid, age_range, gender, CASE WHEN count(*) OVER w >= 5 THEN country_code END AS country_code
       FROM b0 WINDOW w AS (PARTITION BY age_range, gender, country_code)),
b2 AS (SELECT cid, age_range, CASE WHEN count(*) OVER w >= 5 THEN gender END AS gender,
              CASE WHEN count(*) OVER w >= 5 THEN country_code END AS country_code
       FROM b1 WINDOW w AS (PARTITION BY age_range, gender, country_code)),
b3 AS (SELECT cid, CASE WHEN count(*) OVER w >= 5 THEN age_range END AS age_range, CASE WHEN count(*) OVER w >= 5 THEN gender END AS gender,
              CASE WHEN count(*) OVER w >= 5 THEN country_code END AS country_code
       FROM b2 WINDOW w AS (PARTITION BY age_range, gender, country_code)),
b4 AS (SELECT * FROM b3 QUALIFY count(*) OVER (PARTITION BY age_range, gender, country_code) >= 5)
SELECT age_range, gender, country_code, trans_total, trans_num_items FROM t JOIN b4 USING (cid)
"""
