"""How sales develop from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.storage import stored
from tillroll.plans.history import TRANSACTIONS_AS_OF_LANDING_SQL
from tillroll.plans.landing import load_date


def daily_country_sales(trans: DataFrame) -> DataFrame:
    """Sales of each day and country, with the change against the week before and the buyers of four weeks.

    ``trans`` has a row per transaction with the country its customer had at the
    time (``transactions_as_of_landing``). Every country has a row for every day
    from the first to the last. Transactions are reduced to one row per customer,
    country and day first. A customer counts as a buyer from a purchase until 28
    days later or the next purchase; those spans don't overlap, so adding up
    arrivals and departures gives the distinct buyers of a window without listing them for each of its days.
    """
    amount = F.coalesce("trans_total", F.lit(0).cast(schemas.MONEY))
    visits = trans.groupBy(load_date().alias("day"), "country_code", "cid").agg(
        F.count(F.lit(1)).alias("num_trans"), F.sum(amount).alias("total_sum")
    )
    visits = stored(visits, "customer_days")
    first, last = visits.agg(F.min("day"), F.max("day")).first()

    following = F.lead("day").over(Window.partitionBy("country_code", "cid").orderBy("day"))
    spans = visits.where("cid IS NOT NULL").select("country_code", "day", F.least(F.date_add("day", 28), following).alias("until"))
    arrivals = spans.groupBy("country_code", "day").agg(F.count(F.lit(1)).alias("change"))
    departures = spans.groupBy("country_code", F.col("until").alias("day")).agg((-F.count(F.lit(1))).alias("change"))
    days = visits.select("country_code").distinct().select(
        "country_code", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    )
    sold = visits.groupBy("country_code", "day").agg(F.sum("num_trans").alias("num_trans"), F.sum("total_sum").alias("total_sum"))
    parts = days.unionByName(sold, allowMissingColumns=True).unionByName(arrivals.unionByName(departures), allowMissingColumns=True)
    daily = parts.where(F.col("day") <= F.lit(last)).groupBy("day", "country_code").agg(
        F.coalesce(F.sum("num_trans"), F.lit(0)).alias("num_trans"),
        F.coalesce(F.sum("total_sum"), F.lit(0)).cast(schemas.MONEY_SUM).alias("total_sum"),
        F.coalesce(F.sum("change"), F.lit(0)).alias("change"),
    )
    # From here on there is one row for each country and day.
    country = Window.partitionBy("country_code").orderBy("day")
    weekly = daily.withColumns({
        "sum_7d": F.sum("total_sum").over(country.rowsBetween(-6, 0)).cast(schemas.MONEY_SUM),
        "buyers_28d": F.sum("change").over(country.rowsBetween(Window.unboundedPreceding, 0)),
    })
    before = F.when(F.date_diff("day", F.lit(first)) >= 13, F.lag("sum_7d", 7).over(country))
    change = F.when(before > 0, F.col("sum_7d").cast("double") / before.cast("double") - 1)
    return weekly.select("day", "country_code", "num_trans", "total_sum", "sum_7d", change.alias("change_7d"), "buyers_28d")


# DuckDB statement stating the same result (tests compare them).
DAILY_COUNTRY_SALES_SQL = f"""
WITH t AS MATERIALIZED (
  SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, country_code, cid, trans_total FROM ({TRANSACTIONS_AS_OF_LANDING_SQL})),
days AS (SELECT CAST(unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM t),
grid AS (SELECT * FROM days, (SELECT DISTINCT country_code FROM t)),
sums AS (
  SELECT g.day, g.country_code, count(t.day) FILTER (t.day = g.day) AS num_trans,
         coalesce(sum(trans_total) FILTER (t.day = g.day), 0) AS total_sum,
         coalesce(sum(trans_total) FILTER (t.day > g.day - 7), 0) AS sum_7d, count(DISTINCT cid) AS buyers_28d
  FROM grid g LEFT JOIN t ON t.country_code IS NOT DISTINCT FROM g.country_code AND t.day BETWEEN g.day - 27 AND g.day
  GROUP BY g.day, g.country_code)
SELECT s.day, s.country_code, s.num_trans, CAST(s.total_sum AS DECIMAL(22, 2)) AS total_sum, CAST(s.sum_7d AS DECIMAL(22, 2)) AS sum_7d,
       CASE WHEN b.sum_7d > 0 AND s.day >= (SELECT min(day) + 13 FROM days)
            THEN CAST(s.sum_7d AS DOUBLE) / CAST(b.sum_7d AS DOUBLE) - 1 END AS change_7d, s.buyers_28d
FROM sums s LEFT JOIN sums b ON b.day = s.day - 7 AND b.country_code IS NOT DISTINCT FROM s.country_code
"""
