"""Text renderings of the reporting jobs, in the layouts consumers parse.

Each function returns a single ``line`` column; the ordered ones are sorted
by their key text in byte order (so ``10`` comes before ``2`` and ``null``
after the digits). ``activity`` is as in ``plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans import reports
from tillroll.sinks.text import delimited_lines, keyed_lines, tuple_keyed_lines
from tillroll.functions.text import text_or_empty


def names_in_age_range_report(customers: DataFrame, low: int = 20, high: int = 50) -> DataFrame:
    """One line per selected customer: the stored name (null as an empty line), in byte order."""
    names = reports.customers_in_age_range(customers, low, high)
    return names.select(text_or_empty("name").alias("line")).orderBy("line")


def customer_totals_report(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    df = reports.customer_totals(customers, trans, activity=activity)
    return keyed_lines(df, ["cid"], ["name", "num_trans", "total_sum"])


def customer_profile_report(
    customers: DataFrame, trans: DataFrame, empty_min_items: int = 11, activity: DataFrame | None = None
) -> DataFrame:
    """Profile lines; a customer without any item count shows ``empty_min_items``."""
    df = reports.customer_profile(customers, trans, activity=activity)
    items = F.coalesce(F.col("min_items"), F.lit(empty_min_items)).cast("string")
    return keyed_lines(
        df, ["cid"], ["name", "salary", "num_trans", "total_sum", "min_items"], overrides={"min_items": items}
    )


def country_stats_report(customers: DataFrame, trans: DataFrame) -> DataFrame:
    df = reports.country_stats(customers, trans)
    return keyed_lines(df, ["country_code"], ["num_customers", "min_total", "max_total"])


def age_gender_report(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Band and gender joined by four spaces as the key, then avg, min and max."""
    df = reports.age_gender_stats(customers, trans, activity=activity)
    return keyed_lines(df, ["age_range", "gender"], ["avg_total", "min_total", "max_total"], key_joiner="    ")


def least_active_report(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    return delimited_lines(reports.least_active_customer(customers, trans, activity=activity), ["name", "num_trans"])


def active_profile_report(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    df = reports.active_customer_profile(customers, trans, activity=activity)
    return tuple_keyed_lines(df, ["cid", "name", "salary"], ["num_trans", "total_sum", "min_items"])


def outlier_countries_report(customers: DataFrame, low: int = 2000, high: int = 5000) -> DataFrame:
    return delimited_lines(reports.outlier_countries(customers, low, high), ["country_code"])


def gender_age_report(customers: DataFrame, trans: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    df = reports.gender_age_stats(customers, trans, activity=activity)
    return tuple_keyed_lines(df, ["gender", "age_range"], ["min_total", "max_total", "avg_total"])


# DuckDB statements stating the same lines (order aside).
_T = "COALESCE(CAST({} AS VARCHAR), '')"


def _keyed_sql(source: str, key: str, values: list[str]) -> str:
    vals = " || '   ' || ".join(_T.format(v) for v in values)
    return f"SELECT {key} || chr(9) || {vals} AS line FROM ({source})"


NAMES_IN_AGE_RANGE_REPORT_SQL = (
    f"SELECT COALESCE(name, '') AS line FROM ({reports.CUSTOMERS_IN_AGE_RANGE_SQL})"
)
CUSTOMER_TOTALS_REPORT_SQL = _keyed_sql(
    reports.CUSTOMER_TOTALS_SQL, "COALESCE(CAST(cid AS VARCHAR), 'null')", ["name", "num_trans", "total_sum"]
)
CUSTOMER_PROFILE_REPORT_SQL = _keyed_sql(
    reports.CUSTOMER_PROFILE_SQL,
    "COALESCE(CAST(cid AS VARCHAR), 'null')",
    ["name", "salary", "num_trans", "total_sum", "COALESCE(min_items, 11)"],
)
COUNTRY_STATS_REPORT_SQL = _keyed_sql(
    reports.COUNTRY_STATS_SQL, "COALESCE(CAST(country_code AS VARCHAR), 'null')",
    ["num_customers", "min_total", "max_total"],
)
AGE_GENDER_REPORT_SQL = _keyed_sql(
    reports.AGE_GENDER_STATS_SQL,
    "COALESCE(age_range, 'null') || '    ' || COALESCE(gender, 'null')",
    ["avg_total", "min_total", "max_total"],
)
LEAST_ACTIVE_REPORT_SQL = (
    f"SELECT COALESCE(name, '') || ',' || CAST(num_trans AS VARCHAR) AS line "
    f"FROM ({reports.LEAST_ACTIVE_CUSTOMER_SQL})"
)
ACTIVE_PROFILE_REPORT_SQL = (
    "SELECT '(' || " + " || ',' || ".join(_T.format(c) for c in ["cid", "name", "salary"]) + " || ')' || ',' || "
    + " || ',' || ".join(_T.format(c) for c in ["num_trans", "total_sum", "min_items"])
    + f" AS line FROM ({reports.ACTIVE_CUSTOMER_PROFILE_SQL})"
)
OUTLIER_COUNTRIES_REPORT_SQL = f"SELECT {_T.format('country_code')} AS line FROM ({reports.OUTLIER_COUNTRIES_SQL})"
GENDER_AGE_REPORT_SQL = (
    "SELECT '(' || " + " || ',' || ".join(_T.format(c) for c in ["gender", "age_range"]) + " || ')' || ',' || "
    + " || ',' || ".join(_T.format(c) for c in ["min_total", "max_total", "avg_total"])
    + f" AS line FROM ({reports.GENDER_AGE_STATS_SQL})"
)
