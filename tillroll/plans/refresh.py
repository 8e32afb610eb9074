"""Bringing register and log up to date, with all nine text reports from that one state.

A refresh writes everything into a new folder of its own under ``home``:

``quarantine/<feed>``  the lines a strict read rejects, with the reason
``register``, ``log``  the updated tables
``reports/<name>``     each report as plain text lines

Only then does the folder's name go into the list of finished refreshes, in one
step. Readers take the last one listed, so they always find a complete set,
whatever happens to a refresh under way. Older folders stay until the store's own rules delete them.
"""

from __future__ import annotations

import functools
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.activity import customer_activity
from tillroll.operators.dedup import dedup_transactions
from tillroll.operators.lines import CHANGE_CARRY, CUSTOMER_LAYOUT, quarantine_customer_lines, quarantine_lines, quarantine_trans_lines
from tillroll.operators.storage import stored
from tillroll.plans import text_reports
from tillroll.plans.history import REGISTER_HISTORY_SQL, current_customers
from tillroll.plans.landing import INGEST_TRANS_LINES_SQL, ingest_trans_lines, unseen_transactions
from tillroll.sinks.text import write_lines

# Reports of the register alone, of register and log, and of the register and what the log says of each customer.
_REGISTER_REPORTS = {
    "names_in_age_range_report": text_reports.names_in_age_range_report,
    "outlier_countries_report": text_reports.outlier_countries_report,
}
_LOG_REPORTS = {
    "country_stats_report": text_reports.country_stats_report,
}
_ACTIVITY_REPORTS = {
    "customer_totals_report": text_reports.customer_totals_report,
    "customer_profile_report": lambda register, log, activity: text_reports.customer_profile_report(register, log, activity=activity),
    "age_gender_report": text_reports.age_gender_report,
    "least_active_report": text_reports.least_active_report,
    "active_profile_report": text_reports.active_profile_report,
    "gender_age_report": text_reports.gender_age_report,
}
REPORTS = (*_REGISTER_REPORTS, *_LOG_REPORTS, *_ACTIVITY_REPORTS)

_FINISHED = "finished"
_FINISHED_SCHEMA = "number long, folder string"


def _last_finished(spark: SparkSession, home: str) -> tuple[int, str | None]:
    """Number and folder of the latest finished refresh; (0, None) before the first."""
    try:
        finished = spark.read.schema(_FINISHED_SCHEMA).parquet(f"{home}/{_FINISHED}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    last = finished.agg(F.max(F.struct("number", "folder")).alias("last")).first().last
    return (last.number, last.folder) if last else (0, None)


def refresh_all_reports(
    home: str, customers: DataFrame, trans_log: DataFrame, customer_lines: DataFrame, customer_changes: DataFrame, trans_lines: DataFrame
) -> None:
    """Write tables and reports as of everything that landed, and show them to readers of ``home``.

    ``customers`` and ``trans_log`` may be the tables of the refresh before (see
    ``refreshed_tables``). Lines that it has taken in already then change nothing.
    One refresh at a time may run in a ``home``.
    """
    spark = customers.sparkSession
    number, _ = _last_finished(spark, home)
    name = f"refresh-{uuid.uuid4().hex}"
    folder = f"{home}/{name}"

    quarantine_trans_lines(trans_lines).write.parquet(f"{folder}/quarantine/transactions")
    quarantine_customer_lines(customer_lines).write.parquet(f"{folder}/quarantine/customers")
    quarantine_lines(customer_changes, CUSTOMER_LAYOUT, CHANGE_CARRY).write.parquet(f"{folder}/quarantine/changes")

    current_customers(customers, customer_lines, customer_changes).write.parquet(f"{folder}/register")
    # Looked at twice, for its tids and for its rows; stored, so that the feed is parsed once for both.
    landed = stored(ingest_trans_lines(trans_lines), "landed_transactions")
    new_rows = unseen_transactions(trans_log, landed)
    dedup_transactions(trans_log).unionByName(new_rows).write.parquet(f"{folder}/log")

    register = spark.read.schema(customers.schema).parquet(f"{folder}/register")
    log = spark.read.schema(trans_log.schema).parquet(f"{folder}/log")
    for report, lines in _REGISTER_REPORTS.items():
        write_lines(lines(register), f"{folder}/reports/{report}")
    for report, lines in _LOG_REPORTS.items():
        write_lines(lines(register, log), f"{folder}/reports/{report}")
    # One row per customer, from one pass over the log for all reports that need it.
    activity = stored(customer_activity(log, with_cid_only=False), "customer_activity")
    for report, lines in _ACTIVITY_REPORTS.items():
        write_lines(lines(register, log, activity), f"{folder}/reports/{report}")
    finished = spark.createDataFrame([(number + 1, name)], _FINISHED_SCHEMA)
    finished.coalesce(1).write.mode("append").parquet(f"{home}/{_FINISHED}")


def _last_folder(spark: SparkSession, home: str) -> str:
    _, name = _last_finished(spark, home)
    if name is None:
        raise FileNotFoundError(f"no refresh has finished in {home}")
    return f"{home}/{name}"


def refreshed_tables(spark: SparkSession, home: str) -> tuple[DataFrame, DataFrame]:
    """Register and log of the latest finished refresh."""
    folder = _last_folder(spark, home)
    return spark.read.parquet(f"{folder}/register"), spark.read.parquet(f"{folder}/log")


def refreshed_reports(spark: SparkSession, home: str) -> DataFrame:
    """(report, line): the nine reports of the latest finished refresh."""
    folder = _last_folder(spark, home)
    # Names may hold carriage returns, which are no ends of lines here.
    texts = [
        spark.read.option("lineSep", "\n").text(f"{folder}/reports/{name}").select(F.lit(name).alias("report"), F.col("value").alias("line"))
        for name in REPORTS
    ]
    return functools.reduce(DataFrame.unionAll, texts)


# DuckDB statement stating the same lines (tests compare them).
def _of_current_tables(report_sql: str) -> str:
    sql = re.sub(r"\bFROM customers\b", "FROM current_register", report_sql)
    return re.sub(r"\bFROM trans_log\b", "FROM current_log", sql)


REFRESH_ALL_REPORTS_SQL = f"""
WITH current_register AS MATERIALIZED (
  SELECT cid, name, age, gender, country_code, salary FROM ({REGISTER_HISTORY_SQL}) WHERE is_current),
current_log AS MATERIALIZED (
  SELECT DISTINCT * FROM trans_log
  UNION ALL SELECT * FROM ({INGEST_TRANS_LINES_SQL}) WHERE tid NOT IN (SELECT tid FROM trans_log))
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, line FROM ({_of_current_tables(getattr(text_reports, name.upper() + '_SQL'))})" for name in REPORTS
)
