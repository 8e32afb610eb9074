"""Table maintenance jobs: the landing feeds applied to stored tables.

These are the batch counterparts of the streaming ingestion: each reads its
inputs from paths, writes its outputs to paths, and can be rerun on the same
input without changing the result.

* ``ingest_into_log`` quarantines bad transaction lines and appends the new
  rows to the log; tids already in the log are skipped, so a rerun appends
  nothing.
* ``upsert_register`` writes the register with the feed merged in to a new
  folder; the merge is deterministic, so a rerun writes the same rows.
* ``merge_totals`` updates stored per-customer totals with landed lines,
  counting each tid once across old and new data.
* ``write_deduplicated`` writes the log or the register without copies;
  ``write_bucketed_log`` stores the log bucketed by tid for shuffle-free
  deduplication in later jobs.

With ``strict=True`` a job fails when any input line is bad, after writing
the quarantine so the lines can be inspected.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.activity import per_customer_aggregate
from tillroll.operators.dedup import TRANSACTION_FACTS, dedup_customers, dedup_transactions
from tillroll.operators.lines import (
    good_customer_lines,
    good_trans_lines,
    quarantine_customer_lines,
    quarantine_trans_lines,
)
from tillroll.plans.landing import ingest_trans_lines, unseen_transactions, upsert_customer_register
from tillroll.session import checkpoint_root


class BadLinesError(RuntimeError):
    """Raised in strict mode when a feed holds lines a strict read rejects."""


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _quarantine(bad: DataFrame, path: str, strict: bool) -> int:
    """Add the bad lines that the quarantine at ``path`` lacks; return how many the feed has."""
    checkpoint_root(bad.sparkSession)
    bad = bad.checkpoint()
    count = bad.count()
    held = _existing(bad.sparkSession, path, bad.schema)
    new = bad if held is None else bad.join(held, ["file_name", "line_no"], "left_anti").select(*bad.columns).checkpoint()
    new.write.mode("append").parquet(path)
    if strict and count:
        raise BadLinesError(f"{count} bad lines; see {path}")
    return count


def ingest_into_log(
    spark: SparkSession, lines: DataFrame, log_path: str, quarantine_path: str, strict: bool = False
) -> int:
    """Append the new good rows of ``lines`` to the Parquet log at ``log_path``.

    Returns the number of rows appended. Rows whose tid the log already
    holds are skipped, so rerunning over the same files appends nothing.
    """
    _quarantine(quarantine_trans_lines(lines), quarantine_path, strict)
    new = ingest_trans_lines(lines)
    log = _existing(spark, log_path, schemas.TRANSACTIONS)
    if log is not None:
        new = unseen_transactions(log, new)
    staged = new.select(*schemas.TRANSACTIONS.fieldNames())
    # Materialise the rows to append (in the shared checkpoint folder) before
    # writing next to the data they were compared with.
    checkpoint_root(spark)
    staged = staged.checkpoint(eager=True)
    count = staged.count()
    if count:
        staged.write.mode("append").parquet(log_path)
    return count


def validate_lines(lines: DataFrame, kind: str, good_path: str, quarantine_path: str, strict: bool = False) -> int:
    """Write the lines a strict read rejects to ``quarantine_path`` (with the reason)
    and the others as typed rows to ``good_path``; ``kind`` is 'customer_lines' or
    'trans_lines'. In strict mode the run fails, after the quarantine is written,
    when any line is bad. Returns the number of bad lines."""
    if kind == "customer_lines":
        bad, good = quarantine_customer_lines(lines), good_customer_lines(lines)
    else:
        bad, good = quarantine_trans_lines(lines), good_trans_lines(lines)
    count = _quarantine(bad, quarantine_path, strict)
    good.write.mode("errorifexists").parquet(good_path)
    return count


def upsert_register(
    spark: SparkSession,
    register: DataFrame,
    lines: DataFrame,
    out_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> None:
    """Write the register with the good feed lines merged in to ``out_path``."""
    _quarantine(quarantine_customer_lines(lines), quarantine_path, strict)
    upsert_customer_register(register, lines).write.mode("errorifexists").parquet(out_path)


def merge_totals(
    spark: SparkSession, totals: DataFrame, log: DataFrame, lines: DataFrame, out_path: str
) -> None:
    """Write stored totals brought up to date with the landed lines.

    Customers with landed transactions are counted anew over the log and the
    lines it lacks; all other rows are copied. The result is therefore the same
    whether the lines are already in the log, in the totals, in both or in neither.
    """
    landed = ingest_trans_lines(lines)
    touched = landed.where("cid IS NOT NULL").select("cid").distinct()
    facts = log.select(*TRANSACTION_FACTS).unionByName(unseen_transactions(log, landed).select(*TRANSACTION_FACTS))
    renewed = per_customer_aggregate(facts.join(touched, "cid", "left_semi"))
    kept = totals.join(touched, "cid", "left_anti")
    kept.select(*renewed.columns).unionByName(renewed).write.mode("errorifexists").parquet(out_path)


def write_deduplicated(table: DataFrame, out_path: str, key: str) -> None:
    """Write ``table`` with one row per ``key`` ('tid' for the log, 'cid' for the register)."""
    deduped = dedup_transactions(table) if key == "tid" else dedup_customers(table)
    deduped.write.mode("errorifexists").parquet(out_path)


def write_bucketed_log(trans: DataFrame, table_name: str, path: str, buckets: int) -> None:
    """Store the deduplicated log as a catalog table bucketed and sorted by tid.

    Reading it back with ``spark.table(table_name)`` lets every per-customer
    job skip its largest shuffle: the deduplication on tid is satisfied by
    the bucket layout, and only pre-aggregated per-customer rows are
    exchanged. Choose ``buckets`` so that one bucket file is a few hundred MB.
    """
    (
        dedup_transactions(trans)
        .repartition(buckets, "tid")  # one file for each bucket
        .write.bucketBy(buckets, "tid")
        .sortBy("tid")
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(table_name)
    )


def stored_totals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("cid", "num_trans", F.col("total_sum").cast("decimal(22,2)"), "min_items")
