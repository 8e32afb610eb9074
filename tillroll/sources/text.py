"""Headerless comma-delimited text: the register and log as they are shipped.

Fields are split on every comma with no quoting or escaping, so edge
spaces, backslashes and brackets survive a write and a read. Empty fields
are null and blank lines are skipped. ``mode`` says what happens to a line with a
missing id, a malformed number or a wrong number of fields: ``FAILFAST`` (default)
ends the read with an error, whichever columns the query uses;
``PERMISSIVE`` turns bad fields into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fields import is_blank
from tillroll.operators.lines import CUSTOMER_LAYOUT, TRANSACTION_LAYOUT, LineLayout, parse_lines, rejection_reason


def scan_delimited(spark: SparkSession, path: str, layout: LineLayout, mode: str = "FAILFAST") -> DataFrame:
    """Typed rows of the text files under ``path``."""
    if mode not in ("FAILFAST", "PERMISSIVE"):
        raise ValueError(f"mode must be FAILFAST or PERMISSIVE, not {mode}")
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    if mode == "FAILFAST":
        # In a filter, since an unused column would be dropped together with its check.
        reason = rejection_reason(layout)
        error = F.raise_error(F.concat(F.lit("malformed line ("), reason, F.lit("): "), F.substring("line", 1, 200)))
        lines = lines.where(~is_blank("line")).where(F.when(reason.isNotNull(), error.cast("boolean")).otherwise(F.lit(True)))
    return parse_lines(lines, layout, ())


def scan_customers(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Typed customers from comma-delimited text files."""
    return scan_delimited(spark, path, CUSTOMER_LAYOUT, mode)


def scan_transactions(spark: SparkSession, path: str, mode: str = "FAILFAST") -> DataFrame:
    """Typed transactions from comma-delimited text files."""
    return scan_delimited(spark, path, TRANSACTION_LAYOUT, mode)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Untyped lines (column ``value``), for jobs that pick fields by position."""
    return spark.read.text(path)
