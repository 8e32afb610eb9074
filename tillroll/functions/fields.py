"""Positional fields of raw comma-delimited lines, and strict number rules.

A landed line is split on every comma with no quoting, after removing one
trailing carriage return. Numbers are accepted only in their plain form:
optional sign and ASCII digits (money: plus an optional point and one or
two decimals), with surrounding spaces and tabs ignored. Anything else,
including a value that overflows its type, does not parse.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the very end of the text: Java's $ would also match before
# a final line terminator, accepting a field such as "12\r" as a number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
BLANK_PATTERN = r"^[ \t\r]*\z"
_EDGE_SPACE = r"^[ \t]+|[ \t]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return, if it has one."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column | str) -> Column:
    """Empty or only spaces, tabs and carriage returns."""
    return _col(line).rlike(BLANK_PATTERN)


def split_fields(line: Column | str) -> Column:
    """All comma-separated fields of a line (trailing empty fields kept)."""
    return F.split(strip_one_cr(line), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, null when the line is too short."""
    return F.get(fields, index)


def empty_as_null(value: Column) -> Column:
    return F.when(value != "", value)


def _number_text(value: Column) -> Column:
    return F.regexp_replace(value, _EDGE_SPACE, "")


def valid_number(value: Column, money: bool = False) -> Column:
    """True when the field's text is a number of the accepted form.

    Range is checked separately by the typed parse (overflow gives null).
    """
    return _number_text(value).rlike(MONEY_PATTERN if money else INTEGER_PATTERN)


def parse_number(value: Column, spark_type: str, money: bool = False) -> Column:
    """Lenient typed value of a field: null when empty, malformed or out of range."""
    text = _number_text(value)
    return F.when(valid_number(value, money), text.try_cast(spark_type))


def number_ok(value: Column, spark_type: str, money: bool = False) -> Column:
    """Strict check of a present field: well-formed and within range."""
    return parse_number(value, spark_type, money).isNotNull()
