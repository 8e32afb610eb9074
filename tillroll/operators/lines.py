"""Raw landed lines: splitting, lenient parsing and strict validation.

Lines are headerless ``a,b,c`` text with no quoting. One trailing carriage
return is removed, then the line is split on every comma. The lenient parse
turns anything malformed into nulls; the strict check lists every line a
strict reader would reject, with the first reason that applies:

``blank``        empty or only spaces, tabs and carriage returns
``field_count``  not exactly the declared number of fields
``missing_id``   the id field is empty
``bad_number``   a non-empty numeric field that is malformed or out of range

Everything is a column expression over the line, so parsing runs in the
scan's code-generated stage with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import (
    empty_as_null,
    field,
    is_blank,
    number_ok,
    parse_number,
    split_fields,
    strip_one_cr,
)


@dataclass(frozen=True)
class LineLayout:
    """Positional layout of a raw line: (name, spark type or None for text, money?)."""

    fields: tuple[tuple[str, str | None, bool], ...]

    @property
    def width(self) -> int:
        return len(self.fields)

    @property
    def id_field(self) -> str:
        return self.fields[0][0]


CUSTOMER_LAYOUT = LineLayout(
    (
        ("cid", "bigint", False),
        ("name", None, False),
        ("age", "int", False),
        ("gender", None, False),
        ("country_code", "int", False),
        ("salary", "decimal(12,2)", True),
    )
)

TRANSACTION_LAYOUT = LineLayout(
    (
        ("tid", "bigint", False),
        ("cid", "bigint", False),
        ("trans_total", "decimal(12,2)", True),
        ("trans_num_items", "int", False),
        ("transdesc", None, False),
    )
)


def _parsed_columns(fields: Column, layout: LineLayout) -> list[Column]:
    out = []
    for i, (name, spark_type, money) in enumerate(layout.fields):
        raw = empty_as_null(field(fields, i))
        value = raw if spark_type is None else parse_number(raw, spark_type, money)
        out.append(value.alias(name))
    return out


def parse_lines(lines: DataFrame, layout: LineLayout, carry: tuple[str, ...]) -> DataFrame:
    """Lenient typed rows of the non-blank lines; ``carry`` columns are copied."""
    fields = split_fields("line")
    return lines.where(~is_blank("line")).select(*carry, *_parsed_columns(fields, layout))


def rejection_reason(layout: LineLayout) -> Column:
    """First reason a strict reader rejects ``line``, or null for a good line."""
    fields = split_fields("line")
    present = [field(fields, i) for i in range(layout.width)]
    numbers_bad = F.lit(False)
    for i, (_, spark_type, money) in enumerate(layout.fields):
        if spark_type is not None:
            value = present[i]
            numbers_bad = numbers_bad | ((value != "") & ~number_ok(value, spark_type, money))
    return (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.size(fields) != layout.width, F.lit("field_count"))
        .when(present[0] == "", F.lit("missing_id"))
        .when(numbers_bad, F.lit("bad_number"))
    )


def quarantine_lines(lines: DataFrame, layout: LineLayout, carry: tuple[str, ...]) -> DataFrame:
    """Every line a strict read rejects, unchanged, with its reason."""
    return (
        lines.select(*carry, "line", rejection_reason(layout).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def good_lines(lines: DataFrame, layout: LineLayout, carry: tuple[str, ...]) -> DataFrame:
    """Typed rows of the lines a strict read accepts."""
    accepted = lines.where(rejection_reason(layout).isNull())
    return parse_lines(accepted, layout, carry)


CUSTOMER_CARRY = ("file_name", "line_no")
CHANGE_CARRY = ("file_name", "line_no", "loaded_at", "entered_at")
TRANSACTION_CARRY = ("file_name", "line_no", "loaded_at")


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, CUSTOMER_LAYOUT, CUSTOMER_CARRY)


def parse_trans_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, TRANSACTION_LAYOUT, TRANSACTION_CARRY)


def quarantine_customer_lines(lines: DataFrame) -> DataFrame:
    return quarantine_lines(lines, CUSTOMER_LAYOUT, CUSTOMER_CARRY)


def quarantine_trans_lines(lines: DataFrame) -> DataFrame:
    return quarantine_lines(lines, TRANSACTION_LAYOUT, TRANSACTION_CARRY)


def good_customer_lines(lines: DataFrame) -> DataFrame:
    return good_lines(lines, CUSTOMER_LAYOUT, CUSTOMER_CARRY)


def good_customer_changes(changes: DataFrame) -> DataFrame:
    return good_lines(changes, CUSTOMER_LAYOUT, CHANGE_CARRY)


def good_trans_lines(lines: DataFrame) -> DataFrame:
    return good_lines(lines, TRANSACTION_LAYOUT, TRANSACTION_CARRY)


def line_fields(lines: DataFrame) -> DataFrame:
    """One row per positional text field of every line (blank lines included).

    Joining a line's fields in position order with commas restores the line
    without its trailing carriage return.
    """
    return lines.select(
        "file_name",
        "line_no",
        F.posexplode(F.split(strip_one_cr("line"), ",", -1)).alias("position", "field"),
    )


def feed_shard(file_name: Column | str) -> Column:
    """Feed shard of a landed file: text between 'tx-' and the next '-' of its last path segment."""
    file_name = F.col(file_name) if isinstance(file_name, str) else file_name
    last = F.substring_index(file_name, "/", -1)
    return F.regexp_extract(last, r"tx-([^-]*)-", 1)


# DuckDB statements stating the same results, generated from the layouts.
_SQL_EDGE = "'^[ \\t]+|[ \\t]+$'"


def _sql_split(table: str) -> str:
    return (
        f"WITH s AS (SELECT *, string_split(CASE WHEN suffix(line, chr(13)) "
        f"THEN left(line, length(line) - 1) ELSE line END, ',') AS f FROM {table})\n"
    )


def _sql_number(i: int, spark_type: str, money: bool) -> str:
    text = f"regexp_replace(f[{i + 1}], {_SQL_EDGE}, '', 'g')"
    pattern = "'[+-]?[0-9]+([.][0-9]{1,2})?'" if money else "'[+-]?[0-9]+'"
    sql_type = {"bigint": "BIGINT", "int": "INTEGER"}.get(spark_type, "DECIMAL(12,2)")
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN TRY_CAST({text} AS {sql_type}) END"


def _sql_parsed(layout: LineLayout) -> str:
    cols = []
    for i, (name, spark_type, money) in enumerate(layout.fields):
        value = f"NULLIF(f[{i + 1}], '')" if spark_type is None else _sql_number(i, spark_type, money)
        cols.append(f"{value} AS {name}")
    return ", ".join(cols)


def _sql_reason(layout: LineLayout) -> str:
    bad = " OR ".join(
        f"(f[{i + 1}] <> '' AND ({_sql_number(i, t, m)}) IS NULL)"
        for i, (_, t, m) in enumerate(layout.fields)
        if t is not None
    )
    return (
        "CASE WHEN regexp_full_match(line, '[ \\t\\r]*') THEN 'blank' "
        f"WHEN len(f) <> {layout.width} THEN 'field_count' "
        "WHEN f[1] = '' THEN 'missing_id' "
        f"WHEN {bad} THEN 'bad_number' END"
    )


PARSE_CUSTOMER_LINES_SQL = (
    _sql_split("customer_lines")
    + f"SELECT file_name, line_no, {_sql_parsed(CUSTOMER_LAYOUT)} FROM s "
    "WHERE NOT regexp_full_match(line, '[ \\t\\r]*')"
)
PARSE_TRANS_LINES_SQL = (
    _sql_split("trans_lines")
    + f"SELECT file_name, line_no, loaded_at, {_sql_parsed(TRANSACTION_LAYOUT)} FROM s "
    "WHERE NOT regexp_full_match(line, '[ \\t\\r]*')"
)
QUARANTINE_CUSTOMER_LINES_SQL = (
    _sql_split("customer_lines")
    + f"SELECT * FROM (SELECT file_name, line_no, line, {_sql_reason(CUSTOMER_LAYOUT)} AS reason FROM s) "
    "WHERE reason IS NOT NULL"
)
QUARANTINE_TRANS_LINES_SQL = (
    _sql_split("trans_lines")
    + f"SELECT * FROM (SELECT file_name, line_no, loaded_at, line, "
    f"{_sql_reason(TRANSACTION_LAYOUT)} AS reason FROM s) WHERE reason IS NOT NULL"
)
GOOD_TRANS_LINES_SQL = (
    _sql_split("trans_lines")
    + f"SELECT file_name, line_no, loaded_at, {_sql_parsed(TRANSACTION_LAYOUT)} FROM s "
    f"WHERE ({_sql_reason(TRANSACTION_LAYOUT)}) IS NULL"
)
GOOD_CUSTOMER_LINES_SQL = (
    _sql_split("customer_lines")
    + f"SELECT file_name, line_no, {_sql_parsed(CUSTOMER_LAYOUT)} FROM s "
    f"WHERE ({_sql_reason(CUSTOMER_LAYOUT)}) IS NULL"
)
GOOD_CUSTOMER_CHANGES_SQL = (
    _sql_split("customer_changes")
    + f"SELECT file_name, line_no, loaded_at, entered_at, {_sql_parsed(CUSTOMER_LAYOUT)} FROM s "
    f"WHERE ({_sql_reason(CUSTOMER_LAYOUT)}) IS NULL"
)
LINE_FIELDS_SQL = (
    "SELECT file_name, line_no, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position, "
    "unnest(f) AS field FROM (SELECT file_name, line_no, string_split(CASE WHEN suffix(line, chr(13)) "
    "THEN left(line, length(line) - 1) ELSE line END, ',') AS f FROM trans_lines)"
)
