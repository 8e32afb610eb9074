"""Plain text report layouts and the writer that puts them in a folder.

Three layouts are used by downstream readers:

* keyed report: key text, a tab, then the values joined by three spaces
  (``1<TAB>Ada Alpha   2   20.01``); a null key prints as ``null``;
* delimited: values joined by commas, no header, quoting or escaping;
* tuple-keyed: the grouping key printed as ``(a,b)`` followed by the values,
  comma-delimited.

Null values print as empty text, money with exactly two decimals, doubles in
their shortest form with no exponent. Lines are written with the text
writer, one line per row; an existing output folder is an error unless
overwriting is requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillroll.functions.text import double_text, joined, key_text, text_or_empty, tuple_text

KEY_SEPARATOR = "\t"
VALUE_SEPARATOR = "   "


def render(df: DataFrame, name: str) -> Column:
    """Report text of one column: null as empty text, doubles without exponent."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.coalesce(double_text(F.col(name)), F.lit(""))
    return text_or_empty(name)


def keyed_lines(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    key_joiner: str = "    ",
    null_key: str = "null",
    ordered: bool = True,
    overrides: dict[str, Column] | None = None,
) -> DataFrame:
    """Keyed report lines, ordered by the key text in byte order when ``ordered``."""
    overrides = overrides or {}
    key = joined(key_joiner, *[key_text(k, null_key) for k in keys])
    vals = [overrides.get(v, render(df, v)) for v in values]
    lines = df.select(key.alias("_key"), F.concat(key, F.lit(KEY_SEPARATOR), joined(VALUE_SEPARATOR, *vals)).alias("line"))
    if ordered:
        lines = lines.orderBy("_key")
    return lines.select("line")


def delimited_lines(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Comma-joined values, nulls as empty text."""
    return df.select(joined(",", *[render(df, v) for v in values]).alias("line"))


def tuple_keyed_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``(k1,k2,...)`` followed by the comma-joined values."""
    key = tuple_text(*[render(df, k) for k in keys])
    return df.select(joined(",", key, *[render(df, v) for v in values]).alias("line"))


def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write the ``line`` column as plain text files into the folder ``path``.

    Refuses an existing folder unless ``overwrite``; row order within and
    across the part files follows the DataFrame's order.
    """
    lines.select("line").write.mode("overwrite" if overwrite else "errorifexists").text(path)


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a result as a Parquet table folder."""
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
