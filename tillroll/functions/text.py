"""Rendering values as report text.

Report lines are built as one string column and written with the plain text
writer, because the CSV writer trims and quotes values and ``concat_ws``
silently drops nulls (which would shift later fields).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(value: Column | str) -> Column:
    """Plain decimal text: every digit of the scale, a point, no grouping,
    a leading '-' when negative. Null stays null."""
    return _col(value).cast("string")


def double_text(value: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, with at
    least one digit after the point and never an exponent (10.005, 500.0).

    Spark prints doubles like Java: plain between 1e-3 and 1e7, otherwise
    as ``d.dddE±x``; the latter is expanded here by moving the point.
    """
    raw = _col(value).cast("string")
    sign = F.regexp_extract(raw, _SCIENTIFIC, 1)
    lead = F.regexp_extract(raw, _SCIENTIFIC, 2)
    frac = F.regexp_extract(raw, _SCIENTIFIC, 3)
    exp = F.regexp_extract(raw, _SCIENTIFIC, 4)
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    e = F.when(exp == "", F.lit(0)).otherwise(exp.cast("int"))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    int_len = e + 1
    padded = F.concat(digits, F.repeat(F.lit("0"), F.greatest(int_len - F.length(digits), F.lit(0))))
    rest = padded.substr(int_len + 1, F.length(padded))
    large = F.concat(
        sign,
        padded.substr(F.lit(1), int_len),
        F.lit("."),
        F.when(rest == "", F.lit("0")).otherwise(rest),
    )
    return F.when(~raw.rlike(_SCIENTIFIC), raw).when(e < 0, small).otherwise(large)


def text_or_empty(value: Column | str) -> Column:
    """Text of a value, with null printed as empty text."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))


def key_text(value: Column | str, null_text: str = "null") -> Column:
    """Text of a report key, with null printed as ``null_text``."""
    return F.coalesce(_col(value).cast("string"), F.lit(null_text))


def joined(separator: str, *texts: Column) -> Column:
    """Join texts that are already non-null; nulls must be rendered first."""
    return F.concat_ws(separator, *texts)


def tuple_text(*texts: Column) -> Column:
    """A parenthesised, comma-joined tuple such as ``(Male,[20,30))``."""
    return F.concat(F.lit("("), F.concat_ws(",", *texts), F.lit(")"))
