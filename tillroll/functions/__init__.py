"""Column expressions shared by the jobs. All are built-in Spark functions,
so they run inside whole-stage code generation."""

from tillroll.functions.bands import AGE_BANDS, age_band
from tillroll.functions.numbers import rounded_mean, zero_if_null
from tillroll.functions.text import (
    decimal_text,
    double_text,
    joined,
    key_text,
    text_or_empty,
    tuple_text,
)

__all__ = [
    "AGE_BANDS",
    "age_band",
    "decimal_text",
    "double_text",
    "joined",
    "key_text",
    "rounded_mean",
    "text_or_empty",
    "tuple_text",
    "zero_if_null",
]
