"""Readers for the register, the log and the raw landed lines."""

from tillroll.sources.tables import (
    read_customer_lines,
    read_customers,
    read_trans_lines,
    read_trans_log,
    table_path,
)

__all__ = [
    "read_customer_lines",
    "read_customers",
    "read_trans_lines",
    "read_trans_log",
    "table_path",
]
