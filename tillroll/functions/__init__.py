"""Scalar column expressions used across the jobs."""

from tillroll.functions.dates import file_day, file_day_text, month_start, till_group
from tillroll.functions.parsing import (
    UNICODE_WHITESPACE,
    missing_to_null,
    parse_customer_id,
    parse_day_first_timestamp,
    parse_price,
    parse_whole_number,
    strip_whitespace,
)

__all__ = [
    "UNICODE_WHITESPACE",
    "file_day",
    "file_day_text",
    "missing_to_null",
    "month_start",
    "parse_customer_id",
    "parse_day_first_timestamp",
    "parse_price",
    "parse_whole_number",
    "strip_whitespace",
    "till_group",
]
