"""Column expressions: finiteness checks and lenient parsers for partner text."""

from colsift.functions.columns import (
    all_finite,
    is_binary_label,
    is_finite,
    month_start,
    parse_digits_key,
    parse_month_day_year,
    parse_plain_double,
    parse_yes_no,
    utc_date,
)
