"""Column expressions used across the library.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Spark can push them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, an optional point followed by
# digits, and an optional exponent.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Month-day-year with one or two digit month and day and a four digit year.
MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"

# A key made only of digits.
DIGITS_PATTERN = r"^[0-9]+$"

_INF = float("inf")


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is non-NULL, not NaN and not infinite.

    Works for integer and floating columns; never NULL itself.
    """
    x = as_column(c).cast("double")
    return F.coalesce(F.abs(x) < F.lit(_INF), F.lit(False))


def all_finite(cols: Iterable[str]) -> Column:
    """True when every listed column is finite (see ``is_finite``)."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & is_finite(name)
    return cond


def is_binary_label(c: str | Column) -> Column:
    """True when the label is exactly 0 or 1; NULL and other values are False."""
    return F.coalesce(as_column(c).isin(0, 1), F.lit(False))


def parse_plain_double(c: str | Column) -> Column:
    """Text to double: trimmed plain decimals parse, 'NaN' is NaN, else NULL.

    Never raises, whatever the text ('x', '', '1,234.5', NULL).
    """
    s = F.trim(as_column(c))
    return (F.when(s == F.lit("NaN"), F.lit(float("nan")))
            .when(s.rlike(PLAIN_DECIMAL_PATTERN), s.try_cast("double")))


def parse_month_day_year(c: str | Column) -> Column:
    """Month-day-year text to a date, leniently.

    '02-03-2022' and '2-3-2022' both give 2022-02-03.  Impossible dates,
    other layouts (ISO included), spaces, empty text and NULL give NULL.
    """
    s = as_column(c)
    return F.when(s.rlike(MONTH_DAY_YEAR_PATTERN), F.try_to_date(s, "M-d-yyyy"))


def parse_digits_key(c: str | Column) -> Column:
    """Trimmed text of digits to a bigint (leading zeros drop), else NULL."""
    s = F.trim(as_column(c))
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast("bigint"))


def parse_yes_no(c: str | Column) -> Column:
    """'Y' / 'N' flag, trimmed and case-insensitive, to boolean; else NULL."""
    s = F.upper(F.trim(as_column(c)))
    return F.when(s == "Y", F.lit(True)).when(s == "N", F.lit(False))


def utc_date(ts: str | Column, session_time_zone: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(as_column(ts), session_time_zone))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(as_column(c), "month")
