"""Column expressions for periods, rounding and display texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c) -> Column:
    """Sum of non-null values, 0 when there are none."""
    c = _col(c)
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def sum0_double(c) -> Column:
    """Sum of non-null double values, 0.0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def count_where(condition: Column) -> Column:
    """Number of rows for which ``condition`` is true (0 for an empty group)."""
    return F.count(F.when(condition, F.lit(1)))


def month_label(date) -> Column:
    """``yyyy-MM`` text of a date, null for null."""
    return F.date_format(_col(date), "yyyy-MM")


def month_start(date) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def round2(x) -> Column:
    """Two decimals with halves to even on the scaled value: rint(x * 100) / 100."""
    return F.rint(_col(x) * 100) / 100


def format_total(x) -> Column:
    """Thousands separators and the shortest decimal digits, whole values keep '.0'.

    1234.0 gives '1,234.0' and 1234.5 gives '1,234.5'.
    """
    return F.call_function("format_number", _col(x), F.lit("#,##0.0###################"))


def format_two_decimals(x) -> Column:
    """Exactly two decimals of the exact binary value, no separators (1.015 gives '1.01')."""
    return F.call_function("format_number", _col(x), F.lit("0.00"))


def shortest_decimal(x) -> Column:
    """Shortest decimal digits without separators, whole values keep '.0' (490 gives '490.0')."""
    return F.call_function("format_number", _col(x), F.lit("0.0###################"))
