"""Measures that aggregate either movement rows or a pre-aggregated grain.

A grain table (see ``operators.grain``) holds one row per combination of its
keys with the measures ``flights``, ``pax_sum``, ``pax_n``, ``passengers_sum``
and ``passengers_n``. The functions here build the same aggregate over either
input, so an operator written once can read the movement table or roll up from
the much smaller grain: a count of rows becomes a sum of ``flights``, a sum of
PAX a sum of partial sums, and a mean the ratio of summed sums and counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAIN_MEASURES = ("flights", "pax_sum", "pax_n", "passengers_sum", "passengers_n")


def is_grain(df: DataFrame) -> bool:
    return all(c in df.columns for c in GRAIN_MEASURES)


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def flights(df: DataFrame) -> Column:
    """Movements (rows)."""
    return F.coalesce(F.sum("flights"), _zero()) if is_grain(df) else F.count(F.lit(1))


def flights_where(df: DataFrame, condition: Column) -> Column:
    """Movements for which ``condition`` holds (0 when none)."""
    if is_grain(df):
        return F.coalesce(F.sum(F.when(condition, F.col("flights"))), _zero())
    return F.count(F.when(condition, F.lit(1)))


def pax_total(df: DataFrame) -> Column:
    """Sum of non-null PAX, 0.0 when none."""
    return F.coalesce(F.sum("pax_sum" if is_grain(df) else "pax"), F.lit(0.0))


def pax_mean(df: DataFrame) -> Column:
    """Mean of non-null PAX, null when none."""
    if is_grain(df):
        n = F.sum("pax_n")
        return F.when(n > 0, F.sum("pax_sum") / n)
    return F.avg("pax")


def passengers_total(df: DataFrame) -> Column:
    """Sum of non-null Pasajeros, 0 when none."""
    return F.coalesce(F.sum("passengers_sum" if is_grain(df) else "passengers"), _zero())


def passengers_mean(df: DataFrame) -> Column:
    """Mean of non-null Pasajeros, null when none."""
    if is_grain(df):
        n = F.sum("passengers_n")
        return F.when(n > 0, F.sum("passengers_sum") / n)
    return F.avg("passengers")
