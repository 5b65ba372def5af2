"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int, rows: int | None = None, keep: bool = False) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged.

    ``rows`` is a known upper bound on the row count (for example the count of
    the table ``df`` is derived from); without it the rows are counted. Above
    the bound the join falls back to Spark's own choice: a shuffled join, with
    adaptive execution splitting skewed partitions. The hint survives later
    projections and filters, so callers decide once where the table is built.

    With ``keep``, the rows themselves are fetched in place of the count, and used by
    every join: for a small table whose making reads a large one.
    """
    if keep:
        fetched = df.limit(max_rows + 1).toArrow()
        rows = fetched.num_rows
        df = df.sparkSession.createDataFrame(fetched) if rows <= max_rows else df
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df
