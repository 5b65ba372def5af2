"""The daily movement grain that page aggregates roll up from.

One row per (dataset, flight_date, airport, airline, movement_type) with the
movements and the partial sums and counts of both passenger measures; null
keys are kept as their own groups, so every breakdown, null-key rules
included, can be computed from it exactly. Its size is bounded by the number
of days, airports, airlines and movement types, not by the number of
movements, so at scale it is a small fraction of the movement table and many
tables can be derived from one pass over the movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAIN_KEYS = ("dataset", "flight_date", "airport", "airline", "movement_type")


def movement_grain(movements: DataFrame) -> DataFrame:
    """Aggregate movements to the daily grain (partial aggregation on the map side)."""
    return movements.groupBy(*GRAIN_KEYS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("pax").alias("pax_sum"),
        F.count("pax").alias("pax_n"),
        F.sum("passengers").alias("passengers_sum"),
        F.count("passengers").alias("passengers_n"),
    )
