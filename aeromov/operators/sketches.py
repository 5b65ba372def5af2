"""Bounded-memory estimates for very large or streaming inputs.

Both use mergeable sketches that Spark aggregates partially on the map side:
every task keeps a sketch of bounded size per group, and sketches merge after
the shuffle. Memory therefore does not grow with the rows of a hot airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 14  # log2 of a distinct-count sketch's entries
DEFAULT_K = 10
# Items a frequent-items sketch tracks per group. While an airport has fewer
# distinct route ends than this, its counts are exact.
DEFAULT_TRACKED_ITEMS = 10_000


def approx_airport_airlines(recent: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct non-null airlines per reporting airport (HyperLogLog sketch).

    With the default size, estimates stay within 5% of the exact count, also for
    airports with few airlines.
    """
    return (
        recent.where(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("airline", sketch_size)).cast("double").alias("airlines_estimate"))
    )


def approx_top_routes(recent: DataFrame, k: int = DEFAULT_K, tracked_items: int = DEFAULT_TRACKED_ITEMS) -> DataFrame:
    """The k busiest route ends per reporting airport from a frequent-items sketch, in one pass."""
    top = (
        recent.where(F.col("airport").isNotNull() & F.col("other_airport").isNotNull())
        .groupBy("airport")
        .agg(F.call_function("approx_top_k", F.col("other_airport"), F.lit(int(k)), F.lit(int(tracked_items)))
             .alias("top"))
    )
    return top.select("airport", F.explode("top").alias("end")).select(
        "airport",
        F.col("end.item").alias("other_airport"),
        F.col("end.count").cast("double").alias("estimated_flights"),
    )
