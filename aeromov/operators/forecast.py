"""Forecasts of monthly traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR = 12


def _mean_of_year(counts: Column, first: Column) -> Column:
    """Mean of twelve months of ``counts``, where place 0 is the latest month, from ``first`` back."""
    return F.aggregate(F.slice(counts, first + 1, YEAR), F.lit(0).cast("bigint"), lambda total, n: total + n) / YEAR


def monthly_traffic_forecast(monthly: DataFrame, months: int = 6) -> DataFrame:
    """Expected movements per airport for the last ``months`` months and the ``months`` after them.

    ``monthly`` has ``airport``, ``month`` and ``flights``; a missing month counts as 0. An
    airport is expected to keep its mean of the last twelve known months, times the season:
    what the same month a year earlier was to those twelve months in the whole network.
    Single airports are too small to show a season of their own. The last months are held
    back: their forecasts know only the months before all of them, so that ``actual``
    tells how far to trust the later ones. ``year_before`` is the plain guess to compare with.

    One row per airport is shuffled, with its last months in an array.
    """
    if not 1 <= months <= YEAR:
        raise ValueError("months must be 1 to 12")
    latest = monthly.agg(F.max("month")).scalar()
    aged = monthly.select("airport", "flights", latest.alias("latest"), F.months_between(latest, "month").cast("int").alias("age"))
    of_age = lambda age: F.coalesce(F.sum(F.when(F.col("age") == age, F.col("flights"))), F.lit(0).cast("bigint"))
    counts = aged.groupBy("airport").agg(
        F.max("latest").alias("latest"), F.array(*map(of_age, range(months + YEAR))).alias("counts")
    )
    network = counts.agg(F.array(*[F.sum(F.get("counts", F.lit(age))) for age in range(months + YEAR)])).scalar()

    ahead = F.col("ahead")
    first_known = F.when(ahead > 0, 0).otherwise(months)
    season = F.try_divide(F.get("network", YEAR - ahead), _mean_of_year(F.col("network"), first_known))
    rows = counts.select("*", network.alias("network"), F.explode(F.sequence(F.lit(1 - months), F.lit(months))).alias("ahead"))
    return rows.select(
        "airport",
        F.add_months("latest", ahead).alias("month"),
        F.when(ahead <= 0, F.get("counts", -ahead)).alias("actual"),
        F.get("counts", YEAR - ahead).alias("year_before"),
        (_mean_of_year(F.col("counts"), first_known) * F.coalesce(season, F.lit(1.0))).alias("forecast"),
    )
