"""Route rankings and route tables.

Top-k per group is a count per (group, item) followed by ``row_number``
over the group with a ``<= k`` filter. Spark turns that filter into a
group limit applied before and after the window's shuffle, so every task keeps
at most k rows per group; the window never holds raw movement rows, only
aggregated (airport, route end) counts.

Names and positions come from the first-per-code directory table. It is
bounded by the directory file, and the catalog marks it for broadcast after
checking its size, so these joins never shuffle the movement side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromov.functions.formatting import count_where, month_label, sum0_double
from aeromov.operators.traffic import LANDING, TAKEOFF

DEFAULT_K = 10


def _ranked(counts: DataFrame, group: str, item: str, k: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc("flights"), F.asc(item))
    return counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def top_routes(recent: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent other ends per reporting airport, landings and take-offs together.

    Ranked by flights descending, then other_airport ascending.
    """
    counts = (
        recent.where(F.col("airport").isNotNull() & F.col("other_airport").isNotNull())
        .groupBy("airport", "other_airport").agg(F.count(F.lit(1)).alias("flights"))
    )
    return _ranked(counts, "airport", "other_airport", k).select("airport", "rank", "other_airport", "flights")


TOP_ROUTES_SQL = """
SELECT airport, rank, other_airport, flights FROM (
  SELECT airport, other_airport, count(*) AS flights,
         CAST(row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, other_airport) AS INTEGER) AS rank
  FROM R WHERE airport IS NOT NULL AND other_airport IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 10
"""


def airport_rank_by_month(recent: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k busiest reporting airports of every ``yyyy-MM`` month, ties by code."""
    counts = (
        recent.where(F.col("airport").isNotNull())
        .groupBy(month_label("flight_date").alias("month"), "airport").agg(F.count(F.lit(1)).alias("flights"))
    )
    return _ranked(counts, "month", "airport", k).select("month", "rank", "airport", "flights")


AIRPORT_RANK_BY_MONTH_SQL = """
SELECT month, rank, airport, flights FROM (
  SELECT strftime(flight_date, '%Y-%m') AS month, airport, count(*) AS flights,
         CAST(row_number() OVER (PARTITION BY strftime(flight_date, '%Y-%m') ORDER BY count(*) DESC, airport) AS INTEGER) AS rank
  FROM R WHERE airport IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 10
"""


def route_destinations(routes: DataFrame, first: DataFrame) -> DataFrame:
    """Name and position of each top route end; unknown ends keep null attributes."""
    ends = first.select(F.col("code").alias("other_airport"), F.col("name"), F.col("lat"), F.col("lon"))
    return routes.join(ends, "other_airport", "left").select(
        "airport", "rank", "other_airport", "flights", "name", "lat", "lon"
    )


ROUTE_DESTINATIONS_SQL = """
WITH t AS (
  SELECT airport, rank, other_airport, flights FROM (
    SELECT airport, other_airport, count(*) AS flights,
           CAST(row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, other_airport) AS INTEGER) AS rank
    FROM R WHERE airport IS NOT NULL AND other_airport IS NOT NULL GROUP BY 1, 2
  ) WHERE rank <= 10
)
SELECT t.airport, t.rank, t.other_airport, t.flights, f.name, f.lat, f.lon
FROM t LEFT JOIN FIRST f ON f.code = t.other_airport
"""


def route_markers(recent: DataFrame, first: DataFrame, destinations: DataFrame) -> DataFrame:
    """Map points per airport: the airport itself (rank 0) and its top route ends.

    One origin row per directory code that reports at least one recent
    movement, plus one row per route destination of such an airport.
    """
    reporting = recent.where(F.col("airport").isNotNull()).select("airport").distinct()
    origins = first.select(F.col("code").alias("airport"), "name", "lat", "lon")
    origin_rows = reporting.join(origins, "airport").select(
        "airport", F.lit("origin").alias("role"), F.lit(0).alias("rank"), F.col("airport").alias("code"),
        "name", "lat", "lon",
    )
    known = origins.select("airport")
    route_rows = destinations.join(known, "airport", "left_semi").select(
        "airport", F.lit("route").alias("role"), "rank", F.col("other_airport").alias("code"), "name", "lat", "lon",
    )
    return origin_rows.unionByName(route_rows)


ROUTE_MARKERS_SQL = """
WITH t AS (
  SELECT airport, rank, other_airport, flights FROM (
    SELECT airport, other_airport, count(*) AS flights,
           CAST(row_number() OVER (PARTITION BY airport ORDER BY count(*) DESC, other_airport) AS INTEGER) AS rank
    FROM R WHERE airport IS NOT NULL AND other_airport IS NOT NULL GROUP BY 1, 2
  ) WHERE rank <= 10
), o AS (
  SELECT f.code AS airport, f.name, f.lat, f.lon FROM FIRST f
  WHERE f.code IN (SELECT airport FROM R WHERE airport IS NOT NULL)
)
SELECT airport, 'origin' AS role, CAST(0 AS INTEGER) AS rank, airport AS code, name, lat, lon FROM o
UNION ALL
SELECT t.airport, 'route', t.rank, t.other_airport, f.name, f.lat, f.lon
FROM t LEFT JOIN FIRST f ON f.code = t.other_airport
WHERE t.airport IN (SELECT airport FROM o)
"""


def route_pair_traffic(recent: DataFrame, first: DataFrame) -> DataFrame:
    """Movements, landings, take-offs and PAX per (airport, other end), with both display names."""
    pairs = (
        recent.where(F.col("airport").isNotNull() & F.col("other_airport").isNotNull())
        .groupBy("airport", "other_airport")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            count_where(F.col("movement_type") == LANDING).alias("landings"),
            count_where(F.col("movement_type") == TAKEOFF).alias("takeoffs"),
            sum0_double("pax").alias("total_pax"),
        )
    )
    return named_pairs(pairs, first)


def named_pairs(pairs: DataFrame, first: DataFrame) -> DataFrame:
    """Traffic per (airport, other end) with both display names."""
    names = first.select("code", "name")
    here = names.select(F.col("code").alias("airport"), F.col("name").alias("airport_name"))
    there = names.select(F.col("code").alias("other_airport"), F.col("name").alias("other_name"))
    return (
        pairs.join(here, "airport", "left").join(there, "other_airport", "left")
        .select("airport", "other_airport", "airport_name", "other_name", "flights", "landings", "takeoffs", "total_pax")
    )


ROUTE_PAIR_TRAFFIC_SQL = """
SELECT p.airport, p.other_airport, a.name AS airport_name, o.name AS other_name,
       p.flights, p.landings, p.takeoffs, p.total_pax
FROM (
  SELECT airport, other_airport, count(*) AS flights,
         count(*) FILTER (WHERE movement_type = 'Aterrizaje') AS landings,
         count(*) FILTER (WHERE movement_type = 'Despegue') AS takeoffs,
         coalesce(sum(pax), 0.0) AS total_pax
  FROM R WHERE airport IS NOT NULL AND other_airport IS NOT NULL GROUP BY 1, 2
) p LEFT JOIN FIRST a ON a.code = p.airport LEFT JOIN FIRST o ON o.code = p.other_airport
"""
