"""Movements read as flights: the two ends of a leg, changes between legs, and distances flown."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromov.functions.formatting import sum0, sum0_double
from aeromov.operators.traffic import LANDING, TAKEOFF, minute_of_day

EARTH_RADIUS_KM = 6371.0
DAY = 24 * 60


def timed_movements(movements: DataFrame) -> DataFrame:
    """Landings and take-offs with both airports, a date and a readable time; repeats stay.

    Columns: takeoff, airport, other_airport, airline, minute (since 1970, in UTC).
    """
    minute = F.unix_date("flight_date").cast("bigint") * DAY + minute_of_day("flight_time")
    timed = movements.where(F.col("movement_type").isin(LANDING, TAKEOFF)).select(
        (F.col("movement_type") == TAKEOFF).alias("takeoff"), "airport", "other_airport", "airline", minute.alias("minute")
    )
    return timed.dropna(subset=["airport", "other_airport", "minute"])


def _time(minute: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(int({minute} div {DAY}), 0, int({minute} % {DAY}), 0)")


def flight_legs(movements: DataFrame, max_hours: int = 6) -> DataFrame:
    """Take-offs joined with their landings at the other end: origin, destination, airline, departed_at, landed_at.

    Within an origin, destination and airline, each landing takes the earliest take-off
    not yet taken that left before it, by at most ``max_hours``. A movement left alone has
    a null for its other time. After a longer pause nothing can match across it, so a
    route is split there and its parts are matched by different tasks; a task reads its
    part in order of time and remembers only take-offs that can still land.

    Movements alike count once, so an hour of a route is two numbers, whose bits are the
    minutes with a take-off and those with a landing. The movements are read once for these.
    """
    route = ["origin", "destination", "airline"]
    minute_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod("minute", F.lit(60)).cast("int"))
    minutes = lambda takeoff: F.coalesce(F.bit_or(F.when(F.col("takeoff") == takeoff, minute_bit)), F.lit(0).cast("bigint"))
    hours = timed_movements(movements).groupBy(
        F.when(F.col("takeoff"), F.col("airport")).otherwise(F.col("other_airport")).alias("origin"),
        F.when(F.col("takeoff"), F.col("other_airport")).otherwise(F.col("airport")).alias("destination"),
        "airline", F.floor(F.col("minute") / 60).alias("hour"),
    ).agg(minutes(True).alias("departures"), minutes(False).alias("landings"))
    # a route has no more hours than its years do
    by_hour = Window.partitionBy(*route).orderBy("hour")
    pause = F.col("hour") - F.lag("hour").over(by_hour) > max_hours
    starts = hours.withColumn("start", F.when(F.coalesce(pause, F.lit(True)), F.col("hour")))
    parts = starts.select(*route, F.max("start").over(by_hour).alias("part"), "hour", "departures", "landings")
    ordered = parts.repartition(*route, "part").sortWithinPartitions(*route, "part", "hour")
    limit = max_hours * 60
    schema = pa.schema([*((c, pa.string()) for c in route), ("departed", pa.int64()), ("landed", pa.int64())])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, flying, legs = None, deque(), []
        for batch in batches:
            for *part, hour, departures, landings in zip(*(column.to_pylist() for column in batch.columns)):
                left = departures | landings
                while left:
                    bit = left & -left
                    left ^= bit
                    minute = hour * 60 + bit.bit_length() - 1
                    while flying and (part != current or minute - flying[0] > limit):
                        legs.append((*current[:3], flying.popleft(), None))
                    current = part
                    if landings & bit:
                        legs.append((*part[:3], flying.popleft() if flying and flying[0] < minute else None, minute))
                    if departures & bit:
                        flying.append(minute)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, leg)) for leg in legs], schema)
            legs = []
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*current[:3], left, None))) for left in flying], schema)

    legs = ordered.mapInArrow(match, "origin string, destination string, airline string, departed long, landed long")
    return legs.select(*route, _time("departed").alias("departed_at"), _time("landed").alias("landed_at"))


def transfer_opportunities(recent: DataFrame, min_minutes: int = 45, max_minutes: int = 180) -> DataFrame:
    """Per airport and month: landings, those with an onward flight in time, and all such changes.

    A change leads from a landing to a take-off for another airport, ``min_minutes`` to
    ``max_minutes`` later; airlines may differ. Take-offs are counted per minute, and the
    counts summed over the time after each landing, day by day, so no pairs are made.
    """
    counted = timed_movements(recent.where(F.col("airport") != F.col("other_airport"))).distinct().groupBy(
        "airport", "other_airport", "minute", "takeoff"
    ).agg(F.count(F.lit(1)).alias("n"))
    day = lambda minute: F.floor(minute / DAY)
    minute = F.col("minute")
    landings = counted.where(~F.col("takeoff")).withColumn("day", day(minute))
    # a take-off also counts on the day before, if a landing of that day can reach it
    takeoffs = counted.where("takeoff").withColumn("day", F.explode(F.sequence(day(minute - max_minutes), day(minute - min_minutes))))
    after = lambda *keys: Window.partitionBy(*keys, "day").orderBy("minute").rangeBetween(min_minutes, max_minutes)
    onward = F.when(F.col("takeoff"), F.col("n"))
    changes = F.coalesce(F.sum(onward).over(after("airport")), F.lit(0)) - F.coalesce(
        F.sum(onward).over(after("airport", "other_airport")), F.lit(0)
    )
    served = landings.unionByName(takeoffs).withColumn("changes", changes).where(~F.col("takeoff"))
    month = F.trunc(F.date_from_unix_date(F.col("day").cast("int")), "month")
    return served.groupBy("airport", month.alias("month")).agg(
        F.sum("n").alias("landings"),
        sum0(F.when(F.col("changes") > 0, F.col("n"))).alias("with_transfer"),
        F.sum(F.col("n") * F.col("changes")).alias("transfers"),
    )


TRANSFER_OPPORTUNITIES_SQL = """
WITH moves AS (
  SELECT DISTINCT movement_type, airport, other_airport, airline,
         flight_date + TRY_CAST(flight_time || ':00' AS TIME) AS moment
  FROM R
  WHERE movement_type IN ('Aterrizaje', 'Despegue') AND airport <> other_airport
    AND regexp_full_match(flight_time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
),
served AS (
  SELECT l.airport, l.moment, l.other_airport, l.airline, count(t.moment) AS changes
  FROM (SELECT * FROM moves WHERE movement_type = 'Aterrizaje') l
  LEFT JOIN (SELECT * FROM moves WHERE movement_type = 'Despegue') t
    ON t.airport = l.airport AND t.other_airport <> l.other_airport
   AND t.moment BETWEEN l.moment + INTERVAL 45 MINUTE AND l.moment + INTERVAL 180 MINUTE
  GROUP BY ALL
)
SELECT airport, CAST(date_trunc('month', moment) AS DATE) AS month, count(*) AS landings,
       count(*) FILTER (WHERE changes > 0) AS with_transfer, CAST(sum(changes) AS BIGINT) AS transfers
FROM served GROUP BY 1, 2
"""


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two points given as structs of ``lat`` and ``lon``; null if one isn't on the globe."""
    on_globe = [F.abs(F.col(f"{p}.lat")) <= 90 for p in (a, b)] + [F.abs(F.col(f"{p}.lon")) <= 180 for p in (a, b)]
    half = lambda axis: F.pow(F.sin((F.radians(f"{a}.{axis}") - F.radians(f"{b}.{axis}")) / 2), 2)
    chord = half("lat") + F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat")) * half("lon")
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    return F.when(on_globe[0] & on_globe[1] & on_globe[2] & on_globe[3], distance)


def passenger_kilometres(recent: DataFrame, first_airports: DataFrame) -> DataFrame:
    """Flights, kilometres and passenger-kilometres per airline and month, counted at take-off.

    Flights between airports whose positions the directory lacks count as flights only.
    """
    flown = recent.where((F.col("movement_type") == TAKEOFF) & F.col("airline").isNotNull())
    # distances depend on the pair alone, so only pairs are joined with the directory
    routes = flown.groupBy(F.trunc("flight_date", "month").alias("month"), "airline", "airport", "other_airport").agg(
        F.count(F.lit(1)).alias("n"), sum0_double("pax").alias("pax")
    )
    place = lambda code, name: first_airports.select(F.col("code").alias(code), F.struct("lat", "lon").alias(name))
    located = routes.join(place("airport", "here"), "airport", "left").join(place("other_airport", "there"), "other_airport", "left")
    located = located.withColumn("km", _distance_km("here", "there"))
    return located.groupBy("month", "airline").agg(
        F.sum("n").alias("flights"),
        sum0(F.when(F.col("km").isNotNull(), F.col("n"))).alias("located_flights"),
        sum0_double(F.col("km") * F.col("n")).alias("flight_km"),
        sum0_double(F.col("km") * F.col("pax")).alias("pax_km"),
    )


PASSENGER_KILOMETRES_SQL = """
WITH places AS (SELECT code, radians(lat) AS lat, radians(lon) AS lon FROM FIRST WHERE abs(lat) <= 90 AND abs(lon) <= 180),
flown AS (
  SELECT CAST(date_trunc('month', flight_date) AS DATE) AS month, airline, pax,
         CASE WHEN a.code IS NOT NULL AND b.code IS NOT NULL THEN
           6371 * acos(least(1, greatest(-1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))))
         END AS km
  FROM R LEFT JOIN places a ON a.code = airport LEFT JOIN places b ON b.code = other_airport
  WHERE movement_type = 'Despegue' AND airline IS NOT NULL
)
SELECT month, airline, count(*) AS flights, count(km) AS located_flights,
       coalesce(sum(km), 0) AS flight_km, coalesce(sum(km * pax), 0) AS pax_km
FROM flown GROUP BY 1, 2
"""
