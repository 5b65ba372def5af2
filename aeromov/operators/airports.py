"""Operators that combine movements with the airport directory.

The directory is a fixed-size file (about a thousand rows); the lookup table
derived from it (first row per code) is marked for broadcast by the catalog
after a size check, so joins with movements never shuffle the movement side. A code listed twice in the
directory resolves to its first listing, so joins never multiply movements.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromov.functions import measures as M
from aeromov.functions.formatting import shortest_decimal
from aeromov.operators.scopes import located_airports
from aeromov.session import new_run_dir


def flights_with_airport_name(movements: DataFrame, first: DataFrame) -> DataFrame:
    """Every movement with the display name of its reporting airport and of its other end."""
    names = first.select("code", "name")
    here = names.select(F.col("code").alias("airport"), F.col("name").alias("airport_name"))
    there = names.select(F.col("code").alias("other_airport"), F.col("name").alias("other_airport_name"))
    return (
        movements.select("file_id", "line_no", "airport", "other_airport")
        .join(here, "airport", "left")
        .join(there, "other_airport", "left")
        .select("file_id", "line_no", "airport", "airport_name", "other_airport", "other_airport_name")
    )


FLIGHTS_WITH_AIRPORT_NAME_SQL = """
SELECT m.file_id, m.line_no, m.airport, a.name AS airport_name, m.other_airport, o.name AS other_airport_name
FROM M m LEFT JOIN FIRST a ON a.code = m.airport LEFT JOIN FIRST o ON o.code = m.other_airport
"""


def airport_overview(recent: DataFrame, directory: DataFrame, first: DataFrame) -> DataFrame:
    """Per distinct directory code (also without traffic): name, movements, PAX and airlines.

    Movements are aggregated per reporting airport first (partial
    aggregation, so the hot airport costs one row per task), then joined to
    the directory codes.
    """
    per_airport = (
        recent.where(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(
            M.flights(recent).alias("flights"),
            M.pax_total(recent).alias("total_pax"),
            F.count_distinct("airline").alias("airlines"),
        )
        .withColumnRenamed("airport", "code")
    )
    codes = first.select("code", "name")
    zero = F.lit(0).cast("bigint")
    return codes.join(per_airport, "code", "left").select(
        "code", "name",
        F.coalesce(F.col("flights"), zero).alias("flights"),
        F.coalesce(F.col("total_pax"), F.lit(0.0)).alias("total_pax"),
        F.coalesce(F.col("airlines"), zero).alias("airlines"),
    )


AIRPORT_OVERVIEW_SQL = """
SELECT f.code, f.name, coalesce(a.flights, 0) AS flights, coalesce(a.total_pax, 0.0) AS total_pax,
       coalesce(a.airlines, 0) AS airlines
FROM FIRST f LEFT JOIN (
  SELECT airport, count(*) AS flights, coalesce(sum(pax), 0.0) AS total_pax, count(DISTINCT airline) AS airlines
  FROM R WHERE airport IS NOT NULL GROUP BY airport
) a ON a.airport = f.code
"""


def airport_activity_summary(recent: DataFrame, directory: DataFrame, first: DataFrame) -> DataFrame:
    """Per directory code: mappable, movements as reporter and as route end, duplicate listings."""
    as_airport = recent.where(F.col("airport").isNotNull()).groupBy(F.col("airport").alias("code")).agg(
        F.count(F.lit(1)).alias("as_airport")
    )
    as_other = recent.where(F.col("other_airport").isNotNull()).groupBy(F.col("other_airport").alias("code")).agg(
        F.count(F.lit(1)).alias("as_other_end")
    )
    listings = directory.where(F.col("code").isNotNull()).groupBy("code").agg(
        (F.count(F.lit(1)) - 1).alias("duplicate_rows")
    )
    zero = F.lit(0).cast("bigint")
    return (
        first.select("code", "name", (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("located"))
        .join(as_airport, "code", "left")
        .join(as_other, "code", "left")
        .join(listings, "code", "left")
        .select(
            "code", "name", "located",
            F.coalesce(F.col("as_airport"), zero).alias("as_airport"),
            F.coalesce(F.col("as_other_end"), zero).alias("as_other_end"),
            F.coalesce(F.col("duplicate_rows"), zero).alias("duplicate_rows"),
        )
    )


AIRPORT_ACTIVITY_SUMMARY_SQL = """
SELECT f.code, f.name, (f.lat IS NOT NULL AND f.lon IS NOT NULL) AS located,
       coalesce(a.n, 0) AS as_airport, coalesce(o.n, 0) AS as_other_end, coalesce(d.n, 0) AS duplicate_rows
FROM FIRST f
LEFT JOIN (SELECT airport AS code, count(*) AS n FROM R GROUP BY 1) a USING (code)
LEFT JOIN (SELECT other_airport AS code, count(*) AS n FROM R GROUP BY 1) o USING (code)
LEFT JOIN (SELECT code, count(*) - 1 AS n FROM D WHERE code IS NOT NULL GROUP BY 1) d USING (code)
"""


def airport_details(first: DataFrame, code: str) -> DataFrame:
    """The first directory row of one code: zero or one row."""
    return first.where(F.col("code") == code)


def _or_dash(c):
    return F.coalesce(c, F.lit("-"))


# Display defaults of the directory's attributes: a missing unit of elevation
# reads as metres, any other missing attribute as a dash.
DEFAULT_ELEVATION_UNIT = "Metros"
DASHED_ATTRIBUTES = ("icao", "kind", "province", "usage")


def airport_defaults(directory: DataFrame) -> DataFrame:
    """Directory rows with display defaults: '-' for a missing ICAO code, type, province
    or use, and 'Metros' for a missing elevation unit."""
    return directory.fillna("-", list(DASHED_ATTRIBUTES)).fillna(DEFAULT_ELEVATION_UNIT, ["elevation_unit"])


def airport_map_layer(directory: DataFrame) -> DataFrame:
    """One labelled marker per located directory row, with its title and six-line pop-up text.

    Missing ICAO code, type, province and use print '-', a missing unit
    prints 'Metros', and a missing name, code, IATA code or elevation prints '-'.
    """
    located = located_airports(directory)
    shown = airport_defaults(located)
    name, code = _or_dash(F.col("name")), _or_dash(F.col("code"))
    elevation = _or_dash(shortest_decimal("elevation"))
    description = F.concat_ws(
        "\n",
        F.concat(name, F.lit(" ("), _or_dash(F.col("iata")), F.lit(")")),
        F.concat(F.lit("OACI: "), F.col("icao")),
        F.concat(F.lit("Tipo: "), F.col("kind")),
        F.concat(F.lit("Elevación: "), elevation, F.lit(" "), F.col("elevation_unit")),
        F.concat(F.lit("Provincia: "), F.col("province")),
        F.concat(F.lit("Uso: "), F.col("usage")),
    )
    return shown.select(
        "source_order", "code", "name", "lat", "lon",
        F.concat(name, F.lit(" ("), code, F.lit(")")).alias("title"),
        description.alias("description"),
    )


def airport_grid_clusters(located: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Located airports grouped into square cells of ``cell_deg`` degrees, with count and centre."""
    if not cell_deg > 0:
        raise ValueError("cell_deg must be positive")
    return located.groupBy(
        F.floor(F.col("lat") / F.lit(float(cell_deg))).cast("bigint").alias("cell_y"),
        F.floor(F.col("lon") / F.lit(float(cell_deg))).cast("bigint").alias("cell_x"),
    ).agg(F.count(F.lit(1)).alias("airports"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


AIRPORT_GRID_CLUSTERS_SQL = """
SELECT CAST(floor(lat / 1.0) AS BIGINT) AS cell_y, CAST(floor(lon / 1.0) AS BIGINT) AS cell_x,
       count(*) AS airports, avg(lat) AS lat, avg(lon) AS lon
FROM D WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

# Marker clustering as an interactive web map draws it: at each zoom level,
# markers closer than a pixel radius merge into one counted bubble. Tiles are
# 256 pixels wide at zoom 0 and double per level (Web Mercator).
TILE_PIXELS = 256
DEFAULT_RADIUS_PX = 80
DEFAULT_ZOOMS = tuple(range(3, 11))
STEPS = 8  # squares along the radius; markers in one square count as one point


def _marker_squares(located: DataFrame, zooms, radius_px: int) -> DataFrame:
    """Each marker at each zoom, with the ``x`` and ``y`` of its square on the map."""
    lat_rad = F.radians(F.greatest(F.least(F.col("lat"), F.lit(85.05112878)), F.lit(-85.05112878)))
    squares = F.lit(float(TILE_PIXELS * STEPS / radius_px)) * F.pow(F.lit(2.0), F.col("zoom"))
    x = (F.col("lon") + 180.0) / 360.0 * squares
    y = (F.lit(1.0) - F.log(F.tan(lat_rad) + F.lit(1.0) / F.cos(lat_rad)) / F.lit(math.pi)) / 2.0 * squares
    markers = located.select("code", "lat", "lon", F.explode(F.array(*[F.lit(int(z)) for z in zooms])).alias("zoom"))
    return markers.select("zoom", F.floor(x).alias("x"), F.floor(y).alias("y"), "code", "lat", "lon")


def _close_points(points: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs ``point``, ``other`` (structs of ``zoom``, ``markers``, ``x``, ``y``) within the radius of each other.

    Points meet in blocks as wide as the radius, so a point is compared with those of nine
    blocks, which hold at most ``9 * STEPS ** 2`` points however many markers there are.
    """
    block = lambda c, by=0: F.floor(F.col(c) / STEPS) + by
    around = F.array(*[F.struct(block("x", i).alias("i"), block("y", j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    place = F.struct("zoom", "markers", "x", "y")
    left = points.select("zoom", place.alias("point"), F.explode(around).alias("block"))
    right = others.select("zoom", place.alias("other"), F.struct(block("x").alias("i"), block("y").alias("j")).alias("block"))
    return left.join(right, ["zoom", "block"]).where(_distance() <= STEPS**2).select("point", "other")


def _distance():
    """Squared distance of a pair, in squares."""
    return F.pow(F.col("point.x") - F.col("other.x"), 2) + F.pow(F.col("point.y") - F.col("other.y"), 2)


def _turn(place: str):
    """Sorts points by the order in which they are taken; places are mixed, so that few points wait in a row."""
    markers, x, y = (F.col(f"{place}.{name}") for name in ("markers", "x", "y"))
    return F.struct(-markers, F.pmod(x * 40503 + y * 30011, F.lit(65537)), x, y)


def airport_marker_clusters(
    located: DataFrame, zooms=DEFAULT_ZOOMS, radius_px: int = DEFAULT_RADIUS_PX
) -> DataFrame:
    """Proximity bubbles of located airports per zoom level of a Web Mercator map.

    Points are taken by number of markers, most first, then in a fixed mixed order of places. One
    becomes the centre of a bubble unless an earlier centre lies within ``radius_px``
    pixels; the others join their nearest centre (ties: the one taken first). So centres
    are never closer than the radius, and no bubble ends at a fixed grid line.
    A point is settled as soon as all close points before it are, so many settle in each
    turn; turns are written to the shared folder. ``x`` and ``y`` are the centre's square,
    ``lat`` and ``lon`` the mean of the bubble's ``airports``.
    """
    spark, folder = located.sparkSession, new_run_dir(located.sparkSession, "bubbles")

    def keep(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    markers = keep(_marker_squares(located, zooms, radius_px), "markers")
    points = keep(markers.groupBy("zoom", "x", "y").agg(F.count("*").alias("markers")), "points")
    # a point waits for the close ones that are taken before it
    waits = keep(_close_points(points, points).where(_turn("other") < _turn("point")), "waits-0")
    open_points = points.select(F.struct("zoom", "markers", "x", "y").alias("point"))
    centres, turn = None, 0
    while not open_points.isEmpty():
        turn += 1
        new = keep(open_points.join(waits.select("point"), "point", "left_anti"), f"centres-{turn}")
        centres = new if centres is None else centres.union(new)
        joined = waits.join(new.select(F.col("point").alias("other")), "other", "left_semi").select("point")
        settled = joined.union(new)
        open_points = keep(open_points.join(settled, "point", "left_anti"), f"open-{turn}")
        still = open_points.select(F.col("point").alias("other"))
        waits = keep(waits.join(open_points, "point", "left_semi").join(still, "other", "left_semi"), f"waits-{turn}")

    centres = points.limit(0) if centres is None else centres.select("point.*")
    nearest = F.min_by("other", F.struct(_distance(), _turn("other")))
    bubbles = _close_points(points, centres).groupBy("point").agg(nearest.alias("centre"))
    bubbles = bubbles.select("point.zoom", "point.x", "point.y", "centre")
    return markers.join(bubbles, ["zoom", "x", "y"]).groupBy("zoom", "centre").agg(
        F.count(F.lit(1)).alias("airports"),
        F.avg("lat").alias("lat"),
        F.avg("lon").alias("lon"),
        F.array_sort(F.collect_set("code")).alias("codes"),
    ).select("zoom", "centre.x", "centre.y", "airports", "lat", "lon", "codes")


AIRPORT_MAP_LAYER_SQL = """
SELECT source_order, code, name, lat, lon,
       coalesce(name, '-') || ' (' || coalesce(code, '-') || ')' AS title,
       coalesce(name, '-') || ' (' || coalesce(iata, '-') || ')' || chr(10) ||
       'OACI: ' || coalesce(icao, '-') || chr(10) ||
       'Tipo: ' || coalesce(kind, '-') || chr(10) ||
       'Elevación: ' || coalesce(CAST(elevation AS VARCHAR), '-') || ' ' || coalesce(elevation_unit, 'Metros') || chr(10) ||
       'Provincia: ' || coalesce(province, '-') || chr(10) ||
       'Uso: ' || coalesce(usage, '-') AS description
FROM D WHERE lat IS NOT NULL AND lon IS NOT NULL
"""
