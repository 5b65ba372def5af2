"""Conform the raw airport directory.

The directory is small (about a thousand rows) and fixed in size, so the
lookup table derived from it is broadcast to every join with movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromov.functions import parsing as P

DIRECTORY_COLUMNS = (
    "source_order", "code", "name", "iata", "icao", "kind", "elevation", "elevation_unit",
    "province", "usage", "lat", "lon",
)


def _text(c: str):
    return F.when(F.col(c) != "", F.col(c))


def conform_airport_directory(airport_directory: DataFrame, swap_coordinates: bool = True) -> DataFrame:
    """Typed directory rows, one per file row; duplicate codes stay.

    Text is kept exactly and an empty string is null. The file's ``longitud``
    column holds latitudes and ``latitud`` longitudes, so by default ``lat``
    is read from ``longitud`` and ``lon`` from ``latitud``. Numbers are plain
    decimal text with a '.' point; a decimal comma gives null.
    """
    lat_src, lon_src = ("longitud", "latitud") if swap_coordinates else ("latitud", "longitud")
    return airport_directory.select(
        F.col("row_no").cast("bigint").alias("source_order"),
        _text("local").alias("code"),
        _text("denominacion").alias("name"),
        _text("iata").alias("iata"),
        _text("oaci").alias("icao"),
        _text("tipo").alias("kind"),
        P.coerce_plain_decimal(_text("elev")).alias("elevation"),
        _text("uom_elev").alias("elevation_unit"),
        _text("provincia").alias("province"),
        _text("uso").alias("usage"),
        P.coerce_plain_decimal(_text(lat_src)).alias("lat"),
        P.coerce_plain_decimal(_text(lon_src)).alias("lon"),
    )


def first_airport_per_code(directory: DataFrame) -> DataFrame:
    """For each non-null code, the directory row listed first (smallest source_order).

    Joining movements to this table can never multiply them, whatever the
    duplicates in the file.
    """
    first = Window.partitionBy("code").orderBy("source_order")
    return (
        directory.where(F.col("code").isNotNull())
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


# Reference statements in DuckDB SQL (see conformed_tables.sql), used by tests.
CONFORM_AIRPORT_DIRECTORY_SQL = "SELECT * FROM D"
FIRST_AIRPORT_PER_CODE_SQL = "SELECT * FROM FIRST"
