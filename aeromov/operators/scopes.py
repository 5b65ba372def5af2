"""Scopes and row filters over the conformed movement table.

Three scopes recur:

* all movements (every loaded report, dated or not, late rows included);
* one report *as a file* (``dataset = y``), whatever the rows' dates;
* recent movements: dated on or after a floor date (2019-01-01 by default).

Filters are plain predicates, so Catalyst pushes them to the scan of a
written movement table (and prunes ``dataset`` partitions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromov.functions.formatting import month_label

RECENT_FLOOR = "2019-01-01"
ALL_AIRLINES = "Todas"      # the airline page's word for "every airline"
NO_CONDITION = "Todos"      # the general page's word for "no condition"
AIRLINE_PAGE_DATASET = "2024"
YEAR_PAGE_DATASET = "2019"


def _as_date(value) -> Column:
    return F.to_date(F.lit(str(value)))


def matches_any(column: str, values: Sequence) -> Column:
    """True where ``column`` equals one of ``values``; a None in the list matches null.

    An empty list matches nothing.
    """
    present = [v for v in values if v is not None]
    condition = F.col(column).isin(*present) if present else F.lit(False)
    if any(v is None for v in values):
        condition = condition | F.col(column).isNull()
    return F.coalesce(condition, F.lit(False))


def date_between(start=None, end=None) -> Column:
    """Dated rows within [start, end]; a missing bound is open."""
    condition = F.col("flight_date").isNotNull()
    if start is not None:
        condition = condition & (F.col("flight_date") >= _as_date(start))
    if end is not None:
        condition = condition & (F.col("flight_date") <= _as_date(end))
    return condition


def recent_flights(movements: DataFrame, floor=RECENT_FLOOR) -> DataFrame:
    """Movements dated on or after ``floor``; undated rows are excluded."""
    return movements.where(date_between(start=floor))


def dataset_flights(movements: DataFrame, y: str = YEAR_PAGE_DATASET) -> DataFrame:
    """The movements of one report as a file: ``dataset == y``, late and undated rows included."""
    return movements.where(F.col("dataset") == y)


def flights_in_date_range(movements: DataFrame, start=None, end=None) -> DataFrame:
    """Dated movements within a closed range (the default is the full range of dates).

    Undated rows are always dropped.
    """
    return movements.where(date_between(start, end))


def airport_flights(recent: DataFrame, code=None, first_code: DataFrame | None = None) -> DataFrame:
    """Recent movements reported by one airport (``airport`` only, never the other end).

    Without ``code``, the airport is given by the one-row DataFrame
    ``first_code`` (column ``code``), joined so that no value is collected.
    """
    if code is not None:
        return recent.where(F.col("airport") == code)
    if first_code is None:
        raise ValueError("give an airport code or the first-code table")
    key = F.broadcast(first_code.select(F.col("code").alias("_code")))
    return recent.join(key, recent["airport"] == key["_code"], "left_semi")


def general_filter(
    movements: DataFrame, start=None, end=None, airport=None, airline=None, movement_type=None
) -> DataFrame:
    """Dated movements in [start, end], optionally one reporting airport, airline and movement type.

    ``None`` or the word for "no condition" leaves a term out; a null column
    never matches a set term.
    """
    condition = date_between(start, end)
    for column, value in (("airport", airport), ("airline", airline), ("movement_type", movement_type)):
        if value is not None and value != NO_CONDITION:
            condition = condition & F.coalesce(F.col(column) == value, F.lit(False))
    return movements.where(condition)


def airline_filter(movements: DataFrame, airlines: Sequence | None = None, dataset=AIRLINE_PAGE_DATASET) -> DataFrame:
    """The airline page selection: one report's movements for a list of airlines.

    A list containing the word for "every airline" keeps all rows; an empty
    list keeps none; a None in the list matches null airlines.
    """
    airlines = [ALL_AIRLINES] if airlines is None else list(airlines)
    rows = dataset_flights(movements, dataset)
    if ALL_AIRLINES in airlines:
        return rows
    return rows.where(matches_any("airline", airlines))


def year_filter(movements: DataFrame, y=YEAR_PAGE_DATASET, airlines: Sequence = (), airports: Sequence = ()) -> DataFrame:
    """One report narrowed by optional airline and airport lists; an empty list sets no condition."""
    rows = dataset_flights(movements, y)
    if airlines:
        rows = rows.where(matches_any("airline", airlines))
    if airports:
        rows = rows.where(matches_any("airport", airports))
    return rows


def passenger_filter(recent: DataFrame, airlines: Sequence | None = None, start=None, end=None) -> DataFrame:
    """Recent movements of chosen airlines within [start, end].

    ``airlines=None`` means every airline value, null included (no
    condition); an empty list keeps no rows.
    """
    rows = recent.where(date_between(start, end))
    if airlines is not None:
        rows = rows.where(matches_any("airline", list(airlines)))
    return rows


def passenger_detail(recent: DataFrame) -> DataFrame:
    """Per-movement passenger detail: key, date, time, airline, aircraft and PAX."""
    return recent.select("file_id", "line_no", "flight_date", "flight_time", "airline", "aircraft", "pax")


def flight_detail(movements: DataFrame) -> DataFrame:
    """Every movement with its ``yyyy-MM`` month label (null when undated)."""
    return movements.withColumn("month", month_label("flight_date"))


def located_airports(directory: DataFrame) -> DataFrame:
    """Directory rows with both coordinates; duplicate and null codes stay."""
    return directory.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


# Reference statements in DuckDB SQL over the reference definitions of the
# conformed tables (M, R, D), used by tests.
MOVEMENT_COLUMNS_SQL = (
    "dataset, source, file_id, line_no, flight_date, flight_time, movement_type, airport, other_airport, "
    "airline, aircraft, passengers, pax, Tipo_de_Vuelo, Estado_Dato"
)
DATASET_FLIGHTS_SQL = f"SELECT {MOVEMENT_COLUMNS_SQL} FROM M WHERE dataset = '2019'"
RECENT_FLIGHTS_SQL = f"SELECT {MOVEMENT_COLUMNS_SQL} FROM R"
FLIGHTS_IN_DATE_RANGE_SQL = f"SELECT {MOVEMENT_COLUMNS_SQL} FROM M WHERE flight_date IS NOT NULL"
AIRPORT_FLIGHTS_SQL = (
    f"SELECT {MOVEMENT_COLUMNS_SQL} FROM R WHERE airport = "
    "(SELECT local FROM airport_directory WHERE local IS NOT NULL ORDER BY row_no LIMIT 1)"
)
GENERAL_FILTER_SQL = f"SELECT {MOVEMENT_COLUMNS_SQL} FROM M WHERE flight_date IS NOT NULL"
AIRLINE_FILTER_SQL = f"SELECT {MOVEMENT_COLUMNS_SQL} FROM M WHERE dataset = '2024'"
YEAR_FILTER_SQL = f"SELECT {MOVEMENT_COLUMNS_SQL} FROM M WHERE dataset = '2019'"
PASSENGER_FILTER_SQL = f"SELECT {MOVEMENT_COLUMNS_SQL} FROM R"
PASSENGER_DETAIL_SQL = "SELECT file_id, line_no, flight_date, flight_time, airline, aircraft, pax FROM R"
FLIGHT_DETAIL_SQL = f"SELECT {MOVEMENT_COLUMNS_SQL}, strftime(flight_date, '%Y-%m') AS month FROM M"
LOCATED_AIRPORTS_SQL = "SELECT * FROM D WHERE lat IS NOT NULL AND lon IS NOT NULL"
