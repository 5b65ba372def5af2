"""Filters and headline figures on a few made-up movements, with answers worked out by hand."""

import datetime as dt

import pytest

from aeromov.operators import airports, routes, scopes, traffic

SCHEMA = (
    "dataset string, line_no long, flight_date date, movement_type string, airport string, other_airport string, "
    "airline string, passengers long, pax double"
)
DAY = dt.date
MOVEMENTS = [
    ("2019", 1, DAY(2018, 12, 31), "Despegue", "AAA", "BBB", "Sur", 10, 11.0),
    ("2019", 2, DAY(2019, 1, 1), "Despegue", "AAA", "BBB", "Sur", 20, 22.0),
    ("2019", 3, None, "Aterrizaje", "BBB", "AAA", None, None, 5.0),
    ("2024", 4, DAY(2024, 2, 1), "Aterrizaje", "AAA", "CCC", "Norte", 40, None),
    ("2024", 5, DAY(2024, 2, 9), "Aterrizaje", "BBB", "AAA", "Sur", 50, 55.0),
    ("2024", 6, DAY(2024, 3, 1), None, None, "AAA", None, 60, 66.0),
]


@pytest.fixture(scope="module")
def movements(spark):
    return spark.createDataFrame(MOVEMENTS, SCHEMA)


def lines(df):
    return sorted(r["line_no"] for r in df.collect())


@pytest.mark.parametrize("terms, expected", [
    ({}, [1, 2, 4, 5, 6]),
    ({"start": "2019-01-01", "end": "2024-02-01"}, [2, 4]),
    ({"airport": "AAA"}, [1, 2, 4]),
    ({"airport": "Todos", "airline": "Sur"}, [1, 2, 5]),
    ({"airline": "Sur", "movement_type": "Aterrizaje"}, [5]),
    ({"airport": "ZZZ"}, []),
])
def test_general_filter(movements, terms, expected):
    assert lines(scopes.general_filter(movements, **terms)) == expected


@pytest.mark.parametrize("airlines, expected", [
    (None, [4, 5, 6]), (["Norte", "Todas"], [4, 5, 6]), (["Sur"], [5]), (["Sur", None], [5, 6]), ([None], [6]), ([], []),
])
def test_airline_filter(movements, airlines, expected):
    assert lines(scopes.airline_filter(movements, airlines)) == expected


@pytest.mark.parametrize("airlines, codes, expected", [
    ([], [], [1, 2, 3]), (["Sur"], [], [1, 2]), ([None], [], [3]), ([], ["BBB"], [3]), (["Sur"], ["BBB"], []),
])
def test_year_filter(movements, airlines, codes, expected):
    assert lines(scopes.year_filter(movements, "2019", airlines=airlines, airports=codes)) == expected


@pytest.mark.parametrize("airlines, start, end, expected", [
    (None, None, None, [2, 4, 5, 6]), ([], None, None, []), (["Sur", None], None, None, [2, 5, 6]),
    (["Sur"], "2019-01-02", None, [5]), (None, "2024-02-01", "2024-02-09", [4, 5]),
])
def test_passenger_filter(movements, airlines, start, end, expected):
    recent = scopes.recent_flights(movements)
    assert lines(scopes.passenger_filter(recent, airlines, start, end)) == expected


def test_dates_and_airports(movements):
    recent = scopes.recent_flights(movements)
    assert lines(recent) == [2, 4, 5, 6]
    assert lines(scopes.flights_in_date_range(movements, "2018-12-31", "2019-01-01")) == [1, 2]
    assert lines(scopes.airport_flights(recent, "AAA")) == [2, 4]


def test_series_and_breakdowns(movements):
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(traffic.flights_by_month(movements)) == [("2018-12", 1), ("2019-01", 1), ("2024-02", 2), ("2024-03", 1)]
    assert rows(traffic.pax_by_month(scopes.recent_flights(movements))) == [
        (DAY(2019, 1, 1), 22.0), (DAY(2024, 2, 1), 55.0), (DAY(2024, 3, 1), 66.0)]
    assert rows(traffic.movement_distribution(movements)) == [("Aterrizaje", 3), ("Despegue", 2)]
    assert rows(routes.top_routes(scopes.recent_flights(movements), 1)) == [("AAA", 1, "BBB", 1), ("BBB", 1, "AAA", 1)]


def test_details_of_one_airport(spark):
    first = spark.createDataFrame([("AAA", "Alfa"), ("BBB", None)], "code string, name string")
    assert [tuple(r) for r in airports.airport_details(first, "AAA").collect()] == [("AAA", "Alfa")]
    assert airports.airport_details(first, "ZZZ").count() == 0
