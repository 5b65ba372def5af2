"""Flights against a plain loop, and distances by hand. All movements are made up for the tests."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from aeromov.operators import flights
from aeromov.plans import jobs
from aeromov.sources import reference_statement

SCHEMA = "movement_type string, airport string, other_airport string, airline string, flight_date date, flight_time string, pax double"
START = dt.datetime(2020, 2, 28)


def made_movements(n=1500):
    random.seed(11)
    rows = []
    for _ in range(n):
        at = START + dt.timedelta(minutes=5 * random.randrange(5000))
        kind = random.choice(["Despegue", "Aterrizaje", "Despegue", "Aterrizaje", "despegue", None])
        ends = random.choice([("A", "B"), ("B", "A"), ("A", "A"), ("A", None), (None, "B"), ("C", "B")])
        time = random.choice([f"{at.hour}:{at.minute:02}"] * 8 + [f"{at:%H:%M}", "24:00", "7h", None])
        rows.append((kind, *ends, random.choice(["X", "X", None, "y"]), random.choice([at.date()] * 9 + [None]), time, 1.0))
    return rows + rows[:100]


def plain_legs(rows, max_hours):
    routes = {}
    for kind, airport, other, airline, date, time, _ in rows:
        if kind not in ("Despegue", "Aterrizaje") or None in (airport, other, date, time) or time in ("24:00", "7h"):
            continue
        at = dt.datetime.combine(date, dt.time(*map(int, time.split(":"))))
        route = (airport, other, airline) if kind == "Despegue" else (other, airport, airline)
        routes.setdefault(route, (set(), set()))[kind == "Aterrizaje"].add(at)
    legs = []
    for route, (takeoffs, landings) in routes.items():
        free = sorted(takeoffs)
        for landing in sorted(landings):
            fits = [t for t in free if dt.timedelta(0) < landing - t <= dt.timedelta(hours=max_hours)]
            legs.append((*route, fits[0] if fits else None, landing))
            free = [t for t in free if not fits or t != fits[0]]
        legs += [(*route, t, None) for t in free]
    return sorted(legs, key=repr)


@pytest.mark.parametrize("max_hours", [1, 6])
def test_legs_equal_a_plain_loop(spark, max_hours):
    rows = made_movements()
    movements = spark.createDataFrame(rows, SCHEMA)
    legs = flights.flight_legs(movements, max_hours)
    assert sorted(map(tuple, legs.collect()), key=repr) == plain_legs(rows, max_hours)
    assert flights.flight_legs(movements.limit(0)).count() == 0


def test_transfers_across_midnight_and_month_ends(spark):
    def move(kind, other, day, time, airline="X"):
        return (kind, "H", other, airline, dt.date(2021, 1, 31) + dt.timedelta(day), time, None)

    rows = [
        move("Aterrizaje", "A", 0, "23:30"),
        move("Despegue", "B", 1, "0:15"),  # 45 minutes later
        move("Despegue", "C", 1, "02:30", None),  # 180
        move("Despegue", "C", 1, "02:31"),  # too late
        move("Despegue", "A", 1, "01:00"),  # back where it came from
        move("Aterrizaje", "B", 1, "00:00"),
        move("Aterrizaje", "B", 1, "12:00"),
    ]
    got = flights.transfer_opportunities(spark.createDataFrame(rows + rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == [("H", dt.date(2021, 1, 1), 1, 1, 2), ("H", dt.date(2021, 2, 1), 2, 1, 3)]


def test_distances_by_hand(spark):
    def flight(here, there, pax, airline="X", kind="Despegue"):
        return (kind, here, there, airline, dt.date(2021, 5, 9), "10:00", pax)

    rows = [flight("P", "Q", 10.0), flight("Q", "P", None), flight("P", "?", 5.0), flight("P", "far", 5.0), flight("P", "Q", 1.0, kind="Aterrizaje"), flight("P", "Q", 1.0, None)]
    places = spark.createDataFrame([("P", 0.0, 0.0), ("Q", 0.0, 90.0), ("far", 91.0, 0.0)], "code string, lat double, lon double")
    (row,) = flights.passenger_kilometres(spark.createDataFrame(rows, SCHEMA), places).collect()
    quarter = 6371 * 3.141592653589793 / 2
    assert tuple(row) == (dt.date(2021, 5, 1), "X", 4, 2, pytest.approx(2 * quarter), pytest.approx(10 * quarter))


def test_distances_equal_sql(spark, data_root):
    folder, con = data_root / "sf0.001", duckdb.connect()
    for table in ("report_files", "report_lines", "airport_directory"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    expected = sorted(con.execute(reference_statement(flights.PASSENGER_KILOMETRES_SQL)).fetchall())
    got = sorted(map(tuple, jobs.passenger_kilometres(spark, str(folder)).collect()))
    assert len(got) == len(expected)
    for row, other in zip(got, expected):
        assert row[:4] == other[:4] and row[4:] == pytest.approx(other[4:], abs=1e-3)


def test_legs_read_the_movements_once(spark):
    rows = made_movements()
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    watched = spark.createDataFrame(rows, SCHEMA).withColumn("airline", counted.asNondeterministic()("airline"))
    assert sorted(map(tuple, flights.flight_legs(watched).collect()), key=repr) == plain_legs(rows, 6)
    assert read.value == len(rows)
