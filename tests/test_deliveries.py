"""Reports on deliveries, on made-up files with answers worked out by hand."""

import datetime as dt
import re

import duckdb
import pytest

from aeromov.operators import deliveries
from aeromov.plans import jobs
from aeromov.plans.catalog import Catalog
from aeromov.sources import reference_statement
from aeromov.sources.raw import RawTables

from result_rows import rows_of

HEADER = "Fecha UTC;Aeropuerto;PAX"
FILES = [
    (1, "a", "2023", "x.csv", dt.datetime(2023, 3, 31, 12), HEADER),
    (2, "b", "late", "y.csv", dt.datetime(2023, 4, 1), HEADER),
    (3, "a", "2023", "x.csv", dt.datetime(2023, 5, 1), HEADER),
    (4, "b", "late", "y.csv", dt.datetime(2023, 6, 1), None),
]
LINES = {
    1: ["28/02/2023;AAA;10", "27/02/2023;AAA;20", "31/12/2022;AAA;5", "x;AAA;", ";AAA;1"],
    2: ["03/02/2023;BBB;7", "02/02/2023;BBB;"],
    3: ["04/13/2023;AAA;3", "13/04/2023;AAA;2"],
}


@pytest.fixture(scope="module")
def catalog(spark):
    files = spark.createDataFrame(
        FILES, "file_id long, source string, dataset string, file_name string, delivered_at timestamp_ntz, header string")
    lines = [(f, n, line) for f, found in LINES.items() for n, line in enumerate(found, 1)]
    return Catalog(RawTables(files, spark.createDataFrame(lines, "file_id long, line_no long, line string"), None))


def test_late_rows(spark, catalog):
    assert rows_of(jobs.late_row_report(spark, catalog)) == [
        (1, "2023", 5, 1, 2, 2), (2, "late", 2, 0, 2, 2), (3, "2023", 2, 0, 0, 0), (4, "late", 0, 0, 0, 0)]


def test_date_order(spark, catalog):
    assert rows_of(jobs.date_order_by_file(spark, catalog)) == [
        (1, "2023", 3, 0, 0, 0, 1, 1), (2, "late", 0, 0, 1, 1, 0, 0), (3, "2023", 1, 1, 0, 0, 0, 0)]


def test_dates_in_each_files_order(spark, catalog, monkeypatch):
    # made-up files: one writes months first, one days first, one is current but has no readable date, one is empty
    lines = {5: ["01/25/2023;AAA;1", "02/03/2023;AAA;2", "25/01/2023;AAA;3"], 6: ["25/01/2023;BBB;1", "02/03/2023;BBB;2"], 7: ["x;CCC;", ";CCC;"], 8: []}
    lines[5].append(lines[5][0])
    files = [(f, "a", str(f), "x.csv", dt.datetime(2023, 3, 31), HEADER) for f in lines]
    rows = [(f, n, line) for f, found in lines.items() for n, line in enumerate(found, 1)]
    raw = RawTables(spark.createDataFrame(files, catalog.raw.report_files.schema), spark.createDataFrame(rows, catalog.raw.report_lines.schema), None)
    frame, counted = type(raw.report_files), []
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda df: counted.append(df.columns) or count(df))
    dates = lambda broadcast_rows: [
        (r.file_id, r.flight_date and r.flight_date.isoformat())
        for r in jobs.conform_by_date_order(spark, Catalog(raw, broadcast_rows=broadcast_rows)).orderBy("file_id", "line_no").collect()
    ]
    expected = [(5, "2023-01-25"), (5, "2023-02-03"), (5, None), (5, "2023-01-25"), (6, "2023-01-25"), (6, "2023-03-02"), (7, None), (7, None)]
    assert dates(4) == expected
    # the files bound those that write months first, so no pass over the lines counts these
    assert counted == [raw.report_files.columns]
    assert dates(3) == expected


def test_history(spark, catalog):
    history = jobs.dashboard_history(spark, catalog).select("file_id", "flights", "total_pax", "avg_pax")
    assert rows_of(history) == [(1, 3, 36.0, 9.0), (2, 5, 43.0, 8.6), (3, 3, 12.0, 4.0), (4, 1, 5.0, 2.5)]


def test_history_orders_days_and_the_files_of_a_day(spark):
    at = lambda day, hour: dt.datetime(2023, 1, day, hour)
    files = [(1, "a", "x", at(1, 5)), (2, "b", "x", at(1, 5)), (3, "a", "x", at(1, 7)), (4, "c", "x", at(2, 1)), (5, "b", "x", at(4, 0))]
    rows = [(file, dt.date(2022, 1, 1), float(pax)) for file, pax in ((1, 10), (1, 20), (2, 3), (3, 5), (4, 1), (4, 1))]
    history = deliveries.dashboard_history(
        spark.createDataFrame(files, "file_id long, source string, dataset string, delivered_at timestamp"),
        spark.createDataFrame(rows, "file_id long, flight_date date, pax double"),
    )
    got = sorted((r.file_id, r.flights, r.total_pax) for r in history.collect())
    assert got == [(1, 2, 30.0), (2, 3, 33.0), (3, 2, 8.0), (4, 4, 10.0), (5, 3, 7.0)]
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    unpartitioned = re.findall(r"windowspecdefinition\((\w+#\d+L? ASC.*?)specifiedwindowframe", plan)
    assert unpartitioned and not any("file_id" in order for order in unpartitioned)


def test_history_takes_back_fractions_to_the_last_digit(spark):
    files = [(i, source, "x", dt.datetime(2023, 1, i)) for i, source in enumerate("abab", 1)]
    history = deliveries.dashboard_history(
        spark.createDataFrame(files, "file_id long, source string, dataset string, delivered_at timestamp"),
        spark.createDataFrame([(1, None, 0.1), (2, None, 0.2)], "file_id long, flight_date date, pax double"),
    )
    assert sorted((r.file_id, r.total_pax) for r in history.collect()) == [(1, 0.1), (2, 0.3), (3, 0.2), (4, 0.0)]


def test_gaps(spark, data_root):
    folder = data_root / "sf0.001"
    connection = duckdb.connect()
    for name in ("report_files", "report_lines", "airport_directory"):
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    expected = connection.execute(reference_statement(deliveries.REPORTING_GAPS_SQL)).fetchall()
    got = jobs.reporting_gaps(spark, str(folder)).collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)
