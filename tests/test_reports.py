"""File validation and conformance on hand-made deliveries with every kind of defect.

All report contents here are made up for the tests.
"""

import datetime as dt

import pytest

from aeromov.sources import reports
from aeromov.sources.directory import conform_airport_directory, first_airport_per_code

FILES_SCHEMA = "file_id bigint, source string, dataset string, file_name string, delivered_at timestamp, header string"
LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
HEADER = "Fecha UTC;Hora UTC;Tipo de Movimiento;Aeropuerto;Origen/Destino;Aerolinea Nombre;Aeronave;Pasajeros;PAX"


def ts(day):
    return dt.datetime(2024, 1, day)


@pytest.fixture()
def delivery(spark):
    files = [
        (1, "s1", "2019", "s1/a.csv", ts(1), " " + HEADER.replace("Fecha UTC", "Fecha UTC ")),
        (2, "s1", "2020", "s1/b.csv", ts(1), None),                                   # zero bytes
        (3, "s1", "2021", "s1/c.csv", ts(1), HEADER),                                 # undecodable line
        (4, "s1", "2022", "s1/d.csv", ts(1), HEADER),                                 # one over-long line
        (5, "s1", "2023", "s1/e.csv", ts(1), HEADER.replace("Fecha UTC", "Dia")),     # no date column
        (6, "s1", "2024", "s1/f.csv", ts(1), HEADER),                                 # header only
        (7, "s1", "2024", "s1/g.csv", ts(2), "PAX;Pasajeros;Aerolínea Nombre;Fecha;Aeropuerto"),  # restated
        (8, "s2", "2024", "s2/h.csv", ts(3), HEADER + ";Estado Dato"),
        (9, "s2", "2024", "s2/i.csv", ts(3), HEADER),                                 # same time, larger id wins
    ]
    lines = [
        (1, 1, "31/12/2018;23:50;Despegue;AAA;BBB;Alfa;M1;100;50"),
        (1, 2, "3/2/2019;08:00;Despegue;AAA;ZZZZ;Beta;M2;60;12,5"),
        (1, 3, ""),
        (1, 4, "13/02/2019;09:30;Aterrizaje;BBB;AAA;NA;M2;20"),                      # short row
        (1, 5, '31/02/2019;10:00;aterrizaje;AAA;BBB;"Alfa; ""Sur""";M1;s/d; 12'),
        (1, 6, "31/12/2018;23:50;Despegue;AAA;BBB;Alfa;M1;100;50"),                   # repeated line
        (3, 1, "01/01/2021;10:00;Despegue;AAA;BBB;Alfa;M1;1;1"),
        (3, 2, "02/01/2021;10:00;Despegue;AAA;BBB;Alf�;M1;1;1"),
        (4, 1, "01/01/2022;10:00;Despegue;AAA;BBB;Alfa;M1;1;1"),
        (4, 2, "01/01/2022;10:00;Despegue;AAA;BBB;Alfa;M1;1;1;extra"),
        (5, 1, "01/01/2023;10:00;Despegue;AAA;BBB;Alfa;M1;1;1"),
        (7, 1, "1e2;7;Gamma;29/02/2024;CCC"),
        (8, 1, "01/01/2024;10:00;Despegue;AAA;BBB;Alfa;M1;1;1;PROVISORIO"),
        (9, 1, "02/01/2024;10:00;Despegue;AAA;BBB;Alfa;M1;2;2"),
    ]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def test_load_status_reasons_and_current_flag(delivery):
    files, lines = delivery
    got = {r["file_id"]: (r["current"], r["status"], r["reason"], r["n_rows"])
           for r in reports.load_status(files, lines).collect()}
    assert got == {
        1: (True, "ok", None, 5),
        2: (True, "error", "zero_bytes", 0),
        3: (True, "error", "undecodable", 0),
        4: (True, "error", "extra_field", 0),
        5: (True, "error", "no_date_column", 0),
        6: (False, "empty", None, 0),
        7: (True, "ok", None, 1),
        8: (False, "ok", None, 1),
        9: (True, "ok", None, 1),
    }


def test_conform_binds_fields_by_each_files_header(delivery):
    files, lines = delivery
    m = reports.conform_reports(files, lines, extras="discover")
    # known extras first, then all other fields in one map
    assert m.columns[-3:] == ["Tipo_de_Vuelo", "Estado_Dato", "other_fields"]
    rows = {(r["file_id"], r["line_no"]): r for r in m.collect()}
    assert sorted(rows) == [(1, 1), (1, 2), (1, 4), (1, 5), (1, 6), (7, 1), (9, 1)]
    assert rows[(1, 1)]["flight_date"] == dt.date(2018, 12, 31) and rows[(1, 1)]["pax"] == 50.0
    assert rows[(1, 2)]["pax"] is None and rows[(1, 2)]["other_airport"] == "ZZZZ"
    short = rows[(1, 4)]
    assert short["airline"] is None and short["passengers"] == 20 and short["pax"] is None
    quoted = rows[(1, 5)]
    assert quoted["airline"] == 'Alfa; "Sur"' and quoted["flight_date"] is None
    assert quoted["movement_type"] == "aterrizaje" and quoted["passengers"] is None and quoted["pax"] == 12.0
    restated = rows[(7, 1)]
    assert (restated["flight_date"], restated["airline"], restated["pax"], restated["passengers"]) == (
        dt.date(2024, 2, 29), "Gamma", 100.0, 7)
    assert restated["flight_time"] is None and restated["aircraft"] is None


def test_raw_texts_are_kept_for_quarantine(delivery):
    files, lines = delivery
    m = reports.conform_reports(files, lines, keep_raw=True)
    bad = {(r["file_id"], r["line_no"]): (r["raw_date"], r["raw_pax"], r["raw_passengers"])
           for r in m.where("flight_date IS NULL OR (raw_pax IS NOT NULL AND pax IS NULL)").collect()}
    assert bad == {(1, 2): ("3/2/2019", "12,5", "60"), (1, 5): ("31/02/2019", " 12", "s/d")}


def test_header_map(delivery):
    files, _ = delivery
    rows = {(r["file_id"], r["position"]): (r["raw_name"], r["column_name"], r["conformed"])
            for r in reports.report_header_map(files).collect()}
    assert rows[(1, 1)] == (" Fecha UTC ", "Fecha_UTC", "flight_date")
    assert rows[(7, 3)] == ("Aerolínea Nombre", "Aerolínea_Nombre", "airline")
    assert rows[(7, 4)] == ("Fecha", "Fecha", "flight_date")
    assert rows[(8, 10)] == ("Estado Dato", "Estado_Dato", "Estado_Dato")
    assert not any(fid == 2 for fid, _ in rows)


def test_directory_conformance_and_first_row(spark):
    # made-up directory rows: duplicate codes, a null code, a decimal comma, blanks
    schema = ("row_no bigint, local string, oaci string, iata string, tipo string, denominacion string, "
              "latitud string, longitud string, elev string, uom_elev string, provincia string, uso string")
    rows = [
        (3, "BBB", "SBBB", None, "Helipuerto", "Beta Dos", "-64.5", "-31.5", "10", "Pies", "Centro", "Civil"),
        (1, "AAA", "", None, "", " PUERTO ALFA ", "-58.5", "-34,5", "6", None, None, None),
        (2, "BBB", None, None, None, "Beta", "-64.25", "-31.25", "490", None, None, None),
        (4, None, None, None, None, "Sin código", "-60", "-30", None, None, None, None),
    ]
    d = conform_airport_directory(spark.createDataFrame(rows, schema))
    got = {r["source_order"]: r for r in d.collect()}
    assert got[1]["name"] == " PUERTO ALFA " and got[1]["icao"] is None and got[1]["kind"] is None
    assert got[1]["lat"] is None and got[1]["lon"] == -58.5
    assert got[2]["lat"] == -31.25 and got[2]["lon"] == -64.25 and got[2]["elevation"] == 490.0
    first = {r["code"]: r["source_order"] for r in first_airport_per_code(d).collect()}
    assert first == {"AAA": 1, "BBB": 2}


def test_union_reports_aligns_columns_by_name(spark):
    a = spark.createDataFrame([("2019", "AAA", 1)], "dataset string, airport string, n int")
    b = spark.createDataFrame([(2, "BBB", "2020", "x")], "n int, airport string, dataset string, extra string")
    got = reports.union_reports([a, b])
    assert got.columns == ["dataset", "airport", "n", "extra"]
    assert sorted(tuple(r) for r in got.collect()) == [("2019", "AAA", 1, None), ("2020", "BBB", 2, "x")]
    with pytest.raises(ValueError):
        reports.union_reports([])


def test_airport_defaults_fill_display_values(spark):
    from aeromov.operators.airports import airport_defaults
    from aeromov.sources.directory import DIRECTORY_COLUMNS

    schema = ", ".join(f"{c} {'bigint' if c == 'source_order' else 'double' if c in ('elevation', 'lat', 'lon') else 'string'}"
                       for c in DIRECTORY_COLUMNS)
    row = (1, "AAA", None, None, None, None, 6.0, None, None, None, -34.5, -58.5)
    got = airport_defaults(spark.createDataFrame([row], schema)).collect()[0]
    assert (got["icao"], got["kind"], got["province"], got["usage"], got["elevation_unit"]) == (
        "-", "-", "-", "-", "Metros")
    assert got["name"] is None and got["iata"] is None


def test_any_extra_header_passes_through(spark):
    header = "Fecha UTC;Nro. Vuelo;Pax;tipo de vuelo;pax;PAX;pax;"
    files = spark.createDataFrame(
        [(1, "a", "2024", "a/1.csv", dt.datetime(2024, 1, 1), header)],
        "file_id long, source string, dataset string, file_name string, delivered_at timestamp, header string",
    )
    lines = spark.createDataFrame([(1, 1, "1/2/2024;AR 12;NA;x;7;50;8;")], "file_id long, line_no long, line string")
    (row,) = reports.conform_reports(files, lines, extras="discover").collect()
    assert row["pax"] == 50.0 and row["flight_date"] == dt.date(2024, 2, 1)
    assert row["other_fields"] == {"Nro._Vuelo": "AR 12", "Pax": None, "tipo_de_vuelo": "x", "pax": "7"}
