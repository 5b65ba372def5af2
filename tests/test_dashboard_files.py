"""Clean report files hold what the conformed tables hold."""

import csv
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from aeromov.plans import jobs
from aeromov.plans.catalog import Catalog
from aeromov.sources import dashboard_files, directory, files


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_files_read_back_as_the_same_tables(spark, data_root, tmp_path):
    source, root = str(data_root / "sf0.001"), str(tmp_path / "reports" / "files")
    lines = jobs.dashboard_files(spark, source, root)
    assert {p.name for p in (tmp_path / "reports" / "files").glob("*.csv")} == set(dashboard_files.FILE_NAMES.values())

    report_files, report_lines = files.read_report_folder(spark, str(tmp_path / "reports"), glob="20*.csv")
    assert rows_of(report_files.join(report_lines, "file_id").select("dataset", "line")) == rows_of(lines)
    read = Catalog.of_report_folder(spark, str(tmp_path / "reports"), {"glob": "20*.csv"})
    left_out = ("file_id", "line_no", "source")
    assert rows_of(read.movements.drop(*left_out)) == rows_of(jobs.conform_reports(spark, source).drop(*left_out))

    airports = files.read_airport_file(spark, f"{root}/aeropuertos_detalle.csv")
    assert rows_of(directory.conform_airport_directory(airports)) == rows_of(jobs.conform_airport_directory(spark, source))
    with pytest.raises(FileExistsError):
        jobs.dashboard_files(spark, source, root)


def test_odd_values_and_reports_without_rows(spark, data_root, tmp_path):
    source = str(data_root / "sf0.001")
    movements = jobs.conform_reports(spark, source).limit(0)
    row = dict.fromkeys(movements.columns) | {
        "dataset": "2025", "flight_date": dt.date(2025, 2, 1), "airline": 'Sur "A";\nB', "aircraft": " x ", "passengers": 7, "pax": 1e22,
    }
    one = spark.createDataFrame([tuple(row.values()), (*("2025",), *[None] * (len(row) - 1))], movements.schema)
    lines = dashboard_files.write_dashboard_files(one, jobs.conform_airport_directory(spark, source), str(tmp_path / "out"))
    assert sorted(r.line for r in lines.collect()) == sorted([
        '01/02/2025;;;;;"Sur ""A"";\nB"; x ;7;10000000000000000000000;;', ";;;;;;;;;;",
    ])
    with open(tmp_path / "out" / "2025_informe_ministerio.csv", encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file, delimiter=";")
    assert header == ["Fecha_UTC", "Hora_UTC", "Tipo_de_Movimiento", "Aeropuerto", "Origen/Destino", "Aerolinea_Nombre",
                      "Aeronave", "Pasajeros", "PAX", "Tipo_de_Vuelo", "Estado_Dato"]
    assert ["01/02/2025", "", "", "", "", 'Sur "A";\nB', " x ", "7", "10000000000000000000000", "", ""] in rows
    assert (tmp_path / "out" / "2019_informe_ministerio.csv").read_text(encoding="utf-8") == ";".join(header) + "\n"


def test_reports_stream_out_unsorted(spark, tmp_path, monkeypatch):
    plans, write = {}, DataFrameWriter.text

    def text(writer, path, **options):
        plans[path.rsplit("/", 1)[1]] = writer._df._jdf.queryExecution().executedPlan().toString()
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "text", text)
    rows = spark.createDataFrame([("2019", "a"), ("2030", "b"), (None, "c"), ("2030", "d")], "dataset string, line string")
    folders = dashboard_files._write_reports(rows.repartition(4).localCheckpoint(), "head", str(tmp_path))
    # a sort or shuffle would hold a whole report in one task
    assert len(plans) == 8 and not any("Sort" in plan or "Exchange" in plan for plan in plans.values())
    texts = {name: [p.read_text() for p in Path(folder).glob("part-*")] for name, folder in folders.items()}
    assert texts["2030"] in (["head\nb\nd\n"], ["head\nd\nb\n"])
    assert (texts["2019"], texts["2020"], texts[dashboard_files.UNNAMED]) == (["head\na\n"], ["head\n"], ["head\nc\n"])
