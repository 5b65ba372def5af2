"""Incremental merge, streaming ingest and table publishing on made-up deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeromov.plans import tables
from aeromov.sources import reports

from result_rows import rows_of

HEADER = "Fecha UTC;Hora UTC;Tipo de Movimiento;Aeropuerto;Origen/Destino;Aerolinea Nombre;Aeronave;Pasajeros;PAX"
FILES_SCHEMA = "file_id bigint, source string, dataset string, file_name string, delivered_at timestamp, header string"
LINES_SCHEMA = "file_id bigint, line_no bigint, line string"


def line(day, airport, other, airline="Alfa", move="Despegue"):
    return f"{day:02d}/01/2024;10:00;{move};{airport};{other};{airline};M1;10;5"


@pytest.fixture()
def deliveries(spark):
    # made-up deliveries: a slice restated twice, a broken restatement that empties a slice,
    # repeated lines, and a late delivery that sorts before one already applied
    files = [
        (10, "s1", "2024", "s1/a", dt.datetime(2024, 2, 1), HEADER),
        (11, "s1", "2024", "s1/a", dt.datetime(2024, 3, 1), HEADER),
        (12, "s2", "2024", "s2/a", dt.datetime(2024, 2, 5), HEADER),
        (13, "s2", "2024", "s2/b", dt.datetime(2024, 3, 5), HEADER),
        (14, "s1", "2023", "s1/c", dt.datetime(2024, 1, 1), HEADER),
        (15, "s1", "2022", "s1/d", dt.datetime(2024, 1, 2), None),
    ]
    lines = [
        (10, 1, line(1, "AAA", "BBB")), (10, 2, line(2, "AAA", "CCC")),
        (11, 1, line(1, "AAA", "BBB")), (11, 2, line(2, "AAA", "CCC")), (11, 3, line(3, "BBB", "AAA")),
        (11, 4, line(3, "BBB", "AAA")),
        (12, 1, line(5, "CCC", "AAA")),
        (13, 1, line(6, "CCC", "AAA")), (13, 2, line(6, "CCC", "AAA") + ";extra"),
        (14, 1, line(7, "AAA", "ZZZ")), (14, 2, ""),
    ]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def batch_result(files, lines):
    return rows_of(reports.conform_reports(files, lines))


def test_published_table_is_replaced_whole(spark, tmp_path):
    root = str(tmp_path / "tables")
    first = spark.range(5).withColumnRenamed("id", "n")
    tables.publish(first, root, "numbers", "run1")
    assert tables.read_published(spark, root, "numbers").count() == 5
    # a failed write of the next version leaves the committed one in place
    failing = spark.range(3).withColumnRenamed("id", "n").where(F.raise_error(F.lit("boom")).isNull())
    with pytest.raises(Exception):
        tables.publish(failing, root, "numbers", "run2")
    assert tables.read_published(spark, root, "numbers").count() == 5
    tables.publish(spark.range(7).withColumnRenamed("id", "n"), root, "numbers", "run3")
    assert tables.read_published(spark, root, "numbers").count() == 7
