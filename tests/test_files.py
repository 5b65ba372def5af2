"""Reading delivery folders: an exact round trip of the sample deliveries through files on disk."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aeromov.functions.joins import broadcast_if_small
from aeromov.sources import files as folder
from aeromov.sources import reports

from result_rows import rows_of


@pytest.fixture()
def small_splits(spark):
    # tiny splits so that every file is read as many blocks
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def write_deliveries(data_dir, out_dir):
    """Write each delivered file of a sample folder to disk, with its delivery time as mtime."""
    files = pq.read_table(data_dir / "report_files.parquet").to_pylist()
    lines = pq.read_table(data_dir / "report_lines.parquet").to_pylist()
    by_file = {}
    for row in lines:
        by_file.setdefault(row["file_id"], []).append((row["line_no"], row["line"]))
    names = {}
    for f in files:
        source, base = f["file_name"].split("/")
        path = out_dir / source / f"{f['file_id']}_{base}"
        path.parent.mkdir(parents=True, exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            if f["header"] is not None:
                body = [f["header"]] + [text for _, text in sorted(by_file.get(f["file_id"], []))]
                out.write("\n".join(body) + "\n")
        stamp = f["delivered_at"].timestamp()
        os.utime(path, (stamp, stamp))
        names[f"{source}/{path.name}"] = (f["file_id"], f["dataset"])
    return names


def test_report_folder_round_trip(spark, data_root, tmp_path, small_splits):
    data_dir = data_root / "sf0.001"
    names = write_deliveries(data_dir, tmp_path / "deliveries")
    read_files, read_lines = folder.read_report_folder(
        spark, str(tmp_path / "deliveries"), datasets={n: d for n, (_, d) in names.items()}
    )
    # map each read file back to its original id through its name
    original = spark.createDataFrame([(n, i) for n, (i, _) in names.items()], "file_name string, original_id bigint")
    got_files = read_files.join(original, "file_name").select(
        F.col("original_id").alias("file_id"), "source", "dataset", "header")
    expected_files = spark.read.parquet(str(data_dir / "report_files.parquet")).select(
        "file_id", "source", "dataset", "header")
    assert rows_of(got_files) == rows_of(expected_files)

    ids = read_files.join(original, "file_name").select("file_id", "original_id")
    got_lines = read_lines.join(ids, "file_id").select(F.col("original_id").alias("file_id"), "line_no", "line")
    expected_lines = spark.read.parquet(str(data_dir / "report_lines.parquet"))
    assert rows_of(got_lines) == rows_of(expected_lines)

    got_status = reports.load_status(read_files, read_lines).join(original, "file_name").select(
        F.col("original_id").alias("file_id"), "current", "status", "reason", "n_rows")
    expected_status = reports.load_status(
        spark.read.parquet(str(data_dir / "report_files.parquet")), expected_lines
    ).select("file_id", "current", "status", "reason", "n_rows")
    assert rows_of(got_status) == rows_of(expected_status)


def test_undecodable_bytes_and_byte_order_mark(spark, tmp_path):
    # made-up report bytes: a byte-order mark before the header and one invalid byte
    root = tmp_path / "deliveries" / "upload-1"
    root.mkdir(parents=True)
    (root / "movimientos_2021.csv").write_bytes(
        "\ufeffFecha UTC;Aeropuerto\n01/01/2021;AAA\n".encode("utf-8") + b"02/01/2021;A\xffA\n")
    (root / "movimientos_2022.csv").write_bytes(b"")
    report_files, report_lines = folder.read_report_folder(spark, str(tmp_path / "deliveries"))
    headers = {r["dataset"]: r["header"] for r in report_files.collect()}
    assert headers == {"2021": "Fecha UTC;Aeropuerto", "2022": None}
    status = {r["dataset"]: (r["status"], r["reason"]) for r in reports.load_status(report_files, report_lines).collect()}
    assert status == {"2021": ("error", "undecodable"), "2022": ("error", "zero_bytes")}


def test_airport_file_rows_bound_by_header(spark, tmp_path):
    # made-up airport file with reordered columns, a quoted name and an empty field
    path = tmp_path / "aeropuertos.csv"
    path.write_text(
        "denominacion;local;latitud;longitud;elev\n"
        '"Puerto ""Alfa""; Norte";AAA;-58.5;-34.5;6\n'
        "Beta;BBB;;-31.25;\n", encoding="utf-8")
    rows = {r["row_no"]: r for r in folder.read_airport_file(spark, str(path)).collect()}
    assert rows[1]["denominacion"] == 'Puerto "Alfa"; Norte' and rows[1]["local"] == "AAA"
    assert rows[2]["latitud"] == "" and rows[2]["longitud"] == "-31.25" and rows[2]["uso"] is None


def test_line_breaks_inside_quotes_cross_blocks(spark, tmp_path, small_splits):
    # made-up report whose long quoted fields run over several 2,048-byte blocks
    root = tmp_path / "deliveries" / "upload 1"
    root.mkdir(parents=True)
    long = "\n".join(f"línea {i}; ""sin fin""" for i in range(400))
    rows = ['01/01/2021;"A;\n\nB"', f'02/01/2021;"{long}"', "03/01/2021;plain", '04/01/2021;"x"";\n""y"', '05/01/2021;never "closed', "06/01/2021;last"]
    (root / "año 2021+.csv").write_text("\n".join(["Fecha;Aeropuerto", *rows]) + "\n", encoding="utf-8")
    report_files, report_lines = folder.read_report_folder(spark, str(tmp_path / "deliveries"))
    assert [(r.source, r.dataset, r.file_name, r.header) for r in report_files.collect()] == [
        ("upload 1", "2021", "upload 1/año 2021+.csv", "Fecha;Aeropuerto")
    ]
    assert [r.line for r in report_lines.orderBy("line_no").collect()] == rows
    airports = [r.airport for r in reports.conform_reports(report_files, report_lines).orderBy("line_no").collect()]
    assert airports == ["A;\n\nB", long, "plain", 'x";\n"y', 'never "closed', "last"]


def text_reads(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count(" text")


def test_lines_are_read_no_more_than_needed(spark, tmp_path):
    # made-up reports: one with a line break inside quotes and a quote that is never closed, one with a header only, one empty
    root = tmp_path / "deliveries" / "upload-1"
    root.mkdir(parents=True)
    (root / "mov_2021.csv").write_text('Fecha;Aeropuerto\n01/01/2021;"A\nB"\n\n02/01/2021;"C\n', encoding="utf-8")
    (root / "mov_2022.csv").write_text("Fecha;Aeropuerto\n", encoding="utf-8")
    (root / "mov_2023.csv").write_bytes(b"")
    report_files, report_lines = folder.read_report_folder(spark, str(tmp_path / "deliveries"))
    # the lines and their blocks, once for lines on their own and once for those that belong together
    assert text_reads(report_lines) == 4
    assert text_reads(report_files.groupBy().count()) == 0
    assert sorted((r.dataset, r.header) for r in report_files.collect()) == [
        ("2021", "Fecha;Aeropuerto"), ("2022", "Fecha;Aeropuerto"), ("2023", None)
    ]
    assert [(r.line_no, r.line) for r in report_lines.orderBy("line_no").collect()] == [
        (1, '01/01/2021;"A\nB"'), (3, ""), (4, '02/01/2021;"C')
    ]


def test_kept_rows_are_made_once(spark):
    ids = spark.range(3).select("id", F.expr("uuid()").alias("made"))
    for most in (3, 2):
        kept = broadcast_if_small(ids, most, keep=True)
        assert kept.columns == ids.columns and kept.count() == 3
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert ("uuid" in plan) == (most == 2)
    assert broadcast_if_small(ids.where("id > 5"), 3, keep=True).collect() == []
