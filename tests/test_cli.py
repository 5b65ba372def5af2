"""The command-line entry on a folder of made-up delivered files."""

from aeromov.__main__ import main


def test_list_names_every_analysis(capsys):
    main(["list"])
    out = capsys.readouterr().out
    for name in ("top_routes", "general_overview", "load_status", "hourly_movement_profile"):
        assert name in out


def test_import_then_query(spark, tmp_path):
    # made-up delivered files: one report and the airport file
    reports_root = tmp_path / "incoming" / "upload-1"
    reports_root.mkdir(parents=True)
    (reports_root / "movimientos_2021.csv").write_text(
        "Fecha UTC;Tipo de Movimiento;Aeropuerto;Origen/Destino\n"
        "01/01/2021;Despegue;AAA;BBB\n02/01/2021;Aterrizaje;AAA;BBB\n", encoding="utf-8")
    airport_file = tmp_path / "aeropuertos.txt"
    airport_file.write_text("local;denominacion;latitud;longitud\nBBB;Beta;-64.25;-31.25\n", encoding="utf-8")
    out = tmp_path / "tables"
    main(["import", str(tmp_path / "incoming"), str(airport_file), str(out)])
    main(["query", "route_destinations", str(out), "--out", str(tmp_path / "result")])
    rows = spark.read.parquet(str(tmp_path / "result")).collect()
    assert [(r["airport"], r["other_airport"], r["flights"], r["name"], r["lat"]) for r in rows] == [
        ("AAA", "BBB", 2, "Beta", -31.25)]
