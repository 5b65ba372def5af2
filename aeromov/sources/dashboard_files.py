"""Write conformed reports as clean files that a dashboard reads without repairs.

A dashboard that reads whole report files stops at one bad date or a text among the
numbers. These files hold the conformed values only, one file per report, under the
names and headers that the raw files are delivered with.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromov.functions.parsing import SEPARATOR
from aeromov.session import new_run_dir
from aeromov.sources.reports import AIRLINE_NAMES, DATE_NAMES, KNOWN_EXTRAS, SINGLE_NAMES

# File name of each report and of the airport directory.
AIRPORTS = "aeropuertos"
FILE_NAMES = {
    AIRPORTS: "aeropuertos_detalle.csv",
    "2019": "2019_informe_ministerio.csv",
    "2020": "2020_informe_ministerio.csv",
    "2021": "202112_informe_ministerio.csv",
    "2022": "202212-informe-ministerio.csv",
    "2023": "202312-informe-ministerio.csv",
    "2024": "202405-informe-ministerio.csv",
}
OTHER_FILE_NAME = "{}_informe_ministerio.csv"
UNNAMED = "__HIVE_DEFAULT_PARTITION__"
DECIMAL = "0." + "#" * 340  # all digits that a double can have


def _field(value: Column) -> Column:
    """A value as it stands in a file: empty for null, in quotes where it holds a separator, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike(f'[{SEPARATOR}"\r\n]'), quoted).otherwise(value), F.lit(""))


def _decimal(name: str) -> Column:
    return F.call_function("format_number", F.col(name), F.lit(DECIMAL))


def _line(fields: dict[str, Column]) -> Column:
    return F.concat_ws(SEPARATOR, *map(_field, fields.values()))


def report_fields() -> dict[str, Column]:
    """Header name and text of each field of a report's line."""
    texts = {name: F.col(column) for column, name in SINGLE_NAMES.items() if column not in ("aircraft", "passengers", "pax")}
    return {
        DATE_NAMES[0]: F.date_format("flight_date", "dd/MM/yyyy"),
        **texts,
        AIRLINE_NAMES[0]: F.col("airline"),
        SINGLE_NAMES["aircraft"]: F.col("aircraft"),
        SINGLE_NAMES["passengers"]: F.col("passengers").cast("string"),
        SINGLE_NAMES["pax"]: _decimal("pax"),
        **{name: F.col(name) for name in KNOWN_EXTRAS},
    }


def airport_fields() -> dict[str, Column]:
    """As ``report_fields`` for the directory, whose file holds latitudes as ``longitud`` and the reverse."""
    return {
        "local": F.col("code"), "oaci": F.col("icao"), "iata": F.col("iata"), "tipo": F.col("kind"),
        "denominacion": F.col("name"), "latitud": _decimal("lon"), "longitud": _decimal("lat"),
        "elev": _decimal("elevation"), "uom_elev": F.col("elevation_unit"), "provincia": F.col("province"),
        "uso": F.col("usage"),
    }


def _write_reports(lines: DataFrame, header: str, folder: str) -> dict[str, str]:
    """Write each report's lines as text below ``folder``, by one task that streams them; gives each report's folder.

    Nothing is sorted: the header goes out with the first line that the task reads.
    """
    spark = lines.sparkSession
    # no or an empty dataset is named as Spark names its folder
    named = lines.select(F.coalesce(F.nullif("dataset", F.lit("")), F.lit(UNNAMED)).alias("dataset"), "line")
    found = {row.dataset for row in named.select("dataset").distinct().collect()}
    folders = {name: f"{folder}/{i}" for i, name in enumerate(sorted(found | FILE_NAMES.keys() - {AIRPORTS}))}

    def write(dataset: str) -> None:
        report = spark.createDataFrame([(header,)], "line string").coalesce(1)
        if dataset in found:
            first = F.monotonically_increasing_id() == 0
            line = F.when(first, F.concat(F.lit(header + "\n"), "line")).otherwise(F.col("line"))
            report = named.where(F.col("dataset") == dataset).coalesce(1).select(line.alias("line"))
        report.write.text(folders[dataset])

    # one task each: together they take as long as the longest report
    with ThreadPoolExecutor() as pool:
        list(pool.map(write, folders))
    return folders


def write_dashboard_files(movements: DataFrame, directory: DataFrame, root: str) -> DataFrame:
    """Write one file per report and one for the directory to ``root``; gives the reports' ``dataset`` and ``line``.

    A report without movements gets a file with only its header. Lines are formatted by
    all tasks; then one task per file streams them out, header first. An existing file is
    never replaced: the call fails instead.
    """
    spark, work = movements.sparkSession, new_run_dir(movements.sparkSession, "dashboard-lines")
    movements.select("dataset", _line(report_fields()).alias("line")).write.parquet(f"{work}/lines")
    lines = spark.read.schema("dataset string, line string").parquet(f"{work}/lines")
    folders = _write_reports(lines, SEPARATOR.join(report_fields()), f"{work}/files")

    top = spark.range(1).select(F.lit(SEPARATOR.join(airport_fields())).alias("line"), F.lit(0).alias("part"))
    airports = top.union(directory.select(_line(airport_fields()).alias("line"), F.col("source_order").alias("part")))
    folders[AIRPORTS] = f"{work}/files/{AIRPORTS}"
    airports.coalesce(1).sortWithinPartitions("part").select("line").write.text(folders[AIRPORTS])

    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(root))
    for dataset, folder in folders.items():
        (written,) = fs.globStatus(path(f"{folder}/part-*"))
        target = path(root, FILE_NAMES.get(dataset, OTHER_FILE_NAME.format(dataset)))
        if fs.exists(target) or not fs.rename(written.getPath(), target):
            raise FileExistsError(f"can't write {target}")
    return lines
