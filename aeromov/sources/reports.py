"""Validate delivered report files and conform them into the movement table.

A report file is bound to names by its own header. Headers drift between
years (padding, spaces or underscores, reordered or missing columns, two
spellings of the date and airline columns), so every file is read with its own
header and the results are aligned by name.

The per-file work (header layout, which delivery is current, whether the file
loads) is computed on one row per file. The per-line work (splitting fields,
nulling missing-value tokens, typing) is a map-only pass over the lines that
joins the small per-file table, broadcast when its row count is within a
checked bound and shuffled otherwise (adaptive execution then splits a hot
file's partition).
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromov.functions import parsing as P
from aeromov.functions.joins import broadcast_if_small

# Raw header names (after normalizing) that feed each conformed column. The
# second spelling is used only when the first is absent from the header.
DATE_NAMES = ("Fecha_UTC", "Fecha")
AIRLINE_NAMES = ("Aerolinea_Nombre", "Aerolínea_Nombre")
SINGLE_NAMES = {
    "flight_time": "Hora_UTC",
    "movement_type": "Tipo_de_Movimiento",
    "airport": "Aeropuerto",
    "other_airport": "Origen/Destino",
    "aircraft": "Aeronave",
    "passengers": "Pasajeros",
    "pax": "PAX",
}
# Extra columns that reports are known to carry; they pass through under their
# normalized names and are always present in the conformed table.
KNOWN_EXTRAS = ("Tipo_de_Vuelo", "Estado_Dato")
OTHER_FIELDS = "other_fields"

MOVEMENT_KEY = ("file_id", "line_no")
TEXT_COLUMNS = ("flight_time", "movement_type", "airport", "other_airport", "airline", "aircraft")
MOVEMENT_COLUMNS = (
    "dataset", "source", "file_id", "line_no", "flight_date", "flight_time", "movement_type",
    "airport", "other_airport", "airline", "aircraft", "passengers", "pax",
)

# Default bound on the number of per-file rows that are broadcast to the line
# scan. One per-file row is about 200 bytes, so this keeps the broadcast
# under roughly 40 MB; more files than this use a shuffled join instead.
DEFAULT_FILE_BROADCAST_ROWS = 200_000

STATUS_OK, STATUS_EMPTY, STATUS_ERROR = "ok", "empty", "error"


def _first_present(names: Column, candidates) -> Column:
    return F.coalesce(*[P.name_position(names, c) for c in candidates])


def file_layout(report_files: DataFrame) -> DataFrame:
    """One row per delivered file with its header layout and current flag.

    ``current`` marks the latest delivery per (source, dataset), ties to the
    larger file_id. ``pos_<column>`` is the 1-based field position feeding each
    conformed column, null when the header lacks it.
    """
    latest = Window.partitionBy("source", "dataset").orderBy(F.desc("delivered_at"), F.desc("file_id"))
    names = P.header_names("header")
    layout = report_files.select(
        "file_id", "source", "dataset", "file_name", "delivered_at", "header",
        (F.row_number().over(latest) == 1).alias("current"),
        names.alias("names"),
    )
    positions = {
        "pos_flight_date": _first_present(F.col("names"), DATE_NAMES),
        "pos_airline": _first_present(F.col("names"), AIRLINE_NAMES),
        **{f"pos_{col}": P.name_position(F.col("names"), raw) for col, raw in SINGLE_NAMES.items()},
        "n_header_fields": F.size("names"),
    }
    return layout.withColumns(positions)


def line_facts(report_lines: DataFrame) -> DataFrame:
    """Per-line facts the file checks need: emptiness, field count, bad bytes."""
    return report_lines.select(
        "file_id",
        (F.col("line") == "").alias("blank"),
        P.field_count("line").alias("n_fields"),
        F.instr("line", P.REPLACEMENT_CHAR).alias("bad_at"),
    )


def file_line_stats(report_lines: DataFrame) -> DataFrame:
    """One row per file with lines: non-empty lines, widest line, undecodable bytes.

    A plain aggregate, so each map task pre-aggregates its share of a file
    before the shuffle and a file of any size costs one row per task.
    """
    facts = line_facts(report_lines).where(~F.col("blank"))
    return facts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("n_fields").alias("max_fields"),
        F.max(F.col("bad_at") > 0).alias("undecodable"),
    )


def file_status(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Per-file layout joined with its line checks and the resulting status.

    The status is decided in order: a null header is a zero-byte file; any
    undecodable line, or any line with more fields than the header, fails the
    file; a header without a date column fails it; a file without non-empty
    lines is empty; anything else loads.
    """
    return status_from_stats(report_files, file_line_stats(report_lines))


def status_from_stats(report_files: DataFrame, stats: DataFrame) -> DataFrame:
    """As ``file_status``, from line checks already made (see ``file_line_stats``)."""
    joined = file_layout(report_files).join(stats, "file_id", "left")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint"))
    reason = (
        F.when(F.col("header").isNull(), F.lit("zero_bytes"))
        .when(F.coalesce(F.col("undecodable"), F.lit(False)), F.lit("undecodable"))
        .when(F.coalesce(F.col("max_fields"), F.lit(0)) > F.col("n_header_fields"), F.lit("extra_field"))
        .when(F.col("pos_flight_date").isNull(), F.lit("no_date_column"))
    )
    status = F.when(reason.isNotNull(), F.lit(STATUS_ERROR)).when(n_lines == 0, F.lit(STATUS_EMPTY)).otherwise(
        F.lit(STATUS_OK)
    )
    return joined.withColumns(
        {
            "reason": reason,
            "status": status,
            "n_rows": F.when(status == STATUS_OK, n_lines).otherwise(F.lit(0).cast("bigint")),
        }
    )


def load_status(report_files: DataFrame, report_lines: DataFrame) -> DataFrame:
    """Load status of every delivered file: current or superseded, ok, empty or error and why.

    Columns: file_id, source, dataset, file_name, current, status, reason, n_rows.
    """
    return file_status(report_files, report_lines).select(
        "file_id", "source", "dataset", "file_name", "current", "status", "reason", "n_rows"
    )


def extra_columns() -> list[str]:
    """The pass-through columns when nothing of a report is left out.

    These are the known extras under their own names, and ``other_fields``, a map
    from the normalized header name to the text of every further field. Headers
    can so hold any name, also one that a conformed column already has.
    """
    return [*KNOWN_EXTRAS, OTHER_FIELDS]


def _extra_position(name: str) -> Column:
    """Where a file has an extra; for ``other_fields``, the name and place of each unknown header field."""
    names = F.col("names")
    if name != OTHER_FIELDS:
        return P.name_position(names, name)
    known = [DATE_NAMES[0], AIRLINE_NAMES[0], *SINGLE_NAMES.values(), *KNOWN_EXTRAS]

    def unknown(entry: Column) -> Column:
        # a second spelling feeds a column only when the first is absent
        second = F.lit(False)
        for first, other in (DATE_NAMES[:2], AIRLINE_NAMES[:2]):
            second = second | ((entry["name"] == other) & ~F.array_contains(names, first))
        first_of_its_name = F.array_position(names, entry["name"]) == entry["place"]
        return (entry["name"] != "") & ~entry["name"].isin(known) & ~second & first_of_its_name

    entries = F.transform(names, lambda name, i: F.struct(name.alias("name"), (i + 1).alias("place")))
    return F.filter(entries, unknown)


def _extra(fields: Column, name: str) -> Column:
    if name != OTHER_FIELDS:
        return _field(fields, f"xpos_{name}")
    value = lambda entry: P.null_if_missing(F.try_element_at(fields, entry["place"]))
    return F.map_from_entries(F.transform(f"xpos_{name}", lambda entry: F.struct(entry["name"], value(entry))))


def _field(fields: Column, pos_col: str) -> Column:
    return P.null_if_missing(F.try_element_at(fields, F.col(pos_col)))


RAW_TEXT_COLUMNS = ("raw_date", "raw_pax", "raw_passengers")


def conform_lines(lines: DataFrame, files: DataFrame, extras, keep_raw: bool = False) -> DataFrame:
    """Type the lines of loadable files, given their per-file layout rows.

    ``files`` must hold one row per file with ``file_id``, ``source``,
    ``dataset``, the ``pos_*`` columns and one ``xpos_<name>`` column per extra.
    With ``keep_raw`` the date, PAX and Pasajeros texts (after missing-value
    handling) are kept as ``raw_date``, ``raw_pax`` and ``raw_passengers``.
    """
    raw, columns = _conformed_columns(tuple(extras))
    typed = lines.where(F.col("line") != "").join(files, "file_id").withColumn("fields", P.split_fields("line")).withColumns(raw)
    return typed.select(*columns, *(RAW_TEXT_COLUMNS if keep_raw else ()))


@cache
def _conformed_columns(extras: tuple[str, ...]) -> tuple[dict[str, Column], list[Column]]:
    """The raw texts and the typed columns of a line's ``fields``; built once, as a stream conforms batch after batch."""
    fields = F.col("fields")
    raw = {
        "raw_date": _field(fields, "pos_flight_date"),
        "raw_pax": _field(fields, "pos_pax"),
        "raw_passengers": _field(fields, "pos_passengers"),
    }
    return raw, [
        F.col("dataset"), F.col("source"), F.col("file_id"), F.col("line_no"),
        P.parse_day_first("raw_date").alias("flight_date"),
        *[_field(fields, f"pos_{c}").alias(c) for c in TEXT_COLUMNS],
        P.coerce_integer("raw_passengers").alias("passengers"),
        P.coerce_decimal("raw_pax").alias("pax"),
        *[_extra(fields, name).alias(name) for name in extras],
    ]


def _loadable_files(report_files, report_lines, extras, status: DataFrame | None = None) -> DataFrame:
    status = file_status(report_files, report_lines) if status is None else status
    return status.where(F.col("current") & (F.col("status") == STATUS_OK)).select(
        "file_id", "source", "dataset",
        *[c for c in status.columns if c.startswith("pos_")],
        *[_extra_position(name).alias(f"xpos_{name}") for name in extras],
    )


def conform_reports(
    report_files: DataFrame,
    report_lines: DataFrame,
    extras=None,
    broadcast_rows: int = DEFAULT_FILE_BROADCAST_ROWS,
    keep_raw: bool = False,
    file_count: int | None = None,
    status: DataFrame | None = None,
) -> DataFrame:
    """The conformed movement table: one typed row per non-empty line of each current, loadable file.

    Repeated lines stay. Columns: dataset, source, file_id, line_no,
    flight_date, flight_time, movement_type, airport, other_airport, airline,
    aircraft, passengers, pax, then the pass-through extras: the known ones by
    default, or ``extras="discover"`` to also keep all other fields in a map.
    ``status`` is the per-file status table when the caller already has it
    (for example persisted to share it with the load status).
    """
    if extras is None:
        extras = list(KNOWN_EXTRAS)
    elif extras == "discover":
        extras = extra_columns()
    files = _loadable_files(report_files, report_lines, extras, status)
    # one row per loadable file at most, so the delivered-file count bounds it
    files = broadcast_if_small(files, broadcast_rows, rows=report_files.count() if file_count is None else file_count)
    return conform_lines(report_lines, files, extras, keep_raw=keep_raw)


def union_reports(tables) -> DataFrame:
    """Stack tables by column name (UNION ALL); a column missing from a table is null there.

    For callers that hold one conformed or raw table per report year.
    """
    tables = list(tables)
    if not tables:
        raise ValueError("no tables to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def report_header_map(report_files: DataFrame) -> DataFrame:
    """Each header field of each delivered file, its normalized name and the column it feeds.

    Columns: file_id, dataset, position, raw_name, column_name, conformed.
    """
    exploded = report_files.where(F.col("header").isNotNull()).select(
        "file_id", "dataset", P.header_names("header").alias("names"),
        F.posexplode(F.split("header", P.SEPARATOR, -1)).alias("pos0", "raw_name"),
    )
    name = P.normalize_header_name("raw_name")
    names = F.col("names")
    conformed = F.when(name == DATE_NAMES[0], F.lit("flight_date")).when(
        (name == DATE_NAMES[1]) & ~F.array_contains(names, DATE_NAMES[0]), F.lit("flight_date")
    ).when(name == AIRLINE_NAMES[0], F.lit("airline")).when(
        (name == AIRLINE_NAMES[1]) & ~F.array_contains(names, AIRLINE_NAMES[0]), F.lit("airline")
    )
    for column, raw in SINGLE_NAMES.items():
        conformed = conformed.when(name == raw, F.lit(column))
    conformed = conformed.otherwise(name)
    return exploded.select(
        "file_id", "dataset", (F.col("pos0") + 1).cast("int").alias("position"), "raw_name",
        name.alias("column_name"), conformed.alias("conformed"),
    )


# Reference statements in DuckDB SQL (see conformed_tables.sql), used by tests.
LOAD_STATUS_SQL = "SELECT file_id, source, dataset, file_name, current, status, reason, n_rows FROM file_status"
CONFORM_REPORTS_SQL = (
    "SELECT dataset, source, file_id, line_no, flight_date, flight_time, movement_type, airport, other_airport, "
    "airline, aircraft, passengers, pax, Tipo_de_Vuelo, Estado_Dato FROM M"
)
REPORT_HEADER_MAP_SQL = """
SELECT file_id, dataset, CAST(position AS INTEGER) AS position, raw_name, column_name,
  CASE WHEN column_name = 'Fecha_UTC' THEN 'flight_date'
       WHEN column_name = 'Fecha' AND NOT list_contains(names, 'Fecha_UTC') THEN 'flight_date'
       WHEN column_name = 'Aerolinea_Nombre' THEN 'airline'
       WHEN column_name = 'Aerolínea_Nombre' AND NOT list_contains(names, 'Aerolinea_Nombre') THEN 'airline'
       WHEN column_name = 'Hora_UTC' THEN 'flight_time'
       WHEN column_name = 'Tipo_de_Movimiento' THEN 'movement_type'
       WHEN column_name = 'Aeropuerto' THEN 'airport'
       WHEN column_name = 'Origen/Destino' THEN 'other_airport'
       WHEN column_name = 'Aeronave' THEN 'aircraft'
       WHEN column_name = 'Pasajeros' THEN 'passengers'
       WHEN column_name = 'PAX' THEN 'pax'
       ELSE column_name END AS conformed
FROM (
  SELECT file_id, dataset, names, raw_name, position, replace(trim(raw_name), ' ', '_') AS column_name
  FROM (
    SELECT file_id, dataset, names,
           unnest(string_split(header, ';')) AS raw_name,
           unnest(range(1, len(string_split(header, ';')) + 1)) AS position
    FROM layout WHERE header IS NOT NULL
  )
)
"""
