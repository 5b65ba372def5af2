"""Data-quality checks: what conforming drops, splits or repeats.

Each check is an aggregate or a filter over the conformed or raw tables, so
it runs at the same scale as the analyses it protects.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeromov.sources.reports import STATUS_OK

PROFILED_COLUMNS = (
    "flight_date", "flight_time", "movement_type", "airport", "other_airport", "airline", "aircraft",
    "passengers", "pax",
)


def invalid_dates(movements_raw: DataFrame) -> DataFrame:
    """Rows whose date text is present but does not parse, with that text.

    ``movements_raw`` is the conformed table with its raw texts kept.
    """
    return movements_raw.where(F.col("raw_date").isNotNull() & F.col("flight_date").isNull()).select(
        "file_id", "line_no", "dataset", "raw_date"
    )


INVALID_DATES_SQL = """
SELECT file_id, line_no, dataset, raw_date FROM M WHERE raw_date IS NOT NULL AND flight_date IS NULL
"""


def pax_coercion_failures(movements_raw: DataFrame) -> DataFrame:
    """Rows whose PAX or Pasajeros text is present but not a number, with both texts."""
    failed = (F.col("raw_pax").isNotNull() & F.col("pax").isNull()) | (
        F.col("raw_passengers").isNotNull() & F.col("passengers").isNull()
    )
    return movements_raw.where(failed).select("file_id", "line_no", "dataset", "raw_pax", "raw_passengers")


PAX_COERCION_FAILURES_SQL = """
SELECT file_id, line_no, dataset, raw_pax, raw_passengers FROM M
WHERE (raw_pax IS NOT NULL AND pax IS NULL) OR (raw_passengers IS NOT NULL AND passengers IS NULL)
"""


def duplicate_lines(status: DataFrame, report_lines: DataFrame, small_files: bool = True) -> DataFrame:
    """Lines repeated within a current, loadable file: text, copies and first line number.

    A plain aggregate on (file_id, line): map tasks pre-aggregate, so a hot
    file is never gathered into one task. ``small_files`` says the per-file
    table passed the broadcast size check.
    """
    loadable = status.where(F.col("current") & (F.col("status") == STATUS_OK)).select("file_id")
    if small_files:
        loadable = F.broadcast(loadable)
    lines = report_lines.where(F.col("line") != "").join(loadable, "file_id", "left_semi")
    return (
        lines.groupBy("file_id", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") > 1)
        .select("file_id", "first_line_no", "copies", "line")
    )


DUPLICATE_LINES_SQL = """
SELECT l.file_id, min(l.line_no) AS first_line_no, count(*) AS copies, l.line
FROM report_lines l JOIN file_status f USING (file_id)
WHERE f.current AND f.status = 'ok' AND l.line <> ''
GROUP BY l.file_id, l.line HAVING count(*) > 1
"""


def unknown_airport_codes(movements: DataFrame, first: DataFrame) -> DataFrame:
    """Airport and route-end codes that no directory row carries, with their movements.

    Counts are aggregated first and the directory codes (the first-per-code
    table: one row per non-null code) are anti-joined afterwards.
    """
    known = first.select("code")
    parts = []
    for role in ("airport", "other_airport"):
        counts = (
            movements.where(F.col(role).isNotNull())
            .groupBy(F.col(role).alias("code")).agg(F.count(F.lit(1)).alias("flights"))
            .join(known, "code", "left_anti")
        )
        parts.append(counts.select(F.lit(role).alias("role"), "code", "flights"))
    return parts[0].unionByName(parts[1])


UNKNOWN_AIRPORT_CODES_SQL = """
SELECT 'airport' AS role, airport AS code, count(*) AS flights FROM M
WHERE airport IS NOT NULL AND airport NOT IN (SELECT code FROM D WHERE code IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'other_airport', other_airport, count(*) FROM M
WHERE other_airport IS NOT NULL AND other_airport NOT IN (SELECT code FROM D WHERE code IS NOT NULL) GROUP BY 2
"""


def restatement_diff(status: DataFrame, report_lines: DataFrame, small_files: bool = True) -> DataFrame:
    """Compare each current delivery with the one it replaced, as multisets of line texts.

    Pairs come from the per-file table (one row per file). Lines of both
    files are tagged with the pair and counted per (pair, text); kept is the
    smaller count, added and removed the rest. Two plain aggregates, so the
    line side is pre-aggregated on the map side and never gathered per file.
    """
    order = Window.partitionBy("source", "dataset").orderBy("delivered_at", "file_id")
    files = status.select(
        "file_id", "source", "dataset", "current",
        F.lag("file_id").over(order).alias("previous_file_id"),
    )
    pairs = files.where(F.col("current") & F.col("previous_file_id").isNotNull()).select(
        "file_id", "previous_file_id", "source", "dataset"
    )
    tags = pairs.select(F.col("file_id").alias("tag_file"), F.col("file_id").alias("pair"), F.lit(1).alias("side")) \
        .unionByName(pairs.select(F.col("previous_file_id").alias("tag_file"), F.col("file_id").alias("pair"),
                                  F.lit(0).alias("side")))
    # two tag rows per restated file at most, bounded by the per-file table
    tags = F.broadcast(tags) if small_files else tags
    lines = report_lines.where(F.col("line") != "").join(tags, report_lines["file_id"] == tags["tag_file"])
    per_text = lines.groupBy("pair", "line").agg(
        F.count(F.when(F.col("side") == 1, 1)).alias("cur"),
        F.count(F.when(F.col("side") == 0, 1)).alias("prev"),
    )
    per_pair = per_text.groupBy("pair").agg(
        F.sum(F.least("cur", "prev")).alias("kept"),
        F.sum("cur").alias("cur"),
        F.sum("prev").alias("prev"),
    )
    zero = F.lit(0).cast("bigint")
    return pairs.join(per_pair, pairs["file_id"] == per_pair["pair"], "left").select(
        "file_id", "previous_file_id", "source", "dataset",
        F.coalesce(F.col("kept"), zero).alias("kept"),
        F.coalesce(F.col("cur") - F.col("kept"), zero).alias("added"),
        F.coalesce(F.col("prev") - F.col("kept"), zero).alias("removed"),
    )


RESTATEMENT_DIFF_SQL = """
WITH ordered AS (
  SELECT file_id, source, dataset, current,
         lag(file_id) OVER (PARTITION BY source, dataset ORDER BY delivered_at, file_id) AS previous_file_id
  FROM file_status
), pairs AS (SELECT file_id, previous_file_id, source, dataset FROM ordered WHERE current AND previous_file_id IS NOT NULL),
cur AS (SELECT p.file_id AS pair, l.line, count(*) AS n FROM pairs p JOIN report_lines l ON l.file_id = p.file_id
        WHERE l.line <> '' GROUP BY 1, 2),
prev AS (SELECT p.file_id AS pair, l.line, count(*) AS n FROM pairs p JOIN report_lines l ON l.file_id = p.previous_file_id
         WHERE l.line <> '' GROUP BY 1, 2),
both_sides AS (
  SELECT coalesce(c.pair, v.pair) AS pair, coalesce(c.n, 0) AS cur, coalesce(v.n, 0) AS prev
  FROM cur c FULL JOIN prev v ON c.pair = v.pair AND c.line = v.line
), agg AS (SELECT pair, sum(least(cur, prev)) AS kept, sum(cur) AS cur, sum(prev) AS prev FROM both_sides GROUP BY pair)
SELECT p.file_id, p.previous_file_id, p.source, p.dataset,
       CAST(coalesce(a.kept, 0) AS BIGINT) AS kept, CAST(coalesce(a.cur - a.kept, 0) AS BIGINT) AS added,
       CAST(coalesce(a.prev - a.kept, 0) AS BIGINT) AS removed
FROM pairs p LEFT JOIN agg a ON a.pair = p.file_id
"""


def data_quality_profile(movements: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """Rows, nulls and distinct non-null values of each conformed column per report.

    The columns are unpivoted to (dataset, column, text) and aggregated once;
    the distinct count is deduplicated on the map side before the shuffle.
    """
    stacked = movements.select(
        "dataset",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
        ])).alias("cell"),
    ).select("dataset", "cell.column", "cell.value")
    return stacked.groupBy("dataset", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count_distinct("value").alias("distinct_values"),
    )


DATA_QUALITY_PROFILE_SQL = """
SELECT dataset, column_name AS "column", count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(DISTINCT value) AS distinct_values
FROM (
  SELECT dataset, unnest(['flight_date', 'flight_time', 'movement_type', 'airport', 'other_airport', 'airline',
                          'aircraft', 'passengers', 'pax']) AS column_name,
         unnest([CAST(flight_date AS VARCHAR), flight_time, movement_type, airport, other_airport, airline, aircraft,
                 CAST(passengers AS VARCHAR), CAST(pax AS VARCHAR)]) AS value
  FROM M
) GROUP BY 1, 2
"""


def _name_folder():
    # Built inside a function so that Spark ships the function's code to the
    # Python workers instead of a reference to this module, which workers
    # need not be able to import.
    def fold(value):
        """Comparison form of a name: NFC, trimmed, white space collapsed, full Unicode case folding."""
        if value is None:
            return None
        return " ".join(unicodedata.normalize("NFC", value).split()).casefold()

    return fold


fold_name = _name_folder()


def _fold_names_udf():
    fold = fold_name

    def fold_names(values: pd.Series) -> pd.Series:
        return values.map(fold)

    return F.pandas_udf(fold_names, T.StringType())


_fold_names = _fold_names_udf()


def airline_name_variants(movements: DataFrame) -> DataFrame:
    """Airline names that differ only in case, spacing or Unicode form.

    Counting happens per raw name first (a plain aggregate); only the distinct
    names, a small set, go through the vectorized Unicode folding.
    """
    per_name = movements.where(F.col("airline").isNotNull()).groupBy("airline").agg(
        F.count(F.lit(1)).alias("flights")
    )
    folded = per_name.withColumn("norm", _fold_names("airline"))
    return (
        folded.groupBy("norm")
        .agg(
            F.count(F.lit(1)).alias("_names"),
            F.array_sort(F.collect_list("airline")).alias("variants"),
            F.sum("flights").alias("flights"),
        )
        .where(F.col("_names") >= 2)
        .select("norm", "variants", "flights")
    )
