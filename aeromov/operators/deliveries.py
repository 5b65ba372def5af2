"""What each delivered report file brought, superseded files included.

``rows`` is the conformed table of every loadable delivery, not only of the current
ones. It is counted per file before anything is joined, so a file of any size costs a
few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeromov.functions.formatting import count_where, round2
from aeromov.functions.joins import broadcast_if_small
from aeromov.functions.parsing import parse_day_first, parse_month_first
from aeromov.sources.reports import DEFAULT_FILE_BROADCAST_ROWS

EXACT = "decimal(28, 6)"  # passengers of one delivery; larger sums stay doubles
DATE_ORDERS = ("day_first", "month_first", "by_file")


def late_row_report(report_files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per delivery: its rows, and those dated before the report's year or over a month before the delivery.

    Undated rows count in ``n_rows`` only; a report whose name is no year has none before it.
    """
    days = rows.groupBy("file_id", "flight_date").agg(F.count(F.lit(1)).alias("n"))
    files = report_files.select("file_id", "dataset", F.to_date("delivered_at").alias("delivered"))
    year = F.when(F.col("dataset").rlike(r"^[0-9]{4}\z"), F.col("dataset").try_cast("int"))
    before_year = F.coalesce(F.year("flight_date") < year, F.lit(False))
    over_month = F.coalesce(F.col("flight_date") < F.add_months("delivered", -1), F.lit(False))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    return files.join(days, "file_id", "left").groupBy("file_id", "dataset").agg(
        total(F.lit(True)).alias("n_rows"), total(before_year).alias("before_year"),
        total(over_month).alias("over_month"), total(before_year | over_month).alias("late_rows"),
    )


def date_order_by_file(rows: DataFrame) -> DataFrame:
    """Per loadable delivery: lines whose date can be read day first, month first, both ways or not at all.

    ``rows`` must hold the date's text as ``raw_date``.
    """
    text = F.col("raw_date")
    dates = rows.select("file_id", "dataset", "raw_date", parse_day_first(text).alias("d"), parse_month_first(text).alias("m"))
    day, month = F.col("d").isNotNull(), F.col("m").isNotNull()
    return dates.groupBy("file_id", "dataset").agg(
        count_where(day & ~month).alias("day_first"),
        count_where(month & ~day).alias("month_first"),
        count_where(F.col("d") == F.col("m")).alias("same_date"),
        count_where(F.col("d") != F.col("m")).alias("two_dates"),
        count_where(text.isNotNull() & ~day & ~month).alias("unreadable"),
        count_where(text.isNull()).alias("missing"),
    )


def with_date_order(rows: DataFrame, date_order: str, broadcast_rows: int = DEFAULT_FILE_BROADCAST_ROWS,
                    file_count: int | None = None) -> DataFrame:
    """``rows`` with ``flight_date`` read from ``raw_date``, its text, in one of the ``DATE_ORDERS``.

    ``by_file`` settles the order for each file from all its rows: month first if more of
    its dates can be read only that way than only day first. All its dates are then read
    so, and become null where they are no date in that order. ``file_count`` is the number
    of files, if known; it can save a pass over the rows that only counts files.
    """
    if date_order not in DATE_ORDERS:
        raise ValueError(f"date_order must be one of {', '.join(DATE_ORDERS)}")
    if date_order != "by_file":
        parse = parse_day_first if date_order == "day_first" else parse_month_first
        return rows.withColumn("flight_date", parse("raw_date"))
    month_first = date_order_by_file(rows).where("month_first > day_first").select("file_id", F.lit(True).alias("month_first"))
    # one row per file at most, so only more files than a broadcast may hold need a count
    bound = file_count if file_count is not None and file_count <= broadcast_rows else None
    ordered = rows.join(broadcast_if_small(month_first, broadcast_rows, rows=bound), "file_id", "left")
    date = F.when(F.col("month_first"), parse_month_first("raw_date")).otherwise(F.col("flight_date"))
    return ordered.withColumn("flight_date", date).select(rows.columns)


def dashboard_history(report_files: DataFrame, rows: DataFrame) -> DataFrame:
    """The headline figures as they stood after each delivery.

    A delivery adds its own figures and takes back those of the one it replaced, so the
    totals run along the deliveries: along the days first, then within each day. So no task
    orders more than one row per day, or the files of one day. Passengers are added up as
    decimals, so that what a delivery added is taken back to the last digit.
    """
    figures = rows.groupBy("file_id").agg(
        F.count("flight_date").alias("flights"), F.sum("pax").alias("sum"), F.count("pax").alias("n_pax")
    )
    files = report_files.select("file_id", "source", "dataset", F.col("delivered_at").cast("timestamp_ntz").alias("delivered_at"))
    files = files.join(figures, "file_id", "left")
    exact = F.col("sum").try_cast(EXACT)
    files = files.withColumns({"pax": exact, "huge": F.when(exact.isNull(), F.col("sum"))})
    names = ("flights", "pax", "huge", "n_pax")
    files = files.withColumns({c: F.coalesce(c, F.lit(0)) for c in names})
    order = ["delivered_at", "file_id"]
    slice_ = Window.partitionBy("source", "dataset").orderBy(*order)
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    of_day = Window.partitionBy("day").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = lambda name: F.col(name) - F.coalesce(F.lag(name).over(slice_), F.lit(0))
    changes = files.select(*order, F.to_date("delivered_at").alias("day"), *(change(c).alias(c) for c in names))
    days = changes.groupBy("day").agg(*(F.sum(c).alias(c) for c in names))
    starts = days.select(F.col("day").alias("start_day"), *(F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"start_{c}") for c in names))
    totals = changes.join(starts, F.col("day").eqNullSafe(F.col("start_day"))).select(
        *order, *((F.col(f"start_{c}") + F.sum(c).over(of_day)).alias(c) for c in names)
    )
    total = F.col("pax").cast("double") + F.col("huge")
    return totals.select(
        "file_id", "delivered_at", "flights", total.alias("total_pax"),
        round2(F.when(F.col("n_pax") > 0, total / F.col("n_pax"))).alias("avg_pax"),
    )


def reporting_gaps(recent: DataFrame) -> DataFrame:
    """Runs of days on which an airport reported nothing, between its first and last day with movements."""
    days = recent.where(F.col("airport").isNotNull()).select("airport", "flight_date").distinct()
    before = F.lag("flight_date").over(Window.partitionBy("airport").orderBy("flight_date"))
    return days.withColumn("before", before).where(F.date_diff("flight_date", "before") > 1).select(
        "airport", F.date_add("before", 1).alias("first_day"), F.date_sub("flight_date", 1).alias("last_day"),
        (F.date_diff("flight_date", "before") - 1).alias("days"),
    )


REPORTING_GAPS_SQL = """
WITH days AS (SELECT DISTINCT airport, flight_date FROM R WHERE airport IS NOT NULL),
steps AS (SELECT airport, flight_date, lead(flight_date) OVER (PARTITION BY airport ORDER BY flight_date) AS next FROM days)
SELECT airport, flight_date + 1 AS first_day, next - 1 AS last_day, CAST(next - flight_date - 1 AS INTEGER) AS days
FROM steps WHERE next - flight_date > 1
"""
