"""The tables every job starts from, derived lazily from one delivery folder.

``Catalog`` reads the raw tables and exposes the derived ones (file status,
conformed movements, conformed directory, first row per code, recent scope)
as lazily built DataFrames. Building a plan runs at most two small jobs on
the per-file table (its row count, for the broadcast check, and the set of
pass-through column names); everything else runs when the caller acts.

A catalog can also be opened on already conformed tables (for example those
written by the refresh job), so analyses read Parquet instead of re-parsing
raw lines.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromov.functions.joins import broadcast_if_small
from aeromov.operators.deliveries import with_date_order
from aeromov.operators.grain import movement_grain
from aeromov.operators.scopes import RECENT_FLOOR, recent_flights
from aeromov.plans import tables
from aeromov.sources import directory as directory_source
from aeromov.sources import reports
from aeromov.sources.files import DIRECTORY_COLUMNS, read_report_folder
from aeromov.sources.raw import RawTables


# Directory rows up to which the first-per-code lookup is broadcast (a row is
# about 200 bytes, so this keeps the broadcast under roughly 50 MB).
DIRECTORY_BROADCAST_ROWS = 250_000
RAW_DIRECTORY_SCHEMA = ", ".join(["row_no bigint", *(f"{name} string" for name in DIRECTORY_COLUMNS)])


class Catalog:
    """Raw and conformed tables of one delivery folder."""

    def __init__(self, raw: RawTables, floor: str = RECENT_FLOOR,
                 broadcast_rows: int = reports.DEFAULT_FILE_BROADCAST_ROWS,
                 movements: DataFrame | None = None, directory: DataFrame | None = None,
                 discover_extras: bool = False, use_grain: bool = False):
        self.raw = raw
        self.floor = floor
        self.broadcast_rows = broadcast_rows
        self.discover_extras = discover_extras
        self.use_grain = use_grain
        self._movements = movements
        self._directory = directory
        self._kept: list[DataFrame] = []

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str, **kwargs) -> "Catalog":
        return cls(RawTables.read(spark, base_dir), **kwargs)

    @classmethod
    def published(cls, spark: SparkSession, base_dir: str, tables_dir: str, **kwargs) -> "Catalog":
        """The catalog of a delivery folder on the conformed tables that a refresh published in ``tables_dir``.

        Analyses of movements then read those tables and not the raw lines.
        """
        movements = tables.read_published(spark, tables_dir, "conform_reports", text_columns=["dataset"])
        directory = tables.read_published(spark, tables_dir, "conform_airport_directory")
        return cls(RawTables.read(spark, base_dir), movements=movements, directory=directory, **kwargs)

    @classmethod
    def of_run(cls, spark: SparkSession, tables_dir: str, run_id: str, **kwargs) -> "Catalog":
        """The catalog on the conformed tables that one run published, whatever later runs publish.

        It never looks at the delivery folder, so analyses of raw lines can't use it.
        """
        read = lambda name, text=(): tables.read_published(spark, tables_dir, name, text, run_id)
        directory = read("conform_airport_directory")
        raw = RawTables(read("load_status"), None, directory.select(F.col("source_order").alias("row_no"), F.col("code").alias("local")))
        return cls(raw, movements=read("conform_reports", ["dataset"]), directory=directory, **kwargs)

    @classmethod
    def of_report_folder(cls, spark: SparkSession, root: str, layout: dict | None = None, **kwargs) -> "Catalog":
        """The catalog of a folder of report files as they were delivered, without an airport directory.

        ``layout`` says how the files are named; see ``read_report_folder``.
        """
        report_files, report_lines = read_report_folder(spark, root, **(layout or {}))
        return cls(RawTables(report_files, report_lines, spark.createDataFrame([], RAW_DIRECTORY_SCHEMA)), **kwargs)

    # --- per-file tables -------------------------------------------------
    @cached_property
    def file_count(self) -> int:
        """Delivered files; bounds every per-file table, so it decides their broadcasts."""
        return self.raw.report_files.count()

    @cached_property
    def small_files(self) -> bool:
        return self.file_count <= self.broadcast_rows

    @cached_property
    def file_status(self) -> DataFrame:
        """One row per delivered file: layout, current flag and status (shared by every use)."""
        return reports.file_status(self.raw.report_files, self.raw.report_lines)

    @cached_property
    def load_status(self) -> DataFrame:
        return self.file_status.select(
            "file_id", "source", "dataset", "file_name", "current", "status", "reason", "n_rows"
        )

    @cached_property
    def extras(self) -> list[str]:
        """Pass-through columns: the known ones, plus a map of all other fields when discovering."""
        if self.discover_extras:
            return reports.extra_columns()
        return list(reports.KNOWN_EXTRAS)

    # --- movements --------------------------------------------------------
    @cached_property
    def movements(self) -> DataFrame:
        """M: the conformed movement table."""
        if self._movements is not None:
            return self._movements
        return reports.conform_reports(
            self.raw.report_files, self.raw.report_lines, extras=self.extras, broadcast_rows=self.broadcast_rows,
            file_count=self.file_count, status=self.file_status,
        )

    @cached_property
    def movements_raw(self) -> DataFrame:
        """M with the raw date, PAX and Pasajeros texts kept (for quarantine lists)."""
        return reports.conform_reports(
            self.raw.report_files, self.raw.report_lines, extras=[], broadcast_rows=self.broadcast_rows,
            keep_raw=True, file_count=self.file_count, status=self.file_status,
        )

    def movements_by_date_order(self, date_order: str) -> DataFrame:
        """M with its dates read day first, month first, or in the order that each file uses."""
        rows = reports.conform_reports(
            self.raw.report_files, self.raw.report_lines, extras=self.extras, broadcast_rows=self.broadcast_rows,
            keep_raw=True, file_count=self.file_count, status=self.file_status,
        )
        return with_date_order(rows, date_order, self.broadcast_rows, self.file_count).drop(*reports.RAW_TEXT_COLUMNS)

    @cached_property
    def delivered_rows(self) -> DataFrame:
        """The conformed rows of every loadable delivery, superseded ones too, with their raw texts."""
        return reports.conform_reports(
            self.raw.report_files, self.raw.report_lines, extras=[], broadcast_rows=self.broadcast_rows,
            keep_raw=True, file_count=self.file_count, status=self.file_status.withColumn("current", F.lit(True)),
        )

    @cached_property
    def recent(self) -> DataFrame:
        """R: movements dated on or after the floor date."""
        return recent_flights(self.movements, self.floor)

    @cached_property
    def grain(self) -> DataFrame:
        """The daily movement grain, kept (memory, then disk) for the roll-ups that share it."""
        return self._keep(movement_grain(self.movements))

    def _keep(self, df: DataFrame) -> DataFrame:
        self._kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return df

    def shared(self, df: DataFrame) -> DataFrame:
        """``df``, a small table that several page tables use: kept like the grain when rolling up."""
        return self._keep(df) if self.use_grain else df

    def release(self) -> None:
        """Drop the kept tables."""
        while self._kept:
            self._kept.pop().unpersist()

    @property
    def traffic(self) -> DataFrame:
        """Input of the page aggregates: the grain when rolling up, else the movements."""
        return self.grain if self.use_grain else self.movements

    @property
    def recent_traffic(self) -> DataFrame:
        """The page aggregates' input restricted to the recent scope."""
        return recent_flights(self.grain, self.floor) if self.use_grain else self.recent

    # --- directory ---------------------------------------------------------
    @cached_property
    def directory(self) -> DataFrame:
        """D: the conformed airport directory."""
        if self._directory is not None:
            return self._directory
        return directory_source.conform_airport_directory(self.raw.airport_directory)

    @cached_property
    def first_airports(self) -> DataFrame:
        """FIRST: the first directory row per non-null code.

        It is broadcast to joins with movements when the directory has at most
        ``DIRECTORY_BROADCAST_ROWS`` rows (it is a fixed file of about a
        thousand); beyond that, joins are left to Spark.
        """
        first = directory_source.first_airport_per_code(self.directory)
        return broadcast_if_small(first, DIRECTORY_BROADCAST_ROWS, rows=self.directory.count())

    @cached_property
    def first_code(self) -> DataFrame:
        """One row: the raw code of the first directory row that has one (the pages' first option)."""
        raw = self.raw.airport_directory
        return raw.where(F.col("local").isNotNull()).orderBy("row_no").limit(1).select(F.col("local").alias("code"))
